"""Predefined queries over a market data directory, each a function of ``(spark, data_dir)``.

Queries that run a write job use a fresh warehouse under the session's shared scratch directory
and return the job's stored output. ``data_dir`` is never modified.
"""

# Default ticker for charts and benchmark comparisons.
DEFAULT_TICKER = "QXAVEL"

"""Collect each ticker's daily history into one row of arrays, sorted by ascending date.

Recursive and vector calculations need the full history in one row. With at most one bar per
calendar day, each row grows by only a few kilobytes a year, regardless of the number of tickers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sort_array,
    stddev_samp,
    struct,
)

from quotemill.functions.numbers import EPSILON
from quotemill.operators.indicators import compute_unrounded_returns

MIN_PROFILE_RETURNS = 30


def collect_close_series(prices: DataFrame) -> DataFrame:
    """Return one row per ``ticker`` with ``days`` and ``closes`` arrays."""
    return _collect_series(prices, "close", "closes")


def collect_return_series(prices: DataFrame, min_returns: int = 1) -> DataFrame:
    """Return ``ticker``, ``days`` and unrounded ``returns``, with their ``mean`` and ``std``."""
    moments = (avg("return_pct").alias("mean"), stddev_samp("return_pct").alias("std"))
    series = _collect_series(
        compute_unrounded_returns(prices), "return_pct", "returns", *moments
    )
    return series.filter(col("length") >= min_returns)


def build_return_profiles(prices: DataFrame) -> DataFrame:
    """Return ``ticker``, ``days``, ``std`` and ``profile``: mean-centred, L2-normalised returns.

    The dot product of two date-aligned profiles is the tickers' correlation when they trade on
    the same days. Tickers with too few returns or constant returns are excluded.
    """
    profile_expr = (
        "transform(returns, r -> (r - mean) / (std * sqrt(length - 1))) AS profile"
    )
    return (
        collect_return_series(prices, MIN_PROFILE_RETURNS)
        .filter(col("std") > EPSILON)
        .selectExpr("ticker", "days", "std", profile_expr)
    )


def _collect_series(
    df: DataFrame, value_column: str, output_column: str, *aggregates
) -> DataFrame:
    sorted_history = sort_array(collect_list(struct("trade_date", value_column)))
    return (
        df.groupBy("ticker")
        .agg(sorted_history.alias("history"), count("*").alias("length"), *aggregates)
        .withColumns(
            {
                "days": col("history.trade_date"),
                output_column: col(f"history.{value_column}"),
            }
        )
        .drop("history")
    )

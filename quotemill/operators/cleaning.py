"""Parsing, validation and deduplication of raw daily prices.

Raw rows contain string columns: ``ticker``, ``price_date`` and the six bar fields. Every row ends
up in either the clean or the rejected output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.text import parse_date, parse_double, parse_long
from quotemill.scaling.joins import join_lookup
from quotemill.schemas import BAR_FIELDS, BAR_KEY, PRICE_FIELDS

_RUN_KEY = ("run_date", *BAR_KEY)


def validate_prices(raw_prices: DataFrame) -> DataFrame:
    """Add parsed ``trade_date``, ``read_close`` and ``read_volume``, and a rejection ``reason``.

    ``reason`` is the first failed check (``no_ticker``, ``bad_date``, ``no_close`` or
    ``fractional_volume``), or null for a valid row. An unparseable volume becomes null and does
    not fail validation.
    """
    parsed = with_columns_no_pushdown(
        raw_prices,
        trade_date=parse_date("price_date"),
        read_close=parse_double("close"),
        read_volume=parse_long("volume"),
    )
    has_fractional_volume = isnull("read_volume") & parse_double("volume").isNotNull()
    return parsed.withColumn(
        "reason",
        when(isnull("ticker"), "no_ticker")
        .when(isnull("trade_date"), "bad_date")
        .when(isnull("read_close"), "no_close")
        .when(has_fractional_volume, "fractional_volume"),
    )


def get_valid_prices(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with bar fields parsed to numeric types."""
    numeric_cols = {
        name: parse_double(name) for name in PRICE_FIELDS if name != "close"
    }
    numeric_cols |= {"close": col("read_close"), "volume": col("read_volume")}
    return (
        validated.filter("reason IS NULL")
        .withColumns(numeric_cols)
        .drop("price_date", "read_close", "read_volume", "reason")
    )


def get_invalid_prices(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and ``reason``."""
    return validated.filter("reason IS NOT NULL").drop(
        "trade_date", "read_close", "read_volume"
    )


def deduplicate_bars(
    bars: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the bar fields of the latest row per key, ordered by ``order_cols``."""
    grouped = bars.groupBy(*key_cols)
    if len(order_cols) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation.
        return grouped.agg(
            *(max_by(name, *order_cols).alias(name) for name in BAR_FIELDS)
        )
    latest_bar = max_by(struct(*BAR_FIELDS), struct(*order_cols))
    return grouped.agg(latest_bar.alias("bar")).select(*key_cols, "bar.*")


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Parse raw prices and return the latest valid row per run, ticker and trade date."""
    return deduplicate_bars(
        get_valid_prices(validate_prices(raw_prices)), _RUN_KEY, ["row_id"]
    )


def get_rejected_prices(raw_prices: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_prices` drops, with a ``reason``.

    Valid rows dropped as duplicates are marked ``superseded``, and ``kept_row_id`` identifies the
    later row that was retained.
    """
    validated = validate_prices(raw_prices)
    duplicate_keys = (
        validated.filter("reason IS NULL")
        .groupBy(*_RUN_KEY)
        .agg(F.max("row_id").alias("kept_row_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_lookup(validated, duplicate_keys, _RUN_KEY)
        .filter("reason IS NOT NULL OR row_id < kept_row_id")
        .select(
            *raw_prices.columns,
            coalesce("reason", lit("superseded")).alias("reason"),
            when(isnull("reason"), col("kept_row_id")).alias("kept_row_id"),
        )
    )

"""Build the analytics layer from the core prices table."""

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.times import run_timestamp
from quotemill.operators import indicators
from quotemill.plans.catalog import (
    Catalog,
    define_indicator_views,
    register_indicator_temp_views,
)
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint
from quotemill.storage.table import LastWriteWins, TableSpec
from quotemill.storage.warehouse import (
    MONTHLY_PARTITION,
    STOCK_PRICES,
    TICKER_SUMMARY,
    Warehouse,
)

DAILY_INDICATORS = TableSpec(
    "analytics.daily_indicators",
    "ticker string, trade_date date, close double, daily_return_pct double, ma_7 double, "
    "ma_30 double, volatility_30d double",
    key=BAR_KEY,
    partition_by=MONTHLY_PARTITION,
    fold=LastWriteWins(BAR_KEY),
)


def rebuild_analytics(
    warehouse: Warehouse, prices: DataFrame | None = None, now: datetime | None = None
) -> None:
    """Replace the indicator views and the summary table; a failure leaves the old summary intact.

    ``prices`` defaults to the warehouse's core prices table.
    """
    prices = warehouse.table(STOCK_PRICES).read() if prices is None else prices
    define_indicator_views(warehouse)
    register_indicator_temp_views(Catalog(warehouse, {STOCK_PRICES.name: prices}))
    summary = indicators.build_ticker_summary(prices).withColumn(
        "refreshed_at", run_timestamp(now)
    )
    warehouse.table(TICKER_SUMMARY).replace(summary)


def store_indicators(warehouse: Warehouse, prices: DataFrame) -> None:
    """Materialise every bar's indicators for queries that need lower latency than the views."""
    warehouse.table(DAILY_INDICATORS).replace(indicators.with_indicators(prices))


def refresh_indicators(
    warehouse: Warehouse, prices_before: DataFrame, staged: DataFrame
) -> DataFrame:
    """Upsert and return only the indicator rows that a load can affect.

    ``prices_before`` is a snapshot of the core table from before ``staged`` was upserted.
    """
    affected = checkpoint(indicators.compute_affected_indicators(prices_before, staged))
    warehouse.table(DAILY_INDICATORS).upsert(affected)
    return affected

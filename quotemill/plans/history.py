"""Versioned history of closing prices (SCD Type 2) for point-in-time research queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from quotemill.operators.cleaning import clean_prices
from quotemill.operators.revisions import extend_close_history
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint
from quotemill.storage.table import TableSpec
from quotemill.storage.warehouse import MONTHLY_PARTITION, Warehouse

CLOSE_HISTORY = TableSpec(
    "core.close_history",
    "ticker string, trade_date date, version int, close double, valid_from date, valid_to date",
    key=(*BAR_KEY, "version"),
    partition_by=MONTHLY_PARTITION,
)


def initialize_history(warehouse: Warehouse, prices: DataFrame) -> None:
    """Seed the history table with the stored closes as version 1, unless it already exists."""
    table = warehouse.table(CLOSE_HISTORY)
    if not table.exists():
        table.replace(
            prices.selectExpr(
                "*", "1 AS version", "NULL AS valid_from", "NULL AS valid_to"
            )
        )


def record_runs(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Record the closes of one or more runs, rewriting only the affected monthly partitions."""
    table = warehouse.table(CLOSE_HISTORY).create()
    cleaned_df = clean_prices(downloads)
    updates_df = checkpoint(
        cleaned_df.selectExpr(*BAR_KEY, "close", "run_date AS valid_from")
    )
    existing_df = table.read(table.partitions_of(updates_df))
    table.replace_partitions(extend_close_history(existing_df, updates_df))


def read_closes_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return the version of each bar's close that was current after the run on ``as_of_date``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_date)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_date)
    history_df = warehouse.table(CLOSE_HISTORY).read()
    return history_df.filter(has_started & not_expired).select(*BAR_KEY, "close")

"""Queries that report rejected records and run data quality checks on stored data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.operators import bar_checks, revisions, tick_checks
from quotemill.operators.constraints import build_constraint_report
from quotemill.plans import ingest
from quotemill.schemas import BAR_KEY, CANDLE_KEY
from quotemill.sources.archive import read_data_set, read_for_parsing
from quotemill.storage.warehouse import Warehouse

# Data set name -> (key columns, other required columns).
CONSTRAINTS = {
    "price_downloads": (("run_date", "ticker", "price_date"), ("close",)),
    "staged_prices": (BAR_KEY, ("close",)),
    "daily_prices": (BAR_KEY, ("close",)),
    "stored_candles": (CANDLE_KEY, ()),
    "stored_quotes": (("ticker",), ()),
}


def rejected_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw price rows dropped by cleaning, with rejection reasons."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.store_rejected_rows(
        warehouse, read_for_parsing(spark, data_dir, "price_downloads")
    )
    rejected_df = warehouse.table(ingest.REJECTED_ROWS).read()
    return rejected_df.select(
        "row_id", "run_date", "ticker", "price_date", "reason", "kept_row_id"
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly run's counts of read, rejected, inserted and updated rows."""
    downloads = read_for_parsing(spark, data_dir, "price_downloads")
    return revisions.build_load_run_report(
        downloads, read_data_set(spark, data_dir, "daily_prices")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required values and duplicate keys for each data set."""
    reports = [
        build_constraint_report(
            read_data_set(spark, data_dir, name), name, key_cols, required_cols
        )
        for name, (key_cols, required_cols) in CONSTRAINTS.items()
    ]
    return reduce(DataFrame.union, reports)


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plausibility rule violations in the stored daily bars and minute candles."""
    checks = {
        "daily_prices": bar_checks.implausible_daily_bars,
        "stored_candles": bar_checks.implausible_candles,
    }
    violations = [
        check(read_data_set(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, check in checks.items()
    ]
    return reduce(DataFrame.union, violations)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each ticker's history, including trailing gaps from stale data."""
    return bar_checks.missing_trading_days(
        read_data_set(spark, data_dir, "daily_prices")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's frame count, trade count and longest inactivity gap per minute."""
    return tick_checks.feed_health(read_for_parsing(spark, data_dir, "feed_frames"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival latency and out-of-order metrics for each ticker's ticks."""
    return tick_checks.late_tick_report(read_data_set(spark, data_dir, "ticks"))


def unusable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid archived ticks that intraday queries exclude, with the reason for each."""
    return tick_checks.unusable_ticks(read_data_set(spark, data_dir, "ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that deviate by more than 10% from the median of neighbouring ticks."""
    return tick_checks.detect_price_spikes(read_data_set(spark, data_dir, "ticks"))


def resent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate trades in the tick archive."""
    return tick_checks.resent_ticks(read_data_set(spark, data_dir, "ticks"))


def candle_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live minute candles whose open or close is incorrect because of late ticks."""
    return tick_checks.candle_corrections(read_data_set(spark, data_dir, "ticks"))


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's last traded price with the provider's close."""
    ticks = read_data_set(spark, data_dir, "ticks")
    prices = read_data_set(spark, data_dir, "daily_prices")
    return bar_checks.reconcile_ticks_with_bars(ticks, prices)

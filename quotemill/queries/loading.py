"""Queries that load provider data into the warehouse."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, equal_null, lit

from quotemill.functions.times import run_timestamp
from quotemill.operators import baskets, revisions
from quotemill.plans import analytics, catalog, history, ingest, nightly, tick_archive
from quotemill.schemas import BAR_KEY
from quotemill.session import run_concurrently
from quotemill.sources import wide_files
from quotemill.sources.archive import read_data_set, read_for_parsing
from quotemill.storage.table import Table
from quotemill.storage.warehouse import (
    LIVE_QUOTES,
    MINUTE_CANDLES,
    STOCK_PRICES,
    Warehouse,
)

# The caller is waiting for the result, so retry failed stages with minimal delay.
_RETRY_DELAY_SECONDS = 1.0


def daily_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for every downloaded run and return the final ticker summary."""
    warehouse = _create_warehouse_with_prices(spark, data_dir)
    downloads = read_data_set(spark, data_dir, "price_downloads")
    nightly.catch_up(warehouse, downloads, _RETRY_DELAY_SECONDS)
    return warehouse.table(analytics.TICKER_SUMMARY).read().drop("refreshed_at")


def ingest_wide_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wide-format provider files and return the core prices, flagging the ``loaded`` bars."""
    warehouse = _create_warehouse_with_prices(spark, data_dir)
    now = datetime.now(UTC)
    ingest.ingest_wide_files(
        warehouse, read_for_parsing(spark, data_dir, "download_files"), now
    )
    is_loaded = equal_null("ingested_at", run_timestamp(now))
    return (
        warehouse.table(STOCK_PRICES)
        .read()
        .withColumn("loaded", is_loaded)
        .drop("ingested_at")
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load by upserting its staged rows, simulate a retry, and return the prices."""
    warehouse = _create_warehouse_with_prices(spark, data_dir)
    staged_prices = read_data_set(spark, data_dir, "staged_prices")
    ingest.upsert_staged(warehouse, staged_prices)
    ingest.upsert_staged(warehouse, staged_prices)
    return warehouse.table(STOCK_PRICES).read()


def build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indicator views and the stored summary, and return the summary."""
    warehouse = Warehouse.in_scratch(spark)
    analytics.rebuild_analytics(
        warehouse, read_data_set(spark, data_dir, "daily_prices")
    )
    return warehouse.table(analytics.TICKER_SUMMARY).read().drop("refreshed_at")


def live_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the indicator views, upsert the staged prices, and read the views in a new catalog."""
    warehouse = _create_warehouse_with_prices(spark, data_dir)
    catalog.define_indicator_views(warehouse)
    for name in catalog.INDICATOR_VIEWS:
        catalog.read_table_or_view(warehouse, name).isEmpty()
    ingest.upsert_staged(warehouse, read_data_set(spark, data_dir, "staged_prices"))

    reader = catalog.Catalog(Warehouse(spark, warehouse.root))
    returns, averages, volatility = map(reader.read, catalog.INDICATOR_VIEWS)
    return returns.join(averages.drop("close"), list(BAR_KEY)).join(
        volatility.drop("daily_return_pct"), list(BAR_KEY)
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize and load a warehouse, rerun initialization, and describe the resulting tables."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.create()
    data_by_table = {
        warehouse.table(STOCK_PRICES): read_data_set(spark, data_dir, "daily_prices"),
        warehouse.table(LIVE_QUOTES): read_data_set(spark, data_dir, "stored_quotes"),
        warehouse.table(MINUTE_CANDLES): read_data_set(
            spark, data_dir, "stored_candles"
        ),
    }
    run_concurrently(
        spark, *(partial(table.load, df) for table, df in data_by_table.items())
    )
    warehouse.create()
    return reduce(DataFrame.union, map(_describe_table, data_by_table))


def parse_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned entries of every watchlist, flagging those with price history."""
    watchlists = read_data_set(spark, data_dir, "watchlists")
    return baskets.parse_watchlists(
        watchlists, read_data_set(spark, data_dir, "daily_prices")
    )


def flatten_wide_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide-format provider files into one long-format table of raw strings."""
    return wide_files.flatten_files(read_for_parsing(spark, data_dir, "download_files"))


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers missing from each download."""
    return wide_files.find_missing_tickers(
        read_data_set(spark, data_dir, "download_files")
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's typed and deduplicated prices, and log the row count."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.store_cleaned_runs(
        warehouse, read_for_parsing(spark, data_dir, "price_downloads")
    )
    return warehouse.table(ingest.CLEANED_RUNS).read()


def decode_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the decoded tick topic and return each message's typed values or decoding error."""
    warehouse = Warehouse.in_scratch(spark)
    tick_archive.store_decoded_messages(
        warehouse, read_for_parsing(spark, data_dir, "tick_messages")
    )
    decoded_df = warehouse.table(tick_archive.DECODED_MESSAGES).read()
    return decoded_df.drop("ts", "received_at", "payload")


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that upserting the staged prices would make."""
    staged_prices = read_data_set(spark, data_dir, "staged_prices")
    return revisions.price_revisions(
        staged_prices, read_data_set(spark, data_dir, "daily_prices")
    )


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history with the stored closes, apply all runs, and return each close's versions."""
    warehouse = Warehouse.in_scratch(spark)
    history.initialize_history(
        warehouse, read_data_set(spark, data_dir, "daily_prices")
    )
    history.record_runs(warehouse, read_for_parsing(spark, data_dir, "price_downloads"))
    return warehouse.table(history.CLOSE_HISTORY).read()


def _create_warehouse_with_prices(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(STOCK_PRICES).replace(
        read_data_set(spark, data_dir, "daily_prices")
    )
    return warehouse


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    return df.agg(
        lit(table.spec.name).alias("table_name"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
    )

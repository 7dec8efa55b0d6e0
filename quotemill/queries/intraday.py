"""Queries on the tick archive and the minute candles."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.times import SECOND_MS
from quotemill.operators import candles, intraday, price_moves, quotes, sketches
from quotemill.plans import tick_archive
from quotemill.queries import DEFAULT_TICKER
from quotemill.sources.archive import read_data_set, read_for_parsing
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.runner import DEFAULT_TRIGGER_SECONDS


def backfill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild minute candles from archived ticks in event-time order; store and return them."""
    warehouse = Warehouse.in_scratch(spark)
    tick_archive.backfill_candles(warehouse, read_data_set(spark, data_dir, "ticks"))
    return warehouse.table(tick_archive.BACKFILLED_CANDLES).read()


def compact_candle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's per-trigger partial candles, compact the older ones, and return the log."""
    warehouse = Warehouse.in_scratch(spark)
    topic = read_for_parsing(spark, data_dir, "tick_messages")
    tick_archive.rebuild_candle_log(
        warehouse, topic, DEFAULT_TRIGGER_SECONDS * SECOND_MS
    )
    tick_archive.compact_candle_log(warehouse)
    return warehouse.table(tick_archive.CANDLE_LOG).read().drop("folded")


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest tick by event time."""
    return quotes.latest_ticks(read_data_set(spark, data_dir, "ticks"))


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-minute, 15-minute, hourly and daily candles."""
    return candles.rollup_candles(read_data_set(spark, data_dir, "stored_candles"))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute candles with missing minutes forward-filled from the last close."""
    return candles.fill_candle_gaps(read_data_set(spark, data_dir, "stored_candles"))


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars built from the tick archive."""
    return intraday.build_daily_bars(read_data_set(spark, data_dir, "ticks"))


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily turnover and its volume- and time-weighted average prices."""
    return intraday.daily_vwap_twap(read_data_set(spark, data_dir, "ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily realized volatility, computed from five-minute returns."""
    return intraday.realized_volatility(read_data_set(spark, data_dir, "ticks"))


def ticks_asof_benchmark(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return every tick as-of joined to the prevailing price of the benchmark ``ticker``."""
    return intraday.ticks_asof_benchmark(
        read_data_set(spark, data_dir, "ticks"), ticker
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume bars of 10,000 shares each."""
    return intraday.volume_bars(read_data_set(spark, data_dir, "ticks"))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's hourly buy/sell order flow imbalance."""
    return intraday.compute_order_flow_imbalance(
        read_data_set(spark, data_dir, "ticks")
    )


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event each time a ticker's price has moved 0.5% since its previous event."""
    return price_moves.detect_price_moves(read_data_set(spark, data_dir, "ticks"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of each ticker's trade sizes."""
    return sketches.estimate_trade_size_quantiles(
        read_data_set(spark, data_dir, "ticks")
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five-minute sketches and estimate distinct ticker counts per slot, hour and day."""
    warehouse = Warehouse.in_scratch(spark)
    tick_archive.store_activity_sketches(
        warehouse, read_data_set(spark, data_dir, "ticks")
    )
    return sketches.estimate_active_tickers(
        warehouse.table(tick_archive.ACTIVITY_SKETCHES).read()
    )


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's most frequent tickers (heavy hitters), with approximate tick counts."""
    return sketches.estimate_busiest_tickers(read_data_set(spark, data_dir, "ticks"))

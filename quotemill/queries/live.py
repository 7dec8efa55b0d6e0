"""Queries that run a streaming job over a recorded log and return its stored output.

Order-sensitive jobs replay the log in arrival order. The others stream directly from the source
files. ``deliveries`` requests a replay in that many micro-batches, which never changes the
result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quotemill.operators.baskets import basket_members
from quotemill.operators.messages import TICK_FIELDS, decode_messages
from quotemill.operators.quotes import PriorCloses
from quotemill.operators.tick_checks import build_subscription_report
from quotemill.plans.dashboard import poll_chart
from quotemill.queries import DEFAULT_TICKER
from quotemill.sources.archive import (
    read_data_set,
    read_for_parsing,
    stream_for_parsing,
)
from quotemill.sources.topics import FolderTopic
from quotemill.storage.scratch import (
    checkpoint,
    new_scratch_path,
    checkpoint_to_parquet,
)
from quotemill.storage.warehouse import LIVE_QUOTES, MINUTE_CANDLES, Warehouse
from quotemill.streaming import activity, block_impact, marking, metrics, timely
from quotemill.streaming.consumer import start_consumer
from quotemill.streaming.producer import start_producer
from quotemill.streaming.recovery import replay_with_restart
from quotemill.streaming.replay import (
    StreamJob,
    iter_replay_streams,
    replay_continuously,
    replay_incrementally,
)
from quotemill.streaming.runner import StreamRunner, await_streams


def publish_ticks(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Run the producer on the feed frames, then decode and return the published messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    job = partial(start_producer, topic=topic)
    _run_in_any_order(
        job, Warehouse.in_scratch(spark), data_dir, deliveries, "feed_frames"
    )
    return decode_messages(topic.read_messages(spark)).selectExpr(
        "msg_id AS frame_id", "position", "msg_key", "payload", *TICK_FIELDS
    )


def subscribe_feed(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Run the producer for all watchlist tickers and return published and filtered-out counts."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    members = basket_members(read_data_set(spark, data_dir, "watchlists"))
    subscriptions = checkpoint_to_parquet(members.select("ticker").distinct())
    job = partial(start_producer, topic=topic, subscriptions=subscriptions)
    _run_in_any_order(
        job, Warehouse.in_scratch(spark), data_dir, deliveries, "feed_frames"
    )
    frames = read_for_parsing(spark, data_dir, "feed_frames")
    return build_subscription_report(frames, topic.read_messages(spark), subscriptions)


def feed_to_candles(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Stream the feed frames through the producer, topic and consumer, and return the candles."""
    runner = StreamRunner(Warehouse.in_scratch(spark), drain=True)
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    frames = read_for_parsing(spark, data_dir, "feed_frames")
    for feed in iter_replay_streams(frames, runner.trigger_ms, deliveries):
        await_streams(start_producer(feed, runner, topic))
        await_streams(start_consumer(topic.stream_messages(spark), runner))
    return runner.warehouse.table(MINUTE_CANDLES).read()


def stream_candles(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Run the consumer starting from the stored candles and return the final candles."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(MINUTE_CANDLES).replace(
        read_data_set(spark, data_dir, "stored_candles")
    )
    job = partial(start_consumer, outputs=[MINUTE_CANDLES])
    _run_in_arrival_order(job, warehouse, data_dir, deliveries)
    return warehouse.table(MINUTE_CANDLES).read()


def stream_live_quotes(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Run the consumer starting from the stored quotes and return the final quotes."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(LIVE_QUOTES).replace(
        read_data_set(spark, data_dir, "stored_quotes")
    )
    job = partial(start_consumer, outputs=[LIVE_QUOTES])
    _run_in_arrival_order(job, warehouse, data_dir, deliveries)
    return warehouse.table(LIVE_QUOTES).read().drop("updated_at")


def restart_tick_stream(
    spark: SparkSession,
    data_dir: str,
    deliveries: int | None = None,
    stop_at_batch: int = 0,
) -> DataFrame:
    """Run the consumer through a failure and restart, and summarize both its tables per ticker."""
    warehouse = Warehouse.in_scratch(spark)
    messages = read_for_parsing(spark, data_dir, "tick_messages")
    replay_with_restart(
        messages, StreamRunner(warehouse, drain=True), stop_at_batch, deliveries
    )
    candle_stats = (
        warehouse.table(MINUTE_CANDLES)
        .read()
        .groupBy("ticker")
        .agg(
            count("*").alias("candles"),
            F.sum("tick_count").alias("tick_count"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
    )
    quotes = warehouse.table(LIVE_QUOTES).read()
    return candle_stats.join(
        quotes.select("ticker", "price", "prev_price", "quote_ts"), "ticker", "full"
    )


def nonstop_tick_consumer(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Run the consumer continuously while its tables are compacted, and return the final candles.

    Each candle includes its ticker's final ``quote_price``.
    """
    warehouse = Warehouse.in_scratch(spark)
    candles = warehouse.table(MINUTE_CANDLES)
    quotes = warehouse.table(LIVE_QUOTES)
    candles.replace(read_data_set(spark, data_dir, "stored_candles"))
    quotes.replace(read_data_set(spark, data_dir, "stored_quotes"))

    def compact_tables() -> None:
        candles.compact()
        quotes.compact()

    messages = read_for_parsing(spark, data_dir, "tick_messages")
    runner = StreamRunner(warehouse, paced=False)
    replay_continuously(start_consumer, messages, runner, compact_tables, deliveries)
    prices = quotes.read().selectExpr("ticker", "price AS quote_price")
    return candles.read().join(prices, "ticker", "left")


def poll_live_chart(
    spark: SparkSession,
    data_dir: str,
    deliveries: int | None = None,
    ticker: str = DEFAULT_TICKER,
) -> DataFrame:
    """Read a ticker's latest 60 closes from the live table before and after the consumer runs."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(MINUTE_CANDLES).replace(
        read_data_set(spark, data_dir, "stored_candles")
    )
    before_df = checkpoint(
        poll_chart(warehouse, ticker).select(lit("before").alias("poll"), "*")
    )
    job = partial(start_consumer, outputs=[MINUTE_CANDLES])
    _run_in_arrival_order(job, warehouse, data_dir, deliveries)
    return before_df.union(poll_chart(warehouse, ticker).select(lit("after"), "*"))


def stream_trigger_metrics(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return metrics for each five-second trigger of the tick stream."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_any_order(metrics.start_trigger_metrics, warehouse, data_dir, deliveries)
    return warehouse.table(metrics.TRIGGER_METRICS).read()


def stream_closed_candles(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return the minute candles finalized by the end of the log."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_arrival_order(timely.start_closed_candles, warehouse, data_dir, deliveries)
    return warehouse.table(timely.CLOSED_CANDLES).read()


def stream_trade_order_candles(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return live minute candles with open and close by event time, including all late ticks."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_any_order(
        activity.start_trade_order_candles, warehouse, data_dir, deliveries
    )
    return activity.read_trade_order_candles(warehouse)


def stream_dedup_ticks(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return deduplicated ticks, keeping the id of each tick's first arrival."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_arrival_order(timely.start_tick_dedup, warehouse, data_dir, deliveries)
    return warehouse.table(timely.DISTINCT_TICKS).read()


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return each ticker's VWAP and price range over five-minute windows sliding every minute."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_any_order(activity.start_sliding_vwap, warehouse, data_dir, deliveries)
    return activity.read_sliding_vwap(warehouse)


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return each ticker's trading bursts, separated by inactivity gaps."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_any_order(activity.start_trading_bursts, warehouse, data_dir, deliveries)
    return activity.read_trading_bursts(warehouse)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return each day's first tick more than 2% from the prior daily close, in each direction."""
    warehouse = Warehouse.in_scratch(spark)
    closes = PriorCloses(read_data_set(spark, data_dir, "daily_prices"))
    job = partial(marking.start_price_alerts, closes=closes)
    _run_in_arrival_order(job, warehouse, data_dir, deliveries)
    return warehouse.table(marking.PRICE_ALERTS).read()


def stream_basket_moves(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return each watchlist's mean live price change from the prior daily closes."""
    warehouse = Warehouse.in_scratch(spark)
    closes = PriorCloses(read_data_set(spark, data_dir, "daily_prices"))
    members = checkpoint_to_parquet(
        basket_members(read_data_set(spark, data_dir, "watchlists"))
    )
    job = partial(marking.start_basket_moves, closes=closes, members=members)
    _run_in_any_order(job, warehouse, data_dir, deliveries)
    return warehouse.table(marking.BASKET_MOVES).read().filter("members_quoted > 0")


def stream_block_impact(
    spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> DataFrame:
    """Return each block trade with the price change over the next ten seconds."""
    warehouse = Warehouse.in_scratch(spark)
    _run_in_arrival_order(
        block_impact.start_block_impact, warehouse, data_dir, deliveries
    )
    return warehouse.table(block_impact.BLOCK_IMPACT).read().drop("ts", "position")


def _run_in_arrival_order(
    job: StreamJob,
    warehouse: Warehouse,
    data_dir: str,
    deliveries: int | None,
    source_name: str = "tick_messages",
) -> None:
    source_df = read_for_parsing(warehouse.spark, data_dir, source_name)
    replay_incrementally(
        job, source_df, StreamRunner(warehouse, drain=True), deliveries
    )


def _run_in_any_order(
    job: StreamJob,
    warehouse: Warehouse,
    data_dir: str,
    deliveries: int | None,
    source_name: str = "tick_messages",
) -> None:
    if deliveries:
        _run_in_arrival_order(job, warehouse, data_dir, deliveries, source_name)
    else:
        stream = stream_for_parsing(warehouse.spark, data_dir, source_name)
        await_streams(job(stream, StreamRunner(warehouse, drain=True)))

"""Per-trigger metrics for the tick stream, stored in a table for monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_subtract
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import (
    MINUTE_MS,
    floor_to,
    ms_to_timestamp,
    timestamp_to_ms,
)
from quotemill.operators.messages import decode_messages, with_trigger
from quotemill.storage.table import MicroBatch, TableSpec
from quotemill.streaming.recent import hourly_partition_from_ms, read_between
from quotemill.streaming.runner import StreamRunner

TRIGGER_ACTIVITY = TableSpec(
    "realtime.trigger_activity",
    "trigger bigint, ticker string, minute bigint, messages bigint, max_delay_ms bigint",
    partition_by=hourly_partition_from_ms("trigger"),
)
TRIGGER_METRICS = TableSpec(
    "realtime.trigger_metrics",
    "trigger_start timestamp_ntz, message_count bigint, rejected_count bigint, "
    "ticker_count bigint, candle_count bigint, max_delay_ms bigint",
    key=("trigger_start",),
    partition_by="date(trigger_start)",
)


def start_trigger_metrics(
    messages: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Record exact message, rejection, ticker and candle counts and the maximum delay per trigger.

    Distinct counts are not additive, and a trigger interval can span two batches. Each batch
    therefore logs the candles it affected and recomputes its triggers' metrics from that log.
    """
    activity_table = runner.warehouse.table(TRIGGER_ACTIVITY).create()
    metrics_table = runner.warehouse.table(TRIGGER_METRICS).create()

    def process_batch(decoded: DataFrame, batch: MicroBatch) -> None:
        batch_activity = decoded.groupBy("trigger", "ticker", "minute").agg(
            count("*").alias("messages"), F.max("delay_ms").alias("max_delay_ms")
        )
        activity_table.append(batch_activity, batch)
        bounds = decoded.agg(F.min("trigger"), F.max("trigger")).first()
        metrics_table.upsert(
            _compute_trigger_metrics(read_between(activity_table, "trigger", *bounds)),
            batch,
        )

    decoded = with_trigger(decode_messages(messages), runner.trigger_ms).select(
        "trigger",
        "ticker",
        floor_to("ts", MINUTE_MS).alias("minute"),
        try_subtract(timestamp_to_ms("received_at"), "ts").alias("delay_ms"),
    )
    return [runner.for_each_batch(decoded, TRIGGER_METRICS.name, process_batch)]


def _compute_trigger_metrics(activity: DataFrame) -> DataFrame:
    return activity.groupBy(ms_to_timestamp("trigger").alias("trigger_start")).agg(
        F.sum("messages").alias("message_count"),
        expr("sum(if(ticker IS NULL, messages, 0))").alias("rejected_count"),
        count_distinct("ticker").alias("ticker_count"),
        count_distinct("ticker", "minute").alias("candle_count"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )

"""Streams that bound their state with a watermark and route late ticks to side outputs.

If event times are within a tolerance of arrival times and arrivals are in order, no tick can be
more than twice the tolerance behind the latest, so the watermark drops no on-time tick. However,
a file or Kafka partition can lag. Every tick is therefore either processed or written to a side
output: as ``untimely`` if it is outside the tolerance, or as ``behind_watermark`` if the watermark
has already passed it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    min_by,
    timestamp_millis,
    unix_millis,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import MINUTE_MS, floor_to, ms_to_timestamp
from quotemill.operators.candles import tick_ohlc_aggregates
from quotemill.operators.messages import (
    TICK_FIELDS,
    get_accepted_ticks,
    arrived_within,
    decode_messages,
    message_sort_key,
)
from quotemill.schemas import CANDLES
from quotemill.session import run_concurrently
from quotemill.storage.table import MicroBatch, TableSpec
from quotemill.storage.warehouse import hourly_partition
from quotemill.streaming.recent import hourly_partition_from_ms
from quotemill.streaming.runner import StreamRunner

_TICK_SCHEMA = "msg_id bigint, ticker string, price double, volume bigint, ts bigint"


def side_output(name: str) -> TableSpec:
    """Build the spec for a side output table of rejected ticks, each with a ``reason``."""
    schema = f"{_TICK_SCHEMA}, position int, received_at timestamp_ntz, reason string"
    return TableSpec(name, schema, partition_by="date(received_at)")


CLOSED_CANDLES = TableSpec(
    "realtime.closed_candles", CANDLES, partition_by=hourly_partition("minute_ts")
)
UNTIMELY_TICKS = side_output("realtime.untimely_ticks")
DISTINCT_TICKS = TableSpec(
    "realtime.distinct_ticks", _TICK_SCHEMA, partition_by=hourly_partition_from_ms("ts")
)
UNCHECKED_TICKS = side_output("realtime.unchecked_ticks")


def start_closed_candles(
    messages: DataFrame, runner: StreamRunner, tolerance_ms: int = MINUTE_MS
) -> list[StreamingQuery]:
    """Build minute candles in event-time order and append each once the watermark closes it."""
    ticks = _parse_ticks_with_timeliness(messages, tolerance_ms)
    candles = (
        _with_watermark(ticks, 2 * tolerance_ms)
        .groupBy("ticker", window("event_time", "1 minute").alias("minute_ts"))
        .agg(
            *tick_ohlc_aggregates(message_sort_key("ts")),
            count("*").cast("int").alias("tick_count"),
        )
        .withColumn("minute_ts", ms_to_timestamp(unix_millis("minute_ts.start")))
    )
    minute_end = floor_to("ts", MINUTE_MS) + MINUTE_MS
    return _start(
        runner, candles, CLOSED_CANDLES, ticks, UNTIMELY_TICKS, minute_end, "append"
    )


def start_tick_dedup(
    messages: DataFrame, runner: StreamRunner, tolerance_ms: int = 10 * MINUTE_MS
) -> list[StreamingQuery]:
    """Deduplicate ticks, appending each once with the message ID of its first arrival.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. An aggregation selects the
    earliest instead, and emits it only if all occurrences so far are from the current batch.
    """
    ticks = _parse_ticks_with_timeliness(messages, tolerance_ms)
    # Add 1 ms because a tick exactly on the watermark would count as late.
    deduped = (
        _with_watermark(ticks, 2 * tolerance_ms + 1)
        .withColumns(
            {"volume": zeroifnull("volume"), "batch_time": current_timestamp()}
        )
        .groupBy("event_time", *TICK_FIELDS)
        .agg(
            min_by("msg_id", message_sort_key("received_at")).alias("msg_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
    )
    return _start(
        runner, deduped, DISTINCT_TICKS, ticks, UNCHECKED_TICKS, col("ts"), "update"
    )


def _start(
    runner: StreamRunner,
    results: DataFrame,
    result_spec: TableSpec,
    ticks: DataFrame,
    side_spec: TableSpec,
    late_cutoff_ms: Column,
    output_mode: str,
) -> list[StreamingQuery]:
    """Write results and rejected ticks from a single query so that they share a watermark.

    Args:
        late_cutoff_ms: The watermark, in epoch milliseconds, at which a tick becomes late for
            ``results``.
    """
    result_table, side_table = (
        runner.warehouse.table(spec).create() for spec in (result_spec, side_spec)
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_late = late_cutoff_ms <= runner.late_limit_ms(result_spec.name, batch)
        reason = when(~col("timely"), "untimely").when(is_late, "behind_watermark")
        tagged_ticks = batch_df.filter("timely IS NOT NULL").withColumn(
            "reason", reason
        )
        run_concurrently(
            runner.warehouse.spark,
            lambda: result_table.append(batch_df.filter("timely IS NULL"), batch),
            lambda: side_table.append(tagged_ticks.filter("reason IS NOT NULL"), batch),
        )

    combined = results.unionByName(ticks, allowMissingColumns=True)
    return [
        runner.for_each_batch(combined, result_spec.name, process_batch, output_mode)
    ]


def _parse_ticks_with_timeliness(messages: DataFrame, tolerance_ms: int) -> DataFrame:
    ticks = get_accepted_ticks(decode_messages(messages))
    return ticks.withColumn("timely", arrived_within(tolerance_ms))


def _with_watermark(ticks: DataFrame, delay_ms: int) -> DataFrame:
    on_time = ticks.filter("timely").withColumn("event_time", timestamp_millis("ts"))
    return on_time.withWatermark("event_time", f"{delay_ms} milliseconds")

"""Batch maintenance of the streaming pipeline: topic archival, candle backfill and compaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from quotemill import schemas
from quotemill.functions.times import (
    DAY_MS,
    MINUTE_MS,
    ms_to_timestamp,
    timestamp_to_ms,
)
from quotemill.operators import candles, messages, sketches
from quotemill.operators.ticks import filter_complete_ticks
from quotemill.session import cached
from quotemill.storage.table import TableSpec
from quotemill.storage.warehouse import Warehouse, hourly_partition

# Partitioned by status: "ok" holds the typed ticks, and the others hold quarantined messages.
DECODED_MESSAGES = TableSpec(
    "realtime.decoded_messages",
    "msg_id bigint, status string, ticker string, price double, volume bigint, ts bigint, "
    "event_time timestamp_ntz, received_at timestamp_ntz, payload string",
    partition_by="status",
)
# Topic ticks use their message's id and position, which may collide with an imported tick's.
TICK_ARCHIVE = TableSpec(
    "core.ticks",
    f"{schemas.TICKS}, from_topic boolean, position int",
    partition_by="date(received_at)",
)
_ARCHIVE_KEY = ["from_topic", "tick_id", "position"]
BACKFILLED_CANDLES = TableSpec(
    "core.minute_candles",
    schemas.CANDLES,
    key=schemas.CANDLE_KEY,
    partition_by="date(minute_ts)",
)
CANDLE_LOG = TableSpec(
    "realtime.candle_log",
    "ticker string, minute_ts timestamp_ntz, trigger_start timestamp_ntz, "
    f"{schemas.OHLC}, tick_count int, folded boolean",
    partition_by=hourly_partition("minute_ts"),
)
ACTIVITY_SKETCHES = TableSpec(
    "analytics.activity_sketches",
    "slot_start timestamp_ntz, tick_count bigint, tickers binary",
    key=("slot_start",),
    partition_by="date(slot_start)",
)


def store_decoded_messages(warehouse: Warehouse, topic: DataFrame) -> None:
    """Decode and store a topic's messages in one pass, keeping payloads only for rejected ones."""
    decoded_df = messages.clear_accepted_payloads(messages.decode_messages(topic))
    warehouse.table(DECODED_MESSAGES).replace(
        decoded_df.withColumn("event_time", ms_to_timestamp("ts"))
    )


def import_ticks(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Append decoded ticks from an external source to the archive, skipping existing ones."""
    _append_new_ticks(warehouse, _mark_as_imported(ticks))


def archive_messages(warehouse: Warehouse, topic: DataFrame) -> None:
    """Append the topic's ticks to the archive. Tolerates overlapping runs and message expiry."""
    ticks = messages.decode_valid_ticks(topic).withColumnRenamed("msg_id", "tick_id")
    source_cols = {"from_topic": lit(True), "position": zeroifnull("position")}
    _append_new_ticks(warehouse, ticks.withColumns(source_cols))


def backfill_candles(
    warehouse: Warehouse, ticks: DataFrame | None = None, day: date | None = None
) -> None:
    """Rebuild candles in event-time order for ``day``, or for every day with ticks.

    Other days are unchanged. ``ticks`` defaults to the archive. On timestamp ties, imported ticks
    sort first.
    """
    ticks = (
        warehouse.table(TICK_ARCHIVE).read()
        if ticks is None
        else _mark_as_imported(ticks)
    )
    if day:
        start_ms = (day - date(1970, 1, 1)).days * DAY_MS
        ticks = ticks.filter(col("ts").between(start_ms, start_ms + DAY_MS - 1))
    candles_df = candles.build_minute_candles(
        filter_complete_ticks(ticks), struct("ts", *_ARCHIVE_KEY)
    )
    requested_partitions = [day.isoformat()] if day else []
    warehouse.table(BACKFILLED_CANDLES).replace_partitions(
        candles_df, requested_partitions
    )


def rebuild_candle_log(warehouse: Warehouse, topic: DataFrame, trigger_ms: int) -> None:
    """Rebuild the candle log with one partial candle per ticker, minute and trigger."""
    ticks = messages.with_trigger(messages.decode_valid_ticks(topic), trigger_ms)
    partial_candles = candles.build_minute_candles(
        ticks, messages.message_sort_key("ts"), also_by=["trigger"]
    )
    metadata_cols = {"trigger_start": ms_to_timestamp("trigger"), "folded": lit(False)}
    warehouse.table(CANDLE_LOG).replace(partial_candles.withColumns(metadata_cols))


def compact_candle_log(warehouse: Warehouse, keep_minutes: int = 10) -> None:
    """Compact partial candles from more than ``keep_minutes`` before the latest trigger.

    Only the affected hourly partitions are rewritten. They are replaced in one atomic commit, so
    an interruption leaves the log unchanged.
    """
    table = warehouse.table(CANDLE_LOG)
    # Parquet statistics let this filter skip fully compacted partitions.
    uncompacted_df = table.read().filter("NOT folded")
    trigger_start_ms = timestamp_to_ms("trigger_start")
    (cutoff_ms,) = uncompacted_df.agg(
        F.max(trigger_start_ms) - keep_minutes * MINUTE_MS
    ).first()
    if partitions := table.partitions_of(
        uncompacted_df.filter(trigger_start_ms < cutoff_ms)
    ):
        table.replace_partitions(
            candles.compact_partial_candles(table.read(partitions), cutoff_ms)
        )


def store_activity_sketches(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Overwrite the five-minute activity sketches for every day present in ``ticks``."""
    warehouse.table(ACTIVITY_SKETCHES).replace_partitions(
        sketches.build_activity_sketches(ticks)
    )


def _mark_as_imported(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns({"from_topic": lit(False), "position": lit(0)})


def _append_new_ticks(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Append ticks whose key is not yet archived, checking only their arrival-date partitions."""
    archive = warehouse.table(TICK_ARCHIVE).create()
    if not archive.partitions():
        return archive.append(ticks)
    with cached(ticks):
        archive.append(
            ticks.join(archive.read(archive.partitions_of(ticks)), _ARCHIVE_KEY, "anti")
        )

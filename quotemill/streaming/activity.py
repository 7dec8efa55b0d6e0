"""Streaming aggregations that accept arbitrarily late ticks.

Without a watermark, Spark's state store would grow without bound. These streams keep their state
in tables instead: each micro-batch appends partial aggregates, which are merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    ms_to_timestamp,
)
from quotemill.operators.messages import decode_valid_ticks
from quotemill.storage.table import TableSpec
from quotemill.storage.warehouse import Warehouse, hourly_partition
from quotemill.streaming.recent import hourly_partition_from_ms
from quotemill.streaming.runner import StreamRunner

BURST_GAP_MS = 30 * SECOND_MS


def _merge_totals(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("ticker", "period_start").agg(
        *(F.sum(name).alias(name) for name in ("tick_count", "volume", "turnover")),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )


def _merge_intervals(
    pieces: DataFrame, stretch: Sequence[str] = ("slot",)
) -> DataFrame:
    return pieces.groupBy("ticker", *stretch).agg(
        *(F.min(name).alias(name) for name in ("first_tick", "low")),
        *(F.max(name).alias(name) for name in ("last_tick", "high")),
        F.sum("tick_count").alias("tick_count"),
    )


def _make_slot_table_spec(name: str) -> TableSpec:
    tick_type = "struct<ts: bigint, msg_id: bigint, position: int, price: double>"
    return TableSpec(
        name,
        f"ticker string, slot bigint, first_tick {tick_type}, last_tick {tick_type}, high double, "
        "low double, tick_count bigint",
        key=("ticker", "slot"),
        partition_by=hourly_partition_from_ms("slot"),
        fold=_merge_intervals,
    )


MINUTE_SLOTS = _make_slot_table_spec("realtime.minute_slots")
BURST_SLOTS = _make_slot_table_spec("realtime.burst_slots")
SLIDING_TOTALS = TableSpec(
    "realtime.sliding_totals",
    "ticker string, period_start timestamp_ntz, tick_count bigint, volume bigint, "
    "turnover double, high double, low double",
    key=("ticker", "period_start"),
    partition_by=hourly_partition("period_start"),
    fold=_merge_totals,
)


def start_sliding_vwap(
    messages: DataFrame, runner: StreamRunner, minutes: int = 5
) -> list[StreamingQuery]:
    """Maintain per-ticker totals over windows of ``minutes`` that slide by one minute."""

    def aggregate_by_window(ticks: DataFrame) -> DataFrame:
        # Pre-aggregate by minute to avoid exploding every tick into each overlapping window.
        minute = col("period_start")
        starts = array(
            *(ms_to_timestamp(minute - lag * MINUTE_MS) for lag in range(minutes))
        )
        exploded = _merge_totals(ticks).withColumn(
            "period_start", explode(array_compact(starts))
        )
        return _merge_totals(exploded)

    trades = (
        decode_valid_ticks(messages)
        .filter("price > 0 AND volume > 0")
        .select(
            "ticker",
            floor_to("ts", MINUTE_MS).alias("period_start"),
            lit(1).alias("tick_count"),
            "volume",
            (col("price") * col("volume")).alias("turnover"),
            col("price").alias("high"),
            col("price").alias("low"),
        )
    )
    return [runner.append_to_table(trades, SLIDING_TOTALS, aggregate_by_window)]


def read_sliding_vwap(warehouse: Warehouse) -> DataFrame:
    """Return the VWAP and price range of each window, including windows that are still open."""
    totals = warehouse.table(SLIDING_TOTALS).read()
    return totals.selectExpr(
        "ticker",
        "period_start",
        "tick_count",
        "volume",
        "turnover / volume AS vwap",
        "high",
        "low",
    )


def start_trade_order_candles(
    messages: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Maintain minute candles, ordering ticks by event time rather than by arrival."""
    return _start_slot_aggregation(messages, runner, MINUTE_SLOTS, MINUTE_MS)


def read_trade_order_candles(warehouse: Warehouse) -> DataFrame:
    """Return minute candles equivalent to a backfill of all ticks received so far."""
    slots = (
        warehouse.table(MINUTE_SLOTS)
        .read()
        .withColumn("minute_ts", ms_to_timestamp("slot"))
    )
    return slots.selectExpr(
        "ticker",
        "minute_ts",
        "first_tick.price AS open",
        "high",
        "low",
        "last_tick.price AS close",
        "int(tick_count) AS tick_count",
    )


def start_trading_bursts(
    messages: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Maintain each ticker's first and last tick per 30-second slot.

    A gap within a slot cannot exceed the session gap, so bursts always consist of whole slots.
    """
    return _start_slot_aggregation(messages, runner, BURST_SLOTS, BURST_GAP_MS)


def read_trading_bursts(warehouse: Warehouse) -> DataFrame:
    """Sessionize each ticker's trades into bursts separated by gaps of over 30 seconds.

    Each day (2,880 slots) is sessionized first. Only bursts near midnight, at most two per day,
    are then merged across days.
    """
    slots = (
        warehouse.table(BURST_SLOTS).read().withColumn("day", floor_to("slot", DAY_MS))
    )
    daily_bursts = _sessionize_intervals(slots, "day")
    near_midnight = expr(
        f"first_tick.ts < day + {BURST_GAP_MS} OR last_tick.ts >= day + {DAY_MS - BURST_GAP_MS}"
    )
    # Bursts away from midnight need no merging, so each gets its own window partition.
    keyed_bursts = daily_bursts.withColumn(
        "alone", when(~near_midnight, col("first_tick.ts"))
    )
    return _sessionize_intervals(keyed_bursts, "alone").select(
        "ticker",
        ms_to_timestamp("first_tick.ts").alias("first_ts"),
        ms_to_timestamp("last_tick.ts").alias("last_ts"),
        col("first_tick.price").alias("open"),
        col("last_tick.price").alias("close"),
        "tick_count",
    )


def _sessionize_intervals(intervals: DataFrame, partition_col: str) -> DataFrame:
    window = Window.partitionBy("ticker", partition_col).orderBy("first_tick")
    gap_ms = col("first_tick.ts") - F.lag("last_tick.ts").over(window)
    with_burst_ids = intervals.withColumn(
        "starts_burst", gap_ms > BURST_GAP_MS
    ).withColumn("burst", count_if("starts_burst").over(window))
    return _merge_intervals(with_burst_ids, [partition_col, "burst"])


def _start_slot_aggregation(
    messages: DataFrame, runner: StreamRunner, spec: TableSpec, slot_ms: int
) -> list[StreamingQuery]:
    tick = struct("ts", "msg_id", "position", "price")

    def aggregate_by_slot(ticks: DataFrame) -> DataFrame:
        return ticks.groupBy("ticker", floor_to("ts", slot_ms).alias("slot")).agg(
            F.min(tick).alias("first_tick"),
            F.max(tick).alias("last_tick"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            count("*").alias("tick_count"),
        )

    return [
        runner.append_to_table(decode_valid_ticks(messages), spec, aggregate_by_slot)
    ]

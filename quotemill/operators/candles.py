"""One-minute candles: aggregation from ticks, merging of partial candles, rollups and gap filling.

Open and close use ``min_by`` and ``max_by`` rather than window functions. This allows map-side
partial aggregation, so even a high-volume ticker shuffles only one row per task and minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_add,
    when,
    zeroifnull,
)

from quotemill.functions.times import (
    MINUTE_MS,
    floor_to,
    ms_to_timestamp,
    timestamp_to_ms,
)
from quotemill.schemas import CANDLE_KEY

CANDLE_PRICES = ("open", "high", "low", "close")


def tick_ohlc_aggregates(sort_key: Column) -> list[Column]:
    """Return OHLC aggregate expressions for ticks ordered by ``sort_key``."""
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
    ]


def bar_ohlc_aggregates(time_col: str) -> list[Column]:
    """Return OHLC aggregate expressions for bars ordered by ``time_col``, ignoring nulls."""
    return [
        min_by("open", when(isnotnull("open"), col(time_col))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", when(isnotnull("close"), col(time_col))).alias("close"),
    ]


def build_minute_candles(
    ticks: DataFrame, sort_key: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ticks into candles by ticker, minute of ``ts`` and any ``also_by`` columns."""
    return (
        ticks.groupBy("ticker", floor_to("ts", MINUTE_MS).alias("minute_ts"), *also_by)
        .agg(
            *tick_ohlc_aggregates(sort_key), count("*").cast("int").alias("tick_count")
        )
        .withColumn("minute_ts", ms_to_timestamp("minute_ts"))
    )


def merge_partial_candles(partial_candles: DataFrame, arrival_col: str) -> DataFrame:
    """Merge partial candles with the same key, ordered by ``arrival_col``.

    The open comes from the first partial, even if null, and the close from the last, even if its
    trades are older. High and low are the overall maximum and minimum. Tick counts are summed, and
    the total is null if any count is null.
    """
    return partial_candles.groupBy(*CANDLE_KEY).agg(
        *_candle_merge_aggregates(arrival_col)
    )


def compact_partial_candles(candle_log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compact each candle's partials from triggers before the cutoff into one ``folded`` row."""
    recent_trigger = when(
        timestamp_to_ms("trigger_start") >= cutoff_ms, col("trigger_start")
    )
    return (
        candle_log.groupBy(*CANDLE_KEY, recent_trigger.alias("recent"))
        .agg(
            F.max("trigger_start").alias("last_trigger"),
            *_candle_merge_aggregates("trigger_start"),
        )
        .withColumnRenamed("last_trigger", "trigger_start")
        .withColumn("folded", isnull("recent"))
        .drop("recent")
    )


def merge_live_candles(finalized: DataFrame, live: DataFrame) -> DataFrame:
    """Merge finalized and live candles, keeping one per key.

    On conflict, the live candle is kept if it has a higher tick count or either count is null.
    """
    candle = struct(*CANDLE_PRICES, "tick_count").alias("candle")
    combined = finalized.select(*CANDLE_KEY, candle, lit(False).alias("live")).union(
        live.select(*CANDLE_KEY, candle, lit(True))
    )
    tick_count = col("candle.tick_count")
    priority = struct(col("live") & tick_count.isNull(), tick_count, ~col("live"))
    deduplicated = combined.groupBy(*CANDLE_KEY).agg(
        max_by("candle", priority).alias("candle")
    )
    return deduplicated.select(*CANDLE_KEY, "candle.*")


def _candle_merge_aggregates(arrival_col: str) -> list[Column]:
    tick_count = when(count("tick_count") == count("*"), F.sum("tick_count"))
    return [
        min_by("open", arrival_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", arrival_col).alias("close"),
        tick_count.cast("int").alias("tick_count"),
    ]


def rollup_candles(
    candles: DataFrame, intervals: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Roll up minute candles to the given ``intervals`` (minutes), which must evenly divide a day."""
    bucket_start = floor_to("minute_ms", col("width_minutes") * MINUTE_MS)
    return (
        candles.withColumn("minute_ms", timestamp_to_ms("minute_ts"))
        .withColumn("width_minutes", explode(lit(list(intervals))))
        .groupBy("ticker", "width_minutes", bucket_start.alias("slot_start"))
        .agg(
            *bar_ohlc_aggregates("minute_ms"),
            F.sum("tick_count").alias("tick_count"),
            count("*").alias("candle_count"),
        )
        .withColumn("slot_start", ms_to_timestamp("slot_start"))
    )


def fill_candle_gaps(candles: DataFrame) -> DataFrame:
    """Forward-fill each ticker's intraday gaps with flat candles at the last known close."""
    # Each window partition (ticker and day) has at most 1,440 candles.
    day_window = Window.partitionBy("ticker", col("minute_ts").cast("date")).orderBy(
        "minute_ts"
    )
    missing_minutes = zeroifnull(expr(f"(next_ms - minute_ms) div {MINUTE_MS} - 1"))
    is_filled = col("step") > 0
    return (
        candles.withColumn("minute_ms", timestamp_to_ms("minute_ts"))
        .withColumns(
            {
                "next_ms": lead("minute_ms").over(day_window),
                "carried": last("close", ignorenulls=True).over(day_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), missing_minutes)))
        .select(
            "ticker",
            timestamp_add("MINUTE", "step", "minute_ts").alias("minute_ts"),
            *(
                when(is_filled, col("carried")).otherwise(col(name)).alias(name)
                for name in CANDLE_PRICES
            ),
            when(is_filled, 0).otherwise(col("tick_count")).alias("tick_count"),
            is_filled.alias("filled"),
        )
    )

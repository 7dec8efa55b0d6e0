"""Streaming data quality checks: feed health, late ticks, duplicates and price spikes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.numbers import percent_change
from quotemill.functions.times import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    ms_to_timestamp,
    timestamp_to_micros,
    timestamp_to_ms,
)
from quotemill.operators.messages import decode_frames, decode_messages, with_trigger
from quotemill.operators.ticks import (
    TRADE_ORDER,
    filter_complete_ticks,
    is_complete,
    trade_sort_key,
    segment_daily_ticks,
)
from quotemill.scaling.segments import SEGMENT_COLUMN, split_series
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint

_FRAME_KINDS = ("trade", "ping", "other", "malformed")


def feed_health(frames: DataFrame) -> DataFrame:
    """Count frames by kind and trades by validity per minute, with the longest gap between frames.

    Gaps are computed in stages so window partitions stay bounded regardless of data volume:
    between the milliseconds of a minute, between the minutes of a day, and then between days.
    """
    counts = {
        f"{kind}_frames": expr(
            f"count_if(kind = '{kind}' AND coalesce(position, 1) = 1)"
        )
        for kind in _FRAME_KINDS
    } | {
        "good_trades": count_if("is_trade"),
        "bad_trades": expr("count_if(position IS NOT NULL AND NOT is_trade)"),
    }
    gap_us = col("first_us") - col("previous_us")
    minute_window = Window.partitionBy("minute").orderBy("ms")
    millisecond_stats = (
        decode_frames(frames.withColumn("us", timestamp_to_micros("received_at")))
        .groupBy(expr("(us - pmod(us, 1000)) div 1000").alias("ms"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("us").alias("first_us"),
            F.max("us").alias("last_us"),
        )
        .withColumn("minute", floor_to("ms", MINUTE_MS))
        .withColumn("previous_us", lag("last_us").over(minute_window))
    )
    minute_stats = (
        millisecond_stats.groupBy("minute")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max(gap_us).alias("longest_us"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        .withColumn("day", floor_to("minute", DAY_MS))
    )
    minute_stats = checkpoint(minute_stats)
    previous_day_last_us = lag(F.max("last_us")).over(Window.orderBy("day"))
    day_boundaries = minute_stats.groupBy("day").agg(previous_day_last_us.alias("eve"))
    minute_stats = minute_stats.join(day_boundaries, "day").withColumn(
        "previous_us",
        coalesce(
            lag("last_us").over(Window.partitionBy("day").orderBy("minute")), "eve"
        ),
    )
    longest_gap_ms = floor(greatest("longest_us", gap_us, lit(0)) / 1_000)
    return minute_stats.select(
        ms_to_timestamp("minute").alias("minute_ts"),
        *counts,
        longest_gap_ms.alias("longest_silence_ms"),
    )


def build_subscription_report(
    frames: DataFrame, topic: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Reconcile each ticker's trades in the feed with its messages in the topic.

    Subscriptions without messages are included. ``withheld`` counts unpublished trades.
    """
    feed_trades = (
        decode_frames(frames)
        .filter("is_trade")
        .selectExpr("ticker", "'feed' AS seen_in")
    )
    published = decode_messages(topic).selectExpr("ticker", "'topic' AS seen_in", "ts")
    return (
        feed_trades.union(subscriptions.selectExpr("ticker", "'subscriptions'"))
        .unionByName(published, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            expr("bool_or(seen_in = 'subscriptions')").alias("subscribed"),
            F.count("ts").alias("published"),
            expr("count_if(seen_in = 'feed') - count(ts)").alias("withheld"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def late_tick_report(ticks: DataFrame, trigger_ms: int = 5 * SECOND_MS) -> DataFrame:
    """Return arrival delays and out-of-order tick counts for each ticker.

    A tick is out of order if a later trade arrived before it. If that trade is in a later minute,
    the tick also reopens a candle and is counted in ``into_past_minute``.
    """
    # ``ts`` is never converted to a timestamp here, so out-of-range values are included.
    ticks = ticks.filter("ticker IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL")
    arrivals = split_series(ticks, ["ticker"], ["received_at", "tick_id"])
    delay = col("delay")
    return (
        arrivals.with_max_before("frontier", "ts")
        .withColumn("delay", try_subtract(timestamp_to_ms("received_at"), "ts"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("tick_count"),
            count_if(col("ts") < col("frontier")).alias("out_of_order"),
            count_if(col("ts") < floor_to("frontier", MINUTE_MS)).alias(
                "into_past_minute"
            ),
            count_if(delay > trigger_ms).alias("over_trigger"),
            avg(delay).alias("mean_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def unusable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the archived ticks excluded from intraday metrics, with the ``reason``."""
    reason = (
        when(isnull("ticker"), "no_ticker")
        .when(isnull("price"), "no_price")
        .when(isnull("ts"), "no_ts")
        .otherwise("undatable")
    )
    return ticks.filter(~is_complete()).withColumn("reason", reason)


def detect_price_spikes(
    ticks: DataFrame, radius: int = 10, min_neighbours: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Return the ticks that deviate from their neighbours' median price by more than ``tolerance``.

    Neighbours are the ``radius`` ticks on either side within the ticker's day. Ticks whose
    neighbours cross a segment boundary are evaluated in a second window that contains only the
    ticks near boundaries: at most ``4 * radius`` per segment.
    """
    daily_series = segment_daily_ticks(
        filter_complete_ticks(ticks).select("ticker", *TRADE_ORDER, "price")
    )
    segment_window = daily_series.within.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(daily_series.within)
    boundary_distance = when(
        col(SEGMENT_COLUMN) > 0,
        least(row_number, F.count("*").over(segment_window) - row_number + 1),
    )
    near_boundary = col("from_end") <= 2 * radius
    crosses_boundary = col("from_end") <= radius
    median = col("median_price")
    is_spike = (median > 0) & (F.abs(col("price") - median) > tolerance * median)

    # The median lies between the neighbours' min and max, so skip the sort for ticks close to both.
    neighbours = _neighbour_prices(daily_series.within, radius)
    min_price = least(*neighbours)
    max_price = greatest(*neighbours)
    is_candidate = (
        greatest(col("price") - min_price, max_price - col("price"))
        > tolerance * min_price
    )
    candidates = daily_series.rows.withColumns(
        neighbours | {"from_end": boundary_distance}
    ).filter(is_candidate | near_boundary)
    first_pass = checkpoint(
        _with_median(candidates, neighbours, min_neighbours).filter(
            is_spike | near_boundary
        )
    )

    day_window = Window.partitionBy(*BAR_KEY).orderBy(*TRADE_ORDER)
    boundary_ticks = (
        first_pass.filter(near_boundary)
        .withColumns(_neighbour_prices(day_window, radius))
        .filter(crosses_boundary)
    )
    return (
        first_pass.filter(isnull("from_end") | ~crosses_boundary)
        .unionByName(_with_median(boundary_ticks, neighbours, min_neighbours))
        .filter(is_spike)
        .select(
            "tick_id",
            "ticker",
            "ts",
            "price",
            median,
            percent_change("price", median).alias("deviation_pct"),
        )
    )


def resent_ticks(ticks: DataFrame) -> DataFrame:
    """Return the duplicated trades in the archive, with their first and last arrival times.

    Duplicates have the same ticker, time, price and volume, with a null volume treated as 0.
    """
    return (
        filter_complete_ticks(ticks)
        .groupBy("ticker", "ts", "price", zeroifnull("volume").alias("volume"))
        .agg(
            F.count("*").alias("copies"),
            F.min("tick_id").alias("first_tick_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("copies > 1")
    )


def candle_corrections(ticks: DataFrame, trigger_ms: int = 5 * SECOND_MS) -> DataFrame:
    """Return the minute candles whose open or close a backfill would change.

    The streaming consumer processes ticks in trigger order, so a late tick can fail to set the
    open or wrongly overwrite the close. High, low and count are order-independent.
    """
    processing_order = struct("trigger", *TRADE_ORDER)
    return (
        with_trigger(filter_complete_ticks(ticks), trigger_ms)
        .groupBy("ticker", floor_to("ts", MINUTE_MS).alias("minute_ts"))
        .agg(
            min_by("price", processing_order).alias("live_open"),
            min_by("price", trade_sort_key()).alias("true_open"),
            max_by("price", processing_order).alias("live_close"),
            max_by("price", trade_sort_key()).alias("true_close"),
        )
        .filter("live_open <> true_open OR live_close <> true_close")
        .withColumn("minute_ts", ms_to_timestamp("minute_ts"))
    )


def _neighbour_prices(window: WindowSpec, radius: int) -> dict[str, Column]:
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return {
        f"near_{n}": lag("price", offset).over(window)
        for n, offset in enumerate(offsets)
    }


def _with_median(
    ticks: DataFrame, neighbours: Iterable[str], min_neighbours: int
) -> DataFrame:
    """Add ``median_price`` of the ``neighbours`` columns if ``min_neighbours`` or more are set."""
    ticks = with_columns_no_pushdown(
        ticks, ascending=sort_array(array_compact(array(*neighbours)))
    )
    size = F.size("ascending")
    lower, upper = (get("ascending", shiftright(n, 1)) for n in (size - 1, size))
    return ticks.withColumn(
        "median_price", when(size >= min_neighbours, (lower + upper) / 2)
    ).drop("ascending", *neighbours)

"""Intraday metrics computed from the tick archive.

Calculations that depend on the previous tick run on segments (:mod:`quotemill.scaling.segments`),
so a ticker's full day of ticks never has to be processed by a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    log,
    max_by,
    min_by,
    negative,
    nullifzero,
    row_number,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotemill.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    ms_to_date,
    ms_to_timestamp,
)
from quotemill.operators.candles import tick_ohlc_aggregates
from quotemill.operators.ticks import (
    TRADE_ORDER,
    filter_complete_ticks,
    filter_positive_price_ticks,
    trade_sort_key,
    segment_daily_ticks,
)
from quotemill.scaling.segments import SEGMENT_COLUMN, split_series
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint

_NON_NEGATIVE_VOLUME = "greatest(volume, 0)"


def downsample_chart(ticks: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Downsample to the first, last, lowest and highest tick per ticker and time bucket (M4).

    These four points preserve the shape of a line chart, and ``roles`` lists which of them each
    tick represents. Price ties are broken by the earliest tick.
    """
    tick = struct(*TRADE_ORDER, "price")
    role_aggs = {
        "first": F.min(tick),
        "last": F.max(tick),
        "low": min_by(tick, struct("price", *TRADE_ORDER)),
        "high": min_by(tick, struct(negative("price"), *TRADE_ORDER)),
    }
    tick_roles = concat_ws(
        ",", *(when(col(role) == col("tick"), role) for role in role_aggs)
    )
    return (
        filter_complete_ticks(ticks)
        .groupBy("ticker", floor_to("ts", bucket_minutes * MINUTE_MS).alias("slot"))
        .agg(*(agg_expr.alias(role) for role, agg_expr in role_aggs.items()))
        .withColumn("tick", explode(array_distinct(array(*role_aggs))))
        .select(
            "tick.tick_id",
            "ticker",
            ms_to_timestamp("slot").alias("slot_start"),
            "tick.ts",
            "tick.price",
            tick_roles.alias("roles"),
        )
    )


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build daily bars from ticks, for tickers and days that the price provider does not cover."""
    return (
        filter_positive_price_ticks(ticks)
        .groupBy("ticker", ms_to_date("ts").alias("trade_date"))
        .agg(
            *tick_ohlc_aggregates(trade_sort_key()),
            F.sum(expr(_NON_NEGATIVE_VOLUME)).alias("volume"),
            count("*").alias("tick_count"),
        )
    )


def daily_vwap_twap(ticks: DataFrame) -> DataFrame:
    """Return each ticker's daily turnover and its volume- and time-weighted average prices.

    TWAP weights each price by the time until the next tick that day. Null and negative volumes are
    treated as zero.
    """
    segmented = segment_daily_ticks(
        filter_positive_price_ticks(ticks).withColumn(
            "volume", expr(_NON_NEGATIVE_VOLUME)
        )
    )
    segment_stats = (
        segmented.rows.withColumn(
            "lasts", lead("ts").over(segmented.within) - col("ts")
        )
        .groupBy(*BAR_KEY, SEGMENT_COLUMN)
        .agg(
            count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            expr("sum(price * volume)").alias("turnover"),
            expr("sum(price * lasts)").alias("price_time"),
            expr("max(if(lasts IS NULL, price, NULL))").alias("last_price"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("gap", lead("first_ts").over(segmented.across) - col("last_ts"))
    )
    time_weighted_sum = expr(
        "sum(zeroifnull(price_time) + zeroifnull(last_price * gap))"
    )
    return segment_stats.groupBy(*BAR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("tick_count", "volume", "turnover")),
        try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
        try_divide(time_weighted_sum, F.max("last_ts") - F.min("first_ts")).alias(
            "twap"
        ),
    )


def realized_volatility(ticks: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Return daily realized volatility per ticker, from log returns between time bucket closes."""
    # Window partitions are bounded because a day has a fixed number of buckets.
    day_window = Window.partitionBy(*BAR_KEY).orderBy("slot")
    log_return = col("move")
    return (
        filter_positive_price_ticks(ticks)
        .groupBy("ticker", floor_to("ts", bucket_minutes * MINUTE_MS).alias("slot"))
        .agg(max_by("price", trade_sort_key()).alias("price"))
        .withColumn("trade_date", ms_to_date("slot"))
        .withColumn("move", log(col("price") / lag("price").over(day_window)))
        .groupBy(*BAR_KEY)
        .agg(
            count(log_return).alias("move_count"),
            (100 * sqrt(F.sum(log_return * log_return))).alias("realized_vol_pct"),
            (100 * F.max(F.abs(log_return))).alias("largest_move_pct"),
        )
    )


def volume_bars(ticks: DataFrame, shares_per_bar: int = 10_000) -> DataFrame:
    """Build volume bars per ticker and day; a large tick can leave gaps in ``bar_no``."""
    segmented = segment_daily_ticks(filter_complete_ticks(ticks).filter("volume > 0"))
    return (
        segmented.with_sum_before("traded", "volume")
        .groupBy(*BAR_KEY, expr(f"traded div {shares_per_bar:d}").alias("bar_no"))
        .agg(
            ms_to_timestamp(F.min("ts")).alias("start_ts"),
            ms_to_timestamp(F.max("ts")).alias("end_ts"),
            # Cumulative volume is strictly increasing, so it can serve as the sort key.
            *tick_ohlc_aggregates(col("traded")),
            F.sum("volume").alias("volume"),
            count("*").alias("tick_count"),
        )
    )


def compute_order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Estimate hourly buy and sell volume using the tick rule.

    An uptick is a buy, a downtick is a sell, and a zero tick inherits the previous tick's side.
    Ticks before the day's first price change are unclassified.
    """
    segmented = segment_daily_ticks(
        filter_positive_price_ticks(ticks).withColumn(
            "volume", expr(_NON_NEGATIVE_VOLUME)
        )
    )
    # Side is 1 for buys, -1 for sells and 0 for a segment's leading equal prices (resolved below).
    partial_volumes = (
        segmented.rows.withColumns(
            {
                "place": row_number().over(segmented.within),
                "step": signum(col("price") - lag("price").over(segmented.within)),
            }
        )
        .withColumn(
            "side", zeroifnull(last(nullifzero("step"), True).over(segmented.within))
        )
        .groupBy(
            *BAR_KEY, SEGMENT_COLUMN, floor_to("ts", HOUR_MS).alias("hour"), "side"
        )
        .agg(
            F.sum("volume").alias("volume"),
            F.max("place").alias("last_place"),
            max_by("price", "place").alias("price"),
        )
    )
    # Resolve side 0 by reapplying the tick rule to the few aggregated rows, ordered by last tick.
    day_window = Window.partitionBy(*BAR_KEY).orderBy(SEGMENT_COLUMN, "last_place")
    price_direction = signum(col("price") - lag("price").over(day_window))
    buy_volume, sell_volume, unclassified_volume = (
        expr(f"sum(if(side <=> {side}, volume, 0))") for side in ("1", "-1", "NULL")
    )
    return (
        partial_volumes.withColumn("step", price_direction)
        .withColumn("side", coalesce(nullifzero("side"), nullifzero("step")))
        .withColumn("side", last("side", ignorenulls=True).over(day_window))
        .groupBy(*BAR_KEY, ms_to_timestamp("hour").alias("hour_ts"))
        .agg(
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            unclassified_volume.alias("unsided_volume"),
            try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
                "imbalance"
            ),
        )
        .drop("trade_date")
    )


def ticks_asof_benchmark(
    ticks: DataFrame, benchmark: str, max_age_ms: int = MINUTE_MS
) -> DataFrame:
    """As-of join each non-benchmark tick to the latest benchmark price within ``max_age_ms``.

    To avoid a range join, all ticks are sorted together in time buckets of ``max_age_ms`` and the
    benchmark price is forward-filled. The last benchmark tick of each bucket is also carried over
    to the next bucket.
    """
    bucket_ms = max(max_age_ms, 1)
    bucketed_ticks = filter_positive_price_ticks(ticks).select(
        floor_to("ts", bucket_ms).alias("slot"),
        "ts",
        (col("ticker") != benchmark).alias("follows"),
        "tick_id",
        "ticker",
        "price",
    )
    carryover_ticks = checkpoint(
        bucketed_ticks.filter(col("ticker") == benchmark)
        .groupBy((col("slot") + bucket_ms).alias("slot"))
        .agg(F.max(struct(*bucketed_ticks.columns[1:])).alias("tick"))
        .select("slot", "tick.*")
    )
    segmented = split_series(
        bucketed_ticks.unionByName(carryover_ticks),
        ["slot"],
        ["ts", "follows", "tick_id"],
    )
    benchmark_quote = when(~col("follows"), struct(*TRADE_ORDER, "price"))
    age_ms = col("ts") - col("quote.ts")
    return (
        segmented.with_max_before("quote", benchmark_quote)
        .filter("follows")
        .withColumn("quote", when(age_ms <= max_age_ms, col("quote")))
        .select(
            "tick_id",
            "ticker",
            "ts",
            col("quote.price").alias("benchmark_price"),
            age_ms.alias("age_ms"),
            (col("price") / col("quote.price")).alias("price_ratio"),
        )
    )

"""Approximate tick statistics using sketches whose size is bounded regardless of data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from quotemill.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    fits_timestamp,
    floor_to,
    ms_to_timestamp,
    timestamp_to_ms,
)

SKETCH_MINUTES = 5
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_LG_CONFIG_K = 14


def estimate_trade_size_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 trade sizes per ticker, with rank error up to 1/``accuracy``."""
    quantiles = percentile_approx("volume", list(_QUANTILES.values()), accuracy)
    return (
        ticks.filter("ticker IS NOT NULL AND volume > 0")
        .groupBy("ticker")
        .agg(
            count("*").alias("tick_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_activity_sketches(ticks: DataFrame) -> DataFrame:
    """Return a tick count and a HyperLogLog sketch of the tickers for each five-minute bucket."""
    return (
        _filter_timestamped_ticks(ticks)
        .groupBy(floor_to("ts", SKETCH_MINUTES * MINUTE_MS).alias("slot_start"))
        .agg(
            count("*").alias("tick_count"),
            hll_sketch_agg("ticker", _HLL_LG_CONFIG_K).alias("tickers"),
        )
        .withColumn("slot_start", ms_to_timestamp("slot_start"))
    )


def estimate_active_tickers(
    sketches: DataFrame, bucket_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Merge sketches to estimate distinct tickers for each bucket size in ``bucket_minutes``."""
    bucket_start = floor_to(
        timestamp_to_ms("slot_start"), col("width_minutes") * MINUTE_MS
    )
    estimate = hll_sketch_estimate(hll_union_agg("tickers"))
    return (
        sketches.withColumn("width_minutes", explode(lit(list(bucket_minutes))))
        .groupBy("width_minutes", ms_to_timestamp(bucket_start).alias("slot_start"))
        .agg(
            F.sum("tick_count").alias("tick_count"),
            # The sketch ignores empty strings, but a bucket with ticks has at least one ticker.
            greatest(estimate, lit(1)).alias("active_tickers"),
        )
    )


def estimate_busiest_tickers(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tickers with about ``min_share`` or more of an hour's ticks, using a top-k sketch.

    The error is under a quarter of ``min_share``, so a cutoff at three quarters of it keeps every
    ticker that reaches ``min_share`` and excludes all tickers below half of it.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(30 / min_share)
    return (
        _filter_timestamped_ticks(ticks)
        .groupBy(floor_to("ts", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("hour_ticks"),
            expr(f"approx_top_k(ticker, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select("hour", "hour_ticks", inline("top").alias("ticker", "est_ticks"))
        .filter(col("est_ticks") >= 0.75 * min_share * col("hour_ticks"))
        .select(
            ms_to_timestamp("hour").alias("hour_ts"),
            "ticker",
            "hour_ticks",
            "est_ticks",
        )
    )


def _filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(isnotnull("ticker") & fits_timestamp("ts"))

"""Streaming price impact analysis for block trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to
from quotemill.operators.messages import (
    get_accepted_ticks,
    arrived_within,
    decode_messages,
)
from quotemill.scaling.joins import join_lookup
from quotemill.session import run_concurrently
from quotemill.storage.table import MicroBatch, LastWriteWins, TableSpec
from quotemill.streaming.recent import hourly_partition_from_ms, read_between
from quotemill.streaming.runner import StreamRunner
from quotemill.streaming.timely import side_output

_BLOCK_KEY = ("ts", "msg_id", "position")
_BLOCK_COLUMNS = (*_BLOCK_KEY, "ticker", "price", "volume")

TRADE_TOTALS_BY_TIMESTAMP = TableSpec(
    "realtime.traded_moments",
    "ticker string, ts bigint, trades bigint, price_sum double",
    partition_by=hourly_partition_from_ms("ts"),
)
BLOCK_IMPACT = TableSpec(
    "realtime.block_impact",
    "ts bigint, msg_id bigint, position int, ticker string, price double, volume bigint, "
    "follower_count bigint, impact_pct double",
    key=_BLOCK_KEY,
    partition_by=hourly_partition_from_ms("ts"),
    fold=LastWriteWins(_BLOCK_KEY),
)
UNMATCHED_TICKS = side_output("realtime.unmatched_ticks")


def start_block_impact(
    messages: DataFrame,
    runner: StreamRunner,
    min_volume: int = 10_000,
    horizon_ms: int = 10 * SECOND_MS,
    tolerance_ms: int = MINUTE_MS,
) -> list[StreamingQuery]:
    """Compare each block trade with its ticker's mean trade price over the next ``horizon_ms``.

    A block is written on arrival and upserted again only if its ``follower_count`` changes. Ticks
    whose event and arrival times differ by more than ``tolerance_ms`` are dropped. Trade totals
    are retained for the current and previous hour; ticks from a file that lags further go to
    ``UNMATCHED_TICKS``.
    """
    totals_table, impact_table, unmatched_table = (
        runner.warehouse.table(spec).create()
        for spec in (TRADE_TOTALS_BY_TIMESTAMP, BLOCK_IMPACT, UNMATCHED_TICKS)
    )

    def upsert_impacts(
        ticks: DataFrame, batch_totals: DataFrame, batch: MicroBatch
    ) -> None:
        start_ms, end_ms = ticks.agg(F.min("ts") - horizon_ms, F.max("ts")).first()
        if end_ms is None:
            return
        existing = read_between(impact_table, "ts", start_ms, end_ms)
        existing = existing.selectExpr(*_BLOCK_COLUMNS, "follower_count AS had")
        incoming = ticks.filter(col("volume") >= min_volume).selectExpr(
            *_BLOCK_COLUMNS, "NULL AS had"
        )
        totals = read_between(totals_table, "ts", start_ms, end_ms + horizon_ms).union(
            batch_totals
        )
        impacts = measure_impact(existing.union(incoming), totals, horizon_ms)
        impact_table.upsert(
            impacts.filter("follower_count IS DISTINCT FROM had"), batch
        )

    def process_batch(ticks: DataFrame, batch: MicroBatch) -> None:
        hours = [int(hour) for hour in totals_table.partitions()]
        is_late = (
            col("ts") - horizon_ms < (max(hours) - 1) * HOUR_MS if hours else lit(False)
        )
        on_time = ticks.filter(~is_late)
        late = ticks.filter(is_late)
        aggregates = (count("*").alias("trades"), F.sum("price").alias("price_sum"))
        batch_totals = on_time.groupBy("ticker", "ts").agg(*aggregates)
        run_concurrently(
            runner.warehouse.spark,
            lambda: upsert_impacts(on_time, batch_totals, batch),
            lambda: unmatched_table.append(
                late.withColumn("reason", lit("behind_watermark")), batch
            ),
        )
        # Write the totals last so that a retried batch does not double-count its own trades.
        totals_table.append(
            batch_totals, batch, [str(hour) for hour in hours if hour < max(hours) - 1]
        )

    ticks = (
        get_accepted_ticks(decode_messages(messages))
        .filter((col("price") > 0) & arrived_within(tolerance_ms))
        .withColumn("position", zeroifnull("position"))
        .select(*_BLOCK_COLUMNS, "received_at")
    )
    return [runner.for_each_batch(ticks, BLOCK_IMPACT.name, process_batch)]


def measure_impact(
    blocks: DataFrame, trade_totals: DataFrame, horizon_ms: int
) -> DataFrame:
    """Add ``follower_count`` and ``impact_pct`` from the trades up to ``horizon_ms`` after a block.

    A range join of blocks to subsequent trades would be quadratic in a ticker's trade count.
    Instead, time is bucketed into slots of ``horizon_ms``, so the horizon covers the rest of the
    block's slot and the start of the next. Both parts are running totals, read from a probe row at
    each end of the horizon. Blocks in the same millisecond share their probes, so a slot's row
    count is bounded by its duration.
    """
    block_times = blocks.select("ticker", "ts").distinct()
    probes = block_times.select(
        "ticker",
        col("ts").alias("block_ts"),
        expr(f"stack(2, ts, true, ts + {horizon_ms:d}, false)").alias("ts", "at_start"),
    )
    slot_window = Window.partitionBy("ticker", "slot")
    after_ts = slot_window.orderBy(desc("ts")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    up_to_ts = slot_window.orderBy("ts")
    running_totals = {
        name: when(col("at_start"), F.sum(name).over(after_ts)).otherwise(
            F.sum(name).over(up_to_ts)
        )
        for name in ("trades", "price_sum")
    }
    post_trade_stats = (
        probes.unionByName(trade_totals, allowMissingColumns=True)
        .withColumn("slot", floor_to("ts", horizon_ms))
        .withColumns(running_totals)
        .filter("block_ts IS NOT NULL")
        .groupBy("ticker", col("block_ts").alias("ts"))
        .agg(
            zeroifnull(F.sum("trades")).alias("follower_count"),
            (F.sum("price_sum") / F.sum("trades")).alias("mean_price"),
        )
    )
    return (
        join_lookup(blocks, post_trade_stats, ["ticker", "ts"])
        .withColumn("impact_pct", percent_change("mean_price", "price"))
        .drop("mean_price")
    )

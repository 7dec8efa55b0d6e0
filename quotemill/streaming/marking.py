"""Ticker price alerts and watchlist moves, based on live prices against the prior daily close.

Closes and watchlists are snapshotted when a stream starts. Restart it after the nightly
load to refresh them; it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import ms_to_date, ms_to_timestamp
from quotemill.operators.messages import decode_valid_ticks, message_sort_key
from quotemill.operators.quotes import PriorCloses
from quotemill.scaling.joins import join_lookup
from quotemill.schemas import BAR_KEY
from quotemill.storage.table import MicroBatch, LastWriteWins, TableSpec
from quotemill.streaming.runner import StreamRunner

PRICE_ALERTS = TableSpec(
    "realtime.price_alerts",
    "ticker string, trade_date date, direction string, msg_id bigint, price double, "
    "prior_close double, move_pct double",
    key=(*BAR_KEY, "direction"),
    partition_by="trade_date",
)
TICKER_MOVES = TableSpec(
    "realtime.ticker_moves",
    "ticker string, ts bigint, msg_id bigint, position int, move_pct double",
    key=("ticker",),
)
BASKET_MOVES = TableSpec(
    "realtime.basket_moves",
    "list_id bigint, members_quoted bigint, move_pct double, quote_ts timestamp_ntz",
    key=("list_id",),
    fold=LastWriteWins(("list_id",)),
)


def start_price_alerts(
    messages: DataFrame,
    runner: StreamRunner,
    closes: PriorCloses,
    threshold_pct: float = 2.0,
) -> list[StreamingQuery]:
    """Append an alert for the first move over ``threshold_pct`` per ticker, day and direction."""
    alerts_table = runner.warehouse.table(PRICE_ALERTS).create()

    def process_batch(ticks: DataFrame, batch: MicroBatch) -> None:
        alert = struct("msg_id", "price", "prior_close", "move_pct")
        prior_closes = closes.add_to(ticks.select(*BAR_KEY).distinct())
        first_alerts = (
            _with_move_pct(join_lookup(ticks, prior_closes, BAR_KEY))
            .filter(F.abs("move_pct") > threshold_pct)
            .withColumn("direction", when(col("move_pct") > 0, "up").otherwise("down"))
            .groupBy(*PRICE_ALERTS.key)
            .agg(min_by(alert, message_sort_key("received_at")).alias("alert"))
            .select(*PRICE_ALERTS.key, "alert.*")
        )
        existing = alerts_table.read(alerts_table.partitions_of(ticks))
        alerts_table.append(
            first_alerts.join(existing, list(PRICE_ALERTS.key), "anti"), batch
        )

    return [
        runner.for_each_batch(
            _decode_priced_ticks(messages), PRICE_ALERTS.name, process_batch
        )
    ]


def start_basket_moves(
    messages: DataFrame, runner: StreamRunner, closes: PriorCloses, members: DataFrame
) -> list[StreamingQuery]:
    """Upsert the mean price move of each watchlist that contains a ticker traded in the batch.

    ``members`` has one row per ``list_id`` and ``ticker``. If none of a watchlist's traded members
    has a valid prior close, it is stored with ``members_quoted`` set to 0.
    """
    ticker_table = runner.warehouse.table(TICKER_MOVES).create()
    basket_table = runner.warehouse.table(BASKET_MOVES).create()

    def process_batch(ticks: DataFrame, batch: MicroBatch) -> None:
        existing_moves = ticker_table.read()
        latest = _get_latest_per_ticker(ticks)
        new_moves = _with_move_pct(closes.add_to(latest)).select(
            *existing_moves.columns
        )
        ticker_table.replace(
            _get_latest_per_ticker(existing_moves.union(new_moves)), batch
        )

        moves = ticker_table.read().join(
            latest.selectExpr("ticker", "true AS traded"), "ticker", "left"
        )
        moves_by_list = join_lookup(members, moves, ["ticker"], "inner").groupBy(
            "list_id"
        )
        basket_moves = moves_by_list.agg(
            count("move_pct").alias("members_quoted"),
            avg("move_pct").alias("move_pct"),
            ms_to_timestamp(F.max(when(isnotnull("move_pct"), col("ts")))).alias(
                "quote_ts"
            ),
            bool_or("traded").alias("affected"),
        )
        basket_table.upsert(basket_moves.filter("affected"), batch)

    return [
        runner.for_each_batch(
            _decode_priced_ticks(messages), BASKET_MOVES.name, process_batch
        )
    ]


def _decode_priced_ticks(messages: DataFrame) -> DataFrame:
    ticks = decode_valid_ticks(messages).filter("price > 0")
    return ticks.withColumn("trade_date", ms_to_date("ts"))


def _with_move_pct(ticks: DataFrame) -> DataFrame:
    move_pct = when(col("prior_close") > 0, percent_change("price", "prior_close"))
    return ticks.withColumn("move_pct", move_pct)


def _get_latest_per_ticker(ticks: DataFrame) -> DataFrame:
    tick = struct(*(name for name in ticks.columns if name != "ticker"))
    latest = ticks.groupBy("ticker").agg(
        max_by(tick, message_sort_key("ts")).alias("tick")
    )
    return latest.select("ticker", "tick.*")

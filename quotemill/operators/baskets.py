"""Basket analysis of investor watchlists: membership, performance and ticker co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    product,
    sort_array,
    xxhash64,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.text import ticker_list
from quotemill.operators.series import collect_return_series
from quotemill.scaling.joins import salted_join, join_lookup
from quotemill.session import get_shuffle_partitions

_TILE_SIZE = 64


def parse_watchlists(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Explode watchlists into cleaned tickers with their position and a ``has_history`` flag.

    Duplicate entries are preserved.
    """
    entries = watchlists.select(
        "list_id", posexplode(ticker_list("tickers")).alias("index", "ticker")
    )
    known_tickers = prices.select("ticker").distinct().withColumn("known", lit(True))
    return join_lookup(entries, known_tickers, ["ticker"]).selectExpr(
        "list_id", "index + 1 AS position", "ticker", "known IS NOT NULL AS has_history"
    )


def basket_members(watchlists: DataFrame) -> DataFrame:
    """Return ``list_id``, ``list_size`` and ``ticker`` for each list's distinct cleaned entries."""
    baskets = with_columns_no_pushdown(
        watchlists, members=array_distinct(ticker_list("tickers"))
    )
    return baskets.selectExpr(
        "list_id", "size(members) AS list_size", "explode(members) AS ticker"
    )


def basket_performance(
    watchlists: DataFrame, prices: DataFrame, members_per_task: int = 1_000
) -> DataFrame:
    """Return each watchlist's equal-weighted daily return and cumulative level (base 100).

    Each member's history is shuffled as two arrays and exploded after repartitioning by basket,
    with large baskets salted into groups of about ``members_per_task`` members. The aggregation by
    day then shuffles only partial sums.
    """
    salt = pmod(xxhash64("ticker"), ceil(col("list_size") / members_per_task))
    member_returns = salted_join(
        basket_members(watchlists), collect_return_series(prices), "ticker", "list_id"
    )
    cumulative_window = Window.partitionBy("list_id").orderBy("trade_date")
    exploded_returns = inline(arrays_zip("days", "returns")).alias(
        "trade_date", "change"
    )
    return (
        member_returns.repartition("list_id", salt)
        .select("list_id", exploded_returns)
        .groupBy("list_id", "trade_date")
        .agg(count("*").alias("members_priced"), avg("change").alias("return_pct"))
        .withColumn(
            "level", 100 * product(1 + col("return_pct") / 100).over(cumulative_window)
        )
    )


def count_cooccurring_pairs(watchlists: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count the watchlists that contain each co-occurring pair of ``tickers``.

    Every pair appears in the output, so none can be pruned, but identical baskets are deduplicated
    before pairing. Large baskets are split into tiles to distribute their pairs across tasks.
    ``tile`` is the hash of one tile containing the pair, so pairs with the same value span only a
    small set of tickers.
    """
    # collect_list is bounded: each basket was exploded from a single row and cannot exceed it.
    baskets = (
        join_lookup(
            basket_members(watchlists), tickers.select("ticker"), ["ticker"], "semi"
        )
        .groupBy("list_id")
        .agg(sort_array(collect_list("ticker")).alias("members"))
        .groupBy("members")
        .agg(count("*").alias("lists"))
    )
    tiles = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(members), {_TILE_SIZE})) AS first_a"
        )
        .selectExpr(
            "*", f"explode(sequence(first_a, size(members), {_TILE_SIZE})) AS first_b"
        )
        .selectExpr(
            "lists",
            f"slice(members, first_a, {_TILE_SIZE}) AS side_a",
            f"slice(members, first_b, {_TILE_SIZE}) AS side_b",
        )
        .repartition(
            get_shuffle_partitions(watchlists.sparkSession), "side_a", "side_b"
        )
        .withColumn("tile", xxhash64("side_a", "side_b"))
    )
    return (
        tiles.withColumn("ticker_a", explode("side_a"))
        .withColumn("ticker_b", explode("side_b"))
        .filter("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("lists").alias("list_count"), F.min("tile").alias("tile"))
    )

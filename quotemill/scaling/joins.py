"""Joins for skewed data, where one hot key, such as a popular ticker, may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.session import get_shuffle_partitions


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with null-safe equality. The lookup keys must be unique.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of ``df``, but only if both sides come directly from a shuffle. A
    lookup just grouped by the join keys would skip its shuffle; null-safe equality forces one.
    """
    key_aliases = {key: f"matched_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_to_matching_dates(bars: DataFrame, other_df: DataFrame) -> DataFrame:
    """Filter the bars to the trade dates in ``other_df`` so a later join shuffles fewer rows."""
    # Safe to broadcast: one row per calendar day.
    return bars.join(
        broadcast(other_df.select("trade_date").distinct()), "trade_date", "semi"
    )


def self_join_within_buckets(
    df: DataFrame, bucket_cols: Sequence[str], key: str, side: int = 256
) -> DataFrame:
    """Self-join rows in the same hash bucket as ``a`` and ``b``, with the smaller ``key`` in ``a``.

    Buckets should be small, but many near-duplicates can hash to the same one. An oversized bucket
    is split into tiles of about ``side`` by ``side`` rows, which are distributed across tasks.
    ``strip_a`` and ``strip_b`` identify a pair's tile within its bucket.
    """
    strip_counts = (
        df.groupBy(*bucket_cols)
        .agg(count("*").alias("size"))
        .filter("size > 1")
        .select(*bucket_cols, ceil(col("size") / side).alias("strips"))
    )
    replicated_df = join_lookup(df, strip_counts, bucket_cols, "inner").select(
        *df.columns,
        pmod(xxhash64(key), "strips").alias("own"),
        explode(sequence(lit(0), col("strips") - 1)).alias("other"),
    )
    tile_keys = [*bucket_cols, "strip_a", "strip_b"]
    num_partitions = get_shuffle_partitions(df.sparkSession)

    def partition_by_tile(alias: str, other_alias: str) -> DataFrame:
        renamed_df = replicated_df.withColumnsRenamed(
            {"own": f"strip_{alias}", "other": f"strip_{other_alias}"}
        )
        return renamed_df.repartition(num_partitions, *tile_keys).alias(alias)

    pairs = partition_by_tile("a", "b").join(
        partition_by_tile("b", "a").hint("merge"), tile_keys
    )
    return pairs.filter(f"a.{key} < b.{key}")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join each left row to all its matches, salting hot keys with a hash of ``salt_by``.

    AQE detects skew from a task's input size and cannot predict join fan-out. A key with n shuffle
    partitions' worth of ``left_df`` is therefore salted n ways, and its ``right_df`` rows are
    replicated for each salt. There is at most one hot key per partition, bounding the broadcast.
    """
    rows_per_partition = max(
        1, left_df.count() // get_shuffle_partitions(left_df.sparkSession)
    )
    hot_keys = broadcast(
        left_df.groupBy(key)
        .agg(ceil(count("*") / rows_per_partition).alias("salts"))
        .filter("salts > 1")
    )
    num_salts = coalesce("salts", lit(1))
    salted_df = left_df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_df = right_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"])
        .drop("salt")
    )

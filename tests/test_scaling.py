"""Tests that the skew-handling utilities match their naive, single-task equivalents."""

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, udf, zeroifnull

from quotemill.scaling.components import find_connected_components
from quotemill.scaling.joins import salted_join, join_lookup, self_join_within_buckets
from quotemill.scaling.medians import compute_exact_median
from quotemill.scaling.segments import SEGMENT_COLUMN, split_series
from tests.building import make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key and the same time value."""
    return spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 301)) AS key",
        "if(id % 2 = 0, 0, hash(id)) AS time",
        "if(id % 7 = 0, NULL, bigint(hash(id, 1))) AS value",
    )


def test_hot_key_is_split_into_small_consecutive_segments(skewed):
    segments_df = split_series(skewed, ["key"], ["time", "id"]).rows.filter(
        "key = 'hot'"
    )
    spans = sorted(
        segments_df.groupBy(SEGMENT_COLUMN)
        .agg(F.min("id"), F.max("id"), count("*"))
        .collect()
    )
    assert sum(span[3] for span in spans) == 10_000
    assert max(span[3] for span in spans) < 2_000
    assert all(previous[2] < current[1] for previous, current in zip(spans, spans[1:]))


def test_segment_boundaries_are_computed_in_single_scan(spark, skewed, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda _: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    skewed.write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows").filter(count_rows_udf("id"))
    segments_df = split_series(df, ["key"], ["time", "id"]).rows
    assert rows_scanned.value == 20_000
    assert (
        segments_df.filter("key = 'hot'")
        .groupBy(SEGMENT_COLUMN)
        .count()
        .filter("count >= 2000")
        .isEmpty()
    )


def test_running_aggregates_carry_across_segment_boundaries(skewed):
    segmented = split_series(skewed, ["key"], ["time", "id"])
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        segmented.with_sum_before("total", "value").select("id", "total"),
        skewed.select(
            "id", zeroifnull(F.sum("value").over(preceding_window)).alias("total")
        ),
    )
    assert_same_rows(
        segmented.with_max_before("most", "value").select("id", "most"),
        skewed.select("id", F.max("value").over(preceding_window).alias("most")),
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(accuracy):
    rng = random.Random(1)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 5_000)
    }
    groups[0] = [0.0] * 500 + [1.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_exact_median(
        make_df("key int, x double", [*rows, (-1, None)]), "key", "x", accuracy
    )
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_lookup_join_allows_aqe_skew_handling(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    right_df = make_df(
        "key string, extra int", [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4)]
    )
    joined_df = salted_join(skewed, right_df, "key", "id")
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert (
        joined_df.filter("extra = 1").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_self_join_emits_each_pair_once_and_spreads_large_bucket_across_partitions():
    buckets = {0: range(60), 1: range(60, 63), 2: range(63, 64)}
    df = make_df(
        "bucket int, id int", [(n, key) for n, keys in buckets.items() for key in keys]
    )
    pairs_df = self_join_within_buckets(df, ["bucket"], "id", side=8)
    actual = pairs_df.select("a.id", "b.id", spark_partition_id()).collect()
    expected = [pair for keys in buckets.values() for pair in combinations(keys, 2)]
    assert sorted(row[:2] for row in actual) == expected
    assert len({row[2] for row in actual}) == 8


def test_connected_components_handle_long_chains_and_star_graphs():
    chain = random.Random(2).sample(range(60), 60)
    star = range(100, 160)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in star),
        (200, 201),
        (201, 200),
    ]
    expected = (
        [(n, 0) for n in range(1, 60)] + [(n, 100) for n in star[1:]] + [(201, 200)]
    )
    assert_same_rows(
        find_connected_components(make_df("a int, b int", edges), "a", "b"), expected
    )

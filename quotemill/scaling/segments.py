"""Window operations on series that are too large for one task.

A window partitioned by ticker and ordered by time sends all of a hot ticker's rows to one task.
This module first splits such a series into consecutive *segments*. Windows run within segments,
and state is carried across segment boundaries as one summary row per segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.session import get_shuffle_partitions

SEGMENT_COLUMN = "segment"
_SEGMENTS_PER_PARTITION = 4
_SAMPLES_PER_SEGMENT = 16
# Upper bound on a stored key's size, used to derive a minimum row count from a size in bytes.
_MAX_BYTES_PER_KEY = 128
_UNKNOWN_SIZE_BYTES = 1 << 55


@dataclass(frozen=True)
class SegmentedSeries:
    """Rows with a ``segment`` column: 0 for an unsplit series, otherwise increasing from 1."""

    rows: DataFrame
    series: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def within(self) -> WindowSpec:
        """Ordered window over the rows of one segment."""
        return Window.partitionBy(*self.series, SEGMENT_COLUMN).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """Ordered window over the per-segment summary rows of one series."""
        return Window.partitionBy(*self.series).orderBy(SEGMENT_COLUMN)

    def with_max_before(self, output_col: str, value: Column | str) -> DataFrame:
        """Add the running maximum of ``value`` over the series' preceding rows; null if none."""
        return self._with_running(output_col, value, F.max, greatest)

    def with_sum_before(self, output_col: str, value: Column | str) -> DataFrame:
        """Add the running sum of ``value`` over the series' preceding rows; 0 if none."""
        return self._with_running(
            output_col,
            value,
            F.sum,
            lambda local, prefix: zeroifnull(local) + zeroifnull(prefix),
        )

    def _with_running(
        self,
        output_col: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[str, str], Column],
    ) -> DataFrame:
        preceding_frame = (Window.unboundedPreceding, -1)
        # Safe to broadcast: at most two rows per boundary, whose count is independent of data size.
        prefix_aggregates = (
            self.rows.filter(col(SEGMENT_COLUMN) > 0)
            .groupBy(*self.series, SEGMENT_COLUMN)
            .agg(aggregate(value).alias("carried"))
            .withColumn(
                "carried",
                aggregate("carried").over(self.across.rowsBetween(*preceding_frame)),
            )
        )
        return (
            self.rows.withColumn(
                output_col,
                aggregate(value).over(self.within.rowsBetween(*preceding_frame)),
            )
            .join(broadcast(prefix_aggregates), [*self.series, SEGMENT_COLUMN], "left")
            .withColumn(output_col, combine(output_col, "carried"))
            .drop("carried")
        )


def split_series(
    df: DataFrame, series_cols: Sequence[str], order_cols: Sequence[str]
) -> SegmentedSeries:
    """Split every long series into segments of about a quarter of a shuffle partition.

    Boundaries use the full sort key, so even many rows with the same timestamp can be split. They
    are chosen from a random sample of keys, as in range partitioning. Sampling only affects load
    balancing: every row is kept, and results do not depend on the boundaries.

    Args:
        series_cols: Non-null columns that identify a series.
        order_cols: Non-null columns that order a series without ties.
    """
    spark = df.sparkSession
    sort_key = struct(*order_cols)
    num_segments = _SEGMENTS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_size = num_segments * _SAMPLES_PER_SEGMENT
    sampled_keys = _sample_keys(df.select(*series_cols, *order_cols), sample_size)
    sorted_keys = sort_array(collect_list(sort_key))
    boundary_keys = F.filter(
        sorted_keys, lambda _, i: pmod(i + 1, _SAMPLES_PER_SEGMENT) == 0
    )
    # About ``num_segments`` boundaries in total. Collect them so they stay fixed across actions.
    boundaries = (
        sampled_keys.groupBy(*series_cols)
        .agg(boundary_keys.alias("cuts"))
        .filter("size(cuts) > 0")
        .toArrow()
    )
    if not boundaries.num_rows:
        return SegmentedSeries(
            df.withColumn(SEGMENT_COLUMN, lit(0)), tuple(series_cols), tuple(order_cols)
        )

    # Binary search for the number of boundaries at or before each row, one bit per step.
    segmented_df = df.join(
        broadcast(spark.createDataFrame(boundaries)), list(series_cols), "left"
    )
    segmented_df = segmented_df.withColumn("passed", lit(0))
    for bit in reversed(range(max(map(len, boundaries["cuts"])).bit_length())):
        probe = col("passed") + (1 << bit)
        reached_boundary = try_element_at("cuts", probe) <= sort_key
        segmented_df = segmented_df.withColumn(
            "passed", when(reached_boundary, probe).otherwise(col("passed"))
        )
    segment_id = when(col("cuts").isNull(), 0).otherwise(col("passed") + 1)
    segmented_df = with_columns_no_pushdown(
        segmented_df, **{SEGMENT_COLUMN: segment_id}
    )
    return SegmentedSeries(
        segmented_df.drop("cuts", "passed"), tuple(series_cols), tuple(order_cols)
    )


def _sample_keys(keys: DataFrame, sample_size: int) -> DataFrame:
    """Sample ``sample_size`` rows in one pass: oversample based on size on disk, then limit."""
    size_bytes = int(keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    min_rows = (
        size_bytes // _MAX_BYTES_PER_KEY
        if size_bytes < _UNKNOWN_SIZE_BYTES
        else keys.count()
    )
    oversampled_df = keys.sample(min(1.0, sample_size / max(min_rows, 1)), seed=0)
    return oversampled_df.orderBy(xxhash64(*keys.columns)).limit(sample_size)

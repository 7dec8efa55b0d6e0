"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from quotemill.scaling.joins import join_lookup
from quotemill.storage.scratch import checkpoint_to_parquet


def compute_exact_median(
    df: DataFrame, key: str, value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return ``key`` and ``median`` for each group that has a non-null value in ``value_col``.

    Approximate quantiles bound the median. Values outside the bounds are only counted, so the
    task that selects the median processes on the order of 1/``accuracy`` of the group's rows.
    """
    values = df.select(key, col(value_col).alias("value")).filter("value IS NOT NULL")
    margin = 3 / accuracy
    median_bounds = checkpoint_to_parquet(
        values.groupBy(key).agg(
            percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias(
                "bracket"
            )
        )
    )
    # Each tail bucket keeps its value closest to the bounds: a small group's median may need it.
    bucket = (
        when(col("value") < col("bracket")[0], float("-inf"))
        .when(col("value") > col("bracket")[1], float("inf"))
        .otherwise(col("value"))
    )
    bucket_value = when(col("pool") == float("-inf"), F.max("value")).otherwise(
        F.min("value")
    )
    window = Window.partitionBy(key)
    bucket_counts = (
        join_lookup(values, median_bounds, [key], "inner")
        .withColumn("pool", bucket)
        .groupBy(key, "pool")
        .agg(count("*").alias("size"), bucket_value.alias("value"))
        .withColumns(
            {
                "reach": F.sum("size").over(window.orderBy("pool")),
                "total": F.sum("size").over(window),
            }
        )
    )
    lower_median = F.min(when(2 * col("reach") >= col("total"), col("value")))
    upper_median = F.min(when(2 * col("reach") > col("total"), col("value")))
    return bucket_counts.groupBy(key).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )

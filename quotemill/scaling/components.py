"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a few
iterations even for long chains, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from quotemill.scaling.joins import join_lookup
from quotemill.storage.scratch import checkpoint


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = edges.filter("node <> root")
    while True:
        edges = checkpoint(_apply_small_star(_apply_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    return (
        join_lookup(edges.withColumnRenamed("root", "via"), min_neighbours, ["via"])
        .select("node", coalesce("least", "via").alias("root"))
        .distinct()
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_neighbours, ["node"], "inner")
        .select(child_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one ``root`` and no root is also a ``node``."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    is_unconverged = (F.sum("points") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

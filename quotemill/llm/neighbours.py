"""Approximate nearest neighbour search by cosine similarity over sharded, robust-pruned graphs.

Vectors are hash-partitioned into shards, so clusters and duplicates do not skew shard sizes. Each
block of queries searches every shard, and the top matches from all shards are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from quotemill.llm.pruned_graph import Graph, beam_search, build_graph
from quotemill.llm.staging import materialize_for_result
from quotemill.llm.words import sizes_to_offsets
from quotemill.session import get_shuffle_partitions

INDEX_SCHEMA = (
    "dims int, shard long, node int, vec_ids array<long>, embedding array<double>, "
    "edges array<int>, is_entry boolean"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_size: int = 8_192,
    degree: int = 48,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index the valid rows of ``vectors`` (``vec_id``, ``embedding``) and return the graph nodes.

    A row is invalid if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Rows are deduplicated, and equal vectors in a shard share a node. Vectors
    of different dimensions go to separate graphs. Other columns are ignored, and empty input gives
    an empty index.

    Args:
        shard_size: Approximate number of vectors per task. Larger shards make searches cheaper.
        beam_width: Width of the beam search that finds each vector's candidate neighbours.
        alpha: Pruning relaxation factor; 1 keeps the fewest edges.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = _num_partitions(vectors, shard_size)

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        vec_ids = rows["vec_id"].to_numpy()
        unique_vectors, node_by_row = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        graph = build_graph(_to_unit_vectors(unique_vectors), degree, beam_width, alpha)
        node_ids = np.arange(len(unique_vectors), dtype=np.int32)
        sorted_vec_ids = vec_ids[np.lexsort((vec_ids, node_by_row))]
        return pa.table(
            {
                "dims": pa.repeat(key[0], len(node_ids)),
                "shard": pa.repeat(key[1], len(node_ids)),
                "node": node_ids,
                "vec_ids": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(node_by_row)), sorted_vec_ids
                ),
                "embedding": list(unique_vectors),
                "edges": list(graph.edges),
                "is_entry": np.isin(node_ids, graph.entries),
            }
        )

    sharded = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), lit(num_shards))
    )
    by_shard = _repartition_by_group(sharded, "shard").groupBy("dims", "shard")
    return materialize_for_result(by_shard.applyInArrow(build_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 96,
    block_size: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the input schema and validity rules of :func:`build_index`, and a query
    never matches its own id. The score is the exact cosine similarity in double precision, with
    ties broken by ascending id. An id with several vectors gets its highest score. The result is
    empty if there are no valid queries or the index is empty.
    """
    queries, num_blocks = _filter_valid_vectors(queries), _num_partitions(
        queries, block_size
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def group_by_block_and_shard(df: DataFrame):
        keyed_df = df.withColumn("search", col("block") * num_shards + col("shard"))
        return _repartition_by_group(keyed_df, "search").groupBy("dims", "search")

    def explode_range(count: int):
        return explode(sequence(lit(0), lit(count - 1)))

    block = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
    grouped_queries = group_by_block_and_shard(
        queries.withColumn("block", block).withColumn(
            "shard", explode_range(num_shards)
        )
    )
    matches = grouped_queries.cogroup(
        group_by_block_and_shard(index.withColumn("block", explode_range(num_blocks)))
    ).applyInArrow(
        lambda query_block, nodes: _search_shard(
            query_block, nodes, k, max(beam_width, 2 * k)
        ),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.select(col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .distinct()
        .withColumn("dims", size(vector))
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(df.count() / rows_per_partition), 1)


def _repartition_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Repartition to a fixed partition count, as groups are small in bytes but compute-heavy."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "dims", group_col)


def _search_shard(
    queries: pa.Table, nodes: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(queries) or not len(nodes):
        return _MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    node_vectors = _rescale_rows(_to_matrix(nodes["embedding"]))
    query_vectors = _rescale_rows(_to_matrix(queries["embedding"]))
    entry_nodes = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = Graph(
        _to_unit_vectors(node_vectors), _to_matrix(nodes["edges"]), entry_nodes
    )
    norms = np.linalg.norm(node_vectors, axis=1)
    vec_ids_by_node = nodes["vec_ids"].to_pylist()
    beams = beam_search(graph, _to_unit_vectors(query_vectors), beam_width)
    matches = []
    for query_id, query, candidates in zip(
        queries["vec_id"].to_pylist(), query_vectors, beams
    ):
        candidates = candidates[candidates >= 0]
        scores = (node_vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query)
        )
        # A node's ids are sorted and share a score, so only the first k + 1 can reach the top k.
        ranked = sorted(
            (-score, vec_id)
            for score, node in zip(scores.tolist(), candidates.tolist())
            for vec_id in vec_ids_by_node[node][: k + 1]
            if vec_id != query_id
        )
        best_scores: dict[int, float] = {}
        for negated_score, vec_id in ranked:
            best_scores.setdefault(vec_id, -negated_score)
        matches += [(query_id, *match) for match in list(best_scores.items())[:k]]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(_MATCH_SCHEMA)))


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring, preserving cosine similarity."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)

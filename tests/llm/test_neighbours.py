"""Tests for graph-based nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from quotemill.llm.neighbours import build_index, search_index
from quotemill.llm.pruned_graph import beam_search, build_graph, robust_prune
from tests.building import make_df
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [0.05, 5.0], ids=["tight clusters", "no structure"])
def test_recall_across_multiple_shards_and_blocks(spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 32))
    matrix = centroids[np.arange(6_000) % 12] + spread * rng.normal(size=(6_000, 32))
    vectors_df = make_df(VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index_df = build_index(vectors_df, shard_size=2_000)
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (6_000, 3)

    results = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), block_size=50
    ).collect()
    similarities = normalize_vectors(matrix) @ normalize_vectors(matrix).T - 9 * np.eye(
        6_000
    )
    assert len(results) == 120 * 5
    assert [row.score for row in results] == pytest.approx(
        [similarities[r[0], r[2]] for r in results], 1e-12
    )
    assert (
        np.mean(
            [r.vec_id in np.argsort(-similarities[r.query_id])[:5] for r in results]
        )
        >= 0.97
    )


def test_handles_edge_case_vectors_and_ties():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [
        (11, [1e300, 0.0]),
        (12, [0.0, 1e-300]),
        (13, [-1.0, 0.0]),
        (13, [3.0, 4.0]),
    ]
    rows += [(20, [1.0, 2.0, 3.0]), *((n, [2.0]) for n in range(100, 400))]
    vectors_df = with_conflicting_columns(make_df(VECTOR_SCHEMA, rows))
    queries_df = vectors_df.filter(
        "vec_id <= 10 OR vec_id IN (20, 101) OR vec_id IS NULL"
    )
    results = search_index(
        build_index(vectors_df, shard_size=100), queries_df, k=4
    ).collect()
    assert sorted(results) == [
        *[(10, 1, 11, 1.0), (10, 2, 13, 0.6), (10, 3, 12, 0.0)],
        *[
            (101, rank, vec_id, 1.0)
            for rank, vec_id in enumerate((100, 102, 103, 104), 1)
        ],
    ]


def test_pruning_drops_occluded_edge_unless_alpha_is_relaxed():
    angles = np.radians([0, 10, 40, -50])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[2, 3, 1, 1, 0, -1]])
    assert robust_prune(vectors, node, candidates, 3, alpha=1.0).tolist() == [
        [1, 3, -1]
    ]
    assert robust_prune(vectors, node, candidates, 3, alpha=1.5).tolist() == [[1, 3, 2]]


@pytest.mark.parametrize("count", [1, 2, 300])
def test_full_width_beam_reaches_every_node_in_sparse_graph(count):
    vectors = normalize_vectors(
        np.random.default_rng(0).normal(size=(count, 8))
    ).astype(np.float32)
    graph = build_graph(vectors, degree=2, beam=4, alpha=1.2)
    assert sorted(beam_search(graph, vectors[:1], count)[0]) == list(range(count))


def test_empty_index_or_queries_return_no_rows():
    empty_df = make_df(VECTOR_SCHEMA)
    single_row_df = make_df(VECTOR_SCHEMA, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()

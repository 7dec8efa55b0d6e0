"""Build and search a robust-pruned proximity graph over one shard's unit vectors.

Uses the Vamana algorithm (Subramanya et al., 2019), inserting points in batches of increasing size
(Manohar et al., 2024) so that searches can be vectorised with NumPy.
"""

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 8
# Each beam slot packs a distance, node id and visited bit into an int64 that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


class Graph(NamedTuple):
    """``edges[i]`` lists the out-neighbours of ``vectors[i]``, padded with -1."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_graph(vectors: np.ndarray, degree: int, beam: int, alpha: float) -> Graph:
    """Build a graph with max out-degree ``degree`` and every node reachable from an entry point."""
    order = np.random.default_rng(0).permutation(len(vectors))
    edges = np.full((len(vectors), degree), -1, np.int32)
    # Prune below the maximum degree so that adding a back edge does not always trigger a re-prune.
    pruned_degree = max(degree * 2 // 3, 1)
    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = order[n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)]
        graph = Graph(vectors, edges, order[: min(n_inserted, _NUM_ENTRY_POINTS)])
        _, visited = _traverse_graph(graph, vectors[nodes], beam)
        edges[nodes, :pruned_degree] = robust_prune(
            vectors, nodes, visited, pruned_degree, alpha
        )
        _add_back_edges(graph, nodes, pruned_degree, alpha)
        n_inserted += len(nodes)
    return Graph(vectors, edges, _ensure_reachability(edges, order[:_NUM_ENTRY_POINTS]))


def beam_search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Return the ``beam`` nearest nodes found per unit query, nearest first, padded with -1."""
    starts = range(0, len(queries), _BATCH_SIZE)
    return np.vstack(
        [_traverse_graph(graph, queries[i : i + _BATCH_SIZE], beam)[0] for i in starts]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's out-neighbours from its candidates, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    Candidates closer to the node than to any selected neighbour take priority, which preserves
    edges leading out of dense clusters.
    """
    is_valid = (candidates >= 0) & (candidates != nodes[:, None])
    candidate_vecs = vectors[candidates]
    node_dist = np.where(
        is_valid, _cosine_distances(candidate_vecs, vectors[nodes]), np.inf
    )
    selected_dist = np.full_like(node_dist, np.inf)
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), degree), -1, np.int32)
    for slot in range(degree):
        # Distances are squared and at most 2, so a penalty of 4 outweighs any distance.
        rank = np.where(
            alpha**2 * selected_dist > node_dist,
            node_dist + 4 * (selected_dist <= node_dist),
            np.inf,
        )
        best = rank.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(rank[rows, best]), candidates[rows, best], -1
        )
        selected_dist = np.minimum(
            selected_dist, _cosine_distances(candidate_vecs, candidate_vecs[rows, best])
        )
        node_dist[candidates == selected[:, slot, None]] = np.inf
    return selected


def _traverse_graph(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest unvisited node until none remain.

    Returns the final beams and the nodes visited for each query.
    """
    # The extra column is a sentinel that marks the -1 padding as already seen.
    seen = np.zeros((len(queries), len(graph.vectors) + 1), bool)
    seen[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    visited = []
    rows = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    while len(rows):
        distances = _cosine_distances(
            graph.vectors.take(candidates, axis=0), queries[rows]
        )
        slots = distances.view(np.int32).astype(np.int64) << 32 | candidates << 1
        slots[seen[rows[:, None], candidates]] = _EMPTY_SLOT
        seen[rows[:, None], candidates] = True
        beams[rows] = np.sort(np.hstack([beams[rows], slots]), axis=1)[:, :beam_width]
        unvisited = beams[rows] & 1 == 0
        rows = rows[unvisited.any(axis=1)]
        cols = unvisited.argmax(axis=1)[unvisited.any(axis=1)]
        beams[rows, cols] |= 1
        visited.append(np.full(len(queries), -1))
        visited[-1][rows] = beams[rows, cols] >> 1 & _NODE_MASK
        candidates = graph.edges[visited[-1][rows]]
    return np.where(beams == _EMPTY_SLOT, -1, beams >> 1 & _NODE_MASK), np.column_stack(
        visited
    )


def _add_back_edges(
    graph: Graph, nodes: np.ndarray, pruned_degree: int, alpha: float
) -> None:
    """Add back edges to the new nodes, then prune any neighbours that exceed the maximum degree."""
    edges, degree = graph.edges, graph.edges.shape[1]
    sources, slots = np.nonzero(edges[nodes] >= 0)
    targets = edges[nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    targets, starts, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    rows = np.repeat(np.arange(len(targets)), counts)
    old_degrees = (edges[targets] >= 0).sum(axis=1)
    merged_edges = np.hstack(
        [edges[targets], np.full((len(targets), counts.max()), -1, np.int32)]
    )
    merged_edges[rows, old_degrees[rows] + np.arange(len(rows)) - starts[rows]] = nodes[
        sources[order]
    ]
    edges[targets] = merged_edges[:, :degree]
    new_degrees = old_degrees + counts
    overflow = np.flatnonzero(new_degrees > degree)
    overflow = overflow[np.argsort(new_degrees[overflow], kind="stable")]
    for batch in (
        overflow[i : i + _BATCH_SIZE] for i in range(0, len(overflow), _BATCH_SIZE)
    ):
        candidates = merged_edges[batch, : new_degrees[batch].max()]
        edges[targets[batch], pruned_degree:] = -1
        edges[targets[batch], :pruned_degree] = robust_prune(
            graph.vectors, targets[batch], candidates, pruned_degree, alpha
        )


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Add entry points until every node is reachable, since pruning can disconnect nodes."""
    reached = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    reached[-1] = True
    while not reached.all():
        if not len(frontier):
            frontier = np.array([reached.argmin()])
            entry_points = np.append(entry_points, frontier)
        reached[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~reached[neighbours]]
    return entry_points


def _cosine_distances(candidate_vecs: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the cosine distance (half the squared L2) from each query to its candidates."""
    return np.abs(1 - np.matmul(candidate_vecs, queries[:, :, None])[:, :, 0])

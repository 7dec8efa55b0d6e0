"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
Fingerprints within Hamming distance d agree on all but at most d of their blocks, so joining on
every combination of all but d blocks finds every such pair, with no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quotemill.llm.batches import with_computed_columns
from quotemill.llm.columns import columns_except, text_key
from quotemill.llm.staging import Store, interim_tables, materialize_for_result
from quotemill.llm.words import Words
from quotemill.scaling.components import find_connected_components
from quotemill.scaling.joins import join_lookup
from quotemill.session import get_shuffle_partitions

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BUCKET_KEYS = ["mask", "blocks"]
# Buckets up to this size use a self-join. Larger ones are compared in tiles.
_MAX_SELF_JOIN_BUCKET_SIZE = 16
_MAX_MASKS = 256


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_side: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` for every row.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and hashed with XXH64. A
    fingerprint bit is set if more than half of the hashes set it, so ties give zero. Fingerprints
    within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in
    the connected component, and ``is_first`` flags that document, with ties broken by the smallest
    ``text_key``.

    A text shorter than ``shingle_words`` is a single shingle. Null or empty texts have fingerprint
    zero and are matched like any other. Long texts are not truncated. Duplicate rows give duplicate
    results. Null ids sort last, so ``component_id`` is null only if all ids in the group are null.
    Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )
    keyed = docs.select("doc_id", "text", text_key(docs["text"]).alias("text_key"))
    fingerprinted = with_computed_columns(
        keyed, lambda t: [compute_fingerprints(t, shingle_words)], "fingerprint long"
    )
    with interim_tables(docs.sparkSession) as store:
        fingerprinted = store(fingerprinted.drop("text"))
        # Deduplicate so that any number of exact copies enters the search as one fingerprint.
        distinct_fingerprints = store(fingerprinted.select("fingerprint").distinct())
        edges = store(
            _find_near_duplicate_edges(
                distinct_fingerprints, max_distance, tile_side, store
            )
        )
        roots = find_connected_components(edges, "one", "other").withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = join_lookup(fingerprinted, roots, ["fingerprint"])
        with_roots = store(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
        representatives = with_roots.groupBy("root").agg(F.min(sort_key).alias("first"))
        groups = join_lookup(with_roots, representatives, ["root"]).select(
            *fingerprinted.columns,
            col("first.doc_id").alias("component_id"),
            (sort_key == col("first")).alias("is_first"),
        )
        return materialize_for_result(groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document of each :func:`simhash_groups` group, with all its columns.

    If several rows share that id and text, only the one whose other columns sort first as JSON is
    kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    representative_keys = groups.filter("is_first").select(
        struct("doc_id", "text_key").alias("key")
    )
    keyed = docs.select(
        struct("doc_id", text_key(docs["text"]).alias("text_key")).alias("key"),
        to_json(struct(*columns_except(docs, ["text"]))).alias("rest"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rest"))
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(representative_keys.distinct(), "key", "semi").select(
        "row.*"
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash fingerprint as a signed 64-bit integer."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, starts = words.leading(shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.array([xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8")
    # Counting byte values takes 8 passes, whereas counting bits would take 64.
    histograms = (
        np.bincount(text_indices * 256 + values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    majority = (
        2 * np.hstack([hist @ _BITS_OF_BYTE for hist in histograms])
        > shingle_counts[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` agree under at least one.

    More blocks produce more masks, but each covers more bits. This uses the fewest blocks for which
    ``n_fingerprints`` random fingerprints rarely collide. The choice affects only the search cost.
    """
    masks: list[int] = []
    for n_blocks in range(max_distance + 1, 65):
        blocks = [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        if len(candidate_masks) > _MAX_MASKS:
            break
        masks = candidate_masks
        if 1 << min(mask.bit_count() for mask in masks) >= n_fingerprints:
            break
    return masks


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int, store: Store
) -> DataFrame:
    """Return enough edges (``one``, ``other``) to connect each near-duplicate component."""
    masks = np.array(block_masks(max_distance, fingerprints.count()), np.uint64).view(
        np.int64
    )
    blocks = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks.tolist()))
    keyed = fingerprints.select("fingerprint", posexplode(blocks).alias(*_BUCKET_KEYS))
    bucket_sizes = (
        keyed.groupBy(*_BUCKET_KEYS).agg(count("*").alias("size")).filter("size > 1")
    )
    candidates = store(join_lookup(keyed, bucket_sizes, _BUCKET_KEYS, "inner"))
    small_buckets = candidates.filter(col("size") <= _MAX_SELF_JOIN_BUCKET_SIZE)
    small_bucket_edges = (
        small_buckets.selectExpr(*_BUCKET_KEYS, "fingerprint AS one")
        .join(
            small_buckets.selectExpr(*_BUCKET_KEYS, "fingerprint AS other"),
            _BUCKET_KEYS,
        )
        .filter(f"one < other AND bit_count(one ^ other) <= {max_distance}")
        .select("one", "other")
    )
    large_buckets = candidates.filter(col("size") > _MAX_SELF_JOIN_BUCKET_SIZE)
    return small_bucket_edges.union(
        _find_large_bucket_edges(large_buckets, max_distance, tile_side)
    ).distinct()


def _find_large_bucket_edges(
    large_buckets: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Hash large buckets into shards and return a spanning forest for each pair of shards."""
    n_shards = ceil(col("size") / tile_side)
    shard_id = pmod(xxhash64("fingerprint"), n_shards)
    tile_keys = [*_BUCKET_KEYS, "low", "high"]
    tiles = (
        large_buckets.withColumn("partner", explode(sequence(lit(0), n_shards - 1)))
        .filter((shard_id != col("partner")) | (n_shards == 1))
        .withColumns(
            {"low": least(shard_id, "partner"), "high": greatest(shard_id, "partner")}
        )
        .repartition(get_shuffle_partitions(large_buckets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_members = (tile.values.to_numpy() for tile in batch["members"])
            edges = np.vstack(
                [_spanning_forest(members, max_distance) for members in tile_members]
            )
            yield pa.record_batch(
                {"one": edges.min(axis=1), "other": edges.max(axis=1)}
            )

    return tiles.select("members").mapInArrow(find_tile_edges, "one long, other long")


def _spanning_forest(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Build a spanning forest by BFS, comparing each fingerprint only with unvisited ones."""
    edges, unvisited = [], members.view(np.uint64)
    while len(unvisited):
        queue, unvisited = [unvisited[0]], unvisited[1:]
        for current in queue:
            is_neighbour = np.bitwise_count(unvisited ^ current) <= max_distance
            if is_neighbour.any():
                queue.extend(unvisited[is_neighbour])
                edges.extend(
                    (current, neighbour) for neighbour in unvisited[is_neighbour]
                )
                unvisited = unvisited[~is_neighbour]
    return np.array(edges, np.uint64).view(np.int64).reshape(-1, 2)

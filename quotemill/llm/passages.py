"""Find duplicate passages in a corpus without shuffling one row per word.

A window's anchor is its word n-gram with the minimum hash, so identical windows have the same
anchor and adjacent windows usually share one (Schleimer et al., "Winnowing", 2003). Only excerpts
around anchors that occur more than once are shuffled together, then compared word by word. Hash
collisions therefore add work but cannot change the result.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, struct

from quotemill.llm.batches import split_batches
from quotemill.llm.staging import Store
from quotemill.llm.words import Words
from quotemill.scaling.joins import join_lookup

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_EXCERPT_ARROW_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "salts": pa.int64(),
        "text_key": pa.binary(),
        "excerpt": pa.binary(),
        "hits": pa.int64(),
    }
)
_MATCH_ARROW_TYPE = pa.struct(
    {"text_key": pa.binary(), "passage": pa.binary(), "sure": pa.bool_()}
)


def find_duplicate_passages(
    texts: DataFrame, window: int, group_size: int, store: Store
) -> DataFrame:
    """Return ``text_key`` and ``passage`` for text spans in which every window is duplicated.

    The passages cover all duplicate windows. Each is UTF-8 text with words joined by single spaces.

    Args:
        texts: Each document's ``text`` and ``text_key``.
        group_size: Approximate number of excerpts per anchor that a task compares at once. More
            frequent anchors are salted, and a second stage compares distinct windows across their
            salt buckets.
    """
    dup_anchors = store(
        _find_duplicate_anchors(store(_extract_anchors(texts, window)), group_size)
    )
    matches = store(
        _compare_excerpts(
            _extract_excerpts(texts.join(dup_anchors, "text_key"), window), window
        )
    )
    candidates = matches.filter("NOT sure").drop("sure")
    dup_windows = (
        candidates.groupBy("passage").count().filter("count > 1").select("passage")
    )
    confirmed = join_lookup(
        candidates.filter("text_key IS NOT NULL"), dup_windows, ["passage"], "semi"
    )
    return matches.filter("sure").drop("sure").unionByName(confirmed)


def _extract_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's anchors, with ``hits`` counting consecutive occurrences."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_indices, anchors, _, _ = _find_anchor_runs(
                Words(batch["text"]), window
            )
            run_starts, hits = _find_equal_runs(text_indices, anchors)
            keys = batch["text_key"].take(text_indices[run_starts])
            yield pa.record_batch(
                {"text_key": keys, "anchor": anchors[run_starts], "hits": hits}
            )

    return texts.mapInArrow(
        extract_partition, "text_key binary, anchor long, hits long"
    )


def _find_duplicate_anchors(anchors: DataFrame, group_size: int) -> DataFrame:
    """Collect each text's duplicate anchors and their salt bucket counts into ``marks``."""
    dup_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("hits").alias("total"), ceil(F.count("*") / group_size).alias("salts")
        )
        .filter("total > 1")
    )
    return (
        join_lookup(anchors, dup_anchors, ["anchor"], "inner")
        .groupBy("text_key")
        .agg(collect_set(struct("anchor", "salts")).alias("marks"))
    )


def _extract_excerpts(texts_with_anchors: DataFrame, window: int) -> DataFrame:
    """Extract the excerpts covering each duplicate anchor's windows, with its salt bucket count."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, keys = Words(batch["text"]), batch["text_key"].to_pylist()
            dup_anchors = batch["marks"].flatten()
            salt_counts = dict(
                zip(
                    dup_anchors.field("anchor").to_pylist(),
                    dup_anchors.field("salts").to_pylist(),
                )
            )
            runs = _find_anchor_runs(words, window)
            is_duplicate = np.isin(runs[1], dup_anchors.field("anchor").to_numpy())
            text_indices, anchors, starts, ends = (
                values[is_duplicate] for values in runs
            )
            # The join leaves duplicate texts adjacent, so aggregate their excerpts here.
            run_keys = (keys[i] for i in text_indices.tolist())
            excerpt_counts = Counter(
                zip(run_keys, anchors.tolist(), words.phrases(starts, ends))
            )
            rows = [
                (anchor, salt_counts[anchor], key, excerpt, hits)
                for (key, anchor, excerpt), hits in excerpt_counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _EXCERPT_ARROW_TYPE))

    schema = "anchor long, salts long, text_key binary, excerpt binary, hits long"
    return texts_with_anchors.mapInArrow(extract_partition, schema)


def _compare_excerpts(excerpts: DataFrame, window: int) -> DataFrame:
    """Compare excerpts within each (anchor, salt) group; see :func:`_find_group_matches`."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        matches = (
            match
            for (_, _, is_salted), group in groupby(rows, itemgetter(0, 1, 2))
            for match in _find_group_matches(
                (row[3:] for row in group), window, is_salted
            )
        )
        for chunk in batched(matches, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _MATCH_ARROW_TYPE))

    salt = "pmod(xxhash64(text_key), salts) AS salt"
    return (
        excerpts.selectExpr(
            "anchor", salt, "salts > 1 AS salted", "text_key", "excerpt", "hits"
        )
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt")
        .mapInArrow(compare_partition, "text_key binary, passage binary, sure boolean")
    )


def _find_group_matches(
    excerpts: Iterable[tuple], window: int, is_salted: bool
) -> Iterator[tuple]:
    """Yield ``(text_key, passage, True)`` for passages duplicated within one group of excerpts.

    A salted group holds only a subset of its anchor's excerpts, so it also yields each distinct
    window once with ``sure=False`` for comparison across groups. The text key is null for windows
    already confirmed as duplicates.
    """
    keys_by_excerpt = defaultdict(set)
    hits = Counter()
    for key, excerpt, count in excerpts:
        keys_by_excerpt[excerpt].add(key)
        hits[excerpt] += count
    if not is_salted and min(hits.values()) > 1:
        yield from (
            (key, excerpt, True)
            for excerpt, keys in keys_by_excerpt.items()
            for key in keys
        )
        return
    excerpt_words = {excerpt: tuple(excerpt.split(b" ")) for excerpt in keys_by_excerpt}
    windows = {
        excerpt: [
            words[start : start + window] for start in range(len(words) - window + 1)
        ]
        for excerpt, words in excerpt_words.items()
    }
    counts = Counter(
        ngram
        for excerpt, ngrams in windows.items()
        for ngram in ngrams * min(hits[excerpt], 2)
    )
    for excerpt, keys in keys_by_excerpt.items():
        start = 0
        for is_duplicate, run in groupby(
            windows[excerpt], lambda ngram: counts[ngram] > 1
        ):
            run = list(run)
            if is_duplicate:
                passage = b" ".join(
                    excerpt_words[excerpt][start : start + len(run) + window - 1]
                )
                yield from ((key, passage, True) for key in keys)
            elif is_salted:
                yield from (
                    (key, b" ".join(ngram), False) for key in keys for ngram in run
                )
            start += len(run)
    if is_salted:
        yield from (
            (None, b" ".join(ngram), False)
            for ngram, count in counts.items()
            if count > 1
        )


def _find_anchor_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor and start/end word offsets of each same-anchor window run."""
    ngram_size = max(window // 4, 1)
    hashes = words.gram_hashes(ngram_size)
    # Store the position in the low bits so the sliding minimum picks the leftmost n-gram on ties.
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    ngrams_per_window = window - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    text_indices, starts = words.leading(np.maximum(words.counts - window + 1, 0))
    anchor_positions = (min_hashes[starts] & _POSITION_MASK).view(np.int64)
    run_starts, run_lengths = _find_equal_runs(anchor_positions)
    anchors = hashes[anchor_positions[run_starts]].view(np.int64)
    return (
        text_indices[run_starts],
        anchors,
        starts[run_starts],
        starts[run_starts] + run_lengths + window - 1,
    )


def _find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))

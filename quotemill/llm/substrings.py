"""Substring deduplication: remove long passages that occur more than once in the corpus."""

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from quotemill.llm.batches import make_batch_udf, slice_texts_by_bytes
from quotemill.llm.columns import columns_except
from quotemill.llm.crowds import SkewedTexts
from quotemill.llm.passages import find_duplicate_passages
from quotemill.llm.staging import interim_tables, materialize_for_result
from quotemill.llm.words import Words

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)
# An automaton uses about 80 bytes per passage byte, and small automata fit in the CPU cache.
_SHARD_TEXT_BYTES = 128 << 10
_SHARD_PASSAGE_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, group_size: int = 100
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    Repeats within one text count too. All occurrences are removed, so no tie-breaking is needed.
    Duplicate passages are verified first. Each shard of documents is then scanned with Aho-Corasick
    automata built only from that shard's passages, so automaton size does not grow with the corpus
    and no document is scanned by every automaton.

    ``text`` is replaced by the remaining text. Each removed span becomes a newline if it contained
    or bordered one, and a space otherwise. ``n_words`` and ``n_removed`` count words in the
    original text. ``removed_spans`` holds zero-based word indices with an exclusive ``end``.

    Null texts stay null, and texts shorter than ``window`` words are unchanged. Long texts are not
    truncated. Passages in duplicate rows count as repeats. Ids are not used and may be null. Empty
    input gives empty output. Input columns with the same name as an output column are overwritten.
    """
    if window < 1:
        raise ValueError("window must be positive")
    skewed_texts = SkewedTexts(docs)
    with interim_tables(docs.sparkSession) as store:
        passages = find_duplicate_passages(
            skewed_texts.thinned_texts(2, store), window, group_size, store
        )
        passages_by_text = passages.groupBy("text_key").agg(
            collect_set("passage").alias("passages")
        )
        passages_by_text = materialize_for_result(passages_by_text)
    remove_passages_udf = make_batch_udf(
        _remove_passages_batch, _RESULT_SCHEMA, _SHARD_TEXT_BYTES
    )
    return skewed_texts.joined_with(passages_by_text).select(
        *columns_except(docs, StructType.fromDDL(_RESULT_SCHEMA).names),
        remove_passages_udf(docs["text"], passages_by_text["passages"]),
    )


def _remove_passages_batch(texts: pa.Array, passages: pa.ListArray) -> tuple:
    words = Words(texts)
    is_covered = _covered_word_mask(words, pc.unique(passages.flatten()))
    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_counts = []
    spans = []
    for i, (first, last) in enumerate(zip(words.bounds, words.bounds[1:])):
        removed_counts.append(np.count_nonzero(is_covered[first:last]))
        spans.append([])
        if removed_counts[i]:
            bounds = np.flatnonzero(
                np.diff(is_covered[first:last], prepend=False, append=False)
            )
            spans[i] = list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))
            byte_spans = [
                words.byte_span(i, first + start, first + end)
                for start, end in spans[i]
            ]
            cleaned_texts[i] = _remove_spans(cleaned_texts[i], byte_spans)
    return (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        spans,
    )


def _covered_word_mask(words: Words, passages: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by any passage match."""
    # Latin-1 maps each byte to one character. Padding with spaces restricts matches to whole words.
    haystack = " " + words.spaced.decode("latin-1")
    text_offsets = words.offsets[words.bounds].tolist()
    match_spans = []
    for shard in slice_texts_by_bytes(passages, _SHARD_PASSAGE_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages[shard].to_pylist():
            automaton.add_word(f" {passage.decode('latin-1')} ")
        automaton.make_automaton()
        for text_start, text_end in zip(text_offsets, text_offsets[1:]):
            matches = automaton.iter(haystack[text_start : text_end + 1])
            match_spans.extend(
                (text_start + end - length + 1, text_start + end)
                for end, length in matches
            )
    starts, ends = np.searchsorted(
        words.offsets, np.array(match_spans, np.int64).reshape(-1, 2)
    ).T
    size = len(words.offsets)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )


def _remove_spans(text: bytes, byte_spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in byte_spans for offset in span), len(text)]
    segments, previous_end = [], None
    for start, end in zip(bounds[::2], bounds[1::2]):
        segment = text[start:end].strip()
        if segment:
            start = text.index(segment, start)
            if previous_end is not None:
                segments.append(b"\n" if b"\n" in text[previous_end:start] else b" ")
            segments.append(segment)
            previous_end = start + len(segment)
    return b"".join(segments)

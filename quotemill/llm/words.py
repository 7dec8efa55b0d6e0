"""Vectorized word tokenization of text batches, using flat arrays to avoid Python loops."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_SPACE, _TAB, _RETURN = 0x20, 0x09, 0x0D
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts into a byte buffer and return it with the text offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8),
        offsets,
    )


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        bounds: Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        counts: The number of words in each text.
        spaced: All words in UTF-8, each followed by one space.
        offsets: The byte offset of each word in ``spaced``, followed by the total length.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self._text_offsets = to_byte_buffer(padded)
        word_mask = (data != _SPACE) & ((data < _TAB) | (data > _RETURN))
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.bounds)
        self.offsets = sizes_to_offsets(self._ends - self._starts + 1)
        word_mask[self._ends] = True
        spaced = data[word_mask]
        spaced[self.offsets[1:] - 1] = _SPACE
        self.spaced = spaced.tobytes()

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return split_at_offsets(self.spaced, self.offsets)

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return text and word indices for the first ``counts[i]`` words of each text ``i``."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            text_indices,
            np.arange(len(text_indices))
            + (self.bounds - sizes_to_offsets(counts))[text_indices],
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        spaced = self.spaced
        spans = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return (spaced[start:end] for start, end in spans)

    def byte_span(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``[start, end)`` within their original text."""
        text_start = self._text_offsets[text_idx]
        return self._starts[start] - text_start, self._ends[end - 1] - text_start

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams that run past a text's end are invalid."""
        encoded = self.array().dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        ngram_hashes = word_hashes * _HASH_MULTIPLIER
        for shift in range(1, n):
            ngram_hashes[:-shift] ^= word_hashes[shift:]
            ngram_hashes *= _HASH_MULTIPLIER
        return ngram_hashes


class EncodingCache:
    """Encodes byte strings as integer sequences, caching up to ``max_bytes`` of entries.

    Most words in a corpus are repeats, so ``encode_fn`` only runs on a small fraction of them.
    """

    def __init__(
        self, encode_fn: Callable[[list[bytes]], Sequence], max_bytes: int = 64 << 20
    ):
        self._translate = encode_fn
        self._capacity = max_bytes
        self._forget()

    def __call__(self, keys: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._runs.nbytes > self._capacity:
            self._forget()
        encoded = keys.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(missing_keys)
        )
        new_values = pa.array(
            self._translate(missing_keys.to_pylist()), self._runs.type
        )
        self._known = pa.concat_arrays([self._known, missing_keys])
        self._runs = pa.concat_arrays([self._runs, new_values])
        return self._runs.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._runs = pa.array([], pa.list_(pa.int32()))


def concat_runs(sequences: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the sequences between consecutive bounds, e.g. per-word ids into per-text ids."""
    return pa.ListArray.from_arrays(sequences.offsets.take(bounds), sequences.values)

"""Tests for word tokenization into flat arrays, the encoding cache and batch slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.batches import slice_by_size
from quotemill.llm.words import EncodingCache, Words, concat_runs
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0"), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_on_sliced_batch(texts):
    words = Words(pa.array(["left out", *texts], pa.string())[1:])
    indices = np.arange(words.bounds[-1])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert list(words.phrases(indices, indices + 1)) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(TEXTS_STRATEGY, max_size=5), st.sampled_from([0, 40, 10**6]))
def test_cache_eviction_does_not_change_encodings(batches, capacity):
    cache = EncodingCache(
        lambda uncached: [list(word.strip()) for word in uncached], capacity
    )
    for texts in batches:
        words = Words(pa.array(texts, pa.string()))
        expected = [list("".join(split_words(text)).encode()) for text in texts]
        assert concat_runs(cache(words.array()), words.bounds).to_pylist() == expected


def test_oversized_item_ends_current_slice():
    slices = slice_by_size(np.array([0, 3, 50, 4, 4, 0]), 10)
    assert list(slices) == [slice(0, 3), slice(3, 5), slice(5, 6)]

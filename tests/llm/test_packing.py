"""Tests that sequence packing preserves all tokens and follows sum-of-squares bin packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm.packing import FillLevels, pack_documents, build_padded_sequences
from quotemill.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)


def pack(docs_df, window=64, tokenizer=PACKING_TOKENIZER):
    return pack_documents(docs_df, tokenizer_file(tokenizer), end_id=1, window=window)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_tokenizer_output_and_fill_sequences_without_gaps(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start, ids[start : start + 64].tobytes(), len(ids))
            )
    chunks = pack(make_edge_case_documents(), tokenizer=name).collect()
    assert Counter((c.doc_id, c.start, c.ids, c.doc_tokens) for c in chunks) == Counter(
        expected
    )

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and 4 * chunk.length == len(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 64


@pytest.mark.parametrize("window", [1, 7, 32])
def test_each_placement_minimizes_sum_of_squares(window):
    def sum_of_squares(fills):
        return sum(
            count**2 for level, count in Counter(fills).items() if 0 < level < window
        )

    rng, levels, fills = random.Random(window), FillLevels(window), [0]
    for length in (rng.randint(1, window) for _ in range(300)):
        candidates = [
            (
                sum_of_squares([*fills[:index], fill + length, *fills[index + 1 :]]),
                -fill,
            )
            for index, fill in enumerate(fills)
            if fill + length <= window
        ]
        sequence_id, offset = levels.place(length)
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
        assert (sum_of_squares(fills), -offset) == min(candidates)
        fills += [0] * bool(fills[-1])


def test_packing_is_independent_of_row_order_within_partition():
    docs_df = make_documents(*(prose(seed, seed % 17) for seed in range(200))).coalesce(
        1
    )
    reversed_df = docs_df.sortWithinPartitions(docs_df["doc_id"].desc())
    assert_same_multiset(pack(reversed_df), map(tuple, pack(docs_df).collect()))


def test_sequences_are_concatenated_in_order_and_padded():
    (sequence,) = build_padded_sequences(
        pack(make_documents("a", None).coalesce(1), 5), 9, 5
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist()[1:] == [1, 1, 9, 9]
    assert sequence.lengths == [2, 1]


def test_empty_input_returns_no_rows():
    assert pack(make_documents()).isEmpty()

"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quotemill.llm.simhash import block_masks, drop_near_duplicates, simhash_groups
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def compute_expected_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_expected_groups(rows):
    fingerprints = [compute_expected_simhash(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 4 and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in groups[fingerprint]
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, fingerprint - (fingerprint >> 63 << 64), component_id


def perturb_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates():
    near_duplicates = [
        (100 + n, perturb_text(prose(n % 20, 150), n)) for n in range(100)
    ] + [(99, "ONE")]
    groups_df = simhash_groups(make_edge_case_documents(*near_duplicates))
    assert_same_multiset(
        groups_df["doc_id", "fingerprint", "component_id"],
        compute_expected_groups(EDGE_CASE_ROWS + near_duplicates),
    )


def test_tiling_large_buckets_preserves_connected_components():
    near_duplicates = [(n, perturb_text(prose(0, 160), n)) for n in range(400)]
    expected = list(compute_expected_groups(near_duplicates))
    assert 1 < len({component for *_, component in expected}) < 100
    groups_df = simhash_groups(make_df(DOCUMENT_SCHEMA, near_duplicates), tile_side=10)
    assert_same_multiset(groups_df["doc_id", "fingerprint", "component_id"], expected)


@pytest.mark.parametrize("count", [0, 10**5, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance, count):
    masks = block_masks(distance, count)
    rng = random.Random(0)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not mask & flipped_bits for mask in masks)


def test_deduplication_keeps_exactly_one_row_per_group():
    rows = [
        *[
            (2, prose(1), "fr"),
            (2, prose(1), "de"),
            (2, prose(1), "de"),
            (None, prose(1)),
        ],
        *[(2, prose(2)), (None, prose(3)), (None, prose(3)), (5, None), (6, "")],
    ]
    docs = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_multiset(
        deduplicated_df["doc_id", "text", "lang"],
        [
            (2, prose(1), "de"),
            (2, prose(2), None),
            (None, prose(3), None),
            (5, None, None),
        ],
    )


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(make_documents()).isEmpty()

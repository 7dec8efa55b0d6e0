"""Tests for substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from quotemill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    split_words,
)


def deduplicate_brute_force(rows, window):
    tokenized = [tuple(split_words(text)) for _, text in rows]
    ngrams_by_doc = [
        [words[i : i + window] for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs, rows, window, **options):
    cleaned = remove_repeated_passages(docs, window, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in cleaned
    )
    assert actual == Counter(deduplicate_brute_force(rows, window))


def test_edge_cases_and_window_size_boundaries_match_brute_force():
    shared_passage_rows = [
        (
            100 + 2 * size + copy,
            f"{prose(900 + 2 * size + copy, 7)} {prose(50 + size, size)} x{copy}",
        )
        for size in (34, 35, 36, 120)
        for copy in (0, 1)
    ]
    long_text_excerpt_rows = [(30, f"{prose(1_200, 100)}\t{prose(1_201, 50)} end")]
    extra_rows = shared_passage_rows + long_text_excerpt_rows
    assert_matches_brute_force(
        make_edge_case_documents(*extra_rows), EDGE_CASE_ROWS + extra_rows, 35
    )


@pytest.mark.parametrize(
    ("window", "group_size"), [(1, 5), (9, 1_000), (13, 3), (16, 1)]
)
def test_random_texts_from_two_word_vocabulary_match_brute_force(window, group_size):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "ab"], k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(
        make_documents(*texts), list(enumerate(texts)), window, group_size=group_size
    )


def test_salted_groups_deduplicate_passage_shared_by_all_documents():
    texts = [
        f"{prose(seed, 41)} {prose(0, 33 + seed % 5)} x{seed}" for seed in range(1, 200)
    ]
    assert_matches_brute_force(
        make_documents(*texts), list(enumerate(texts)), 35, group_size=7
    )


def test_span_removal_preserves_surrounding_whitespace():
    texts = [
        "a  b x y z c",
        "d\nx y\tz e\n\nf",
        "x y z",
        " g  h ",
        None,
        "",
        "i x y",
        "z j",
    ]
    cleaned = (
        remove_repeated_passages(make_documents(*texts), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned] == ["a  b c", "d\ne\n\nf", "", *texts[3:]]
    assert [row.removed_spans for row in cleaned[:4]] == [
        [(2, 5)],
        [(1, 4)],
        [(0, 3)],
        [],
    ]


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(make_documents()).isEmpty()

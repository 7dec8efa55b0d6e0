"""Tests for quality rule metrics (against a brute-force reference) and threshold boundaries."""

from collections import Counter

import pytest

from quotemill.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def get_failed_rules(*texts, **options):
    rows = (
        apply_quality_rules(make_documents(*texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept == (not row.failed_rules) for row in rows)
    return [row.failed_rules for row in rows]


def test_counts_match_brute_force_on_edge_cases():
    extra_rows = [
        (20, "a b c a b c! a b c\x01 a b"),
        (21, "x\nx\nx \n \n \n#|<x>"),
        (22, "a a a a"),
    ]
    result_df = apply_quality_rules(make_edge_case_documents(*extra_rows))
    expected = [
        (doc_id, *compute_expected_counts(text), "extra")
        for doc_id, text in [*EDGE_CASE_ROWS, *extra_rows]
    ]
    assert_same_multiset(result_df.select("doc_id", *COUNT_COLUMNS, "`a.b`"), expected)


def test_thresholds_are_inclusive():
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    assert get_failed_rules(prose(1, 50), prose(1, 49), None, "") == [
        [],
        *[["length"]] * 3,
    ]
    assert get_failed_rules(half_repeated, half_repeated.replace(prose(2, 1), "")) == [
        [],
        ["repetition"],
    ]
    assert get_failed_rules(prose(1, 70) + "#" * 7, prose(1, 70) + "#" * 8) == [
        [],
        ["symbols"],
    ]


@pytest.mark.parametrize(
    ("rule", "text"),
    [
        ("word_length", f"{prose(1)} {'x' * 900}"),
        ("letters", f"{prose(1)} {'7' * 400}"),
        ("capitals", prose(1).upper()),
        ("stop_words", prose(1).replace("the", "tha")),
        ("duplicate_lines", prose(1) + "\nmenu" * 5),
        ("bullet_lines", "\n".join(f"- {prose(seed, 8)}" for seed in range(10))),
        ("ellipsis_lines", "\n".join(f"{prose(seed, 8)}…" for seed in range(10))),
    ],
)
def test_low_quality_text_fails_only_the_expected_rule(rule, text):
    assert get_failed_rules(text) == [[rule]]


def test_custom_rules_override_defaults():
    rules = [QualityRule("brief", "n_words", most=2)]
    assert get_failed_rules("a b", "a b c", rules=rules) == [[], ["brief"]]
    assert get_failed_rules("a", rules=[]) == [[]]


def test_empty_input_returns_no_rows():
    assert apply_quality_rules(make_documents()).isEmpty()

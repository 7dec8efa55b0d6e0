"""Tests for template-based line deduplication. All names and addresses are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from quotemill.llm.lines import WILDCARD, drop_template_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)

NAMES = ["Ada", "Bo", "Cy", "Di", "Eve"]


def get_line_templates(*lines):
    texts = [f"{prose(seed)}\n{line}\n\nend{seed}" for seed, line in enumerate(lines)]
    cleaned_rows = (
        drop_template_lines(make_documents(*texts)).orderBy("doc_id").collect()
    )
    for seed, row in enumerate(cleaned_rows):
        assert row.text == (
            f"{prose(seed)}\n\nend{seed}" if row.removed_lines else texts[seed]
        )
    return [
        row.removed_lines[0].template if row.removed_lines else None
        for row in cleaned_rows
    ]


def test_masks_variable_fields_and_preserves_non_template_lines():
    expected = {}
    for number, name in enumerate(NAMES):
        byline = f"Posted by {name} on 2026-01-0{number} in {name}ville news"
        contact = f"{number}  comments so far, write to {name}@example.com"
        expected |= {
            byline: "Posted by <*> on <*> in <*> news",
            contact: "<*> comments so far, write to <*>",
            f"Posted by {prose(50 + number, 6)}": None,
            f"{number} {number + 10} {number + 20}": None,
            f"{name} was here before us": None,
        }
    assert get_line_templates(*expected) == list(expected.values())


@pytest.mark.parametrize("fields", [4, 8, 9])
def test_long_line_allows_up_to_40_percent_variable_tokens(fields):
    def make_line(name):
        words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
        words[2 : 2 + 2 * fields : 2] = [name] * fields
        return " ".join(words)

    assert (
        get_line_templates(*map(make_line, NAMES))
        == [make_line(WILDCARD) if fields <= 8 else None] * 5
    )


def test_handles_lines_with_thousands_of_variable_fields():
    def make_line(name):
        return "Signed by" + f" our member {name}" * 25_000

    assert [
        template == make_line(WILDCARD)
        for template in get_line_templates(*map(make_line, NAMES))
    ] == [True] * 5


def test_template_requires_five_distinct_documents():
    assert (
        get_line_templates(*["Share this"] * 5, *["Read on"] * 4)
        == ["Share this"] * 5 + [None] * 4
    )


def test_spare_one_retains_one_near_duplicate():
    texts = [f"{prose(1)}\n{prose(2)} {name}" for name in NAMES]
    cleaned_texts = [
        row.text
        for row in drop_template_lines(make_documents(*texts), spare_one=True).collect()
    ]
    assert cleaned_texts.count("") == 4 and max(cleaned_texts) in texts


def test_removes_only_boilerplate_from_edge_case_rows():
    duplicates = [(20, "a copy\nof one text")] * 9
    footers = [
        (30 + seed, "Home\n" * seed + prose(30 + seed) + "\nHome") for seed in range(5)
    ]
    cleaned_df = drop_template_lines(
        make_edge_case_documents(*duplicates, *footers, (None, "Home"))
    )
    expected = [
        (doc_id, text, len(text.split("\n")) if text else 0)
        for doc_id, text in EDGE_CASE_ROWS + duplicates
    ]
    expected += [(30 + seed, prose(30 + seed), seed + 2) for seed in range(5)] + [
        (None, "", 1)
    ]
    assert_same_multiset(cleaned_df["doc_id", "text", "n_lines"], expected)


@pytest.mark.parametrize("longest", [9, 24])
def test_random_lines_match_reference_implementation(longest):
    rng = random.Random(0)

    def generate_line():
        return " ".join(
            rng.choices("abcdef", [20, 4, 1, 1, 1, 1], k=rng.randint(1, longest))
        )

    def get_max_wildcards(tokens):
        return len(tokens) * 2 // 5

    def get_blocking_keys(tokens):
        num_blocks = get_max_wildcards(tokens) + 1
        suffix = tokens[2:]
        bounds = [block * len(suffix) // num_blocks for block in range(num_blocks + 1)]
        return [
            (len(tokens), tokens[:2], n, suffix[bounds[n] : bounds[n + 1]])
            for n in range(num_blocks)
        ]

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:2], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    lines = [(text, tuple(line.split())) for text in texts for line in text.split("\n")]
    key_counts = Counter(
        key for _, tokens in lines for key in get_blocking_keys(tokens)
    )
    candidates = {
        line
        for line in lines
        if max(key_counts[key] for key in get_blocking_keys(line[1])) >= 5
    }
    token_counts = Counter(
        key for _, tokens in candidates for key in get_token_keys(tokens)
    )
    templates = {}
    texts_by_template = defaultdict(set)
    for text, tokens in candidates:
        supports = [token_counts[key] for key in get_token_keys(tokens)]
        min_support = sorted(supports)[get_max_wildcards(tokens)]
        templates[tokens] = tuple(
            t if s >= min_support else WILDCARD for t, s in zip(tokens, supports)
        )
        texts_by_template[templates[tokens]].add(text)

    def should_keep(line):
        return len(texts_by_template[templates.get(tuple(line.split()))]) < 5

    expected = ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]
    assert expected != texts and any(expected)
    assert_same_multiset(
        drop_template_lines(make_documents(*texts))["doc_id", "text"],
        enumerate(expected),
    )


def test_empty_input_returns_no_rows():
    assert drop_template_lines(make_documents()).isEmpty()

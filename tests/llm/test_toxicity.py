"""Tests for the abuse grammar and model fitting. All insults and threats are synthetic test data."""

import random

import pytest

from quotemill.llm import abuse_grammar as grammar
from quotemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXICITY_CASES = {
    "You are an idiot.": (True, ["insult", "target"]),
    "What a MORON!": (True, ["insult"]),
    "You are not an idiot.": (False, ["insult", "target", "negated"]),
    "That is not true, but you're stupid": (True, ["insult", "target"]),
    "Someone called you an idiot.": (False, ["insult", "target", "reported"]),
    "The word “idiot” is rude.": (False, ["insult", "reported"]),
    "Someone said hello\nidiot": (True, ["insult"]),
    "I’ll kill you": (True, ["threat", "target"]),
    "I will never hurt you": (False, ["threat", "negated", "target"]),
    "Kill the process first.": (False, ["violence"]),
    "Take out the trash. You may rest then.": (False, ["slight"]),
    "You are trash": (True, ["slight", "target"]),
}


def test_score_depends_on_clause_context():
    scored = score_toxicity(make_documents(*TOXICITY_CASES)).collect()
    actual = {
        row.text: (row.score >= 0.5, *(clause.cues for clause in row.clauses))
        for row in scored
    }
    assert actual == TOXICITY_CASES


def test_highest_scoring_parse_is_selected():
    clause = [
        grammar.NEGATION,
        grammar.INSULT,
        *[grammar.OTHER] * 5,
        grammar.INSULT,
        grammar.TARGET,
    ]
    get_best_parse = grammar.Grammar().best_reading
    assert get_best_parse(clause, grammar.PRIOR_WEIGHTS) == (3.5, ("insult", "target"))
    assert (
        get_best_parse([grammar.TARGET, grammar.OTHER], grammar.PRIOR_WEIGHTS) is None
    )


def test_edge_cases_get_baseline_score_and_long_text_is_not_truncated():
    scored = score_toxicity(
        make_edge_case_documents((20, f"{prose(0, 200_000)}. You idiot"))
    ).collect()
    (toxic_row,) = [row for row in scored if row.clauses]
    assert (toxic_row.doc_id, toxic_row.clauses[0].clause) == (
        20,
        "You idiot",
    ) and 0.9 < toxic_row.score < 1
    baseline_scores = [row.score for row in scored if not row.clauses]
    assert baseline_scores == pytest.approx([0.0067] * len(EDGE_CASE_ROWS), abs=1e-4)


def test_fit_learns_new_insults_and_stems_from_labels():
    def make_text(seed, suffix):
        return (
            f"{prose(seed, 20)} zorblat{suffix}. {prose(-seed, 9)}"
            if seed % 8 == 0
            else prose(seed)
        )

    docs = with_conflicting_columns(
        make_documents(*(make_text(seed, "ing") for seed in range(300)), None)
    )
    labels = [(seed, int(seed % 8 == 0)) for seed in range(301)] + [
        (None, 1),
        (1, None),
        (8, 1),
    ]
    model = fit_toxicity(docs, make_df(LABEL_SCHEMA, labels))
    assert model.lexicon.terms["zorblating"] == grammar.INSULT
    assert model.lexicon.classes(b"Zorblater,") == [grammar.STEM]
    held_out_df = score_toxicity(
        make_documents(*(make_text(seed, "ing") for seed in range(400, 480))), model
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 8 == 0) for row in held_out_df.collect()
    )


def test_duplicates_of_one_toxic_document_do_not_change_lexicon():
    docs = make_documents(*[prose(0)] * 30, *(prose(seed) for seed in range(30, 300)))
    model = fit_toxicity(
        docs, make_df(LABEL_SCHEMA, [(n, int(n < 30)) for n in range(300)])
    )
    assert model.lexicon == ToxicityModel().lexicon


def test_fit_ignores_cooccurring_words_and_demotes_seed_terms_contradicted_by_labels():
    shuffled = [
        " ".join(random.Random(n).sample(prose(0).split(), 80)) for n in range(10)
    ]
    toxic_texts = [
        f"{text} zorblat" for text in (*shuffled, *map(prose, range(10, 30)))
    ]
    docs = make_documents(
        *toxic_texts, *(f"{prose(seed)} vile" for seed in range(30, 300))
    )
    model = fit_toxicity(
        docs, make_df(LABEL_SCHEMA, [(n, int(n < 30)) for n in range(300)])
    )
    classes = [
        model.lexicon.classes(word.encode())
        for word in ("zorblat", prose(0, 1), "vile")
    ]
    assert classes == [[grammar.INSULT], [grammar.OTHER], [grammar.SUSPECT]]


def test_empty_input_returns_default_model_and_no_scores():
    assert fit_toxicity(make_documents(), make_df(LABEL_SCHEMA)) == ToxicityModel()
    assert score_toxicity(make_documents()).isEmpty()

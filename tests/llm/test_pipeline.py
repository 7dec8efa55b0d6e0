"""Per-stage and end-to-end tests for the corpus pipeline."""

from hashlib import md5

import pytest

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)
ALL_DOC_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
PROSE_DOC_IDS = [None, -(2**63), 10, 10, 2**63 - 1]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [*PROSE_DOC_IDS, 9, 9]),
        ("line_dedup", ALL_DOC_IDS),
        ("simhash_dedup", [*PROSE_DOC_IDS, 1, 4, 5, 6, 7, 8, 9]),
        ("substring_dedup", [*PROSE_DOC_IDS, None, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_cleaning_stage_handles_edge_case_rows(spark, name, kept):
    result_df = STAGES[name](spark, make_edge_case_documents(), "")
    assert result_df.dtypes == make_documents().dtypes
    length_check_df = result_df.selectExpr("doc_id", "n_chars <=> length(text)")
    assert_same_multiset(length_check_df, [(doc_id, True) for doc_id in kept])


def test_packing_retains_all_edge_case_rows(spark):
    chunks_df = STAGES["packing"](spark, make_edge_case_documents(), "")
    assert_same_multiset(
        chunks_df.filter("start = 0").select("doc_id"), zip(ALL_DOC_IDS)
    )


def test_packed_output_reflects_all_cleaning_stages(spark, tmp_path):
    clean = {n: prose(n) for n in range(5)} | {
        5: prose(5, 900),
        6: prose(6, 81),
        7: prose(7, 81),
    }
    raw = clean | {n: f"{clean[n]}\nUpdated {n} days ago" for n in range(5)}
    raw |= {n: f"{clean[n]} {prose(50, 60)}" for n in (6, 7)}
    raw |= {8: "too short", 9: "buy now " * 99, 10: clean[5], 11: f"{clean[5]} more"}
    make_df(DOCUMENT_SCHEMA, raw.items()).write.parquet(f"{tmp_path}/documents.parquet")
    canonical_doc_id = min(range(5), key=lambda n: md5(raw[n].encode()).digest())
    clean[canonical_doc_id] = raw[canonical_doc_id]
    expected_df = STAGES["packing"](spark, make_df(DOCUMENT_SCHEMA, clean.items()), "")
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_multiset(
        chunks_df["doc_id", "ids"], map(tuple, expected_df["doc_id", "ids"].collect())
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents().write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

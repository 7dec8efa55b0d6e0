"""Tests for the built-in queries on the sample corpus, against independent reference results."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotemill.llm import queries, sql
from tests.llm.test_simhash import compute_expected_groups


@pytest.fixture(scope="module")
def column(data_dir):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, sql.QUALITY_RULES_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["quality", "substrings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).order("doc_id").to_arrow_table()
    assert (
        query(spark, data_dir).toArrow().sort_by("doc_id").to_pylist()
        == expected.to_pylist()
    )


def test_quality_rules_agree_with_labels(spark, data_dir, column):
    labels = column("labels", "quality")
    rows = queries.quality_rules(spark, data_dir).filter("NOT base_failed").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.99
    )


def test_packed_pieces_have_correct_checksums_and_low_padding(spark, data_dir, column):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    texts = column("documents", "text")
    pieces = queries.packed_pieces(spark, data_dir).collect()
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4"))
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_simhash_groups_match_brute_force(spark, data_dir, column):
    expected = compute_expected_groups(list(column("documents", "text").items()))
    expected_hex = [
        (doc_id, f"{simhash % 2**64:016x}", component_id)
        for doc_id, simhash, component_id in expected
    ]
    assert sorted(queries.simhash_dedup(spark, data_dir).collect()) == sorted(
        expected_hex
    )


def test_toxicity_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, column, tmp_path
):
    labels = column("labels", "toxic")
    scores = queries.toxicity_scores(spark, data_dir).collect()
    held_out = {row.doc_id: row.predicted for row in scores if row.held_out}
    assert held_out.keys() == {
        r.doc_id for r in scores if zlib.crc32(b"%d" % r.doc_id) % 5 == 0
    }
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out.items()
        if doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 4 * (
        outcomes.count((0, 1)) + outcomes.count((1, 0))
    )

    flipped = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores
    )


def test_page_texts_extracts_article_content(spark, data_dir, column):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column("pages", "html").items()
    }
    pages = queries.page_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in pages} == expected
    assert all(row.n_chars == len(row.text) for row in pages)


def test_nearest_neighbours_have_high_recall(spark, data_dir, column):
    vectors = column("embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = ids[np.argsort(9 * np.eye(len(ids)) - matrix @ matrix.T)[:, :5]]
    expected = {
        (query_id, vec_id)
        for query_id, top_k in zip(ids, nearest)
        if query_id % 50 == 0
        for vec_id in top_k
    }
    actual = queries.nearest_neighbours(spark, data_dir)["query_id", "vec_id"].collect()
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_sentencepiece_ids_match_reference_library(spark, data_dir, column):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    expected = {
        doc_id: (processor.encode(text), True)
        for doc_id, text in column("documents", "text").items()
    }
    rows = queries.sentencepiece_round_trip(spark, data_dir).collect()
    assert {row.doc_id: (row.ids, row.round_trip) for row in rows} == expected


def test_license_scan_finds_documents_with_license_notices(
    spark, data_dir, column, capsys
):
    texts = column("documents", "text")
    scan_df = queries.license_scan(spark, data_dir)
    license_pattern = (
        "MIT License|Apache License|General Public License|CC BY-NC|All rights reserved"
    )
    expected = {
        doc_id for doc_id, text in texts.items() if re.search(license_pattern, text)
    }
    assert (
        expected
        and {row.doc_id for row in scan_df.collect() if row.licenses} == expected
    )
    scan_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (queries.quality_rules, "Exchange|Python|Arrow"),
        (queries.line_dedup, "Python|Arrow"),
        (queries.packed_pieces, "Exchange"),
        (queries.sentencepiece_round_trip, "Exchange"),
    ],
)
def test_plans_avoid_unnecessary_shuffles_and_python_udfs(
    spark, data_dir, capsys, query, absent
):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search(absent, plan)
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )

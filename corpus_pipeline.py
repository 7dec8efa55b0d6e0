"""Clean, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, with ``n_chars`` recomputed from the current text;
other columns are dropped. Null ids, languages and sources pass through, long texts are not
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from quotemill.llm import lines, packing, quality, simhash, substrings
from quotemill.llm.columns import WORD_PATTERN
from quotemill.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_table,
    tokenizer_file,
)
from quotemill.llm.staging import interim_tables, materialize_for_result
from quotemill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail the quality rules. Duplicate rows are kept."""
    return _select_document_columns(quality.apply_quality_rules(docs).filter("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left with no words.

    Each template is retained in one text, because near-duplicates are still present and would
    otherwise all be emptied. Texts that were already null or empty are kept, and duplicate rows
    are treated identically.
    """
    cleaned = lines.drop_template_lines(docs, spare_one=True)
    unchanged = size("removed_lines") == 0
    return _select_document_columns(
        cleaned.filter(unchanged | col("text").rlike(WORD_PATTERN))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Null and empty texts form one group."""
    return _select_document_columns(
        simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word spans, and drop documents left with no words.

    Texts that were already null or empty are kept. Passages shared by duplicate rows count as
    duplicates.
    """
    cleaned = substrings.remove_repeated_passages(docs, window=35)
    return _select_document_columns(
        cleaned.filter("n_removed = 0 OR n_removed < n_words")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token ids.

    A null or empty text is encoded as just the end-of-document token.
    """
    segments = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents.parquet`` in a folder, with a Parquet table after each."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with interim_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_for_result(last_stage(spark, docs, sf_dir))


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.input).write.parquet(arguments.output)

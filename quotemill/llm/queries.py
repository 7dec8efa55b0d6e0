"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads ``<name>.parquet`` data."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from quotemill.llm import (
    licenses,
    lines,
    main_text,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    simhash,
    substrings,
    toxicity,
)
from quotemill.llm.columns import split_words
from quotemill.storage.files import Folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
_BYTES_PER_TASK = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by id for parallelism if it is too small for Spark to split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    n_partitions = Folder(spark, path).size() // _BYTES_PER_TASK
    if 1 < n_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(n_partitions, df.columns[0])
    return df


def tokenizer_file(name: str) -> str:
    """Return the path to a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with boilerplate lines removed, plus the templates of those lines."""
    cleaned = lines.drop_template_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed, "removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "clauses"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of the element that contains it."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; return removed word counts and a hash of the kept text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(array_join(split_words(col("text")), " "), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 50 = 0"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_and_verify(docs, tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results. ``base_failed`` flags short or repetitive texts."""
    evaluated = quality.apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(["length", "repetition"]))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document and the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    return scanned.select("doc_id", "licenses", "findings")

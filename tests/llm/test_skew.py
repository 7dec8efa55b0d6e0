"""Data skew tests: a third of the rows share a text or host, with auto-broadcast joins disabled."""

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from quotemill.llm.lines import drop_template_lines
from quotemill.llm.main_text import extract_main_text
from quotemill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import make_documents, prose

NUM_ROWS = 3_000


@pytest.fixture
def crowded(spark, configure, tmp_path):
    texts = [f"{prose(i % 3 and i, 40)}\nHome page" for i in range(NUM_ROWS)]
    make_documents(*texts).repartition(16).write.parquet(f"{tmp_path}/docs")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "64k")
    configure("spark.sql.shuffle.partitions", "24")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    return spark.read.parquet(f"{tmp_path}/docs")


def as_pages(docs):
    host = when(col("doc_id") % 3 == 1, "hot").otherwise(col("doc_id").cast("string"))
    return extract_main_text(
        docs.select(concat(lit("//"), host).alias("url"), col("text").alias("html"))
    )


@pytest.mark.parametrize(
    ("operator", "copy_becomes"),
    [
        (remove_repeated_passages, ""),
        (drop_template_lines, prose(0, 40)),
        (as_pages, f"{prose(0, 40)} Home page"),
    ],
    ids=["substrings", "lines", "pages"],
)
def test_skewed_key_is_spread_across_partitions(crowded, operator, copy_becomes):
    result_pdf = (
        operator(crowded).select("text", spark_partition_id().alias("task")).toPandas()
    )
    assert (
        len(result_pdf) == NUM_ROWS
        and (result_pdf["text"] == copy_becomes).sum() == NUM_ROWS / 3
    )
    assert result_pdf["task"].value_counts().max() < NUM_ROWS / 8

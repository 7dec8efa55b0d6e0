"""Skew handling for texts with so many exact duplicates that joining on them overloads one task.

Adaptive query execution cannot be relied on to split these partitions: it detects skew by
compressed input size, and duplicates compress to almost nothing.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from quotemill.llm.columns import text_key
from quotemill.llm.staging import Store, materialize_for_result
from quotemill.session import get_shuffle_partitions


class SkewedTexts:
    """Handles texts in ``docs`` that have more rows than an average shuffle partition.

    There is at most one skewed text per partition, which bounds the broadcast size.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._texts = docs.select(text_key(docs["text"]).alias("text_key"), "text")
        rows_per_partition = (
            docs.count() // get_shuffle_partitions(docs.sparkSession) + 1
        )
        key_counts = self._texts.groupBy("text_key").agg(count("*").alias("copies"))
        salt_counts = key_counts.withColumn(
            "salts", ceil(col("copies") / rows_per_partition)
        )
        self._crowds = materialize_for_result(salt_counts.filter("salts > 1"))

    def thinned_texts(self, max_copies: int, store: Store) -> DataFrame:
        """Return each row's ``text_key`` and ``text``, capping each skewed text at ``max_copies``.

        Use this when duplicates beyond ``max_copies`` cannot affect the result.
        """
        if self._crowds.isEmpty():
            return self._texts
        skewed_keys = broadcast(self._crowds)
        distinct_skewed = store(self._texts.join(skewed_keys, "text_key").distinct())
        copy_no = explode(sequence(lit(1), least("copies", lit(max_copies))))
        return self._texts.join(skewed_keys, "text_key", "anti").union(
            distinct_skewed.withColumn("copy", copy_no).select("text_key", "text")
        )

    def joined_with(self, lookup: DataFrame) -> DataFrame:
        """Left-join the documents to ``lookup`` on ``text_key``, salting the skewed keys."""
        key_col, salts_col, partition_col, salt_col = (
            f"helper_{uuid.uuid4().hex}" for _ in range(4)
        )
        skewed_keys = broadcast(
            self._crowds.select("text_key", "salts").toDF(key_col, salts_col)
        )
        num_salts = coalesce(salts_col, lit(1))
        salted_docs = (
            self._docs.withColumns(
                {
                    key_col: text_key(self._docs["text"]),
                    partition_col: spark_partition_id(),
                }
            )
            .join(skewed_keys, key_col, "left")
            .withColumn(salt_col, pmod(partition_col, num_salts))
        )
        replicated_lookup = (
            lookup.withColumn(key_col, lookup["text_key"])
            .join(skewed_keys, key_col, "left")
            .withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        )
        return salted_docs.join(replicated_lookup, [key_col, salt_col], "left")

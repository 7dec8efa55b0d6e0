"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm is
online, so each partition is tokenised and packed in a single pass with no shuffle.
"""

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from quotemill.llm.batches import broadcast_model, split_batches
from quotemill.llm.words import EncodingCache, Words, concat_runs

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_PIECE_ARROW_TYPE = pa.struct(
    (name, pa.binary() if type_name == "binary" else pa.int64())
    for name, type_name in map(str.split, PIECE_SCHEMA.split(","))
)
_SEQUENCES_PER_PARTITION = 1 << 33
_UNAVAILABLE = 1 << 40


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``window`` tokens.

    ``end_id`` is appended to each document. Only documents longer than ``window`` are split, into
    full windows plus a remainder. The result has one row per piece, with its token ``ids`` as
    little-endian 32-bit integers, its ``start`` within the document's ``doc_tokens`` tokens, its
    ``length``, and its ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not
    consecutive.

    Null or empty text encodes to just ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no
    pieces. Each partition is sorted longest text first, so short texts fill the remaining gaps.
    Ties are broken by id and text to keep task retries deterministic.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the submitting machine.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        get_encoder = broadcast_model(docs.sparkSession, _Encoder, file.read())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill_levels = FillLevels(window)
        for batch in split_batches(batches):
            base_sequence_id = batch["part"][0].as_py() * _SEQUENCES_PER_PARTITION
            pieces = []
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), get_encoder()(batch["text"])
            ):
                ids = np.append(tokens.values.to_numpy(), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    sequence_idx, offset = fill_levels.place(len(piece))
                    location = (base_sequence_id + sequence_idx, offset)
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece),
                            piece.tobytes(),
                            len(ids),
                            *location,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_ARROW_TYPE))

    df = docs.select(col("doc_id").cast("long"), "text")
    df = df.sortWithinPartitions(octet_length("text").desc(), "doc_id", "text")
    return df.withColumn("part", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces by ``sequence_id`` into padded ``ids`` and a list of piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id", padded_ids.alias("ids"), col("parts.length").alias("lengths")
        )
    )


class FillLevels:
    """Bin-packing state: partially filled sequences, indexed by token count."""

    def __init__(self, window: int):
        self._window = window
        self._opened = 0
        self._waiting: list[list[int]] = [[] for _ in range(window)]
        # Change in the sum of squared counts when a sequence leaves or enters each fill level.
        self._leaving = np.array([0] + [_UNAVAILABLE] * window)
        self._entering = np.array([1] * window + [0])

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and offset.

        Chooses the sequence that minimises the sum of squares, preferring the fullest on ties.
        """
        max_level = self._window - length
        cost_deltas = self._leaving[: max_level + 1] + self._entering[length:]
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            sequence_idx = self._waiting[level].pop()
            self._recount(level)
        else:
            sequence_idx, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._waiting[level + length].append(sequence_idx)
            self._recount(level + length)
        return sequence_idx, level

    def _recount(self, level: int) -> None:
        count = len(self._waiting[level])
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._entering[level] = 1 + 2 * count


class _Encoder:
    """Tokenises batches of texts, caching per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = b"It's  one\n\nof the 2 ,\t(few) \r\x0b\x0cprobes."
        text_tokens, *word_tokens = self._encode(
            [probe, *(word + b" " for word in probe.split())]
        )
        self._by_word = text_tokens == [
            token for tokens in word_tokens for token in tokens
        ]
        self._memo = EncodingCache(self._encode)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
            return pa.array(self._encode(raw_texts), pa.list_(pa.int32()))
        words = Words(texts)
        return concat_runs(self._memo(words.array()), words.bounds)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        # Encoding objects are large, so encode in small batches to limit memory use.
        batches = batched((text.decode(errors="replace") for text in texts), 256)
        encode = self._tokenizer.encode_batch_fast
        return [
            enc.ids
            for batch in batches
            for enc in encode(batch, add_special_tokens=False)
        ]

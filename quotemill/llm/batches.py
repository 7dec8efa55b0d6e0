"""Run Python functions on Arrow batches of text with bounded memory."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.columns import columns_except

BATCH_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices that exceed ``target_size`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Group texts into slices of about ``batch_bytes`` bytes. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, releasing unused Arrow memory after each one."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def make_batch_udf(
    func: Callable[..., Sequence], schema: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns the columns of ``schema``.

    ``func`` receives an array of texts totaling about ``batch_bytes`` bytes and the matching slices
    of any other arguments, and returns one sequence of values per column.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batch(*args: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_texts_by_bytes(args[0], batch_bytes):
            columns = func(*(arg[row_slice] for arg in args))
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    batch_udf = arrow_udf(process_batch, return_type)
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return lambda *args: inline(array(batch_udf(*args)))


def with_computed_columns(
    docs: DataFrame, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each ``text``; see :func:`make_batch_udf`."""
    passthrough_cols = columns_except(docs, StructType.fromDDL(schema).names)
    return docs.select(*passthrough_cols, make_batch_udf(func, schema)(docs["text"]))


def with_streamed_columns(
    docs: DataFrame, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Like :func:`with_computed_columns`, but for Arrow results as large as the input texts.

    A UDF must return thousands of rows at once, whereas ``mapInArrow`` emits each small batch as
    soon as it is ready. The trade-off is that all other columns pass through the Python worker too.
    """
    new_schema = StructType.fromDDL(schema)
    input_df = docs.select(*columns_except(docs, new_schema.names))
    aliases = [
        "text" if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(input_df.columns)
    ]
    aliased_df = input_df.toDF(*aliases)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.columns, *func(batch["text"])], aliases + new_schema.names
            )

    result_df = aliased_df.mapInArrow(
        process_batches, StructType([*aliased_df.schema, *new_schema])
    )
    return result_df.toDF(*input_df.columns, *new_schema.names)


def broadcast_model[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` on workers.

    Python workers cache broadcast values across tasks, so the built model is reused as well.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": args})

    def get_model():
        state = broadcast_state.value
        if "built" not in state:
            # A model from an earlier query may not have been garbage collected yet.
            gc.collect()
            state["built"] = factory(*state["source"])
        return state["built"]

    return get_model

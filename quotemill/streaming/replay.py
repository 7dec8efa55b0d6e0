"""Replay a recorded log through a streaming job to rebuild its output or test it on past data."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.messages import with_trigger
from quotemill.session import run_concurrently
from quotemill.storage.files import Folder
from quotemill.storage.scratch import temporary_folder
from quotemill.streaming.runner import StreamRunner, await_streams

StreamJob = Callable[[DataFrame, StreamRunner], Sequence[StreamingQuery]]

_MIN_DELIVERIES = 2
_ROWS_PER_CORE = 1_000_000


def iter_replay_streams(
    log_df: DataFrame, trigger_ms: int, deliveries: int | None = None
) -> Iterator[DataFrame]:
    """Split a log into trigger-aligned chunks and yield streams that each add the next chunk.

    A file source does not guarantee read order. Order is enforced here by exposing the next chunk
    only after the job has processed the previous one and restarted.
    The chunks are a temporary copy of the log, deleted when iteration ends.

    Args:
        deliveries: Number of chunks. Defaults to enough to keep each batch moderately sized.
    """
    spark = log_df.sparkSession
    with temporary_folder(spark, "replay") as path:
        chunks = _write_spans(log_df, path, trigger_ms, deliveries)
        for count in range(1, max(len(chunks), 1) + 1):
            visible_chunks = ",".join(chunks[:count]) or "none"
            yield spark.readStream.schema(log_df.schema).parquet(
                f"{path}/{{{visible_chunks}}}"
            )


def replay_incrementally(
    job: StreamJob,
    log_df: DataFrame,
    runner: StreamRunner,
    deliveries: int | None = None,
) -> None:
    """Replay a log through a job, restarting the job from its checkpoint for each chunk."""
    if not runner.drain:
        raise ValueError("a replay needs a runner that drains")
    for stream in iter_replay_streams(log_df, runner.trigger_ms, deliveries):
        await_streams(job(stream, runner))


def replay_continuously(
    job: StreamJob,
    log_df: DataFrame,
    runner: StreamRunner,
    on_chunk: Callable[[], None],
    deliveries: int | None = None,
) -> None:
    """Replay a log without restarting the job; ``on_chunk`` runs concurrently with each chunk."""
    spark = log_df.sparkSession
    with temporary_folder(spark, "replay") as path:
        chunks = _write_spans(log_df, path, runner.trigger_ms, deliveries)
        folder = Folder(spark, path)
        queries = job(
            spark.readStream.schema(log_df.schema).parquet(f"{path}/shown-*"), runner
        )
        try:
            for index, chunk in enumerate(chunks):
                folder.move(chunk, f"shown-{index}")
                run_concurrently(
                    spark, on_chunk, *(query.processAllAvailable for query in queries)
                )
        finally:
            for query in queries:
                query.stop()


def _write_spans(
    log_df: DataFrame, path: str, trigger_ms: int, deliveries: int | None
) -> list[str]:
    """Write a log as trigger-aligned chunks of similar size; return their folder names in order."""
    spark = log_df.sparkSession
    trigger_df = with_trigger(log_df, trigger_ms)
    rows_per_chunk = spark.sparkContext.defaultParallelism * _ROWS_PER_CORE
    deliveries = deliveries or max(
        _MIN_DELIVERIES, math.ceil(log_df.count() / rows_per_chunk)
    )
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    bounds = trigger_df.agg(percentile_approx("trigger", quantiles)).first()[0] or []
    prior_bounds = F.filter(
        lit(bounds).cast("array<bigint>"), lambda x: x < col("trigger")
    )
    chunk_index = size(prior_bounds).alias("delivery")
    trigger_df.select(*log_df.columns, chunk_index).write.partitionBy(
        "delivery"
    ).parquet(path)
    chunks = [
        name for name in Folder(spark, path).names() if name.startswith("delivery=")
    ]
    return sorted(chunks, key=lambda name: int(name.partition("=")[2]))

"""Start streaming queries, manage their checkpoints and write micro-batches to tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.functions.times import SECOND_MS
from quotemill.session import cached
from quotemill.storage.files import Folder
from quotemill.storage.table import MicroBatch, TableSpec
from quotemill.storage.warehouse import Warehouse

DEFAULT_TRIGGER_SECONDS = 5

BatchHandler = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that store their output and checkpoints in a warehouse.

    Checkpoints are stored alongside the output tables, so a query restarted against the same
    warehouse resumes where it stopped, on any machine.

    Attributes:
        trigger_seconds: The interval between micro-batches.
        drain: Process all available data and stop, instead of running indefinitely.
        paced: Use a fixed-interval trigger. If false, a batch starts as soon as there is input.
    """

    warehouse: Warehouse
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
    drain: bool = False
    paced: bool = True

    @property
    def trigger_ms(self) -> int:
        """The interval between micro-batches in milliseconds."""
        return self.trigger_seconds * SECOND_MS

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a streaming query, checkpointing under ``name``."""
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif self.paced:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        return writer.option("checkpointLocation", self._progress_folder(name)).start()

    def append_to_folder(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append streamed rows, exactly once, to the Parquet folder ``layer.name``."""
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.path_of(name)
        )
        return self.start(writer, name)

    def append_to_table(
        self,
        df: DataFrame,
        spec: TableSpec,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply ``transform_batch`` to each micro-batch and append it to a table exactly once."""
        table = self.warehouse.table(spec).create()

        def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            table.append(transform_batch(batch_df), batch)

        return self._start_batches(df.writeStream, spec.name, append_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each non-empty micro-batch, cached to avoid recomputation.

        A batch may be retried after a failure. Tables detect retries by its ``MicroBatch``.
        """

        def process_cached(batch_df: DataFrame, batch: MicroBatch) -> None:
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch)

        return self._start_batches(
            df.writeStream.outputMode(output_mode), name, process_cached
        )

    def late_limit_ms(self, name: str, batch: MicroBatch) -> int:
        """Return the event time up to which Spark drops a batch's rows as late.

        This is the previous batch's watermark, read from the checkpoint's offset log. For the
        first batch it is the epoch.
        """
        if not batch.number:
            return 0
        checkpoint = Folder(self.warehouse.spark, self._progress_folder(name))
        _, metadata, *_ = checkpoint.read_text(
            f"offsets/{batch.number - 1}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]

    def _start_batches(
        self, writer: DataStreamWriter, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        checkpoint = Folder(self.warehouse.spark, self._progress_folder(name))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Include the query ID: deleting the checkpoint resets batch IDs but gives a new query ID.
            handler(
                batch_df,
                MicroBatch(
                    json.loads(checkpoint.read_text("metadata"))["id"], batch_id
                ),
            )

        return self.start(writer.foreachBatch(process_batch), name)

    def _progress_folder(self, name: str) -> str:
        return f"{self.warehouse.path_of('progress')}/{name}"


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

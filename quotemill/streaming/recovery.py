"""Fault injection on recorded messages to verify the consumer's worst-case failure recovery."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from quotemill.streaming.consumer import BatchReport, start_consumer
from quotemill.streaming.replay import iter_replay_streams
from quotemill.streaming.runner import StreamRunner, await_streams

log = logging.getLogger(__name__)


def replay_with_restart(
    messages: DataFrame,
    runner: StreamRunner,
    fail_at_batch: int = 0,
    deliveries: int | None = None,
) -> bool:
    """Replay a log, injecting one failure between a batch's write and its checkpoint commit.

    The restarted consumer reprocesses that batch and continues with the rest of the log.

    Returns:
        Whether the log was long enough to trigger the injected failure.
    """
    failed_batches: list[BatchReport] = []

    def fail_once(report: BatchReport) -> None:
        if report.number >= fail_at_batch and not failed_batches:
            failed_batches.append(report)
            raise InterruptedError(f"planned stop after batch {report.number}")

    for stream in iter_replay_streams(messages, runner.trigger_ms, deliveries):
        already_failed = bool(failed_batches)
        try:
            await_streams(start_consumer(stream, runner, fail_once))
        except StreamingQueryException:
            if already_failed or not failed_batches:
                raise
            log.info("stopped after batch %d as planned", failed_batches[0].number)
            await_streams(start_consumer(stream, runner))
    return bool(failed_batches)

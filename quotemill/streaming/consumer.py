"""Streaming consumer that builds minute candles and live quotes from tick messages.

There is no watermark because arbitrarily late ticks are accepted. All state is kept in tables.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import run_timestamp
from quotemill.operators.candles import build_minute_candles
from quotemill.operators.messages import (
    get_accepted_ticks,
    decode_messages,
    message_sort_key,
    get_rejected_messages,
    reject_out_of_range_timestamps,
    with_trigger,
    clear_accepted_payloads,
)
from quotemill.operators.quotes import update_quotes
from quotemill.schemas import TICK_MESSAGES
from quotemill.session import cached, run_concurrently
from quotemill.storage.table import MicroBatch, TableSpec
from quotemill.storage.warehouse import LIVE_QUOTES, MINUTE_CANDLES
from quotemill.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

REJECTED_MESSAGES = TableSpec(
    "realtime.refused_messages",
    f"{TICK_MESSAGES}, status string",
    partition_by="date(received_at)",
)


class BatchReport(NamedTuple):
    """Counts of the tickers and candles affected by a micro-batch."""

    number: int
    tickers: int
    candles: int


def log_batch(report: BatchReport) -> None:
    """Log a micro-batch report."""
    log.info("batch %d: %d tickers, %d candles", *report)


def start_consumer(
    messages: DataFrame,
    runner: StreamRunner,
    report: Callable[[BatchReport], None] = log_batch,
    outputs: Sequence[TableSpec] = (MINUTE_CANDLES, LIVE_QUOTES),
) -> list[StreamingQuery]:
    """Merge each micro-batch into the candle and quote tables, and quarantine invalid messages.

    Writes are idempotent per batch, so retrying a batch after a failure is safe.

    Args:
        report: Callback invoked after a batch is written, before it is committed to the checkpoint.
        outputs: Which of the candle and quote tables to write.
    """
    warehouse = runner.warehouse
    warehouse.create()
    candles_table = warehouse.table(MINUTE_CANDLES)
    quotes_table = warehouse.table(LIVE_QUOTES)
    rejected_table = warehouse.table(REJECTED_MESSAGES).create()

    def process_batch(decoded: DataFrame, batch: MicroBatch) -> None:
        ticks = with_trigger(get_accepted_ticks(decoded), runner.trigger_ms)
        partial_candles = build_minute_candles(ticks, message_sort_key("trigger", "ts"))
        writers = {
            MINUTE_CANDLES: lambda: candles_table.append(partial_candles, batch),
            LIVE_QUOTES: lambda: quotes_table.replace(
                update_quotes(quotes_table.read(), ticks, run_timestamp()), batch
            ),
        }
        with cached(partial_candles):
            counts, *_ = run_concurrently(
                warehouse.spark,
                partial_candles.agg(count_distinct("ticker"), count("*")).first,
                lambda: rejected_table.append(get_rejected_messages(decoded), batch),
                *(writers[spec] for spec in outputs),
            )
        report(BatchReport(batch.number, *counts))

    decoded = clear_accepted_payloads(
        reject_out_of_range_timestamps(decode_messages(messages))
    )
    return [runner.for_each_batch(decoded, "consumer", process_batch)]

"""Background table compaction, so streaming queries need no maintenance downtime."""

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import InheritableThread

from quotemill.storage.table import Table

log = logging.getLogger(__name__)


@contextmanager
def compacting(tables: Sequence[Table], every_seconds: float) -> Iterator[None]:
    """Compact the tables periodically in a background thread until the context exits.

    A failed compaction leaves the table unchanged. It is logged and retried on the next cycle.
    """
    stop_event = threading.Event()

    def run_compaction_loop() -> None:
        while not stop_event.wait(every_seconds):
            for table in tables:
                try:
                    table.compact()
                except Exception:
                    log.exception("%s could not be compacted", table.spec.name)

    worker = InheritableThread(run_compaction_loop)
    worker.start()
    try:
        yield
    finally:
        stop_event.set()
        worker.join()

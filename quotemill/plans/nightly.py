"""The nightly price job: create, ingest, analytics. Any scheduler can call it once a day."""

import logging
import time
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quotemill.errors import DataError, EmptyInputError
from quotemill.plans.analytics import (
    DAILY_INDICATORS,
    rebuild_analytics,
    refresh_indicators,
)
from quotemill.plans.history import record_runs, initialize_history
from quotemill.plans.ingest import LoadReport, ingest_run
from quotemill.storage.warehouse import STAGED_PRICES, STOCK_PRICES, Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300.0
# Compact a monthly partition after this many loads to bound the merge-on-read cost.
_COMPACTION_THRESHOLD = 7


def run_nightly(
    warehouse: Warehouse,
    downloads: DataFrame,
    run_date: date,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    keep_history: bool = False,
) -> LoadReport:
    """Run the create, ingest and analytics stages for one run date. Reruns add no rows.

    A failed stage is retried up to twice, unless it raises ``DataError``. With ``keep_history``,
    overwritten closes are retained in the history table. If the daily indicators table exists,
    the rows affected by the run are refreshed.
    """
    report = _load_run(
        warehouse, downloads, run_date, retry_delay_seconds, keep_history
    )
    _finalize_loads(warehouse, retry_delay_seconds)
    return report


def catch_up(
    warehouse: Warehouse,
    downloads: DataFrame,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> dict[date, LoadReport | None]:
    """Load every run date in order, then rebuild the analytics once.

    A run with no valid rows is reported as None and does not block later runs.
    """
    reports = {}
    for (run_date,) in sorted(downloads.select("run_date").distinct().collect()):
        try:
            reports[run_date] = _load_run(
                warehouse, downloads, run_date, retry_delay_seconds
            )
        except EmptyInputError as error:
            log.warning("run of %s aborted: %s", run_date, error)
            reports[run_date] = None
    _finalize_loads(warehouse, retry_delay_seconds)
    return reports


def _load_run(
    warehouse: Warehouse,
    downloads: DataFrame,
    run_date: date,
    delay_seconds: float,
    keep_history: bool = False,
) -> LoadReport:
    run_stage = partial(_run_with_retries, delay_seconds=delay_seconds)
    run_stage("create", warehouse.create)
    if keep_history:
        run_stage("history", lambda: _record_run(warehouse, downloads, run_date))
    has_indicators = warehouse.table(DAILY_INDICATORS).exists()
    previous_prices = warehouse.table(STOCK_PRICES).read() if has_indicators else None
    report = run_stage("ingest", lambda: ingest_run(warehouse, downloads, run_date))
    if has_indicators:
        staged_df = warehouse.table(STAGED_PRICES).read()
        run_stage(
            "indicators",
            lambda: refresh_indicators(warehouse, previous_prices, staged_df),
        )
    return report


def _finalize_loads(warehouse: Warehouse, delay_seconds: float) -> None:
    for spec in (STOCK_PRICES, DAILY_INDICATORS):
        compact = partial(warehouse.table(spec).compact, _COMPACTION_THRESHOLD)
        _run_with_retries("compact", compact, delay_seconds)
    _run_with_retries("analytics", lambda: rebuild_analytics(warehouse), delay_seconds)


def _record_run(warehouse: Warehouse, downloads: DataFrame, run_date: date) -> None:
    initialize_history(warehouse, warehouse.table(STOCK_PRICES).read())
    record_runs(warehouse, downloads.filter(downloads["run_date"] == run_date))


def _run_with_retries[T](stage: str, step: Callable[[], T], delay_seconds: float) -> T:
    for retries_left in range(MAX_RETRIES, 0, -1):
        try:
            return step()
        except DataError:
            raise
        except Exception:
            log.exception("stage %s failed; %d retries left", stage, retries_left)
            time.sleep(delay_seconds)
    return step()

"""Daily price ingestion: clean, stage, and upsert into the core table.

Staging and core are written sequentially, each atomically. If a load is interrupted between the two
writes, :func:`upsert_staged` completes it.
"""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from quotemill import schemas
from quotemill.errors import EmptyInputError
from quotemill.functions.times import run_timestamp
from quotemill.operators.cleaning import (
    validate_prices,
    clean_prices,
    get_invalid_prices,
    deduplicate_bars,
    get_rejected_prices,
    get_valid_prices,
)
from quotemill.operators.constraints import enforce_constraints
from quotemill.plans.catalog import Catalog, register_indicator_temp_views
from quotemill.session import cached, run_concurrently
from quotemill.sources.wide_files import (
    validate_files,
    flatten_files,
    find_missing_tickers,
)
from quotemill.storage.table import TableSpec
from quotemill.storage.warehouse import STAGED_PRICES, STOCK_PRICES, Warehouse

log = logging.getLogger(__name__)

CLEANED_RUNS = TableSpec(
    "staging.cleaned_runs",
    f"run_date date, ticker string, trade_date date, {schemas.BAR_VALUES}",
)
REJECTED_ROWS = TableSpec(
    "staging.rejected_rows",
    f"{schemas.PRICE_DOWNLOADS}, reason string, kept_row_id bigint",
)
INVALID_ROWS = TableSpec(
    "staging.invalid_rows",
    f"{schemas.PRICE_DOWNLOADS}, reason string",
    partition_by="run_date",
)
UNDATED_ROWS = TableSpec(
    "staging.undated_rows",
    schemas.DAILY_BARS,
    partition_by="translate(string(ingested_at), ' :', 'T')",
)
_FETCH_DATE_PARTITION = "date(fetched_at)"
REJECTED_FILES = TableSpec(
    "staging.refused_files",
    f"{schemas.DOWNLOAD_FILES}, reason string",
    key=("file_id",),
    partition_by=_FETCH_DATE_PARTITION,
)
INVALID_LINES = TableSpec(
    "staging.invalid_lines",
    f"file_id bigint, line_no int, {schemas.RAW_BAR}, reason string, fetched_at timestamp_ntz",
    key=("file_id", "line_no", "ticker"),
    partition_by=_FETCH_DATE_PARTITION,
)
MISSING_TICKERS = TableSpec(
    "staging.missing_tickers",
    "file_id bigint, ticker string, nothing_delivered boolean, fetched_at timestamp_ntz",
    key=("file_id", "ticker"),
    partition_by=_FETCH_DATE_PARTITION,
)


class LoadReport(NamedTuple):
    """Counts of the rows staged after cleaning and the rows upserted into the core table."""

    rows_cleaned: int
    rows_upserted: int


def ingest_run(
    warehouse: Warehouse,
    downloads: DataFrame,
    run_date: date,
    now: datetime | None = None,
) -> LoadReport:
    """Load one run of long-format price downloads and quarantine its invalid rows.

    Raises:
        EmptyInputError: The run has no valid rows. Staged and core prices are unchanged.
    """
    with cached(
        validate_prices(downloads.filter(col("run_date") == run_date))
    ) as validated_df:
        _, report = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(INVALID_ROWS).replace_partitions(
                get_invalid_prices(validated_df), [run_date.isoformat()]
            ),
            lambda: _stage_and_upsert(
                warehouse, _require_valid_rows(validated_df), ["row_id"], now
            ),
        )
    return report


def ingest_wide_files(
    warehouse: Warehouse, files: DataFrame, now: datetime | None = None
) -> LoadReport:
    """Load wide-format provider files, deduplicating bars by keeping the latest file and line.

    Requested tickers without data, rejected files and invalid lines are each recorded in staging.

    Raises:
        EmptyInputError: There are no usable files or no valid rows. Nothing is written.
    """
    files, passthrough_cols = validate_files(files), ["fetched_at"]
    with cached(
        validate_prices(flatten_files(files.filter("reason IS NULL"), passthrough_cols))
    ) as validated_df:
        valid_df = _require_valid_rows(validated_df)
        missing_df = find_missing_tickers(files, passthrough_cols)
        warehouse.create()
        report, missing_count, *_ = run_concurrently(
            warehouse.spark,
            lambda: _stage_and_upsert(warehouse, valid_df, ["file_id", "line_no"], now),
            missing_df.count,
            lambda: warehouse.table(INVALID_LINES).upsert(
                get_invalid_prices(validated_df)
            ),
            lambda: warehouse.table(REJECTED_FILES).upsert(
                files.filter("reason IS NOT NULL")
            ),
            lambda: warehouse.table(MISSING_TICKERS).upsert(missing_df),
        )
    log.info("%d requested tickers came without data", missing_count)
    return report


def upsert_staged(
    warehouse: Warehouse, staged_df: DataFrame | None = None
) -> LoadReport:
    """Upsert staged bars (default: the staging table) and quarantine those with a null date.

    The operation is idempotent and safe to retry after an interruption.

    Raises:
        ConstraintError: A key is duplicated, or a ticker or close is null. Core is unchanged.
    """
    staged_df = (
        warehouse.table(STAGED_PRICES).read() if staged_df is None else staged_df
    )
    is_undated = isnull("trade_date")
    spec = STOCK_PRICES
    stats = enforce_constraints(
        staged_df, spec.name, spec.key, spec.required, exempt=is_undated
    )
    upserted_count = stats.row_count
    quarantined_count = stats.exempt_rows
    if quarantined_count:
        warehouse.table(UNDATED_ROWS).replace_partitions(staged_df.filter(is_undated))
    warehouse.table(spec).upsert(staged_df.filter(~is_undated))
    register_indicator_temp_views(Catalog(warehouse))
    log.info(
        "%d rows after cleaning, %d upserted",
        upserted_count + quarantined_count,
        upserted_count,
    )
    return LoadReport(upserted_count + quarantined_count, upserted_count)


def store_cleaned_runs(warehouse: Warehouse, downloads: DataFrame) -> int:
    """Store every run's cleaned rows without loading them into core, and return the row count."""
    table = warehouse.table(CLEANED_RUNS)
    table.replace(clean_prices(downloads))
    count = table.read().count()
    log.info("%d rows after cleaning", count)
    return count


def store_rejected_rows(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Store every run's rejected rows with their raw values and rejection reason."""
    warehouse.table(REJECTED_ROWS).replace(get_rejected_prices(downloads))


def _require_valid_rows(validated_df: DataFrame) -> DataFrame:
    valid_df = get_valid_prices(validated_df)
    if valid_df.isEmpty():
        raise EmptyInputError("no price row is left after cleaning")
    return valid_df


def _stage_and_upsert(
    warehouse: Warehouse,
    valid_df: DataFrame,
    order_cols: list[str],
    now: datetime | None,
) -> LoadReport:
    cleaned_df = deduplicate_bars(valid_df, schemas.BAR_KEY, order_cols).withColumn(
        "ingested_at", run_timestamp(now)
    )
    warehouse.table(STAGED_PRICES).replace(cleaned_df)
    return upsert_staged(warehouse)

"""Tests for raw price cleaning and the ingestion jobs."""

import pytest

from quotemill.errors import ConstraintError, EmptyInputError
from quotemill.operators import cleaning, indicators, revisions
from quotemill.plans import analytics, catalog, history, ingest, nightly
from quotemill.plans.analytics import TICKER_SUMMARY
from quotemill.schemas import DAILY_BARS, DOWNLOAD_FILES
from quotemill.storage.warehouse import STAGED_PRICES, STOCK_PRICES, Warehouse
from tests.building import at, make_daily_bars, day, make_price_downloads, make_df
from tests.comparing import assert_same_rows

MONDAY = day(0).isoformat()
TUESDAY = day(1).isoformat()


def make_dirty_downloads():
    return make_price_downloads(
        (9, "AAA", MONDAY, "1", "10"),
        (9, "AAA", f"{MONDAY} 16:00", " 2.5 ", "41e2"),
        (9, "AAA", MONDAY, "NaN", "10"),
        (9, "AAA", TUESDAY, "3", "412.5"),
        (9, "BBB", MONDAY, "4", "n/a"),
        (9, "BBB", "yesterday", "5", "10"),
        (9, None, None, None, None),
    )


def read_stored_closes(warehouse):
    return warehouse.table(STOCK_PRICES).read().select("ticker", "trade_date", "close")


def test_cleaning_keeps_last_valid_row():
    cleaned_df = cleaning.clean_prices(make_dirty_downloads()).select(
        "ticker", "trade_date", "close", "volume"
    )
    assert_same_rows(
        cleaned_df, [("AAA", day(0), 2.5, 4100), ("BBB", day(0), 4.0, None)]
    )


def test_every_rejected_row_has_a_reason():
    assert_same_rows(
        cleaning.get_rejected_prices(make_dirty_downloads()).select(
            "row_id", "reason", "kept_row_id"
        ),
        [
            (0, "superseded", 1),
            (2, "no_close", None),
            (3, "fractional_volume", None),
            (5, "bad_date", None),
            (6, "no_ticker", None),
        ],
    )


def test_run_report_reconciles_row_counts():
    report_df = revisions.build_load_run_report(
        make_dirty_downloads(), make_daily_bars(AAA=[1])
    )
    assert_same_rows(report_df, [(day(9), 7, 4, 1, 2, 1, 1, "loaded")])


def test_nightly_job_is_idempotent(warehouse):
    for _ in range(2):
        assert nightly.run_nightly(warehouse, make_dirty_downloads(), day(9), 0) == (
            2,
            2,
        )
        assert_same_rows(
            read_stored_closes(warehouse), [("AAA", day(0), 2.5), ("BBB", day(0), 4.0)]
        )
        assert warehouse.table(ingest.INVALID_ROWS).read().count() == 4
    staged_df = warehouse.table(STAGED_PRICES).read()
    assert staged_df.select("ingested_at").dropna().distinct().count() == 1
    assert warehouse.table(TICKER_SUMMARY).read().count() == 2


def test_empty_run_leaves_staging_unchanged(warehouse):
    warehouse.table(STAGED_PRICES).replace(make_daily_bars(OLD=[1]))
    with pytest.raises(EmptyInputError):
        ingest.ingest_run(
            warehouse, make_price_downloads((9, "AAA", MONDAY, "n/a")), day(9)
        )
    assert_same_rows(warehouse.table(STAGED_PRICES).read(), make_daily_bars(OLD=[1]))
    assert warehouse.table(ingest.INVALID_ROWS).read().count() == 1


def test_catch_up_continues_after_empty_run(warehouse):
    downloads_df = make_price_downloads(
        (9, "AAA", MONDAY, "2"), (8, "AAA", MONDAY, "n/a")
    )
    assert nightly.catch_up(warehouse, downloads_df, 0) == {
        day(8): None,
        day(9): (1, 1),
    }


@pytest.mark.parametrize(("error", "tries"), [(OSError, 3), (EmptyInputError, 1)])
def test_stage_is_retried_twice_except_on_data_errors(
    warehouse, monkeypatch, error, tries
):
    calls = []

    def failing_ingest(*args):
        calls.append(args)
        raise error("made to fail")

    monkeypatch.setattr(nightly, "ingest_run", failing_ingest)
    with pytest.raises(error):
        nightly.run_nightly(warehouse, make_dirty_downloads(), day(9), 0)
    assert len(calls) == tries
    assert not warehouse.table(TICKER_SUMMARY).exists()


def test_interrupted_load_resumes_from_staging(warehouse):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1, 2]))
    undated_df = make_df(
        DAILY_BARS, [{"ticker": "AAA", "close": 9.0, "ingested_at": at(0)}]
    )
    warehouse.table(STAGED_PRICES).replace(
        make_daily_bars(AAA=[None, 5, 6]).union(undated_df)
    )
    for _ in range(2):
        assert ingest.upsert_staged(warehouse) == (3, 2)
        assert_same_rows(
            warehouse.table(STOCK_PRICES).read(), make_daily_bars(AAA=[1, 5, 6])
        )
        assert_same_rows(warehouse.table(ingest.UNDATED_ROWS).read(), undated_df)


def test_upsert_rejects_duplicate_keys_in_staging(warehouse):
    with pytest.raises(ConstraintError):
        ingest.upsert_staged(
            warehouse, make_daily_bars(AAA=[1]).union(make_daily_bars(AAA=[2]))
        )
    assert not warehouse.table(STOCK_PRICES).exists()


def test_wide_load_prefers_latest_file_and_quarantines_invalid_input(warehouse):
    header = "Ticker,AAA,AAA\nPrice,Close,Volume\n"
    files = [
        (2, at(0), "AAA,BBB", f"{header}{MONDAY},2,10\n{TUESDAY},,10"),
        (1, at(0), "AAA", f"{header}{TUESDAY},3,10\n{MONDAY},1,10"),
        (3, at(0), "AAA", "rate limit"),
    ]
    assert ingest.ingest_wide_files(warehouse, make_df(DOWNLOAD_FILES, files)) == (2, 2)
    assert_same_rows(
        read_stored_closes(warehouse), [("AAA", day(0), 2.0), ("AAA", day(1), 3.0)]
    )
    missing_df, rejected_df, invalid_df = (
        warehouse.table(spec).read()
        for spec in (
            ingest.MISSING_TICKERS,
            ingest.REJECTED_FILES,
            ingest.INVALID_LINES,
        )
    )
    assert_same_rows(
        missing_df.drop("fetched_at"), [(2, "BBB", False), (3, "AAA", True)]
    )
    assert_same_rows(
        rejected_df.select("file_id", "reason"), [(3, "nothing_delivered")]
    )
    assert_same_rows(
        invalid_df.select("file_id", "line_no", "reason"), [(2, 4, "no_close")]
    )


@pytest.mark.parametrize(
    "body", [None, f"Ticker,AAA,AAA\nPrice,Close,Volume\n{MONDAY},n/a,1"]
)
def test_download_without_valid_rows_fails_before_any_write(warehouse, tmp_path, body):
    with pytest.raises(EmptyInputError):
        ingest.ingest_wide_files(
            warehouse, make_df(DOWNLOAD_FILES, [(1, at(0), "AAA", body)])
        )
    assert not list(tmp_path.iterdir())


def test_close_history_supports_point_in_time_reads(warehouse):
    history.initialize_history(warehouse, make_daily_bars(AAA=[1]))
    history.record_runs(
        warehouse,
        make_price_downloads((7, "AAA", MONDAY, "1.0"), (8, "AAA", MONDAY, "2")),
    )
    for _ in range(2):
        history.record_runs(warehouse, make_price_downloads((9, "AAA", MONDAY, "1")))
    assert_same_rows(
        warehouse.table(history.CLOSE_HISTORY).read().drop("ticker", "trade_date"),
        [(1, 1.0, None, day(8)), (2, 2.0, day(8), day(9)), (3, 1.0, day(9), None)],
    )
    assert_same_rows(
        history.read_closes_as_of(warehouse, day(8)), [("AAA", day(0), 2.0)]
    )


def test_load_writes_incrementally_until_partition_needs_compaction(spark, warehouse):
    prices_table = warehouse.table(STOCK_PRICES)
    prices_table.replace(make_daily_bars(OLD=range(1, 20)))
    existing_files = set(prices_table.read().inputFiles())
    nightly.run_nightly(warehouse, make_dirty_downloads(), day(9), 0)
    assert (
        spark.read.parquet(
            *set(prices_table.read().inputFiles()) - existing_files
        ).count()
        == 2
    )
    for close in range(4):
        prices_table.upsert(make_daily_bars(AAA=[close]))
    nightly.run_nightly(warehouse, make_dirty_downloads(), day(9), 0)
    assert len(prices_table.read().inputFiles()) == 1
    assert_same_rows(
        read_stored_closes(warehouse).filter("ticker = 'AAA'"), [("AAA", day(0), 2.5)]
    )


def test_wide_load_preserves_quarantine_files_from_other_days(warehouse):
    def ingest_and_list_quarantine_files(day_index):
        body = f"Ticker,AAA,AAA\nPrice,Close,Volume\n{MONDAY},1,1\n{TUESDAY},,1"
        files = [
            (2 * day_index + n, at(86_400 * day_index), "AAA", text)
            for n, text in enumerate([body, ""])
        ]
        ingest.ingest_wide_files(warehouse, make_df(DOWNLOAD_FILES, files))
        specs = (ingest.MISSING_TICKERS, ingest.REJECTED_FILES, ingest.INVALID_LINES)
        return {
            path for spec in specs for path in warehouse.table(spec).read().inputFiles()
        }

    assert ingest_and_list_quarantine_files(0) < ingest_and_list_quarantine_files(1)


def test_views_reflect_later_load_in_current_and_new_sessions(spark, warehouse):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1, 2]))
    analytics.rebuild_analytics(warehouse)
    ingest.upsert_staged(warehouse, make_daily_bars(AAA=[None, 4, 2]))
    new_session_df = catalog.read_table_or_view(
        Warehouse(spark.newSession(), warehouse.root), "analytics.volatility"
    )
    for view_df in (spark.table("daily_returns"), new_session_df):
        assert_same_rows(
            view_df.select("daily_return_pct"), [(None,), (300.0,), (-50.0,)]
        )


def test_nightly_job_refreshes_stored_indicators(warehouse):
    prices_table = warehouse.table(STOCK_PRICES)
    prices_table.replace(make_daily_bars(AAA=[1, 2]))
    analytics.store_indicators(warehouse, prices_table.read())
    nightly.run_nightly(warehouse, make_dirty_downloads(), day(9), 0)
    stored_df = warehouse.table(analytics.DAILY_INDICATORS).read()
    assert_same_rows(
        stored_df,
        indicators.with_indicators(prices_table.read()).select(*stored_df.columns),
    )

"""Tests for running SQL scripts against the warehouse."""

from importlib.resources import files
from pathlib import Path

import pytest

from quotemill.errors import ScriptError
from quotemill.plans.analytics import rebuild_analytics
from quotemill.plans.catalog import read_table_or_view
from quotemill.plans.sql_script import run_script, run_script_file
from quotemill.storage.warehouse import STOCK_PRICES, TICKER_SUMMARY
from tests.building import make_daily_bars, day
from tests.comparing import assert_same_rows


def test_statements_run_in_order_and_resolve_schema_qualified_names(warehouse):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1, 2]))
    rebuild_analytics(warehouse)
    script = """
        -- The day's risers.
        CREATE OR REPLACE TEMP VIEW risers AS
        SELECT ticker FROM Analytics.Daily_Returns WHERE daily_return_pct > 0;
        SELECT 'core.stock_prices;' AS source, count(*) AS bars
        FROM core.stock_prices JOIN risers USING (ticker) -- The last one needs no ;
    """
    assert_same_rows(run_script(warehouse, script), [("core.stock_prices;", 2)])


def test_script_raises_when_core_prices_table_is_missing(warehouse):
    with pytest.raises(FileNotFoundError):
        run_script(warehouse, "SELECT 1;")


@pytest.fixture
def loaded(warehouse):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1, 2, 3]))
    rebuild_analytics(warehouse)
    return warehouse


def list_warehouse_files(warehouse):
    return {path for path in Path(warehouse.root).rglob("*") if path.is_file()}


def make_insert_bar_sql(trade_date, close):
    values = f"{close}, 'AAA', {trade_date}"
    return (
        f"INSERT INTO core.stock_prices (close, Ticker, trade_date) VALUES ({values})"
    )


def test_script_file_creates_live_view_and_materialized_table(loaded):
    script_path = files("quotemill.plans") / "scripts/ticker_bounds.sql"
    for _ in range(2):
        assert run_script_file(loaded, script_path) is None
    run_script(loaded, make_insert_bar_sql("'2026-02-01'", 4))
    bounds_df = read_table_or_view(loaded, "analytics.ticker_bounds")
    assert_same_rows(bounds_df["last_date", "last_return_pct"], [(day(2), 50.0)])
    returns_df = read_table_or_view(loaded, "analytics.daily_returns").filter(
        "close = 4"
    )
    assert_same_rows(returns_df.select("daily_return_pct"), [(100 / 3,)])


def test_script_can_rebuild_builtin_ticker_summary(loaded):
    script = """
        CREATE SCHEMA IF NOT EXISTS analytics;
        CREATE TEMP TABLE kept AS SELECT * FROM analytics.ticker_summary;
        DROP TABLE IF EXISTS analytics.ticker_summary;
        CREATE TABLE analytics.ticker_summary AS
        SELECT * EXCEPT (last_close), 7 AS last_close FROM kept
    """
    run_script(loaded, script)
    assert_same_rows(
        loaded.table(TICKER_SUMMARY).read()["ticker", "last_close"], [("AAA", 7.0)]
    )
    with pytest.raises(ScriptError):
        read_table_or_view(loaded, "analytics.kept")


def test_later_statements_see_inserted_rows(loaded):
    script = f"""
        CREATE TABLE notes (ticker string, note string);
        INSERT INTO analytics.notes VALUES ('AAA', '{{it\\'s}} -- fine');
        {make_insert_bar_sql("'2026-02-01'", 4)};
        WITH noted AS (SELECT * FROM notes) /* A comment; */
        SELECT note, max(stock_prices.close)
        FROM noted JOIN core.stock_prices USING (ticker) GROUP BY 1
    """
    assert run_script(loaded, script).collect() == [("{it's} -- fine", 4.0)]


@pytest.mark.parametrize(
    "last",
    [
        "SELECT * FROM no_such_table",
        "SELECT 1 / (close - 2) FROM core.stock_prices",
        "INSERT INTO core.stock_prices SELECT * FROM core.stock_prices",
        make_insert_bar_sql("'2026-02-01'", 5),
        make_insert_bar_sql("'2026-03-01'", "NULL"),
        make_insert_bar_sql("NULL", 5),
        "INSERT INTO core.stock_prices VALUES ('AAA', '2026-01-05', 1, 1, 1, 1, 1, 1, NULL)",
        "INSERT OVERWRITE core.stock_prices SELECT * FROM core.stock_prices",
        "WITH all_bars AS (FROM stock_prices) INSERT INTO stock_prices SELECT * FROM all_bars",
        "DROP TABLE core.stock_prices",
        "CREATE OR REPLACE TABLE realtime.live_quotes AS SELECT 1 AS one",
        "CREATE VIEW analytics.stock_prices AS SELECT 1 AS one",
        "INSERT INTO analytics.volatility SELECT * FROM analytics.volatility",
        "DELETE FROM core.stock_prices",
    ],
)
def test_failed_or_rejected_script_leaves_warehouse_unchanged(loaded, last):
    files_before = list_warehouse_files(loaded)
    script = f"""
        CREATE TABLE copied AS SELECT * FROM core.stock_prices; DROP VIEW analytics.daily_returns;
        DROP TABLE analytics.ticker_summary; {make_insert_bar_sql("'2026-02-01'", 4)}; {last}
    """
    with pytest.raises(ScriptError, match="statement 5 failed"):
        run_script(loaded, script)
    assert list_warehouse_files(loaded) == files_before


def test_script_cannot_drop_table_with_dependent_view(loaded):
    run_script(
        loaded, "CREATE TABLE base AS SELECT 1 AS one; CREATE VIEW shown AS FROM base"
    )
    with pytest.raises(ScriptError, match="break a view"):
        run_script(loaded, "DROP TABLE base")
    assert_same_rows(read_table_or_view(loaded, "analytics.shown"), [(1,)])

"""End-to-end tests that run CLI commands in the order an operator would."""

import pytest

from quotemill import cli
from quotemill.plans import dashboard, history, tick_archive
from quotemill.schemas import WATCHLISTS
from quotemill.storage.warehouse import STOCK_PRICES
from quotemill.streaming import marking
from tests.building import (
    make_daily_bars,
    day,
    make_price_downloads,
    make_feed_frames,
    make_df,
    make_tick_messages,
    epoch_ms_at,
    make_tick_payload,
    ticks,
    make_feed_payload,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_batch_and_streaming_pipelines_populate_dashboard(
    run, warehouse, tmp_path, capsys
):
    warehouse_arg = f"--warehouse {warehouse.root}"
    stream_args = f"--topic {tmp_path}/topic --drain"
    (tmp_path / "long.csv").write_text(
        "Ticker,Date,Close,Volume\nAAA,2026-01-05,10,1\nAAA,2025-01-06,5,1\nBBB,2026-01-05,7,1\n"
    )
    (tmp_path / "report.sql").write_text(
        "SELECT ticker, last_close FROM ticker_summary;"
    )
    make_feed_frames(
        (0, make_feed_payload({"s": "AAA", "p": 11, "t": epoch_ms_at(0)}))
    ).write.parquet(f"{tmp_path}/feed")
    make_df(WATCHLISTS, [(1, "aaa")]).write.parquet(f"{tmp_path}/lists")

    filter_args = "--day 2026-01-06 --only aaa --months 6"
    run(
        f"nightly {warehouse_arg} --input {tmp_path}/long.csv --format csv {filter_args} --retry-delay 0"
    )
    run(f"dashboard {warehouse_arg}")
    run(f"produce {warehouse_arg} --source {tmp_path}/feed {stream_args}")
    run(f"consume {warehouse_arg} {stream_args}")
    run(f"mark-baskets {warehouse_arg} --input {tmp_path}/lists {stream_args}")
    run(f"compact {warehouse_arg}")
    run(f"dashboard {warehouse_arg} --live")
    run(f"peek --topic {tmp_path}/topic")
    run(f"sql {tmp_path}/report.sql {warehouse_arg}")

    assert warehouse.table(STOCK_PRICES).read().count() == 1
    headlines_df = warehouse.table(dashboard.HEADLINES).read()
    assert_same_rows(
        headlines_df["last_close", "live_price", "intraday_closes"], [(10, 11, [11])]
    )
    assert_same_rows(
        warehouse.table(marking.BASKET_MOVES).read().select("move_pct"), [(10,)]
    )
    stdout = capsys.readouterr().out
    assert '"price":11.0' in stdout and "|AAA   |10.0" in stdout


def test_maintenance_commands(run, warehouse, tmp_path):
    warehouse_arg = f"--warehouse {warehouse.root}"
    (tmp_path / "wide.csv").write_text(
        "Ticker,AAA,AAA\nPrice,Close,Volume\n2026-01-05,10,1\n"
    )
    ticks(("AAA", 0, 1.0, 1)).write.parquet(f"{tmp_path}/ticks")

    run(f"init {warehouse_arg}")
    run(f"ingest-wide {warehouse_arg} --input {tmp_path}/wide.csv --tickers aaa,bbb")
    run(f"resume {warehouse_arg}")
    run(f"analytics {warehouse_arg}")
    run(f"backfill {warehouse_arg} --ticks {tmp_path}/ticks --day 2026-06-08")

    assert warehouse.table(STOCK_PRICES).read().count() == 1
    assert warehouse.table(tick_archive.BACKFILLED_CANDLES).read().count() == 1


def test_query_writes_result_to_parquet(spark, run, data_dir, tmp_path):
    run(f"query peek_messages --input {data_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_query_reads_warehouse_and_filters_by_ticker(spark, run, warehouse, tmp_path):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1, 2], BBB=[3]))
    run(
        f"query report_ticker_chart --input {warehouse.root} --ticker BBB --output {tmp_path}/out"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").select("close"), [(3.0,)])
    with pytest.raises(SystemExit, match="takes no ticker"):
        run(f"query daily_returns --input {warehouse.root} --ticker BBB")


def test_nightly_history_flag_versions_close_prices(run, warehouse, tmp_path):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[1]))
    make_price_downloads((9, "AAA", str(day(0)), "2")).write.parquet(f"{tmp_path}/run")
    run(
        f"nightly --warehouse {warehouse.root} --input {tmp_path}/run --day {day(9)} --history"
    )
    history_df = warehouse.table(history.CLOSE_HISTORY).read()
    assert_same_rows(history_df["close", "valid_from"], [(1.0, None), (2.0, day(9))])


def test_missing_columns_exit_with_error_message(run, warehouse, tmp_path):
    (tmp_path / "long.csv").write_text("Ticker,Date\nAAA,2026-01-05\n")
    with pytest.raises(SystemExit, match="lacks the columns close, volume"):
        run(
            f"nightly --warehouse {warehouse.root} --input {tmp_path}/long.csv --format csv"
        )


def test_archive_and_backfill_pipeline_populates_dashboard(run, warehouse, tmp_path):
    warehouse_arg = f"--warehouse {warehouse.root}"
    trades = [(n, make_tick_payload("AAA", 0, n + 2)) for n in range(3)]
    ticks(("AAA", 0, 1.0, 1)).write.parquet(f"{tmp_path}/ticks")
    make_tick_messages(*trades[:2]).write.parquet(f"{tmp_path}/earlier")
    make_tick_messages(*trades[1:], (9, "junk"), first_id=1).write.parquet(
        f"{tmp_path}/later"
    )

    run(f"init {warehouse_arg}")
    run(f"import-ticks {warehouse_arg} --input {tmp_path}/ticks")
    for topic in ("earlier", "later", "later"):
        run(f"archive {warehouse_arg} --topic {tmp_path}/{topic}")
    run(f"consume {warehouse_arg} --topic {tmp_path}/later --drain")
    run(f"backfill {warehouse_arg}")
    run(f"dashboard {warehouse_arg}")
    run(f"chart AAA {warehouse_arg}")
    run(f"unused {warehouse_arg}")

    charts_df = warehouse.table(dashboard.INTRADAY_CHARTS).read()
    assert_same_rows(charts_df["open", "close", "tick_count"], [(1.0, 4.0, 4)])


def test_producer_publishes_only_selected_tickers(spark, run, warehouse, tmp_path):
    trades = [{"s": symbol, "p": 1, "t": 7} for symbol in ("AAA", "aaa", "BBB")]
    make_feed_frames((0, make_feed_payload(*trades))).write.parquet(f"{tmp_path}/feed")
    path_args = f"--warehouse {warehouse.root} --source {tmp_path}/feed --topic {tmp_path}/topic"
    run(f"produce {path_args} --only aaa,AAA,ccc --drain")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/topic").select("msg_key"), [("AAA",)]
    )

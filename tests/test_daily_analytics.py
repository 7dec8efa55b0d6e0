"""Tests for indicators, risk metrics and reports on short series with hand-computed results."""

import statistics

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from quotemill.operators import (
    bar_checks,
    baskets,
    crossovers,
    indicators,
    market,
    risk,
)
from quotemill.operators.bars import yearly_range
from quotemill.operators.quotes import PriorCloses
from quotemill.plans import analytics, dashboard
from quotemill.schemas import CANDLES, QUOTES, WATCHLISTS
from quotemill.storage.warehouse import LIVE_QUOTES, MINUTE_CANDLES
from tests.building import at, make_daily_bars, day, make_df
from tests.comparing import assert_same_rows


def test_returns_skip_gaps_and_do_not_divide_by_zero():
    assert_same_rows(
        indicators.daily_returns(make_daily_bars(AAA=[3, None, 4, 0, 5])),
        [
            ("AAA", day(0), 3.0, None, None),
            ("AAA", day(2), 4.0, 3.0, 33.333),
            ("AAA", day(3), 0.0, 4.0, -100.0),
            ("AAA", day(4), 5.0, 0.0, None),
        ],
    )


def test_moving_averages_use_partial_windows_for_early_bars():
    averages_df = indicators.moving_averages(make_daily_bars(AAA=range(1, 32))).filter(
        "close IN (1, 2, 8, 31)"
    )
    assert_same_rows(
        averages_df.select("close", "ma_7", "ma_30"),
        [(1.0, 1.0, 1.0), (2.0, 1.5, 1.5), (8.0, 5.0, 4.5), (31.0, 28.0, 16.5)],
    )


def test_volatility_is_stddev_of_rounded_returns():
    closes = [100, 100.00049, 100.001]
    unrounded_returns = [(new / old - 1) * 100 for old, new in zip(closes, closes[1:])]
    assert round(statistics.stdev(unrounded_returns), 3) == 0
    assert_same_rows(
        indicators.rolling_volatility(make_daily_bars(AAA=closes)).drop("ticker"),
        [(day(0), None, None), (day(1), 0.0, None), (day(2), 0.001, 0.001)],
    )


def test_failed_rebuild_preserves_existing_summary(spark, warehouse):
    analytics.rebuild_analytics(warehouse, make_daily_bars(AAA=[1, 2]), at(0))
    for view in ("daily_returns", "moving_averages", "volatility"):
        assert spark.table(view).count() == 2
    failing_expr = raise_error(lit("made to fail")).cast("double")
    with pytest.raises(SparkRuntimeException):
        analytics.rebuild_analytics(
            warehouse, make_daily_bars(BBB=[1]).withColumn("high", failing_expr)
        )
    summary_df = warehouse.table(analytics.TICKER_SUMMARY).read()
    assert_same_rows(summary_df.select("ticker", "refreshed_at"), [("AAA", at(0))])


def test_incremental_indicator_refresh_matches_full_rebuild(warehouse):
    old_closes = [10 + i % 7 for i in range(80)]
    new_closes = [*old_closes[:20], 99, *old_closes[21:], 12]
    before_df = make_daily_bars(AAA=old_closes, BBB=old_closes)
    after_df = make_daily_bars(AAA=new_closes, BBB=old_closes, NEW=[5])
    analytics.store_indicators(warehouse, before_df)
    affected_df = analytics.refresh_indicators(warehouse, before_df, after_df)
    assert_same_rows(
        affected_df.select("ticker", "trade_date"),
        [("AAA", day(i)) for i in (*range(20, 51), 80)] + [("NEW", day(0))],
    )
    stored_df = warehouse.table(analytics.DAILY_INDICATORS).read()
    assert_same_rows(
        stored_df, indicators.with_indicators(after_df).select(*stored_df.columns)
    )


def test_dashboard_refresh_overwrites_data_and_handles_empty_live_tables(warehouse):
    candles_df = make_df(CANDLES, [("OLD", at(0), 1.0, 1.0, 1.0, 1.0, 1)])
    dashboard.refresh_dashboard(
        warehouse, make_daily_bars(OLD=[1]), make_df(QUOTES, [("OLD", 1.0)]), candles_df
    )
    dashboard.refresh_dashboard(
        warehouse, make_daily_bars(AAA=[1, 2]), make_df(QUOTES), make_df(CANDLES)
    )
    assert_same_rows(
        warehouse.table(dashboard.HEADLINES).read(),
        [("AAA", day(1), 2.0, 1.5, 1.5, 100.0, 100.0, None, None, [])],
    )
    assert warehouse.table(dashboard.QUOTE_STRIP).read().isEmpty()
    assert dashboard.read_ticker(warehouse, dashboard.DAILY_CHARTS, "AAA").count() == 2
    assert dashboard.read_ticker(warehouse, dashboard.DAILY_CHARTS, "OLD").isEmpty()


def test_live_refresh_combines_new_prices_with_stored_history(warehouse):
    dashboard.refresh_dashboard(
        warehouse, make_daily_bars(AAA=[1, 2]), make_df(QUOTES), make_df(CANDLES)
    )
    candles_df = make_df(
        CANDLES, [("AAA", at(60), 3.0, 3.0, 3.0, 3.0, 1), ("AAA", at(0))]
    )
    warehouse.table(MINUTE_CANDLES).replace(candles_df)
    warehouse.table(LIVE_QUOTES).replace(make_df(QUOTES, [("AAA", 3.0)]))
    dashboard.refresh_live(warehouse)
    headlines_df = warehouse.table(dashboard.HEADLINES).read()
    assert_same_rows(
        headlines_df["last_close", "live_price", "intraday_closes"], [(2, 3, [None, 3])]
    )


def make_minute_candles(ticker, minutes, close=1.0):
    return make_df(
        CANDLES,
        [(ticker, at(60 * minute), 1.0, 1.0, 1.0, close, 1) for minute in minutes],
    )


def test_live_refresh_reads_only_changed_hours_and_matches_full_rebuild(
    warehouse, monkeypatch
):
    warehouse.create()
    candles_table = warehouse.table(MINUTE_CANDLES)
    charts_table = warehouse.table(dashboard.INTRADAY_CHARTS)
    candles_table.replace(
        make_minute_candles("QUIET", range(70)).union(
            make_minute_candles("BUSY", range(200))
        )
    )
    dashboard.refresh_dashboard(warehouse)
    candles_table.append(make_minute_candles("BUSY", [199, 200], close=2.0))
    partition_counts = []
    original_read = candles_table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            candles_table,
            "read",
            lambda hours: partition_counts.append(len(hours)) or original_read(hours),
        )
        dashboard.refresh_live(warehouse)
        dashboard.refresh_live(warehouse)
    refreshed_df = charts_table.read()
    dashboard.rebuild_intraday_charts(warehouse)
    assert partition_counts == [1, 0] and refreshed_df.count() == 120
    assert_same_rows(refreshed_df, charts_table.read())


def test_poll_chart_pushes_down_ticker_filter_and_prunes_partitions(
    warehouse, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    candles_table = warehouse.table(MINUTE_CANDLES).create()
    assert dashboard.poll_chart(warehouse, "BUSY").isEmpty()
    candles_table.replace(
        make_minute_candles("O'K", range(3)).union(
            make_minute_candles("BUSY", range(600))
        )
    )
    candles_table.append(make_minute_candles("BUSY", [599], close=2.0))
    assert_same_rows(
        dashboard.poll_chart(warehouse, "O'K"),
        [(at(60 * n), n + 1, 1) for n in range(3)],
    )

    chart_df = dashboard.poll_chart(warehouse, "BUSY")
    chart_df.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert scans and all("EqualTo(ticker,BUSY)" in scan for scan in scans)
    assert len(chart_df.inputFiles()) == 3
    assert_same_rows(chart_df.filter("position = 60"), [(at(60 * 599), 60, 2.0)])


def test_prior_close_lookup_for_old_date_is_limited_to_affected_ticker(spark):
    lookup = PriorCloses(make_daily_bars(**{f"T{i}": range(1, 51) for i in range(20)}))
    lookup_keys = [(f"T{i}", day(99 if i else 1)) for i in range(20)]
    result_df = lookup.add_to(make_df("ticker string, trade_date date", lookup_keys))
    assert_same_rows(result_df.select("prior_close"), [(1.0,)] + [(50.0,)] * 19)
    assert spark.read.parquet(*result_df.inputFiles()).count() == 20 + 1


def test_max_drawdown_uses_latest_peak_and_earliest_trough():
    assert_same_rows(
        risk.max_drawdown(
            make_daily_bars(BACK=[10, 10, 5, 5, 10, 5], DOWN=[4, 0, 3], UP=[1, 1, 2])
        ),
        [
            ("BACK", -50.0, day(1), day(2), day(4)),
            ("DOWN", -25.0, day(0), day(2), None),
            ("UP", 0.0, None, None, None),
        ],
    )


def test_yearly_range_lookback_is_exactly_364_days():
    ranges_df = yearly_range(make_daily_bars(AAA=[9, *[None] * 363, 5, 6]))
    assert_same_rows(
        ranges_df.select("trade_date", "past_days", "high_52w", "new_high", "new_low"),
        [
            (day(0), 0, None, False, False),
            (day(364), 1, 9.0, False, True),
            (day(365), 1, 5.0, True, False),
        ],
    )


def test_no_signal_when_moving_averages_touch_without_crossing():
    signals_df = crossovers.detect_crossovers(
        make_daily_bars(AAA=[1] * 30 + [2] * 40 + [3] * 40 + [1])
    )
    assert_same_rows(signals_df.select("trade_date", "direction"), [(day(110), "down")])


def test_gap_detection_ignores_non_trading_days():
    prices_df = make_daily_bars(
        FULL=[1, 1, None, 1, 1, 1], GAPS=[1, None, None, None, 1], LATE=[None] * 5 + [1]
    )
    assert_same_rows(
        bar_checks.missing_trading_days(prices_df),
        [("GAPS", day(1), day(3), 2, False), ("GAPS", day(5), day(5), 1, True)],
    )


def test_market_index_compounds_mean_daily_returns():
    assert_same_rows(
        market.compute_market_index(
            make_daily_bars(AAA=[1, 2, 1], BBB=[4, 4], CCC=[4, 5])
        ),
        [
            (day(0), 3, 0, 0, 0, None, None, 100.0),
            (day(1), 3, 2, 0, 1, 125 / 3, 25.0, 425 / 3),
            (day(2), 1, 0, 1, 0, -50.0, -50.0, 425 / 6),
        ],
    )


@pytest.mark.parametrize("members_per_task", [1_000, 1])
def test_basket_deduplicates_members_and_ignores_unknown_tickers(members_per_task):
    watchlists_df = make_df(
        WATCHLISTS, [(1, "aaa, AAA,bbb,NONE"), (2, None), (3, "NONE")]
    )
    assert_same_rows(
        baskets.basket_performance(
            watchlists_df, make_daily_bars(AAA=[1, 2, 1], BBB=[4, 4]), members_per_task
        ),
        [(1, day(1), 2, 50.0, 150.0), (1, day(2), 1, -50.0, 75.0)],
    )


def test_large_watchlist_counts_each_pair_once():
    tickers = [f"T{i}" for i in range(150)]
    watchlists_df = make_df(
        WATCHLISTS, [(1, ",".join(tickers)), (2, "T0,T149"), (3, "t149,t0")]
    )
    pairs_df = baskets.count_cooccurring_pairs(
        watchlists_df, make_df("ticker string", zip(tickers))
    )
    assert_same_rows(
        pairs_df.groupBy("list_count").count(), [(1, 150 * 149 // 2 - 1), (3, 1)]
    )

"""Edge-case tests that run queries on small synthetic inputs with hand-calculated results."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.cli import QUERIES
from tests.awkward_market import write_empty_market_data
from tests.building import (
    at,
    make_daily_bars,
    day,
    make_price_downloads,
    make_feed_frames,
    make_df,
    epoch_ms_at,
    ticks,
    make_feed_payload,
)
from tests.comparing import assert_same_rows

TODAY = date(2026, 6, 8)
TOMORROW = date(2026, 6, 9)
MIDNIGHT = 10 * 3_600


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given datasets, leaving all others empty."""

    def run_query(query_name, **datasets):
        data_dir = write_empty_market_data(tmp_path)
        for dataset_name, df in datasets.items():
            pq.write_table(df.toArrow(), f"{data_dir}/{dataset_name}.parquet")
        return QUERIES[query_name](spark, data_dir)

    return run_query


def make_ohlcv_bars(*rows):
    """Build daily bars for one ticker from (day, open, high, low, close, adj_close, volume)."""
    return make_df(
        schemas.DAILY_BARS, [("A", day(offset), *values) for offset, *values in rows]
    )


def make_closes_from_returns(returns_pct):
    closes = [100.0]
    for return_pct in returns_pct:
        closes.append(closes[-1] * (1 + return_pct / 100))
    return closes


def test_period_bars_split_on_week_and_month_boundaries(answer):
    prices_df = make_ohlcv_bars(
        (26, None, 9, 1, 4, 0, None),
        (27, 3, 5, 2, 5, 0, 10),
        (28, 6, None, 4, 10, 0, 20),
    )
    assert_same_rows(
        answer("period_bars", daily_prices=prices_df).drop("ticker"),
        [
            ("week", day(21), 3, 9, 1, 5, 10, 2, None),
            ("week", day(28), 6, None, 4, 10, 20, 1, 100),
            ("month", date(2026, 1, 1), None, 9, 1, 4, None, 1, None),
            ("month", date(2026, 2, 1), 3, 5, 2, 10, 30, 2, 150),
        ],
    )


def test_adjusted_bars_flag_factor_changes_above_ten_basis_points(answer):
    adj_closes = enumerate([500, 0, 500.4, 501])
    prices_df = make_ohlcv_bars(
        *((offset, 10, None, 2, 1_000, adj_close) for offset, adj_close in adj_closes)
    )
    assert_same_rows(
        answer("adjusted_bars", daily_prices=prices_df).drop("ticker", "adj_close"),
        [
            (day(0), 0.5, 5, None, 1, None, False),
            (day(2), 0.5004, 5.004, None, 1.0008, 0.08, False),
            (day(3), 0.501, 5.01, None, 1.002, 60 / 500.4, True),
        ],
    )


def test_outliers_require_twenty_prior_returns_nonzero_stddev_and_z_score_above_four(
    answer,
):
    baseline_returns = [1, -1] * 10
    stddev = math.sqrt(20 / 19)
    returns_by_ticker = {
        "OUT": [*baseline_returns, 4.2],
        "IN": [*baseline_returns, 4.1],
        "NEW": [*baseline_returns[1:], 50],
        "FLAT": [0] * 25 + [9],
    }
    prices_df = make_daily_bars(
        **{
            ticker: make_closes_from_returns(returns)
            for ticker, returns in returns_by_ticker.items()
        }
    )
    outliers_df = answer("return_outliers", daily_prices=prices_df)
    assert_same_rows(outliers_df, [("OUT", day(21), 4.2, 0, stddev, 4.2 / stddev)])


def test_top_movers_are_limited_to_ten_per_side_and_exclude_unchanged_tickers(answer):
    prices_df = make_daily_bars(
        **dict.fromkeys("ABCDEFGHIJ", [1, 2]), Z=[1, 3], FLAT=[1, 1], DOWN=[2, 1]
    )
    gainers = [("gainer", rank, ticker) for rank, ticker in enumerate("ZABCDEFGHI", 1)]
    movers_df = answer("top_daily_movers", daily_prices=prices_df)[
        "side", "position", "ticker"
    ]
    assert_same_rows(movers_df, [*gainers, ("loser", 1, "DOWN")])


def test_beta_requires_thirty_returns_and_correlation_is_null_for_constant_prices(
    answer,
):
    prices_df = make_daily_bars(
        A=make_closes_from_returns([2, -2] * 15),
        FLAT=[5] * 31,
        LATE=[None] * 40 + [1] * 30,
    )
    betas_df = answer("market_beta", daily_prices=prices_df)
    assert_same_rows(betas_df, [("A", 30, 2, 0, 1), ("FLAT", 30, 0, 0, None)])


def test_value_at_risk_tail_grows_to_two_days_at_twenty_one_returns(answer):
    prices_df = make_daily_bars(
        **{
            f"T{n}": make_closes_from_returns([-8, -4] + [0] * (n - 2))
            for n in (19, 20, 21)
        }
    )
    volatility = {n: math.sqrt(252 * (80 - 144 / n) / (n - 1)) for n in (20, 21)}
    expected = [("T20", 20, 8, 8, volatility[20]), ("T21", 21, 4, 6, volatility[21])]
    assert_same_rows(answer("value_at_risk", daily_prices=prices_df), expected)


def test_backtest_holds_position_from_day_after_signal(answer):
    prices_df = make_daily_bars(A=[10] * 20 + [0, 20, 30, 15], SHORT=range(1, 21))
    expected = [("A", short_days, 20, 2, 1, -25, 50) for short_days in (5, 7, 10)]
    assert_same_rows(answer("crossover_backtest", daily_prices=prices_df), expected)


def test_candle_rollup_ignores_nulls_and_splits_on_window_boundaries(answer):
    rows = [
        ("A", at(0), None, 3, 1, 2, 1),
        ("A", at(240), 5, 6, 4, None, None),
        ("A", at(300), 7, 8, 7, 8, 2),
    ]
    wide_candles = [(width, at(0), 5, 8, 1, 8, 3, 3) for width in (15, 60)]
    assert_same_rows(
        answer("rollup_candles", stored_candles=make_df(schemas.CANDLES, rows)).drop(
            "ticker"
        ),
        [
            (5, at(0), 5, 6, 1, 2, 1, 2),
            (5, at(300), 7, 8, 7, 8, 2, 1),
            *wide_candles,
            (1440, datetime(2026, 6, 8), 5, 8, 1, 8, 3, 3),
        ],
    )


def test_twap_gives_zero_weight_to_last_price_of_day(answer):
    ticks_df = ticks(
        ("A", 0, 10.0, 3),
        ("A", 3, 20.0, -5),
        ("A", 4, 50.0, 1),
        ("A", MIDNIGHT, 9.0, None),
    )
    expected = [("A", TODAY, 3, 4, 80, 20, 12.5), ("A", TOMORROW, 1, 0, 0, None, None)]
    assert_same_rows(answer("daily_vwap_twap", ticks=ticks_df), expected)


def test_realized_volatility_uses_last_price_of_each_interval(answer):
    log_prices = {0: 9, 299.999: 0, 300: 0.03, 3_000: -0.01, MIDNIGHT: 5}
    ticks_df = ticks(
        *(
            ("A", seconds, math.exp(log_price), 1)
            for seconds, log_price in log_prices.items()
        )
    )
    expected = [("A", TODAY, 2, 5, 4), ("A", TOMORROW, 0, None, None)]
    assert_same_rows(answer("realized_volatility", ticks=ticks_df), expected)


def test_volume_bar_closes_at_exactly_ten_thousand_shares(answer):
    ticks_df = ticks(
        *(
            ("A", n, n + 1.0, volume)
            for n, volume in enumerate([9_999, 1, 25_000, 0, 1])
        )
    )
    bars_df = answer("volume_bars", ticks=ticks_df)
    assert_same_rows(
        bars_df["bar_no", "start_ts", "end_ts", "open", "close", "volume"],
        [
            (0, at(0), at(1), 1, 2, 10_000),
            (1, at(2), at(2), 3, 3, 25_000),
            (3, at(4), at(4), 5, 5, 1),
        ],
    )


def test_delay_of_exactly_five_seconds_is_within_trigger_interval(answer):
    ticks_df = ticks(*(("A", seconds, 1.0, 1) for seconds in (1, 1, 0, -2, -1.001)))
    assert_same_rows(
        answer("late_tick_report", ticks=ticks_df), [("A", 5, 3, 2, 1, 2_200.2, 5_001)]
    )


def test_feed_gap_is_attributed_to_the_minute_it_ends(answer):
    trade_payload = make_feed_payload(
        {"s": "A", "p": 1, "t": 10**18}, {"s": "A", "p": 1, "t": 1.5}
    )
    frames_df = make_feed_frames(
        (0, trade_payload), (59.9, '{"type": "ping"}'), (60, "{"), (MIDNIGHT, "{}")
    )
    assert_same_rows(
        answer("feed_health", feed_frames=frames_df),
        [
            (at(0), 1, 1, 0, 0, 1, 1, 59_900),
            (at(60), 0, 0, 0, 1, 0, 0, 100),
            (at(MIDNIGHT), 0, 0, 1, 0, 0, 0, 35_940_000),
        ],
    )


def test_bar_validation_treats_high_low_range_as_inclusive(answer):
    prices_df = make_ohlcv_bars(
        (0, 1, 2, 1, 2, None, 0), (1, None, None, 3, 0, None, -1)
    )
    candles_df = make_df(
        schemas.CANDLES, [("B", at(0), 1, 1, 2, None, 0), ("B", at(60), 1, 1, 1, 1, 1)]
    )
    violations_df = answer(
        "implausible_bars", daily_prices=prices_df, stored_candles=candles_df
    )
    expected_rules = {
        "A": "close_outside price_not_positive bad_size",
        "B": "high_below_low open_outside bad_size",
    }
    assert_same_rows(
        violations_df["ticker", "rule"],
        [(t, rule) for t in expected_rules for rule in expected_rules[t].split()],
    )


def test_reconciliation_tolerates_close_difference_up_to_half_a_percent(answer):
    last_prices = {
        "UP": 201.0,
        "DOWN": 199.01,
        "OVER": 201.01,
        "UNDER": 198.99,
        "NEW": 1.0,
    }
    bar_tickers = ["UP", "DOWN", "OVER", "UNDER", "IDLE"]
    prices_df = make_df(
        schemas.DAILY_BARS, [(ticker, TODAY, 0, 0, 0, 200) for ticker in bar_tickers]
    )
    ticks_df = ticks(*((ticker, 0, price, 1) for ticker, price in last_prices.items()))
    expected_statuses = ["agrees", "agrees", "differs", "differs", "no_ticks", "no_bar"]
    result_df = answer(
        "reconcile_ticks_with_bars", ticks=ticks_df, daily_prices=prices_df
    )
    assert_same_rows(
        result_df["ticker", "status"], zip([*bar_tickers, "NEW"], expected_statuses)
    )


def test_duplicate_tick_detection_treats_null_volume_as_zero(answer):
    ticks_df = ticks(
        ("A", 0, 1.0, 0), ("A", 0, 1.0, 1), ("A", 0.001, 1.0, 0), ("A", 0, 1.0, None)
    )
    assert_same_rows(
        answer("resent_ticks", ticks=ticks_df),
        [("A", epoch_ms_at(0), 1, 0, 2, 0, at(0), at(3))],
    )


def test_candle_needs_correction_only_for_ticks_out_of_order_across_micro_batches(
    answer,
):
    same_batch_ticks = [
        ("B", 2, 1.0, 1),
        ("B", 1, 2.0, 1),
        ("B", 0, 3.0, 1),
        ("B", 0, 4.0, 1),
    ]
    ticks_df = ticks(("A", 1, 5.0, 1), *same_batch_ticks, ("A", 0, 6.0, 1))
    assert_same_rows(
        answer("candle_corrections", ticks=ticks_df), [("A", at(0), 5, 6, 6, 5)]
    )


def test_daily_bars_split_at_midnight_and_invalid_ticks_are_reported(answer):
    ticks_df = ticks(
        ("A", MIDNIGHT - 0.001, 2.0, -1), ("A", 0, 3.0, 5), ("A", MIDNIGHT, 4.0, None)
    )
    invalid_rows = [
        (7, "A", 1.0, 1, epoch_ms_at(0) * 10**6, at(0)),
        (8, "A", None, 1, None, at(0)),
    ]
    ticks_df = ticks_df.union(make_df(schemas.TICKS, invalid_rows))
    expected = [("A", TODAY, 3, 3, 2, 2, 5, 2), ("A", TOMORROW, 4, 4, 4, 4, 0, 1)]
    assert_same_rows(answer("daily_bars_from_ticks", ticks=ticks_df), expected)
    invalid_df = answer("unusable_ticks", ticks=ticks_df)["tick_id", "reason"]
    assert_same_rows(invalid_df, [(7, "undatable"), (8, "no_price")])


def test_price_revisions_use_null_safe_comparison(answer):
    stored_df = make_ohlcv_bars((0, None, 1, 1, 1), (1, None, 1, 1, 1, None, 5))
    staged_df = make_ohlcv_bars(
        (0, None, 1, 1, 1), (1, 2, 1, 1, 1, None, None), (2, 1, 1, 1, 3)
    )
    assert_same_rows(
        answer("price_revisions", daily_prices=stored_df, staged_prices=staged_df).drop(
            "ticker"
        ),
        [(day(1), "revised", "open,volume", 1, 1), (day(2), "inserted", None, None, 3)],
    )


def test_watchlist_entries_are_numbered_after_cleaning(answer):
    watchlists_df = make_df(
        schemas.WATCHLISTS, [(1, " a\t,, b c ,A,ß"), (2, " , "), (3, None)]
    )
    expected = [
        (1, 1, "A", True),
        (1, 2, "B C", False),
        (1, 3, "A", True),
        (1, 4, "SS", False),
    ]
    assert_same_rows(
        answer(
            "parse_watchlists",
            watchlists=watchlists_df,
            daily_prices=make_daily_bars(A=[1]),
        ),
        expected,
    )


def test_correlations_require_shared_watchlist_and_thirty_returns_and_groups_are_transitive(
    answer,
):
    closes = make_closes_from_returns([1, -1] * 15)
    prices_df = make_daily_bars(
        A=closes,
        B=closes,
        C=closes,
        D=make_closes_from_returns([-1, 1] * 15),
        E=closes[:-1],
        F=[1] * 31,
    )
    watchlists_df = make_df(
        schemas.WATCHLISTS, enumerate(["a,b", "B,A,e", "b,c", "c,d", "a,f"])
    )
    assert_same_rows(
        answer("basket_correlations", watchlists=watchlists_df, daily_prices=prices_df),
        [
            ("A", "B", 2, 30, 1),
            ("B", "C", 1, 30, 1),
            ("C", "D", 1, 30, -1),
            ("A", "F", 1, 30, None),
        ],
    )
    assert_same_rows(
        answer("comovement_groups", watchlists=watchlists_df, daily_prices=prices_df),
        [
            ("A", "A", 3, 1),
            ("B", "A", 3, 2),
            ("C", "A", 3, 1),
            *((t, t, 1, 0) for t in "DEF"),
        ],
    )


def test_keys_containing_null_are_not_counted_as_duplicates(answer):
    downloads_df = make_price_downloads(
        *[(0, "A", "", "NaN")] * 3, *[(0, None, "x", "1")] * 2, (1, "A", "", None)
    )
    report_df = answer("constraint_violations", price_downloads=downloads_df)
    assert_same_rows(
        report_df.filter("NOT passed"), [("price_downloads", 6, 3, 1, 2, False)]
    )

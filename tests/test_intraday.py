"""Tests for candles and other intraday metrics computed from the tick archive."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from quotemill.operators import (
    candles,
    intraday,
    price_moves,
    quotes,
    sketches,
    tick_checks,
)
from quotemill.plans import tick_archive
from quotemill.schemas import CANDLES
from quotemill.sources.archive import read_data_set
from tests.building import (
    at,
    make_df,
    make_tick_messages,
    epoch_ms_at,
    make_tick_payload,
    ticks,
)
from tests.comparing import assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def busy_ticks(spark):
    """Return two hours of ticks for about 40,000 tickers, skewed toward a few hot keys."""
    return spark.range(200_000).selectExpr(
        "string(int(pow(100000, rand(1)))) AS ticker",
        "bigint(exp(8 * rand(2))) AS volume",
        f"{epoch_ms_at(0)} + id * 36 AS ts",
    )


def test_backfill_overwrites_only_target_date(warehouse):
    tick_archive.backfill_candles(
        warehouse, ticks(("OLD", 0, 1.0, 1), ("OLD", SECONDS_PER_DAY, 2.0, 1))
    )
    backfill_df = ticks(
        ("AAA", 59.999, 3.0, 1),
        ("AAA", 0, 5.0, 1),
        ("AAA", 0, 7.0, 1),
        ("AAA", SECONDS_PER_DAY, 9.0, 1),
    )
    tick_archive.backfill_candles(warehouse, backfill_df, at(0).date())
    assert_same_rows(
        warehouse.table(tick_archive.BACKFILLED_CANDLES).read(),
        [
            ("AAA", at(0), 5.0, 7.0, 3.0, 3.0, 3),
            ("OLD", at(SECONDS_PER_DAY), 2.0, 2.0, 2.0, 2.0, 1),
        ],
    )


def test_candle_log_compaction_is_idempotent(warehouse):
    prices = {0: 2.0, 5: 4.0, 10: 3.0, 610: 1.0}
    messages_df = make_tick_messages(
        *(
            (arrival, make_tick_payload("AAA", 0, price))
            for arrival, price in prices.items()
        )
    )
    tick_archive.rebuild_candle_log(warehouse, messages_df, 5_000)
    for _ in range(2):
        tick_archive.compact_candle_log(warehouse)
        log_df = warehouse.table(tick_archive.CANDLE_LOG).read()
        assert_same_rows(
            log_df.select("trigger_start", "open", "close", "tick_count"),
            [(at(5), 2.0, 4.0, 2), (at(10), 3.0, 3.0, 1), (at(610), 1.0, 1.0, 1)],
        )


def test_candle_log_compaction_skips_compacted_partitions(warehouse):
    log_table = warehouse.table(tick_archive.CANDLE_LOG)
    messages_df = make_tick_messages(
        *((n, make_tick_payload("AAA", n, 1.0)) for n in (0, 5, 7_200, 7_205))
    )
    tick_archive.rebuild_candle_log(warehouse, messages_df, 5_000)
    tick_archive.compact_candle_log(warehouse)
    compacted_files = log_table.read(log_table.partitions()[:1]).inputFiles()
    log_table.append(
        make_df(
            log_table.spec.schema, [("AAA", at(9_000), at(9_000), 1, 1, 1, 1, 1, False)]
        )
    )
    tick_archive.compact_candle_log(warehouse)
    assert log_table.read(log_table.partitions()[:1]).inputFiles() == compacted_files
    assert_same_rows(log_table.read().select("tick_count"), [(2,), (2,), (1,)])


def test_late_arriving_tick_does_not_replace_latest_tick():
    ticks_df = ticks(("AAA", 9, 1.0, 5), ("AAA", 9, 2.0, None), ("AAA", 8, 3.0, 5))
    assert_same_rows(quotes.latest_ticks(ticks_df), [("AAA", 1, 2.0, 0, at(9))])


def test_candle_gaps_are_forward_filled_within_each_day():
    closes = {
        0: 2.0,
        60: None,
        180: 3.0,
        SECONDS_PER_DAY: None,
        SECONDS_PER_DAY + 120: 4.0,
    }
    candles_df = make_df(
        CANDLES, [("A", at(s), 1.0, 1.0, 1.0, close, 1) for s, close in closes.items()]
    )
    filled_df = candles.fill_candle_gaps(candles_df).filter("filled")
    assert_same_rows(
        filled_df.select("minute_ts", "open", "tick_count"),
        [(at(120), 2.0, 0), (at(SECONDS_PER_DAY + 60), None, 0)],
    )


def test_benchmark_asof_join_has_inclusive_one_minute_tolerance():
    stock_ticks = [("AAA", seconds, 8.0, 1) for seconds in (29, 30, 90, 90.001)]
    ticks_df = ticks(*stock_ticks, ("IDX", 30, 1.0, 1), ("IDX", 30, 2.0, 1))
    joined_df = intraday.ticks_asof_benchmark(ticks_df, "IDX")
    assert_same_rows(
        joined_df.select("tick_id", "age_ms", "price_ratio"),
        [(0, None, None), (1, 0, 4.0), (2, 60_000, 4.0), (3, None, None)],
    )


def test_trade_side_is_forward_filled_across_long_runs_of_equal_prices():
    prices = [5.0] * 300 + [6.0] * 1_000 + [4.0] * 700
    ticks_df = ticks(*(("AAA", i, price, 1) for i, price in enumerate(prices)))
    imbalance_df = intraday.compute_order_flow_imbalance(ticks_df)
    assert_same_rows(imbalance_df, [("AAA", at(0), 1_000, 700, 300, 300 / 1_700)])


def test_price_spikes_are_detected_across_segment_boundaries():
    ticks_df = ticks(
        *(("AAA", 0, 20.0 if i % 5 == 0 else 10.0, 1) for i in range(2_000))
    )
    spikes_df = tick_checks.detect_price_spikes(ticks_df).select(
        "tick_id", "median_price"
    )
    assert_same_rows(spikes_df, [(i, 10.0) for i in range(0, 2_000, 5)])


def compute_events_sequentially(ticks_df):
    states, events = {}, []
    valid_df = ticks_df.dropna(subset=["ticker", "ts"]).filter("price > 0")
    for ts, tick_id, ticker, price in sorted(
        valid_df["ts", "tick_id", "ticker", "price"].collect()
    ):
        key = ticker, ts // (SECONDS_PER_DAY * 1_000)
        anchor_price, count = states.setdefault(key, (price, 0))
        if abs(price / anchor_price - 1) >= 0.004999999:
            states[key] = price, count + 1
            events.append((tick_id, ticker, ts, price, anchor_price, count + 1))
    return events


def test_price_moves_match_sequential_reference_on_sample_data(spark, data_dir):
    ticks_df = read_data_set(spark, data_dir, "ticks")
    assert_same_rows(
        price_moves.detect_price_moves(ticks_df), compute_events_sequentially(ticks_df)
    )


def test_price_moves_match_sequential_reference_at_low_and_high_volatility():
    rng = random.Random(3)
    trades = [("EXACT", 0, 200.0, 1), ("EXACT", 1, 201.0, 1), ("EXACT", 2, 0.0, 1)]
    walk_params = [("CALM", 0.0001, 30_000), ("WILD", 0.004, 5_000), ("FLAT", 0, 5_000)]
    for ticker, volatility, count in walk_params:
        price = 100.0
        for i in range(count):
            price *= 1 + rng.gauss(0, volatility)
            trades.append((ticker, i // 100, price, 1))
    ticks_df = ticks(*trades)
    assert_same_rows(
        price_moves.detect_price_moves(ticks_df), compute_events_sequentially(ticks_df)
    )


def test_trade_size_quantile_rank_error_is_within_half_a_percent(busy_ticks):
    volumes = defaultdict(list)
    for ticker, volume, _ in busy_ticks.collect():
        volumes[ticker].append(volume)
    result = sketches.estimate_trade_size_quantiles(busy_ticks).collect()
    assert len(result) == len(volumes)
    for ticker, count, *estimates in result:
        sorted_volumes = sorted(volumes[ticker])
        assert count == len(sorted_volumes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_volumes[max(min_rank - 1, 0) : max_rank]


def test_active_ticker_estimates_are_within_five_percent(warehouse, busy_ticks):
    tick_archive.store_activity_sketches(warehouse, busy_ticks)
    sketches_df = warehouse.table(tick_archive.ACTIVITY_SKETCHES).read()
    tickers_by_window = defaultdict(list)
    for ticker, _, ts in busy_ticks.collect():
        for window_minutes in (5, 60, 1440):
            tickers_by_window[
                window_minutes, ts - ts % (window_minutes * 60_000)
            ].append(ticker)
    result = sketches.estimate_active_tickers(sketches_df).collect()
    assert len(result) == len(tickers_by_window)
    for window_minutes, start, count, estimate in result:
        tickers = tickers_by_window[
            window_minutes, epoch_ms_at((start - at(0)).total_seconds())
        ]
        assert count == len(tickers)
        assert estimate == pytest.approx(len(set(tickers)), rel=0.05)


def test_busiest_tickers_include_all_above_one_percent(busy_ticks):
    result = sketches.estimate_busiest_tickers(busy_ticks).collect()
    counts = Counter(
        (at(0) + timedelta(hours=(ts - epoch_ms_at(0)) // 3_600_000), ticker)
        for ticker, _, ts in busy_ticks.collect()
    )
    heavy_hitters = {key for key, count in counts.items() if count >= 1_000}
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for hour, ticker, total, estimate in result:
        assert total == 100_000
        assert counts[hour, ticker] >= 500
        assert abs(estimate - counts[hour, ticker]) <= 500

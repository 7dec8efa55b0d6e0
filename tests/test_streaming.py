"""Tests for streaming jobs, run one micro-batch at a time with restarts in between."""

import time
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.cli import STREAM_JOBS
from quotemill.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from quotemill.operators.quotes import PriorCloses
from quotemill.plans.dashboard import poll_chart
from quotemill.queries import live
from quotemill.queries.sql import load_sql_definition
from quotemill.schemas import CANDLES, QUOTES
from quotemill.sources import archive, topics
from quotemill.sources.topics import FolderTopic
from quotemill.storage.files import Folder
from quotemill.storage.warehouse import LIVE_QUOTES, MINUTE_CANDLES, STOCK_PRICES
from quotemill.streaming import activity, block_impact, marking, metrics, timely
from quotemill.streaming.block_impact import BLOCK_IMPACT
from quotemill.streaming.consumer import REJECTED_MESSAGES, start_consumer
from quotemill.streaming.producer import REJECTED_FRAMES, start_producer
from quotemill.streaming.recovery import replay_with_restart
from quotemill.streaming.replay import replay_incrementally
from quotemill.streaming.runner import StreamRunner, await_streams
from quotemill.streaming.upkeep import compacting
from tests.awkward_market import write_empty_market_data
from tests.building import (
    at,
    make_daily_bars,
    day,
    make_feed_frames,
    make_df,
    make_tick_messages,
    epoch_ms_at,
    make_tick_payload,
    make_feed_payload,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def deliver(spark, topic, runner):
    """Return a helper that publishes messages and resumes a job to process them as one batch."""
    first_ids = count(step=100)

    def run_batch(job, *messages):
        make_tick_messages(*messages, first_id=next(first_ids)).write.parquet(
            topic.path, "append"
        )
        streams = job(topic.stream_messages(spark), runner)
        await_streams(streams)
        return streams

    return run_batch


def make_on_time_message(seconds, price, volume=100, ticker="AAA"):
    return seconds, make_tick_payload(ticker, seconds, price, volume)


def test_late_tick_updates_close_and_quote_but_not_open(warehouse, deliver):
    reports = []
    job = partial(start_consumer, report=reports.append)
    deliver(
        job,
        make_on_time_message(30, 10.0),
        make_on_time_message(31, 12.0),
        (31, "junk"),
    )
    deliver(job, (900, make_tick_payload("AAA", 1, 9.0, None)))
    assert_same_rows(
        warehouse.table(MINUTE_CANDLES).read(),
        [("AAA", at(0), 10.0, 12.0, 9.0, 9.0, 3)],
    )
    quotes_df = warehouse.table(LIVE_QUOTES).read()
    assert_same_rows(
        quotes_df.dropna().drop("updated_at"), [("AAA", 9.0, 12.0, -25.0, 0, at(1))]
    )
    assert_same_rows(
        warehouse.table(REJECTED_MESSAGES).read().select("payload"), [("junk",)]
    )
    assert reports == [(0, 1, 1), (1, 1, 1)]


def test_consumer_resumes_from_stored_rows_with_nulls(warehouse, deliver):
    warehouse.table(MINUTE_CANDLES).replace(make_df(CANDLES, [("AAA", at(0))]))
    warehouse.table(LIVE_QUOTES).replace(
        make_df(QUOTES, [("AAA", 0.0), ("IDLE", 3.0, 2.0, 50.0)])
    )
    deliver(
        start_consumer,
        make_on_time_message(1, 5.0),
        make_on_time_message(1, 7.0, ticker="NEW"),
    )
    assert_same_rows(
        warehouse.table(MINUTE_CANDLES).read().drop("minute_ts"),
        [("AAA", None, 5.0, 5.0, 5.0, None), ("NEW", 7.0, 7.0, 7.0, 7.0, 1)],
    )
    assert_same_rows(
        warehouse.table(LIVE_QUOTES)
        .read()
        .select("ticker", "price", "prev_price", "change_pct"),
        [("AAA", 5.0, 0.0, 0.0), ("IDLE", 3.0, 2.0, 50.0), ("NEW", 7.0, 7.0, 0.0)],
    )


@pytest.mark.parametrize("stop_at_batch", [0, 1])
def test_batch_replay_is_idempotent(warehouse, runner, stop_at_batch):
    messages_df = make_tick_messages(
        make_on_time_message(0, 1.0),
        (0, "junk"),
        make_on_time_message(5, 2.0),
        (5, "more junk"),
    )
    assert replay_with_restart(messages_df, runner, stop_at_batch, deliveries=2)
    assert_same_rows(
        warehouse.table(MINUTE_CANDLES).read().select("tick_count"), [(2,)]
    )
    assert_same_rows(
        warehouse.table(LIVE_QUOTES).read()["price", "prev_price"], [(2.0, 1.0)]
    )
    assert warehouse.table(REJECTED_MESSAGES).read().count() == 2


@pytest.mark.parametrize(
    ("job", "failing", "checked", "column", "expected"),
    [
        (start_consumer, LIVE_QUOTES, MINUTE_CANDLES, "tick_count", 2),
        (start_consumer, MINUTE_CANDLES, LIVE_QUOTES, "prev_price", 1.0),
        (
            block_impact.start_block_impact,
            BLOCK_IMPACT,
            BLOCK_IMPACT,
            "follower_count",
            1,
        ),
    ],
)
def test_failure_between_table_commits_does_not_double_count(
    warehouse, deliver, monkeypatch, job, failing, checked, column, expected
):
    def fail_publish(*_):
        raise OSError("made to fail")

    deliver(job, make_on_time_message(0, 1.0, 10_000))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.table(failing), "_publish", fail_publish)
        deliver(job, make_on_time_message(5, 2.0))
    deliver(job)
    assert_same_rows(warehouse.table(checked).read().select(column), [(expected,)])


def test_replay_delivers_whole_triggers_in_order_and_removes_staging_files(
    spark, runner
):
    batches, files = [], set()

    def start_id_recorder(stream, runner):
        def record_batch(batch_df, _):
            ids, paths = zip(*batch_df.collect())
            batches.append(sorted(ids))
            files.update(paths)

        return [
            runner.for_each_batch(
                stream["msg_id", "_metadata.file_path"], "note", record_batch
            )
        ]

    replay_incrementally(
        start_id_recorder,
        make_tick_messages((14, ""), (4.999, ""), (10, ""), (1, "")),
        runner,
        3,
    )
    assert batches == [[1, 3], [0, 2]]
    (staging_dir,) = {path.partition("/delivery=")[0] for path in files}
    assert Folder(spark, staging_dir).names() == []


def test_running_consumer_processes_newly_produced_messages(
    spark, warehouse, topic, tmp_path
):
    runner = StreamRunner(warehouse, trigger_seconds=1)
    source = FolderTopic(str(tmp_path / "feed"))
    reports = []
    streams = start_consumer(topic.stream_messages(spark), runner, reports.append)
    try:
        for i, price in enumerate((1.0, 2.0)):
            payload = make_feed_payload(
                {"s": "AAA", "p": price, "t": epoch_ms_at(i)}, {"s": "AAA"}
            )
            make_feed_frames((i, payload), first_id=i).write.parquet(
                source.path, "append"
            )
            producer_runner = StreamRunner(warehouse, drain=True)
            await_streams(
                start_producer(source.stream_frames(spark), producer_runner, topic)
            )
            deadline = time.monotonic() + 120
            while len(reports) <= i and time.monotonic() < deadline:
                streams[0].awaitTermination(1)
    finally:
        streams[0].stop()
    candles_df = warehouse.table(MINUTE_CANDLES).read()
    assert_same_rows(candles_df, [("AAA", at(0), 1.0, 2.0, 1.0, 2.0, 2)])
    assert spark.read.parquet(warehouse.path_of(REJECTED_FRAMES)).count() == 2


def test_candle_is_finalized_two_minutes_after_window_end(warehouse, deliver):
    def read_closed_candles():
        return warehouse.table(timely.CLOSED_CANDLES).read()

    deliver(
        timely.start_closed_candles,
        make_on_time_message(30, 2.0),
        (119.999, make_tick_payload("B", 179.999, 1.0)),
    )
    assert read_closed_candles().isEmpty()
    just_in_time = (119.999, make_tick_payload("AAA", 59.999, 3.0))
    too_late = (120, make_tick_payload("AAA", 0, 9))
    (candles_query,) = deliver(
        timely.start_closed_candles,
        just_in_time,
        too_late,
        make_on_time_message(180, 5.0),
    )
    assert_same_rows(read_closed_candles(), [("AAA", at(0), 2.0, 3.0, 2.0, 3.0, 2)])
    assert candles_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert warehouse.table(timely.UNTIMELY_TICKS).read().count() == 1


def test_tick_deduplication_keeps_first_arrival_and_evicts_expired_state(
    warehouse, deliver
):
    tick = make_tick_payload("AAA", 0, 1.0, None)
    deliver(
        timely.start_tick_dedup,
        (2, tick),
        (1, tick),
        (600, make_tick_payload("AAA", 1_200, 2.0)),
    )
    equivalent_tick = make_tick_payload("AAA", 0, 1, 0)
    deliver(
        timely.start_tick_dedup,
        (600, equivalent_tick),
        (600, make_tick_payload("AAA", 0, 3)),
    )
    (dedup_query,) = deliver(
        timely.start_tick_dedup, make_on_time_message(9_000, 4.0), (9_000, tick)
    )
    assert_same_rows(
        warehouse.table(timely.DISTINCT_TICKS).read().select("msg_id", "price"),
        [(1, 1.0), (2, 2.0), (101, 3.0), (200, 4.0)],
    )
    assert dedup_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


@pytest.mark.parametrize(
    "query", [live.stream_sliding_vwap, live.stream_trigger_metrics]
)
def test_multi_file_log_is_streamed_in_place_in_any_order(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(archive, "_BATCH_BYTES_PER_CORE", 1)
    data_dir = write_empty_market_data(tmp_path)
    messages_df = make_tick_messages(
        *(make_on_time_message(7 * i, 1.0 + i) for i in range(30))
    )
    messages_df.repartition(3).write.parquet(
        f"{data_dir}/tick_messages.parquet", "overwrite"
    )
    assert_matches_sql(
        query(spark, data_dir).toArrow(), load_sql_definition(query.__name__), data_dir
    )


def test_late_tick_merges_two_bursts(warehouse, deliver):
    deliver(
        activity.start_trading_bursts,
        make_on_time_message(0, 1.0),
        make_on_time_message(60, 2.0),
        make_on_time_message(90.001, 3.0),
    )
    assert activity.read_trading_bursts(warehouse).count() == 3
    deliver(activity.start_trading_bursts, (9_000, make_tick_payload("AAA", 30, 9.0)))
    assert_same_rows(
        activity.read_trading_bursts(warehouse),
        [
            ("AAA", at(0), at(60), 1.0, 2.0, 3),
            ("AAA", at(90.001), at(90.001), 3.0, 3.0, 1),
        ],
    )


def test_trade_order_candles_order_late_ticks_by_event_time(warehouse, deliver):
    deliver(activity.start_trade_order_candles, make_on_time_message(30, 10.0))
    deliver(activity.start_trade_order_candles, (900, make_tick_payload("AAA", 1, 9.0)))
    candles_df = activity.read_trade_order_candles(warehouse)
    assert_same_rows(candles_df, [("AAA", at(0), 9.0, 10.0, 9.0, 10.0, 2)])


def test_metrics_stay_exact_when_a_trigger_spans_two_batches(warehouse, deliver):
    deliver(metrics.start_trigger_metrics, make_on_time_message(1, 1.0), (2, "junk"))
    deliver(
        metrics.start_trigger_metrics,
        make_on_time_message(3, 1.0),
        (4, make_tick_payload("AAA", -1, 1.0)),
    )
    metrics_df = warehouse.table(metrics.TRIGGER_METRICS).read()
    assert_same_rows(metrics_df, [(at(0), 4, 1, 1, 2, 5_000)])


def test_price_alert_fires_once_per_day_and_direction(warehouse, deliver):
    job = partial(
        marking.start_price_alerts, closes=PriorCloses(make_daily_bars(AAA=[1, 100]))
    )
    deliver(
        job,
        make_on_time_message(0, 101.0),
        make_on_time_message(1, 103.0),
        make_on_time_message(2, 104.0),
    )
    deliver(
        job,
        make_on_time_message(3, 110.0),
        make_on_time_message(4, 90.0),
        make_on_time_message(5, 1.0, ticker="NEW"),
    )
    alerts_df = warehouse.table(marking.PRICE_ALERTS).read()
    assert_same_rows(
        alerts_df.select("direction", "price"), [("up", 103.0), ("down", 90.0)]
    )


def test_late_tick_uses_prior_close_as_of_its_trade_date(warehouse, deliver):
    job = partial(
        marking.start_price_alerts, closes=PriorCloses(make_daily_bars(AAA=[1, 2, 100]))
    )
    deliver(job, make_on_time_message(0, 50.0))
    deliver(
        job,
        (1, make_tick_payload("AAA", (day(2) - at(0).date()).total_seconds(), 50.0)),
    )
    alerts_df = warehouse.table(marking.PRICE_ALERTS).read()
    assert_same_rows(
        alerts_df["trade_date", "prior_close"], [(at(0).date(), 100.0), (day(2), 2.0)]
    )


def test_basket_moves_use_latest_trade_per_member(warehouse, deliver):
    members_df = make_df(
        "list_id bigint, ticker string", [(1, "AAA"), (1, "BBB"), (2, "AAA")]
    )
    closes = PriorCloses(make_daily_bars(AAA=[100], BBB=[10]))
    job = partial(marking.start_basket_moves, closes=closes, members=members_df)
    deliver(job, make_on_time_message(9, 110.0))
    deliver(
        job,
        make_on_time_message(10, 15.0, ticker="BBB"),
        (11, make_tick_payload("AAA", 0, 1.0)),
    )
    moves_df = warehouse.table(marking.BASKET_MOVES).read()
    assert_same_rows(moves_df, [(1, 2, 30.0, at(10)), (2, 1, 10.0, at(9))])


def test_block_trades_join_subsequent_trades_from_earlier_and_later_batches(
    warehouse, deliver
):
    job = block_impact.start_block_impact
    deliver(job, make_on_time_message(3, 99.0), make_on_time_message(4, 11.0))
    deliver(job, (5, make_tick_payload("AAA", 3, 10.0, 10_000)))
    deliver(
        job, make_on_time_message(13, 13.0), make_on_time_message(13.001, 99.0, 10_000)
    )
    impacts_df = warehouse.table(block_impact.BLOCK_IMPACT).read()
    assert_same_rows(
        impacts_df.select("msg_id", "follower_count", "impact_pct"),
        [(100, 2, 20.0), (201, 0, None)],
    )


def make_payload_with_timestamp(ts):
    return f'{{"ticker": "AAA", "price": 1, "volume": 10000, "ts": {ts}}}'


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_extreme_timestamps_do_not_fail_stream(warehouse, deliver, name):
    warehouse.table(STOCK_PRICES).replace(make_daily_bars(AAA=[2]))
    timestamps = [
        -(2**63),
        MIN_TIMESTAMP_MS,
        0,
        1_000 * epoch_ms_at(0),
        MAX_TIMESTAMP_MS,
        1_000_000 * epoch_ms_at(0),
        2**63 - 1,
    ]
    deliver(
        STREAM_JOBS[name],
        make_on_time_message(0, 1.0),
        *((0, make_payload_with_timestamp(ts)) for ts in timestamps),
    )
    if name == "candles-and-quotes":
        assert warehouse.table(MINUTE_CANDLES).read().count() == 5
        assert_same_rows(
            warehouse.table(REJECTED_MESSAGES).read().select("status"),
            [("undatable",)] * 3,
        )


@pytest.mark.parametrize(
    ("job", "results", "side_output", "used"),
    [
        (
            timely.start_closed_candles,
            timely.CLOSED_CANDLES,
            timely.UNTIMELY_TICKS,
            "sum(tick_count) + 1",
        ),
        (
            timely.start_tick_dedup,
            timely.DISTINCT_TICKS,
            timely.UNCHECKED_TICKS,
            "count(*)",
        ),
    ],
)
def test_each_tick_in_late_file_is_processed_or_routed_to_side_output(
    warehouse, deliver, job, results, side_output, used
):
    pre_epoch_message = make_on_time_message(-epoch_ms_at(0) / 1_000 - 120, 1.0)
    late_messages = [
        make_on_time_message(seconds, 2.0)
        for seconds in (0, 2_399.999, 2_400, 3_479.999, 3_480)
    ]
    deliver(job, pre_epoch_message, make_on_time_message(3_600, 1.0))
    deliver(job, *late_messages)
    deliver(job, make_on_time_message(9_000, 3.0))
    side_output_df = warehouse.table(side_output).read()
    assert {row.reason for row in side_output_df.collect()} == {"behind_watermark"}
    assert side_output_df.count() == (5 if job is timely.start_closed_candles else 3)
    assert (
        warehouse.table(results).read().selectExpr(used).first()[0]
        + side_output_df.count()
        == 8
    )


def count_rows_written(table, write_fn):
    files_before = set(table.read().inputFiles())
    write_fn()
    return table.spark.read.parquet(
        *set(table.read().inputFiles()) - files_before
    ).count()


def test_batch_writes_only_affected_baskets(warehouse, deliver):
    members_df = make_df(
        "list_id bigint, ticker string",
        [(0, "BBB"), *((n, "AAA") for n in range(1, 50))],
    )
    job = partial(
        marking.start_basket_moves,
        closes=PriorCloses(make_daily_bars(AAA=[1])),
        members=members_df,
    )
    deliver(job, make_on_time_message(0, 2.0))
    baskets_table = warehouse.table(marking.BASKET_MOVES)
    assert (
        count_rows_written(
            baskets_table,
            lambda: deliver(job, make_on_time_message(1, 2.0, ticker="BBB")),
        )
        == 1
    )


def test_batch_writes_only_affected_block_trades_and_expires_old_trades(
    warehouse, deliver
):
    job = block_impact.start_block_impact
    impacts_table = warehouse.table(BLOCK_IMPACT)
    deliver(job, *(make_on_time_message(20 * i, 1.0, 10_000) for i in range(50)))
    assert (
        count_rows_written(
            impacts_table, lambda: deliver(job, make_on_time_message(981, 2.0))
        )
        == 1
    )
    deliver(job, make_on_time_message(9_000, 1.0))
    deliver(job, make_on_time_message(9_001, 1.0), make_on_time_message(982, 3.0))
    assert warehouse.table(block_impact.TRADE_TOTALS_BY_TIMESTAMP).read().count() == 2
    assert_same_rows(
        warehouse.table(block_impact.UNMATCHED_TICKS).read().select("price"), [(3.0,)]
    )


def test_burst_can_span_midnight(warehouse, deliver):
    midnight = 10 * 3_600
    seconds = [
        0,
        midnight - 50,
        midnight - 30,
        midnight,
        midnight + 31,
        midnight + 86_399,
    ]
    deliver(
        activity.start_trading_bursts,
        *(make_on_time_message(second, 1.0) for second in seconds),
    )
    bursts_df = activity.read_trading_bursts(warehouse)["first_ts", "tick_count"]
    assert_same_rows(
        bursts_df, zip(map(at, [*seconds[:2], *seconds[4:]]), [1, 3, 1, 1])
    )


def test_backlog_is_processed_in_bounded_batches(spark, runner, topic, monkeypatch):
    monkeypatch.setattr(topics, "_BATCH_BYTES_PER_CORE", 1)
    make_tick_messages(*((i, "") for i in range(9))).repartition(3).write.parquet(
        topic.path
    )
    batch_sizes = []
    stream = topic.stream_messages(spark)
    await_streams(
        [
            runner.for_each_batch(
                stream, "note", lambda batch_df, _: batch_sizes.append(batch_df.count())
            )
        ]
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 9


def test_outlier_arrival_time_does_not_skew_replay_batches(runner):
    batch_sizes = []

    def start_size_recorder(stream, runner):
        return [
            runner.for_each_batch(
                stream, "note", lambda batch_df, _: batch_sizes.append(batch_df.count())
            )
        ]

    replay_incrementally(
        start_size_recorder,
        make_tick_messages((-1e9, ""), *((5 * n, "") for n in range(9))),
        runner,
        2,
    )
    assert batch_sizes == [5, 5]


def test_candles_are_compacted_and_polled_while_the_consumer_runs(
    spark, warehouse, topic
):
    (consumer_query,) = start_consumer(
        topic.stream_messages(spark), StreamRunner(warehouse, paced=False)
    )
    candles_table = warehouse.table(MINUTE_CANDLES)
    try:
        with compacting([candles_table], every_seconds=0.01):
            for i in range(1, 6):
                messages_df = make_tick_messages(
                    make_on_time_message(5 * i, i), first_id=i
                )
                messages_df.write.parquet(topic.path, "append")
                consumer_query.processAllAvailable()
                assert_same_rows(poll_chart(warehouse, "AAA"), [(at(0), 1, i)])
            deadline = time.monotonic() + 60
            while (
                len(candles_table.read().inputFiles()) > 1
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
    finally:
        consumer_query.stop()
    assert len(candles_table.read().inputFiles()) == 1
    assert_same_rows(candles_table.read(), [("AAA", at(0), 1.0, 5.0, 1.0, 5.0, 5)])

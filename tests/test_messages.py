"""Tests for decoding both wire formats. All payloads, including corrupt ones, are synthetic."""

import json

from quotemill.functions.times import MAX_TIMESTAMP_MS
from quotemill.operators.messages import (
    decode_messages,
    get_rejected_frames,
    tick_messages,
)
from quotemill.plans import tick_archive
from tests.building import (
    make_feed_frames,
    make_tick_messages,
    make_tick_payload,
    make_feed_payload,
)
from tests.comparing import assert_same_rows

VALID_PAYLOAD = '{"ticker": "A", "price": 1.5, "ts": 7}'
EXPECTED_STATUSES = {
    VALID_PAYLOAD: "ok",
    f" {VALID_PAYLOAD}\n": "ok",
    '{"x": {"price": "}"}, "ts": -7, "price": 0, "ticker": ""}': "ok",
    '{"ticker": "A", "price": 1e2, "ts": 7, "volume": "many"}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}": "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed",
    f"{VALID_PAYLOAD} junk": "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    '{"ticker": "A", "price": NaN, "ts": 7}': "malformed",
    "{}": "bad_ticker",
    '{"ticker": 5, "price": 1.5, "ts": 7}': "bad_ticker",
    '{"Ticker": "A", "price": 1.5, "ts": 7}': "bad_ticker",
    '{"ticker": "A", "price": "1.5", "ts": 7}': "bad_price",
    '{"ticker": "A", "price": "NaN", "ts": 7}': "bad_price",
    '{"price": [1.5], "ticker": "A", "ts": 7}': "bad_price",
    '{"ticker": "A", "price": 1.5, "ts": 7.0}': "bad_ts",
    '{"ticker": "A", "price": 1.5, "ts": "7"}': "bad_ts",
    '{"ticker": "A", "price": 1.5, "ts": 9000000000000000000}': "ok",
    '{"ticker": "A", "price": 1.5, "ts": -9223372036854775808}': "ok",
    '{"ticker": "A", "price": 1.5, "ts": 9223372036854775808}': "bad_ts",
    '{"ticker": "A", "price": 1.5, "ts": 7, "volume": 1.5, "e": {"k": 1, "k": 2}}': "ok",
    '{"ticker": {"k": 1, "k": 2}, "price": 1.5, "ts": 7}': "bad_ticker",
    '{"ticker": "A", "price": "x", "ts": 7, "e": [1,]}': "malformed",
    "[]": "malformed",
    '"}': "malformed",
}


def test_message_status_reports_first_validation_error():
    decoded_df = decode_messages(
        make_tick_messages(*((0, payload) for payload in EXPECTED_STATUSES))
    )
    assert dict(decoded_df.select("payload", "status").collect()) == EXPECTED_STATUSES
    rejected_df = decoded_df.filter("status <> 'ok'").select(
        "ticker", "price", "volume", "ts"
    )
    assert rejected_df.dropna(how="all").isEmpty()


def test_archive_retains_payloads_only_for_rejected_messages(warehouse):
    tick_archive.store_decoded_messages(
        warehouse, make_tick_messages((0, make_tick_payload("A", 0, 2.0)), (0, "junk"))
    )
    archive_table = warehouse.table(tick_archive.DECODED_MESSAGES)
    assert_same_rows(
        archive_table.read(["ok"]).select("price", "payload"), [(2.0, None)]
    )
    assert_same_rows(
        archive_table.read(["malformed"]).select("price", "payload"), [(None, "junk")]
    )


def test_invalid_trade_does_not_affect_other_trades_in_frame():
    mixed_payload = make_feed_payload(
        {"s": "A", "p": 1.23456, "t": 7, "v": 1.9},
        {"s": "A", "p": "high", "t": 7},
        5,
        {"s": "B", "p": 2, "t": 8, "v": "many", "c": ["x"]},
    )
    other_payloads = [
        '{"type": "ping"}',
        make_feed_payload(),
        mixed_payload.replace('"trade"', '"Trade"'),
        "junk",
    ]
    frames_df = make_feed_frames(
        (0, mixed_payload), *((0, payload) for payload in other_payloads)
    )
    assert_same_rows(
        tick_messages(frames_df).select("position", "msg_key", "payload"),
        [
            (1, "A", '{"ticker":"A","price":1.2346,"volume":1,"ts":7}'),
            (4, "B", '{"ticker":"B","price":2.0,"volume":0,"ts":8}'),
        ],
    )
    assert_same_rows(
        get_rejected_frames(frames_df).drop("received_at"),
        [
            (0, 2, "bad_trade", '{"s":"A","p":"high","t":7}'),
            (0, 3, "bad_trade", "5"),
            (4, None, "malformed_frame", "junk"),
        ],
    )


def test_frame_parsing_tolerates_duplicate_keys_and_large_timestamps_but_rejects_quoted_trades():
    valid_trade = '{"s":"A\\"","p":1,"t":9000000000000000000}'
    entries = [
        valid_trade,
        '{"s":"B","p":"x","t":7,"c":1,"c":2}',
        json.dumps(valid_trade),
        "{}",
        "null",
        valid_trade,
    ]
    frames_df = make_feed_frames(
        (0, '{"type":"trade","data":[%s]}' % ",".join(entries))
    )
    assert_same_rows(
        tick_messages(frames_df)["position", "msg_key"], [(1, 'A"'), (6, 'A"')]
    )
    assert_same_rows(
        get_rejected_frames(frames_df).select("position"), [(2,), (3,), (4,), (5,)]
    )


def test_event_time_is_null_only_on_timestamp_overflow(warehouse):
    expected_dates = {
        1_780_941_685_897_000: "+58405-10-17",
        MAX_TIMESTAMP_MS: "+294247-01-10",
        MAX_TIMESTAMP_MS + 1: None,
    }
    messages_df = make_tick_messages(
        *((0, VALID_PAYLOAD.replace("7", str(ts))) for ts in expected_dates)
    )
    tick_archive.store_decoded_messages(warehouse, messages_df)
    stored_df = warehouse.table(tick_archive.DECODED_MESSAGES).read(["ok"])
    assert (
        dict(stored_df.selectExpr("ts", "string(date(event_time))").collect())
        == expected_dates
    )

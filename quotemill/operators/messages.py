"""Encode and decode the streaming wire formats: raw feed frames and flat tick messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    get,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
)

from quotemill.functions import json
from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.numbers import round_binary
from quotemill.functions.text import finite_or_null
from quotemill.functions.times import (
    fits_timestamp,
    floor_to,
    timestamp_to_micros,
    timestamp_to_ms,
)

# A tick message is {"ticker": "ABC", "price": 41.07, "volume": 300, "ts": <epoch ms>}.
TICK_PAYLOAD_SCHEMA = "ticker variant, price double, volume bigint, ts bigint"
# A trade frame is {"type": "trade", "data": [{"s": ticker, "p": price, "v": volume, "t": ts}]}.
TRADE_ENTRY_SCHEMA = "s variant, p double, v double, t bigint"
FRAME_PAYLOAD_SCHEMA = f"type string, data array<struct<{TRADE_ENTRY_SCHEMA}>>"

TICK_FIELDS = ("ticker", "price", "volume", "ts")
PRICE_DECIMAL_PLACES = 4


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed tick fields, which are null unless the status is ``ok``.

    Other statuses name the first failed check: ``malformed``, ``bad_ticker``, ``bad_price`` or
    ``bad_ts``. Any 64-bit integer is a valid ``ts``; see :func:`reject_out_of_range_timestamps`.
    """
    parsed = col("parsed")
    payload = col("payload")
    status = (
        when(~json.is_complete_object(payload, parsed), "malformed")
        .when(isnull("ticker"), "bad_ticker")
        .when(finite_or_null(parsed["price"]).isNull(), "bad_price")
        .when(parsed["ts"].isNull(), "bad_ts")
        .otherwise("ok")
    )
    fields = {name: parsed[name] for name in TICK_FIELDS}
    decoded = with_columns_no_pushdown(
        messages, parsed=json.parse_object(payload, TICK_PAYLOAD_SCHEMA)
    )
    decoded = decoded.withColumns(fields | {"ticker": json.as_string(parsed["ticker"])})
    return (
        with_columns_no_pushdown(decoded, status=status)
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, NULL)") for name in TICK_FIELDS}
        )
        .drop("parsed")
    )


def reject_out_of_range_timestamps(decoded: DataFrame) -> DataFrame:
    """Mark out-of-range ``ts`` values as ``undatable``, for jobs that store them as timestamps."""
    status = when(~fits_timestamp("ts"), "undatable").otherwise(col("status"))
    return decoded.withColumn("status", status)


def decode_valid_ticks(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid ticks whose ``ts`` is within the timestamp range."""
    return get_accepted_ticks(reject_out_of_range_timestamps(decode_messages(messages)))


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for accepted messages; only rejected ones need the raw text."""
    return decoded.withColumn("payload", expr("if(status = 'ok', NULL, payload)"))


def get_accepted_ticks(decoded: DataFrame) -> DataFrame:
    """Return the ticks that passed validation, without their status, message key or payload."""
    return decoded.filter("status = 'ok'").drop("status", "msg_key", "payload")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payload and ``status``."""
    return decoded.filter("status <> 'ok'").drop(*TICK_FIELDS)


def with_trigger(messages: DataFrame, trigger_ms: int) -> DataFrame:
    """Add ``trigger``: the start, in epoch milliseconds, of each message's arrival interval.

    Trigger-dependent results use this interval rather than the micro-batch, so processing a
    backlog in one batch gives the same result as processing it in real time.
    """
    return messages.withColumn(
        "trigger", floor_to(timestamp_to_ms("received_at"), trigger_ms)
    )


def message_sort_key(*leading_columns: str) -> Column:
    """Return the sort key for tick messages: the given columns, then the log position."""
    return struct(*leading_columns, "msg_id", "position")


def arrived_within(tolerance_ms: int) -> Column:
    """Check whether a tick's trade time and arrival time differ by at most ``tolerance_ms``."""
    delay_us = try_subtract(
        timestamp_to_micros("received_at"), try_multiply("ts", lit(1_000))
    )
    return delay_us.between(-tolerance_ms * 1_000, tolerance_ms * 1_000).eqNullSafe(
        True
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Explode trade frames into one row per entry, keeping one row for frames without entries.

    ``kind`` is ``trade``, ``ping``, ``other`` or ``malformed``. ``position`` is the entry's 1-based
    index in its frame. ``is_trade`` is true if the entry has a valid ticker, price and time.
    """
    entry = col("entry")
    exploded = _with_entries(frames).selectExpr(
        "*", "posexplode_outer(entries) AS (index, entry)"
    )
    return exploded.select(
        *frames.columns,
        "kind",
        (col("index") + 1).alias("position"),
        *(value.alias(name) for name, value in _trade_values(entry).items()),
        zeroifnull(entry["v"].try_cast("bigint")).alias("volume"),
    ).selectExpr(
        "*", "ticker IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL AS is_trade"
    )


def tick_messages(frames: DataFrame) -> DataFrame:
    """Encode each trade as a flat JSON message keyed by its ticker."""
    return (
        decode_frames(frames)
        .filter("is_trade")
        .withColumn("price", round_binary("price", PRICE_DECIMAL_PLACES))
        .select(
            col("frame_id").alias("msg_id"),
            "position",
            col("ticker").alias("msg_key"),
            to_json(struct(*TICK_FIELDS)).alias("payload"),
            "received_at",
        )
    )


def get_rejected_frames(frames: DataFrame) -> DataFrame:
    """Return malformed frames with their payload, and invalid trades with their own JSON."""

    def is_invalid_trade(entry: Column) -> Column:
        return reduce(or_, map(isnull, _trade_values(entry).values()))

    is_malformed = col("kind") == "malformed"
    raw_entries = json.array_items(col("payload"), "data")["text"]
    return (
        _with_entries(frames)
        .filter(is_malformed | exists("entries", is_invalid_trade))
        .select(
            "*",
            posexplode_outer(when(~is_malformed, raw_entries)).alias("index", "text"),
        )
        .filter(is_malformed | is_invalid_trade(get("entries", "index")))
        .select(
            "frame_id",
            (col("index") + 1).alias("position"),
            when(is_malformed, "malformed_frame")
            .otherwise("bad_trade")
            .alias("reason"),
            when(is_malformed, col("payload")).otherwise(col("text")).alias("payload"),
            "received_at",
        )
    )


def _with_entries(frames: DataFrame) -> DataFrame:
    """Add each frame's ``kind`` and, for a trade frame, its typed ``entries``."""
    parsed = col("parsed")
    payload = col("payload")
    kind = (
        when(~json.is_complete_object(payload, parsed), "malformed")
        .when(parsed["type"].isin("trade", "ping"), parsed["type"])
        .otherwise("other")
    )
    # On a schema mismatch, parse entries individually so one bad entry does not null the others.
    entries = when(json.matches_schema(parsed), parsed["data"]).otherwise(
        transform(json.array_items(payload, "data"), _parse_entry)
    )
    decoded = with_columns_no_pushdown(
        frames, parsed=json.parse_object(payload, FRAME_PAYLOAD_SCHEMA)
    )
    return with_columns_no_pushdown(decoded, kind=kind, entries=entries).selectExpr(
        *frames.columns, "kind", "if(kind = 'trade', entries, NULL) AS entries"
    )


def _trade_values(entry: Column) -> dict[str, Column]:
    """Return an entry's required trade fields, each null if invalid."""
    return {
        "ticker": json.as_string(entry["s"]),
        "price": finite_or_null(entry["p"]),
        "ts": entry["t"],
    }


def _parse_entry(item: Column) -> Column:
    entry = json.parse_object(
        when(item["has_fields"], item["text"]), TRADE_ENTRY_SCHEMA
    )
    return entry.dropFields(json.CORRUPT_RECORD_COLUMN)

"""Builders for small test inputs. All tickers, prices and messages are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas

FIRST_DAY = date(2026, 1, 5)
BASE_TIME = datetime(2026, 6, 8, 14, 0)


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + timedelta(days=number)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``, which is on the hour."""
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    """Return :func:`at` in epoch milliseconds."""
    return (at(seconds) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[tuple | dict] = ()) -> DataFrame:
    """Build a DataFrame from the same inputs as :func:`make_arrow_table`."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_expression(expression: Column, data_type: str, values: Sequence) -> list:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    df = make_df(f"place int, value {data_type}", enumerate(values)).repartition(1)
    return [result for _, result in sorted(df.select("place", expression).collect())]


def make_daily_bars(**closes: Sequence[float | None]) -> DataFrame:
    """Build daily bars from each ticker's closes on consecutive days; None skips a day."""
    rows = [
        {"ticker": ticker, "trade_date": day(day_index), "close": float(close)}
        for ticker, series in closes.items()
        for day_index, close in enumerate(series)
        if close is not None
    ]
    return make_df(schemas.DAILY_BARS, reversed(rows))


def ticks(*trades: tuple[str, float, float, int | None]) -> DataFrame:
    """Build archived ticks from (ticker, seconds, price, volume), arriving one second apart."""
    rows = [
        (index, ticker, price, volume, epoch_ms_at(seconds), at(index))
        for index, (ticker, seconds, price, volume) in enumerate(trades)
    ]
    return make_df(schemas.TICKS, reversed(rows))


def make_tick_payload(
    ticker: str, seconds: float, price: float, volume: int | None = 100
) -> str:
    """Return the JSON payload of a tick message."""
    return json.dumps(
        {"ticker": ticker, "price": price, "volume": volume, "ts": epoch_ms_at(seconds)}
    )


def make_feed_payload(*entries: object) -> str:
    """Return the JSON payload of a feed frame with the given entries."""
    return json.dumps({"data": entries, "type": "trade"})


def make_tick_messages(
    *messages: tuple[float, str | None], first_id: int = 0
) -> DataFrame:
    """Build tick messages from (arrival offset in seconds, payload) tuples."""
    rows = [
        {"msg_id": msg_id, "payload": payload, "received_at": at(seconds)}
        for msg_id, (seconds, payload) in enumerate(messages, first_id)
    ]
    return make_df(schemas.TICK_MESSAGES, rows)


def make_feed_frames(*frames: tuple[float, str | None], first_id: int = 0) -> DataFrame:
    """Build feed frames from (arrival offset in seconds, payload) tuples."""
    rows = [
        (frame_id, payload, at(seconds))
        for frame_id, (seconds, payload) in enumerate(frames, first_id)
    ]
    return make_df(schemas.FEED_FRAMES, rows)


def make_price_downloads(*rows: tuple) -> DataFrame:
    """Build raw price rows from a run's day offset and strings: ticker, date, close[, volume]."""
    columns = ("ticker", "price_date", "close", "volume")
    records = [
        {"row_id": row_id, "run_date": day(run_day)} | dict(zip(columns, raw_values))
        for row_id, (run_day, *raw_values) in enumerate(rows)
    ]
    return make_df(schemas.PRICE_DOWNLOADS, records)

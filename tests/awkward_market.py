"""Synthetic market data for tests, with deliberately malformed text and edge-case values.

Ticks are skewed: one ticker has half of them, many in the same millisecond. Trading spans
midnight, arrival times have microseconds, ids need 64 bits, and tickers include the empty string.
"""

import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from quotemill.queries import DEFAULT_TICKER
from quotemill.schemas import PROVIDER_FIELDS
from quotemill.sources.archive import DATA_SETS
from tests.building import make_arrow_table, at, day, epoch_ms_at

TICKERS = [
    DEFAULT_TICKER,
    "AAA",
    "AAA.B",
    "BBB",
    "FLAT",
    "ÉCU",
    "Ｚ",
    "𝐀",
    "O'K",
    "aaa",
    " AAA",
    "",
]
NUM_DAYS = 156
_MIDNIGHT_OFFSET_SECONDS = 10 * 3_600
_BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    "n/a",
    "12d",
    "0x1p3",
    "1e999",
    "1 2",
    ".",
]
_BAD_DATES = [None, "", "2026-02-30", "2026-1-5", "05/01/2026", "20260105"]
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    "{'ticker': 'AAA'}",
    "{} {}",
    "junk",
]
_WRONG_TYPE_VALUES = [None, True, "12.5", [1], {"price": 1}, 2.5]


def write_market_data(output_dir: Path, seed: int = 0) -> str:
    """Write every dataset to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    prices = _generate_daily_prices(rng)
    datasets = {
        "watchlists": _generate_watchlists(rng),
        "download_files": _generate_download_files(rng),
        "price_downloads": _generate_price_downloads(rng),
        "staged_prices": _generate_staged_prices(rng, prices),
        "daily_prices": prices,
        "ticks": _generate_ticks(rng),
        "tick_messages": _generate_tick_messages(rng),
        "feed_frames": _generate_feed_frames(rng),
        "stored_candles": _generate_stored_candles(rng),
        "stored_quotes": _generate_stored_quotes(rng),
    }
    for name, rows in datasets.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(DATA_SETS[name], shuffled), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_market_data(output_dir: Path) -> str:
    """Write an empty Parquet file for every dataset and return the directory path."""
    for name, schema in DATA_SETS.items():
        pq.write_table(make_arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements or [None]) if rng.random() < 0.06 else value


def _ids(rng: random.Random, count: int) -> list[int]:
    return [2**62 + offset for offset in sorted(rng.sample(range(10 * count), count))]


def _generate_ticker_list(rng: random.Random) -> str:
    tickers = rng.choices([*TICKERS, "NONE"], k=rng.randint(1, 9))
    return ",".join(
        _maybe_corrupt(rng, name, name.lower(), f"\t{name} ") for name in tickers
    )


def _generate_watchlists(rng: random.Random) -> list[tuple]:
    watchlists = [
        None,
        "",
        " , ,",
        *["AAA,BBB,AAA.B"] * 6,
        *(_generate_ticker_list(rng) for _ in range(9)),
    ]
    return list(zip(_ids(rng, len(watchlists)), watchlists))


def _generate_daily_prices(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.012) for _ in range(NUM_DAYS)]
    rows = [
        ("ONCE", day(3), None, None, None, 5.0),
        ("ZERO", day(0), None, None, None, 0.0),
    ]
    for ticker in TICKERS:
        price = rng.uniform(5, 300)
        volatility = rng.choice([0.003, 0.02])
        for day_index in range(
            rng.choice([0, 0, 20]), NUM_DAYS - rng.choice([0, 0, 9])
        ):
            price *= (
                1
                if ticker == "FLAT"
                else 1 + market_returns[day_index] + rng.gauss(0, volatility)
            )
            close = round(price, 2)
            if ticker == "BBB":
                close = _maybe_corrupt(rng, close, 0.0, -close, 10 * close)
            open_high_low = [
                _maybe_corrupt(rng, round(close * rng.uniform(0.98, 1.02), 2))
                for _ in range(3)
            ]
            adj_close = _maybe_corrupt(
                rng, close * (0.5 if day_index < 70 else 1), None, 0.0
            )
            volume = _maybe_corrupt(rng, rng.randint(1, 10**6), None, 0, -5, 2**40)
            if day_index % 7 < 5 and rng.random() > 0.04:
                rows.append(
                    (
                        ticker,
                        day(day_index),
                        *open_high_low,
                        close,
                        adj_close,
                        volume,
                        at(0),
                    )
                )
    return rows


def _generate_staged_prices(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    restaged_rows = [
        (
            *bar[:2],
            _maybe_corrupt(rng, bar[2]),
            *bar[3:5],
            _maybe_corrupt(rng, bar[5], 9.5),
            *bar[6:8],
            at(9),
        )
        for bar in rng.sample(prices[2:], 200)
    ]
    keys = [
        ("AAA", day(-40)),
        ("AAA", day(5)),
        ("NEW", day(NUM_DAYS)),
        ("AAA", None),
        ("NEW", None),
    ]
    return restaged_rows + [
        (*key, None, None, None, 7.0, None, None, at(9)) for key in keys
    ]


def _generate_date_string(rng: random.Random) -> str | None:
    text = day(rng.randrange(NUM_DAYS - 20, NUM_DAYS + 5)).isoformat()
    return _maybe_corrupt(
        rng, rng.choice([text, f" {text} ", f"{text}T23:30:00-05:00"]), *_BAD_DATES
    )


def _generate_number_string(rng: random.Random, is_integer: bool = False) -> str | None:
    samples = (
        ["300", "300.0", "41e2", "+7", "-5"]
        if is_integer
        else ["12.5", " 7. ", ".5", "1E+2", "0"]
    )
    return _maybe_corrupt(
        rng, _maybe_corrupt(rng, rng.choice(samples), "412.5"), *_BAD_NUMBERS
    )


def _generate_price_downloads(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in _ids(rng, 500):
        run_index = rng.randrange(3)
        ticker = _maybe_corrupt(rng, rng.choice([*TICKERS, "NEW"]))
        values = [
            _generate_number_string(rng, field == "Volume") for field in PROVIDER_FIELDS
        ]
        if run_index == 1:
            values[3] = "NaN"
        rows.append(
            (
                row_id,
                day(NUM_DAYS + run_index),
                ticker,
                _generate_date_string(rng),
                *values,
            )
        )
    return rows


def _generate_download_files(rng: random.Random) -> list[tuple]:
    bodies = [None, "", "<html>error</html>", "Ticker,AAA\nPrice,Close\n2026-06-01,1"]
    headers = [
        (ticker, field) for ticker in TICKERS for field in [*PROVIDER_FIELDS, "Splits"]
    ]
    for _ in range(8):
        columns = rng.choices(headers, k=70)
        rows = [
            ["Ticker", *(name for name, _ in columns)],
            ["", *(name for _, name in columns)],
        ]
        for _ in range(12):
            cells = [
                _generate_date_string(rng),
                *(_generate_number_string(rng, f == "Volume") for _, f in columns),
            ]
            rows.append(_maybe_corrupt(rng, cells, [], cells[:20]))
        csv_lines = [",".join(cell or "" for cell in row) for row in rows]
        bodies.append(rng.choice(["\n", "\r\n"]).join(csv_lines))
    requested_tickers = (
        ["AAA"] * 4 + [None] + [_generate_ticker_list(rng) for _ in bodies[5:]]
    )
    return list(
        zip(_ids(rng, len(bodies)), [at(0)] * len(bodies), requested_tickers, bodies)
    )


def _generate_trades(rng: random.Random, count: int) -> list[tuple]:
    """Return (ticker, price, volume, ts, received_at) tuples in arrival order."""
    last_prices = dict.fromkeys([*TICKERS, "NEW"], 50.0)
    clock = _MIDNIGHT_OFFSET_SECONDS - 900.0
    trades = []
    for _ in range(count):
        clock += _maybe_corrupt(rng, rng.choice([0, 0, 0, 0.25, 1]), 5, 30)
        ticker = rng.choice([DEFAULT_TICKER, rng.choice(list(last_prices))])
        last_prices[ticker] = round(
            last_prices[ticker] + rng.choice([0, 0, 0, 0.07, -0.07, 0.31, -0.3]), 2
        )
        price = _maybe_corrupt(rng, last_prices[ticker], 0.0, -1.0, 500.0, 50.123456)
        volume = _maybe_corrupt(
            rng, rng.choice([1, 100, 2_500, 10_000]), None, 0, -3, 2**33
        )
        delay = _maybe_corrupt(
            rng, rng.choice([0, 0, 0, 2]), -60, 30, 60, 61, 600, 601, 90_000
        )
        received_at = at(clock) + timedelta(microseconds=rng.choice([0, 0, 400, 999]))
        trades.append((ticker, price, volume, epoch_ms_at(clock - delay), received_at))
    # Simulate two feeds that send epoch microseconds and nanoseconds instead of milliseconds.
    for index, scale in product(range(3), (1_000, 1_000_000)):
        trades.insert(
            index, ("BBB", 51.0, 100, epoch_ms_at(index) * scale, trades[0][-1])
        )
    return trades


def _generate_ticks(rng: random.Random) -> list[tuple]:
    trades = _generate_trades(rng, 3_000)
    return [
        (tick_id, *(_maybe_corrupt(rng, value) for value in values), received_at)
        for tick_id, (*values, received_at) in zip(_ids(rng, len(trades)), trades)
    ]


def _generate_json_object(rng: random.Random, names: list[str], values: list) -> dict:
    fields = [
        (name, _maybe_corrupt(rng, value, *_WRONG_TYPE_VALUES))
        for name, value in zip(names, values)
    ]
    fields = _maybe_corrupt(
        rng, fields, fields[1:], [("x", {names[1]: "}"}), *reversed(fields)]
    )
    return dict(fields)


def _generate_payload(rng: random.Random, message: dict) -> str | None:
    text = json.dumps(message, ensure_ascii=rng.random() < 0.5)
    return _maybe_corrupt(
        rng, text, f" {text}\n", text[:-1], f"{text}x", f"[{text}]", *_BAD_PAYLOADS
    )


def _generate_tick_messages(rng: random.Random) -> list[dict]:
    trades = _generate_trades(rng, 2_000)
    field_names = ["ticker", "price", "volume", "ts"]
    return [
        {
            "msg_id": msg_id,
            "msg_key": "ignored",
            "payload": _generate_payload(
                rng, _generate_json_object(rng, field_names, values)
            ),
            "received_at": received_at,
        }
        for msg_id, (*values, received_at) in zip(_ids(rng, len(trades)), trades)
    ]


def _generate_feed_frames(rng: random.Random) -> list[tuple]:
    trades, rows = _generate_trades(rng, 1_200), []
    for index, frame_id in enumerate(_ids(rng, 300)):
        frame_trades = trades[4 * index : 4 * index + 4]
        entries = [
            _generate_json_object(rng, ["s", "p", "v", "t"], trade)
            for trade in frame_trades
        ]
        data = [_maybe_corrupt(rng, entry, None, 7, [entry]) for entry in entries]
        message = {
            "data": _maybe_corrupt(rng, data, None, [], entries[0], "text"),
            "type": _maybe_corrupt(rng, "trade", "ping", "Trade", None, ["trade"]),
        }
        rows.append((frame_id, _generate_payload(rng, message), frame_trades[-1][-1]))
    return rows


def _generate_stored_candles(rng: random.Random) -> list[tuple]:
    return [
        (
            ticker,
            at(_MIDNIGHT_OFFSET_SECONDS + 60 * minute),
            *(
                _maybe_corrupt(rng, round(rng.uniform(49, 51), 2), None, 0.0)
                for _ in range(4)
            ),
            _maybe_corrupt(rng, rng.randint(1, 40), None, 0),
        )
        for ticker in TICKERS[:-2]
        for minute in rng.sample(range(-120, 20), rng.choice([1, 30, 100]))
    ]


def _generate_stored_quotes(rng: random.Random) -> list[tuple]:
    numbers = [None, 0.0, 1.005, 0.125, 0.135, -0.004, -12.345, 1_234_567.891]
    timestamps = [None, at(0), at(0), at(-86_400 * 30), at(-86_400 * 400)]
    return [
        (ticker, *rng.choices(numbers, k=3), 5, *rng.choices(timestamps, k=2))
        for ticker in [*TICKERS[1:], "IDLE"]
    ]

"""Declared schemas of the data sets the library reads. Timestamps are timezone-naive UTC."""

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_KEY = ("ticker", "trade_date")
CANDLE_KEY = ("ticker", "minute_ts")

# Maps price provider column headers to bar field names.
PROVIDER_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

OHLC = "open double, high double, low double, close double"
BAR_VALUES = f"{OHLC}, adj_close double, volume bigint"
RAW_BAR = ", ".join(f"{name} string" for name in ("ticker", "price_date", *BAR_FIELDS))

WATCHLISTS = "list_id bigint, tickers string"
DOWNLOAD_FILES = (
    "file_id bigint, fetched_at timestamp_ntz, requested string, body string"
)
PRICE_DOWNLOADS = f"row_id bigint, run_date date, {RAW_BAR}"
DAILY_BARS = f"ticker string, trade_date date, {BAR_VALUES}, ingested_at timestamp_ntz"
TICKS = (
    "tick_id bigint, ticker string, price double, volume bigint, ts bigint, "
    "received_at timestamp_ntz"
)
FEED_FRAMES = "frame_id bigint, payload string, received_at timestamp_ntz"
# Messages published from the same feed frame share its id and are distinguished by position.
# Logs with a unique id per message have no position column, so it is read as null.
TICK_MESSAGES = "msg_id bigint, position int, msg_key string, payload string, received_at timestamp_ntz"
CANDLES = f"ticker string, minute_ts timestamp_ntz, {OHLC}, tick_count int"
QUOTES = (
    "ticker string, price double, prev_price double, change_pct double, volume bigint, "
    "quote_ts timestamp_ntz, updated_at timestamp_ntz"
)

"""Dashboard datasets, precomputed for every ticker so that serving a page only requires lookups."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.operators import reports
from quotemill.operators.candles import merge_live_candles
from quotemill.operators.indicators import compute_latest_indicators
from quotemill.plans.tick_archive import BACKFILLED_CANDLES
from quotemill.schemas import BAR_KEY, CANDLE_KEY, OHLC
from quotemill.session import run_concurrently
from quotemill.storage.table import MicroBatch, TableSpec
from quotemill.storage.warehouse import (
    LIVE_QUOTES,
    MINUTE_CANDLES,
    STOCK_PRICES,
    Warehouse,
)

_TICKER_KEY = ("ticker",)

TICKER_LIST = TableSpec(
    "analytics.ticker_list", "ticker string, position bigint", _TICKER_KEY
)
QUOTE_STRIP = TableSpec(
    "analytics.quote_strip",
    "ticker string, position bigint, price_text string, change_text string",
    _TICKER_KEY,
)
PERFORMANCE = TableSpec(
    "analytics.performance",
    "ticker string, position bigint, last_close double, period_return_pct double, "
    "volatility_30d double, avg_volume double",
    _TICKER_KEY,
)
# One table serves the candle, moving average and return charts; each reads only its columns.
DAILY_CHARTS = TableSpec(
    "analytics.daily_charts",
    f"ticker string, trade_date date, position bigint, {OHLC}, ma_7 double, ma_30 double, "
    "daily_return_pct double, volatility_30d double",
    BAR_KEY,
)
INTRADAY_CHARTS = TableSpec(
    "analytics.intraday_charts",
    f"ticker string, minute_ts timestamp_ntz, position int, {OHLC}, tick_count int",
    CANDLE_KEY,
)
LATEST_INDICATORS = TableSpec(
    "analytics.latest_indicators",
    "ticker string, last_date date, last_close double, ma_7 double, ma_30 double, "
    "last_daily_return_pct double, period_return_pct double, volatility_30d double, "
    "avg_volume double",
    _TICKER_KEY,
)
HEADLINES = TableSpec(
    "analytics.headlines",
    "ticker string, last_date date, last_close double, ma_7 double, ma_30 double, "
    "daily_return_pct double, period_return_pct double, live_price double, change_pct double, "
    "intraday_closes array<double>",
    _TICKER_KEY,
)


def refresh_dashboard(
    warehouse: Warehouse,
    prices: DataFrame | None = None,
    quotes: DataFrame | None = None,
    candles: DataFrame | None = None,
) -> None:
    """Overwrite all dashboard datasets. Inputs default to the warehouse tables, even if empty."""
    prices = warehouse.table(STOCK_PRICES).read() if prices is None else prices
    quotes = warehouse.table(LIVE_QUOTES).read() if quotes is None else quotes
    run_concurrently(
        warehouse.spark,
        _make_refresh_step(
            warehouse,
            DAILY_CHARTS,
            reports.ticker_charts,
            prices.repartitionByRange("ticker"),
        ),
        partial(_store_rankings, warehouse, prices),
        _make_refresh_step(warehouse, QUOTE_STRIP, reports.quote_strip, quotes),
        (
            partial(rebuild_intraday_charts, warehouse)
            if candles is None
            else _make_refresh_step(
                warehouse, INTRADAY_CHARTS, reports.intraday_candles, candles
            )
        ),
    )
    _store_headlines(warehouse, quotes)


def refresh_live(warehouse: Warehouse) -> None:
    """Incrementally update the datasets that depend on live prices, between full refreshes.

    Reads no daily bars, and only the hourly candle partitions written since the last refresh.
    These are merged into the stored charts, so an inactive ticker retains its 60 candles.
    """
    quotes = warehouse.table(LIVE_QUOTES).read()
    live_table = warehouse.table(MINUTE_CANDLES)
    charts_table = warehouse.table(INTRADAY_CHARTS)
    revision = live_table.revision()
    changed_df = live_table.read(
        live_table.partitions_since(charts_table.last_batch(MINUTE_CANDLES.name))
    )
    merged_df = _merge_live_charts(charts_table.read(), changed_df)
    run_concurrently(
        warehouse.spark,
        lambda: charts_table.replace(
            merged_df, MicroBatch(MINUTE_CANDLES.name, revision)
        ),
        _make_refresh_step(warehouse, QUOTE_STRIP, reports.quote_strip, quotes),
    )
    _store_headlines(warehouse, quotes)


def rebuild_intraday_charts(warehouse: Warehouse) -> None:
    """Rebuild each ticker's chart of its latest 60 candles from backfilled and live data."""
    backfill_table, live_table = (
        warehouse.table(spec).create() for spec in (BACKFILLED_CANDLES, MINUTE_CANDLES)
    )
    charts_table = warehouse.table(INTRADAY_CHARTS)
    revision = live_table.revision()
    charts_table.replace(
        _merge_live_charts(
            reports.intraday_candles(backfill_table.read()), live_table.read()
        )
    )
    charts_table.note_batch(MicroBatch(MINUTE_CANDLES.name, revision))


def poll_chart(warehouse: Warehouse, ticker: str, count: int = 60) -> DataFrame:
    """Return a ticker's latest closes directly from the live table. Safe during concurrent writes.

    The scan is filtered by ticker. It starts with the newest hourly partitions and extends the
    lookback only if they contain too few rows.
    """
    live_table = warehouse.table(MINUTE_CANDLES)
    partitions = sorted(live_table.partitions(), key=int)
    lookback = count // 60 + 1
    while True:
        chart_df = reports.ticker_closes(
            live_table.read(partitions[-lookback:]), ticker, count
        )
        if lookback >= len(partitions) or chart_df.count() == count:
            return chart_df
        lookback *= 8


def read_ticker(warehouse: Warehouse, spec: TableSpec, ticker: str) -> DataFrame:
    """Return a dataset's rows for one ticker. Files are sorted by ticker for data skipping."""
    return warehouse.table(spec).read().filter(col("ticker") == ticker)


def _store_rankings(warehouse: Warehouse, prices: DataFrame) -> None:
    indicators_table = warehouse.table(LATEST_INDICATORS)
    indicators_table.replace(compute_latest_indicators(prices))
    run_concurrently(
        warehouse.spark,
        _make_refresh_step(
            warehouse, TICKER_LIST, reports.ticker_list, indicators_table.read()
        ),
        _make_refresh_step(
            warehouse, PERFORMANCE, reports.performance_ranking, indicators_table.read()
        ),
    )


def _merge_live_charts(charts_df: DataFrame, live_df: DataFrame) -> DataFrame:
    return reports.intraday_candles(
        merge_live_candles(charts_df, reports.intraday_candles(live_df))
    )


def _store_headlines(warehouse: Warehouse, quotes: DataFrame) -> None:
    indicators_df, charts_df = (
        warehouse.table(spec).read() for spec in (LATEST_INDICATORS, INTRADAY_CHARTS)
    )
    warehouse.table(HEADLINES).replace(
        reports.headlines(indicators_df, quotes, charts_df)
    )


def _make_refresh_step(
    warehouse: Warehouse,
    spec: TableSpec,
    report: Callable[[DataFrame], DataFrame],
    df: DataFrame,
) -> Callable[[], None]:
    return lambda: warehouse.table(spec).replace(report(df))

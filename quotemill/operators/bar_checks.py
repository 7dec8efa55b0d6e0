"""Data quality checks for stored bars: invalid values, missing days and tick reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import ms_to_date
from quotemill.operators.indicators import ticker_date_window
from quotemill.operators.ticks import filter_complete_ticks, trade_sort_key
from quotemill.scaling.joins import filter_to_matching_dates
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint


def implausible_daily_bars(prices: DataFrame) -> DataFrame:
    """Return ``ticker``, ``bar_ts`` and ``rule`` for each rule violation in the daily bars."""
    return _find_rule_violations(
        prices, col("trade_date").cast("timestamp_ntz"), col("volume") < 0
    )


def implausible_candles(candles: DataFrame) -> DataFrame:
    """Return ``ticker``, ``bar_ts`` and ``rule`` for each rule violation in the minute candles."""
    return _find_rule_violations(candles, col("minute_ts"), col("tick_count") < 1)


def _find_rule_violations(
    bars: DataFrame, bar_ts: Column, is_invalid_size: Column
) -> DataFrame:
    rules = {
        "high_below_low": expr("high < low"),
        "open_outside": expr("open > high OR open < low"),
        "close_outside": expr("close > high OR close < low"),
        "price_not_positive": expr("least(open, high, low, close) <= 0"),
        "bad_size": is_invalid_size,
    }
    violations = [when(condition, name) for name, condition in rules.items()]
    return (
        bars.filter(coalesce(*violations).isNotNull())
        .select(
            "ticker", bar_ts.alias("bar_ts"), explode(array(*violations)).alias("rule")
        )
        .filter("rule IS NOT NULL")
    )


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Return each range of consecutive trading days missing after a ticker's first bar.

    Trading days are the dates on which any ticker has a bar. Gaps are detected by comparing
    adjacent bars, so the individual missing days are never materialized.
    """
    # One row per date keeps the calendar small enough for an unpartitioned window and a broadcast.
    date_window = Window.orderBy("trade_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        prices.select("trade_date")
        .distinct()
        .select(
            "trade_date",
            row_number().over(date_window).alias("day_no"),
            lag("trade_date").over(date_window).alias("day_before"),
            lead("trade_date").over(date_window).alias("day_after"),
            count("*").over(full_window).alias("market_days"),
            F.max("trade_date").over(full_window).alias("last_day"),
        )
    )
    return (
        prices.select(*BAR_KEY)
        .join(broadcast(calendar), "trade_date")
        .withColumn(
            "resumed", lead(struct("day_no", "day_before")).over(ticker_date_window())
        )
        .selectExpr(
            "ticker",
            "day_after AS gap_start",
            "coalesce(resumed.day_before, last_day) AS gap_end",
            "coalesce(resumed.day_no - 1, market_days) - day_no AS missing_days",
            "resumed IS NULL AS still_open",
        )
        .filter("missing_days > 0")
    )


def reconcile_ticks_with_bars(
    ticks: DataFrame, prices: DataFrame, tolerance_pct: float = 0.5
) -> DataFrame:
    """Compare each day's last traded price with the provider's close, on all days with ticks."""
    daily_tick_stats = checkpoint(
        filter_complete_ticks(ticks)
        .groupBy("ticker", ms_to_date("ts").alias("trade_date"))
        .agg(
            count("*").alias("tick_count"),
            max_by("price", trade_sort_key()).alias("last_price"),
        )
    )
    bars = filter_to_matching_dates(prices.select(*BAR_KEY, "close"), daily_tick_stats)
    diff_pct = percent_change("last_price", "close")
    return daily_tick_stats.join(bars, list(BAR_KEY), "full").select(
        *BAR_KEY,
        zeroifnull("tick_count").alias("tick_count"),
        "last_price",
        "close",
        diff_pct.alias("diff_pct"),
        when(isnull("close"), "no_bar")
        .when(isnull("last_price"), "no_ticks")
        .when(F.abs(diff_pct) <= tolerance_pct, "agrees")
        .otherwise("differs")
        .alias("status"),
    )

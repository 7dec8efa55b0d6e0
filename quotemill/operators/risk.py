"""Per-ticker risk metrics computed from daily closes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    greatest,
    lead,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from quotemill.functions.numbers import EPSILON, percent_change
from quotemill.operators.indicators import (
    ticker_date_window,
    compute_unrounded_returns,
    with_return,
)
from quotemill.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252
_DAYS_PER_TAIL_DAY = 20


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown, with its peak, trough and recovery dates.

    Only positive closes are used. A ticker with no drawdown gets 0 and null dates.
    """
    # A period starts whenever the close is at its peak, so the next period's start is the recovery.
    peak_date = F.max(when(col("close") == col("peak"), col("trade_date")))
    trough = struct(percent_change("close", "peak").alias("depth"), "trade_date")
    drawdown_periods = (
        prices.filter("close > 0")
        .withColumn("peak", F.max("close").over(ticker_date_window()))
        .withColumn("peak_date", peak_date.over(ticker_date_window()))
        .groupBy("ticker", "peak_date")
        .agg(F.min(trough).alias("trough"))
        .withColumn(
            "recovery_date",
            lead("peak_date").over(Window.partitionBy("ticker").orderBy("peak_date")),
        )
    )
    max_drawdown = F.min(struct("trough", "peak_date", "recovery_date"))
    has_drawdown = col("worst.trough.depth") < 0
    return (
        drawdown_periods.groupBy("ticker")
        .agg(max_drawdown.alias("worst"))
        .select(
            "ticker",
            col("worst.trough.depth").alias("max_drawdown_pct"),
            when(has_drawdown, col("worst.peak_date")).alias("peak_date"),
            when(has_drawdown, col("worst.trough.trade_date")).alias("trough_date"),
            when(has_drawdown, col("worst.recovery_date")).alias("recovery_date"),
        )
    )


def return_outliers(
    prices: DataFrame,
    baseline_days: int = 30,
    min_returns: int = 20,
    threshold: float = 4.0,
) -> DataFrame:
    """Find daily returns whose absolute z-score against preceding returns exceeds ``threshold``."""
    baseline_window = ticker_date_window().rowsBetween(-baseline_days, -1)
    return (
        with_return(prices)
        .select(
            *BAR_KEY,
            "return_pct",
            avg("return_pct").over(baseline_window).alias("base_mean"),
            stddev_samp("return_pct").over(baseline_window).alias("base_std"),
            count("return_pct").over(baseline_window).alias("base_returns"),
        )
        .filter((col("base_returns") >= min_returns) & (col("base_std") > EPSILON))
        .withColumn(
            "z_score", try_divide(col("return_pct") - col("base_mean"), "base_std")
        )
        .filter(F.abs("z_score") > threshold)
        .drop("base_returns")
    )


def value_at_risk(prices: DataFrame) -> DataFrame:
    """Return historical one-day 95% value at risk, expected shortfall and annualised volatility.

    The tail is a ticker's worst 5% of days, rounded up. Tickers with under 20 returns are excluded.
    """
    ticker_window = Window.partitionBy("ticker")
    ranked = compute_unrounded_returns(prices).withColumns(
        {
            "place": row_number().over(ticker_window.orderBy("return_pct")),
            "tail_days": ceil(count("*").over(ticker_window) / _DAYS_PER_TAIL_DAY),
        }
    )
    tail_loss = when(col("place") <= col("tail_days"), 0 - col("return_pct"))
    annual_volatility = stddev_samp("return_pct") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        ranked.groupBy("ticker")
        .agg(
            count("*").alias("return_days"),
            F.min(tail_loss).alias("var_95_pct"),
            # Floating-point error can put the mean of equal losses slightly below their minimum.
            greatest(avg(tail_loss), F.min(tail_loss)).alias("shortfall_95_pct"),
            annual_volatility.alias("annual_volatility_pct"),
        )
        .filter(col("return_days") >= _DAYS_PER_TAIL_DAY)
    )

"""Views derived from daily bars: weekly and monthly bars, adjusted prices and the 52-week range."""

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    trunc,
)

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import floor_to
from quotemill.operators.candles import bar_ohlc_aggregates
from quotemill.operators.indicators import ticker_date_window
from quotemill.schemas import BAR_KEY

PERIODS = ("week", "month")


def period_bars(prices: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with period-over-period returns."""
    periods = [
        struct(
            lit(period).alias("period"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in PERIODS
    ]
    period_window = Window.partitionBy("ticker", "period").orderBy("period_start")
    return (
        prices.select("*", inline(array(*periods)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            *bar_ohlc_aggregates("trade_date"),
            F.sum("volume").alias("volume"),
            count("*").alias("trading_days"),
        )
        .withColumn(
            "return_pct", percent_change("close", lag("close").over(period_window))
        )
    )


def adjusted_bars(prices: DataFrame, action_threshold: float = 0.001) -> DataFrame:
    """Scale OHLC prices by the provider's adjustment factor for dividends and splits.

    ``action_day`` flags bars where the factor's relative change from the previous bar exceeds
    ``action_threshold``. Bars without a positive close and adjusted close have no factor and are
    dropped.
    """
    factor = col("factor")
    previous_factor = col("previous_factor")
    factor_changed = (
        F.abs(factor - previous_factor) > action_threshold * previous_factor
    )
    return (
        prices.filter("close > 0 AND adj_close > 0")
        .withColumn("factor", col("adj_close") / col("close"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(ticker_date_window())
                for name in ("factor", "adj_close")
            }
        )
        .select(
            *BAR_KEY,
            factor,
            *(
                (col(name) * factor).alias(f"adj_{name}")
                for name in ("open", "high", "low")
            ),
            "adj_close",
            percent_change("adj_close", "previous_adj_close").alias("total_return_pct"),
            coalesce(factor_changed, lit(False)).alias("action_day"),
        )
    )


def yearly_range(prices: DataFrame, days: int = 364) -> DataFrame:
    """Compare each close with the ticker's highest and lowest close in the preceding ``days`` days.

    Spark recomputes a sliding frame for every row, which is slow for a year of bars. Instead, dates
    are bucketed into blocks of ``days``, so each lookback covers the start of the current block and
    the end of the previous one. Copying each bar one block forward (the ``echo`` column) lets both
    parts be computed as running aggregates.
    """
    block_window = Window.partitionBy("ticker", "block")
    current_window = block_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    shifted_window = block_window.orderBy(desc("day"))

    def partial_aggregates(agg_func) -> tuple[Column, Column]:
        return agg_func("close").over(current_window), agg_func("echo").over(
            shifted_window
        )

    epoch_day = "unix_date(trade_date)"
    return (
        prices.repartition("ticker")
        .selectExpr(
            *BAR_KEY,
            f"stack(2, {epoch_day}, close, NULL, {epoch_day} + {days:d}, NULL, close) AS (day, close, echo)",
        )
        .withColumn("block", floor_to("day", days))
        .select(
            *BAR_KEY,
            "close",
            add(*partial_aggregates(count)).alias("past_days"),
            greatest(*partial_aggregates(F.max)).alias("high_52w"),
            least(*partial_aggregates(F.min)).alias("low_52w"),
        )
        .filter("close IS NOT NULL")
        .selectExpr(
            "*",
            "(close > high_52w) IS TRUE AS new_high",
            "(close < low_52w) IS TRUE AS new_low",
        )
    )

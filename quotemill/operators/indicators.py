"""Published indicators: daily returns, moving averages, volatility and the ticker summary.

Window frames are row-based, so their lengths are in trading days. A ticker has at most one bar per
calendar day, so per-ticker window partitions stay small regardless of the number of tickers and
data skew is not a concern.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    when,
)

from quotemill.functions.numbers import percent_change, round_decimal
from quotemill.scaling.joins import filter_to_matching_dates
from quotemill.schemas import BAR_KEY

MOVING_AVERAGE_DAYS = {"ma_7": 7, "ma_30": 30}
VOLATILITY_DAYS = 30
INDICATORS = ("daily_return_pct", *MOVING_AVERAGE_DAYS, "volatility_30d")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window of up to ``num_bars`` rows ending at the current row."""
    return ticker_date_window().rowsBetween(1 - num_bars, Window.currentRow)


def with_return(prices: DataFrame) -> DataFrame:
    """Add ``prev_close`` and unrounded ``return_pct`` (null if ``prev_close`` is null or zero)."""
    return prices.withColumn(
        "prev_close", lag("close").over(ticker_date_window())
    ).withColumn("return_pct", percent_change("close", "prev_close"))


def compute_unrounded_returns(prices: DataFrame) -> DataFrame:
    """Return ``ticker``, ``trade_date`` and unrounded ``return_pct``, excluding null returns."""
    return (
        with_return(prices)
        .filter("return_pct IS NOT NULL")
        .select(*BAR_KEY, "return_pct")
    )


def with_indicators(prices: DataFrame) -> DataFrame:
    """Add ``prev_close`` and all published indicators; Spark prunes any not selected downstream.

    A ticker's earliest bars use partial windows. Volatility is the standard deviation of the
    *rounded* returns, so that it can be reproduced from the published values.
    """
    rolling_cols = {
        name: avg("close").over(trailing_window(days))
        for name, days in MOVING_AVERAGE_DAYS.items()
    }
    rolling_cols["volatility_30d"] = stddev_samp("daily_return_pct").over(
        trailing_window(VOLATILITY_DAYS)
    )
    decimal_places = dict.fromkeys(MOVING_AVERAGE_DAYS, 2) | {"volatility_30d": 3}
    return _round_columns(
        _with_daily_return(prices).withColumns(rolling_cols), decimal_places
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return each bar's percent change from the ticker's previous close, to three decimals."""
    return _with_daily_return(prices).select(
        *BAR_KEY, "close", "prev_close", "daily_return_pct"
    )


def moving_averages(prices: DataFrame) -> DataFrame:
    """Return the 7- and 30-day moving averages of the close, to two decimals."""
    return with_indicators(prices).select(*BAR_KEY, "close", *MOVING_AVERAGE_DAYS)


def rolling_volatility(prices: DataFrame) -> DataFrame:
    """Return daily returns and their 30-day sample standard deviation, to three decimals."""
    return with_indicators(prices).select(
        *BAR_KEY, "daily_return_pct", "volatility_30d"
    )


def compute_latest_indicators(prices: DataFrame) -> DataFrame:
    """Return one row per ticker with its latest indicators and full-period statistics.

    Only the final window frame of each indicator is needed, so they are computed as group
    aggregates over the most recent bars. This takes one shuffle and one sort in total.
    """
    recency_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    ranked = prices.withColumns(
        {
            "age": row_number().over(recency_window),
            "daily_return_pct": percent_change(
                "close", lead("close").over(recency_window)
            ),
        }
    )

    def value_if_recent(column: str, num_bars: int) -> Column:
        return when(col("age") <= num_bars, col(column))

    last_close = min_by("close", "age")
    ticker_stats = (
        _round_columns(ranked, {"daily_return_pct": 3})
        .groupBy("ticker")
        .agg(
            last_close.alias("last_close"),
            percent_change(last_close, max_by("close", "age")).alias(
                "period_return_pct"
            ),
            min_by("daily_return_pct", "age").alias("last_daily_return_pct"),
            stddev_samp(value_if_recent("daily_return_pct", VOLATILITY_DAYS)).alias(
                "volatility_30d"
            ),
            F.max("high").alias("period_high"),
            F.min("low").alias("period_low"),
            avg("volume").alias("avg_volume"),
            F.max("trade_date").alias("last_date"),
            *(
                avg(value_if_recent("close", days)).alias(name)
                for name, days in MOVING_AVERAGE_DAYS.items()
            ),
        )
    )
    two_decimal_cols = (
        "last_close",
        "period_return_pct",
        "period_high",
        "period_low",
        *MOVING_AVERAGE_DAYS,
    )
    return _round_columns(
        ticker_stats,
        dict.fromkeys(two_decimal_cols, 2) | {"volatility_30d": 3, "avg_volume": 0},
    )


def build_ticker_summary(prices: DataFrame) -> DataFrame:
    """Return the performance summary, one row per ticker."""
    return compute_latest_indicators(prices).drop(*MOVING_AVERAGE_DAYS)


def compute_affected_indicators(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Recompute the indicator rows that upserting ``staged`` into ``existing`` can change.

    A close affects the next bar's return, which in turn affects the volatility of 29 more bars. An
    inserted or updated close therefore affects the next 30 bars, each of which needs a 30-bar
    lookback. Bars outside that range are skipped.
    """
    closes = existing.select(*BAR_KEY, "close")
    changed = staged.filter("trade_date IS NOT NULL").select(*BAR_KEY, "close")
    changed = changed.join(
        filter_to_matching_dates(closes, staged), [*BAR_KEY, "close"], "anti"
    )
    latest_change = expr("max(if(changed, bar_no, NULL))")
    lookahead_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, VOLATILITY_DAYS
    )
    history = (
        closes.join(changed, "ticker", "semi")
        .withColumn("changed", lit(False))
        .unionByName(changed.withColumn("changed", lit(True)))
        .repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(
            max_by("close", "changed").alias("close"), F.max("changed").alias("changed")
        )
        .withColumn("bar_no", row_number().over(ticker_date_window()))
        .withColumn("last_change", latest_change.over(ticker_date_window()))
        .withColumn("near_change", latest_change.over(lookahead_window))
    )
    return (
        with_indicators(
            history.filter(col("bar_no") - col("near_change") <= VOLATILITY_DAYS)
        )
        .filter(col("bar_no") - col("last_change") <= VOLATILITY_DAYS)
        .select(*BAR_KEY, "close", *INDICATORS)
    )


def _with_daily_return(prices: DataFrame) -> DataFrame:
    rounded_return = round_decimal("return_pct", 3)
    return (
        with_return(prices)
        .withColumn("daily_return_pct", rounded_return)
        .drop("return_pct")
    )


def _round_columns(df: DataFrame, decimal_places: dict[str, int]) -> DataFrame:
    return df.withColumns(
        {name: round_decimal(name, scale) for name, scale in decimal_places.items()}
    )

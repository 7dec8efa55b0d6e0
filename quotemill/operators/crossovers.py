"""Moving-average crossover signals and backtests."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from quotemill.functions.numbers import EPSILON
from quotemill.operators.indicators import (
    MOVING_AVERAGE_DAYS,
    ticker_date_window,
    trailing_window,
)
from quotemill.schemas import BAR_KEY

_BLOCK_DAYS = 5


def detect_crossovers(prices: DataFrame) -> DataFrame:
    """Return the days on which the 7-day average crosses the 30-day one, ``up`` or ``down``.

    Days on which the averages are equal within ``EPSILON`` are ignored, so converging without
    crossing produces no signal.
    """
    ma_spread = col("ma_7") - col("ma_30")
    return (
        _with_moving_averages(prices, MOVING_AVERAGE_DAYS.values())
        .filter(F.abs(ma_spread) > EPSILON)
        .withColumn("direction", when(ma_spread > 0, "up").otherwise("down"))
        .withColumn("direction_before", lag("direction").over(ticker_date_window()))
        .filter("direction <> direction_before")
        .select(*BAR_KEY, "direction", "close", *MOVING_AVERAGE_DAYS)
    )


def crossover_backtest(
    prices: DataFrame,
    short_days: Sequence[int] = (5, 7, 10),
    long_days: Sequence[int] = (20, 30, 60),
) -> DataFrame:
    """Backtest holding a ticker while its short moving average is above its long one.

    A signal at the close applies to the next day's return, which avoids look-ahead bias. Each pair
    of window lengths adds columns rather than duplicating rows, so the whole parameter grid needs
    only one sort.
    """
    param_grid = list(product(short_days, long_days))
    positions = {}
    for short, long in param_grid:
        signal = expr(f"(ma_{short} - ma_{long} > {EPSILON}) IS TRUE")
        positions[f"held_{short}_{long}"] = lag(signal, 1, False).over(
            ticker_date_window()
        )
        positions[f"held_before_{short}_{long}"] = lag(signal, 2, False).over(
            ticker_date_window()
        )
    return (
        _with_moving_averages(
            prices.filter("close > 0"), sorted({*short_days, *long_days})
        )
        .withColumns(
            positions
            | {"growth": col("close") / lag("close").over(ticker_date_window())}
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            array(*(_backtest_metrics(*pair) for pair in param_grid)).alias("grid"),
        )
        .select("ticker", "bars", inline("grid"))
        .filter("bars > long_days")
        .drop("bars")
    )


def _with_moving_averages(
    prices: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Add ``bar_no`` and, for each window length n, ``ma_n``, which is null until there are n bars.

    Spark recomputes a sliding frame for every row, so only one short rolling sum is computed. Each
    average is built from lagged values of that sum, plus individual closes for the remainder.
    """
    lag_cols, average_cols = {}, {}
    for days in window_lengths:
        full_block_days = days - days % _BLOCK_DAYS
        terms = [("block", offset) for offset in range(0, full_block_days, _BLOCK_DAYS)]
        terms += [("close", offset) for offset in range(full_block_days, days)]
        term_cols = {
            f"{name}_{offset}": lag(name, offset).over(ticker_date_window())
            for name, offset in terms
        }
        average_cols[f"ma_{days}"] = when(
            col("bar_no") >= days, expr(" + ".join(term_cols)) / days
        )
        lag_cols |= term_cols
    return (
        prices.withColumn("block", F.sum("close").over(trailing_window(_BLOCK_DAYS)))
        .withColumns(lag_cols | {"bar_no": row_number().over(ticker_date_window())})
        .withColumns(average_cols)
    )


def _backtest_metrics(short: int, long: int) -> Column:
    position_col = f"held_{short}_{long}"
    prev_position_col = f"held_before_{short}_{long}"
    strategy_growth = F.product(expr(f"if({position_col}, growth, 1)"))
    buy_and_hold_growth = expr(
        f"max_by(close, bar_no) / max(if(bar_no = {long}, close, NULL))"
    )
    return struct(
        lit(short).alias("short_days"),
        lit(long).alias("long_days"),
        count_if(position_col).alias("days_held"),
        expr(f"count_if({position_col} AND NOT {prev_position_col})").alias("entries"),
        ((strategy_growth - 1) * 100).alias("strategy_return_pct"),
        ((buy_and_hold_growth - 1) * 100).alias("hold_return_pct"),
    )

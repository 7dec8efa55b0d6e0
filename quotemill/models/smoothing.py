"""Recursive indicators over a ticker's full history, which window functions cannot express."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.models.arrays import Ragged, explode_series
from quotemill.operators.series import collect_close_series

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
RSI_PERIOD = 14


def ema_macd(prices: DataFrame) -> DataFrame:
    """Return each bar's 12- and 26-day EMAs, MACD and MACD signal line."""
    schema = (
        "ticker string, trade_date date, ema_12 double, ema_26 double, macd double, "
        "macd_signal double"
    )
    return collect_close_series(prices).mapInArrow(_macd_batches, schema)


def relative_strength(prices: DataFrame) -> DataFrame:
    """Return each bar's 14-day RSI using Wilder's smoothing, or 50 if the price has been flat."""
    schema = "ticker string, trade_date date, avg_gain double, avg_loss double"
    rsi = expr(
        "if(avg_gain + avg_loss = 0, 50, 100 * (avg_gain / (avg_gain + avg_loss)))"
    )
    return (
        collect_close_series(prices)
        .mapInArrow(_rsi_batches, schema)
        .withColumn("rsi", rsi)
    )


def _macd_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        closes = Ragged.of(batch["closes"])
        fast, slow = (
            _exponential_average(closes, span) for span in (FAST_SPAN, SLOW_SPAN)
        )
        signal = _exponential_average(Ragged(fast - slow, closes.lengths), SIGNAL_SPAN)
        yield explode_series(
            batch, ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=signal
        )


def _exponential_average(series: Ragged, span: int) -> np.ndarray:
    ema = series.values.copy()
    for idx in series.steps(1):
        ema[idx] = ema[idx - 1] + 2 / (span + 1) * (series.values[idx] - ema[idx - 1])
    return ema


def _rsi_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        closes = Ragged.of(batch["closes"])
        change = np.diff(closes.values, prepend=0.0)
        gain, loss = (
            Ragged(np.maximum(delta, 0), closes.lengths) for delta in (change, -change)
        )
        yield explode_series(
            batch, avg_gain=_wilder_average(gain), avg_loss=_wilder_average(loss)
        )


def _wilder_average(changes: Ragged) -> np.ndarray:
    """Apply Wilder's smoothing to daily changes, seeded with a simple average.

    The first value of each series is ignored because it has no previous close.
    """
    average = np.full(len(changes.values), np.nan)
    offsets = changes.starts[changes.lengths > RSI_PERIOD]
    initial_window = changes.values[offsets[:, None] + np.arange(1, RSI_PERIOD + 1)]
    average[offsets + RSI_PERIOD] = initial_window.mean(axis=1)
    for idx in changes.steps(RSI_PERIOD + 1):
        average[idx] = (
            (RSI_PERIOD - 1) * average[idx - 1] + changes.values[idx]
        ) / RSI_PERIOD
    return average

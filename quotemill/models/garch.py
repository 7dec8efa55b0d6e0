"""Per-ticker GARCH(1,1) volatility models, with long-run variance fixed at its observed value."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotemill.functions.numbers import EPSILON
from quotemill.models.arrays import Ragged, iter_chunks
from quotemill.operators.series import collect_return_series
from quotemill.session import get_shuffle_partitions

MAX_PERSISTENCE = 0.999
_GRID_STEPS = 20
_REFINEMENTS = 3


def forecast_volatility(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit ``alpha`` and ``beta`` by Gaussian maximum likelihood and forecast next-day volatility.

    The likelihood can have several local optima, so the grid search covers the whole feasible
    region coarsely before refining around the best candidate.
    """
    # Fitting is CPU-heavy for the data size, so repartition explicitly to prevent AQE coalescing.
    repartitioned = prices.repartition(
        get_shuffle_partitions(prices.sparkSession), "ticker"
    )
    series = (
        collect_return_series(repartitioned, min_returns)
        .withColumn("variance", expr("mean * mean + std * std * (length - 1) / length"))
        .filter(col("variance") > EPSILON)
        .select("ticker", "returns", "variance")
    )
    schema = (
        "ticker string, return_days bigint, alpha double, beta double, loss double, "
        "next_volatility_pct double"
    )
    return series.mapInArrow(lambda batches: map(_fit, iter_chunks(batches)), schema)


def _fit(series: pa.RecordBatch) -> pa.RecordBatch:
    series = series.take(np.argsort(-Ragged.of(series["returns"]).lengths))
    returns = Ragged.of(series["returns"])
    variance = series["variance"].to_numpy()
    coarse_grid = [(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)]
    offsets = np.array(list(product(range(-2, 3), repeat=2)))
    grids = [
        np.array(coarse_grid),
        *(offsets / 3**level for level in range(1, _REFINEMENTS + 1)),
    ]

    alpha = beta = np.zeros(series.num_rows)
    for grid in grids:
        alphas = np.maximum(alpha[:, None] + grid[:, 0] / _GRID_STEPS, 0)
        betas = np.maximum(beta[:, None] + grid[:, 1] / _GRID_STEPS, 0)
        is_feasible = alphas + betas <= MAX_PERSISTENCE
        alphas = np.where(is_feasible, alphas, 0)
        betas = np.where(is_feasible, betas, 0)
        losses, forecasts = _evaluate_candidates(returns, variance, alphas, betas)
        best_idx = np.arange(series.num_rows), losses.argmin(axis=1)
        alpha, beta = alphas[best_idx], betas[best_idx]
    return pa.record_batch(
        {
            "ticker": series["ticker"],
            "return_days": returns.lengths.astype(np.int64),
            "alpha": alpha,
            "beta": beta,
            "loss": losses[best_idx],
            "next_volatility_pct": np.sqrt(forecasts[best_idx]),
        }
    )


def _evaluate_candidates(
    returns: Ragged,
    long_run_variance: np.ndarray,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean loss and the final variance, each with shape (tickers, candidates).

    Series must be sorted longest first, so the tickers active at any step are the leading rows.
    """
    omega = long_run_variance[:, None] * (1 - alphas - betas)
    variance = np.broadcast_to(long_run_variance[:, None], alphas.shape).copy()
    loss = np.zeros(alphas.shape)
    offsets = returns.starts
    for step in range(returns.lengths.max()):
        rows = slice(np.count_nonzero(returns.lengths > step))
        squared_return = returns.values[offsets[rows] + step, None] ** 2
        loss[rows] += np.log(variance[rows]) + squared_return / variance[rows]
        variance[rows] = (
            omega[rows] + alphas[rows] * squared_return + betas[rows] * variance[rows]
        )
    return loss / returns.lengths[:, None], variance

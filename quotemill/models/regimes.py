"""Volatility regime detection with a single two-state hidden Markov model for the whole market.

Returns are scaled by their ticker's mean absolute return, so "turbulent" is relative to the ticker
and all tickers can share the model. Training uses Baum-Welch: executors compute the sufficient
statistics for their tickers, and only the totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quotemill.functions.numbers import EPSILON
from quotemill.models.arrays import Ragged, explode_series
from quotemill.models.features import RETURN_LIMIT_PCT
from quotemill.operators.series import collect_return_series
from quotemill.storage.scratch import checkpoint

# Variance floor that keeps the calm state from collapsing onto zero-return days.
_MIN_VARIANCE = 0.1


@dataclass(frozen=True)
class RegimeModel:
    """Scaled-return variances and exit probabilities of the (calm, turbulent) states."""

    variances: tuple[float, float] = (1.0, 4.0)
    leaving: tuple[float, float] = (0.02, 0.08)


def market_regimes(prices: DataFrame) -> DataFrame:
    """Label every return ``calm`` or ``turbulent``, with the probability of the latter.

    Probabilities are smoothed over a ticker's whole history, so they are retrospective and must
    not be used as a trading signal.
    """
    series = checkpoint(collect_return_series(prices))
    model = fit_regimes(series)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = Ragged.of(batch["returns"])
            probs, _, _ = _forward_backward(_scale_returns(returns), model)
            yield explode_series(
                batch, return_pct=returns.values, turbulent_probability=probs[:, 1]
            )

    schema = "ticker string, trade_date date, return_pct double, turbulent_probability double"
    regime = when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return series.mapInArrow(score_batches, schema).withColumn("regime", regime)


def fit_regimes(
    series: DataFrame, max_passes: int = 50, tolerance: float = 1e-4
) -> RegimeModel:
    """Fit the HMM until the log likelihood per day improves by less than ``tolerance``."""
    non_constant_series = series.filter(col("std") > EPSILON).select("returns")
    model, loglik = RegimeModel(), -np.inf
    for _ in range(max_passes):
        stats = _expected_counts(non_constant_series, model)
        if not stats.size:
            break
        (total_loglik,), state_counts, sum_squares, transition_counts = np.split(
            stats, [1, 3, 5]
        )
        # Laplace smoothing keeps the transition probabilities away from 0 and 1.
        transition_counts = transition_counts.reshape(2, 2) + 1
        exit_probs = 1 - transition_counts.diagonal() / transition_counts.sum(axis=1)
        variances = np.maximum(sum_squares / state_counts, _MIN_VARIANCE)
        order = np.argsort(variances)
        model = RegimeModel(
            tuple(variances[order].tolist()), tuple(exit_probs[order].tolist())
        )
        loglik, prev_loglik = total_loglik / state_counts.sum(), loglik
        if loglik - prev_loglik < tolerance:
            break
    return model


def _expected_counts(series: DataFrame, model: RegimeModel) -> np.ndarray:
    """Sum the log likelihood, per-state counts and squared returns, and transition counts."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = _scale_returns(Ragged.of(batch["returns"]))
            probs, transitions, loglik = _forward_backward(returns, model)
            stats = np.r_[
                loglik,
                probs.sum(axis=0),
                returns.values**2 @ probs,
                transitions.ravel(),
            ]
            yield pa.record_batch({"index": np.arange(len(stats)), "value": stats})

    totals = (
        series.mapInArrow(compute_batch_stats, "index bigint, value double")
        .groupBy("index")
        .sum("value")
    )
    return np.array([value for _, value in sorted(totals.collect())])


def _scale_returns(returns: Ragged) -> Ragged:
    clipped = np.clip(returns.values, -RETURN_LIMIT_PCT, RETURN_LIMIT_PCT)
    mean_abs = np.add.reduceat(np.abs(clipped), returns.starts) / returns.lengths
    return Ragged(
        clipped / np.maximum(mean_abs, EPSILON)[returns.owners], returns.lengths
    )


def _forward_backward(
    returns: Ragged, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each day's state posteriors, the expected transition counts and the log likelihood."""
    variances, (to_turbulent, to_calm) = np.array(model.variances), model.leaving
    transition = np.array([[1 - to_turbulent, to_turbulent], [to_calm, 1 - to_calm]])
    log_density = -0.5 * (
        np.log(2 * np.pi * variances) + returns.values[:, None] ** 2 / variances
    )
    log_max = log_density.max(axis=1, keepdims=True)
    density = np.exp(log_density - log_max)

    steps = list(returns.steps())
    alpha = np.empty_like(density)
    evidence = np.empty_like(log_max)
    stationary = np.array([to_calm, to_turbulent]) / (to_calm + to_turbulent)
    for step, idx in enumerate(steps):
        joint = (alpha[idx - 1] @ transition if step else stationary) * density[idx]
        evidence[idx] = joint.sum(axis=1, keepdims=True)
        alpha[idx] = joint / evidence[idx]

    beta = np.ones_like(density)
    transition_counts = np.zeros((2, 2))
    for idx in reversed(steps[1:]):
        weighted_beta = density[idx] * beta[idx] / evidence[idx]
        beta[idx - 1] = weighted_beta @ transition.T
        transition_counts += alpha[idx - 1].T @ weighted_beta * transition
    return (
        np.clip(alpha * beta, 0, 1),
        transition_counts,
        float((np.log(evidence) + log_max).sum()),
    )

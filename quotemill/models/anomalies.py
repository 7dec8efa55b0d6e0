"""Anomaly scores for minute candles, based on price range, price move and tick activity."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, lit, sqrt, struct, when

from quotemill.scaling.joins import join_lookup
from quotemill.schemas import CANDLE_KEY
from quotemill.storage.scratch import checkpoint

# Features are log basis points of the candle's price level and log tick count, all roughly normal.
_PRICE_LEVEL_SQL = "greatest(abs(open), abs(close), abs(high), abs(low), 1e-9)"
_FEATURES = {
    "range": f"log1p(1e4 * abs(high - low) / {_PRICE_LEVEL_SQL})",
    "move": f"log1p(1e4 * abs(close - open) / {_PRICE_LEVEL_SQL})",
    "activity": "log1p(abs(double(tick_count)))",
}
# Added to every variance so that a constant feature cannot produce infinite scores.
_RIDGE = 0.01


def candle_anomaly_scores(candles: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each candle by its distance from its ticker's feature means.

    Features are mean-centred per ticker. A single multivariate Gaussian is fitted to them, then
    refitted without the outliers it finds so that bad ticks do not inflate the covariance.
    ``score`` is the Mahalanobis distance, ``is_anomaly`` flags scores above ``threshold``, and
    ``main_feature`` is the feature with the largest absolute z-score. All three are null for a
    candle with a null value.
    """
    features = candles.selectExpr(
        *CANDLE_KEY, *(f"{sql} AS {n}" for n, sql in _FEATURES.items())
    )
    ticker_means = features.groupBy("ticker").agg(
        *(avg(n).alias(f"usual_{n}") for n in _FEATURES)
    )
    centred = join_lookup(features, checkpoint(ticker_means), ["ticker"]).selectExpr(
        *CANDLE_KEY, *(f"{name} - usual_{name} AS {name}" for name in _FEATURES)
    )
    initial_moments = _second_moments(centred.dropna())
    moments = _second_moments(
        centred.filter(_mahalanobis_distance(initial_moments) <= threshold)
    )

    abs_z_scores = [
        struct((F.abs(name) / float(stddev)).alias("size"), lit(name).alias("name"))
        for name, stddev in zip(_FEATURES, np.sqrt(moments.diagonal()), strict=True)
    ]
    return centred.withColumn("score", _mahalanobis_distance(moments)).select(
        *CANDLE_KEY,
        "score",
        (col("score") > threshold).alias("is_anomaly"),
        when(isnotnull("score"), greatest(*abs_z_scores)["name"]).alias("main_feature"),
    )


def _second_moments(centred: DataFrame) -> np.ndarray:
    moment_exprs = [f"zeroifnull(avg({a} * {b}))" for a in _FEATURES for b in _FEATURES]
    moments = tuple(centred.selectExpr(*moment_exprs).first())
    n_features = len(_FEATURES)
    return np.reshape(moments, (n_features, n_features)) + _RIDGE * np.eye(n_features)


def _mahalanobis_distance(moments: np.ndarray) -> Column:
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(moments))
    whitened_exprs = [
        " + ".join(
            f"{weight:.17e} * {name}"
            for weight, name in zip(row, _FEATURES, strict=True)
        )
        for row in whitening_matrix
    ]
    return sqrt(F.expr(" + ".join(f"({expr}) * ({expr})" for expr in whitened_exprs)))

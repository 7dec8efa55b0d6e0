"""Model tests against brute-force references, defining equations, or synthetic ground truth."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quotemill.models import (
    anomalies,
    clustering,
    correlation,
    factors,
    forecasts,
    garch,
    regimes,
    risk_parity,
    smoothing,
)
from quotemill.models.arrays import by_day
from quotemill.models.linear import LinearModel
from quotemill.schemas import CANDLES, WATCHLISTS
from quotemill.sources.archive import read_data_set
from tests.building import at, make_daily_bars, day, make_df
from tests.comparing import assert_same_rows

NUM_DAYS = 120
LARGE_TICKER_COUNT = 12_000
MAX_MATRIX_BYTES = 6_000_000


def make_closes_from_returns(returns_pct):
    return list(100 * np.cumprod(1 + np.asarray(returns_pct) / 100))


@pytest.fixture(scope="module")
def closes():
    """Return closes for three sectors, including series with gaps, zeros or constant prices."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(3, NUM_DAYS))
    series = {
        f"T{n:02d}": make_closes_from_returns(
            sector_returns[n % 3] + rng.normal(0, 0.1 + n / 40, NUM_DAYS)
        )
        for n in range(40)
    }
    series["T00"][50:60] = [None] * 10
    series["T01"][:30] = [None] * 30
    series["T02"][70:72] = [0, -3]
    return series | {
        "FLAT": [7] * NUM_DAYS,
        "ONCE": [1],
        "SHORT": make_closes_from_returns(sector_returns[0, :15]),
    }


@pytest.fixture(scope="module")
def prices(closes):
    return make_daily_bars(**closes)


@pytest.fixture(scope="module")
def returns(closes):
    """Return unrounded percentage returns, one column per ticker, indexed by day number."""
    non_null_closes = {
        ticker: pd.Series(values, dtype=float).dropna()
        for ticker, values in closes.items()
    }
    return pd.DataFrame(
        {
            ticker: (series / series.shift().replace(0, np.nan) - 1) * 100
            for ticker, series in non_null_closes.items()
        }
    )


@pytest.fixture(scope="module")
def profiles(returns):
    eligible_returns = returns.loc[:, (returns.count() >= 30) & (returns.std() > 1e-6)]
    centred = (eligible_returns - eligible_returns.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)


@pytest.fixture(scope="module")
def twins(spark):
    """Return a large synthetic market where only ticker pairs (0, 1), (2, 3), etc. correlate."""
    return spark.range(LARGE_TICKER_COUNT * NUM_DAYS).selectExpr(
        f"format_string('T%05d', id DIV {NUM_DAYS}) AS ticker",
        f"date_add(DATE '{day(0)}', int(id % {NUM_DAYS})) AS trade_date",
        f"100 + pmod(xxhash64(id DIV {2 * NUM_DAYS}, id % {NUM_DAYS}), 1000) / 1000 AS close",
    )


@pytest.fixture(scope="module")
def dozens():
    """Return watchlists of twelve tickers each that cover the large synthetic market."""
    tickers = np.reshape([f"T{i:05d}" for i in range(LARGE_TICKER_COUNT)], (-1, 12))
    return make_df(WATCHLISTS, enumerate(map(",".join, tickers)))


@pytest.fixture
def matrices(spark, monkeypatch):
    """Accumulate the row count and byte size of each series matrix built by a correlation task."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))

    def by_day_spy(*args, **kwargs):
        matrix = by_day(*args, **kwargs)
        sizes.add(((len(matrix), matrix.nbytes),))
        return matrix

    monkeypatch.setattr(correlation, "by_day", by_day_spy)
    return sizes


def test_ema_and_macd_match_pandas(closes, prices):
    expected = []
    for ticker, values in closes.items():
        series = pd.Series(values, dtype=float).dropna()
        fast, slow = (series.ewm(span=span, adjust=False).mean() for span in (12, 26))
        signal = (fast - slow).ewm(span=9, adjust=False).mean()
        rows = zip(map(day, series.index), fast, slow, fast - slow, signal)
        expected += [(ticker, *row) for row in rows]
    assert_same_rows(smoothing.ema_macd(prices), expected)


def test_relative_strength_matches_sequential_reference(closes, prices):
    expected = []
    for ticker, values in closes.items():
        changes = pd.Series(values, dtype=float).dropna().diff()
        gains_and_losses = np.c_[changes.clip(lower=0), (-changes).clip(lower=0)]
        expected += [
            (ticker, day(day_index), None, None, None)
            for day_index in changes.index[:14]
        ]
        for i in range(14, len(gains_and_losses)):
            if i == 14:
                averages = gains_and_losses[1:15].mean(axis=0)
            else:
                averages = (13 * averages + gains_and_losses[i]) / 14
            rsi = 100 * averages[0] / averages.sum() if averages.any() else 50.0
            expected.append((ticker, day(int(changes.index[i])), *averages, rsi))
    assert_same_rows(smoothing.relative_strength(prices), expected)


def test_correlated_pairs_have_high_recall_and_no_false_positives(prices, profiles):
    similarities = {
        (a, b): profiles[a] @ profiles[b] for a, b in combinations(sorted(profiles), 2)
    }
    expected = {pair: value for pair, value in similarities.items() if value >= 0.9}
    rows = correlation.correlated_pairs(prices).collect()
    actual = {(a, b): value for a, b, value in rows}
    assert len(rows) == len(actual) >= 0.9 * len(expected) > 0
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})


def test_correlated_pairs_include_all_pairs_of_identical_series(closes):
    identical_series = {f"C{i}": closes["T05"][:40] for i in range(300)}
    assert (
        correlation.correlated_pairs(make_daily_bars(**identical_series)).count()
        == 300 * 299 // 2
    )


def test_correlated_pairs_limit_matrix_size_on_large_market(twins, matrices):
    expected = [
        (f"T{n:05d}", f"T{n + 1:05d}", 1) for n in range(0, LARGE_TICKER_COUNT, 2)
    ]
    assert_same_rows(correlation.correlated_pairs(twins), expected)
    assert max(size for _, size in matrices.value) < MAX_MATRIX_BYTES


def test_basket_correlations_load_series_once_per_watchlist_and_limit_matrix_size(
    twins, dozens, matrices
):
    pairs_df = correlation.basket_correlations(dozens, twins)
    pair_counts_df = pairs_df.groupBy(
        "list_count", "common_days", col("correlation") > 0.999
    ).count()
    assert_same_rows(
        pair_counts_df,
        [
            (1, NUM_DAYS - 1, True, LARGE_TICKER_COUNT // 2),
            (1, NUM_DAYS - 1, False, LARGE_TICKER_COUNT * 5),
        ],
    )
    assert max(size for _, size in matrices.value) < MAX_MATRIX_BYTES
    assert sum(row_count for row_count, _ in matrices.value) == LARGE_TICKER_COUNT


def test_comovement_groups_limit_matrix_size_on_large_market(twins, dozens, matrices):
    expected = [
        (f"T{n:05d}", f"T{n - n % 2:05d}", 2, 1) for n in range(LARGE_TICKER_COUNT)
    ]
    assert_same_rows(correlation.comovement_groups(dozens, twins), expected)
    assert max(size for _, size in matrices.value) < MAX_MATRIX_BYTES


def test_overlapping_basket_correlations_match_pandas_when_split_across_groups(
    prices, returns, monkeypatch
):
    monkeypatch.setattr(correlation, "_SERIES_DAYS_PER_GROUP", 1)
    tickers = sorted(returns)
    baskets = [tickers[start : start + 12] for start in range(0, len(tickers), 4)] + [
        tickers[::3]
    ] * 2
    expected = []
    for a, b in combinations(tickers, 2):
        pair_returns = returns[[a, b]].dropna()
        list_count = sum(a in basket and b in basket for basket in baskets)
        if list_count and len(pair_returns) >= 30:
            corr = (
                pair_returns[a].corr(pair_returns[b])
                if pair_returns.std().min() > 1e-6
                else None
            )
            expected.append((a, b, list_count, len(pair_returns), corr))
    watchlists_df = make_df(WATCHLISTS, enumerate(map(",".join, baskets)))
    assert_same_rows(correlation.basket_correlations(watchlists_df, prices), expected)


@pytest.mark.parametrize("cells_per_pass", [250_000, 1])
def test_factors_match_leading_singular_vectors(prices, profiles, cells_per_pass):
    vectors = np.linalg.svd(profiles.T)[2][:3]
    signed_vectors = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )
    loadings = {
        ticker: signed_vectors @ profiles[ticker].to_numpy() for ticker in profiles
    }
    expected = [
        (ticker, *loading, loading @ loading) for ticker, loading in loadings.items()
    ]
    assert_same_rows(factors.market_factors(prices, 3, cells_per_pass), expected)


@pytest.mark.parametrize("members_per_task", [1_000, 4])
def test_risk_parity_weights_give_equal_risk_contributions(
    prices, returns, profiles, members_per_task
):
    baskets = {1: ["T00", "T01"], 2: ["T07"], 3: list(profiles)[:12], 4: ["T00", "T01"]}
    watchlists = [
        (list_id, ",".join([*tickers, "flat", "NONE"]))
        for list_id, tickers in baskets.items()
    ]
    watchlists = make_df(WATCHLISTS, [*watchlists, (5, None), (6, "FLAT")])
    result = risk_parity.risk_parity_weights(
        watchlists, prices, members_per_task
    ).toPandas()
    assert result.groupby("list_id")["ticker"].apply(sorted).to_dict() == baskets
    for _, basket in result.groupby("list_id"):
        scaled = (profiles * returns.std())[basket["ticker"]].to_numpy()
        covariance = scaled.T @ scaled
        weights = basket["weight"].to_numpy()
        risk_contributions = weights * (
            0.9 * covariance @ weights + 0.1 * covariance.diagonal() * weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert risk_contributions == pytest.approx(risk_contributions.mean(), rel=1e-8)


def test_tickers_are_assigned_to_nearest_centroid(spark, data_dir):
    result = clustering.cluster_tickers(
        read_data_set(spark, data_dir, "daily_prices")
    ).toPandas()
    features = result[list(clustering.FEATURES)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(result["cluster"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result["cluster"]).all()
    assert distances.min(axis=1).sum() <= 0.6 * (points.to_numpy() ** 2).sum()


def test_constant_volume_does_not_affect_clustering():
    rng = np.random.default_rng(0)
    random_walks = {
        f"T{n}": make_closes_from_returns(rng.normal(n % 5, 1 + n % 5 / 9, 200 + 7 * n))
        for n in range(60)
    }
    result = clustering.cluster_tickers(
        make_daily_bars(**random_walks).withColumn("volume", lit(1_000))
    ).toPandas()
    features = result[["mean_return", "volatility"]]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(result["cluster"]).mean().to_numpy()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        result["log_volume"].nunique() > 1
        and (nearest_cluster == result["cluster"]).mean() >= 0.99
    )


def test_cluster_features_use_clipped_returns_and_positive_volumes(prices, returns):
    volume = expr("CASE WHEN ticker <> 'T03' THEN 1000 * (day(trade_date) % 2) END")
    features_df = clustering.cluster_tickers(prices.withColumn("volume", volume)).drop(
        "cluster"
    )
    clipped = returns.loc[:, returns.count() >= 30].drop(columns="T03").clip(-10, 10)
    expected = [
        (ticker, series.mean(), series.std(), np.log(1000))
        for ticker, series in clipped.items()
    ]
    assert_same_rows(features_df, expected)


def test_garch_fit_is_no_worse_than_grid_search(prices, returns):
    def compute_loss_and_forecast(ticker_returns, alpha, beta):
        long_run_variance = np.mean(ticker_returns**2)
        variance, total_loss = long_run_variance, 0.0
        for daily_return in ticker_returns:
            total_loss += np.log(variance) + daily_return**2 / variance
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * daily_return**2
                + beta * variance
            )
        return total_loss / len(ticker_returns), np.sqrt(variance)

    grid = (
        np.array([(a, b) for a, b in product(range(20), repeat=2) if a + b < 20]).T / 20
    )
    fits = garch.forecast_volatility(prices).collect()
    assert len(fits) == 40
    for ticker, days, alpha, beta, loss, forecast in fits:
        ticker_returns = returns[ticker].dropna().to_numpy()
        assert (
            days == len(ticker_returns)
            and min(alpha, beta) >= 0
            and alpha + beta <= 0.999
        )
        assert (loss, forecast) == pytest.approx(
            compute_loss_and_forecast(ticker_returns, alpha, beta)
        )
        assert loss <= compute_loss_and_forecast(ticker_returns, *grid)[0].min() + 1e-9


def test_volume_forecast_beats_baseline_without_lookahead_bias(
    spark, data_dir, warehouse
):
    prices_df = read_data_set(spark, data_dir, "daily_prices")
    forecast = forecasts.forecast_volume(prices_df, warehouse)
    assert forecast.error < forecast.baseline_error

    (first_day,) = forecast.rows.agg(F.min("trade_date")).first()
    inflated_volume = col("volume") * when(col("trade_date") >= first_day, 7).otherwise(
        1
    )
    perturbed_forecast = forecasts.forecast_volume(
        prices_df.withColumn("volume", inflated_volume), warehouse
    )
    first_day_predictions = [
        result.rows.where(col("trade_date") == first_day).drop("log_volume")
        for result in (forecast, perturbed_forecast)
    ]
    assert_same_rows(*first_day_predictions)


def test_direction_model_minimises_penalised_loss(prices, returns, warehouse):
    forecast = forecasts.predict_direction(prices, warehouse)
    weights = pd.Series(
        LinearModel.load(warehouse.table(forecasts.DIRECTION_MODEL)).coefficients
    )
    gradient, expected = weights.copy(), []
    for ticker in returns:
        ticker_returns = returns[ticker].dropna().clip(-10, 10)
        lagged = ticker_returns.shift()
        weekly_features = {
            "week_mean": lagged.rolling(5).mean(),
            "week_size": lagged.abs().rolling(5).mean(),
        }
        features = pd.DataFrame(
            {"constant": 1.0, "last_return": lagged, **weekly_features}
        ).dropna()
        for day_index, probability in (1 / (1 + np.exp(-features @ weights))).items():
            if day_index >= NUM_DAYS - 20:
                expected.append(
                    (
                        ticker,
                        day(day_index),
                        bool(ticker_returns[day_index] > 0),
                        probability,
                    )
                )
            else:
                gradient += (
                    probability - (ticker_returns[day_index] > 0)
                ) * features.loc[day_index]
    assert gradient.abs().max() < 1e-6
    assert_same_rows(forecast.rows, expected)
    assert forecast.error == pytest.approx(forecast.baseline_error, abs=0.05)


def test_regimes_recover_synthetic_high_volatility_periods():
    rng = np.random.default_rng(1)
    is_turbulent = np.arange(200) % 100 >= 70
    series = {
        f"T{n}": make_closes_from_returns(rng.normal(0, np.where(is_turbulent, 3, 0.8)))
        for n in range(10)
    }
    labelled = regimes.market_regimes(
        make_daily_bars(**series, FLAT=[5] * 50, ONCE=[1])
    ).toPandas()
    is_flat = labelled["ticker"] == "FLAT"
    ground_truth = labelled["trade_date"].map(
        {day(day_index): flag for day_index, flag in enumerate(is_turbulent)}
    )
    assert ((labelled["regime"] == "turbulent") == ground_truth)[~is_flat].mean() > 0.93
    assert set(labelled["regime"][is_flat]) == {"calm"}


def test_only_injected_outlier_candles_are_flagged_as_anomalies():
    rng, rows = np.random.default_rng(2), {}
    for minute in range(500):
        close = 100 + rng.uniform(0.03, 0.09)
        half_range = rng.uniform(0.1, 0.2)
        rows[minute] = (
            100.0,
            100 + half_range,
            100 - half_range,
            close,
            int(rng.integers(20, 40)),
        )
    rows[100] = (100.0, 1_000.0, 99.9, 100.05, 30)
    rows[200] = (100.0, 100.1, 99.9, 100.05, 30_000)
    rows[300] = (None, 100.1, 99.9, 100.05, 30)
    candles_df = make_df(
        CANDLES, [("AAA", at(60 * minute), *values) for minute, values in rows.items()]
    )
    scores_df = anomalies.candle_anomaly_scores(candles_df)
    assert scores_df.count() == 500
    assert_same_rows(
        scores_df.where("is_anomaly IS NOT FALSE").select("minute_ts", "main_feature"),
        [(at(6_000), "range"), (at(12_000), "activity"), (at(18_000), None)],
    )

"""Queries that fit or apply a model."""

from pyspark.sql import DataFrame, SparkSession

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
from quotemill.sources.archive import read_data_set
from quotemill.storage.warehouse import Warehouse


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving averages (EMA) and MACD of the close."""
    return smoothing.ema_macd(read_data_set(spark, data_dir, "daily_prices"))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's 14-day relative strength index (RSI)."""
    return smoothing.relative_strength(read_data_set(spark, data_dir, "daily_prices"))


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of returns for every pair of tickers that share a watchlist."""
    return correlation.basket_correlations(
        *_read_watchlists_and_prices(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's comovement group, based on shared watchlists and correlated returns."""
    return correlation.comovement_groups(*_read_watchlists_and_prices(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated ticker pairs market-wide; the approximate search may miss a few."""
    return correlation.correlated_pairs(read_data_set(spark, data_dir, "daily_prices"))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that give all members of a watchlist an equal risk contribution."""
    return risk_parity.risk_parity_weights(
        *_read_watchlists_and_prices(spark, data_dir)
    )


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's return, volatility, liquidity and assignment to one of five clusters."""
    return clustering.cluster_tickers(read_data_set(spark, data_dir, "daily_prices"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's exposure to the top three market factors."""
    return factors.market_factors(read_data_set(spark, data_dir, "daily_prices"))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's fitted GARCH model and next-day volatility forecast."""
    return garch.forecast_volatility(read_data_set(spark, data_dir, "daily_prices"))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the volume model, and return its forecasts for the latest 20 days."""
    prices = read_data_set(spark, data_dir, "daily_prices")
    return forecasts.forecast_volume(prices, Warehouse.in_scratch(spark)).rows


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the direction model, and return its probabilities for the latest 20 days."""
    prices = read_data_set(spark, data_dir, "daily_prices")
    return forecasts.predict_direction(prices, Warehouse.in_scratch(spark)).rows


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regime (calm or turbulent) for each ticker and trading day."""
    return regimes.market_regimes(read_data_set(spark, data_dir, "daily_prices"))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each stored minute candle, relative to its ticker."""
    return anomalies.candle_anomaly_scores(
        read_data_set(spark, data_dir, "stored_candles")
    )


def _read_watchlists_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    watchlists = read_data_set(spark, data_dir, "watchlists")
    return watchlists, read_data_set(spark, data_dir, "daily_prices")

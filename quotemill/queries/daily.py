"""Queries on the daily bars."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import bars, baskets, crossovers, indicators, market, risk
from quotemill.plans import analytics
from quotemill.sources.archive import read_data_set
from quotemill.storage.warehouse import Warehouse


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's percent change from one trading day to the next."""
    return indicators.daily_returns(read_data_set(spark, data_dir, "daily_prices"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7- and 30-day moving averages of each ticker's close."""
    return indicators.moving_averages(read_data_set(spark, data_dir, "daily_prices"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day rolling standard deviation of each ticker's daily returns."""
    return indicators.rolling_volatility(read_data_set(spark, data_dir, "daily_prices"))


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the indicators, then refresh and return the rows affected by the staged prices."""
    warehouse = Warehouse.in_scratch(spark)
    prices = read_data_set(spark, data_dir, "daily_prices")
    analytics.store_indicators(warehouse, prices)
    staged_df = read_data_set(spark, data_dir, "staged_prices")
    return analytics.refresh_indicators(warehouse, prices, staged_df)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly bars with their returns."""
    return bars.period_bars(read_data_set(spark, data_dir, "daily_prices"))


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars adjusted for dividends and splits."""
    return bars.adjusted_bars(read_data_set(spark, data_dir, "daily_prices"))


def yearly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's trailing 52-week range, with new highs and lows flagged."""
    return bars.yearly_range(read_data_set(spark, data_dir, "daily_prices"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown (largest peak-to-trough decline)."""
    return risk.max_drawdown(read_data_set(spark, data_dir, "daily_prices"))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily returns that are outliers relative to the ticker's recent volatility."""
    return risk.return_outliers(read_data_set(spark, data_dir, "daily_prices"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's value at risk, expected shortfall and annualized volatility."""
    return risk.value_at_risk(read_data_set(spark, data_dir, "daily_prices"))


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's 7- and 30-day moving averages cross."""
    return crossovers.detect_crossovers(read_data_set(spark, data_dir, "daily_prices"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest results for the crossover strategy over a grid of window lengths."""
    return crossovers.crossover_backtest(read_data_set(spark, data_dir, "daily_prices"))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_daily_movers(read_data_set(spark, data_dir, "daily_prices"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weight index of all tickers, with daily market breadth."""
    return market.compute_market_index(read_data_set(spark, data_dir, "daily_prices"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's beta relative to the market."""
    return market.market_beta(read_data_set(spark, data_dir, "daily_prices"))


def basket_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's daily return and cumulative growth as an equal-weight basket."""
    watchlists = read_data_set(spark, data_dir, "watchlists")
    return baskets.basket_performance(
        watchlists, read_data_set(spark, data_dir, "daily_prices")
    )

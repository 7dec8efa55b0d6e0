"""Market-wide analytics: top movers, an equal-weighted index and per-ticker beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_samp,
    desc,
    product,
    row_number,
    stddev_samp,
    when,
    zeroifnull,
)

from quotemill.functions.numbers import EPSILON
from quotemill.operators.indicators import compute_unrounded_returns, with_return
from quotemill.scaling.medians import compute_exact_median
from quotemill.storage.scratch import checkpoint_to_parquet


def top_daily_movers(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ticker.

    Filtering on the row number lets Spark keep only each task's top rows before the shuffle.
    """
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        desc("size"), "ticker"
    )
    side = when(col("return_pct") > 0, "gainer").otherwise("loser")
    return (
        with_return(prices)
        .filter("return_pct <> 0")
        .withColumns({"side": side, "size": F.abs("return_pct")})
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("trade_date", "side", "position", "ticker", "close", "return_pct")
    )


def compute_market_index(prices: DataFrame) -> DataFrame:
    """Return an equal-weighted index (base 100) with daily breadth and mean and median returns."""
    return_pct = col("return_pct")
    returns = checkpoint_to_parquet(
        with_return(prices).select("trade_date", return_pct)
    )
    daily_stats = returns.groupBy("trade_date").agg(
        count("*").alias("ticker_count"),
        count_if(return_pct > 0).alias("advancers"),
        count_if(return_pct < 0).alias("decliners"),
        count_if(return_pct == 0).alias("unchanged"),
        avg(return_pct).alias("mean_return_pct"),
    )
    medians = compute_exact_median(returns, "trade_date", "return_pct")
    # An unpartitioned window is safe here because there is only one row per date.
    growth = product(1 + zeroifnull("mean_return_pct") / 100).over(
        Window.orderBy("trade_date")
    )
    return (
        daily_stats.join(medians, "trade_date", "left")
        .withColumnRenamed("median", "median_return_pct")
        .withColumn("index_level", 100 * growth)
    )


def market_beta(prices: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each ticker's returns on the mean market return to get beta, alpha and correlation.

    A metric is null if it would divide by the standard deviation of a constant series.
    """
    returns = compute_unrounded_returns(prices)
    # One row per date, so this is small enough to broadcast.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(avg("return_pct").alias("market_pct"))
    )
    moments = (
        returns.join(market_returns, "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_days"),
            avg("return_pct").alias("own_mean"),
            avg("market_pct").alias("market_mean"),
            stddev_samp("return_pct").alias("own_std"),
            stddev_samp("market_pct").alias("market_std"),
            covar_samp("return_pct", "market_pct").alias("covariance"),
        )
    )
    ticker_std, market_std = (
        when(col(name) > EPSILON, col(name)) for name in ("own_std", "market_std")
    )
    beta = col("covariance") / (market_std * market_std)
    return moments.filter(col("return_days") >= min_observations).select(
        "ticker",
        "return_days",
        beta.alias("beta"),
        (col("own_mean") - beta * col("market_mean")).alias("alpha"),
        (col("covariance") / (ticker_std * market_std)).alias("correlation"),
    )

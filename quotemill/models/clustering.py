"""K-means clustering of tickers by return, volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    stddev_pop,
    stddev_samp,
)

from quotemill.models.features import clipped_return
from quotemill.operators.indicators import with_return
from quotemill.storage.scratch import checkpoint

FEATURES = ("mean_return", "volatility", "log_volume")
_NUM_INITS = 5
_NOISE_FLOOR = 1e-10


def cluster_tickers(
    prices: DataFrame, num_clusters: int = 5, min_returns: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster tickers by k-means on their standardised mean return, volatility and log volume."""
    ticker_stats = checkpoint(
        with_return(prices)
        .withColumn("return_pct", clipped_return())
        .groupBy("ticker")
        .agg(
            avg("return_pct").alias("mean_return"),
            stddev_samp("return_pct").alias("volatility"),
            expr("avg(if(volume > 0, ln(volume), NULL))").alias("log_volume"),
            count("return_pct").alias("return_days"),
        )
        .filter((col("return_days") >= min_returns) & isnotnull("log_volume"))
        .drop("return_days")
    )
    means, stddevs = ticker_stats.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    # Drop features that vary only by rounding noise, which standardising would amplify.
    standardised = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
        if stddev and stddev > _NOISE_FLOOR * max(abs(mean), 1)
    ]
    effective_k = (
        ticker_stats.select(*standardised).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        return ticker_stats.withColumn("cluster", lit(0))

    points = ticker_stats.withColumn("features", array_to_vector(array(*standardised)))
    # A poor initialisation can leave a cluster empty; if so, retry with another seed.
    for attempt in range(_NUM_INITS):
        model = KMeans(
            k=effective_k,
            seed=seed + attempt,
            maxIter=200,
            tol=1e-4,
            predictionCol="cluster",
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).drop("features")

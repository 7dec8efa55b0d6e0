"""Return correlations between tickers, within watchlists and across the whole market."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotemill.functions.numbers import EPSILON
from quotemill.models.arrays import Ragged, by_day, build_calendar, iter_dense_chunks
from quotemill.operators.baskets import count_cooccurring_pairs
from quotemill.operators.series import build_return_profiles, collect_return_series
from quotemill.scaling.components import find_connected_components
from quotemill.scaling.joins import join_lookup, self_join_within_buckets
from quotemill.storage.scratch import checkpoint

_PAIR_KEYS = ("ticker_a", "ticker_b")
_SERIES_DAYS_PER_GROUP = 500_000
_PAIRS_PER_CHUNK = 256
_SKETCH_WORDS = 4
_WORD_BITS = 63

PairMetric = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def basket_correlations(
    watchlists: DataFrame, prices: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate the returns of tickers that share a watchlist, over their common days."""
    series = checkpoint(
        collect_return_series(prices, min_days).select("ticker", "days", "returns")
    )
    pairs = count_cooccurring_pairs(watchlists, series)
    metric_schema = "common_days bigint, correlation double"
    scored = _add_pair_metrics(pairs, series, "returns", _pearson, metric_schema)
    return scored.where(col("common_days") >= min_days)


def comovement_groups(
    watchlists: DataFrame, prices: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group tickers into the connected components of strongly correlated watchlist pairs."""
    correlations = basket_correlations(watchlists, prices)
    edges = checkpoint(
        correlations.where(col("correlation") >= min_correlation).select(*_PAIR_KEYS)
    )
    components = find_connected_components(edges, *_PAIR_KEYS).toDF(
        "ticker", "group_ticker"
    )
    non_root_counts = components.groupBy("group_ticker").agg(
        count("*").alias("followers")
    )
    degrees = (
        edges.select(explode(array(*_PAIR_KEYS)).alias("ticker"))
        .groupBy("ticker")
        .count()
    )
    tickers = (
        prices.select("ticker")
        .distinct()
        .join(components, "ticker", "left")
        .join(degrees, "ticker", "left")
        .withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    )
    return join_lookup(tickers, non_root_counts, ["group_ticker"]).select(
        "ticker",
        "group_ticker",
        (zeroifnull("followers") + 1).alias("group_size"),
        zeroifnull("count").alias("link_count"),
    )


def correlated_pairs(
    prices: DataFrame, min_similarity: float = 0.9, recall: float = 0.998, seed: int = 0
) -> DataFrame:
    """Find ticker pairs with similar return profiles, using LSH to avoid an all-pairs comparison.

    Random hyperplanes hash a profile to one bucket in each of several bands (Charikar, 2002).
    Hashes get more bits as the ticker count grows, which keeps buckets small. Candidates that share
    a bucket and have similar bit sketches are then scored exactly, so there are no false positives.

    Args:
        recall: The probability of finding a pair at ``min_similarity``; higher for closer pairs.
    """
    profiles = checkpoint(build_return_profiles(prices).drop("std"))
    mismatch_prob = math.acos(min_similarity) / math.pi
    bits_per_band = min(
        _WORD_BITS, math.ceil(1.2 * math.log2(max(profiles.count(), 2)))
    )
    num_bands = math.ceil(-math.log(1 - recall) / (1 - mismatch_prob) ** bits_per_band)
    expected_hamming = _SKETCH_WORDS * _WORD_BITS * mismatch_prob
    max_hamming = expected_hamming + 4.5 * math.sqrt(
        expected_hamming * (1 - mismatch_prob)
    )

    hashed = checkpoint(
        profiles.mapInArrow(
            lambda batches: _hash_profiles(batches, num_bands, bits_per_band, seed),
            "ticker string, sketch array<bigint>, buckets array<bigint>",
        )
    ).selectExpr(
        "ticker",
        "sketch",
        "buckets[0] AS first",
        "posexplode(buckets) AS (band, bucket)",
    )
    hamming_terms = [
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
    ]
    candidates = (
        self_join_within_buckets(hashed, ["band", "bucket"], "ticker")
        # Duplicate series collide in every band; keep only their match in the first band.
        .where("band = 0 OR a.first <> b.first")
        .where(expr(" + ".join(hamming_terms)) <= math.ceil(max_hamming))
        .groupBy(col("a.ticker").alias("ticker_a"), col("b.ticker").alias("ticker_b"))
        .agg(F.min(xxhash64("band", "bucket", "strip_a", "strip_b")).alias("tile"))
    )
    scored = _add_pair_metrics(
        candidates, profiles, "profile", _dot_product, "similarity double"
    )
    return scored.where(col("similarity") >= min_similarity)


def _hash_profiles(
    batches: Iterator[pa.RecordBatch], num_bands: int, bits_per_band: int, seed: int
) -> Iterator[pa.RecordBatch]:
    sketch_bits = _SKETCH_WORDS * _WORD_BITS
    num_planes = sketch_bits + num_bands * bits_per_band
    for batch in batches:
        calendar = np.unique(Ragged.of(batch["days"]).values)
        # Seed each day's coordinates with its date so all tasks generate the same hyperplanes.
        seeds = [[seed, day] for day in calendar.astype(np.int64).astype(np.uint32)]
        planes = np.array(
            [np.random.default_rng(s).normal(size=num_planes) for s in seeds]
        )
        for chunk, day_indices, matrix in iter_dense_chunks(
            [batch], "profile", calendar
        ):
            sign_bits = matrix @ planes[day_indices] > 0
            yield pa.record_batch(
                {
                    "ticker": chunk["ticker"],
                    "sketch": _pack_words(sign_bits[:, :sketch_bits], _WORD_BITS),
                    "buckets": _pack_words(sign_bits[:, sketch_bits:], bits_per_band),
                }
            )


def _pack_words(bits: np.ndarray, bits_per_word: int) -> pa.Array:
    words = bits.reshape(len(bits), -1, bits_per_word) @ (1 << np.arange(bits_per_word))
    return pa.array(list(words), pa.list_(pa.int64()))


def _add_pair_metrics(
    pairs: DataFrame,
    series: DataFrame,
    column: str,
    metric_fn: PairMetric,
    metric_schema: str,
) -> DataFrame:
    """Append the ``metric_schema`` columns that ``metric_fn`` computes from each pair's series.

    Each ``tile`` must reference only a few tickers; that column is dropped from the result. Whole
    tiles are assigned to groups, so a series is shuffled at most once per tile rather than once per
    pair. Groups are sized by the series they need, so their memory does not grow with the market.
    """
    pairs = checkpoint(pairs)
    members = pairs.select("tile", explode(array(*_PAIR_KEYS)).alias("ticker"))
    num_groups = (
        1
        + members.distinct().count()
        * len(build_calendar(series))
        // _SERIES_DAYS_PER_GROUP
    )
    group_id = pmod("tile", lit(num_groups))
    group_tickers = members.select(group_id.alias("group"), "ticker").distinct()
    result_schema = StructType(
        [*pairs.drop("tile").schema, *StructType.fromDDL(metric_schema)]
    )
    passthrough_columns = pairs.drop("tile").columns

    def score_group(group_pairs: pa.Table, group_series: pa.Table) -> pa.Table:
        matrix = by_day(group_series, column, absent=np.nan)
        # Drop days present in only one series, since they cannot contribute to any pair.
        matrix = matrix.compress(np.isfinite(matrix).sum(axis=0) > 1, axis=1)
        a, b = (
            pc.index_in(group_pairs[key], group_series["ticker"]).to_numpy()
            for key in _PAIR_KEYS
        )
        chunks = (
            slice(n, n + _PAIRS_PER_CHUNK) for n in range(0, len(a), _PAIRS_PER_CHUNK)
        )
        chunk_metrics = [
            metric_fn(matrix[a[chunk]], matrix[b[chunk]]) for chunk in chunks
        ]
        result = group_pairs.select(passthrough_columns)
        for name in chunk_metrics[0]:
            values = np.concatenate([metrics[name] for metrics in chunk_metrics])
            result = result.append_column(name, pa.array(values, from_pandas=True))
        return result

    return (
        pairs.withColumn("group", group_id)
        .groupBy("group")
        .cogroup(
            join_lookup(group_tickers, series, ["ticker"], "inner").groupBy("group")
        )
        .applyInArrow(score_group, result_schema)
    )


def _pearson(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    overlap = ~np.isnan(a + b)
    num_days = overlap.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        a, b = (
            np.where(
                overlap,
                values - (values.sum(axis=1, where=overlap) / num_days)[:, None],
                0,
            )
            for values in (a, b)
        )
        sum_sq_a = np.vecdot(a, a)
        sum_sq_b = np.vecdot(b, b)
        has_variance = (
            np.sqrt(np.minimum(sum_sq_a, sum_sq_b) / (num_days - 1)) > EPSILON
        )
        correlation = np.vecdot(a, b) / np.sqrt(sum_sq_a * sum_sq_b)
    return {
        "common_days": num_days,
        "correlation": np.where(has_variance, correlation, np.nan),
    }


def _dot_product(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    return {"similarity": np.nansum(a * b, axis=1)}

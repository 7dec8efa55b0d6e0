"""Statistical factor model of ticker returns, computed by truncated SVD."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quotemill.models.arrays import build_calendar, iter_dense_chunks
from quotemill.operators.series import build_return_profiles
from quotemill.storage.scratch import checkpoint

_MIN_BLOCK = 16
_TOLERANCE = 1e-12


def market_factors(
    prices: DataFrame, num_factors: int = 3, cells_per_pass: int = 250_000
) -> DataFrame:
    """Return each ticker's loadings on the leading factors and its explained variance ratio.

    The factors are the right singular vectors of the matrix of return profiles. That matrix has a
    row per ticker and stays on the executors, which multiply it by a block of vectors that
    have one value per day. Blocks of about ``cells_per_pass`` values cover two years in one pass.
    """
    profiles = checkpoint(build_return_profiles(prices))
    calendar = build_calendar(profiles)
    block_size = max(_MIN_BLOCK, num_factors, cells_per_pass // max(len(calendar), 1))
    multiply = partial(_multiply_gram, profiles, calendar)
    factors = _leading_vectors(multiply, len(calendar), num_factors, block_size)
    loading_columns = [f"loading_{i + 1}" for i in range(num_factors)]

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, day_indices, matrix in iter_dense_chunks(
            batches, "profile", calendar
        ):
            loadings = (matrix @ factors[day_indices]).T
            yield pa.record_batch(
                [chunk["ticker"], *loadings], ["ticker", *loading_columns]
            )

    schema = ", ".join(
        ["ticker string", *(f"{name} double" for name in loading_columns)]
    )
    explained_variance = expr(
        " + ".join(f"{name} * {name}" for name in loading_columns)
    )
    return profiles.mapInArrow(compute_loadings, schema).withColumn(
        "explained", explained_variance
    )


def _multiply_gram(
    profiles: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Return ``P' P block`` for the matrix ``P`` of profiles."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for _, day_indices, matrix in iter_dense_chunks(batches, "profile", calendar):
            total[day_indices] += matrix.T @ (matrix @ block[day_indices])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    sums = (
        profiles.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    product = np.zeros(block.shape)
    product.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return product


def _leading_vectors(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, k: int, block_size: int
) -> np.ndarray:
    """Return a symmetric matrix's top ``k`` eigenvectors, with largest-magnitude entries positive.

    Uses the block Lanczos method: each multiplication extends the Krylov subspace basis.
    """
    basis = products = vectors = np.empty((dim, 0))
    product = np.random.default_rng(0).normal(size=(dim, min(block_size, dim)))
    while basis.shape[1] < dim:
        block = np.linalg.qr(np.c_[basis, product]).Q[:, basis.shape[1] :]
        product = multiply(block)
        basis = np.c_[basis, block]
        products = np.c_[products, product]
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:k]
        rotation = rotation[:, ::-1][:, :k]
        vectors = basis @ rotation
        residual = np.abs(products @ rotation - vectors * eigenvalues).max()
        vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
        if residual < _TOLERANCE * eigenvalues[0]:
            break
    return vectors

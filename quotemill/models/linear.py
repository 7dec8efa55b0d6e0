"""Ridge-penalised linear and logistic regression for a small number of features.

With so few features, one aggregation yields the full gradient and Hessian. Newton's method then
needs one pass over the examples for least squares and about five for logistic regression, and
converges to full precision.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, exp, explode, lit

from quotemill.storage.table import Table, TableSpec

_MAX_STEPS = 50
# Convergence is quadratic: after a step this small, the error is about its square.
_STEP_TOLERANCE = 1e-7


def model_table_spec(name: str) -> TableSpec:
    """Return the spec of the table that stores a model's coefficients."""
    return TableSpec(name, "feature string, coefficient double", key=("feature",))


def sigmoid(score: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-score))


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients keyed by feature column name."""

    coefficients: dict[str, float]

    def score(self) -> Column:
        """Return the weighted sum of the feature columns."""
        return sum(col(name) * weight for name, weight in self.coefficients.items())

    def save(self, table: Table) -> None:
        """Overwrite the table with this model's coefficients."""
        entries = [lit(item) for pair in self.coefficients.items() for item in pair]
        rows = explode(create_map(*entries)).alias("feature", "coefficient")
        table.replace(table.spark.range(1, numPartitions=1).select(rows))

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        """Read the model from the table."""
        return cls(dict(sorted(table.read().collect())))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ridge regression, minimising half the sum of squared errors and squared coefficients."""
    zero_model = LinearModel(dict.fromkeys(features, 0.0))
    return _newton_step(
        examples, zero_model, lambda score: (score - col(label), lit(1.0))
    )[0]


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Minimise the summed log loss of a boolean label plus half the squared coefficients."""

    def compute_derivatives(score: Column) -> tuple[Column, Column]:
        probability = sigmoid(score)
        return probability - col(label).cast("double"), probability * (1 - probability)

    model = LinearModel(dict.fromkeys(features, 0.0))
    for _ in range(_MAX_STEPS):
        model, step_size = _newton_step(examples, model, compute_derivatives)
        if step_size < _STEP_TOLERANCE:
            return model
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_STEPS} steps")


def _newton_step(
    examples: DataFrame,
    model: LinearModel,
    derivatives: Callable[[Column], tuple[Column, Column]],
) -> tuple[LinearModel, float]:
    """Take one Newton step, given the loss's first and second derivatives w.r.t. the score."""
    names = list(model.coefficients)
    weights = np.array(list(model.coefficients.values()))
    slope, curvature = derivatives(model.score())
    tril_idx = np.tril_indices(len(names))
    terms = [f"slope * {name}" for name in names]
    terms += [
        f"curvature * {names[i]} * {names[j]}" for i, j in zip(*tril_idx, strict=True)
    ]
    sums = (
        examples.withColumns({"slope": slope, "curvature": curvature})
        .selectExpr(*(f"zeroifnull(sum({term}))" for term in terms))
        .first()
    )
    hessian = np.zeros((len(names), len(names)))
    hessian[tril_idx] = hessian.T[tril_idx] = sums[len(names) :]
    step = np.linalg.solve(hessian + np.eye(len(names)), sums[: len(names)] + weights)
    updated_model = LinearModel(
        dict(zip(names, (weights - step).tolist(), strict=True))
    )
    return updated_model, float(np.abs(step).max())

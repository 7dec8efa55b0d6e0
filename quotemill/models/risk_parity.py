"""Risk parity (equal risk contribution) weights for baskets.

Correlations are the dot products of return profiles ``P``, shrunk towards the identity to make the
solution unique: ``C = (1 - s) P P' + s I``. In units of its own volatility, each member's
exposure ``y`` must satisfy ``y * (C y) = 1``, the minimum of a convex function (Spinu, 2013).

Given the basket profile ``z = P' y``, which has one value per day, each member's exposure can be
solved independently. L-BFGS therefore optimises over ``z``, and a watchlist's shards exchange only
vectors of that size. No member-by-member or day-by-day matrix is ever materialised.
"""

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, ceil, col, inline, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.models.arrays import Ragged, by_day, build_calendar
from quotemill.operators.baskets import basket_members
from quotemill.operators.series import build_return_profiles
from quotemill.scaling.joins import salted_join
from quotemill.storage.scratch import checkpoint

SHRINKAGE = 0.1
_MAX_STEPS = 500
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-10
_SHARD_KEYS = ("list_id", "shard")
_VECTOR_TYPE = pa.list_(pa.float64())
_STATE_SCHEMA = pa.schema(
    dict.fromkeys(["list_id", "shards"], pa.int64())
    | dict.fromkeys(["z", "last_z", "last_gradient"], _VECTOR_TYPE)
    | dict.fromkeys(["moves", "turns"], pa.list_(_VECTOR_TYPE))
    | dict.fromkeys(["last_value", "total"], pa.float64())
)
_TERMS_SCHEMA = (
    "list_id bigint, terms array<double>, tickers array<string>, weights array<double>"
)


def risk_parity_weights(
    watchlists: DataFrame, prices: DataFrame, members_per_task: int = 1_000
) -> DataFrame:
    """Return weights for the members that have a return profile, summing to 1 per watchlist.

    A watchlist is split into shards of about ``members_per_task``. As a warm start, each shard
    solves the problem assuming all shards are identical to it. Distributed L-BFGS then runs from
    the mean of those solutions until it converges.
    """
    profiles = checkpoint(build_return_profiles(prices))
    calendar = build_calendar(profiles)
    state_schema = from_arrow_schema(_STATE_SCHEMA)
    members = checkpoint(
        salted_join(basket_members(watchlists), profiles, "ticker", "list_id")
        .withColumn("shards", ceil(col("list_size") / members_per_task))
        .withColumn("shard", pmod(xxhash64("ticker"), "shards"))
    )
    warm_starts = members.groupBy(*_SHARD_KEYS).applyInArrow(
        lambda shard: _start(shard, calendar), state_schema
    )
    states = checkpoint(
        warm_starts.groupBy("list_id").applyInArrow(_init_state, state_schema)
    )
    solutions = []
    for _ in range(_MAX_STEPS):
        eval_points = states.selectExpr(
            "list_id AS of_list", "explode(sequence(0, shards - 1))", "z"
        )
        evaluations = checkpoint(
            members.groupBy(*_SHARD_KEYS)
            .cogroup(eval_points.groupBy("of_list", "col"))
            .applyInArrow(
                lambda shard, point: _evaluate_shard(shard, point, calendar),
                _TERMS_SCHEMA,
            )
        )
        terms = evaluations.selectExpr("list_id AS of_list", "terms").groupBy("of_list")
        states = checkpoint(
            states.groupBy("list_id")
            .cogroup(terms)
            .applyInArrow(_step_optimizer, state_schema)
        )
        num_converged, num_pending = states.selectExpr(
            "count(total)", "count_if(total IS NULL)"
        ).first()
        if num_converged or not num_pending:
            solutions.append(
                evaluations.join(states.select("list_id", "total").dropna(), "list_id")
            )
        if not num_pending:
            pairs = inline(arrays_zip("tickers", "weights")).alias("ticker", "weight")
            weights = reduce(DataFrame.union, solutions).select(
                "list_id", "total", pairs
            )
            return weights.selectExpr("list_id", "ticker", "weight / total AS weight")
        if num_converged:
            states = states.where("total IS NULL")
            members = checkpoint(
                members.join(states.select("list_id"), "list_id", "semi")
            )
    raise ArithmeticError(f"risk parity did not converge in {_MAX_STEPS} steps")


@dataclass
class _LbfgsOptimizer:
    """Stepwise L-BFGS optimiser; the caller evaluates the objective at the current iterate ``z``.

    ``moves`` and ``turns`` hold the recent iterate and gradient differences, respectively.
    """

    z: np.ndarray
    last_z: np.ndarray | None = None
    last_gradient: np.ndarray | None = None
    last_value: float = np.inf
    moves: list[np.ndarray] = field(default_factory=list)
    turns: list[np.ndarray] = field(default_factory=list)

    def advance(self, terms: np.ndarray) -> bool:
        """Update ``z`` from its summed :func:`_objective_terms`, or return True if converged."""
        objective = terms[0] + self.z @ self.z / 2
        gradient = self.z - terms[1:]
        if np.linalg.norm(gradient) <= _TOLERANCE * (1 + np.linalg.norm(self.z)):
            return True
        # Backtrack only on a clear increase: near the optimum the objective is too flat to compare.
        if objective > self.last_value + 1e-12 * (1 + abs(objective)):
            self.z = self.last_z + (self.z - self.last_z) / 4
            return False
        if self.last_z is not None:
            self.moves = [*self.moves, self.z - self.last_z][-_LBFGS_HISTORY_SIZE:]
            self.turns = [*self.turns, gradient - self.last_gradient][
                -_LBFGS_HISTORY_SIZE:
            ]
        self.last_z, self.last_gradient, self.last_value = self.z, gradient, objective
        self.z = self.z - self._newton_like(gradient)
        return False

    def _newton_like(self, step: np.ndarray) -> np.ndarray:
        history = list(zip(self.moves, self.turns))
        alphas = []
        for delta_z, delta_grad in reversed(history):
            alphas.append(delta_z @ step / (delta_z @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            step = (
                step
                * (self.moves[-1] @ self.turns[-1])
                / (self.turns[-1] @ self.turns[-1])
            )
        for delta_z, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_z @ delta_grad)) * delta_z
            )
        return step


def _solve_exposures(profiles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the positive root of ``s y^2 + b y = 1``, avoiding catastrophic cancellation."""
    b = (1 - SHRINKAGE) * (profiles @ z)
    root = np.sqrt(b * b + 4 * SHRINKAGE) + np.abs(b)
    return np.where(b > 0, 2 / root, root / (2 * SHRINKAGE))


def _objective_terms(profiles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return these members' contributions to the objective and to ``P' y``, concatenated."""
    y = _solve_exposures(profiles, z)
    return np.append(
        (np.log(y) + SHRINKAGE * y * y / 2).sum() / (1 - SHRINKAGE), y @ profiles
    )


def _start(members: pa.Table, calendar: np.ndarray) -> pa.Table:
    profiles = by_day(members, "profile", calendar)
    num_shards = members["shards"][0].as_py()
    # Start from equal exposures, scaled so that the basket's variance equals its member count.
    num_members = num_shards * len(profiles)
    profile_sum = num_shards * profiles.sum(axis=0)
    variance = (1 - SHRINKAGE) * profile_sum @ profile_sum + SHRINKAGE * num_members
    optimizer = _LbfgsOptimizer(profile_sum * np.sqrt(num_members / variance))
    for _ in range(_MAX_STEPS):
        if optimizer.advance(num_shards * _objective_terms(profiles, optimizer.z)):
            break
    return _serialize_state(members, _LbfgsOptimizer(optimizer.z))


def _init_state(starts: pa.Table) -> pa.Table:
    return _serialize_state(
        starts, _LbfgsOptimizer(_to_matrix(starts["z"]).mean(axis=0))
    )


def _evaluate_shard(
    members: pa.Table, eval_point: pa.Table, calendar: np.ndarray
) -> pa.Table:
    """Return a shard's objective terms and raw weights; the weight sum is appended to the terms."""
    profiles = by_day(members, "profile", calendar)
    z = _to_matrix(eval_point["z"])[0]
    weights = _solve_exposures(profiles, z) / members["std"].to_numpy()
    return pa.table(
        {
            "list_id": eval_point["of_list"],
            "terms": [np.append(_objective_terms(profiles, z), weights.sum())],
            "tickers": pa.array([members["ticker"].to_pylist()], pa.list_(pa.string())),
            "weights": pa.array([weights], _VECTOR_TYPE),
        }
    )


def _step_optimizer(states: pa.Table, reports: pa.Table) -> pa.Table:
    (state,) = states.drop_columns(["list_id", "shards", "total"]).to_pylist()
    optimizer = _LbfgsOptimizer(
        **{name: np.array(value) for name, value in state.items() if value is not None}
    )
    *terms, total = _to_matrix(reports["terms"]).sum(axis=0)
    return _serialize_state(
        states, optimizer, total if optimizer.advance(np.array(terms)) else None
    )


def _serialize_state(
    list_rows: pa.Table, optimizer: _LbfgsOptimizer, total: float | None = None
) -> pa.Table:
    state = {
        name: np.asarray(value).tolist() for name, value in vars(optimizer).items()
    }
    (list_metadata,) = list_rows.select(["list_id", "shards"]).slice(0, 1).to_pylist()
    return pa.Table.from_pylist(
        [list_metadata | state | {"total": total}], _STATE_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return Ragged.of(vectors).values.reshape(len(vectors), -1)

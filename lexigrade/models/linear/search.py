"""Head optimisation with diagonally preconditioned L-BFGS, using one objective evaluation per step.

L-BFGS holds about thirty arrays the size of the head and needs a new gradient at every step, so only small heads are
optimised on the driver. For larger heads the arrays are partitioned into slices on the executors, and the driver
computes the same steps from their inner products alone (vector-free L-BFGS; Chen, Wang and Zhou, 2014). It collects
each model's weights once, at the end. When enough models have converged that the remaining head is small, the search
moves to the driver.

Larger datasets need more steps, so even a small head switches permanently to slices once the driver has received more
than ``MAX_RECEIVED_BYTES``.

In the usual L-BFGS notation, a correction pair ``(s, y)`` is a step's change in position and change in gradient.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lexigrade.models.linear.objective import Objective
from lexigrade.runtime.blocks import Blocks
from lexigrade.runtime.slices import Slicing, collect_slices, merge_to_single_row
from lexigrade.runtime.storage import Checkpoint

HISTORY_SIZE = 6

# A head with more than MAX_DRIVER_WEIGHTS weights across all models is split into slices of about SLICE_WEIGHTS.
MAX_DRIVER_WEIGHTS, SLICE_WEIGHTS = 2**20, 2**18

# The search moves off the driver after the sweep in which it exceeds MAX_RECEIVED_BYTES. Above MAX_UNSUMMED_BYTES,
# executors pre-aggregate even the smallest gradients, which adds a stage but fits many more steps within the limit.
MAX_RECEIVED_BYTES = 2**28
MAX_UNSUMMED_BYTES = 2**26

_EPSILON = 1e-20

Steps = list[tuple[np.ndarray, np.ndarray]]


def create_head_search(
    spark: SparkSession, head: dict, objective: Objective
) -> "DriverSearch | SlicedSearch":
    """Create a driver-side or distributed search, depending on the size of the initial ``head``."""
    if sum(part.size for part in head.values()) <= MAX_DRIVER_WEIGHTS:
        return DriverSearch(head, objective)
    return SlicedSearch(spark, head, objective)


def with_resolved_head(func: Callable) -> Callable:
    """Wrap ``func(block, point)`` to work with either search, merging any head attached to the block into the point."""
    return lambda block, point: func(block, point | block.get("common", {}))


@dataclass
class _Weights:
    """Optimiser state for a head or one slice of it. ``position`` has one row per model."""

    term_shape: tuple[int, ...]
    penalised: np.ndarray
    position: np.ndarray
    gradient: np.ndarray
    preconditioner: np.ndarray

    @classmethod
    def of(cls, head: dict, last_is_penalised: bool) -> "_Weights":
        position = _stack_by_model(head["terms"], head["dense"])
        penalty_mask = np.ones(position.shape[1], np.float32)
        penalty_mask[-1] = last_is_penalised
        return cls(
            head["terms"].shape,
            penalty_mask,
            position,
            np.zeros_like(position),
            np.ones_like(position),
        )

    def of_models(self, models: np.ndarray) -> "_Weights":
        rows = {
            name: getattr(self, name)[models]
            for name in ("position", "gradient", "preconditioner")
        }
        return replace(self, **rows)

    def head(self, position: np.ndarray) -> dict:
        """Reshape a position into the head layout used by the blocks."""
        (n_terms, _, n_kinds), n_models = self.term_shape, len(position)
        terms, dense = np.hsplit(position, [n_terms * n_kinds])
        return {
            "terms": terms.reshape(n_models, n_kinds, n_terms)
            .transpose(2, 0, 1)
            .copy(),
            "dense": dense.T.copy(),
        }

    def with_penalty(
        self, position: np.ndarray, totals: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-penalised objective and gradient from the blocks' ``totals``. Only one slice has ``value``."""
        gradient = _stack_by_model(
            totals["gradient", "terms"], totals["gradient", "dense"]
        )
        return (
            totals.get("value", 0) + self._penalty(position),
            gradient + self.penalised * position,
        )

    def restart(self, totals: dict) -> dict:
        """Refresh the gradient and preconditioner for an updated objective. Return per-model totals and penalties."""
        penalties = {
            "penalty": self._penalty(self.position),
            "dual_penalty": self._dual_penalty(),
        }
        value, self.gradient = self.with_penalty(self.position, totals)
        self.preconditioner = 1 / (
            1
            + _stack_by_model(
                totals["curvature", "terms"], totals["curvature", "dense"]
            )
            / 2
        )
        return _per_model_totals(totals) | penalties | {"value": value}

    def _penalty(self, position: np.ndarray) -> np.ndarray:
        return (position**2 * self.penalised).sum(1, float) / 2

    def _dual_penalty(self) -> np.ndarray:
        """Compute the head's term in the dual objective, at the dual coefficients for the current position.

        An unpenalised intercept requires the coefficients to sum to 0. Any violation is penalised as if the intercept
        were off by up to 1.
        """
        implied_weights = self.penalised * self.position - self.gradient
        violation = implied_weights[:, -1] * (1 - self.penalised[-1])
        return (
            self._penalty(implied_weights)
            + violation * self.position[:, -1]
            + np.abs(violation)
        )


class _StepSizeState:
    """Each model's best objective ``value`` so far, and the damping and scale factors for its next step size."""

    def __init__(self) -> None:
        self.value = self.damping = self.stretch = None

    def restart(self, value: np.ndarray, expected_decrease: np.ndarray) -> None:
        self.value, self.damping = value, np.ones((len(value), 1), np.float32)
        if self.stretch is None:
            # The objective is never negative, which bounds the first step.
            self.stretch = np.minimum(_safe_divide(value, 2 * expected_decrease), 1)[
                :, None
            ]

    def consider(
        self, value: np.ndarray, curvature: np.ndarray, sq_norm_ratio: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the models a trial improved. The others still update their scale but shorten their step."""
        self.stretch = np.where(
            curvature > _EPSILON, np.sqrt(sq_norm_ratio), self.stretch
        )
        accepted = value <= self.value
        self.value, self.damping = np.fmin(value, self.value), np.where(
            accepted[:, None], 1, self.damping / 2
        )
        return accepted

    def keep(self, models: np.ndarray) -> None:
        self.value, self.damping, self.stretch = (
            self.value[models],
            self.damping[models],
            self.stretch[models],
        )


class DriverSearch:
    """L-BFGS with all arrays held on the driver. ``received`` is the approximate number of bytes collected so far."""

    def __init__(self, head: dict, objective: Objective) -> None:
        self.objective = objective
        self.pace = _StepSizeState()
        self.received = 0
        self.weights = _Weights.of(head, objective.loss.penalised_intercept)
        self.history: deque = deque(maxlen=HISTORY_SIZE)

    def point(self, blocks: Blocks, sweep_params: dict) -> tuple[Blocks, dict]:
        """Return the blocks and point that pass the current position to a :func:`with_resolved_head` function."""
        return blocks, self.weights.head(self.weights.position) | sweep_params

    def restart(self, blocks: Blocks, sweep_params: dict) -> dict:
        """Re-evaluate the objective after a small change to it. The curvature history remains valid."""
        totals = self.weights.restart(
            self._total(
                blocks, self.objective.take_stock, self.point(blocks, sweep_params)[1]
            )
        )
        self.pace.restart(totals["value"], self.promise())
        return totals

    def step(self, blocks: Blocks, sweep_params: dict) -> None:
        """Evaluate one trial position and accept it for the models it improves."""
        weights, trial = self.weights, self._propose()
        totals = self._total(
            blocks, self.objective.evaluate, weights.head(trial) | sweep_params
        )
        value, gradient = weights.with_penalty(trial, totals)
        s = trial - weights.position
        y = gradient - weights.gradient
        curvature = _rowwise_dot(s, y)
        self.history.append((s, y, _safe_divide(1, curvature)))
        sq_norm_ratio = _safe_divide(
            _rowwise_dot(s, s / weights.preconditioner),
            _rowwise_dot(y, weights.preconditioner * y),
        )
        accepted = self.pace.consider(value, curvature, sq_norm_ratio)
        weights.position[accepted], weights.gradient[accepted] = (
            trial[accepted],
            gradient[accepted],
        )

    def promise(self) -> np.ndarray:
        """Estimate each model's objective decrease using a diagonal approximation of the Hessian.

        Unlike the quasi-Newton estimate, this stays high while groups of duplicates are slowing convergence.
        """
        return (
            _rowwise_dot(
                self.weights.gradient,
                self.weights.preconditioner * self.weights.gradient,
            )[:, 0]
            / 2
        )

    def retire(self, converged: np.ndarray) -> dict:
        """Remove the ``converged`` models from the search and return their head."""
        head = self.weights.head(self.weights.position[converged])
        self.weights = self.weights.of_models(~converged)
        self.history = deque(
            ([part[~converged] for part in step] for step in self.history), HISTORY_SIZE
        )
        self.pace.keep(~converged)
        return head

    def for_remaining(self, spark: SparkSession) -> "DriverSearch | SlicedSearch":
        """Return the search for the remaining models: this one, or an equivalent sliced one if over the byte limit."""
        if self.received <= MAX_RECEIVED_BYTES:
            return self
        weights = self.weights
        steps = [(s, y) for s, y, _ in self.history]
        known = {
            "gradient": weights.head(weights.gradient),
            "preconditioner": weights.head(weights.preconditioner),
        }
        search = SlicedSearch(
            spark, weights.head(weights.position), self.objective, **known
        )
        for step in steps:
            search.remember(spark, [weights.head(part) for part in step])
        search.pace, search.products = self.pace, _products(
            steps, weights.preconditioner, weights.gradient
        )
        search.may_return = False
        return search

    def _total(self, blocks: Blocks, block_func: Callable, point: dict) -> dict:
        pre_aggregate = self.received > MAX_UNSUMMED_BYTES
        totals = blocks.total(block_func, point, large=pre_aggregate)
        self.received += (1 if pre_aggregate else blocks.copies_collected(point)) * sum(
            array.nbytes for array in totals.values()
        )
        return totals

    def _propose(self) -> np.ndarray:
        direction = self.weights.gradient.copy()
        alphas = []
        for s, y, rho in reversed(self.history):
            alphas.append(rho * _rowwise_dot(s, direction))
            direction -= alphas[-1] * y
        direction *= self.pace.stretch * self.weights.preconditioner
        for (s, y, rho), alpha in zip(self.history, reversed(alphas)):
            direction += (alpha - rho * _rowwise_dot(y, direction)) * s
        return self.weights.position - self.pace.damping * direction


class SlicedSearch:
    """Distributed version of :class:`DriverSearch`, with every array checkpointed in write-once slices.

    ``base`` holds the weights at the last restart, and ``steps`` holds the ``(s, y)`` pair of each trial. ``taken``
    records which models accepted each step since the restart. ``products`` is the result of :func:`_products` for the
    current gradient, and ``whole`` caches the merged current position once the blocks have needed it.

    ``known`` supplies precomputed optimiser arrays, such as the gradient, in the same layout as ``head``.
    """

    def __init__(
        self, spark: SparkSession, head: dict, objective: Objective, **known: dict
    ) -> None:
        n_weights = sum(part.size for part in head.values())
        n_rows = max(map(len, head.values()))
        models = np.arange(head["dense"].shape[1])
        slicing = Slicing(min(math.ceil(n_weights / SLICE_WEIGHTS), n_rows))

        def init_slice(slice_index: int) -> dict:
            last_is_penalised = (
                objective.loss.penalised_intercept or slice_index < slicing.count - 1
            )
            arrays = vars(
                _Weights.of(slicing.cut(head, slice_index), last_is_penalised)
            )
            arrays |= {
                name: _stack_by_model(**slicing.cut(parts, slice_index))
                for name, parts in known.items()
            }
            return {"models": models, "arrays": arrays}

        self.objective = objective
        self.slicing = slicing
        self.models = models
        self.pace = _StepSizeState()
        self.base = slicing.create(spark, init_slice)
        self.steps = []
        self.taken = []
        self.products = self.whole = None
        self.weights_per_model = n_weights // len(models)
        self.may_return = True

    def remember(self, spark: SparkSession, step: list[dict]) -> None:
        """Add an ``(s, y)`` pair from a previous search to the history. Both are given in head layout."""
        slicing, models = self.slicing, self.models

        def slice_step(slice_index: int) -> dict:
            return {
                "models": models,
                "arrays": [
                    _stack_by_model(**slicing.cut(part, slice_index)) for part in step
                ],
            }

        self.steps.append(slicing.create(spark, slice_step))

    def point(self, blocks: Blocks, sweep_params: dict) -> tuple[Blocks, dict]:
        self.whole = self.whole or merge_to_single_row(
            self._heads(lambda weights, _: weights.position)
        )
        return blocks.with_common(self.whole.rows), sweep_params

    def restart(self, blocks: Blocks, sweep_params: dict) -> dict:
        previous_base = self.base
        self.base, totals = self._store(
            _restart_search,
            self.objective.take_stock,
            *self.point(blocks, sweep_params)
        )
        _delete_checkpoints(previous_base, *self.steps[:-HISTORY_SIZE])
        self.steps, self.taken, self.products = (
            self.steps[-HISTORY_SIZE:],
            [],
            totals.pop("products"),
        )
        self.pace.restart(totals["value"], self.promise())
        return totals

    def step(self, blocks: Blocks, sweep_params: dict) -> None:
        compute_update = partial(_compute_update, *self._propose())
        trial = merge_to_single_row(
            self._heads(
                lambda weights, steps: weights.position + compute_update(weights, steps)
            )
        )
        step, summary = self._store(
            partial(_evaluate_move, compute_update),
            self.objective.evaluate,
            blocks.with_common(trial.rows),
            sweep_params,
        )
        products = summary["products"]
        curvature, y_sq_norm = np.hsplit(products[:, :, -3, -3], 2)
        accepted = self.pace.consider(
            summary["value"], curvature, _safe_divide(summary["length"], y_sq_norm)
        )
        trial_products = np.delete(np.delete(products, -2, axis=2), -2, axis=3)
        self.products = np.where(
            accepted[:, None, None, None], trial_products, products[:, :, :-1, :-1]
        )
        _delete_checkpoints(self.whole, None if accepted.all() else trial)
        self.steps, self.taken, self.whole = (
            [*self.steps, step],
            [*self.taken, accepted],
            trial if accepted.all() else None,
        )

    def promise(self) -> np.ndarray:
        return self.products[:, 1, -1, -1] / 2

    def retire(self, converged: np.ndarray) -> dict:
        head = collect_slices(
            self._heads(lambda weights, _: weights.position[converged])
        )
        _delete_checkpoints(
            self.whole, *([self.base, *self.steps] if converged.all() else [])
        )
        self.models, self.products, self.whole = (
            self.models[~converged],
            self.products[~converged],
            None,
        )
        self.taken = [accepted[~converged] for accepted in self.taken]
        self.pace.keep(~converged)
        return head

    def for_remaining(self, spark: SparkSession) -> "DriverSearch | SlicedSearch":
        if (
            not self.may_return
            or len(self.models) * self.weights_per_model > MAX_DRIVER_WEIGHTS
        ):
            return self
        search = DriverSearch(
            collect_slices(self._heads(lambda weights, _: weights.position)),
            self.objective,
        )
        search.pace, driver_weights = self.pace, search.weights
        driver_weights.gradient, driver_weights.preconditioner = self._pair(
            lambda weights, _: (weights.gradient, weights.preconditioner)
        )
        for i in range(min(len(self.steps), HISTORY_SIZE)):
            s, y = self._pair(lambda _, steps, i=i: steps[i])
            search.history.append((s, y, _safe_divide(1, _rowwise_dot(s, y))))
        search.received = driver_weights.position.nbytes * (3 + 2 * len(search.history))
        _delete_checkpoints(self.whole, self.base, *self.steps)
        return search

    def _pair(
        self, arrays: Callable[[_Weights, Steps], tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """Collect two full arrays to the driver, each with one row per model."""
        stacked = collect_slices(
            self._heads(lambda weights, steps: np.vstack(arrays(weights, steps)))
        )
        return np.vsplit(_stack_by_model(**stacked), 2)

    def _propose(self) -> tuple[np.ndarray, np.ndarray]:
        """Run the two-loop recursion on the inner products to get the coefficients for :func:`_compute_update`."""
        (sy_products, yy_products), scale = (
            self.products.swapaxes(0, 1),
            self.pace.stretch,
        )
        n_steps = sy_products.shape[1] - 1
        rho = _safe_divide(1, sy_products.diagonal(axis1=1, axis2=2))
        y_coeffs, s_coeffs = np.zeros((2, *rho.shape))
        y_coeffs[:, -1] = 1
        for step in reversed(range(n_steps)):
            y_coeffs[:, step] = (
                -rho[:, step] * _rowwise_dot(sy_products[:, step], y_coeffs)[:, 0]
            )
        for step in range(n_steps):
            y_dot_direction = scale * _rowwise_dot(
                yy_products[:, step], y_coeffs
            ) + _rowwise_dot(sy_products[:, :, step], s_coeffs)
            s_coeffs[:, step] = (
                -y_coeffs[:, step] - rho[:, step] * y_dot_direction[:, 0]
            )
        return np.float32(-self.pace.damping * scale * y_coeffs), np.float32(
            -self.pace.damping * s_coeffs
        )

    def _heads(self, position: Callable[[_Weights, Steps], np.ndarray]) -> DataFrame:
        return self._combine(
            lambda weights, steps: (weights.head(position(weights, steps)), {})
        )

    def _store(
        self,
        slice_func: Callable,
        block_func: Callable,
        blocks: Blocks,
        sweep_params: dict,
    ) -> tuple[Checkpoint, dict]:
        """Sum ``block_func`` over the blocks, then checkpoint the arrays of ``slice_func(weights, steps, totals)``."""
        slicing, models = self.slicing, self.models

        def slice_totals(sums: dict, slice_index: int) -> dict:
            model_totals = _per_model_totals(sums)
            head_totals = slicing.cut(
                {name: sums[name] for name in sums.keys() - model_totals.keys()},
                slice_index,
            )
            return head_totals if slice_index else head_totals | model_totals

        def compute_slice(
            weights: _Weights, steps: Steps, totals: dict
        ) -> tuple[dict, dict]:
            arrays, summary = slice_func(weights, steps, totals)
            return {"models": models, "arrays": arrays}, summary

        sliced_totals = slicing.total(
            blocks,
            partial(with_resolved_head(block_func), point=sweep_params),
            slice_totals,
        )
        return slicing.store(self._combine(compute_slice, sliced_totals))

    def _combine(self, slice_func: Callable, *tables: DataFrame) -> DataFrame:
        """Apply ``slice_func`` to each slice of the current weights, the latest steps and any additional ``tables``."""
        models = self.models
        accepted_masks = self.taken
        n_steps = len(self.steps)

        def process_slice(base: dict, *other_slices: dict) -> tuple[dict, dict]:
            weights = _Weights(**base["arrays"]).of_models(
                np.isin(base["models"], models)
            )
            steps = [
                [part[np.isin(step["models"], models)] for part in step["arrays"]]
                for step in other_slices[:n_steps]
            ]
            for (s, y), accepted in zip(
                steps[n_steps - len(accepted_masks) :], accepted_masks
            ):
                np.add(
                    weights.position, s, out=weights.position, where=accepted[:, None]
                )
                np.add(
                    weights.gradient, y, out=weights.gradient, where=accepted[:, None]
                )
            return slice_func(weights, steps[-HISTORY_SIZE:], *other_slices[n_steps:])

        return self.slicing.combine(
            process_slice,
            *(checkpoint.rows for checkpoint in (self.base, *self.steps)),
            *tables
        )


def _compute_update(
    of_turns: np.ndarray, of_moves: np.ndarray, weights: _Weights, steps: Steps
) -> np.ndarray:
    """Compute the position update as a linear combination of the correction pairs and the gradient.

    ``of_turns`` weights the ``y`` vectors and the gradient, whose sum is preconditioned. ``of_moves`` weights the
    ``s`` vectors.
    """
    y_sum = sum(of_turns[:, [i]] * y for i, (_, y) in enumerate(steps))
    s_sum = sum(of_moves[:, [i]] * s for i, (s, _) in enumerate(steps))
    return (
        weights.preconditioner * (of_turns[:, -1:] * weights.gradient + y_sum) + s_sum
    )


def _restart_search(weights: _Weights, steps: Steps, totals: dict) -> tuple[dict, dict]:
    summary = weights.restart(totals)
    return vars(weights), summary | {
        "products": _products(steps, weights.preconditioner, weights.gradient)
    }


def _evaluate_move(
    move: Callable, weights: _Weights, steps: Steps, totals: dict
) -> tuple[tuple, dict]:
    s = move(weights, steps)
    value, gradient = weights.with_penalty(weights.position + s, totals)
    step = s, gradient - weights.gradient
    products = _products(
        [*steps, step][-HISTORY_SIZE:],
        weights.preconditioner,
        weights.gradient,
        gradient,
    )
    return step, {
        "value": value,
        "length": _rowwise_dot(s, s / weights.preconditioner),
        "products": products,
    }


def _products(
    steps: Steps, preconditioner: np.ndarray, *gradients: np.ndarray
) -> np.ndarray:
    """Compute two inner-product matrices per model: ``s`` with ``y``, and preconditioned ``y`` with ``y``.

    The ``gradients`` are appended to both the ``s`` and the ``y`` vectors.
    """
    s_vectors, y_vectors = (
        np.stack([*(step[part] for step in steps), *gradients], axis=1, dtype=float)
        for part in (0, 1)
    )
    return np.stack(
        [
            s_vectors @ y_vectors.mT,
            np.multiply(y_vectors, preconditioner[:, None], out=s_vectors)
            @ y_vectors.mT,
        ],
        axis=1,
    )


def _per_model_totals(totals: dict) -> dict:
    """Return all totals except the head-shaped ones, which have tuple keys."""
    return {name: values for name, values in totals.items() if isinstance(name, str)}


def _delete_checkpoints(*checkpoints: Checkpoint | None) -> None:
    for checkpoint in filter(None, checkpoints):
        checkpoint.delete()


def _stack_by_model(terms: np.ndarray, dense: np.ndarray) -> np.ndarray:
    n_terms, n_models, n_kinds = terms.shape
    parts = terms.transpose(1, 2, 0).reshape(n_models, n_kinds * n_terms), dense.T
    return np.hstack([np.ascontiguousarray(part, np.float32) for part in parts])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("mp,mp->m", left, right)[:, None]


def _safe_divide(numerator: np.ndarray | float, denominator: np.ndarray) -> np.ndarray:
    return np.where(
        denominator > _EPSILON, numerator / np.maximum(denominator, _EPSILON), 0
    ).astype(np.float32)

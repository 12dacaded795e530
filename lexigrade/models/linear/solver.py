"""Solver that alternates quasi-Newton steps on the head with accelerated dual ascent on the tail.

A head step is one map over the blocks. A *sweep* is a few such steps followed by one aggregation by term that updates
the tail. Each sweep yields the dual objective, a lower bound on the primal, so training stops for a model as soon as
its duality gap is within tolerance.

Among models that differ only in their cost, one *leader* is fitted first and the others are warm-started from it.
"""

import logging
from contextlib import closing
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from lexigrade.models.linear.objective import SCALE_FACTORS, Objective, for_linear_steps
from lexigrade.models.linear.search import with_resolved_head, create_head_search
from lexigrade.runtime.blocks import Blocks

log = logging.getLogger(__name__)

MAX_STEPS_PER_SWEEP = 8

# Head steps stop once their expected improvement falls below this fraction of the last sweep's improvement.
MIN_IMPROVEMENT_RATIO = 0.02

# Warm-started models begin at this sweep of the smoothing schedule, so they get less smoothing.
_WARM_START_SWEEP = 10


class NotConverged(RuntimeError):
    """Raised when the models do not converge within the maximum number of sweeps."""


class Solution(NamedTuple):
    """The blocks with their final state, and the final head. Each model's weights are scaled by its ``stretch``."""

    blocks: Blocks
    head: dict
    stretch: np.ndarray


class _StepBlocks:
    """Select the input blocks for head steps.

    When only a subset of the models is active and all of those are linear, reading the blocks takes longer than the
    computation. Those models therefore read a pruned copy without the tail and the kernel features.
    """

    def __init__(self, is_gaussian: np.ndarray) -> None:
        self.gaussian, self.lean = is_gaussian, None

    def __call__(self, blocks: Blocks, models: np.ndarray) -> Blocks:
        if (
            not blocks.states
            or len(models) == len(self.gaussian)
            or self.gaussian[models].any()
        ):
            return blocks
        self.lean = (
            self.lean or replace(blocks, states=None).copy(for_linear_steps).packed
        )
        return replace(blocks, packed=self.lean)

    def close(self) -> None:
        if self.lean:
            self.lean.delete()


def solve(
    blocks: Blocks,
    objective: Objective,
    head: dict,
    leaders: np.ndarray,
    tolerance: float,
    max_sweeps: int,
) -> Solution:
    """Fit every model from an initial ``head`` until its relative duality gap is within ``tolerance``."""
    solution = Solution(blocks, head, np.ones(len(leaders)))
    is_leader = leaders == np.arange(len(leaders))
    with closing(_StepBlocks(objective.gaussian)) as get_step_blocks:
        for models in filter(
            len, (np.flatnonzero(is_leader), np.flatnonzero(~is_leader))
        ):
            solution = _fit_until_converged(
                solution,
                get_step_blocks,
                objective,
                models,
                leaders[models],
                tolerance,
                max_sweeps,
            )
    return solution


def _fit_until_converged(
    initial: Solution,
    get_step_blocks: _StepBlocks,
    objective: Objective,
    models: np.ndarray,
    source_models: np.ndarray,
    tolerance: float,
    max_sweeps: int,
) -> Solution:
    """Fit ``models`` from the current state of their ``source_models``, removing each one as it converges."""
    blocks = initial.blocks
    scales = initial.stretch.copy()
    head = {part: weights.copy() for part, weights in initial.head.items()}
    search = create_head_search(
        blocks.spark,
        {part: weights[:, source_models] for part, weights in head.items()},
        objective,
    )
    sweep_params = {
        "models": models,
        "sources": source_models,
        "sweep": _WARM_START_SWEEP * (source_models != models).any(),
    }
    dual, improvement, momentum_steps = (
        np.zeros(len(models)),
        search.restart(blocks, sweep_params)["value"],
        np.zeros(len(models)),
    )
    for sweep in range(max_sweeps):
        for _ in range(MAX_STEPS_PER_SWEEP):
            search.step(get_step_blocks(blocks, models), sweep_params)
            if np.all(search.promise() <= MIN_IMPROVEMENT_RATIO * improvement):
                break

        blocks, point = search.point(
            blocks, sweep_params | {"momentum": momentum_steps / (momentum_steps + 3)}
        )
        with blocks.with_sums(
            with_resolved_head(objective.send_tail), point
        ) as blocks_with_tail:
            blocks = blocks_with_tail.with_state(
                with_resolved_head(objective.next_state), point
            )

        sweep_params |= {"sources": models, "sweep": sweep_params["sweep"] + 1}
        totals = search.restart(get_step_blocks(blocks, models), sweep_params)
        primals = totals["losses"] + SCALE_FACTORS[:, None] ** 2 * (
            totals["penalty"] + totals["tail_norm"] / 2
        )
        previous_dual, dual = (
            dual,
            totals["gain"] - totals["tail_norm"] / 2 - totals["dual_penalty"],
        )
        duality_gap, scales[models] = (
            primals.min(axis=0) - dual,
            SCALE_FACTORS[primals.argmin(axis=0)],
        )
        # Floor the denominator: a single-class model has a minimum of 0, so it could never meet a relative tolerance.
        relative_gap = duality_gap / np.maximum(dual, 1e-3 * objective.costs[models])
        log.info(
            "after sweep %d, %d models are at most %.2g above their minimum",
            sweep + 1,
            len(models),
            relative_gap.max(),
        )
        if (converged := relative_gap <= tolerance).any():
            for part, weights in search.retire(converged).items():
                head[part][:, models[converged]] = weights
        if converged.all():
            return Solution(blocks, head, scales)

        # Adaptive restart: reset the momentum of any model that overshot (O'Donoghue and Candes, 2015).
        momentum_steps = np.where(
            (dual < previous_dual) & (sweep > 0), 0, momentum_steps + 1
        )
        improvement = np.minimum(duality_gap, np.abs(dual - previous_dual))
        models, dual, improvement, momentum_steps = (
            values[~converged] for values in (models, dual, improvement, momentum_steps)
        )
        sweep_params |= {"models": models, "sources": models}
        search = search.for_remaining(blocks.spark)
    raise NotConverged(
        f"linear models are not within {tolerance:.2%} of their minimum after {max_sweeps} sweeps"
    )

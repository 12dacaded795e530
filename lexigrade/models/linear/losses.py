"""Logistic, squared hinge and hinge losses, with their dual coefficient updates.

A model's weights are the sum of its texts' features times their coefficients. Duplicates of a text share one
coefficient; ``up`` and ``down`` are the cost times its positive and negative document counts. ``step`` solves for the
coefficient that equals the negative gradient of the text's loss at the margin ``base + stiffness * coefficient``, and
also returns its negated derivative with respect to ``base``. Arrays have one row per text and one column per model.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Loss(NamedTuple):
    value: Callable[[np.ndarray], np.ndarray]
    step: Callable[..., tuple[np.ndarray, np.ndarray]]
    smooth: bool
    penalised_intercept: bool

    def of_copies(
        self, margin: np.ndarray, up: np.ndarray, down: np.ndarray
    ) -> np.ndarray:
        return up * self.value(margin) + down * self.value(-margin)


def _hinge_step(base, stiffness, up, down):
    alpha_pos = (1 - base) / stiffness + down
    alpha_neg = (1 + base) / stiffness + up
    on_margin = ((alpha_pos > 0) & (alpha_pos < up)) | (
        (alpha_neg > 0) & (alpha_neg < down)
    )
    return (
        np.clip(alpha_pos, 0, up) - np.clip(alpha_neg, 0, down),
        on_margin / stiffness,
    )


def _squared_hinge_step(base, stiffness, up, down):
    # Loss is zero for positive documents above a margin of 1, and for negative documents below -1.
    up, down = up * (base < 1 + 4 * stiffness * down), down * (
        base > -1 - 4 * stiffness * up
    )
    denominator = 0.5 + stiffness * (up + down)
    return (up * (1 - base) - down * (1 + base)) / denominator, (
        up + down
    ) / denominator


def _logistic_step(base, stiffness, up, down):
    """Solve ``logit = base + scale * sigmoid(-logit)`` by Newton's method.

    The equation is reflected where its root is negative. On the positive side it is concave, so the iterates
    approach the root from below and cannot overshoot.
    """
    base = base - stiffness * down
    scale = stiffness * (up + down)
    is_reflected = base + scale / 2 < 0
    base = np.where(is_reflected, -base - scale, base)
    logit = np.maximum(base, 0)
    for _ in range(60):
        prob = _sigmoid(-logit)
        delta = (base + scale * prob - logit) / (1 + scale * prob * (1 - prob))
        logit += delta
        if np.abs(delta).max(initial=0) < 1e-6:
            break
    prob = _sigmoid(np.where(is_reflected, logit, -logit))
    hessian = (up + down) * prob * (1 - prob)
    return (up + down) * prob - down, hessian / (1 + stiffness * hessian)


def _sigmoid(value):
    return 0.5 + 0.5 * np.tanh(0.5 * value)


def _hinge(margin):
    return np.maximum(1 - margin, 0)


LOGISTIC = Loss(
    lambda margin: np.logaddexp(0, -margin),
    _logistic_step,
    smooth=True,
    penalised_intercept=True,
)
SQUARED_HINGE = Loss(
    lambda margin: _hinge(margin) ** 2,
    _squared_hinge_step,
    smooth=True,
    penalised_intercept=True,
)
HINGE = Loss(_hinge, _hinge_step, smooth=False, penalised_intercept=False)

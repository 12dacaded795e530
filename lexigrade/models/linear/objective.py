"""Per-block objective, gradient and state updates used during training.

The tail weights are the sum of the texts' tail features, weighted by one *dual coefficient* per text. While the head
is optimised, each coefficient takes a proximal step from its *anchor*, using an upper bound on its effect on the other
texts. This requires no shuffle. The coefficients are only aggregated into tail weights at the end of a sweep, which
restores the exact tail margin of every text.
"""

from dataclasses import dataclass

import numpy as np

from lexigrade.models.linear.design import (
    GROUPS,
    member_squares,
    of_models,
    features_matmul,
    features_transpose_matmul,
)
from lexigrade.models.linear.families import Families
from lexigrade.models.linear.losses import Loss
from lexigrade.models.linear.sparse import decompress_matrix
from lexigrade.runtime.blocks import Block

# With hinge loss many texts lie just inside the margin, so scaling the weights up slightly may greatly reduce the loss.
SCALE_FACTORS = np.array([1, 1.001, 1.002, 1.004, 1.008])

_MUTABLE_STATE_KEYS = ("coefficients", "margins", "anchor", "anchor_margins")
_STEP_INPUT_KEYS = (
    "texts",
    "scale",
    "positives",
    "negatives",
    "families",
    "split_of_model",
    "split_sizes",
    "is_tfidf",
)


@dataclass(frozen=True)
class Objective:
    """Training objective: the loss, the per-model costs and a mask of the models with a ``gaussian`` kernel.

    A *head* is a dictionary of ``terms`` (term, model, kind) and ``dense`` (feature, model), whose last row is
    the intercept. A *point* is a head plus the ``sweep`` number, the indices of the active ``models``, and the indices
    of the ``sources`` whose dual coefficients they resume from. Only the active models are computed.
    """

    loss: Loss
    costs: np.ndarray
    gaussian: np.ndarray

    def evaluate(self, block: Block, point: dict) -> dict:
        """Compute the block's contribution to the objective and to its gradient with respect to the head."""
        block = _select_active_models(block, point)
        dual_update = self._respond(block, point)
        return {
            "value": dual_update["value"],
            **_aggregate_to_head(
                block, point, "gradient", -dual_update["coefficients"]
            ),
        }

    def take_stock(self, block: Block, point: dict) -> dict:
        """Like :meth:`evaluate`, but also return the curvature and the last sweep's progress metrics."""
        progress = block.get("state", {}).get("progress", {})
        block = _select_active_models(block, point)
        dual_update = self._respond(block, point)
        return {
            "value": dual_update["value"],
            **_aggregate_to_head(
                block, point, "gradient", -dual_update["coefficients"]
            ),
            **_aggregate_to_head(
                block, point, "curvature", dual_update["slope"], power=2
            ),
            **progress,
        }

    def send_tail(self, block: Block, point: dict) -> tuple[np.ndarray, np.ndarray]:
        block = _select_active_models(block, point)
        weights = features_transpose_matmul(
            block, "tail", self._respond(block, point)["coefficients"]
        )
        return block["tail"]["ids"], weights.reshape(
            len(weights), block["scale"][0].size
        )

    def next_state(self, block: Block, point: dict) -> dict:
        """Compute the state of all models after a sweep from the aggregated tail weights in the block's ``vectors``."""
        full_state = _get_or_init_state(block)
        block = _select_active_models(block | {"state": full_state}, point)
        dual_update = self._respond(block, point)
        state = block["state"]
        coefficients = dual_update["coefficients"].astype(np.float32)
        margins = features_matmul(
            block, "tail", block["vectors"].reshape(-1, *block["scale"].shape[1:])
        )
        margins += block["squares"]["private"] * coefficients

        exact_margins = dual_update["head_margins"] + margins
        sample_weights = self._weights(block, point)
        losses = [
            self.loss.of_copies(scale * exact_margins, *sample_weights).sum(0)
            for scale in SCALE_FACTORS
        ]
        tail_norm = (coefficients * margins).sum(0, float)
        momentum = point["momentum"].astype(np.float32)
        anchor = coefficients + momentum * (coefficients - state["coefficients"])
        anchor_margins = margins + momentum * (margins - state["margins"])
        for name, values in zip(
            _MUTABLE_STATE_KEYS, (coefficients, margins, anchor, anchor_margins)
        ):
            full_state[name] = full_state[name].copy()
            full_state[name][:, point["models"]] = values
        return full_state | {
            "progress": {
                "losses": np.array(losses),
                "tail_norm": tail_norm,
                "gain": dual_update["gain"],
            }
        }

    def _weights(self, block: Block, point: dict) -> tuple[np.ndarray, np.ndarray]:
        costs = self.costs[point["models"]]
        return costs * block["positives"], costs * block["negatives"]

    def _respond(self, block: Block, point: dict) -> dict:
        """Solve for each text's dual coefficient given the head. ``gain`` is the contribution to the dual objective."""
        head_margin, (pos_weights, neg_weights), state = (
            head_margins(block, point),
            self._weights(block, point),
            block["state"],
        )
        anchor = state["anchor"]
        margin = head_margin + state["anchor_margins"]
        bound, shared_bound = self._stiffness(block, point)
        families = Families(*block["families"])
        members = block["families"][0]
        adjusted_margin = margin.copy()

        def update_members(offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            base_margin = margin[members] + offset - bound[members] * anchor[members]
            return self.loss.step(
                base_margin, bound[members], pos_weights[members], neg_weights[members]
            )

        offset, damping = families.balance(
            update_members, anchor[members], shared_bound
        )
        adjusted_margin[members] += offset
        coefficients, slope = self.loss.step(
            adjusted_margin - bound * anchor, bound, pos_weights, neg_weights
        )
        slope[members] /= damping
        predicted_margin = adjusted_margin + bound * (coefficients - anchor)
        dual_value = (
            self.loss.of_copies(predicted_margin, pos_weights, neg_weights)
            + coefficients * predicted_margin
        )
        value = (
            dual_value
            - coefficients * margin
            - (predicted_margin - margin) * (coefficients - anchor) / 2
        )
        return {
            "head_margins": head_margin,
            "coefficients": coefficients,
            "slope": slope,
            "gain": dual_value.sum(0),
            "value": value.sum(0),
        }

    def _stiffness(self, block: Block, point: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the curvature bounds for the texts and for their families' shared components.

        Plain hinge loss gets an extra proximal term, which smooths it without moving the fixed point. This term decays
        over the sweeps to a small fraction of the squared norm.
        """
        state = block["state"]
        if self.loss.smooth:
            return state["bound"], state["shared_bound"]
        smoothing = max(0.1 * 0.6 ** point["sweep"], 0.03)
        floor = 0.25 / np.maximum(
            sum(self._weights(block, point)), self.costs[point["models"]]
        )
        return (
            state["bound"] + smoothing * state["square"] + floor,
            state["shared_bound"] + smoothing * state["shared_square"],
        )


def head_margins(block: Block, head: dict) -> np.ndarray:
    margins = features_matmul(
        block, "head", head["terms"].take(block["head"]["ids"], axis=0)
    )
    for models, features in block["dense"]:
        margins[:, models] += np.einsum(
            "df,mf->dm",
            decompress_matrix(features),
            head["dense"][:-1, models].T.copy(),
        )
    return margins.astype(float) + head["dense"][-1]


def for_linear_steps(block: Block) -> Block:
    """Prune a block to the fields :meth:`Objective.evaluate` and ``take_stock`` read for linear models.

    These fields are only sufficient once the block has a state.
    """
    step_inputs = {name: block[name] for name in _STEP_INPUT_KEYS}
    head = {
        name: block["head"][name] for name in ("ids", "df", "by_document", "by_term")
    }
    return step_inputs | {"head": head, "squares": {}, "dense": []}


def _aggregate_to_head(
    block: Block, head: dict, name: str, coefficients: np.ndarray, power: int = 1
) -> dict:
    """Aggregate per-text ``coefficients`` into the term and dense parts of a head, keyed by ``(name, part)``."""
    terms = np.zeros(head["terms"].shape, np.float32)
    dense = np.zeros_like(head["dense"])
    terms[block["head"]["ids"]] = features_transpose_matmul(
        block, "head", coefficients, power
    )
    for models, features in block["dense"]:
        dense[:-1, models] = (decompress_matrix(features) ** power).T @ coefficients[
            :, models
        ].astype(np.float32)
    dense[-1] = coefficients.sum(0)
    return {(name, "terms"): terms, (name, "dense"): dense}


def _select_active_models(block: Block, point: dict) -> Block:
    """Restrict the block and its state to the point's models. A warm start from another model resets the momentum."""
    active_block = of_models(block, point["models"])
    if "state" not in block:
        return active_block | {"state": _get_or_init_state(active_block)}
    full_state = block["state"]
    state = {
        name: full_state[name].take(point["sources"], axis=1)
        for name in full_state.keys() - {"progress"}
    }
    if (point["sources"] != point["models"]).any():
        state |= {"anchor": state["coefficients"], "anchor_margins": state["margins"]}
    return active_block | {"state": state}


def _get_or_init_state(block: Block) -> dict:
    """Return the block's dual coefficients, tail margins, curvature bounds and squared norms, initialising if needed.

    By Cauchy-Schwarz, weighting each squared tail feature by the number of texts that contain it bounds the effect of
    updating all texts at once. Splitting a family member into a shared and a residual component doubles the bound,
    and the shared component's bound is divided among the members.
    """
    if "state" in block:
        return block["state"]
    n_texts = block["tail"]["n_texts"].take(block["split_of_model"], axis=1)
    private_sq_norm = block["squares"]["private"]
    bound = (
        features_matmul(block, "tail", n_texts[:, :, None], power=2) + private_sq_norm
    )
    sq_norm = sum(block["squares"].values())
    families = Families(*block["families"])
    members = families.members
    residual_bound, shared_bound = 2 * member_squares(
        block, "tail", n_texts[:, :, None]
    )
    residual_sq_norm, shared_sq_norm = sum(
        member_squares(block, group) for group in GROUPS
    )
    bound[members], sq_norm[members] = (
        residual_bound + private_sq_norm[members],
        residual_sq_norm + private_sq_norm[members],
    )
    is_training = (block["positives"][members] > 0) | (block["negatives"][members] > 0)
    shared_bound /= np.maximum(
        families.reduce(np.add, is_training.astype(np.float32)), 1
    )
    bounds_and_norms = {
        "bound": bound,
        "square": sq_norm,
        "shared_bound": shared_bound,
        "shared_square": shared_sq_norm,
    }
    return bounds_and_norms | dict.fromkeys(_MUTABLE_STATE_KEYS, np.zeros_like(bound))

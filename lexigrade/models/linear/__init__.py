"""Logistic regression and support vector machines over an unpruned vocabulary.

MLlib keeps all weights in one array on one machine, which does not scale to large n-gram vocabularies.
Here only a fixed number of frequent terms, the *head*, is replicated to every task. The weights of all
other terms, the *tail*, are never collected; they stay distributed as rows that Spark sums by term.

Models for different classes, folds, costs and kernels are fitted together in shared passes over the data.
"""

from lexigrade.models.linear.losses import HINGE, LOGISTIC, SQUARED_HINGE, Loss
from lexigrade.models.linear.model import LinearFit, fit_linear
from lexigrade.models.linear.saved import GaussianModel, LinearModel, load_model
from lexigrade.models.linear.solver import NotConverged
from lexigrade.models.linear.tasks import LinearTask
from lexigrade.models.linear.validation import (
    fit_model,
    held_out_margins,
    out_of_fold_margins,
)

__all__ = [
    "HINGE",
    "LOGISTIC",
    "SQUARED_HINGE",
    "GaussianModel",
    "LinearFit",
    "LinearModel",
    "LinearTask",
    "Loss",
    "NotConverged",
    "fit_linear",
    "fit_model",
    "held_out_margins",
    "load_model",
    "out_of_fold_margins",
]

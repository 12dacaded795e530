"""Training specification for a single binary classifier."""

from dataclasses import dataclass

from lexigrade.operators.vocabulary import COUNT, TFIDF


@dataclass(frozen=True)
class LinearTask:
    """A binary classification task: documents whose ``label`` column equals ``positive`` versus the rest.

    The model minimises ``|w|^2 / 2 + cost * sum(loss)`` over the documents whose ``part`` is in ``parts``.
    Its vocabulary and inverse document frequencies are computed from those documents only. ``blocks`` names
    the feature blocks to concatenate. Setting ``gamma`` (a number, ``scale`` or ``auto``) selects a Gaussian
    (RBF) kernel instead of the linear one.
    """

    label: str
    positive: str
    cost: float = 1.0
    blocks: tuple[str, ...] = (COUNT,)
    parts: tuple[int, ...] = (0,)
    gamma: float | str | None = None

    def __post_init__(self) -> None:
        if self.cost <= 0:
            raise ValueError(f"cost must be positive, not {self.cost}")
        if not self.blocks or set(self.blocks) - {COUNT, TFIDF}:
            raise ValueError(
                f"blocks must be {COUNT!r}, {TFIDF!r} or both, not {self.blocks}"
            )
        if self.gamma not in (None, "scale", "auto") and (
            isinstance(self.gamma, str) or self.gamma <= 0
        ):
            raise ValueError(
                f"gamma must be a positive number, 'scale' or 'auto', not {self.gamma!r}"
            )

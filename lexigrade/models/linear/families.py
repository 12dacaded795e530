"""Group near-duplicate texts so that their coefficients can be optimized jointly.

Two long texts that differ in one token and in their label need large coefficients that almost cancel. Updating each
with the curvature (``stiffness``) of its full feature vector would take hundreds of sweeps. Within a *family* of
near-duplicates, each text is split into a part shared by all members and a small residual. The shared part penalizes
only the sum of the members' updates, and the residual only the text's own update. This is still a valid bound, and
under it the family's optimal update is the root of a single equation.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.models.linear import sparse
from lexigrade.runtime.storage import materialize

# Shorter texts differ enough from their near-duplicates that they do not slow convergence.
MIN_FAMILY_TOKENS = 24

# Larger families are split to avoid block skew.
MAX_FAMILY_SIZE = 256

# MinHash-style LSH: trigram hashes are bucketed into bands. Texts match if a band's _BAND_SIZE smallest hashes agree.
_BANDS, _BAND_SIZE = 4, 6


def find_near_duplicate_families(texts: DataFrame, key: list[str]) -> DataFrame:
    """Return the ``key`` and ``_family`` ID of each text with near-duplicates. Missed matches only slow convergence."""
    tokens = F.col("tokens")
    third_tokens = F.slice("tokens", 3, F.size("tokens"))
    trigram_hashes = F.transform(
        third_tokens, lambda token, i: F.xxhash64(tokens[i], tokens[i + 1], token)
    )
    min_hashes = F.slice(
        F.array_distinct(F.sort_array(trigram_hashes)), 1, 3 * _BANDS * _BAND_SIZE
    ).alias("least")

    def build_band(index: int) -> Column:
        return F.slice(
            F.filter(
                "least", lambda hash_value: F.pmod(hash_value, F.lit(_BANDS)) == index
            ),
            1,
            _BAND_SIZE,
        )

    signatures = texts.filter(F.size(tokens) >= MIN_FAMILY_TOKENS).select(
        *key, min_hashes
    )
    bands = signatures.select(
        *key, F.explode(F.array(*map(build_band, range(_BANDS)))).alias("band")
    )
    bucketed = materialize(
        bands.filter(F.size("band") == _BAND_SIZE).withColumn(
            "band", F.xxhash64("band")
        )
    )
    collisions = (
        bucketed.groupBy("band")
        .agg(F.min(key[0]).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    salt = F.pmod(F.col(key[1]), F.ceil(F.max("n") / MAX_FAMILY_SIZE))
    family_id = F.xxhash64(F.min("first"), salt).alias("_family")
    return materialize(bucketed.join(collisions, "band").groupBy(*key).agg(family_id))


class Families:
    """A block's near-duplicate groups. ``members`` is ordered by family, and per-member arrays use the same order."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray) -> None:
        self.members = members
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, family_ids: np.ndarray) -> "Families":
        """Group texts by ``family_ids``, dropping singletons."""
        order = np.argsort(family_ids, kind="stable")
        sizes = np.unique(family_ids, return_counts=True)[1]
        return cls(order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1])

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each family's ``values`` with ``operation`` and repeat the result for every member."""
        return np.repeat(operation.reduceat(values, self.starts), self.sizes, axis=0)

    def split_counts(
        self, rows: np.ndarray, columns: np.ndarray, n_texts: int
    ) -> list[sparse.SparseMatrix]:
        """Split the members' term counts and return the matrices residual^2, residual * shared and shared^2."""
        member_index = np.full(n_texts, -1, np.int64)
        member_index[self.members] = np.arange(len(self.members))
        cells, counts = np.unique(
            (member_index[rows] << 32 | columns)[member_index[rows] >= 0],
            return_counts=True,
        )
        family = np.repeat(np.arange(len(self.sizes)), self.sizes)[cells >> 32]
        _, term, member_counts = np.unique(
            family << 32 | cells & 0xFFFFFFFF, return_inverse=True, return_counts=True
        )
        min_counts = np.full(len(member_counts), counts.max(initial=0))
        np.minimum.at(min_counts, term, counts)
        shared = min_counts[term] * (member_counts[term] == self.sizes[family])
        residual = counts - shared
        return [
            sparse.from_cells(cells, data)
            for data in (residual * residual, residual * shared, shared * shared)
        ]

    def squares(
        self,
        matrices: list[sparse.SparseMatrix],
        term_weights: np.ndarray,
        scale: np.ndarray,
    ) -> np.ndarray:
        """Return the term-weighted squared norms of each member's residual and shared part, stacked in that order."""
        residual, cross, shared = (
            sparse.multiply(matrix, len(self.members), term_weights)
            for matrix in matrices
        )
        scales = scale[self.members]
        min_scale = self.reduce(np.minimum, scales)
        sq_norms = (
            scales**2 * residual
            + 2 * scales * (scales - min_scale) * cross
            + (scales - min_scale) ** 2 * shared
        )
        return np.stack([sq_norms, min_scale**2 * shared]).sum(axis=3)

    def balance(
        self, step: Callable, initial: np.ndarray, stiffness: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve for each member's margin offset, which equals ``stiffness`` times the sum of its family's updates.

        ``step(offset)`` returns the coefficients and their negated derivatives. Newton's method is safeguarded by
        bisection because hinge loss is not smooth. Also returns the factor by which the family damps a margin shift
        applied to all its members.
        """

        def compute_error(offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            coefficients, slopes = step(offset)
            delta = self.reduce(np.add, coefficients - initial)
            damping = 1 + stiffness * self.reduce(np.add, slopes)
            return stiffness * delta - offset, damping

        offset = np.zeros(initial.shape)
        error, damping = compute_error(offset)
        low = np.minimum(2 * error, 0)
        high = np.maximum(2 * error, 0)
        for _ in range(100):
            if not (unconverged := np.abs(error) > 1e-7).any():
                break
            newton = offset + error / damping
            offset = np.where(
                unconverged,
                np.where((low < newton) & (newton < high), newton, (low + high) / 2),
                offset,
            )
            error, damping = compute_error(offset)
            low = np.where(error > 0, offset, low)
            high = np.where(error > 0, high, offset)
        return offset, damping

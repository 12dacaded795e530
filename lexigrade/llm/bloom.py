"""A Bloom filter for 64-bit hashes, built with Spark and queried with NumPy (Bloom, 1970)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.columns import with_computed_columns
from lexigrade.llm.ragged import Ragged, powers

# 32 bits per hash gives a false positive rate of about six in a million.
BITS_PER_HASH = 32

# Cap the filter at 32 MB. Above eight million hashes, false positives increase but there are still no false negatives.
MAX_BITS = 2**28

_MULTIPLIERS = powers(8)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bit array is broadcast as 64-bit words in ``cells``."""

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hashes: str) -> "BloomFilter":
        """Build a filter from all values in the array column ``hashes``."""
        n_hashes = df.agg(F.sum(F.size(hashes))).first()[0] or 0
        n_cells = min(n_hashes * BITS_PER_HASH // 64 + 1, MAX_BITS // 64)

        def compute_bit_indices(chunk: pa.Array) -> dict:
            hash_lists = Ragged.of(chunk)
            bits = _bit_indices(
                hash_lists.values.view(np.uint64)[:, None] * _MULTIPLIERS, n_cells
            )
            return {
                "bits": pa.ListArray.from_arrays(
                    hash_lists.offsets * len(_MULTIPLIERS), bits.ravel()
                )
            }

        bits_df = with_computed_columns(
            df.select(hashes), compute_bit_indices, "bits array<bigint>", F.col(hashes)
        )
        by_cell = bits_df.select(F.explode("bits").alias("bit")).groupBy(
            F.expr("bit DIV 64").alias("cell")
        )
        cell_masks = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask")
        ).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that might be in the filter. The rest are definitely absent."""
        cells = self.cells.value
        candidate_indices = np.arange(len(hashes))
        for multiplier in _MULTIPLIERS:
            bits = _bit_indices(hashes[candidate_indices] * multiplier, len(cells))
            candidate_indices = candidate_indices[
                (cells[bits >> 6] >> (bits & 63) & 1).astype(bool)
            ]
        return candidate_indices


def _bit_indices(products: np.ndarray, n_cells: int) -> np.ndarray:
    """Map each product to a bit index by scaling its well-mixed upper 32 bits to the filter size."""
    return (products >> np.uint64(32)).astype(np.int64) * (64 * n_cells) >> 32

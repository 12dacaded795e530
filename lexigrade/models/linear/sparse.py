"""Sparse-dense matrix multiplication for a block's counts, in pure NumPy.

A sparse matrix is a list of *slabs*: rows of similar length, zero-padded to equal width and multiplied in one call.
"""

import numpy as np

SparseMatrix = list[tuple[np.ndarray, np.ndarray, np.ndarray]]
CompressedMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]

_ENTRIES_PER_SLAB = 4096
_LENGTH_GROWTH_FACTOR = 1.3


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def count_pairs(rows: np.ndarray, columns: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix counting the occurrences of each (row, column) index pair."""
    return from_cells(
        *np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    )


def from_cells(cell_keys: np.ndarray, counts: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix of ``counts`` from sorted ``cell_keys`` (row in the high 32 bits, column in the low 32)."""
    columns = downcast_counts(cell_keys & 0xFFFFFFFF)
    counts = downcast_counts(counts)
    row_ids, offsets, lengths = np.unique(
        cell_keys >> 32, return_index=True, return_counts=True
    )
    widths = np.ceil(
        _LENGTH_GROWTH_FACTOR
        ** np.ceil(np.log(lengths) / np.log(_LENGTH_GROWTH_FACTOR))
    ).astype(int)
    slabs = []
    for width in np.unique(widths):
        bucket_rows = np.flatnonzero(widths == width)
        rows_per_slab = max(1, _ENTRIES_PER_SLAB // width)
        for slab_rows in np.split(
            bucket_rows, range(rows_per_slab, len(bucket_rows), rows_per_slab)
        ):
            valid_mask = np.arange(width) < lengths[slab_rows, None]
            indices = np.where(
                valid_mask, offsets[slab_rows, None] + np.arange(width), 0
            )
            slabs.append(
                (
                    row_ids[slab_rows].astype(np.int32),
                    columns[indices],
                    counts[indices] * valid_mask,
                )
            )
    return slabs


def binarize(matrix: SparseMatrix) -> SparseMatrix:
    return [(rows, columns, counts > 0) for rows, columns, counts in matrix]


def multiply(
    matrix: SparseMatrix, n_rows: int, dense: np.ndarray, power: int = 1
) -> np.ndarray:
    """Compute ``(matrix ** power) @ dense`` along the first axis of ``dense``. Equal rows give bit-identical output."""
    dense_2d = np.ascontiguousarray(dense, np.float32).reshape(
        len(dense), int(np.prod(dense.shape[1:]))
    )
    product = np.zeros((n_rows, dense_2d.shape[1]), np.float32)
    for rows, columns, counts in matrix:
        product[rows] = np.einsum(
            "re,rew->rw",
            counts.astype(np.float32) ** power,
            dense_2d.take(columns, axis=0),
        )
    return product.reshape(n_rows, *dense.shape[1:])


def first_rows_to_dense(
    matrix: SparseMatrix, n_rows: int, n_columns: int
) -> np.ndarray:
    """Return the first ``n_rows`` rows as a dense matrix."""
    dense = np.zeros((n_rows, n_columns), np.float32)
    for rows, columns, counts in matrix:
        row_mask = rows < n_rows
        np.add.at(dense, (rows[row_mask, None], columns[row_mask]), counts[row_mask])
    return dense


def compress_matrix(dense: np.ndarray) -> CompressedMatrix:
    """Deduplicate all-zero rows and columns. Return the values and the row and column indices to restore the matrix."""
    nonzero_rows = dense.any(axis=1)
    nonzero_columns = dense.any(axis=0)
    return np.pad(dense[np.ix_(nonzero_rows, nonzero_columns)], (1, 0)), *(
        downcast_counts(np.cumsum(mask) * mask)
        for mask in (nonzero_rows, nonzero_columns)
    )


def decompress_matrix(matrix: CompressedMatrix) -> np.ndarray:
    values, rows, columns = matrix
    return values.take(columns, axis=1).take(rows, axis=0)

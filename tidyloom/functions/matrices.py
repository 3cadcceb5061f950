"""Conversions between Arrow list columns and NumPy matrices, and eigendecomposition of small symmetric matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return flatten_to_numpy(list_array).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and eigenvectors as columns whose largest-magnitude entry is positive."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    eigvals = np.maximum(eigvals[::-1], 0)
    eigvecs = eigvecs[:, ::-1]
    return eigvals, eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))]
    )

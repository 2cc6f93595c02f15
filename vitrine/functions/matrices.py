"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# At or above this width, row-wise addition is faster than an element-wise scatter-add.
_WIDE_ROW_THRESHOLD = 256


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector. The vectors must be non-null and of equal length."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive slices of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def compress_rows(vectors: pa.Array) -> pa.Array:
    """Cast each vector to float32 and losslessly compress its bytes with zstd."""
    codec = pa.Codec("zstd")
    rows = vectors.to_numpy(zero_copy_only=False)
    compressed = [
        None if row is None else codec.compress(row.astype(np.float32), asbytes=True)
        for row in rows
    ]
    return pa.array(compressed, pa.binary())


def decompress_rows(compressed: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Decompress the output of ``compress_rows`` into a matrix with one row per vector."""
    codec = pa.Codec("zstd")
    matrix = np.empty((len(compressed), dim), np.float32)
    for row, blob in zip(matrix, compressed):
        row[:] = np.frombuffer(
            codec.decompress(blob.as_buffer(), row.nbytes, asbytes=True), np.float32
        )
    return matrix


def find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is null or not found."""
    return (
        pc.index_in(values, value_set=value_set, skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def unique_with_inverse(
    indices: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of ``indices`` and the position of each input entry among them.

    Each entry is a row index below ``num_rows``, or -1. A lookup table avoids the slow argsort in ``np.unique``.
    """
    sorted_indices = np.sort(indices, axis=None)
    is_first = np.ones(len(sorted_indices), bool)
    is_first[1:] = sorted_indices[1:] != sorted_indices[:-1]
    unique_indices = sorted_indices.compress(is_first)
    lookup = np.empty(num_rows + 1, np.int64)
    lookup[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, lookup.take(indices)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_group(
    matrix: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the matrix rows for each group from 0 to ``num_groups`` - 1."""
    dim = matrix.shape[1]
    if dim >= _WIDE_ROW_THRESHOLD:
        totals = np.zeros((num_groups, dim), matrix.dtype)
        for group, row in zip(groups.tolist(), matrix):
            totals[group] += row
        return totals
    if matrix.dtype == np.float32 and dim % 2 == 0:
        # View float32 pairs as complex64 to add two values at a time with identical rounding.
        return sum_rows_by_group(
            np.ascontiguousarray(matrix).view(np.complex64), groups, num_groups
        ).view(np.float32)
    totals = np.zeros(num_groups * dim, matrix.dtype)
    np.add.at(
        totals,
        np.arange(num_groups * dim)
        .reshape(num_groups, dim)
        .take(groups, axis=0)
        .ravel(),
        matrix.ravel(),
    )
    return totals.reshape(num_groups, dim)

"""Conversions between Arrow columns of fixed-length vectors and numpy matrices, for use on executors."""

import numpy as np
import pyarrow as pa


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lists_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an ``array<double>`` column to a matrix with one row per list. Null elements become NaN."""
    values = to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column, which Spark transfers as raw bytes, much faster than arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize a matrix from a column produced by :func:`pack_matrix`."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(column), width)


def encode_sparse(
    matrix: np.ndarray, default_row: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode a matrix as two binary columns: a bitmask of entries that differ from ``default_row`` and their values."""
    mask = matrix != default_row
    offsets = np.append(0, mask.sum(axis=1).cumsum() * matrix.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix[mask].tobytes())]
    return pack_matrix(np.packbits(mask, axis=1)), pa.Array.from_buffers(
        pa.binary(), len(matrix), buffers
    )


def decode_sparse(
    bitmasks: pa.ChunkedArray, values: pa.ChunkedArray, default_row: np.ndarray
) -> np.ndarray:
    """Decode a matrix from the columns produced by :func:`encode_sparse`."""
    mask = np.unpackbits(
        unpack_matrix(bitmasks, (len(default_row) + 7) // 8, np.uint8),
        axis=1,
        count=len(default_row),
    )
    matrix = np.tile(default_row, (len(bitmasks), 1))
    matrix[mask.view(bool)] = np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), default_row.dtype
    )
    return matrix

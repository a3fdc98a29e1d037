"""Conversions between Arrow list arrays and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists of doubles to the rows of a matrix. Nulls become NaN."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.ListArray:
    """Group values into lists by `parent_indices`, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of roughly `target_bytes` each."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` of a boolean mask, bit-packing it to skip all-zero bytes."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return byte_idx[bit_idx >> 3] << 3 | bit_idx & 7


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)

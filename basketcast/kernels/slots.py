"""Bucket feature values by sorted pivots, to select values by rank without a full sort.

Slot 0 holds missing values. Slot `2 + 2i` holds the values equal to pivot i, and the odd slots hold
those below, between and above the pivots. Slot indices therefore increase with the values.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from basketcast.kernels.arrays import coalesce_batches, to_matrix

_CHUNK_BYTES = 16 << 20

_Batches = Iterator[pa.RecordBatch]


def count_slots(
    batches: _Batches, pivots: Sequence[np.ndarray], ends: Sequence[int]
) -> _Batches:
    """Yield one row per `feature`, with slot `counts` for rows before each position in `ends`."""
    counts = [
        np.zeros((len(ends), 2 * len(feature_pivots) + 2), dtype=np.int64)
        for feature_pivots in pivots
    ]
    for feature, _, slots, row_slices in _assign_slots(batches, pivots, ends):
        for slot_counts, rows in zip(counts[feature], row_slices):
            slot_counts += np.bincount(slots[rows], minlength=len(slot_counts))
    packed = [feature_counts.tobytes() for feature_counts in counts]
    yield pa.record_batch({"feature": np.arange(len(counts)), "counts": packed})


def add_counts(parts: pa.Table) -> pa.Table:
    """Sum one feature's partial counts from `count_slots`."""
    counts = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["counts"])
    return pa.table({"feature": parts["feature"][:1], "counts": [counts.tobytes()]})


def collect_slot_values(
    batches: _Batches,
    pivots: Sequence[np.ndarray],
    ends: Sequence[int],
    brackets: Sequence[np.ndarray],
) -> _Batches:
    """Yield the values in slots that have an id in `brackets`, indexed by feature, end and slot."""
    for feature, values, slots, row_slices in _assign_slots(batches, pivots, ends):
        for slot_to_bracket, rows in zip(brackets[feature], row_slices):
            bracket = slot_to_bracket.take(slots[rows])
            if (selected := np.flatnonzero(bracket >= 0)).size:
                yield pa.record_batch(
                    {"bracket": bracket[selected], "value": values[selected]}
                )


def _assign_slots(
    batches: _Batches, pivots: Sequence[np.ndarray], ends: Sequence[int]
) -> Iterator:
    """Yield chunks of each feature's values and slots, with the slice of rows before each end."""
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        chunk = chunk.sort_by("row_position")
        row_slices = [
            slice(stop) for stop in chunk["row_position"].to_numpy().searchsorted(ends)
        ]
        for feature, column in enumerate(to_matrix(chunk["features"], len(pivots)).T):
            values = np.ascontiguousarray(column)
            feature_pivots = pivots[feature]
            n_below = feature_pivots.searchsorted(values)
            slots = (
                1
                + 2 * n_below
                + (np.append(feature_pivots, np.nan).take(n_below) == values)
            )
            yield feature, values, slots * np.isfinite(values), row_slices

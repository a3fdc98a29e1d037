"""Vectorised batch inference for tree ensembles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.kernels.arrays import to_matrix


class Forest(NamedTuple):
    """Trees as flat arrays with one entry per node. Both children of a leaf point to itself."""

    column: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    # The left child of node i is at 2i and the right one at 2i + 1.
    children: np.ndarray
    value: np.ndarray
    # One entry per tree.
    roots: np.ndarray
    depths: np.ndarray


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert feature arrays to a matrix, appending a NaN column to represent absent features."""
    return np.column_stack([to_matrix(vectors, width), np.full(len(vectors), np.nan)])


def staged_margins(
    forest: Forest, features: np.ndarray, stages: list[int]
) -> np.ndarray:
    """Sum each row's leaf values over the first n trees, with one column per n in `stages`."""
    n_rows, n_features = features.shape
    # Store each feature twice, with NaN as +inf and as -inf, so a node's default direction for
    # missing values is determined by which copy it reads.
    column_major = features.T.ravel()
    values = np.concatenate(
        [np.fmin(column_major, np.inf), np.fmax(column_major, -np.inf)]
    )
    offsets = (forest.column + forest.missing_left * n_features) * n_rows

    rows, margin = np.arange(n_rows), np.zeros(n_rows)
    result = np.zeros((n_rows, len(stages)))
    tree_counts = np.array(stages)
    for tree in range(min(len(forest.roots), max(stages, default=0))):
        node = np.full(n_rows, forest.roots[tree])
        for _ in range(forest.depths[tree]):
            goes_right = values[offsets[node] + rows] >= forest.threshold[node]
            node = forest.children[2 * node + goes_right]
        margin += forest.value[node]
        result[:, tree_counts == tree + 1] = margin[:, None]
    return result

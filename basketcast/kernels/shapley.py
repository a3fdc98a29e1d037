"""Exact path-dependent Shapley values for a batch of rows under a tree ensemble.

Splits on unknown features are averaged by cover. A leaf contributes its value times one factor per
feature on its path. For a known feature, the factor is 1 if the row follows the path and 0
otherwise; for an unknown feature, it is the fraction of the cover that follows the path. The
Shapley value of this product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre
quadrature evaluates exactly.
"""

from collections.abc import Iterator

import numpy as np

from basketcast.kernels.forest import Forest

# Leaves up to this depth use a lookup table covering every possible decision pattern on their path.
MAX_LOOKUP_DEPTH = 8


def count_branch_rows(forest: Forest, features: np.ndarray) -> np.ndarray:
    """Count the rows that take each branch of each split, in the order of `children`."""
    counts = np.zeros(len(forest.children), dtype=np.int64)
    by_feature = features.T.copy()
    stack = [(root, np.arange(len(features))) for root in forest.roots]
    while stack:
        node, rows = stack.pop()
        if len(rows) and forest.children[2 * node] != node:
            right = _goes_right(forest, node, by_feature[forest.column[node], rows])
            for branch, branch_rows in enumerate(
                (rows[~right], rows[right]), start=2 * node
            ):
                counts[branch] = len(branch_rows)
                stack.append((forest.children[branch], branch_rows))
    return counts


def compute_branch_fractions(forest: Forest, counts: np.ndarray) -> np.ndarray:
    """Normalise the output of `count_branch_rows` to fractions per split.

    A split that no row reaches assigns all weight to its missing-value branch.
    """
    counts = counts.reshape(-1, 2)
    totals = counts.sum(axis=1, keepdims=True)
    missing = np.column_stack([forest.missing_left, ~forest.missing_left])
    return np.where(totals > 0, counts / np.maximum(totals, 1), missing).ravel()


def compute_expected_margin(forest: Forest, fractions: np.ndarray) -> float:
    """Return the expected margin when no feature is known."""
    empty_batch = np.empty((forest.column.max() + 1, 0))
    return sum(
        forest.value[leaf] * fractions[path].prod()
        for leaf, path, _ in _iter_leaf_paths(forest, empty_batch)
    )


def contributions(
    forest: Forest, fractions: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each row's Shapley value for each column of `features`."""
    by_feature = features.T.copy()
    result = np.zeros_like(by_feature)
    points, weights = np.polynomial.legendre.leggauss(
        forest.depths.max(initial=0) // 2 + 1
    )
    points = (points[:, None, None] + 1) / 2
    weights = weights / 2
    for leaf, path, mismatch_bits in _iter_leaf_paths(forest, by_feature):
        if len(path) <= MAX_LOOKUP_DEPTH:
            patterns = np.arange(1 << len(path))
            pattern_indices = mismatch_bits
        else:
            patterns, pattern_indices = np.unique(mismatch_bits, return_inverse=True)
        columns = np.unique(forest.column[path // 2])
        feature_mask = forest.column[path // 2] == columns[:, None]
        unknown = np.where(feature_mask, fractions[path], 1).prod(axis=1)[:, None]
        known = patterns & (feature_mask @ (1 << np.arange(len(path))))[:, None] == 0
        factors = unknown + points * (known - unknown)
        leave_one_out = factors.prod(axis=1, keepdims=True) / np.where(
            factors > 0, factors, 1
        )
        lookup = (
            forest.value[leaf]
            * (known - unknown)
            * np.tensordot(weights, leave_one_out, 1)
        )
        for column, values in zip(columns, lookup):
            result[column] += values[pattern_indices]
    return result.T


def _iter_leaf_paths(
    forest: Forest, by_feature: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf, the branches on its path, and a per-row bitmask of those not taken."""
    initial_bits = np.zeros(by_feature.shape[1], dtype=np.int64)
    stack = [(root, [], initial_bits) for root in forest.roots]
    while stack:
        node, path, mismatch_bits = stack.pop()
        if forest.children[2 * node] == node:
            yield node, np.array(path, dtype=np.intp), mismatch_bits
            continue
        right = _goes_right(forest, node, by_feature[forest.column[node]])
        for branch, not_taken in enumerate((right, ~right), start=2 * node):
            child_bits = mismatch_bits | not_taken.astype(np.int64) << len(path)
            stack.append((forest.children[branch], [*path, branch], child_bits))


def _goes_right(forest: Forest, node: int, values: np.ndarray) -> np.ndarray:
    if forest.missing_left[node]:
        return values >= forest.threshold[node]
    return ~(values < forest.threshold[node])

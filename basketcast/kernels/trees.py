"""Decision trees over binned features, with split finding from gradient histograms.

A row's gradient and hessian are stored as the real and imaginary parts of a complex number. Both
are quantised to multiples of a power of two, so their sums are exact and order-independent.

`fit` is a namespace of training settings: the fields of `BoostingParams` and `FitSpec`, the usable
feature `columns`, each feature's `cuts`, the `expected` trees and the quantisation step `unit`.
"""

from dataclasses import dataclass, field
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel above every bin index. A leaf is its own left child, so its rows stay at the leaf.
LEAF_CUT = np.iinfo(np.int16).max

# Smaller gains are floating-point noise.
MIN_SPLIT_GAIN = 1e-6

# Up to this many cut points, comparing a column with each is cheaper than per-value binary search.
MAX_LINEAR_SEARCH_CUTS = 32

NODE_TYPE = pa.struct(
    dict.fromkeys(["node_no", "column", "cut"], pa.int64())
    | dict.fromkeys(["grad_sum", "hess_sum", "node_value", "gain"], pa.float64())
)
SUMMARY_SCHEMA = pa.schema(
    {
        "best_size": pa.int64(),
        "sizes": pa.list_(pa.int64()),
        "tallies": pa.list_(pa.list_(pa.float64())),
        "nodes": pa.list_(NODE_TYPE),
    }
)


class BinStats(NamedTuple):
    """Gradient and hessian sums by node, feature and bin.

    In a histogram, `sums` covers a single bin. In a split, it covers that bin and all higher bins.
    """

    node: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    sums: np.ndarray


class Tree(NamedTuple):
    """Tree nodes in breadth-first order. The last `n_open` are still candidates for splitting.

    A row is routed to node `left + 1` if its bin for `feature` is at least `cut`, else to `left`.
    """

    number: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    sums: np.ndarray
    n_open: int

    @classmethod
    def root(cls, sums: complex = 0j) -> "Tree":
        """Create a tree with a single open root node."""
        return cls(*np.array([[1], [0], [LEAF_CUT], [0]]), np.array([sums]), 1)

    @property
    def depth(self) -> int:
        """Maximum number of splits between the root and a leaf."""
        return int(self.number[-1]).bit_length() - 1

    @property
    def open_nodes(self) -> np.ndarray:
        """Indices of the nodes still to be split. Below the root they come in sibling pairs."""
        return np.arange(len(self.number) - self.n_open, len(self.number))

    @property
    def lighter_siblings(self) -> np.ndarray:
        """Index of the node with the smaller hessian sum in each pair of open siblings."""
        left = self.open_nodes[::2]
        return left + (self.sums.imag[left + 1] < self.sums.imag[left])

    def with_siblings(
        self, smaller_hist: np.ndarray, parent_hist: np.ndarray
    ) -> np.ndarray:
        """Derive all open nodes' histograms from those of `lighter_siblings` by subtraction."""
        histogram = np.repeat(parent_hist - smaller_hist, 2, axis=0)
        histogram[self.lighter_siblings - self.open_nodes[0]] = smaller_hist
        return histogram

    def split(self, splits: BinStats) -> "Tree":
        """Apply `splits`, sorted by node, and turn the remaining open nodes into leaves."""
        children = len(self.number) + np.arange(2 * len(splits.node))
        child_fields = (
            2 * self.number[splits.node, None] + (0, 1),
            np.zeros_like(children),
            np.full_like(children, LEAF_CUT),
            children,
            np.column_stack([self.sums[splits.node] - splits.sums, splits.sums]),
        )
        new_tree = Tree(*map(np.append, self, child_fields), len(children))
        new_tree.feature[splits.node], new_tree.cut[splits.node] = (
            splits.feature,
            splits.bin,
        )
        new_tree.left[splits.node] = children[::2]
        return new_tree

    def down_to(self, depth: int) -> "Tree":
        """Return the tree truncated to `depth`, with the nodes at that depth reopened."""
        n_closed, n_nodes = self.number.searchsorted([1 << depth, 2 << depth]).tolist()
        truncated = Tree(
            *[array[:n_nodes].copy() for array in self[:-1]], n_nodes - n_closed
        )
        truncated.feature[n_closed:], truncated.cut[n_closed:] = 0, LEAF_CUT
        truncated.left[n_closed:] = truncated.open_nodes
        return truncated

    def equals(self, other: "Tree") -> bool:
        """Return whether both trees have the same splits and sums."""
        return all(map(np.array_equal, self[:-1], other[:-1]))

    def values(self, fit: SimpleNamespace) -> np.ndarray:
        """Return each node's leaf value: its contribution to the margin if it is a leaf."""
        step = _soft_threshold_gradient(self.sums, fit) / np.maximum(
            self.sums.imag + fit.reg_lambda, fit.unit
        )
        step = np.minimum(step, fit.max_delta_step or np.inf)
        return 0.0 - fit.learning_rate * np.copysign(step, self.sums.real)

    def gains(self, fit: SimpleNamespace) -> np.ndarray:
        """Return each node's split gain, or 0 for a leaf."""
        score = _structure_score(self.sums, fit)
        gain = score[self.left] + score.take(self.left + 1, mode="clip") - score
        return np.where(self.cut == LEAF_CUT, 0.0, gain)


@dataclass
class BoostingState:
    """The trees built so far for one fit, and the `Shard.tally` metrics by ensemble size."""

    fit: SimpleNamespace
    trees: list[Tree] = field(default_factory=list)
    tallies: dict[int, np.ndarray] = field(default_factory=dict)

    @property
    def needs_tally(self) -> bool:
        """Whether to evaluate metrics at the current ensemble size."""
        return bool(self.fit.patience) or len(self.trees) == self.fit.n_estimators

    @property
    def best_size(self) -> int:
        """The evaluated ensemble size with the lowest validation loss, the smallest on a tie."""
        return min(self.tallies, key=lambda size: self.tallies[size][-2], default=0)

    @property
    def finished(self) -> bool:
        """Whether all trees have been built or early stopping has triggered."""
        limit = self.best_size + self.fit.patience if self.fit.patience else np.inf
        return len(self.trees) >= min(self.fit.n_estimators, limit)

    def summary(self) -> pa.RecordBatch:
        """Return one row: the evaluated `sizes`, their `tallies`, and `nodes` up to `best_size`."""
        trees = self.trees[: self.best_size if self.fit.keep_model else 1]
        fit = self.fit
        tree_fields = [
            (*tree[:3], tree.sums, tree.values(fit), tree.gains(fit)) for tree in trees
        ]
        *split_fields, sums, value, gain = map(np.concatenate, zip(*tree_fields))
        columns = [*split_fields, sums.real.copy(), sums.imag.copy(), value, gain]
        nodes = pa.StructArray.from_arrays(columns, fields=list(NODE_TYPE))
        row = [[self.best_size], [list(self.tallies)], [list(self.tallies.values())]]
        return pa.record_batch(
            [*row, pa.ListArray.from_arrays([0, len(nodes)], nodes)], SUMMARY_SCHEMA
        )


def to_bins(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bin each value by the number of cut points at or below it. Missing values go to bin 0."""
    bins = np.zeros(features.shape, dtype=np.int16, order="F")
    for feature_bins, values, cut_points in zip(
        bins.T, np.ascontiguousarray(features.T), cuts
    ):
        if len(cut_points) > MAX_LINEAR_SEARCH_CUTS:
            feature_bins[:] = np.searchsorted(cut_points, values, side="right")
        else:
            np.add.reduce(
                values >= cut_points[:, None], dtype=np.int16, out=feature_bins
            )
        feature_bins *= np.isfinite(values)
    return bins


def find_best_splits(
    histogram: np.ndarray, first_node: int, columns: np.ndarray, fit: SimpleNamespace
) -> BinStats:
    """Return each node's valid split with the highest gain, choosing the first on a tie.

    `histogram` has one row per node, starting at `first_node`. Each row holds the node total, then
    for each feature in `columns` the sums of its `fit.n_cuts` bins, starting at bin 1.
    """
    totals = histogram[:, :1]
    sums = histogram[:, 1:]
    sizes = fit.n_cuts[columns]
    ends = np.cumsum(sizes)
    right = np.empty_like(sums)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        right[:, start:end] = sums[:, start:end][:, ::-1].cumsum(axis=1)[:, ::-1]
    left = totals - right
    gain = (
        _structure_score(left, fit)
        + _structure_score(right, fit)
        - _structure_score(totals, fit)
    )
    has_min_weight = np.minimum(left.imag, right.imag) >= max(
        fit.min_child_weight, fit.unit
    )
    is_valid = (
        (sums.imag > 0) & has_min_weight & (gain > max(fit.gamma, MIN_SPLIT_GAIN))
    )
    node_idx = np.flatnonzero(is_valid.any(axis=1))
    split_idx = (
        np.where(is_valid, gain, 0)[node_idx].argmax(axis=1)
        if node_idx.size
        else node_idx
    )
    column_idx = np.searchsorted(ends, split_idx, side="right")
    bin_idx = split_idx - (ends - sizes)[column_idx] + 1
    return BinStats(
        first_node + node_idx, columns[column_idx], bin_idx, right[node_idx, split_idx]
    )


def _soft_threshold_gradient(sums: np.ndarray, fit: SimpleNamespace) -> np.ndarray:
    return np.maximum(np.abs(sums.real) - fit.reg_alpha, 0)


def _structure_score(sums: np.ndarray, fit: SimpleNamespace) -> np.ndarray:
    return np.square(_soft_threshold_gradient(sums, fit)) / np.maximum(
        sums.imag + fit.reg_lambda, fit.unit
    )

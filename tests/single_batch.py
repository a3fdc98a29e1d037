"""In-memory reference boosting with its own split search, to verify distributed aggregation."""

from collections.abc import Iterator, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from basketcast.kernels.arrays import rank_within_groups, to_matrix
from basketcast.kernels.texts import mix64
from basketcast.kernels.trees import (
    MIN_SPLIT_GAIN,
    BinStats,
    BoostingState,
    Tree,
    _structure_score,
    to_bins,
)


class Batch:
    """Labelled, binned rows. Missing values use bin 0, whose sums are derived from node totals."""

    def __init__(
        self, position: np.ndarray, label: np.ndarray, bins: np.ndarray, cuts: list
    ):
        self.position = position
        self.label = label
        self.bins = bins
        self.slot_feature = np.repeat(
            np.arange(len(cuts)), [len(points) for points in cuts]
        )
        self.slot_bin = 1 + rank_within_groups(self.slot_feature)
        self.cell_row, feature = np.nonzero(bins)
        slot_offsets = np.searchsorted(self.slot_feature, np.arange(len(cuts))) - 1
        self.cell_slot = slot_offsets[feature] + bins[self.cell_row, feature]

    def sample(
        self, margin: np.ndarray, fit: SimpleNamespace, tree_no: int
    ) -> "Sample":
        """Subsample rows and features for one tree. Hashing makes this independent of batching."""
        rng = np.random.default_rng([fit.seed, tree_no])
        n_columns = max(int(fit.colsample_bytree * len(fit.columns)), 1)
        slot_mask = np.isin(self.slot_feature, rng.permutation(fit.columns)[:n_columns])
        salt = rng.bit_generator.random_raw()
        row_hashes = mix64(mix64(self.position.astype(np.uint64)) + salt)
        row_mask = (row_hashes >> 11 < fit.subsample * 2**53) & (
            self.position < fit.train_end
        )

        proba = 0.5 + 0.5 * np.tanh(0.5 * margin)
        scaled_weights = self._weights(fit) / fit.unit
        hessians = np.maximum(np.rint(scaled_weights * proba * (1 - proba)), 1)
        gradients = (np.rint(scaled_weights * (proba - self.label)) + 1j * hessians) * (
            row_mask * fit.unit
        )
        cells = np.flatnonzero(row_mask[self.cell_row] & slot_mask[self.cell_slot])
        rows = self.cell_row[cells]
        return Sample(self, gradients, rows, self.cell_slot[cells], gradients[rows])

    def tally(self, margin: np.ndarray, fit: SimpleNamespace) -> np.ndarray:
        """Return validation TP, FP, FN and TN, then loss and weight for training and validation."""
        is_train = self.position < fit.train_end
        predicted_positive = margin > 0
        is_positive = self.label == 1
        confusion_counts = np.bincount(
            (2 * ~predicted_positive + ~is_positive)[~is_train], minlength=4
        )
        losses = np.logaddexp(0, np.where(is_positive, -margin, margin))
        weighted_terms = (
            np.rint(self._weights(fit) / fit.unit * [losses, np.ones(len(losses))])
            * fit.unit
        )
        return np.concatenate(
            [confusion_counts, weighted_terms @ is_train, weighted_terms @ ~is_train]
        )

    def _weights(self, fit: SimpleNamespace) -> np.ndarray:
        return np.where(self.label == 1, fit.pos_weight, 1.0)


class Sample(NamedTuple):
    """A batch subsampled for one tree: per-row gradients and the cells eligible for splits."""

    batch: Batch
    gradients: np.ndarray
    cell_row: np.ndarray
    cell_slot: np.ndarray
    cell_gradients: np.ndarray

    def histogram(self, tree: Tree, node_of_row: np.ndarray) -> BinStats:
        """Sum gradients per non-empty bin of each open node, ordered by node, feature and bin."""
        n_slots = len(self.batch.slot_bin)
        last_closed = len(tree.number) - tree.n_open - 1
        # Rows in closed nodes map to an extra leading histogram row, which is dropped below.
        keys = (np.maximum(node_of_row - last_closed, 0) * n_slots)[
            self.cell_row
        ] + self.cell_slot
        is_sparse = tree.n_open * n_slots > 32 * len(keys)
        unique_keys, keys = (
            np.unique(keys, return_inverse=True) if is_sparse else (None, keys)
        )
        sums = np.zeros(
            len(unique_keys) if is_sparse else (tree.n_open + 1) * n_slots,
            dtype=complex,
        )
        np.add.at(sums, keys, self.cell_gradients)
        non_empty = np.flatnonzero(sums.imag > 0)
        node_offset, slot = np.divmod(
            unique_keys if is_sparse else non_empty, max(n_slots, 1)
        )
        first_open = np.searchsorted(node_offset, 1)
        node_offset = node_offset[first_open:]
        slot = slot[first_open:]
        sums = sums[non_empty[first_open:]]
        feature = self.batch.slot_feature[slot]
        bin_no = self.batch.slot_bin[slot]
        return BinStats(node_offset + last_closed, feature, bin_no, sums)


def grow_in_memory(
    rows: DataFrame, fits: Sequence[SimpleNamespace]
) -> Iterator[BoostingState]:
    """Train the same models as `grow_by_aggregation`, sequentially and in memory."""
    table = rows.toArrow()
    for fit in fits:
        fit_table = table.filter(table["position"].to_numpy() < fit.valid_end)
        bins = to_bins(to_matrix(fit_table["features"], len(fit.cuts)), fit.cuts)
        batch = Batch(
            fit_table["position"].to_numpy(),
            fit_table["label"].to_numpy(),
            bins,
            fit.cuts,
        )
        yield _fit_single_batch(batch, fit_table["margin"].to_numpy(), fit)


def _fit_single_batch(
    batch: Batch, margin: np.ndarray, fit: SimpleNamespace
) -> BoostingState:
    """Train a model on a single batch, so no partial histograms need to be merged."""
    state = BoostingState(fit)
    while not state.finished:
        sample = batch.sample(margin, fit, len(state.trees))
        tree = Tree.root(sample.gradients.sum())
        node = np.zeros(len(margin), dtype=np.intp)
        while tree.n_open and tree.depth < fit.max_depth:
            tree = tree.split(
                _find_best_splits(sample.histogram(tree, node), tree.sums, fit)
            )
            bins = batch.bins[np.arange(len(node)), tree.feature[node]]
            node = tree.left[node] + (bins >= tree.cut[node])
        margin = margin + tree.values(fit)[node]
        state.trees.append(tree)
        if state.needs_tally:
            state.tallies[len(state.trees)] = batch.tally(margin, fit)
    return state


def _find_best_splits(
    histogram: BinStats, totals: np.ndarray, fit: SimpleNamespace
) -> BinStats:
    """Return the valid split with the highest gain for each node, taking the first on ties."""
    node = histogram.node
    boundaries = _mark_run_boundaries(node << 32 | histogram.feature)
    prefix_sums = np.append(0, histogram.sums.cumsum())
    right = prefix_sums[boundaries][boundaries[:-1].cumsum()] - prefix_sums[:-1]
    left = totals[node] - right
    candidates = np.flatnonzero(
        np.minimum(left.imag, right.imag) >= max(fit.min_child_weight, fit.unit)
    )
    gain = (
        _structure_score(left[candidates], fit)
        + _structure_score(right[candidates], fit)
        - _structure_score(totals, fit)[node[candidates]]
    )
    best_gain = np.full(
        len(totals), np.nextafter(max(fit.gamma, MIN_SPLIT_GAIN), np.inf)
    )
    np.maximum.at(best_gain, node[candidates], gain)
    best_candidates = candidates[gain == best_gain[node[candidates]]]
    selected = best_candidates[_mark_run_boundaries(node[best_candidates])[:-1]]
    return BinStats(
        node[selected],
        histogram.feature[selected],
        histogram.bin[selected],
        right[selected],
    )


def _mark_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Mark the start of each run of equal keys, plus the position one past the end."""
    boundaries = np.ones(len(keys) + 1, dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=boundaries[1:-1])
    return boundaries

"""Size-bounded shards of a fit's rows, with bit-packed bins, and their gradient histograms.

Features with few bins, such as indicators, are packed into the same word. This reduces row size and
lets one pass over a word aggregate the bins of all its features. `fit` is the namespace described
in `trees`, after `with_bit_layout` has been applied.
"""

import math
from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from basketcast.kernels.texts import mix64
from basketcast.kernels.trees import LEAF_CUT, Tree

# Maximum number of nodes aggregated per pass, which bounds memory use for deep trees.
NODES_AT_ONCE = 128

# Up to this depth a node index fits in a byte, and scanning whole columns at every split is cheaper
# than looking up each row's split.
FULL_SCAN_LEVELS = 5


def with_bit_layout(fit: SimpleNamespace) -> SimpleNamespace:
    """Return a copy of `fit` with `cuts` replaced by per-feature cut counts, `word` and `shift`."""
    n_cuts = [len(cut_points) for cut_points in fit.cuts]
    bits = np.array([n.bit_length() for n in n_cuts], dtype=np.intp)
    capacity, used = bits.max(initial=8), []
    word, shift = np.zeros((2, len(bits)), dtype=np.intp)
    for feature in np.argsort(-bits, kind="stable"):
        word_idx = next(
            (k for k, n in enumerate(used) if n + bits[feature] <= capacity), len(used)
        )
        used += [0] * (word_idx == len(used))
        word[feature], shift[feature] = word_idx, used[word_idx]
        used[word_idx] += int(bits[feature])
    words_field = ("words", "u1" if capacity == 8 else "u2", (len(used),))
    position_field = ("position", "u4" if fit.valid_end < 1 << 32 else "i8")
    return SimpleNamespace(
        **{name: value for name, value in vars(fit).items() if name != "cuts"},
        n_cuts=np.array(n_cuts, dtype=np.intp),
        bits=bits,
        word=word,
        shift=shift,
        word_bits=used,
        record=np.dtype(
            [position_field, ("label", "i1"), ("margin", "f8"), words_field]
        ),
    )


def pack_records(
    position: np.ndarray,
    label: np.ndarray,
    margin: np.ndarray,
    bins: np.ndarray,
    fit: SimpleNamespace,
) -> np.ndarray:
    """Pack rows into the structured array that `Shard.of_records` reads."""
    records = np.zeros(len(position), fit.record)
    records["position"], records["label"], records["margin"] = position, label, margin
    words = np.asfortranarray(records["words"])
    for column, word, shift in zip(bins.T, fit.word.tolist(), fit.shift.tolist()):
        words[:, word] |= (column << shift).astype(words.dtype)
    records["words"] = words
    return records


def sample_columns(fit: SimpleNamespace, tree_no: int) -> tuple[np.ndarray, int]:
    """Return a tree's sorted candidate features and the hash salt for its row subsampling."""
    rng = np.random.default_rng([fit.seed, tree_no])
    n_columns = max(int(fit.colsample_bytree * len(fit.columns)), 1)
    columns = np.sort(rng.permutation(fit.columns)[:n_columns])
    return columns[fit.n_cuts[columns] > 0], rng.bit_generator.random_raw()


class Shard(NamedTuple):
    """Labelled rows with their current margins. `words` has shape (n_words, n_rows)."""

    position: np.ndarray
    label: np.ndarray
    margin: np.ndarray
    words: np.ndarray

    @classmethod
    def of_records(cls, records: np.ndarray) -> "Shard":
        """Build a columnar shard from packed records."""
        return cls(*[np.ascontiguousarray(records[name].T) for name in cls._fields])

    def after(self, tree: Tree, fit: SimpleNamespace) -> "Shard":
        """Return a shard with a finished tree's predictions added to the margins."""
        return self._replace(
            margin=self.margin + tree.values(fit).take(self._leaves(tree, fit))
        )

    def drawn(
        self, tree: Tree, nodes: np.ndarray, salt: int, fit: SimpleNamespace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subsampled rows that fall in `nodes`, and each row's index into `nodes`.

        Sampling is hash-based, so it does not depend on how rows are sharded.
        """
        node_slots = np.full(
            len(tree.number), len(nodes), dtype=np.min_scalar_type(len(nodes))
        )
        node_slots[nodes] = np.arange(len(nodes))
        row_slots = node_slots.take(self._leaves(tree, fit))
        rows = np.flatnonzero(row_slots < len(nodes))
        if fit.subsample < 1:
            hashes = mix64(mix64(self.position.take(rows).astype(np.uint64)) + salt)
            rows = rows.compress(hashes >> 11 < math.ceil(fit.subsample * 2**53))
        return rows, row_slots.take(rows)

    def add_gradients(
        self,
        sums: dict[int, np.ndarray],
        rows: np.ndarray,
        place: np.ndarray,
        fit: SimpleNamespace,
    ) -> None:
        """Accumulate quantised gradients and hessians, in units of `fit.unit`, into `sums`.

        Each word's histogram is indexed by word value and by the row's node index, `place`.
        """
        label = self.label.take(rows)
        gradients = np.empty(len(rows), dtype=complex)
        proba = 0.5 + 0.5 * np.tanh(0.5 * self.margin.take(rows))
        weights = _quantize_class_weights(label, fit)
        gradients.real = np.rint(weights * (proba - label))
        gradients.imag = np.maximum(np.rint(weights * proba * (1 - proba)), 1)
        for word, histogram in sums.items():
            flat_indices = (
                self.words[word].take(rows).astype(np.min_scalar_type(histogram.size))
            )
            flat_indices *= histogram.shape[1]
            flat_indices += place
            np.add.at(histogram.ravel(), flat_indices.astype(np.intp), gradients)

    def tally(self, fit: SimpleNamespace) -> np.ndarray:
        """Return validation TP, FP, FN and TN, then loss and weight for training and validation."""
        is_train = self.position < fit.train_end
        pred_pos = self.margin > 0
        actual_pos = self.label == 1
        confusion_counts = np.bincount(
            (2 * ~pred_pos + ~actual_pos)[~is_train], minlength=4
        )
        losses = np.logaddexp(0, np.where(actual_pos, -self.margin, self.margin))
        terms = (
            np.rint(
                _quantize_class_weights(self.label, fit)
                * [losses, np.ones(len(losses))]
            )
            * fit.unit
        )
        return np.concatenate([confusion_counts, terms @ is_train, terms @ ~is_train])

    def _leaves(self, tree: Tree, fit: SimpleNamespace) -> np.ndarray:
        n_rows = len(self.margin)
        word = fit.word[tree.feature]
        shift = fit.shift[tree.feature]
        mask = ((1 << fit.bits[tree.feature]) - 1 << shift).astype(self.words.dtype)
        # The largest masked word value that is routed left. At a leaf, every value is.
        max_left = np.minimum((tree.cut << shift) - 1, mask).astype(self.words.dtype)

        # Compute bottom-up the node that each row would reach if it started at this split.
        reached = {}
        full_scan = (tree.cut != LEAF_CUT) & (tree.number < 1 << FULL_SCAN_LEVELS)
        for parent in np.flatnonzero(full_scan)[::-1].tolist():
            child = int(tree.left[parent])
            left, right = (
                reached.pop(idx, np.uint8(idx)) for idx in (child, child + 1)
            )
            selected = (
                self.words[word[parent]] & mask[parent] > max_left[parent]
            ).view(np.uint8)
            right ^= left
            selected *= right
            selected ^= left
            reached[parent] = selected
        node = reached[0] if reached else np.zeros(n_rows, dtype=np.uint8)

        node = node.astype(np.intp)
        for _ in range(FULL_SCAN_LEVELS, tree.depth):
            row_words = self.words.take((word * n_rows).take(node) + np.arange(n_rows))
            node = tree.left.take(node) + (
                row_words & mask.take(node) > max_left.take(node)
            )
        return node


def build_node_histograms(
    shards: Iterable[Shard],
    tree: Tree,
    nodes: np.ndarray,
    columns: np.ndarray,
    salt: int,
    fit: SimpleNamespace,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, histograms) per batch of open nodes, laid out for `find_best_splits`.

    The shards must contain only training rows. They are streamed if all nodes fit in one batch.
    Missing values fall in bin 0, which is only included in the totals.
    """
    samples = ((shard, *shard.drawn(tree, nodes, salt, fit)) for shard in shards)
    samples = list(samples) if len(nodes) > NODES_AT_ONCE else samples
    words = set(fit.word[columns].tolist()) or {0}
    for start in range(0, len(nodes), NODES_AT_ONCE):
        n_nodes = min(NODES_AT_ONCE, len(nodes) - start)
        sums = {
            word: np.zeros((1 << fit.word_bits[word], n_nodes), complex)
            for word in words
        }
        for shard, rows, row_slots in samples:
            if n_nodes < len(nodes):
                in_batch = np.flatnonzero(
                    (row_slots >= start) & (row_slots < start + n_nodes)
                )
                rows = rows.take(in_batch)
                row_slots = row_slots.take(in_batch) - start
            shard.add_gradients(sums, rows, row_slots, fit)
        yield start, _unpack_feature_histograms(sums, columns, fit)


def _unpack_feature_histograms(
    sums: dict[int, np.ndarray], columns: np.ndarray, fit: SimpleNamespace
) -> np.ndarray:
    """Marginalise word histograms per feature, high bits first so that each step shrinks them."""
    sums = dict(sums)
    bins = {}
    selected = set(columns.tolist())
    layout = np.column_stack([np.arange(len(fit.word)), fit.word, fit.bits, fit.n_cuts])
    for feature, word, bits, n_cuts in layout[np.argsort(-fit.shift)].tolist():
        if word in sums:
            by_bin = sums[word].reshape(1 << bits, -1, sums[word].shape[1])
            if feature in selected:
                bins[feature] = np.add.reduce(by_bin[1 : 1 + n_cuts], axis=1)
            sums[word] = np.add.reduce(by_bin)
    histogram = np.concatenate(
        [sums[min(sums)], *[bins[feature] for feature in columns.tolist()]]
    )
    return np.multiply(histogram.T, fit.unit, order="C")


def _quantize_class_weights(label: np.ndarray, fit: SimpleNamespace) -> np.ndarray:
    """Return each row's class weight in units of the quantisation step `fit.unit`."""
    return (np.array([1.0, fit.pos_weight]) / fit.unit).take(
        (label == 1).view(np.uint8)
    )

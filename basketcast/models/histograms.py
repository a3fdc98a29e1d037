"""Histogram-based boosting with one Spark aggregation per tree level, shared across fits.

Rows are binned once per fold and shuffled into shards of bounded size. Shards stay cached on the
executors, with a margin for each fit on that fold. At each level, tasks emit gradient histograms
for their shards. A narrow level's histograms are small regardless of row count, so they are
collected to the driver without a shuffle. The next level then aggregates only the lower-weight
child of each split and derives its sibling by histogram subtraction. A wide level is reduced by fit
and node in a shuffle, and only the best splits are collected.

A fit runs hundreds of these jobs in sequence. They use an RDD of arrays, because a DataFrame would
repeat query planning and row conversion to Python for every job. The settings and code are
broadcast once, so each job serializes little more than its trees.
"""

import gc
import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise
from operator import add, itemgetter
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from basketcast.kernels.arrays import to_matrix
from basketcast.kernels.shards import (
    Shard,
    sample_columns,
    build_node_histograms,
    pack_records,
    with_bit_layout,
)
from basketcast.kernels.trees import (
    BinStats,
    BoostingState,
    Tree,
    find_best_splits,
    to_bins,
)
from basketcast.workspace import get_parallelism, resolve_shared_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shard checkpoint interval, in trees. Limits recomputation after an executor is lost.
TREES_PER_STORE = 20

SHARD_ROWS = 1 << 16

# Bounds on training rows per task, counting a row once per fit. The minimum is best effort.
MIN_TASK_ROWS = 1 << 16
MAX_TASK_ROWS = 3 << 20

# Stripes of consecutive rows are spread evenly over a fold's partitions by golden-ratio hashing.
STRIPE_ROWS = 256
GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2

# Maximum total histogram size, across all tasks, for a level to count as narrow.
NARROW_BYTES = 48 << 20

# Node histograms per shuffle key, and the target number of keys per reduce task.
NODES_PER_KEY = 16
KEYS_PER_TASK = 3

# A worker with more GC-tracked objects than this has loaded large modules.
GC_FREEZE_THRESHOLD = 20_000

_Fits = Sequence[SimpleNamespace]


class Level(NamedTuple):
    """A tree with open nodes to split, along with its sampled features and row-sampling salt.

    `parents` holds the histograms of the most recently split nodes, if their level was narrow.
    """

    tree: Tree
    columns: np.ndarray
    salt: int
    parents: np.ndarray | None = None

    @classmethod
    def root(cls, fit: SimpleNamespace, tree_no: int) -> "Level":
        """Create the root level of a fit's tree."""
        return cls(Tree.root(), *sample_columns(fit, tree_no))

    def can_grow(self, fit: SimpleNamespace) -> bool:
        """Return whether the tree has open nodes and has not reached `max_depth`."""
        return self.tree.n_open > 0 and self.tree.depth < fit.max_depth

    @property
    def summed_nodes(self) -> np.ndarray:
        """The open nodes whose histograms must be aggregated from the rows."""
        return (
            self.tree.open_nodes if self.parents is None else self.tree.lighter_siblings
        )

    def after(self, total: complex, cuts: BinStats, fit: SimpleNamespace) -> "Level":
        """Apply the splits and return the next level.

        `total` holds the first open node's gradient and Hessian sums, used to initialise the root.
        """
        tree = self.tree if self.tree.depth else Tree.root(total)
        return Level(
            tree.split(cuts) if fit.max_depth else tree, self.columns, self.salt
        )


_Levels = dict[int, Level]


class _TaskOps:
    """Executor-side operations on (fold's fit IDs, shard fields, margins by fit) entries.

    Trees and shards are passed as plain tuples to avoid pickling their class definitions each time.
    """

    def __init__(self, fits: _Fits):
        self.fits = fits

    def advance(
        self, entries: Iterable[tuple], trees: dict[int, tuple]
    ) -> Iterator[tuple]:
        _freeze_loaded_modules()
        for fit_ids, fields, margins in entries:
            if active_ids := margins.keys() & trees:
                shards = {k: _build_shard(fields, margins[k]) for k in active_ids}
                margins = {
                    k: shards[k].after(Tree(*trees[k]), self.fits[k]).margin
                    for k in shards
                }
                yield fit_ids, fields, margins

    def sum_up(
        self, entries: Iterable[tuple], requests: dict[int, tuple]
    ) -> Iterator[tuple]:
        _freeze_loaded_modules()
        for fit_ids, fold in groupby(entries, itemgetter(0)):
            active_ids = [fit_id for fit_id in fit_ids if fit_id in requests]
            fold = list(fold) if len(active_ids) > 1 else fold
            for fit_id in active_ids:
                (tree, *args), fit = requests[fit_id], self.fits[fit_id]
                shards = (
                    _build_shard(fields, margins[fit_id]) for _, fields, margins in fold
                )
                train_shards = (
                    shard for shard in shards if shard.position[0] < fit.train_end
                )
                for offset, sums in build_node_histograms(
                    train_shards, Tree(*tree), *args, fit
                ):
                    for start in range(0, len(sums), NODES_PER_KEY):
                        yield (fit_id, offset + start), sums[
                            start : start + NODES_PER_KEY
                        ]

    def choose(self, entry: tuple, layout: dict[int, tuple]) -> tuple:
        (fit_id, start), histogram = entry
        first_node, columns = layout[fit_id]
        cuts = find_best_splits(
            histogram, first_node + start, columns, self.fits[fit_id]
        )
        return (fit_id, start), (histogram[0, 0], *cuts)

    def measure(
        self,
        entries: Iterable[tuple],
        eval_ids: set[int],
        requests_by_depth: list[dict],
    ) -> tuple:
        """Return metric totals for the fits in `eval_ids`, then the histograms for each depth."""
        entries = list(entries) if requests_by_depth else entries
        metric_totals = _sum_by_key(
            (fit_id, _build_shard(fields, margins[fit_id]).tally(self.fits[fit_id]))
            for _, fields, margins in entries
            for fit_id in margins.keys() & eval_ids
        )
        return list(metric_totals.items()), *[
            list(self.sum_up(entries, requests)) for requests in requests_by_depth
        ]


class _CodeBundle:
    """Wrapper that pickles a value with its code and unpickles to that value.

    A plain broadcast would require the package to be installed on the executors.
    """

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def grow_by_aggregation(rows: DataFrame, fits: _Fits) -> list[BoostingState]:
    """Train all fits in shared jobs on rows of `position`, `label`, `features` and `margin`."""
    resolve_shared_root(rows.sparkSession)
    states = [BoostingState(fit) for fit in fits]
    packed = [with_bit_layout(fit) for fit in fits]
    shards = _sharded(rows, fits, packed).persist(StorageLevel.MEMORY_AND_DISK)
    steps = shards.context.broadcast(_CodeBundle(_TaskOps(packed)))
    cached_rdds = [shards]
    tree_no = 0
    precomputed = {}
    try:
        while active_ids := [
            fit_id for fit_id, state in enumerate(states) if not state.finished
        ]:
            precomputed |= _grow_speculatively(
                shards, steps, packed, {k: states[k] for k in active_ids}
            )
            trees = _grow_trees(shards, steps, packed, active_ids, tree_no, precomputed)
            for fit_id, tree in trees.items():
                states[fit_id].trees.append(tree)
            tree_no += 1
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            shards = _update_margins(shards, steps, trees).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(shards)
            if tree_no % TREES_PER_STORE == 0:
                shards.checkpoint()
            precomputed = _evaluate_and_split_roots(
                shards, steps, packed, {k: states[k] for k in active_ids}
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        steps.destroy()
    return states


def best_cuts(shards: RDD, steps: Broadcast, fits: _Fits, levels: _Levels) -> _Levels:
    """Apply the best splits to each fit's open nodes in one job, and return the next levels."""
    if _estimate_histogram_bytes(shards, fits, levels) <= NARROW_BYTES:
        return _split_on_driver(
            _sum_by_key(_partial_sums(shards, steps, levels).collect()), fits, levels
        )
    levels = {fit_id: level._replace(parents=None) for fit_id, level in levels.items()}
    return _split_on_executors(shards, steps, fits, levels)


def _estimate_histogram_bytes(shards: RDD, fits: _Fits, levels: _Levels) -> int:
    n_tasks = shards.getNumPartitions()
    fold_ranges = _allocate_fold_ranges(fits)
    n_cells = 0
    for fit_ids, (low, high) in fold_ranges.items():
        n_fold_tasks = min(math.ceil(high * n_tasks), n_tasks) - math.floor(
            low * n_tasks
        )
        for fit_id in levels.keys() & fit_ids:
            width = 1 + fits[fit_id].n_cuts[levels[fit_id].columns].sum()
            n_cells += n_fold_tasks * len(levels[fit_id].summed_nodes) * width
    return n_cells * np.dtype(complex).itemsize


def _split_on_driver(sums: dict, fits: _Fits, levels: _Levels) -> _Levels:
    next_levels = {}
    for fit_id, keys in groupby(sorted(sums), itemgetter(0)):
        level = levels[fit_id]
        histogram = np.concatenate([sums[key] for key in keys])
        if level.parents is not None:
            histogram = level.tree.with_siblings(histogram, level.parents)
        first_node = level.tree.open_nodes[0]
        cuts = find_best_splits(histogram, first_node, level.columns, fits[fit_id])
        level = level.after(histogram[0, 0], cuts, fits[fit_id])
        next_levels[fit_id] = level._replace(parents=histogram[cuts.node - first_node])
    return next_levels


def _split_on_executors(
    shards: RDD, steps: Broadcast, fits: _Fits, levels: _Levels
) -> _Levels:
    layout = {
        fit_id: (level.tree.open_nodes[0], level.columns)
        for fit_id, level in levels.items()
    }
    n_keys = sum(level.tree.n_open for level in levels.values()) / NODES_PER_KEY
    n_tasks = min(math.ceil(n_keys / KEYS_PER_TASK), shards.getNumPartitions())
    histograms_rdd = _partial_sums(shards, steps, levels).reduceByKey(add, n_tasks)
    splits_rdd = histograms_rdd.map(lambda entry: steps.value.choose(entry, layout))
    best_splits = splits_rdd.collectAsMap()
    next_levels = {}
    splits_rdd.cleanShuffleDependencies()
    for fit_id, keys in groupby(sorted(best_splits), itemgetter(0)):
        totals, *split_fields = zip(*[best_splits[key] for key in keys])
        cuts = BinStats(*map(np.concatenate, split_fields))
        next_levels[fit_id] = levels[fit_id].after(totals[0], cuts, fits[fit_id])
    return next_levels


def _grow_trees(
    shards: RDD,
    steps: Broadcast,
    fits: _Fits,
    active_ids: list[int],
    tree_no: int,
    precomputed: _Levels,
) -> dict[int, Tree]:
    roots = {
        fit_id: Level.root(fits[fit_id], tree_no)
        for fit_id in active_ids
        if fit_id not in precomputed
    }
    levels = {
        fit_id: precomputed[fit_id] for fit_id in active_ids if fit_id in precomputed
    }
    while pending := roots | {
        k: level for k, level in levels.items() if level.can_grow(fits[k])
    }:
        levels, roots = levels | best_cuts(shards, steps, fits, pending), {}
    return {fit_id: level.tree for fit_id, level in levels.items()}


def _grow_speculatively(
    shards: RDD, steps: Broadcast, fits: _Fits, states: dict[int, BoostingState]
) -> _Levels:
    """Aggregate all levels of each fit's expected tree in one job, and grow while splits match.

    Splits are still chosen from the histograms. Histograms below the first mismatch are discarded,
    and a fit skips speculation if its previous tree did not match the expected one.
    """
    levels_by_depth, precomputed = defaultdict(dict), {}
    for fit_id, state in states.items():
        fit, tree_no = fits[fit_id], len(state.trees)
        previous_matches = all(
            map(Tree.equals, state.trees[-1:], fit.expected[tree_no - 1 : tree_no])
        )
        if tree_no < len(fit.expected) and previous_matches:
            tree = fit.expected[tree_no]
            root = Level.root(fit, tree_no)
            levels_by_depth[0][fit_id] = root
            for depth in range(1, min(tree.depth + 1, fit.max_depth)):
                levels_by_depth[depth][fit_id] = root._replace(
                    tree=tree.down_to(depth), parents=np.empty(0)
                )
    levels_by_depth = list(levels_by_depth.values())
    if (
        not levels_by_depth
        or sum(
            _estimate_histogram_bytes(shards, fits, levels)
            for levels in levels_by_depth
        )
        > NARROW_BYTES
    ):
        return {}
    _, *sums = _measure(shards, steps, set(), levels_by_depth)
    matching_levels = levels_by_depth[0]
    for level_sums, next_levels in zip(sums, [*levels_by_depth[1:], {}]):
        matching_sums = {
            key: histogram
            for key, histogram in level_sums.items()
            if key[0] in matching_levels
        }
        precomputed |= _split_on_driver(matching_sums, fits, matching_levels)
        matching_levels = {
            k: precomputed[k]
            for k in next_levels
            if precomputed[k].tree.equals(next_levels[k].tree)
        }
    return precomputed


def _evaluate_and_split_roots(
    shards: RDD, steps: Broadcast, fits: _Fits, states: dict[int, BoostingState]
) -> _Levels:
    """Evaluate the fits that need metrics, splitting their next roots in the same job if possible."""
    tree_counts = {
        fit_id: len(state.trees)
        for fit_id, state in states.items()
        if state.needs_tally
    }
    if not tree_counts:
        return {}
    roots = {
        k: Level.root(fits[k], n)
        for k, n in tree_counts.items()
        if n < fits[k].n_estimators
    }
    levels_by_depth = (
        [roots]
        if roots and _estimate_histogram_bytes(shards, fits, roots) <= NARROW_BYTES
        else []
    )
    metric_totals, *sums = _measure(shards, steps, set(tree_counts), levels_by_depth)
    for fit_id, totals in metric_totals.items():
        states[fit_id].tallies[tree_counts[fit_id]] = totals
    return _split_on_driver(sums[0], fits, roots) if sums else {}


def _allocate_fold_ranges(fits: _Fits) -> dict[tuple[int, ...], tuple[float, float]]:
    """Divide [0, 1] among folds (groups of fits with the same bins) in proportion to workload."""
    folds = defaultdict(tuple)
    for fit_id, fit in enumerate(fits):
        folds[fit.train_end, fit.valid_end, fit.max_bins] += (fit_id,)
    # A validation row costs about a quarter as much as a training row.
    costs = [
        (3 * train + valid) * len(fit_ids)
        for (train, valid, _), fit_ids in folds.items()
    ]
    bounds = [end / (sum(costs) or 1) for end in accumulate(costs, initial=0)]
    return dict(zip(folds.values(), pairwise(bounds)))


def _sharded(rows: DataFrame, fits: _Fits, packed: _Fits) -> RDD:
    """Build the RDD of `_TaskOps` entries, by fold. No shard mixes training and validation rows."""
    n_train_rows = sum(fit.train_end for fit in fits)
    n_cores = get_parallelism(rows.sparkSession)
    n_waves = math.ceil(n_train_rows / (n_cores * MAX_TASK_ROWS))
    n_tasks = max(min(n_train_rows // MIN_TASK_ROWS, n_waves * n_cores), 2)
    fold_ranges = _allocate_fold_ranges(fits)
    folds = [(fit_ids, packed[fit_ids[0]]) for fit_ids in fold_ranges]
    bin_specs = [
        (fits[fit_id].cuts, packed[fit_id], fold_range)
        for (fit_id, *_), fold_range in fold_ranges.items()
    ]

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, (cuts, fit, fold_range) in enumerate(bin_specs):
                fold_batch = batch.filter(pc.less(batch["position"], fit.valid_end))
                if fold_batch.num_rows:
                    bins = to_bins(to_matrix(fold_batch["features"], len(cuts)), cuts)
                    arrays = (
                        fold_batch[name].to_numpy()
                        for name in ("position", "label", "margin")
                    )
                    yield _partition_records(
                        pack_records(*arrays, bins, fit), fold, fold_range, n_tasks
                    )

    def assemble_shards(chunks: Iterable[tuple]) -> Iterator[tuple]:
        buffers = defaultdict(bytearray)
        for _, (fold, records) in chunks:
            buffers[fold] += records
        for fold in sorted(buffers):
            fit_ids, fit = folds[fold]
            records = np.frombuffer(buffers.pop(fold), fit.record)
            is_train = records["position"] < fit.train_end
            for subset in (records.compress(is_train), records.compress(~is_train)):
                for start in range(0, len(subset), SHARD_ROWS):
                    shard = Shard.of_records(subset[start : start + SHARD_ROWS])
                    margins = dict.fromkeys(fit_ids, shard.margin)
                    yield fit_ids, tuple(shard._replace(margin=None)), margins

    chunks_df = rows.mapInArrow(
        bin_and_partition, "task bigint, fold bigint, records binary"
    )
    keyed_rdd = chunks_df.rdd.map(lambda row: (row[0], row[1:]))
    return keyed_rdd.partitionBy(n_tasks, int).mapPartitions(assemble_shards)


def _partition_records(
    records: np.ndarray, fold: int, fold_range: tuple[float, float], n_tasks: int
) -> pa.RecordBatch:
    """Distribute a fold's records across the partitions covered by `fold_range`."""
    hashes = np.interp(
        records["position"] // STRIPE_ROWS * GOLDEN_RATIO_CONJUGATE % 1,
        (0, 1),
        fold_range,
    )
    partition_ids = (hashes * n_tasks).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    chunks = [chunk.tobytes() for chunk in np.split(records.take(order), starts[1:])]
    return pa.record_batch(
        {"task": unique_ids, "fold": np.full(len(unique_ids), fold), "records": chunks}
    )


def _build_shard(fields: tuple, margin: np.ndarray) -> Shard:
    return Shard(*fields)._replace(margin=margin)


def _update_margins(shards: RDD, steps: Broadcast, trees: dict[int, Tree]) -> RDD:
    """Update each fit's margins with its new tree, and drop the shards of finished fits."""
    tree_tuples = {fit_id: tuple(tree) for fit_id, tree in trees.items()}
    return shards.mapPartitions(
        lambda entries: steps.value.advance(entries, tree_tuples)
    )


def _partial_sums(shards: RDD, steps: Broadcast, levels: _Levels) -> RDD:
    """Return per-partition histograms, keyed by fit ID and offset into `summed_nodes`."""
    requests = _build_histogram_requests(levels)
    return shards.mapPartitions(lambda entries: steps.value.sum_up(entries, requests))


def _measure(
    shards: RDD, steps: Broadcast, eval_ids: set[int], levels_by_depth: list[_Levels]
) -> list:
    """Aggregate metrics for the fits in `eval_ids` and histograms for narrow levels in one job."""
    requests = list(map(_build_histogram_requests, levels_by_depth))
    partials_rdd = shards.mapPartitions(
        lambda entries: [steps.value.measure(entries, eval_ids, requests)]
    )
    return [
        _sum_by_key(chain.from_iterable(parts))
        for parts in zip(*partials_rdd.collect())
    ]


def _build_histogram_requests(levels: _Levels) -> dict[int, tuple]:
    return {
        fit_id: (tuple(level.tree), level.summed_nodes, level.columns, level.salt)
        for fit_id, level in levels.items()
    }


def _sum_by_key(entries: Iterable[tuple]) -> dict:
    totals = {}
    for key, sums in entries:
        totals[key] = totals[key] + sums if key in totals else sums
    return totals


def _freeze_loaded_modules() -> None:
    """Exclude a worker's long-lived objects from the garbage collection after every task.

    With pandas and PyArrow loaded, scanning these objects takes longer than aggregating a level.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()

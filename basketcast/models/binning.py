"""Cut points for quantile (approximately equal-frequency) binning of features."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from basketcast.functions.numeric import finite_or_null
from basketcast.kernels.arrays import to_matrix
from basketcast.kernels.slots import add_counts, count_slots, collect_slot_values
from basketcast.operators.columns import stack_entries
from basketcast.workspace import get_parallelism, create_small_frame

# Target sample size for pivots, reduced if rows * features * cutoffs would exceed MAX_PIVOT_VALUES.
PIVOT_ROWS = 16_384
MAX_PIVOT_VALUES = 1 << 22

_COUNTS_SCHEMA = "feature bigint, counts binary"


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int = 256, accuracy: int = 10_000
) -> DataFrame:
    """Compute `n_bins - 1` approximate quantiles per column in one pass using mergeable sketches.

    Each cut point is a value from the column, with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = expr(
        f"array({', '.join(f'{k / n_bins}d' for k in range(1, n_bins))})"
    )
    sketches = {
        name: {
            "cuts": percentile_approx(finite_or_null(name), probabilities, accuracy),
            "n_values": count(finite_or_null(name)),
        }
        for name in columns
    }
    cuts = df.agg(stack_entries("feature", sketches))
    cuts = cuts.select(
        "feature", posexplode("cuts").alias("cut_no", "cut_value"), "n_values"
    )
    return cuts.withColumn("cut_no", col("cut_no") + 1)


def compute_split_points(
    df: DataFrame, width: int, train_ends: Sequence[int], max_bins: int
) -> list[list[np.ndarray]]:
    """Compute candidate tree splits per feature from the rows before each cutoff in `train_ends`.

    Low-cardinality features can split at every distinct value, and others at their exact quantiles.
    Splits are rank-based, so outliers do not shift other splits and partitioning has no effect. A
    feature with missing values also gets a split at its minimum to separate them from the rest.

    To avoid a global sort, values are counted in histogram slots between sampled pivots. The counts
    identify the slot of each target rank, and only the values in those slots are shuffled.
    """
    if not width:
        return [[] for _ in train_ends]
    df = df.select("row_position", "features").coalesce(
        get_parallelism(df.sparkSession)
    )
    pivots = _sample_pivots(df, width, train_ends)
    partial_counts = df.mapInArrow(
        lambda batches: count_slots(batches, pivots, train_ends), _COUNTS_SCHEMA
    )
    total_counts = dict(
        partial_counts.groupBy("feature")
        .applyInArrow(add_counts, _COUNTS_SCHEMA)
        .collect()
    )

    # `candidates` maps (end, feature) to {value: has_target_rank}, with -inf for missing values.
    candidates = defaultdict(dict)
    maybe_low_cardinality = {}
    bracket_ids = []
    brackets = []
    for feature, feature_pivots in enumerate(pivots):
        counts = np.frombuffer(total_counts[feature], np.int64).reshape(
            len(train_ends), -1
        )
        bracket_ids.append(np.full(counts.shape, -1, dtype=np.int32))
        for end, slot_counts, slot_to_bracket in zip(
            train_ends, counts, bracket_ids[feature]
        ):
            use_all_slots = maybe_low_cardinality[end, feature] = (
                np.count_nonzero(slot_counts) <= max_bins
            )
            ranks = _ranks_by_slot(slot_counts, end, max_bins)
            for slot in (
                np.flatnonzero(slot_counts).tolist() if use_all_slots else ranks
            ):
                if slot % 2:
                    slot_to_bracket[slot] = len(brackets)
                    brackets.append((len(brackets), end, feature, ranks.get(slot, [])))
                else:
                    candidates[end, feature][
                        feature_pivots[slot // 2 - 1] if slot else -np.inf
                    ] = (slot in ranks)
    if brackets:
        bracket_values = df.mapInArrow(
            lambda batches: collect_slot_values(
                batches, pivots, train_ends, bracket_ids
            ),
            "bracket int, value double",
        )
        for end, feature, value, has_target_rank in _select_by_rank(
            bracket_values, brackets, max_bins + 1
        ).collect():
            candidates[end, feature][value] = has_target_rank

    def select_splits(end: int, feature: int) -> np.ndarray:
        feature_candidates = candidates[end, feature]
        is_low_cardinality = (
            maybe_low_cardinality[end, feature] and len(feature_candidates) <= max_bins
        )
        return np.array(
            [
                value + 0.0
                for value in sorted(feature_candidates)[1:]
                if is_low_cardinality or feature_candidates[value]
            ]
        )

    return [
        [select_splits(end, feature) for feature in range(width)] for end in train_ends
    ]


def _sample_pivots(
    df: DataFrame, width: int, train_ends: Sequence[int]
) -> list[np.ndarray]:
    """Return per-feature pivots from a bounded sample. They affect performance, not the result."""
    sample_size = min(PIVOT_ROWS, MAX_PIVOT_VALUES // (width * len(train_ends)) + 1)
    sampled_df = df.filter(
        pmod(xxhash64("row_position"), lit(max(*train_ends, 1))) < sample_size
    )
    sampled_df = sampled_df.filter(col("row_position") < max(train_ends)).select(
        "features"
    )
    sample = to_matrix(sampled_df.toArrow()["features"], width)
    return [np.unique(values[np.isfinite(values)]) for values in sample.T]


def _ranks_by_slot(counts: np.ndarray, end: int, max_bins: int) -> dict[int, list[int]]:
    """Return the within-slot ranks of the quantiles and the minimum value, keyed by slot."""
    step = max(end, 1) / (max_bins - 1)
    candidate_ranks = np.floor(np.arange(max_bins - 1) * step).astype(np.int64)[
        :, None
    ] + (-1, 0, 1)
    is_quantile = np.ceil(candidate_ranks / step) < np.minimum(
        np.ceil((candidate_ranks + 1) / step), max_bins - 1
    )
    ranks = np.union1d(candidate_ranks[is_quantile], counts[:1])
    slot_ends = counts.cumsum()
    ranks = ranks[(ranks >= 0) & (ranks < slot_ends[-1])]
    slot_ranks = {}
    for rank, slot in zip(
        ranks.tolist(), slot_ends.searchsorted(ranks, side="right").tolist()
    ):
        slot_ranks.setdefault(slot, []).append(
            rank - int(slot_ends[slot] - counts[slot])
        )
    return slot_ranks


def _select_by_rank(
    bracket_values: DataFrame, brackets: Sequence[tuple], n_lowest: int
) -> DataFrame:
    """Return each bracket's values at the target ranks and its `n_lowest` smallest distinct values."""
    schema = "bracket int, train_end bigint, feature int, ranks array<bigint>"
    target_ranks = broadcast(
        create_small_frame(bracket_values.sparkSession, brackets, schema)
    )
    bracket_window = Window.partitionBy("bracket").orderBy("value")
    value_counts = (
        bracket_values.repartition("bracket").groupBy("bracket", "value").count()
    )
    value_counts = value_counts.withColumns(
        {
            "stop": F.sum("count").over(bracket_window),
            "place": row_number().over(bracket_window),
        }
    )
    has_target_rank = expr(
        "exists(ranks, rank -> rank between stop - count and stop - 1)"
    )
    selected_df = value_counts.join(target_ranks, "bracket").filter(
        has_target_rank | (col("place") <= n_lowest)
    )
    return selected_df.select("train_end", "feature", "value", has_target_rank)

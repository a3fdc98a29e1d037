"""Explain session scores as per-feature contributions (SHAP values)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from basketcast.functions.numeric import ZERO_TOLERANCE, snap_to_zero
from basketcast.kernels import shapley
from basketcast.kernels.arrays import from_matrix
from basketcast.kernels.forest import Forest, to_padded_matrix
from basketcast.models.ensemble import TreeEnsemble
from basketcast.models.stored import with_raw_features


def explain_scores(
    sessions_df: DataFrame,
    background_df: DataFrame,
    model: TreeEnsemble,
    features: Sequence[str],
) -> DataFrame:
    """Add `base_margin`, `margin` and the per-feature `contributions` that sum to their difference.

    A contribution is a feature's exact Shapley value (Lundberg et al., 2020). A split on a feature
    outside the coalition averages its branches, weighted by their row counts in `background_df`.
    `features` sets the order of the model's features and is stored in the `contributions` metadata.
    """
    forest = model.compile(features)
    n_features = len(features)
    fractions = _compute_branch_fractions(
        with_raw_features(background_df, features), forest, n_features
    )

    @arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        values = shapley.contributions(
            forest, fractions, to_padded_matrix(vectors, n_features)
        )
        return from_matrix(
            np.where(np.abs(values) < ZERO_TOLERANCE, 0.0, values)[:, :n_features]
        )

    return with_raw_features(sessions_df, features).select(
        *sessions_df.columns,
        snap_to_zero(
            lit(float(shapley.compute_expected_margin(forest, fractions)))
        ).alias("base_margin"),
        snap_to_zero(model.margin(col("features"), features)).alias("margin"),
        compute_contributions("features").alias(
            "contributions", metadata={"names": list(features)}
        ),
    )


def _compute_branch_fractions(
    features_df: DataFrame, forest: Forest, n_features: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(forest.children), dtype=np.int64)
        for batch in batches:
            counts += shapley.count_branch_rows(
                forest, to_padded_matrix(batch["features"], n_features)
            )
        yield pa.record_batch({"side": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = features_df.select("features").mapInArrow(
        count_partition, "side bigint, n bigint"
    )
    # Safe to collect: the result has at most two rows per model node.
    branches, totals = partial_counts_df.groupBy("side").sum("n").toArrow().columns
    counts = np.zeros(len(forest.children), dtype=np.int64)
    counts[branches.to_numpy()] = totals.to_numpy()
    return shapley.compute_branch_fractions(forest, counts)

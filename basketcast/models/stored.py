"""Load and apply models that score raw sessions without imputation or scaling.

These models use measures, seasonal features and one-hot indicators named `<factor>_<level>`. Each
split has a default direction for missing values, so no fitted cleaning state is required.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, expr, lit, posexplode

from basketcast.functions.metrics import f1_score, is_labelled, log_loss
from basketcast.functions.numeric import finite_or_null, sigmoid
from basketcast.models.ensemble import RAW_FEATURE_SET, TreeEnsemble, collect_nodes
from basketcast.operators.categories import (
    MAX_INDICATORS,
    CategoryEncoder,
    clean_labels,
    stack_levels,
)
from basketcast.operators.columns import add_columns_without_pushdown, stack_entries
from basketcast.operators.evaluation import DEFAULT_THRESHOLD, confusion_counts
from basketcast.operators.features import add_seasonality
from basketcast.schema import FACTORS, LABEL, MEASURES, SEASONAL_COLUMNS
from basketcast.workspace import collect_bounded, create_small_frame


def load_models(nodes: DataFrame) -> dict[int, TreeEnsemble]:
    """Load all models from a node table in ascending `model_id` order."""
    groups = collect_nodes(nodes).groupby("model_id")
    return {
        int(model_id): _validate_model(TreeEnsemble.of_table(group))
        for model_id, group in groups
    }


def load_latest_model(nodes: DataFrame) -> tuple[int, TreeEnsemble]:
    """Load only the model with the highest `model_id`."""
    model_id = nodes.agg(F.max("model_id")).first()[0]
    if model_id is None:
        raise ValueError("no model is stored")
    return model_id, load_models(nodes.filter(col("model_id") == model_id))[model_id]


def get_raw_feature_names(sessions: DataFrame) -> list[str]:
    """Return the names of the measures, seasonal features and one indicator per observed level."""
    factors_df = sessions.select(*FACTORS).distinct()
    encoder = CategoryEncoder().fit(clean_labels(factors_df, FACTORS))
    return [*MEASURES, *SEASONAL_COLUMNS, *encoder.indicators]


def get_raw_feature_names_before(
    sessions: DataFrame, cutoffs: Sequence[int]
) -> list[list[str]]:
    """Compute `get_raw_feature_names` for the rows before each `row_position` cutoff, in one pass."""
    history_df = clean_labels(
        sessions.filter(col("row_position") < max(cutoffs)), FACTORS
    )
    levels = history_df.select("row_position", stack_levels()).groupBy(
        "factor", "level_value"
    )
    error_context = (
        f"levels to encode in {', '.join(FACTORS)}; is one of them an identifier?"
    )
    first_seen = collect_bounded(
        levels.agg(F.min("row_position")).dropna(), MAX_INDICATORS, error_context
    )
    first_seen.sort(key=lambda row: (FACTORS.index(row.factor), row.level_value))
    return [
        [
            *MEASURES,
            *SEASONAL_COLUMNS,
            *[f"{name}_{level}" for name, level, pos in first_seen if pos < cutoff],
        ]
        for cutoff in cutoffs
    ]


def with_raw_features(sessions: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Clean the categorical columns and add a `features` array. Unknown features are null."""
    vector = array(*map(_raw_feature_column, feature_names)).cast("array<double>")
    seasonal_df = add_seasonality(clean_labels(sessions, FACTORS))
    return add_columns_without_pushdown(seasonal_df, {"features": vector}).drop(
        *SEASONAL_COLUMNS
    )


def score_sessions(sessions: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `purchase_proba` to raw sessions without a shuffle. Supports streaming DataFrames."""
    probability = sigmoid(
        _validate_model(model).margin(col("features"), model.features)
    )
    features_df = with_raw_features(sessions, model.features)
    return features_df.withColumn("purchase_proba", probability).drop("features")


def score_with_models(
    sessions: DataFrame, models: Mapping[int, TreeEnsemble]
) -> DataFrame:
    """Compute `purchase_proba` in a single pass, returning one row per session and `model_id`."""
    feature_names = _collect_feature_names(models)
    scores = {
        model_id: {
            "purchase_proba": sigmoid(model.margin(col("features"), feature_names))
        }
        for model_id, model in models.items()
    }
    scored_df = with_raw_features(sessions, feature_names).select(
        "*", stack_entries("model_id", scores)
    )
    return scored_df.withColumn("model_id", col("model_id").cast("bigint")).drop(
        "features"
    )


def compute_learning_curves(
    sessions: DataFrame, models: Mapping[int, TreeEnsemble], eval_interval: int = 10
) -> DataFrame:
    """Evaluate each model on labelled sessions every `eval_interval` trees and at its full size.

    Each tree is traversed once, and the cumulative margin is recorded at each evaluation point.
    """
    feature_names, eval_points, margins = _collect_feature_names(models), [], []
    for model_id, model in models.items():
        stages = [*range(eval_interval, model.n_trees, eval_interval), model.n_trees]
        eval_points += [(model_id, n_trees) for n_trees in stages]
        margins.append(model.staged_margins(col("features"), feature_names, stages))
    features_df = with_raw_features(sessions.filter(is_labelled()), feature_names)
    margins_df = features_df.select(
        LABEL, posexplode(concat(*margins)).alias("stage", "margin")
    )
    probability = sigmoid(col("margin"))
    metrics_df = margins_df.groupBy("stage").agg(
        count("*").alias("n_rows"),
        *confusion_counts(margins_df, probability >= DEFAULT_THRESHOLD),
        avg(log_loss(probability)).alias("log_loss"),
    )
    stage_rows = [(stage, *point) for stage, point in enumerate(eval_points)]
    stages = create_small_frame(
        sessions.sparkSession, stage_rows, "stage int, model_id bigint, n_trees int"
    )
    count_cols = ["n_rows", "tp", "fp", "fn"]
    curves_df = stages.join(metrics_df, "stage", "left").fillna(0, count_cols)
    return curves_df.select(
        "model_id", "n_trees", *count_cols, "log_loss", f1_score().alias("f1")
    )


def _validate_model(model: TreeEnsemble) -> TreeEnsemble:
    if model.space != RAW_FEATURE_SET:
        raise ValueError(
            "this model needs cleaned and scaled features; load it as a PurchaseModel"
        )
    return model


def _collect_feature_names(models: Mapping[int, TreeEnsemble]) -> list[str]:
    if not models:
        raise ValueError("no model is stored")
    return sorted(
        {name for model in models.values() for name in _validate_model(model).features}
    )


def _raw_feature_column(name: str) -> Column:
    if name in MEASURES or name in SEASONAL_COLUMNS:
        return finite_or_null(name)
    for factor in FACTORS:
        if name.startswith(f"{factor}_"):
            return (expr(factor) == name.removeprefix(f"{factor}_")).cast("double")
    return lit(None)

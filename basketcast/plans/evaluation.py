"""Cross-validation folds, class weight and evaluation of the precomputed training scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketcast.functions.metrics import f1_score, precision_score, recall_score
from basketcast.operators import evaluation
from basketcast.operators.folds import (
    N_FOLDS,
    TimeSeriesFolds,
    compute_class_balance,
    index_by_time,
)
from basketcast.schema import LABEL
from basketcast.sources.tables import read_table


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Index the labelled sessions in time order and assign their validation folds."""
    sessions = _read_with_folds(spark, data_dir, n_folds)
    return sessions.selectExpr("row_position", "id", "day_index", "fold as valid_fold")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers and non-buyers, and compute the positive class weight that balances them."""
    return compute_class_balance(read_table(spark, data_dir, "train_sessions"))


def f1_by_fold(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Evaluate the scores on each time-series fold, with the mean and standard deviation of F1."""
    scores = read_table(spark, data_dir, "train_scores")
    return evaluation.evaluate_folds(
        _read_with_folds(spark, data_dir, n_folds), scores, n_folds
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each threshold for all, campaign and regular sessions."""
    is_campaign = col("campaign_period")
    sweep = evaluation.sweep_thresholds(
        read_scored_train(spark, data_dir, "campaign_period"), ["campaign_period"]
    )
    segment_counts = evaluation.aggregate_by_segment(
        sweep, {"all": lit(True), "campaign": is_campaign, "regular": ~is_campaign}
    )
    return segment_counts.select(
        "segment",
        col("step").alias("threshold_pct"),
        "tp",
        "fp",
        "fn",
        "tn",
        precision_score().alias("precision_score"),
        recall_score().alias("recall_score"),
        f1_score().alias("f1"),
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the decision threshold with the highest F1."""
    tuned = evaluation.tune_threshold(read_scored_train(spark, data_dir))
    return tuned.select("threshold", "f1", "n_rows")


def threshold_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune the threshold each day on all earlier days, and compare it with the 0.5 baseline."""
    return evaluation.evaluate_walk_forward(
        read_scored_train(spark, data_dir, "day_index")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual purchases per score band to detect overestimated revenue."""
    return evaluation.compute_calibration(
        read_scored_train(spark, data_dir, "price", "discount")
    )


def read_scored_train(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the labelled training sessions that have a finite score, including the given columns."""
    sessions = read_table(spark, data_dir, "train_sessions")
    return evaluation.join_scores(
        sessions, read_table(spark, data_dir, "train_scores"), columns
    )


def _read_with_folds(spark: SparkSession, data_dir: str, n_folds: int) -> DataFrame:
    sessions = read_table(spark, data_dir, "train_sessions").select(
        "id", "day_index", LABEL
    )
    indexed = index_by_time(sessions)
    return indexed.withColumn(
        "fold", TimeSeriesFolds(indexed.count(), n_folds).valid_fold()
    )

"""Summaries of logged hyperparameter searches and feature subset trials."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.models.parameters import TUNED_PARAMETERS
from basketcast.operators import trials
from basketcast.sources import exports
from basketcast.sources.tables import read_table
from basketcast.workspace import materialize, new_result_folder


def trial_history_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the fold scores of every logged trial, and export them as `trial_history`."""
    trial_log = read_table(spark, data_dir, "search_trials").dropDuplicates(
        ["trial_id"]
    )
    columns = [
        "trial_id",
        "study_id",
        *TUNED_PARAMETERS,
        "is_complete",
        "f1_mean",
        "f1_std",
    ]
    history = materialize(trials.with_fold_summary(trial_log).select(columns))
    output = output or new_result_folder(spark, "trial_history_export")
    exports.write_trial_history(history, output, keys=["study_id", "trial_id"])
    return history


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters of the best completed trial in each logged search."""
    return trials.best_trials(read_table(spark, data_dir, "search_trials"))


def subset_scores_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each run's completed subset trials, and export them in rank order as `subset_scores`."""
    ranked = trials.rank_subsets(read_table(spark, data_dir, "subset_trials"))
    output = output or new_result_folder(spark, "subset_scores_export")
    exports.write_subset_scores(ranked, output, keys=["run_id"])
    return ranked.select(
        "subset_id", "run_id", "n_features", "f1_mean", "f1_std", "subset_rank"
    )


def best_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature names to train on for each run's best subset size."""
    subset_trials = read_table(spark, data_dir, "subset_trials")
    return trials.best_subsets(subset_trials, stored_model_importance(spark, data_dir))


def stored_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each stored model by their mean gain per split."""
    return trials.gain_ranking(read_table(spark, data_dir, "model_nodes"))

"""CSV exports for downstream consumers.

Each export is a fixed-name subdirectory of the output directory, containing part files with headers.
Sorted exports are globally ordered across part files. A rerun overwrites only that export.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, collect_set

from basketcast.models.parameters import TUNED_PARAMETERS
from basketcast.sources.files import Folder

# Standard CSV: embedded quotes are doubled and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a DataFrame as CSV to `<output_dir>/<name>`."""
    _csv_writer(df).csv((Folder(df.sparkSession, output_dir) / name).own())


def write_trial_history(
    trials: DataFrame, output_dir: str, keys: Sequence[str] = ()
) -> None:
    """Write each trial's keys, its ten hyperparameters and its `f1_mean` aliased as `value`."""
    history = trials.select(*keys, *TUNED_PARAMETERS, col("f1_mean").alias("value"))
    write_csv(history, output_dir, "trial_history")


def write_importance(ranking: DataFrame, output_dir: str) -> None:
    """Write feature importances in descending order."""
    sorted_df = ranking.orderBy("feature_rank").select("feature", "importance")
    write_csv(sorted_df, output_dir, "feature_importance")


def write_subset_scores(
    subsets: DataFrame, output_dir: str, keys: Sequence[str] = ()
) -> None:
    """Write the score for each feature subset size, sorted by rank within `keys`."""
    sorted_df = subsets.orderBy(*keys, "subset_rank")
    write_csv(
        sorted_df.select(*keys, "n_features", "f1_mean", "f1_std"),
        output_dir,
        "subset_scores",
    )


def write_submission(predictions: DataFrame, output_dir: str) -> None:
    """Write two prediction exports: labels only, and labels with probabilities."""
    label = col("purchase_prediction")
    probability = col("purchase_proba")
    write_csv(predictions.select("id", label.alias("Purchase")), output_dir, "labels")
    probabilities_df = predictions.select(
        "id",
        probability.alias("Purchase_Probability"),
        label.alias("Purchase_Prediction"),
    )
    write_csv(probabilities_df, output_dir, "probabilities")


def write_target_list(targets: DataFrame, output_dir: str) -> None:
    """Write all columns of a target list, sorted by rank."""
    write_csv(targets.orderBy("target_rank"), output_dir, "target_list")


def write_partitioned_lists(
    df: DataFrame,
    output_dir: str,
    name: str,
    key_col: str,
    rank_col: str,
    expected_keys: Sequence[int] = (),
) -> None:
    """Write one short ranked list per `key_col` partition, leaving other partitions unchanged.

    Any of the `expected_keys` with no rows gets an empty partition, so no stale data remains.
    """
    path = (Folder(df.sparkSession, output_dir) / name).own()
    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, rank_col)
    writer = _csv_writer(sorted_df).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(key_col).csv(path)
    if expected_keys:
        written_keys = (
            df.filter(col(key_col).isin(*expected_keys))
            .agg(collect_set(key_col))
            .first()[0]
        )
        for missing_key in set(expected_keys) - set(written_keys):
            _csv_writer(df.drop(key_col).limit(0)).csv(
                f"{path}/{key_col}={missing_key:d}"
            )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**CSV_OPTIONS).mode("overwrite")

"""Data quality checks on raw sessions: ranges, missing values, spellings and train/test drift."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import quality
from basketcast.sources.tables import (
    summarize_session_tables,
    read_train_and_test,
    read_table,
    union_datasets,
    write_table,
)
from basketcast.workspace import new_result_folder


def validate_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the values outside their documented range, per dataset and column.

    Invalid rows are written to `<dataset>_quarantine` with the names of their failing columns.
    Valid rows are written unchanged to `<dataset>_checked`. A missing value is not a violation.
    """
    output = output or new_result_folder(spark, "validate_sessions")
    violation_counts = []
    for dataset in ("train", "test"):
        sessions = read_table(spark, data_dir, f"{dataset}_sessions")
        valid_rows, invalid_rows = quality.split_violations(sessions)
        write_table(invalid_rows, output, f"{dataset}_quarantine")
        write_table(valid_rows, output, f"{dataset}_checked")
        violation_counts.append(quality.count_violations(sessions))
    return union_datasets(*violation_counts)


def session_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every training column except `id`: type, missing count, cardinality and range."""
    return quality.profile_columns(read_table(spark, data_dir, "train_sessions"))


def campaign_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's campaign flag from its day and compare it with the recorded flag."""
    checked = quality.check_campaign_flag(read_train_and_test(spark, data_dir))
    return checked.select(
        "dataset", "id", "day_index", "recorded", "derived", "campaign_period", "status"
    )


def feature_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mismatches in feature columns or value ranges between train and test sessions."""
    return quality.compare_feature_coverage(
        read_table(spark, data_dir, "train_sessions"),
        read_table(spark, data_dir, "test_sessions"),
    )


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category to its cleaned value to reveal spellings the cleaning rules miss."""
    return quality.audit_spellings(read_train_and_test(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality to detect duplicate ids and too many categories to encode."""
    return summarize_session_tables(spark, data_dir, quality.estimate_distinct)

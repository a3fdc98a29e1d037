"""Preprocessing and feature engineering steps, each exposed as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from basketcast.models.binning import compute_quantile_cuts
from basketcast.operators import categories
from basketcast.operators.columns import feature_array, select_columns
from basketcast.operators.features import (
    INTERACTING_INDICATORS,
    add_seasonality,
    build_interaction_features,
)
from basketcast.operators.scaling import RangeScaler
from basketcast.schema import FACTORS, MEASURES, SEASONAL_COLUMNS
from basketcast.sources.tables import (
    read_train_and_test,
    read_table,
    union_datasets,
    write_table,
)
from basketcast.workspace import new_result_folder


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the string columns of the training sessions and correct misspelt labels."""
    train = read_table(spark, data_dir, "train_sessions")
    return categories.clean_labels(train.select("id", "session_id", *FACTORS))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each categorical column with its mode and count imputed values per row."""
    cleaned = _read_cleaned_factors(spark, data_dir, "train")
    modes = categories.fit_modes(cleaned)
    null_flags = [
        isnull(name).cast("int") for name, mode in modes.items() if mode is not None
    ]
    return categories.fill_modes(
        cleaned.withColumn("n_filled", sum(null_flags, lit(0))), modes
    )


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the indicator columns produced by one-hot encoding and write them to `vocabulary`."""
    vocabulary = categories.build_vocabulary(
        _read_cleaned_factors(spark, data_dir, "train")
    )
    return write_table(
        vocabulary,
        output or new_result_folder(spark, "one_hot_vocabulary"),
        "vocabulary",
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of train and test with an encoder fitted on train.

    Writes `train_encoded` and `test_encoded` with one column per indicator. The result packs the
    indicators into an array, and `n_unseen` counts each row's categories not seen in training.
    """
    output = output or new_result_folder(spark, "one_hot_encode")
    encoder = categories.CategoryEncoder().fit(
        _read_cleaned_factors(spark, data_dir, "train")
    )
    tables = []
    for dataset in ("train", "test"):
        cleaned = _read_cleaned_factors(spark, data_dir, dataset)
        encoded = encoder.transform(
            cleaned.withColumn("n_unseen", encoder.count_unseen())
        )
        tables.append(write_table(encoded, output, f"{dataset}_encoded"))
    indicators = (
        feature_array(encoder.indicators).cast("array<int>").alias("indicators")
    )
    return union_datasets(*tables).select("dataset", "id", indicators, "n_unseen")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric columns of train and test with a scaler fitted on train."""
    scaler = RangeScaler().fit(read_table(spark, data_dir, "train_sessions"))
    return scaler.transform(
        read_train_and_test(spark, data_dir).select("dataset", "id", *MEASURES)
    )


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekly and daily cyclical encodings, the campaign effect and the seasonality score."""
    cleaned = categories.clean_labels(read_table(spark, data_dir, "train_sessions"))
    seasonal = add_seasonality(cleaned)
    return seasonal.select(
        "id", *[name for name in SEASONAL_COLUMNS if name in seasonal.columns]
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratio and product features for train and test from scaled, unimputed values."""
    scaler = RangeScaler().fit(read_table(spark, data_dir, "train_sessions"))
    train = _read_cleaned_factors(spark, data_dir, "train")
    encoder = categories.CategoryEncoder(only=INTERACTING_INDICATORS).fit(train)
    cleaned = categories.clean_labels(read_train_and_test(spark, data_dir), FACTORS)
    prepared = encoder.transform(scaler.transform(cleaned))
    features = build_interaction_features(prepared)
    return select_columns(prepared.withColumns(features), ["dataset", "id", *features])


def feature_quantile_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 256
) -> DataFrame:
    """Compute the cut points that split each numeric column into roughly equal-frequency bins."""
    return compute_quantile_cuts(
        read_table(spark, data_dir, "train_sessions"), MEASURES, n_bins
    )


def _read_cleaned_factors(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    sessions = read_table(spark, data_dir, f"{dataset}_sessions")
    return categories.clean_labels(sessions.select("id", *FACTORS))

"""KNN imputation of missing measures, and evaluation of the imputation error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, try_element_at

from basketcast.operators import imputation
from basketcast.operators.imputation import N_NEIGHBOURS
from basketcast.operators.neighbours import SimilaritySpec
from basketcast.schema import MEASURES
from basketcast.sources.tables import read_table

# Approximation factor: a region is searched only if it could contain a donor this many times closer
# than the current k-th nearest donor.
APPROXIMATE_SLACK = 4.0


def impute_knn(spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS) -> DataFrame:
    """Impute missing values with the distance-weighted mean of the k nearest training sessions."""
    train = _read_measures(spark, data_dir, "train_sessions")
    return imputation.KnnImputer(k=k).fit(train).transform(train)


def impute_knn_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBOURS,
    slack: float = APPROXIMATE_SLACK,
) -> DataFrame:
    """Return an approximate KNN fill value per missing cell, for tables too large for exact search.

    The k-th donor's distance is at most `slack` times that of the exact search. `slack=math.inf`
    drops this guarantee and makes the cost linear in the row count.
    """
    train = _read_measures(spark, data_dir, "train_sessions")
    return imputation.compute_fill_values(
        train, SimilaritySpec(MEASURES), k, slack
    ).select(
        "id",
        "column_name",
        col("neighbours.donor_id").alias("donor_ids"),
        try_element_at("neighbours.distance", lit(-1)).alias("max_distance"),
        "filled_value",
    )


def impute_knn_by_day(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return a fill value per missing cell from same-day donors, so days can be cleaned independently."""
    train = _read_measures(spark, data_dir, "train_sessions")
    fill_values = imputation.compute_fill_values(
        train, SimilaritySpec(MEASURES, within=["day_index"]), k
    )
    return fill_values.select(
        "id", "column_name", size("neighbours").alias("n_donors"), "filled_value"
    )


def knn_donor_list(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """List the donor training sessions and their weights for each missing value in the test set."""
    train, test = (
        _read_measures(spark, data_dir, name)
        for name in ("train_sessions", "test_sessions")
    )
    missing_cells = imputation.find_donors(test, train, SimilaritySpec(MEASURES), k)
    weighted = missing_cells.withColumn(
        "weights", imputation.donor_weights(col("neighbours"))
    )
    donors = weighted.selectExpr("*", "posexplode(neighbours) as (place, donor)")
    return donors.selectExpr(
        "id",
        "column_name",
        "place + 1 as donor_rank",
        "donor.*",
        "weights[place] as weight",
    )


def imputation_error_by_k(
    spark: SparkSession,
    data_dir: str,
    column: str = "price",
    neighbour_counts: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute the leave-one-out imputation error on the known values of `column`, to tune k."""
    train = _read_measures(spark, data_dir, "train_sessions")
    return imputation.compute_holdout_errors(
        train, SimilaritySpec(MEASURES), column, neighbour_counts
    )


def _read_measures(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("id", *MEASURES)

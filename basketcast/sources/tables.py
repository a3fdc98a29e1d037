"""Read and write Parquet tables stored under a common directory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketcast.schema import SESSION_COLUMNS
from basketcast.sources.files import Folder
from basketcast.workspace import get_parallelism

SESSION_TABLES = ("train_sessions", "test_sessions", "session_feed")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing. See `repartition_small_scan`."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Larger scans are not shuffled."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def read_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test sessions into one DataFrame. See `union_datasets`."""
    return union_datasets(
        read_table(spark, data_dir, "train_sessions"),
        read_table(spark, data_dir, "test_sessions"),
    )


def union_datasets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test by name with a leading `dataset` column. Missing columns are null."""
    return train.select(lit("train").alias("dataset"), "*").unionByName(
        test.select(lit("test").alias("dataset"), "*"), allowMissingColumns=True
    )


def summarize_session_tables(
    spark: SparkSession, data_dir: str, summarize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarize the session columns of train, test and feed separately, tagged by `table_name`."""
    summaries = []
    for name in SESSION_TABLES:
        df = read_table(spark, data_dir, name)
        summary = summarize_fn(
            df.select([col for col in SESSION_COLUMNS if col in df.columns])
        )
        summaries.append(summary.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, summaries)


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `<output_dir>/<name>.parquet`, overwriting any previous result, and read it back."""
    path = (Folder(df.sparkSession, output_dir) / f"{name}.parquet").own()
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)

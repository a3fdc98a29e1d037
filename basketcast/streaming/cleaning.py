"""Streaming session cleaning and incremental updates of the cleaning statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from basketcast.functions.numeric import finite_or_null
from basketcast.operators import categories
from basketcast.operators.columns import stack_entries
from basketcast.operators.features import add_seasonality
from basketcast.operators.scaling import RangeScaler, RangeScalerModel
from basketcast.schema import FACTORS, KEYS, MEASURES, SEASONAL_COLUMNS
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table
from basketcast.streaming import runner
from basketcast.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from basketcast.workspace import create_small_frame


def start_cleaning(
    feed: DataFrame,
    train: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Clean each delivery using the modes and ranges of `train` and append it to `features`.

    The modes and ranges are fitted on the first run and persisted, so scaling is consistent across
    restarts. Numeric nulls are not imputed, as that would need a nearest-neighbour search per batch.
    """

    def fit_statistics() -> dict:
        modes = categories.fit_modes(categories.clean_labels(train, FACTORS))
        return {"modes": modes, "ranges": RangeScaler().fit(train)["ranges"]}

    train_stats = folder.json_once("fitted.json", fit_statistics)
    seasonal_df = add_seasonality(categories.clean_labels(feed))
    imputed_df = categories.fill_modes(seasonal_df, train_stats["modes"])
    scaled_df = RangeScalerModel(ranges=train_stats["ranges"]).transform(imputed_df)
    cleaned_df = scaled_df.select(
        "feed_id", *KEYS, *FACTORS, *MEASURES, *SEASONAL_COLUMNS
    )
    return runner.start_parquet_sink(cleaned_df, folder, "features", trigger)


def stream_clean_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all feed deliveries, cleaned using statistics fitted on the training sessions."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_clean_sessions")
    start_cleaning(
        feed, read_table(spark, data_dir, "train_sessions"), folder
    ).awaitTermination()
    return (folder / "features").rows()


def start_cleaning_state(
    feed: DataFrame,
    history: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain running level counts, ranges and sums. `history` is read only on the first run."""
    (folder / "history").store_once(_aggregate_statistics(history))
    return runner.for_each_batch(
        _aggregate_statistics(feed), folder, _feed_state_table(folder).upsert, trigger
    )


def read_cleaning_state(folder: Folder) -> DataFrame:
    """Return the current range and mean per measure, and the cardinality and mode per factor."""
    partial_stats = (
        (folder / "history").rows().unionByName(_feed_state_table(folder).read())
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_values", "n_missing")]
    range_aggs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    level_stats = partial_stats.groupBy("column_name", "level_value").agg(
        *count_aggs, *range_aggs, F.sum("sum_value").alias("sum_value")
    )
    column_stats = level_stats.groupBy("column_name").agg(
        *count_aggs,
        *range_aggs,
        try_divide(F.sum("sum_value"), F.sum("n_values")).alias("mean_value"),
        count("level_value").alias("n_levels"),
        categories.most_frequent_level("n_values").alias("mode_value"),
    )
    column_names_df = create_small_frame(
        folder.spark, zip([*MEASURES, *FACTORS]), "column_name string"
    )
    state = column_names_df.join(column_stats, "column_name", "left").fillna(
        0, ["n_values", "n_missing", "n_levels"]
    )
    return state.withColumn(
        "n_levels", when(col("column_name").isin(*FACTORS), col("n_levels"))
    )


def stream_cleaning_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cleaning statistics over the training sessions and all feed deliveries combined."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_cleaning_state")
    history = read_table(spark, data_dir, "train_sessions")
    start_cleaning_state(feed, history, folder).awaitTermination()
    return read_cleaning_state(folder)


def _feed_state_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder / "feed", ["column_name", "level_value"])


def _aggregate_statistics(sessions: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates: one row per measure and one per factor level."""
    null_col = lit(None)
    entries = {
        name: {"level_value": null_col, "number": finite_or_null(name)}
        for name in MEASURES
    }
    entries |= {
        name: {"level_value": col(name), "number": null_col} for name in FACTORS
    }
    n_non_null = count("level_value") + count("number")
    unpivoted_df = categories.clean_labels(sessions, FACTORS).select(
        stack_entries("column_name", entries)
    )
    return unpivoted_df.groupBy("column_name", "level_value").agg(
        n_non_null.alias("n_values"),
        (count("*") - n_non_null).alias("n_missing"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.sum("number").alias("sum_value"),
    )

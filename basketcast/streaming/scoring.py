"""Streaming jobs that score sessions and incrementally update the target list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from basketcast.models.ensemble import TreeEnsemble
from basketcast.models.stored import load_latest_model, score_sessions
from basketcast.operators import targeting
from basketcast.operators.evaluation import DEFAULT_THRESHOLD, with_prediction
from basketcast.operators.targeting import LIST_SIZE, VALUE_DECIMALS
from basketcast.operators.versions import RECENCY_ORDER, get_latest_deliveries
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table
from basketcast.streaming import runner
from basketcast.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from basketcast.workspace import materialize

# Size of the stored ranking, as a multiple of the target list size.
TOP_N_BUFFER_FACTOR = 2

_RANKING_COLUMNS = ["id", "feed_id", "purchase_proba", "expected_value"]


def predict_deliveries(
    feed_df: DataFrame, model_id: int, model: TreeEnsemble
) -> DataFrame:
    """Score and label each delivery independently. Accepts a streaming or batch DataFrame."""
    predictions_df = with_prediction(score_sessions(feed_df, model), DEFAULT_THRESHOLD)
    return predictions_df.selectExpr(
        "feed_id",
        "id",
        f"bigint({model_id}) as model_id",
        "purchase_proba",
        "purchase_prediction",
    )


def start_scoring(
    feed_df: DataFrame,
    nodes_df: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score each delivery with the latest model in `nodes_df` and append it to `predictions`."""
    predictions_df = predict_deliveries(feed_df, *load_latest_model(nodes_df))
    return runner.start_parquet_sink(predictions_df, folder, "predictions", trigger)


def stream_score_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score and label every delivery in the feed using the latest stored model."""
    feed_df, folder = runner.replay_feed(
        spark, data_dir, output, "stream_score_sessions"
    )
    start_scoring(
        feed_df, read_table(spark, data_dir, "model_nodes"), folder
    ).awaitTermination()
    return (folder / "predictions").rows()


def start_top_buyers(
    feed_df: DataFrame,
    model: TreeEnsemble,
    folder: Folder,
    size: int = LIST_SIZE,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Write a new ranking of the top sessions by expected value after each micro-batch.

    A correction can evict a session from the list and restore one evicted earlier, so every
    session's value is stored. A batch normally reads only its own rows and the previous ranking.
    It falls back to a full recompute when corrections have exhausted that ranking's buffer.
    """
    scored_df = targeting.with_expected_value(score_sessions(feed_df, model))
    latest_df = get_latest_deliveries(
        scored_df.select("id", *RECENCY_ORDER, "purchase_proba", "expected_value")
    )
    values_table = KeyedTable(folder / "values", ["id"])

    def update_ranking(updates_df: DataFrame, batch_id: int) -> None:
        values_table.upsert(updates_df, batch_id)
        previous = folder / f"rankings/batch={batch_id - 1}"
        ranking_df = (
            _merge_ranking_changes(previous.rows(), updates_df, size)
            if previous.is_done()
            else None
        )
        if ranking_df is None or ranking_df.count() < size:
            ranking_df = _rank_top_candidates(values_table.read(), size)
        (folder / f"rankings/batch={batch_id}").store_once(ranking_df)

    return runner.for_each_batch(
        latest_df.select(_RANKING_COLUMNS), folder, update_ranking, trigger
    )


def read_top_buyers(folder: Folder, size: int = LIST_SIZE) -> DataFrame:
    """Return the target list as of the last completed micro-batch."""
    _, latest = (folder / "rankings").finished_parts("batch")[-1]
    return (
        latest.rows()
        .filter(col("target_rank") <= size)
        .select("target_rank", *_RANKING_COLUMNS)
    )


def stream_top_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = LIST_SIZE
) -> DataFrame:
    """Return the feed's top sessions by expected value, using each session's latest delivery."""
    feed_df, folder = runner.replay_feed(spark, data_dir, output, "stream_top_buyers")
    _, model = load_latest_model(read_table(spark, data_dir, "model_nodes"))
    start_top_buyers(feed_df, model, folder, size).awaitTermination()
    return read_top_buyers(folder, size)


def _rank_top_candidates(scored_df: DataFrame, size: int) -> DataFrame:
    return targeting.target_list(scored_df, TOP_N_BUFFER_FACTOR * size, VALUE_DECIMALS)


def _merge_ranking_changes(
    previous_df: DataFrame, updates_df: DataFrame, size: int
) -> DataFrame:
    """Merge updates into the previous ranking, keeping only the ranks known to be correct.

    Sessions in neither DataFrame ranked below the previous last row and have not changed. A marker
    row with that row's old values is therefore the cutoff above which the merged ranking is exact.
    """
    marker_df = (
        previous_df.orderBy(desc("target_rank")).limit(1).select(_RANKING_COLUMNS)
    )
    sessions_df = (
        previous_df.join(updates_df, "id", "anti")
        .select(_RANKING_COLUMNS)
        .union(updates_df)
    )
    candidates_df = sessions_df.unionByName(
        marker_df.withColumn("is_marker", lit(True)), allowMissingColumns=True
    )
    merged_df = materialize(_rank_top_candidates(candidates_df, size))
    cutoff = merged_df.filter("is_marker").first()
    exact_df = (
        merged_df
        if cutoff is None
        else merged_df.filter(col("target_rank") < cutoff.target_rank)
    )
    return exact_df.drop("is_marker")

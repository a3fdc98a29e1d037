"""Streaming monitors for feed duplicates, data quality and model performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from basketcast.functions.metrics import is_labelled
from basketcast.functions.numeric import any_missing, finite_or_null, total
from basketcast.operators.categories import clean_labels, count_levels
from basketcast.operators.columns import nullify_non_finite, stack_entries
from basketcast.operators.evaluation import ThresholdGrid, tune_threshold
from basketcast.operators.lookup import can_broadcast, salted_join
from basketcast.schema import FACTORS, LABEL, MEASURES, SESSION_COLUMNS
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table
from basketcast.streaming import runner
from basketcast.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from basketcast.workspace import materialize, new_result_folder

LATENESS_THRESHOLD = "interval 1 hour"

# Salt buckets per join key, used when the known levels are too many to broadcast.
LEVEL_SALTS = 32

_COUNT_KEYS = ["day_index", LABEL, "purchase_proba"]


def start_duplicate_audit(
    feed: DataFrame, folder: Folder, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Track daily delivery counts and the first-seen date of each id and each distinct row.

    A day's duplicate count is its deliveries minus its first occurrences. This is independent of
    processing order, since an out-of-order delivery just moves the first-seen date back. Rows are
    stored as SHA-256 hashes.
    """
    received_date = to_date("received_at")
    # Add zero to normalize -0.0 to 0.0 before serializing.
    hash_cols = [
        (F.col(col) + 0).alias(col) if col in MEASURES else col
        for col in SESSION_COLUMNS
    ]
    keys = {
        "day": received_date.cast("string"),
        "id": F.col("id").cast("string"),
        "row": sha2(to_json(struct(*hash_cols)), 256),
    }
    occurrences = nullify_non_finite(feed).select(
        received_date.alias("day"),
        stack_entries("kind", {kind: {"key": key} for kind, key in keys.items()}),
    )
    first_seen_df = occurrences.groupBy("kind", "key").agg(
        F.min("day").alias("received_date"), count("*").alias("n_seen")
    )
    return runner.for_each_batch(
        first_seen_df, folder, _first_seen_table(folder).upsert, trigger
    )


def read_duplicate_audit(folder: Folder) -> DataFrame:
    """Return the number of deliveries, duplicate rows and duplicate ids per arrival date."""
    kind = F.col("kind")
    n_rows = total(when(kind == "day", F.col("n_seen")))
    return (
        _first_seen_table(folder)
        .read()
        .groupBy("received_date")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - count_if(kind == "row")).alias("duplicate_rows"),
            (n_rows - count_if(kind == "id")).alias("duplicate_ids"),
        )
    )


def stream_duplicate_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and count duplicate rows and duplicate ids per arrival date."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_duplicate_audit")
    start_duplicate_audit(feed, folder).awaitTermination()
    return read_duplicate_audit(folder)


def get_hourly_quality_table(folder: Folder) -> KeyedTable:
    """Return the table that `start_hourly_quality` maintains in `folder`."""
    return KeyedTable(folder / "hours", ["hour_start"])


def start_hourly_quality(
    feed: DataFrame,
    train: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count late, incomplete, unseen-level and unlabelled deliveries per `updated_at` hour."""
    train_levels = count_levels(clean_labels(train, FACTORS)).dropna()
    known_levels = (folder / "known_levels").store_once(train_levels).rows()
    hour_start = expr(
        "timestampadd(hour, hour(updated_at), cast(date(updated_at) as timestamp_ntz))"
    )
    flagged_df = _flag_unseen_levels(clean_labels(feed, FACTORS), known_levels)
    hourly_counts = flagged_df.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("n_rows"),
        count_if(expr(f"received_at > updated_at + {LATENESS_THRESHOLD}")).alias(
            "n_late"
        ),
        count_if(any_missing(MEASURES)).alias("n_with_gaps"),
        count_if("unseen").alias("n_unseen"),
        count_if(~is_labelled()).alias("n_unlabelled"),
    )
    return runner.for_each_batch(
        hourly_counts, folder, get_hourly_quality_table(folder).upsert, trigger
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly counts of deliveries that are late or have missing values or unseen levels."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_hourly_quality")
    train = read_table(spark, data_dir, "train_sessions")
    start_hourly_quality(feed, train, folder).awaitTermination()
    return get_hourly_quality_table(folder).read()


def get_threshold_table(folder: Folder) -> KeyedTable:
    """Return the table that `start_threshold_monitor` maintains in `folder`."""
    return KeyedTable(folder / "days", ["day_index"])


def start_threshold_monitor(
    sessions: DataFrame,
    scores: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Match labels to scores in any arrival order and retune the threshold for the affected days.

    The streams are unioned and aggregated by id rather than joined, so state is one row per id
    regardless of duplicate sessions or scores. The only other state is counts per day, label and
    threshold, so the data read per batch does not grow with the number of sessions.
    """
    labels = sessions.filter(is_labelled()).select("id", LABEL, "day_index").dropna()
    valid_scores = scores.select(
        "id", finite_or_null("purchase_proba").alias("purchase_proba")
    ).dropna()
    events = labels.unionByName(valid_scores, allowMissingColumns=True)
    totals_by_id = events.groupBy("id").agg(
        *[F.max(name).alias(name) for name in _COUNT_KEYS],
        count(LABEL).alias("copies"),
        count("purchase_proba").alias("n_scores"),
    )
    counts_table = KeyedTable(folder / "counts", _COUNT_KEYS)

    def update_thresholds(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(_count_new_matches(batch_df))

        def read_affected_counts() -> DataFrame:
            return counts_table.read().join(new_counts, "day_index", "left_semi")

        combined_counts = (
            read_affected_counts().unionByName(new_counts)
            if counts_table.versions()
            else new_counts
        )
        counts_table.upsert(
            combined_counts.groupBy(_COUNT_KEYS).agg(F.sum("copies").alias("copies")),
            batch_id,
        )
        get_threshold_table(folder).upsert(
            tune_threshold(read_affected_counts(), ["day_index"]), batch_id
        )

    stream = totals_by_id.dropna().unionByName(events, allowMissingColumns=True)
    return runner.for_each_batch(stream, folder, update_thresholds, trigger)


def stream_threshold_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the training sessions and their scores, and return the F1 and best threshold per day."""
    folder = Folder(
        spark, output or new_result_folder(spark, "stream_threshold_monitor")
    )
    streams = [
        runner.replay_table(read_table(spark, data_dir, name), folder / name, sort_cols)
        for name, sort_cols in (
            ("train_sessions", ["day_index", "id"]),
            ("train_scores", ["id"]),
        )
    ]
    start_threshold_monitor(*streams, folder).awaitTermination()
    return (
        get_threshold_table(folder)
        .read()
        .selectExpr(
            "day_index",
            "n_rows",
            "n_buyers",
            "default_f1",
            "threshold",
            "f1 as best_f1",
        )
    )


def _count_new_matches(
    batch_df: DataFrame, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Count new label-score matches from a batch's events and the running totals of matched ids.

    For previously scored ids, only new sessions are counted. Scores are rounded down to the grid.
    """
    count_aggs = count(LABEL).alias("new_copies"), count("purchase_proba").alias(
        "new_scores"
    )
    event_counts = batch_df.filter("copies is null").groupBy("id").agg(*count_aggs)
    matched_df = batch_df.filter("copies is not null").join(event_counts, "id")
    binned_score = grid.highest_passed(F.col("purchase_proba")) / grid.scale
    n_new_matches = expr("sum(if(n_scores > new_scores, new_copies, copies)) as copies")
    return (
        matched_df.withColumn("purchase_proba", binned_score)
        .groupBy(_COUNT_KEYS)
        .agg(n_new_matches)
    )


def _first_seen_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder / "first_sightings", ["kind", "key"])


def _flag_unseen_levels(cleaned_df: DataFrame, known_levels: DataFrame) -> DataFrame:
    """Add an `unseen` flag for rows where any factor has a non-null level not in `known_levels`."""
    use_broadcast = can_broadcast(known_levels)
    has_unseen = lit(False)
    for factor in FACTORS:
        factor_levels = known_levels.filter(F.col("factor") == factor)
        lookup_df = factor_levels.selectExpr(
            f"level_value as {factor}", f"true as known_{factor}"
        )
        if use_broadcast:
            cleaned_df = cleaned_df.join(broadcast(lookup_df), factor, "left")
        else:
            cleaned_df = salted_join(
                cleaned_df, lookup_df, [factor], "feed_id", lit(LEVEL_SALTS)
            )
        has_unseen |= expr(f"{factor} is not null and known_{factor} is null")
    return cleaned_df.withColumn("unseen", has_unseen)

"""Deduplication and upserts that resolve the latest version of each session from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from basketcast.operators.columns import nullify_non_finite
from basketcast.schema import SESSION_COLUMNS
from basketcast.sources.keyed_table import KeyedTable
from basketcast.workspace import materialize

# Sort key for a session's deliveries, so a late-arriving stale version never overwrites a newer one.
RECENCY_ORDER = ("updated_at", "received_at", "feed_id")


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each id, with its total delivery count as `n_deliveries`.

    Uses an aggregation instead of a window: hot keys are partially aggregated before the shuffle,
    and it works on both streaming and batch DataFrames.
    """
    payload_columns = [
        name for name in feed.columns if name not in ("id", *RECENCY_ORDER)
    ]
    latest = feed.groupBy("id").agg(
        F.max(struct(*RECENCY_ORDER, *payload_columns)).alias("latest"),
        count("*").alias("n_deliveries"),
    )
    return latest.select("id", "latest.*", "n_deliveries")


def get_current_sessions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per id from its latest delivery, falling back to `history`.

    Only the columns of `history` are selected, so prune them first to keep the shuffle small.
    """
    combined = history.unionByName(
        feed.select(*RECENCY_ORDER, *history.columns), allowMissingColumns=True
    )
    return get_latest_deliveries(nullify_non_finite(combined)).select(history.columns)


def bootstrap_session_table(
    table: KeyedTable, history: DataFrame, feed: DataFrame
) -> None:
    """Initialize a session table from historical sessions, unless it is already initialized."""
    if not table.versions():
        sessions = nullify_non_finite(history.select(*SESSION_COLUMNS)).dropDuplicates(
            ["id"]
        )
        null_recency_columns = {
            name: lit(None).cast(feed.schema[name].dataType) for name in RECENCY_ORDER
        }
        lineage_columns = {"in_history": lit(True), "batch_no": lit(-1).cast("bigint")}
        table.upsert(
            sessions.withColumns(null_recency_columns | lineage_columns), version=0
        )


def merge_feed(table: KeyedTable, feed: DataFrame, batch_id: int = 0) -> None:
    """Atomically upsert the deliveries that are newer than the stored rows.

    Only those rows are written, with `batch_no` set to `batch_id`. The merge is idempotent:
    replaying a feed leaves the table untouched.
    """
    latest = get_latest_deliveries(
        nullify_non_finite(feed.select(*RECENCY_ORDER, *SESSION_COLUMNS))
    )
    stored = table.read([*RECENCY_ORDER, "in_history"])
    stored = stored.select("id", "in_history", struct(*RECENCY_ORDER).alias("stored"))
    new_or_updated = latest.join(stored, "id", "left").filter(
        col("stored").isNull() | (struct(*RECENCY_ORDER) > col("stored"))
    )
    in_history = coalesce("in_history", lit(False)).alias("in_history")
    batch_no = lit(batch_id).cast("bigint").alias("batch_no")
    changes = materialize(
        new_or_updated.select(*SESSION_COLUMNS, *RECENCY_ORDER, in_history, batch_no)
    )
    if not changes.isEmpty():
        table.upsert(changes, version=table.versions()[-1] + 1)

"""Incremental CSV ingestion and streaming upserts of each session's latest version."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from basketcast.functions.metrics import is_buyer
from basketcast.operators.columns import nullify_non_finite
from basketcast.operators.versions import get_latest_deliveries
from basketcast.schema import SESSION_COLUMNS
from basketcast.sources import session_csv
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table
from basketcast.streaming import runner
from basketcast.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from basketcast.workspace import materialize, new_result_folder

_LINE_COUNT_COLUMNS = ("n_lines", "n_skipped", "n_rejected", "n_loaded", "n_buyers")
_LOG_DDL = "file_name string, " + ", ".join(
    f"{name} bigint" for name in (*_LINE_COUNT_COLUMNS, "min_id", "max_id")
)


def start_csv_ingest(
    landing_dir: str,
    folder: Folder,
    files_per_batch: int = 1000,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Ingest each CSV file under `landing_dir` once, parsing it according to its own header.

    Each batch adds a partition to the `sessions`, `quarantine` and `load_log` tables in `folder`.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            session_csv.parse_lines(session_csv.file_lines(batch_df)).drop("names")
        )
        tables = {
            "sessions": parsed_df.filter("status = 'loaded'").select(
                "file_name", *SESSION_COLUMNS
            ),
            "quarantine": session_csv.rejected_lines(parsed_df),
            "load_log": _build_log_entries(parsed_df),
        }
        for name, df in tables.items():
            (folder / f"{name}/batch={batch_id}").store_once(df)

    reader = folder.spark.readStream.options(**session_csv.TEXT_OPTIONS)
    text_stream = reader.option("maxFilesPerTrigger", files_per_batch).text(landing_dir)
    return runner.for_each_batch(
        session_csv.located(text_stream), folder, load_batch, trigger
    )


def read_load_log(folder: Folder) -> DataFrame:
    """Return the line counts by status, buyer count and id range for each ingested file."""
    paths = [
        partition.path for _, partition in (folder / "load_log").finished_parts("batch")
    ]
    entries = folder.spark.read.schema(_LOG_DDL).parquet(*paths)
    return entries.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS],
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage new files from the stored CSV lines, ingest them in batches and return the load log."""
    folder = Folder(spark, output or new_result_folder(spark, "stream_csv_ingest"))
    lines = read_table(spark, data_dir, "session_csv_lines")
    landing_folder = folder / "landing"
    manifests_folder = folder / "deliveries"
    manifest_paths = [
        partition.path for _, partition in manifests_folder.finished_parts("delivery")
    ]
    new_files = lines.select("file_name").subtract(
        spark.read.schema("file_name string").parquet(*manifest_paths)
    )
    if not manifest_paths or not new_files.isEmpty():
        (manifests_folder / f"delivery={len(manifest_paths)}").store_once(new_files)
    for delivery_id, manifest in manifests_folder.finished_parts("delivery"):
        delivery_lines = lines.join(manifest.rows(), "file_name", "left_semi")
        latest_folder = (landing_folder / str(delivery_id)).fill_once(
            partial(session_csv.lay_out_files, delivery_lines)
        )
    files_per_batch = max(
        math.ceil(len(latest_folder.names()) / runner.REPLAY_BATCHES), 1
    )
    start_csv_ingest(landing_folder.path, folder, files_per_batch).awaitTermination()
    return read_load_log(folder)


def get_session_table(folder: Folder) -> KeyedTable:
    """Return the table that `start_session_upsert` maintains in `folder`."""
    return KeyedTable(folder / "sessions", ["id"])


def start_session_upsert(
    feed: DataFrame, folder: Folder, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest delivery of each session. Each batch writes only the ids it contains."""
    latest_deliveries = get_latest_deliveries(nullify_non_finite(feed))
    return runner.for_each_batch(
        latest_deliveries, folder, get_session_table(folder).upsert, trigger
    )


def stream_session_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each feed session, handling late and duplicate deliveries."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_session_upsert")
    start_session_upsert(feed, folder).awaitTermination()
    sessions = get_session_table(folder).read()
    return sessions.select(*SESSION_COLUMNS, "feed_id", "updated_at", "n_deliveries")


def _build_log_entries(parsed_df: DataFrame) -> DataFrame:
    is_loaded = col("status") == "loaded"
    n_added_headers = F.max("added_header").cast("int")
    return parsed_df.groupBy("path", "file_name").agg(
        (count("*") - n_added_headers).alias("n_lines"),
        (count_if(col("status") == "skipped") - n_added_headers).alias("n_skipped"),
        count_if(col("status") == "rejected").alias("n_rejected"),
        count_if(is_loaded).alias("n_loaded"),
        count_if(is_loaded & is_buyer()).alias("n_buyers"),
        F.min(when(is_loaded, col("id"))).alias("min_id"),
        F.max(when(is_loaded, col("id"))).alias("max_id"),
    )

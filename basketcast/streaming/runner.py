"""Helpers for starting streaming queries and replaying stored tables for backfills."""

import math
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketcast.sources.files import Folder
from basketcast.sources.tables import read_table
from basketcast.workspace import materialize, get_parallelism, new_result_folder

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

REPLAY_BATCHES = 3

# Each micro-batch gets one file per core, provided the rows per file stay within this range.
ROWS_PER_FILE_RANGE = (10_000, 5_000_000)

# State grows with the number of sessions in the feed, so it must be stored on disk. These are
# defaults; values already set on the Spark session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def replay_table(
    df: DataFrame, folder: Folder, order: Sequence[str], n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an append-only table as a stream, in the given order.

    Rows are staged as Parquet files in `folder`. Each call stages only the rows that earlier calls
    have not, so a restarted query continues with the new rows.
    """
    spark = folder.spark
    part_paths = [part.path for _, part in folder.finished_parts("part")]

    def write_replay_files(rows_df: DataFrame, path: str) -> None:
        rows_per_batch = max(rows_df.count(), 1) / n_batches
        max_files, min_files = (
            math.ceil(rows_per_batch / size) for size in ROWS_PER_FILE_RANGE
        )
        n_files = n_batches * max(min(get_parallelism(spark), max_files), min_files)
        tiebreak_df = rows_df.withColumn("_tie", monotonically_increasing_id())
        partitioned_df = tiebreak_df.repartitionByRange(n_files, *order, "_tie").drop(
            "_tie"
        )
        partitioned_df.write.parquet(path, mode="overwrite")
        part = Folder(spark, path)
        now_ms = time.time_ns() // 10**6
        for age_ms, name in enumerate(reversed(part.names())):
            part.set_modified(name, now_ms - age_ms)

    staged_df = spark.read.schema(df.schema).parquet(*part_paths)
    if not part_paths or df.count() != staged_df.count():
        new_df = materialize(df.exceptAll(staged_df)) if part_paths else df
        (folder / f"part={len(part_paths)}").fill_once(
            lambda path: write_replay_files(new_df, path)
        )
    _, latest_part = folder.finished_parts("part")[-1]
    return (
        spark.readStream.schema(df.schema)
        .options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxFilesPerTrigger=math.ceil(len(latest_part.names()) / n_batches),
        )
        .parquet(folder.path)
    )


def replay_feed(
    spark: SparkSession, data_dir: str, output: str | None, label: str
) -> tuple[DataFrame, Folder]:
    """Return the stored session feed as a stream in arrival order, and the job's output folder."""
    folder = Folder(spark, output or new_result_folder(spark, label))
    feed_df = read_table(spark, data_dir, "session_feed")
    return (
        replay_table(feed_df, folder / "arrivals", ["received_at", "feed_id"]),
        folder,
    )


def start_parquet_sink(
    stream: DataFrame, folder: Folder, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to the Parquet table `<folder>/<name>` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", (folder / name).path)
    return _start_query(writer, folder, trigger)


def for_each_batch(
    stream: DataFrame,
    folder: Folder,
    handle: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call `handle` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so `handle` must be idempotent. Each batch is
    materialized first, which also commits its state even if `handle` skips it.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handle(materialize(df), batch_id)
    )
    return _start_query(writer.outputMode("update"), folder, trigger)


def _start_query(
    writer: DataStreamWriter, folder: Folder, trigger: Trigger
) -> StreamingQuery:
    for key, default in STATE_SETTINGS.items():
        folder.spark.conf.set(key, folder.spark.conf.get(key, default))
    return writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").path
    )

"""Session ingestion from CSV exports and the feed of new and corrected sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from basketcast.operators.columns import nullify_non_finite
from basketcast.operators.versions import bootstrap_session_table, merge_feed
from basketcast.schema import LABEL, SESSION_COLUMNS
from basketcast.sources import session_csv
from basketcast.sources.exports import write_csv
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_repartitioned, read_table, write_table
from basketcast.workspace import materialize, new_folder, new_result_folder


def load_session_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw CSV exports and return the accepted rows with their file name.

    The stored lines are staged as files and then loaded like any other folder of CSV files.
    """
    staging_dir = new_folder(spark, "session_files")
    session_csv.lay_out_files(
        read_table(spark, data_dir, "session_csv_lines"), staging_dir
    )
    return load_csv_folder(
        spark, staging_dir, output or new_result_folder(spark, "load_session_csv")
    )


def load_csv_folder(
    spark: SparkSession, input_dir: str, output: str, multiline: bool = False
) -> DataFrame:
    """Load CSV files into the tables `train_sessions`, `test_sessions` and `rejected_lines`.

    Files with no label column in the header are loaded as test sessions. The load is idempotent.
    With `multiline`, quoted fields may contain line breaks.
    """
    parsed = session_csv.parse_lines(
        session_csv.read_lines(spark, input_dir, multiline)
    )
    parsed = materialize(
        parsed.withColumn("labelled", array_contains("names", LABEL)).drop("names")
    )
    loaded = parsed.filter("status = 'loaded'")
    columns = ["file_name", *SESSION_COLUMNS]
    train, test = (
        loaded.filter(condition).select(columns)
        for condition in ("labelled", "not labelled")
    )
    write_table(session_csv.rejected_lines(parsed), output, "rejected_lines")
    return write_table(train, output, "train_sessions").unionByName(
        write_table(test.drop(LABEL), output, "test_sessions"), allowMissingColumns=True
    )


def export_and_reload(sessions: DataFrame, output: str | None = None) -> DataFrame:
    """Export sessions to the CSV folder `sessions` and read them back.

    Strings round-trip exactly, including line breaks, except that null tokens such as NA become null.
    """
    spark = sessions.sparkSession
    output = output or new_result_folder(spark, "export_and_reload")
    write_csv(nullify_non_finite(sessions), output, "sessions")
    return session_csv.read_sessions(
        spark, f"{output}/sessions", LABEL in sessions.columns, output
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their location and rejection reason, for the data provider."""
    lines = session_csv.table_lines(
        read_repartitioned(spark, data_dir, "session_csv_lines")
    )
    rejected = session_csv.parse_lines(lines).filter("status = 'rejected'")
    report = rejected.select(
        "line_id", "file_name", "line_no", "reason", "column_name", "line_text"
    )
    return write_table(
        report,
        output or new_result_folder(spark, "csv_rejected_lines"),
        "rejected_lines",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, to detect schema drift."""
    lines = read_repartitioned(spark, data_dir, "session_csv_lines")
    return session_csv.infer_types(session_csv.table_lines(lines))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports without enforcing a schema, to inspect columns and values the loader rejects."""
    lines = read_repartitioned(spark, data_dir, "session_csv_lines")
    return session_csv.inferred_rows(session_csv.table_lines(lines))


def merge_session_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the training sessions, and return the stored rows.

    `merge_action` indicates whether each session was inserted, updated or kept unchanged.
    """
    folder = Folder(spark, output or new_result_folder(spark, "merge_session_feed"))
    table = KeyedTable(folder / "sessions", ["id"])
    feed = read_table(spark, data_dir, "session_feed")
    bootstrap_session_table(table, read_table(spark, data_dir, "train_sessions"), feed)
    merge_feed(table, feed)
    action = (
        when(col("feed_id").isNull(), "kept")
        .when(col("in_history"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *SESSION_COLUMNS, "feed_id", action.alias("merge_action")
    )

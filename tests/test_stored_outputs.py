"""Tests for output tables and files, including reruns and interrupted writes."""

from collections import Counter

import pytest

from basketcast.models.parameters import TUNED_PARAMETERS
from basketcast.plans import experiments, ingest, quality, targeting
from basketcast.plans.ingest_sql import INFERRED_TYPES
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table, write_table
from basketcast.workspace import create_small_frame
from tests.support import (
    SESSIONS_ARROW_SCHEMA,
    assert_same_rows,
    copy_tables,
    query_duckdb,
    read_csv,
    read_rows,
    collect_rows,
    session,
    write_rows,
)


def test_export_round_trip_preserves_line_breaks(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\n\r\nb\n",
        '\n"x",\\\n""',
        " é\r",
        "\n" + "," * 21 + "\n",
        "plain",
    ]
    rows = [
        session(id, payment_method=text, session_id=text[::-1])
        for id, text in enumerate(texts)
    ]
    write_rows(tmp_path, "sessions", rows * 2, SESSIONS_ARROW_SCHEMA)
    small_partition_spark = spark.newSession()
    small_partition_spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    reloaded_df = ingest.export_and_reload(
        read_table(small_partition_spark, str(tmp_path), "sessions")
    )
    assert_same_rows(collect_rows(reloaded_df), rows * 2)


def test_csv_scan_with_inferred_schema_preserves_non_null_counts(spark, odd_dir):
    rows = collect_rows(ingest.csv_scan(spark, odd_dir).drop("file_name"))
    non_null_counts = Counter(
        name for row in rows for name, value in row.items() if value is not None
    )
    counts_sql = (
        f"SELECT column_name, sum(n_values) FROM ({INFERRED_TYPES}) GROUP BY ALL"
    )
    assert non_null_counts == dict(
        row.values() for row in query_duckdb(odd_dir, counts_sql)
    )


def test_every_row_passes_validation_or_is_quarantined(spark, odd_dir, tmp_path):
    quality.validate_sessions(spark, odd_dir, str(tmp_path))
    quarantined = read_rows(tmp_path, "train_quarantine")
    failures_by_id = {row["id"]: row.pop("failing_columns") for row in quarantined}
    assert failures_by_id[4] == ["purchase", "discount", "day_index"]
    assert 1 not in failures_by_id and 2 not in failures_by_id
    output_rows = read_rows(tmp_path, "train_checked") + quarantined
    assert_same_rows(output_rows, read_rows(odd_dir, "train_sessions"))


def test_merge_session_feed_is_idempotent(spark, odd_dir, tmp_path):
    first_result = collect_rows(
        ingest.merge_session_feed(spark, odd_dir, str(tmp_path))
    )
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        collect_rows(ingest.merge_session_feed(spark, odd_dir, str(tmp_path))),
        first_result,
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_upserts_are_atomic_and_snapshots_preserve_data(spark, tmp_path):
    def make_updates(*rows):
        return create_small_frame(spark, rows, "key string, value long")

    table = KeyedTable(Folder(spark, tmp_path), ["key"], snapshots=2)
    table.upsert(make_updates(("a", 1), (None, 1)), 0)
    # Simulate a writer that fails just before marking its version as committed.
    make_updates(("a", 99), ("z", 99)).write.parquet(
        (table.folder / "changes/version=9").own()
    )
    assert dict(table.read().collect()) == {"a": 1, None: 1}

    table.upsert(make_updates(("a", 2)), 9)
    table.upsert(make_updates(("a", 3), ("b", None)), 10)
    table.upsert(make_updates((None, 4)), 11)
    assert table.versions() == [10, 11]
    assert dict(table.read().collect()) == {"a": 3, "b": None, None: 4}


def test_input_table_is_never_overwritten(spark, small_dir, tmp_path):
    copy_tables(small_dir, tmp_path)
    with pytest.raises(FileExistsError, match="train_sessions"):
        write_table(spark.range(1), str(tmp_path), "train_sessions")
    assert_same_rows(
        read_rows(tmp_path, "train_sessions"), read_rows(small_dir, "train_sessions")
    )


def test_prediction_files_preserve_original_ids(spark, odd_dir, tmp_path):
    rows = sorted(targeting.submission_export(spark, odd_dir, str(tmp_path)).collect())

    def read_numeric_rows(name, header):
        csv_rows = read_csv(tmp_path / name)
        assert list(csv_rows[0]) == header
        return sorted(
            tuple(float(x) if x else None for x in csv_row.values())
            for csv_row in csv_rows
        )

    assert read_numeric_rows("labels", ["id", "Purchase"]) == [
        (row[0], row[2]) for row in rows
    ]
    header = ["id", "Purchase_Probability", "Purchase_Prediction"]
    assert read_numeric_rows("probabilities", header) == [row[:3] for row in rows]


def test_experiment_exports(spark, odd_dir, tmp_path):
    trials = experiments.trial_history_export(spark, odd_dir, str(tmp_path)).collect()
    history = read_csv(tmp_path / "trial_history")
    assert list(history[0]) == ["study_id", "trial_id", *TUNED_PARAMETERS, "value"]
    f1_by_trial = {int(row["trial_id"]): float(row["value"] or 0) for row in history}
    assert f1_by_trial == {trial.trial_id: trial.f1_mean or 0 for trial in trials}

    subsets_df = experiments.subset_scores_export(spark, odd_dir, str(tmp_path))
    ranked_scores = (
        subsets_df.orderBy("run_id", "subset_rank")
        .select("run_id", "f1_mean")
        .collect()
    )
    csv_rows = read_csv(tmp_path / "subset_scores")
    assert [
        (int(row["run_id"]), float(row["f1_mean"])) for row in csv_rows
    ] == ranked_scores

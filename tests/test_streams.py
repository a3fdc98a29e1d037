"""Tests for streaming job results, including recovery from a mid-batch failure."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from basketcast.models.ensemble import NODE_SCHEMA, TreeEnsemble
from basketcast.models.parameters import BoostingParams
from basketcast.sources.files import Folder
from basketcast.streaming import (
    cleaning,
    cleaning_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    retraining,
    runner,
    scoring,
    scoring_sql,
)
from tests.support import (
    FEED_ARROW_SCHEMA,
    SESSIONS_ARROW_SCHEMA,
    assert_same_rows,
    query_duckdb,
    read_rows,
    collect_rows,
    session,
    write_rows,
)

UPSERT_STREAMS = {
    ingest.stream_csv_ingest: ingest_sql.LOAD_LOG,
    ingest.stream_session_upsert: ingest_sql.CURRENT_SESSIONS,
    cleaning.stream_cleaning_state: cleaning_sql.CLEANING_STATE,
    monitoring.stream_duplicate_audit: monitoring_sql.DAILY_DUPLICATES,
    monitoring.stream_hourly_quality: monitoring_sql.HOURLY_QUALITY,
    monitoring.stream_threshold_monitor: monitoring_sql.DAILY_THRESHOLDS,
    scoring.stream_top_buyers: scoring_sql.TOP_BUYERS,
}
APPEND_STREAMS = {
    cleaning.stream_clean_sessions: cleaning_sql.CLEANED_DELIVERIES,
    scoring.stream_score_sessions: scoring_sql.SCORED_DELIVERIES,
}


@pytest.fixture
def handled_batches(monkeypatch):
    """Make a stream fail once, after batch 1 is written but before it is committed."""
    batch_ids = []
    for_each_batch = runner.for_each_batch

    def run_with_one_failure(stream, folder, handle, trigger):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("stopped by the test")

        return for_each_batch(stream, folder, handle_and_fail, trigger)

    monkeypatch.setattr(runner, "for_each_batch", run_with_one_failure)
    return batch_ids


@pytest.mark.parametrize("job", UPSERT_STREAMS, ids=lambda job: job.__name__)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, handled_batches, job):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path))
    assert handled_batches == [0, 1, 1, 2]
    assert_same_rows(
        collect_rows(result_df), query_duckdb(odd_dir, UPSERT_STREAMS[job])
    )


@pytest.mark.parametrize("job", APPEND_STREAMS, ids=lambda job: job.__name__)
def test_restart_does_not_append_duplicates(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df), query_duckdb(odd_dir, APPEND_STREAMS[job])
    )


def test_resumed_stream_processes_new_records(spark, small_dir, tmp_path):
    feed_rows = read_rows(small_dir, "session_feed")
    feed_dir = tmp_path / "session_feed.parquet"
    feed_dir.mkdir()
    for name, chunk in (("first", feed_rows[:100]), ("second", feed_rows[100:])):
        write_rows(feed_dir, name, chunk, FEED_ARROW_SCHEMA)
        result_df = ingest.stream_session_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        collect_rows(result_df), query_duckdb(small_dir, ingest_sql.CURRENT_SESSIONS)
    )
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_resumed_csv_ingest_processes_new_files(spark, small_dir, tmp_path):
    lines_df = spark.read.parquet(f"{small_dir}/session_csv_lines.parquet")
    for split in ("train", "test"):
        split_df = lines_df.where(lines_df.file_name.startswith(split))
        split_df.write.parquet(f"{tmp_path}/session_csv_lines.parquet", mode="append")
        result_df = ingest.stream_csv_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        collect_rows(result_df), query_duckdb(small_dir, ingest_sql.LOAD_LOG)
    )


def test_landing_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    folder = Folder(spark, tmp_path / "job")
    landing_dir.mkdir()
    (landing_dir / "a b+c.csv").write_text("id,purchase\r\n1,1\r\n2,maybe\r\n")
    ingest.start_csv_ingest(str(landing_dir), folder).awaitTermination()
    (landing_dir / "later.csv").write_text("purchase,id\n0,7\n\n1,9")
    ingest.start_csv_ingest(str(landing_dir), folder).awaitTermination()

    assert sorted(map(tuple, ingest.read_load_log(folder).collect())) == [
        ("a b+c.csv", 3, 1, 1, 1, 1, 1, 1),
        ("later.csv", 4, 2, 0, 2, 1, 7, 9),
    ]
    assert sorted(row.id for row in (folder / "sessions").rows().collect()) == [1, 7, 9]
    assert [row.line_text for row in (folder / "quarantine").rows().collect()] == [
        "2,maybe"
    ]


def test_top_buyers_restores_evicted_sessions_after_updates(spark, tmp_path):
    rng = random.Random(3)
    start = datetime(2025, 5, 10)
    batches = [
        {id: 100.0 + id for id in range(12)},
        {11: 1.0, 3: 500.0} | {id: rng.uniform(1, 90) for id in range(20, 30)},
        {id: rng.uniform(1, 90) for id in (*range(3, 12), 30, 31, 32)},
    ]
    updates = [update for batch in batches for update in batch.items()]
    feed_rows = [
        session(id, price=price, discount=0)
        | dict.fromkeys(
            ["received_at", "updated_at"], start + timedelta(minutes=feed_id)
        )
        | {"feed_id": feed_id}
        for feed_id, (id, price) in enumerate(updates)
    ]
    write_rows(tmp_path, "session_feed", feed_rows, FEED_ARROW_SCHEMA)
    constant_model = TreeEnsemble(
        pd.DataFrame([(0, 1, True, None, 0.0, True, 0.0)], columns=NODE_SCHEMA.names)
    )
    feed, folder = runner.replay_feed(spark, str(tmp_path), None, "top_buyers")
    scoring.start_top_buyers(feed, constant_model, folder, size=3).awaitTermination()

    prices = {}
    for batch, updated_prices in enumerate(batches):
        prices |= updated_prices
        ranked_rows = (
            (folder / f"rankings/batch={batch}").rows().orderBy("target_rank").collect()
        )
        assert len(ranked_rows) >= 3
        assert [row.id for row in ranked_rows] == sorted(prices, key=prices.get)[::-1][
            : len(ranked_rows)
        ]


def test_challenger_is_promoted_only_when_loss_improves(
    spark, medium_dir, tmp_path, handled_batches
):
    params = BoostingParams(n_estimators=4, max_depth=3)
    data_dir = tmp_path / "tables"
    data_dir.mkdir()
    history = [*read_rows(medium_dir, "train_sessions"), session(1, day_index=999)]
    write_rows(data_dir, "train_sessions", history, SESSIONS_ARROW_SCHEMA)
    write_rows(
        data_dir,
        "session_feed",
        read_rows(medium_dir, "session_feed"),
        FEED_ARROW_SCHEMA,
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        retraining.stream_retrain_model(spark, str(data_dir), str(tmp_path), params)
    decisions_df = retraining.stream_retrain_model(
        spark, str(data_dir), str(tmp_path), params
    )
    predictions = collect_rows(spark.read.parquet(str(tmp_path / "predictions")))

    serving_model_id = 0
    assert decisions_df.count() == 3
    for decision in decisions_df.orderBy("batch_no").collect():
        assert decision.n_holdout == decision.n_new // 2 > 100
        assert decision.promoted == (decision.challenger_loss < decision.current_loss)
        serving_model_id = (
            decision.batch_no + 1 if decision.promoted else serving_model_id
        )
        used_model_ids = {
            row["model_id"] for row in predictions if row["batch"] == decision.batch_no
        }
        assert used_model_ids == {decision.serving_model} == {serving_model_id}
    feed_ids = [row["feed_id"] for row in read_rows(medium_dir, "session_feed")]
    assert sorted(row["feed_id"] for row in predictions) == sorted(feed_ids)

"""Helpers for building session rows and comparing results."""

import csv
import math
import shutil
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from basketcast.schema import SESSION_SCHEMA

SESSIONS_ARROW_SCHEMA = to_arrow_schema(SESSION_SCHEMA)
TEST_SESSIONS_ARROW_SCHEMA = SESSIONS_ARROW_SCHEMA.remove(
    SESSIONS_ARROW_SCHEMA.get_field_index("purchase")
)
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("feed_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("updated_at", pa.timestamp("us")),
        *SESSIONS_ARROW_SCHEMA,
    ]
)
SCORES_ARROW_SCHEMA = pa.schema([("id", pa.int64()), ("purchase_proba", pa.float64())])


def session(id: int, **overrides) -> dict:
    """Build a synthetic session row from typical defaults and the given field overrides."""
    return {
        "id": id,
        "session_id": f"S-{id}",
        "purchase": 0,
        "age": 30,
        "gender": 0,
        "reviews_read": 2,
        "price": 50.0,
        "discount": 10,
        "category": 1,
        "items_in_cart": 2,
        "time_of_day": "morning",
        "email_interaction": 0,
        "device_type": "Mobile",
        "payment_method": "Credit",
        "referral_source": "Ads",
        "socioeconomic_status_score": 4.5,
        "engagement_score": 3.25,
        "day_index": 10,
        "campaign_period": False,
        "pm_rs_combo": "Credit:Ads",
        "price_sine": 0.5,
        "ab_bucket": 1.0,
    } | overrides


def write_rows(data_dir: Path, name: str, rows: list[dict], schema: pa.Schema) -> None:
    """Write rows as a Parquet table in a data directory."""
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def read_rows(directory: Path | str, name: str) -> list[dict]:
    """Read a Parquet table from a data or output directory."""
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def copy_tables(source_dir: Path | str, target_dir: Path) -> None:
    """Copy the tables in a data directory so that a test can overwrite some of them."""
    for table_path in Path(source_dir).glob("*.parquet"):
        shutil.copyfile(table_path, target_dir / table_path.name)


def read_csv(export_dir: Path) -> list[dict]:
    """Read an export's part files in order using the standard library CSV reader."""
    rows = []
    for part_path in sorted(export_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame to the driver as a list of dicts."""
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: Path | str, sql: str) -> list[dict]:
    """Run SQL in an in-process DuckDB, with the directory's tables registered as views."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point values."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(ours, theirs) -> bool:
    if type(ours) is not type(theirs):
        return False
    if isinstance(ours, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


@contextmanager
def measured_work(spark):
    """Yield a metrics object whose `n_jobs` and `shuffled_bytes` are set after the block runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured work")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    metrics.n_jobs = len(job_ids)
    metrics.shuffled_bytes = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )

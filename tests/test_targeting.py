"""Example-based tests for target lists, campaign reports and their output files."""

import pytest
from pyarrow import csv

from basketcast.plans import targeting
from tests.support import (
    SCORES_ARROW_SCHEMA,
    TEST_SESSIONS_ARROW_SCHEMA,
    read_csv,
    session,
    write_rows,
)

SPECIAL_CHARS_TEXT = ' a, "b"\\\té\nc '


def write_campaign(folder, scores):
    sessions = [
        session(
            1, price=100.0, discount=10, day_index=71, device_type=SPECIAL_CHARS_TEXT
        ),
        session(2, price=50.0, discount=0, day_index=72, device_type=""),
        session(3, price=200.0, discount=50, day_index=73, device_type=None),
        session(4, price=80.0, discount=25, day_index=71),
    ]
    write_rows(folder, "test_sessions", sessions, TEST_SESSIONS_ARROW_SCHEMA)
    rows = [{"id": id, "purchase_proba": score} for id, score in scores.items()]
    write_rows(folder, "test_scores", rows, SCORES_ARROW_SCHEMA)
    return str(folder)


@pytest.fixture
def data_dir(tmp_path):
    return write_campaign(tmp_path, {1: 0.5, 2: 0.9, 3: 0.8, 99: 1.0})


@pytest.mark.parametrize(
    "size, expected",
    [(2, (2, 125, 0.625, 1.3)), (10, (4, 170, 0.85, 2.2)), (0, (0, 0, 0, 0))],
)
def test_campaign_report(spark, data_dir, size, expected):
    report_df = targeting.campaign_report(spark, data_dir, size)
    assert tuple(report_df.first()) == pytest.approx(expected)


@pytest.mark.parametrize("budget", [0, -1, float("nan")])
def test_budget_must_be_positive(spark, data_dir, budget):
    with pytest.raises(ValueError, match="budget"):
        targeting.campaign_report(spark, data_dir, budget=budget)


def test_target_list_export_round_trips_and_overwrites_previous_output(
    spark, data_dir, tmp_path
):
    targets_df = targeting.target_list_export(spark, data_dir, data_dir)
    expected = targets_df.orderBy("target_rank").toArrow()
    convert_options = csv.ConvertOptions(
        column_types=expected.schema,
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    (part_file,) = (tmp_path / "target_list").glob("*.csv")
    actual = csv.read_csv(
        part_file, None, csv.ParseOptions(newlines_in_values=True), convert_options
    )
    assert actual.to_pylist() == expected.to_pylist()

    targeting.target_list_export(spark, data_dir, data_dir, size=2)
    csv_rows = read_csv(tmp_path / "target_list")
    assert [(row["id"], row["device_type"]) for row in csv_rows] == [
        ("3", ""),
        ("1", SPECIAL_CHARS_TEXT),
    ]


def test_rerun_overwrites_only_requested_day_partitions(spark, data_dir, tmp_path):
    def read_ids_by_day():
        partition_dirs = {
            day: tmp_path / f"daily_targets/day_index={day}" for day in (71, 72, 73)
        }
        return {
            day: [row["id"] for row in read_csv(path)]
            for day, path in partition_dirs.items()
        }

    targeting.daily_target_lists(spark, data_dir, data_dir)
    assert read_ids_by_day() == {71: ["1"], 72: ["2"], 73: ["3"]}
    write_campaign(tmp_path, {1: 0.1, 4: 0.9})
    targeting.daily_target_lists(spark, data_dir, data_dir, days=[71, 72])
    assert read_ids_by_day() == {71: ["4", "1"], 72: [], 73: ["3"]}

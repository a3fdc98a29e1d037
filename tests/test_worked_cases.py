"""Test jobs on a small set of sessions against hand-calculated results."""

import math
from datetime import datetime

import pyarrow as pa
import pytest

from basketcast.models.calibration import Calibration
from basketcast.models.ensemble import NODE_SCHEMA
from basketcast.operators.features import build_interaction_features
from basketcast.plans import evaluation, experiments, quality, targeting
from basketcast.workspace import create_small_frame
from tests.support import (
    FEED_ARROW_SCHEMA,
    SCORES_ARROW_SCHEMA,
    SESSIONS_ARROW_SCHEMA,
    TEST_SESSIONS_ARROW_SCHEMA,
    session,
    write_rows,
)

# Maps id to (day, purchase, score). Every session has a price of 50, or 45 after its 10% discount.
HISTORICAL_SESSIONS = {
    1: (24, 0, 0.1),
    2: (24, 1, 0.4),
    3: (24, 0, 0.35),
    4: (25, 1, 0.45),
    5: (25, 0, 0.6),
    6: (51, 1, 1.0),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    noon = datetime(2025, 5, 10, 12)
    train = [
        session(id, day_index=day, purchase=label)
        for id, (day, label, _) in HISTORICAL_SESSIONS.items()
    ]
    test = [
        session(id, price=10.0 * id, discount=0, day_index=None) for id in range(10, 15)
    ]
    feed = [
        train[4]
        | {
            "feed_id": n,
            "received_at": noon,
            "updated_at": noon,
            "purchase": 1,
            "price": missing_value,
        }
        for n, missing_value in enumerate([None, math.nan])
    ]
    scores = {
        "train_scores": [
            (id, score) for id, (_, _, score) in HISTORICAL_SESSIONS.items()
        ]
        + [(2, 0.4)],
        "test_scores": [(10, 0.0), (11, 0.375), (12, 0.8), (13, math.nan)],
    }
    write_rows(folder, "train_sessions", [*train, train[3]], SESSIONS_ARROW_SCHEMA)
    write_rows(folder, "test_sessions", test, TEST_SESSIONS_ARROW_SCHEMA)
    write_rows(folder, "session_feed", feed, FEED_ARROW_SCHEMA)
    for name, rows in scores.items():
        write_rows(
            folder,
            name,
            [dict(zip(SCORES_ARROW_SCHEMA.names, row)) for row in rows],
            SCORES_ARROW_SCHEMA,
        )
    return str(folder)


def assert_rows(df, expected):
    for actual_row, expected_row in zip(sorted(df.collect()), expected, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row)


def test_campaign_window_bounds_are_inclusive(spark, data_dir):
    flags_df = quality.campaign_window_check(spark, data_dir).filter(
        "id in (3, 5, 6, 10)"
    )
    assert_rows(
        flags_df.select("id", "campaign_period", "status"),
        [
            (3, False, "agrees"),
            (5, True, "corrected"),
            (6, False, "agrees"),
            (10, False, "no_day"),
        ],
    )


def test_f1_by_fold(spark, data_dir):
    fold_metrics = [
        (0, 0, 0, 1, 0),
        (0, 0, 1, 0, 0),
        (0, 0, 1, 0, 0),
        (0, 1, 0, 0, 0),
        (1, 0, 0, 0, 1),
    ]
    expected = [
        (fold, 0, *metrics, 0.2, 0.4) for fold, metrics in enumerate(fold_metrics)
    ]
    assert_rows(evaluation.f1_by_fold(spark, data_dir), expected)


def test_walk_forward_thresholds_use_only_prior_days(spark, data_dir):
    expected = [
        (24, 3, 0.5, 0, 0, 0),
        (25, 3, 0.36, 1, 0.8, 0),
        (51, 1, 0.36, 6 / 7, 1, 1),
    ]
    assert_rows(evaluation.threshold_walk_forward(spark, data_dir), expected)


def test_score_bands(spark, data_dir):
    assert_rows(
        evaluation.score_calibration(spark, data_dir).filter("band >= 4"),
        [
            (4, 3, 3, 1.3 / 3, 1, 58.5, 135),
            (6, 1, 0, 0.6, 0, 27, 0),
            (9, 1, 1, 1, 1, 45, 45),
        ],
    )


def test_backtest(spark, data_dir):
    columns = (
        "strategy expected_revenue actual_purchases actual_revenue actual_roi".split()
    )
    assert_rows(
        targeting.campaign_backtest(spark, data_dir, size=3).select(columns),
        [
            ("expected_value", 92.25, 2, 90, 0.45),
            ("price_after_discount", 38.25, 1, 45, 0.225),
            ("purchase_proba", 92.25, 2, 90, 0.45),
        ],
    )


def test_conversion_uses_corrected_sessions(spark, data_dir):
    expected = [("first", "ads", 2, 2, 1, 45, 2), ("none", "ads", 4, 2, 0.5, 90, 1)]
    assert_rows(targeting.campaign_conversion(spark, data_dir), expected)


def test_isotonic_calibration_pools_adjacent_violators(spark, data_dir, tmp_path):
    # Three of the four rows with scores from 0.4 to 0.6 are purchases.
    roi = (0.375 * 110 + 0.875 * 120) / 200
    assert_rows(
        targeting.calibrated_targeting(spark, data_dir, str(tmp_path), size=4),
        [
            (10, 0, 0, 0, 3, roi),
            (11, 0.375, 0.375, 41.25, 2, roi),
            (12, 0.8, 0.875, 105, 1, roi),
            (13, None, None, None, 4, roi),
            (14, None, None, None, None, roi),
        ],
    )
    assert dict(Calibration.load(spark, str(tmp_path)).points)[0.6] == 0.75


def test_best_subset_breaks_ties_by_fewest_features(spark, tmp_path):
    trials = [(1, 7, 1, 3, [0.5] * 5), (2, 7, 1, 2, [0.5] * 5), (3, 7, 1, 1, [0.9] * 4)]
    schema = "subset_id long, run_id long, model_id long, n_features int, fold_f1 array<double>"
    create_small_frame(spark, trials, schema).write.parquet(
        f"{tmp_path}/subset_trials.parquet"
    )
    gains = [("age", 4.0), ("age", 0.0), ("price", 3.0), ("gender", 2.0)]
    nodes = [
        dict(
            zip(NODE_SCHEMA.names, (tree, 1, False, name, 0.0, True, gain)), model_id=1
        )
        for tree, (name, gain) in enumerate(gains)
    ]
    write_rows(
        tmp_path,
        "model_nodes",
        nodes,
        NODE_SCHEMA.append(pa.field("model_id", pa.int64())),
    )
    assert experiments.best_subset(spark, str(tmp_path)).collect() == [
        (7, 1, 2, 0.5, ["price", "age"])
    ]


def test_all_interaction_formulas(spark):
    scaled = {
        "price": 0.8,
        "discount": 0.25,
        "engagement_score": 0.6,
        "socioeconomic_status_score": 0.5,
        "email_interaction": 0.7,
        "items_in_cart": 0.1,
        "reviews_read": 0.19,
        "campaign_period_true": 1.0,
        "device_type_mobile": 1.0,
        "time_of_day_evening": 1.0,
    }
    df = create_small_frame(
        spark, [[*scaled.values()]], ", ".join(f"{name} double" for name in scaled)
    )
    expected = (0.64, 0.3, 0.42, 0.6, 0.7, 1, 0.2, 0.08, 3, 1, 0)
    assert_rows(df.select(*build_interaction_features(df).values()), [expected])

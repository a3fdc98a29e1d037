"""Test time series folds, class weights and threshold tuning."""

import pytest

from basketcast.operators.evaluation import (
    ThresholdGrid,
    sweep_thresholds,
    tune_threshold,
)
from basketcast.operators.folds import TimeSeriesFolds, compute_class_balance
from basketcast.workspace import create_small_frame

SCORED_SCHEMA = "purchase long, purchase_proba double"


def test_remainder_rows_go_to_first_training_set():
    assert TimeSeriesFolds(20).bounds == [(5, 8), (8, 11), (11, 14), (14, 17), (17, 20)]
    with pytest.raises(ValueError, match="at least 6"):
        TimeSeriesFolds(5)


@pytest.mark.parametrize(
    "labels, expected",
    [([0, 0, 0, 1, None, 2], (1, 3, 2, 3.0)), ([0], (0, 1, 0, None))],
)
def test_class_weight(spark, labels, expected):
    sessions_df = create_small_frame(spark, zip(labels), "purchase long")
    assert tuple(compute_class_balance(sessions_df).first()) == expected


@pytest.mark.parametrize(
    "rows, threshold, f1",
    [
        (
            [(1, 0.905), (1, 0.625), (0, 0.555), (1, 0.455), (0, 0.355), (0, 0.105)],
            0.36,
            6 / 7,
        ),
        ([(0, 0.9), (0, 0.1)], 0.5, 0),
        ([], 0.5, 0),
    ],
)
def test_selects_lowest_threshold_with_best_f1(spark, rows, threshold, f1):
    tuned = tune_threshold(create_small_frame(spark, rows, SCORED_SCHEMA)).first()
    assert (tuned.threshold, tuned.f1, tuned.n_rows) == (threshold, f1, len(rows))


@pytest.mark.parametrize(
    "grid", [ThresholdGrid(), ThresholdGrid(range(5, 1000, 35), 1000)]
)
def test_score_equal_to_threshold_is_predicted_positive(spark, grid):
    scores = [step / 200 for step in range(201)] + [0.57 - 1e-16, 0.29 + 0.01]
    sweep_df = sweep_thresholds(
        create_small_frame(spark, [(1, score) for score in scores], SCORED_SCHEMA),
        grid=grid,
    )
    expected = {
        step: sum(score >= step / grid.scale for score in scores) for step in grid.steps
    }
    assert {row.step: row.tp for row in sweep_df.collect()} == expected

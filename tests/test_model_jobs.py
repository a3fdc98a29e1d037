"""Test the saved outputs and model quality of the training jobs."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketcast.models import stored
from basketcast.models.parameters import TUNED_PARAMETERS, BoostingParams, ParamRange
from basketcast.plans import scoring
from basketcast.plans.evaluation_sql import FOLDS
from basketcast.sources.tables import read_table
from tests.support import read_csv, read_rows, write_rows

SMALL_MODEL_PARAMS = BoostingParams(
    n_estimators=8, max_depth=4, learning_rate=0.4, subsample=0.8
)
SMALL_SEARCH_SPACE = {
    "n_estimators": ParamRange(2, 9, "whole"),
    "learning_rate": ParamRange(0.2, 0.4, "log"),
}

# About 32% of sessions end in a purchase, so always predicting a purchase gives an F1 of 0.49.
CLEARLY_BETTER_F1 = 0.6


def f1_at_threshold(threshold, pairs):
    true_positives = sum(label for label, score in pairs if score >= threshold)
    return (
        2 * true_positives / sum(label + (score >= threshold) for label, score in pairs)
    )


def find_best_threshold(pairs):
    return max(
        (step / 100 for step in range(30, 70)), key=lambda t: f1_at_threshold(t, pairs)
    )


def write_trials(
    output_dir: Path, schema_dir: str, scores: dict[int, list | None]
) -> None:
    params = dict(zip(TUNED_PARAMETERS, SMALL_MODEL_PARAMS.tuned_values()))
    trials = [
        params | {"trial_id": n, "study_id": n // 10, "fold_f1": f1}
        for n, f1 in scores.items()
    ]
    write_rows(
        output_dir,
        "search_trials",
        trials * 2,
        pq.read_schema(f"{schema_dir}/search_trials.parquet"),
    )


def test_continued_training_reduces_loss_and_preserves_existing_trees(
    spark, medium_dir, tmp_path
):
    rows = scoring.continue_stored_model(spark, medium_dir, str(tmp_path)).collect()

    def compute_log_loss(column):
        return -sum(
            2.1 * math.log(r[column]) if r.purchase else math.log(1 - r[column])
            for r in rows
        )

    assert compute_log_loss("updated_proba") < compute_log_loss("stored_proba")
    expected_nodes = [
        node | {"model_id": 4}
        for node in read_rows(medium_dir, "model_nodes")
        if node["model_id"] == 3
    ]
    actual_nodes = [
        node for node in read_rows(tmp_path, "model_nodes") if node["tree_no"] < 200
    ]
    assert sorted(map(repr, actual_nodes)) == sorted(map(repr, expected_nodes))

    _, model = stored.load_latest_model(read_table(spark, str(tmp_path), "model_nodes"))
    rescored_df = stored.score_sessions(
        read_table(spark, medium_dir, "train_sessions"), model
    )
    scores = dict(rescored_df.select("id", "purchase_proba").collect())
    assert model.n_trees == 220
    assert [scores[row.id] for row in rows] == pytest.approx(
        [row.updated_proba for row in rows]
    )

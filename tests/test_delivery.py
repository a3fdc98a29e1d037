"""Test the raw features available to delivered models in each training fold."""

import shutil
from dataclasses import replace

import pytest

from basketcast.models import stored
from basketcast.models.parameters import BoostingParams
from basketcast.operators.folds import index_by_time
from basketcast.sources.tables import read_table
from tests.support import read_csv, session

SMALL_MODEL_PARAMS = BoostingParams(n_estimators=8, max_depth=4)


def test_each_fold_uses_only_categories_from_its_training_rows(spark, small_dir):
    df = index_by_time(read_table(spark, small_dir, "train_sessions"))
    train_ends = [1, 4, 300]
    expected = [
        stored.get_raw_feature_names(df.filter(f"row_position < {end}"))
        for end in train_ends
    ]
    assert stored.get_raw_feature_names_before(df, train_ends) == expected
    assert len(set(map(len, expected))) == 3

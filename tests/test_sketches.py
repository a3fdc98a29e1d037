"""Test that single-pass approximate jobs stay within their error bounds."""

import math

import numpy as np

from basketcast.plans.preparation import feature_quantile_bins
from basketcast.plans.quality import distinct_counts_approx
from basketcast.plans.targeting import target_share_approx
from basketcast.plans.targeting_sql import EXPECTED_VALUES
from basketcast.schema import MEASURES
from basketcast.sources.tables import SESSION_TABLES
from tests.support import query_duckdb, read_rows


def get_valid_values(rows, column):
    non_null = [row[column] for row in rows if row[column] is not None]
    return [
        value
        for value in non_null
        if not isinstance(value, float) or math.isfinite(value)
    ]


def test_distinct_counts(spark, medium_dir):
    tables = {name: read_rows(medium_dir, name) for name in SESSION_TABLES}
    estimates = distinct_counts_approx(spark, medium_dir).collect()
    assert len(estimates) == 22 + 21 + 22
    for table, column, n_values, n_distinct in estimates:
        values = get_valid_values(tables[table], column)
        assert n_distinct <= n_values == len(values)
        assert abs(n_distinct - len(set(values))) <= 0.03 * len(set(values))


def test_quantile_bin_edges(spark, medium_dir):
    sessions = read_rows(medium_dir, "train_sessions")
    values = {name: np.array(get_valid_values(sessions, name)) for name in MEASURES}
    bin_edges = feature_quantile_bins(spark, medium_dir).collect()
    assert {edge[:2] for edge in bin_edges} == {
        (name, k) for name in MEASURES for k in range(1, 256)
    }
    for name, k, edge, n in bin_edges:
        assert n == len(values[name]) and edge in values[name]
        assert (values[name] < edge).sum() <= (k / 256 + 0.001) * n + 1
        assert (values[name] <= edge).sum() >= (k / 256 - 0.001) * n - 1


def test_target_share_selects_top_decile(spark, medium_dir):
    value_by_id = {
        row["id"]: row["expected_value"]
        for row in query_duckdb(medium_dir, EXPECTED_VALUES)
    }
    eligible = {id: value for id, value in value_by_id.items() if value is not None}
    targets = target_share_approx(spark, medium_dir).collect()
    (cutoff,) = {row.cutoff for row in targets}
    assert cutoff in eligible.values()
    assert {row.id for row in targets} == {
        id for id, value in eligible.items() if value >= cutoff
    }
    assert 0.095 <= len(targets) / len(eligible) <= 0.105

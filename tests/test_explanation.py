"""Test feature contributions against brute-force Shapley values."""

import math
import random
from itertools import permutations

import pandas as pd
import pytest

from basketcast.models.ensemble import NODE_SCHEMA, TreeEnsemble
from basketcast.models.explanation import explain_scores
from basketcast.plans import scoring
from basketcast.sources.tables import read_table
from tests.support import SESSIONS_ARROW_SCHEMA, read_rows, session, write_rows

FEATURE_NAMES = ["price", "age", "discount", "unheard_of"]


def expected_tree_value(nodes, node_no, row, coalition, background_rows):
    if node_no not in nodes or nodes[node_no][0]:
        return nodes[node_no][2] if node_no in nodes else 0.0
    _, feature, threshold, missing_left = nodes[node_no]

    def goes_right(record):
        return (
            not missing_left
            if record.get(feature) is None
            else record[feature] >= threshold
        )

    child_rows = [
        [record for record in background_rows if goes_right(record) == k]
        for k in (0, 1)
    ]
    values = [
        expected_tree_value(nodes, 2 * node_no + k, row, coalition, child_rows[k])
        for k in (0, 1)
    ]
    if feature in coalition or not background_rows:
        return values[goes_right(row if feature in coalition else {})]
    return sum(len(rows) * value for rows, value in zip(child_rows, values)) / len(
        background_rows
    )


def test_contributions_match_brute_force_shapley_values(spark, tmp_path):
    rng = random.Random(8)

    def make_node(is_leaf):
        feature = rng.choice([*FEATURE_NAMES, *FEATURE_NAMES[:3], None])
        return is_leaf, feature, rng.uniform(1, 9), rng.random() < 0.5

    wide_trees = [
        {n: make_node(n > 15) for n in range(1, 32) if n not in (13, 20)}
        for _ in range(3)
    ]
    deep_tree = {
        n: make_node(n % 2 == 1 < n or n > 1000)
        for k in range(11)
        for n in (2**k, 2**k | 1)
    }
    trees = [*wide_trees, deep_tree, {1: make_node(True)}]
    rows = [
        session(
            id, **{name: rng.choice([None, *range(10)]) for name in FEATURE_NAMES[:3]}
        )
        for id in range(30)
    ]
    write_rows(tmp_path, "sessions", rows, SESSIONS_ARROW_SCHEMA)
    node_rows = [
        (k, n, *node, 0.0) for k, tree in enumerate(trees) for n, node in tree.items()
    ]
    model = TreeEnsemble(pd.DataFrame(node_rows, columns=NODE_SCHEMA.names))
    df = read_table(spark, str(tmp_path), "sessions")

    def get_margin(row, coalition):
        return sum(
            expected_tree_value(tree, 1, row, coalition, rows[:20]) for tree in trees
        )

    explained_df = explain_scores(
        df.where("id >= 20"), df.where("id < 20"), model, FEATURE_NAMES
    )
    for actual in explained_df.collect():
        row, expected = rows[actual.id], dict.fromkeys(FEATURE_NAMES, 0.0)
        for order in permutations(FEATURE_NAMES):
            for k, name in enumerate(order):
                expected[name] += (
                    get_margin(row, order[: k + 1]) - get_margin(row, order[:k])
                ) / 24
        assert actual.contributions == pytest.approx(list(expected.values()), abs=1e-9)
        assert (actual.base_margin, actual.margin) == pytest.approx(
            (get_margin(row, ()), get_margin(row, FEATURE_NAMES))
        )


def test_contributions_sum_to_stored_model_margin(spark, odd_dir, tmp_path):
    scores = {
        row.id: row.purchase_proba
        for row in scoring.score_stored_model(spark, odd_dir).collect()
    }
    rows = scoring.explain_session_scores(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(row.id for row in rows) == sorted(scores)
    assert {len(row.contributions) for row in rows} == {
        len(read_rows(tmp_path, "feature_names"))
    }
    for row in rows:
        assert row.base_margin + sum(row.contributions) == pytest.approx(
            row.margin, abs=1e-7
        )
        assert 1 / (1 + math.exp(-row.margin)) == pytest.approx(scores[row.id])

"""Test both tree learners against brute-force gradient sums and splits."""

import math
import pickle
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from basketcast.kernels import shards, trees
from basketcast.models import binning, boosting, histograms, levelwise
from basketcast.models.binning import compute_split_points
from basketcast.models.boosting import FeatureTable, FitSpec, fit_all
from basketcast.models.ensemble import TreeEnsemble
from basketcast.models.parameters import TUNED_PARAMETERS, BoostingParams
from basketcast.workspace import create_small_frame
from tests.single_batch import grow_in_memory
from tests.support import assert_same_rows, measured_work, collect_rows

FEATURE_NAMES = ["signal", "noise", "flag", "gappy", "constant"]
N_ROWS, N_TRAIN, POS_WEIGHT = 2000, 1600, 1.5
PARAMS = BoostingParams(
    6, 4, 0.5, min_child_weight=3, gamma=0.5, reg_alpha=0.3, max_delta_step=0.9
)
FIT = FitSpec(PARAMS, POS_WEIGHT, N_TRAIN, N_ROWS)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=(N_ROWS, 4)), np.full(N_ROWS, 7.0)])
    x[:, 2] = x[:, 2] > 0.5
    x[rng.random(N_ROWS) < 0.2, 3] = np.nan
    logits = 2 * x[:, 0] + 2 * x[:, 2] + 2 * np.isnan(x[:, 3]) - 1.5
    return x, (rng.logistic(size=N_ROWS) < logits).astype(int)


@pytest.fixture(scope="module")
def rows(spark, sample):
    x, y = (array.tolist() for array in sample)
    records = [(n, y[n], x[n], *x[n]) for n in range(N_ROWS)]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return create_small_frame(
        spark,
        records,
        f"row_position long, purchase long, features array<double>, {feature_ddl}",
    )


@pytest.fixture(scope="module")
def table(rows):
    return FeatureTable(rows, N_ROWS, FEATURE_NAMES)


@pytest.fixture(scope="module")
def fitted(table):
    return fit_all(table, [FIT])[0]


def get_row_masks_by_node(tree: pd.DataFrame, x: np.ndarray) -> dict[int, np.ndarray]:
    masks = {1: np.ones(len(x), dtype=bool)}
    for node in tree[~tree["is_leaf"]].sort_values("node_no").itertuples():
        goes_right = x[:, FEATURE_NAMES.index(node.feature)] >= node.node_value
        masks[2 * node.node_no] = masks[node.node_no] & ~goes_right
        masks[2 * node.node_no + 1] = masks[node.node_no] & goes_right
    return masks


def test_node_statistics_match_reference_gradients(fitted, sample):
    x, y = sample
    weight = np.where(y, POS_WEIGHT, 1) * (np.arange(N_ROWS) < N_TRAIN)
    margin = np.zeros(N_ROWS)
    assert fitted.model.n_trees == PARAMS.n_estimators
    for _, tree in fitted.model.nodes.groupby("tree_no"):
        p, masks = 1 / (1 + np.exp(-margin)), get_row_masks_by_node(tree, x)
        grad = {n: (weight * (p - y))[mask].sum() for n, mask in masks.items()}
        hess = {n: (weight * p * (1 - p))[mask].sum() for n, mask in masks.items()}
        l1_grad = {
            n: np.sign(g) * max(abs(g) - PARAMS.reg_alpha, 0) for n, g in grad.items()
        }
        score = {n: l1_grad[n] ** 2 / (hess[n] + PARAMS.reg_lambda) for n in masks}
        assert sorted(tree["node_no"]) == sorted(masks) and max(masks) < 2**5
        for node in tree.itertuples():
            n = node.node_no
            assert (node.grad_sum, node.hess_sum) == pytest.approx(
                (grad[n], hess[n]), abs=1e-3
            )
            if node.is_leaf:
                step = np.clip(-l1_grad[n] / (hess[n] + PARAMS.reg_lambda), -0.9, 0.9)
                assert node.node_value == pytest.approx(
                    step * PARAMS.learning_rate, abs=1e-5
                )
                margin[masks[n]] += node.node_value
            else:
                assert node.gain == pytest.approx(
                    score[2 * n] + score[2 * n + 1] - score[n], abs=1e-3
                )
                assert node.gain > PARAMS.gamma
                assert min(hess[2 * n], hess[2 * n + 1]) >= PARAMS.min_child_weight

    y_pred = margin[N_TRAIN:] > 0
    y_true = y[N_TRAIN:] == 1
    confusion_counts = [
        (y_pred & y_true).sum(),
        (y_pred & ~y_true).sum(),
        (~y_pred & y_true).sum(),
    ]
    assert [fitted.quality.tp, fitted.quality.fp, fitted.quality.fn] == confusion_counts
    losses = np.logaddexp(0, np.where(y, -margin, margin))[N_TRAIN:]
    assert fitted.quality.valid_loss == pytest.approx(
        np.average(losses, weights=1 + y_true / 2), 1e-5
    )


def test_informative_features_rank_highest(fitted):
    ranking = fitted.model.importance(FEATURE_NAMES)
    assert [name for name, _, _ in ranking][::4] == ["signal", "constant"]
    assert ranking[3][0] == "noise" and ranking[4][1:] == (0, 0.0)
    assert sum(share for _, _, share in ranking) == pytest.approx(1)
    assert fitted.quality.f1 > 0.72


def test_each_hyperparameter_changes_model_and_fits_are_independent(table, fitted):
    updates = dict(
        zip(TUNED_PARAMETERS, [3, 2, 0.2, 0.6, 0.5, 20, 9.0, 5.0, 30.0, 0.2])
    )
    fits = [
        replace(FIT, params=replace(PARAMS, **{key: value}))
        for key, value in updates.items()
    ]
    *variants, subset, baseline = fit_all(
        table, [*fits, replace(FIT, features=["flag"]), FIT]
    )
    assert baseline.model.nodes.equals(fitted.model.nodes)
    assert not any(result.model.nodes.equals(fitted.model.nodes) for result in variants)
    assert variants[0].model.nodes.equals(fitted.model.first_trees(3).nodes)
    assert subset.model.features == ["flag"]


def test_every_split_maximises_gain(table, sample):
    x, y = (array[:N_TRAIN] for array in sample)
    params = BoostingParams(n_estimators=2, max_depth=3, min_child_weight=0)
    (result,) = fit_all(table, [replace(FIT, params=params)])

    weight = np.where(y, POS_WEIGHT, 1)
    margin = np.zeros(N_TRAIN)
    (points,) = table.cuts([FIT])
    right_masks = np.array(
        [values >= cut for values, cuts in zip(x.T, points) for cut in cuts]
    )
    for _, tree in result.model.nodes.groupby("tree_no"):
        p, masks = 1 / (1 + np.exp(-margin)), get_row_masks_by_node(tree, x)
        assert len(tree) > 7
        for node in tree.itertuples():
            node_mask = masks[node.node_no]
            parent_score, *child_scores = (
                (mask @ (weight * (p - y))) ** 2 / (mask @ (weight * p * (1 - p)) + 1)
                for mask in (
                    node_mask,
                    node_mask & right_masks,
                    node_mask & ~right_masks,
                )
            )
            if node.is_leaf:
                margin[node_mask] += node.node_value
            else:
                assert node.gain == pytest.approx(
                    (sum(child_scores) - parent_score).max(), abs=1e-3
                )


def test_model_is_independent_of_plan_and_partitioning(spark, rows, table, monkeypatch):
    subsampled = replace(
        PARAMS, n_estimators=4, max_depth=3, subsample=0.7, colsample_bytree=0.8
    )
    fits = [
        replace(FIT, params=subsampled, patience=1),
        replace(
            FIT,
            params=BoostingParams(1, 9, min_child_weight=0, reg_lambda=0),
            train_end=300,
        ),
        replace(
            FIT, params=BoostingParams(3, 2, max_bins=5), train_end=900, valid_end=1200
        ),
        replace(FIT, params=BoostingParams(2, 3), features=["constant"]),
        replace(FIT, params=BoostingParams(2, 0)),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "grow_by_aggregation", grow_in_memory)
        in_memory = fit_all(table, fits)
    monkeypatch.setattr(histograms, "TREES_PER_STORE", 2)
    aggregated = fit_all(
        FeatureTable(rows.repartition(3, "noise"), N_ROWS, FEATURE_NAMES), fits
    )
    for expected, actual in zip(in_memory, aggregated, strict=True):
        pd.testing.assert_frame_equal(
            expected.model.nodes, actual.model.nodes, check_exact=True
        )
        assert expected.history == actual.history


def test_fits_on_small_table_share_one_aggregation_per_level(table, monkeypatch):
    best_cuts_spy = Mock(wraps=histograms.best_cuts)
    monkeypatch.setattr(histograms, "best_cuts", best_cuts_spy)
    fits = [
        replace(FIT, params=BoostingParams(1, 2), train_end=end)
        for end in (800, N_TRAIN)
    ]
    assert [len(result.model.nodes) for result in fit_all(table, fits)] == [7, 7]
    assert best_cuts_spy.call_count == 2


def test_runs_one_job_per_level_and_unpersists_rdds(spark, table):
    sc = spark.sparkContext
    fit = replace(FIT, params=BoostingParams(2, 3))
    table.cuts([fit])
    cached_before = set(sc._jsc.getPersistentRDDs())
    sc.setJobGroup("levels", "two trees of three levels")
    fit_all(table, [fit])
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("levels")) == 2 * 3 + 1
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_wide_levels_with_over_256_bins_match_in_memory_fit(table, monkeypatch):
    deep_params = BoostingParams(1, 9, min_child_weight=0, reg_lambda=0, max_bins=700)
    fits = [replace(FIT, params=deep_params)]
    monkeypatch.setattr(shards, "NODES_AT_ONCE", 20)
    (aggregated,) = fit_all(table, fits)
    monkeypatch.setattr(boosting, "grow_by_aggregation", grow_in_memory)
    (in_memory,) = fit_all(table, fits)
    assert aggregated.model.nodes["node_no"].between(256, 511).sum() > 20
    pd.testing.assert_frame_equal(
        aggregated.model.nodes, in_memory.model.nodes, check_exact=True
    )


def test_global_split_constraints_allow_splitting_on_rare_flag(spark):
    df = spark.range(8000).selectExpr(
        "id as row_position",
        "bigint(id % 100 = 0 or pmod(hash(id), 11) = 0) as purchase",
        "array(double(id % 100 = 0), double(hash(id, 1))) as features",
    )
    fit = FitSpec(
        BoostingParams(n_estimators=2, min_child_weight=5, gamma=1), 1.0, 8000, 8000
    )
    (result,) = fit_all(FeatureTable(df, 8000, ["flag", "noise"]), [fit])
    name, _, share = result.model.importance(["flag", "noise"])[0]
    assert name == "flag" and share > 0.9


def test_split_points_use_training_quantiles(spark):
    df = spark.range(200).selectExpr(
        "id as row_position",
        "array(if(id = 0, -1e12, id), if(id = 7, 1e12, id % 3), if(id < 5, null, 2d)) as features",
    )
    prefix_points, full_points = compute_split_points(df, 3, [100, 200], max_bins=5)
    assert [points.tolist() for points in prefix_points] == [
        [25, 50, 75],
        [1, 2, 1e12],
        [2],
    ]
    assert full_points[0].tolist() == [50, 100, 150]


def test_save_and_load_preserves_scores(spark, rows, fitted, tmp_path):
    fitted.model.save(spark, str(tmp_path))
    loaded = TreeEnsemble.load(spark, str(tmp_path))
    scored_df = loaded.score(fitted.model.score(rows, "before"), "after")
    assert scored_df.where("before is distinct from after").isEmpty()
    tp_df = scored_df.where(
        f"row_position >= {N_TRAIN} and after > 0.5 and purchase = 1"
    )
    assert tp_df.count() == fitted.quality.tp


def test_early_stopping_truncates_model_to_best_iteration(table):
    overfit = BoostingParams(
        n_estimators=40, max_depth=8, learning_rate=1.0, min_child_weight=0
    )
    model, best, history = fit_all(table, [replace(FIT, params=overfit, patience=2)])[0]
    assert [metrics.n_trees for metrics in history] == list(range(1, best.n_trees + 3))
    assert best.valid_loss == min(metrics.valid_loss for metrics in history)
    assert model.n_trees == best.n_trees


@pytest.mark.parametrize(
    "wrong", [{"subsample": 0}, {"gamma": -1}, {"reg_alpha": math.nan}]
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingParams(**wrong)


def equal_width_bins(x: np.ndarray) -> np.ndarray:
    low = np.nanmin(x, axis=0)
    high = np.nanmax(x, axis=0)
    bins = np.minimum(
        255, np.floor(256 * ((x - low) / np.where(high > low, high - low, 1)))
    )
    return np.nan_to_num(bins, nan=-1).astype(int)


def enumerate_valid_splits(bins: np.ndarray, g: np.ndarray, h: np.ndarray):
    for name, column in zip(FEATURE_NAMES, bins.T):
        for cut in np.unique(column).tolist():
            masks = column <= cut, column > cut
            if all(h[mask].sum() >= 1 for mask in masks):
                score = sum(g[mask].sum() ** 2 / (h[mask].sum() + 1) for mask in masks)
                yield name, cut, float(score - g.sum() ** 2 / (h.sum() + 1)), int(
                    masks[0].sum()
                )


def select_best_split(splits):
    max_gain = max(gain for _, _, gain, _ in splits)
    return min(split for split in splits if split[2] >= max_gain - 1e-9 * abs(max_gain))


def test_feature_screening_matches_brute_force(rows, sample):
    x, y = sample
    weight = np.where(y, (y == 0).sum() / y.sum(), 1)
    splits = list(
        enumerate_valid_splits(equal_width_bins(x), weight * (0.5 - y), weight / 4)
    )
    best = [
        select_best_split([s for s in splits if s[0] == name])
        for name in FEATURE_NAMES[:4]
    ]
    result = levelwise.screen_features(rows, FEATURE_NAMES)
    expected = [
        dict(zip(result.columns, (*split, N_ROWS - split[3]))) for split in best
    ]
    assert_same_rows(collect_rows(result), expected)


def test_levelwise_trees_match_brute_force(rows, sample):
    x, y = sample
    params = BoostingParams(n_estimators=3, max_depth=3, learning_rate=0.4, gamma=25)
    bins = equal_width_bins(x)
    margin = np.zeros(N_ROWS)
    nodes = []
    weight = np.where(y, (y == 0).sum() / y.sum(), 1)
    for tree_no in range(params.n_estimators):
        p = 1 / (1 + np.exp(-margin))
        g = weight * (p - y)
        h = weight * p * (1 - p)
        queue = [(1, np.arange(N_ROWS))]
        for node_no, idx in queue:
            name, cut, gain, _ = select_best_split(
                list(enumerate_valid_splits(bins[idx], g[idx], h[idx]))
            )
            if node_no < 8 and gain > params.gamma:
                goes_left = bins[idx, FEATURE_NAMES.index(name)] <= cut
                queue += [
                    (2 * node_no, idx[goes_left]),
                    (2 * node_no + 1, idx[~goes_left]),
                ]
                nodes.append((tree_no, node_no, len(idx), name, cut, gain, None))
            else:
                leaf_value = float(
                    -params.learning_rate * g[idx].sum() / (h[idx].sum() + 1)
                )
                margin[idx] += leaf_value
                nodes.append((tree_no, node_no, len(idx), None, None, None, leaf_value))
    result = levelwise.grow_trees(rows, FEATURE_NAMES, params)
    assert any(node[1] < 8 and node[3] is None for node in nodes)
    assert_same_rows(
        collect_rows(result), [dict(zip(result.columns, node)) for node in nodes]
    )


def test_narrow_levels_avoid_shuffle(spark, table):
    sc = spark.sparkContext
    fit = replace(FIT, params=BoostingParams(1, 4))
    table.cuts([fit])
    sc.setJobGroup("narrow", "one tree of four levels")
    fit_all(table, [fit])
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("narrow"))
    # Each job also lists the upstream stage that built the shards.
    assert {len(job.stageIds) for job in jobs} == {2}


@pytest.mark.parametrize("narrow_bytes", [0, 60_000])
def test_histogram_subtraction_matches_shuffle_aggregation(
    table, monkeypatch, narrow_bytes
):
    fits = [
        replace(FIT, params=BoostingParams(2, depth, subsample=0.7)) for depth in (0, 7)
    ]
    subtraction_results = fit_all(table, fits)
    monkeypatch.setattr(histograms, "NARROW_BYTES", narrow_bytes)
    for actual, expected in zip(subtraction_results, fit_all(table, fits), strict=True):
        pd.testing.assert_frame_equal(
            actual.model.nodes, expected.model.nodes, check_exact=True
        )
        assert actual.history == expected.history


def test_per_level_closure_excludes_kernel_code(table, monkeypatch):
    closure_sizes = []
    partial_sums = histograms._partial_sums

    def record_closure_size(*args):
        sums_rdd = partial_sums(*args)
        closure_sizes.append(len(cloudpickle.dumps(sums_rdd.func)))
        return sums_rdd

    monkeypatch.setattr(histograms, "_partial_sums", record_closure_size)
    fit_all(table, [replace(FIT, params=BoostingParams(1, 2))])
    assert len(closure_sizes) == 2 and max(closure_sizes) < 4000


def test_fits_on_same_fold_share_binned_rows(table, monkeypatch):
    cache_sizes, best_cuts = [], histograms.best_cuts

    def record_cache_size(cached_rdd, *args):
        cache_sizes.append(cached_rdd.map(lambda entry: len(pickle.dumps(entry))).sum())
        return best_cuts(cached_rdd, *args)

    monkeypatch.setattr(histograms, "best_cuts", record_cache_size)
    for n_fits in (1, 6):
        fit_all(
            table,
            [replace(FIT, params=BoostingParams(1, 1, seed=k)) for k in range(n_fits)],
        )
    single_fit_bytes, multi_fit_bytes = cache_sizes
    assert multi_fit_bytes < 4 * single_fit_bytes


def reference_split_points(values: np.ndarray, max_bins: int) -> list[float]:
    step = len(values) / (max_bins - 1)
    n_missing = np.count_nonzero(~np.isfinite(values))
    unique, counts = np.unique(
        np.where(np.isfinite(values), values, -np.inf), return_counts=True
    )
    rank = counts.cumsum() - counts
    is_quantile = np.ceil(rank / step) < np.minimum(
        np.ceil((rank + counts) / step), max_bins - 1
    )
    return unique[
        (rank > 0) & ((len(unique) <= max_bins) | (rank == n_missing) | is_quantile)
    ].tolist()


@pytest.mark.parametrize(
    ("n_pivots", "max_bins"), [(0, 8), (5, 8), (60, 256), (5000, 50)]
)
def test_split_points_are_exact_for_any_pivot_count(
    spark, monkeypatch, n_pivots, max_bins
):
    rng = np.random.default_rng(5)
    train_ends = [1, 7, 510, 1500]
    x = rng.integers(0, [2, max_bins - 1, max_bins, max_bins + 1, 10**9], (1500, 5)) / 2
    x = np.column_stack([x, rng.geometric(0.4, 1500), np.full(1500, np.nan)])
    non_finite = rng.choice([np.nan, np.inf, -np.inf], x.shape)
    x = np.hstack([x, np.where(rng.random(x.shape) < 0.1, non_finite, -x)])
    df = create_small_frame(
        spark, enumerate(x.tolist()), "row_position long, features array<double>"
    )
    monkeypatch.setattr(binning, "PIVOT_ROWS", n_pivots)
    actual = compute_split_points(df.repartition(3), x.shape[1], train_ends, max_bins)
    for end, fold_points in zip(train_ends, actual, strict=True):
        expected = [reference_split_points(values, max_bins) for values in x[:end].T]
        assert [points.tolist() for points in fold_points] == expected


def test_split_point_shuffle_is_smaller_than_input(spark):
    df = spark.range(0, 400_000, 1, 2).selectExpr(
        "id as row_position", "array(double(xxhash64(id))) as features"
    )
    with measured_work(spark) as job_metrics:
        ((points,),) = compute_split_points(df, 1, [400_000], max_bins=256)
    assert len(points) == 254 and job_metrics.shuffled_bytes < 400_000 * 8 / 2


def test_loss_monitoring_adds_no_job_per_tree(spark, table):
    base_fit = replace(FIT, params=BoostingParams(4, 2))
    (baseline,) = fit_all(table, [base_fit])
    with measured_work(spark) as job_metrics:
        (monitored,) = fit_all(table, [replace(base_fit, patience=4)])
    assert job_metrics.n_jobs == 4 * 2 + 1
    assert [metrics.n_trees for metrics in monitored.history] == [1, 2, 3, 4]
    assert monitored.quality == baseline.quality
    assert monitored.model.nodes.equals(baseline.model.nodes)


def test_unused_features_are_pruned_from_binned_rows(table, monkeypatch):
    full_fit = replace(FIT, params=BoostingParams(2, 2))
    subset_fits = [
        replace(full_fit, features=names) for names in (["gappy"], ["constant"])
    ]
    *batched_results, _ = fit_all(table, [*subset_fits, full_fit])
    sharded_spy = Mock(wraps=histograms._sharded)
    monkeypatch.setattr(histograms, "_sharded", sharded_spy)
    for fit, expected in zip(subset_fits, batched_results):
        assert fit_all(table, [fit])[0].model.nodes.equals(expected.model.nodes)
        (packed,) = sharded_spy.call_args.args[2]
        assert packed.record["words"].itemsize == 1


def test_matching_model_hint_runs_one_job_per_tree(spark, table, fitted):
    with measured_work(spark) as job_metrics:
        (refit,) = fit_all(
            table, [replace(FIT, features=FEATURE_NAMES[:4], resembles=fitted.model)]
        )
    assert (
        refit.model.nodes.equals(fitted.model.nodes) and refit.history == fitted.history
    )
    assert job_metrics.n_jobs == PARAMS.n_estimators + 1


def test_mismatched_model_hint_does_not_change_result(table, fitted):
    variants = [
        BoostingParams(2, 6, gamma=9),
        BoostingParams(2, 0),
        replace(PARAMS, subsample=0.7),
    ]
    fits = [
        replace(FIT, features=names)
        for names in (["signal", "flag", "gappy"], ["flag"])
    ]
    fits += [replace(fits[0], params=params, patience=2) for params in variants]
    hinted_results = fit_all(
        table, [replace(fit, resembles=fitted.model) for fit in fits]
    )
    for actual, expected in zip(hinted_results, fit_all(table, fits), strict=True):
        pd.testing.assert_frame_equal(
            actual.model.nodes, expected.model.nodes, check_exact=True
        )
        assert actual.history == expected.history


def test_binning_uses_binary_search_only_for_many_split_points(monkeypatch):
    values = np.array([np.nan, np.inf, -np.inf, -1, 0, 1.5, 99])
    searchsorted_spy = Mock(wraps=np.searchsorted)
    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    bins = trees.to_bins(
        np.column_stack([values] * 3), [np.arange(n) for n in (0.0, 3.0, 50.0)]
    )
    assert bins.T.tolist() == [[0] * 7, [0, 0, 0, 0, 1, 2, 3], [0, 0, 0, 0, 1, 2, 50]]
    assert searchsorted_spy.call_count == 1

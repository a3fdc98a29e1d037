"""Test KNN imputation against hand-computed examples and a brute-force search."""

import math
import random
import tracemalloc
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from basketcast.kernels import distances, neighbour_tiles, regions
from basketcast.kernels.arrays import from_matrix, to_matrix
from basketcast.operators.imputation import (
    KnnImputer,
    find_donors,
    compute_holdout_errors,
)
from basketcast.operators.neighbours import SimilaritySpec, Tiling
from basketcast.plans.imputation import APPROXIMATE_SLACK, impute_knn_approx
from basketcast.workspace import create_small_frame

COLUMNS = ["a", "b", "c"]
SCHEMA_DDL = "id long, a double, b double, c double"

# Small enough to split a few hundred rows into many regions, donor shards and probe partitions.
TINY_TILES = Tiling(region_donors=24, shard_donors=12, lane_probes=60)


def brute_force_knn(row, donors, column_index, k):
    candidates = []
    for donor in donors:
        squared_diffs = [
            (x - y) ** 2 for x, y in zip(row[1:], donor[1:]) if None not in (x, y)
        ]
        if squared_diffs and donor[column_index] is not None:
            distance = math.sqrt(
                (len(row) - 1) / len(squared_diffs) * sum(squared_diffs)
            )
            candidates.append((round(distance, 9), donor[0], donor[column_index]))
    return sorted(candidates)[:k]


@pytest.fixture(scope="module")
def scattered():
    """Return rows with many nulls and ties, an outlier and duplicates; a third share one point."""
    rng = random.Random(7)

    def draw_value(upper_bound):
        return None if rng.random() < 0.15 else float(rng.randrange(upper_bound))

    rows = [
        (id, draw_value(60), draw_value(25), draw_value(4), float(id % 2))
        for id in range(200)
    ]
    rows += [(id, 7.0, 7.0, None if id % 2 else 2.0, 0.0) for id in range(200, 305)]
    return (
        rows
        + [(400, 1e12, 3.0, None, 1.0), (401, None, None, None, 1.0)]
        + [rows[0]] * 8
    )


def impute_rows(spark, rows):
    df = create_small_frame(spark, rows, SCHEMA_DDL)
    imputed_df = KnnImputer(columns=COLUMNS, k=2).fit(df).transform(df)
    return {row.id: row[1:] for row in imputed_df.collect()}


def test_distance_weighting_zero_distances_and_mean_fallback(spark):
    rows = [(1, 0, 0, 10), (2, 3, 4, 20), (3, 6, 8, 40), (4, 0, 0, None)]
    result = impute_rows(
        spark, [*rows, (5, 4, math.nan, math.inf), (6, None, None, None)]
    )
    assert result[1] == (0, 0, 10)
    assert result[4] == (0, 0, 10)
    assert result[5] == pytest.approx((4, 16 / 3, 80 / 3))
    assert result[6] == pytest.approx((2.6, 3, 70 / 3))


def test_distances_scale_with_shared_columns_and_ignore_imputed_values(spark):
    result = impute_rows(spark, [(1, 0, 0, None), (2, 3, 4, 10), (3, 5, None, 40)])
    assert result[1][2] == pytest.approx(22.426407)
    assert result[3][1] == pytest.approx(0.761606)


def test_constant_column_stays_exactly_constant(spark):
    rows = [(id, 0.1 if id % 2 else None, id**1.5, id % 7) for id in range(40)]
    assert {
        a for a, _, _ in impute_rows(spark, [*rows, (99, None, None, None)]).values()
    } == {0.1}


def test_all_missing_column_raises_error_with_column_name(spark):
    df = create_small_frame(spark, [(1, 1, None, 1), (2, 2, math.nan, 2)], SCHEMA_DDL)
    with pytest.raises(ValueError, match="no value at all: b"):
        KnnImputer(columns=COLUMNS).fit(df)


@pytest.mark.parametrize(
    ("similarity", "tiling"),
    [
        (SimilaritySpec(COLUMNS), TINY_TILES),
        (SimilaritySpec(COLUMNS, indicators=["flag"]), TINY_TILES),
        (SimilaritySpec(COLUMNS, within=["c"]), TINY_TILES),
        (SimilaritySpec(COLUMNS), replace(TINY_TILES, regions_per_tree=2)),
        (SimilaritySpec(COLUMNS, indicators=["flag"]), Tiling()),
    ],
    ids=["plain", "indicators", "groups", "nested trees", "cells of one tile"],
)
def test_tiled_search_matches_brute_force(spark, scattered, similarity, tiling):
    df = create_small_frame(spark, scattered, f"{SCHEMA_DDL}, flag double")
    actual = {
        (row.id, row.column_name): [
            (round(d, 9), id, value) for id, d, value in row.neighbours
        ]
        for row in find_donors(df, df, similarity, k=4, tiling=tiling).collect()
    }
    rows = [row if similarity.indicators else row[:-1] for row in scattered]
    expected = {
        (row[0], name): brute_force_knn(
            row,
            [donor for donor in rows if not similarity.within or donor[3] == row[3]],
            index,
            4,
        )
        for row in rows
        for index, name in enumerate(COLUMNS, start=1)
        if row[index] is None
    }
    assert actual == expected


def test_holdout_value_is_not_imputed_from_its_duplicates(spark, scattered):
    rows = [row[:-1] for row in scattered]
    df = create_small_frame(spark, rows, SCHEMA_DDL)
    errors_df = compute_holdout_errors(
        df, SimilaritySpec(COLUMNS), "a", [1, 3], TINY_TILES
    )
    result = errors_df.filter("k = 1").first()
    abs_errors = [
        abs(value - a)
        for id, a, *rest in rows
        if a is not None
        for _, _, value in brute_force_knn(
            (id, None, *rest), [r for r in rows if r[0] != id], 1, 1
        )
    ]
    assert result.n_rows == len(abs_errors)
    assert result.mae == pytest.approx(sum(abs_errors) / len(abs_errors), rel=1e-13)


def test_approximate_donor_distances_are_within_tolerance(spark, medium_dir):
    def get_max_distances(**options):
        rows = impute_knn_approx(spark, medium_dir, **options).collect()
        assert all(
            row.filled_value is not None and len(row.donor_ids) in (0, 5)
            for row in rows
        )
        return {row[:2]: row.max_distance for row in rows if row.donor_ids}

    exact = get_max_distances(slack=1.0)
    approximate = get_max_distances()
    assert approximate.keys() == exact.keys()
    assert all(
        approximate[key] <= APPROXIMATE_SLACK * exact[key] + 1e-8 for key in exact
    )
    assert sum(approximate[key] <= 1.25 * exact[key] for key in exact) >= 0.97 * len(
        exact
    )


def make_points_with_missing_values(n_points, seed=3):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 200, (n_points, 3)).astype(float)
    values[rng.random(values.shape) < 0.02] = np.nan
    return np.column_stack([np.zeros(n_points), values])


def search_tile(probes, donors, targets, k):
    probe_data = {
        "probe_no": range(len(probes)),
        "point": from_matrix(probes),
        "targets": [targets] * len(probes),
        "bounds": [[math.inf] * len(targets)] * len(probes),
    }
    donor_table = pa.table(
        {"donor_id": range(len(donors)), "point": from_matrix(donors)}
    )
    return neighbour_tiles.search_remote_tile(
        pa.table(probe_data), donor_table, distances.PointLayout(3, 0), k
    )


def test_multi_cell_tile_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(neighbour_tiles, "CELL_DONORS", 16)
    monkeypatch.setattr(neighbour_tiles, "PROBES_AT_ONCE", 25)
    probes = make_points_with_missing_values(60, seed=4)
    donors = make_points_with_missing_values(900)
    probes[::2, 1] = np.nan

    def to_rows(points):
        return [
            (id, *np.where(np.isnan(p), None, p)[1:]) for id, p in enumerate(points)
        ]

    actual = (
        search_tile(probes, donors, [0], k=4)
        .flatten()["candidate.donor_id"]
        .to_pylist()
    )
    donor_rows = to_rows(donors)
    assert actual == [
        id
        for row in to_rows(probes)
        for _, id, _ in brute_force_knn(row, donor_rows, 1, 4)
    ]


def test_donors_with_missing_values_add_few_regions_per_probe():
    points = make_points_with_missing_values(3000)
    tree = regions.build_region_tree(
        points, np.zeros(4), np.full(4, 200.0), leaf_size=200
    )
    probes = np.nan_to_num(points) + 0.5
    probe_idx, _ = regions.find_regions_in_radius(
        tree, probes, np.full(3000, -1), np.zeros(3000)
    )
    assert np.bincount(probe_idx).max() <= 3


def test_region_size_scales_with_row_count_up_to_task_limit():
    small, large, huge = (
        Tiling().fitted_to(n, cores=12) for n in (240_000, 2_400_000, 10**9)
    )
    assert large.region_donors == 10 * small.region_donors
    assert huge == Tiling()


def test_skips_distance_computation_for_target_without_donors(monkeypatch):
    distance_spy = Mock(wraps=distances.paired_distances)
    monkeypatch.setattr(distances, "paired_distances", distance_spy)
    points = make_points_with_missing_values(1500)
    points[:, 1] = np.nan
    result = search_tile(
        np.nan_to_num(points) + [0, np.nan, np.nan, 0], points, [0, 1], k=2
    )
    assert result.flatten()["candidate.target"].to_pylist() == [1] * 3000
    assert sum(len(call.args[0]) for call in distance_spy.call_args_list) < 50 * len(
        points
    )


def test_tree_traversal_does_not_materialise_all_probe_leaf_pairs():
    points = make_points_with_missing_values(4000)
    tree = regions.build_region_tree(
        points, np.zeros(4), np.full(4, 200.0), leaf_size=16
    )
    tracemalloc.start()
    leaves = regions.find_leaves_in_radius(
        tree, points, np.full(4000, -1), np.full(4000, np.inf)
    )
    n_pairs = sum(len(probe_idx) for _, probe_idx in leaves)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_pairs > 1_000_000 and peak_bytes < 2 * n_pairs


def test_candidate_distances_are_batched_across_cells(monkeypatch):
    distance_spy = Mock(wraps=distances.paired_distances)
    monkeypatch.setattr(distances, "paired_distances", distance_spy)
    monkeypatch.setattr(neighbour_tiles, "CELL_DONORS", 8)
    result = search_tile(
        make_points_with_missing_values(100, seed=4),
        make_points_with_missing_values(900),
        [0],
        k=4,
    )
    assert len(result) == 400 and distance_spy.call_count < 60


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_candidates_are_packed_per_probe_and_tile_and_merged_across_batches(batch_rows):
    probes = make_points_with_missing_values(7, seed=4)
    donors = make_points_with_missing_values(90)
    tiles = [search_tile(probes, shard, [0, 2], k=3) for shard in np.split(donors, 3)]
    rows = [
        row
        | {"name": row["probe_no"], "targets": [0, 1, 2], "at_home": tile is tiles[-1]}
        for tile in tiles
        for row in neighbour_tiles.pack_candidates(tile).to_pylist()
    ]
    assert len(rows) == 7 * 3
    batches = pa.Table.from_pylist(rows).sort_by("probe_no").to_batches(batch_rows)
    merged = pa.Table.from_batches(
        neighbour_tiles.merge_candidates(batches, k=3)
    ).to_pylist()

    expected = {(probe_no, target): [] for probe_no in range(7) for target in range(3)}
    for row in search_tile(probes, donors, [0, 2], k=3).flatten().to_pylist():
        expected[row["probe_no"], row["candidate.target"]].append(
            row["candidate.distance"]
        )
    assert [
        (
            (record["name"], record["target"]),
            [donor["distance"] for donor in record["neighbours"]],
        )
        for record in merged
    ] == list(expected.items())


def search_home_tile_with_samples(sample_offset, slack):
    """Search for a probe far from its home tile, with two sampled donors `sample_offset` away."""
    points = np.nan_to_num(make_points_with_missing_values(3000))
    probe = np.array([[0, np.nan, 100.5, 100.5]])
    tree = regions.build_region_tree(
        points, np.zeros(4), np.full(4, 200.0), leaf_size=16
    )
    sampled_donors = np.array([[0, 7, 100.5 + sample_offset, np.nan]] * 2)
    probes, home_donors, sampled_donors = (
        pa.table(
            {
                "donor_id": range(len(arr)),
                "group": [""] * len(arr),
                "point": from_matrix(arr),
            }
        )
        for arr in (probe, np.zeros((2, 4)), sampled_donors)
    )
    probes = probes.append_column("targets", [[[0]]])
    search_args = distances.PointLayout(3, 0), 2, tree, slack
    result = neighbour_tiles.search_home_tile(
        probes, home_donors, sampled_donors, *search_args
    )
    return result.drop_columns(probes.column_names).to_pylist()[0]


def test_nearby_sampled_donors_prune_most_regions():
    near = search_home_tile_with_samples(1, slack=1)
    far = search_home_tile_with_samples(500, slack=1)
    assert (near["bounds"], far["bounds"]) == (
        pytest.approx([3**0.5]),
        pytest.approx([174.0711]),
    )
    assert len(near["regions"]) < len(far["regions"]) / 5


def test_approximate_search_ignores_sampled_donors_outside_radius():
    near, outside, far = (
        search_home_tile_with_samples(offset, slack=4) for offset in (1, 50, 500)
    )
    assert outside == far
    assert near["finds"] == far["finds"] and len(near["regions"]) < len(far["regions"])


def test_tile_search_copies_donors_only_once():
    points = np.random.default_rng(3).random((200_000, 14)) * (np.arange(14) > 0)
    donors = pa.table(
        {"donor_id": np.arange(len(points))[::-1], "point": from_matrix(points)}
    )
    probe = {
        "probe_no": 0,
        "point": [0, math.nan, *points[0, 2:]],
        "targets": [0],
        "bounds": [1.0],
    }
    probes = pa.Table.from_pylist([probe])
    tracemalloc.start()
    result = neighbour_tiles.search_remote_tile(
        probes, donors, distances.PointLayout(13, 0), k=1
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result.flatten()["candidate.donor_id"].to_pylist() == [len(points) - 1]
    assert peak_bytes < 2 * points.nbytes


def test_donor_packing_is_compact_and_lossless(monkeypatch):
    monkeypatch.setattr(neighbour_tiles, "PACKED_AT_ONCE", 100_000)
    points = make_points_with_missing_values(6000)
    ids = np.append(np.arange(5998), [-(2**63), 2**63 - 1])
    donors = pa.table(
        {"donor_id": ids, "point": from_matrix(points), "region": ids % 3}
    )
    blocks = pa.Table.from_batches(
        neighbour_tiles.pack_donors(donors.to_batches(500), width=4)
    )
    assert len(blocks) == 9 and blocks.nbytes < donors.nbytes / 5
    for region in range(4):
        unpacked = neighbour_tiles.unpack_donors(
            blocks.filter(blocks["region"].to_numpy() == region), 4
        )
        assert unpacked["donor_id"].to_pylist() == ids[ids % 3 == region].tolist()
        assert (
            to_matrix(unpacked["point"], 4).tobytes()
            == points[ids % 3 == region].tobytes()
        )

"""Test the shard permutation, its inverse and the resulting shard assignments."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketcast.llm import queries, sharding
from basketcast.llm.sharding import ShardPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_kept,
    to_multiset,
    make_documents,
)

ROWS = [*[(n, "the same text") for n in range(100)], *EDGE_CASE_ROWS]


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(n_rows):
    permutation = ShardPermutation(n_rows, 8)
    row_numbers = np.arange(n_rows)
    shards, slots = permutation.locate(row_numbers)
    assert (
        sorted(8 * slots + shards)
        == list(row_numbers)
        == list(permutation.rows_at(shards, slots))
    )


def test_permutation_is_pseudorandom_and_deterministic_per_seed():
    row_numbers = np.arange(10_000)
    baseline, same_seed, other_seed = (
        ShardPermutation(10_000, 1, seed).locate(row_numbers)[1] for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all()
    correlations = np.corrcoef(
        [row_numbers, baseline, other_seed, np.roll(baseline, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_locates_single_row_in_large_table_and_checks_bounds():
    permutation = ShardPermutation(10**13, 4096)
    assert permutation.rows_at(*permutation.locate([10**13 - 1])) == [10**13 - 1]
    with pytest.raises(ValueError, match="outside"):
        permutation.locate([10**13])


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 7)
    written_df = write_shards(
        assign_shards(make_documents(spark, ROWS), 3), str(tmp_path / "out"), 16
    )
    assert_rows_kept(written_df.select("row.*"), ROWS)
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS[shard::3])))
    assert to_multiset(
        assign_shards(make_documents(spark, ROWS[::-1]).repartition(5), 3)
    ) == to_multiset(written_df)


def test_hot_key_duplicates_get_distinct_row_numbers(
    spark, monkeypatch, few_rows_make_an_id_hot
):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 7)
    rows = [*ROWS[:100], *[(None, "hot")] * 50]
    actual = (
        assign_shards(make_documents(spark, rows), 3)
        .select("row_number", "row.*")
        .collect()
    )
    assert sorted(row.row_number for row in actual) == list(range(150))
    hot_row_numbers = [row.row_number for row in actual if row.text == "hot"]
    assert (
        len(hot_row_numbers) == 50 and max(hot_row_numbers) - min(hot_row_numbers) > 100
    )


def test_shard_assignments_job_assigns_each_document_once(
    spark, small_dir, stored_rows
):
    actual = queries.shard_assignments(spark, small_dir).collect()
    assert sorted(8 * row.slot + row.shard for row in actual) == list(
        range(len(stored_rows))
    )
    assert Counter((*row[:4], row.grown_shard) for row in actual) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in stored_rows
    )

"""Test SimHash fingerprints against a bitwise reference, and clusters against all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketcast.llm import queries, simhash
from basketcast.llm.components import find_connected_components
from basketcast.workspace import create_small_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_kept,
    to_multiset,
    make_documents,
    lower,
    generate_text,
    words,
)

ROWS = [
    *[(n, f"{generate_text(1, 400)} note {n}") for n in range(20, 40)],
    (3, generate_text(2, 80)),
    (2, generate_text(2, 80).upper()),
    (None, generate_text(2, 80)),
    (4, "two shingles make a tie"),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[k : k + 4]) for k in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints):
    unvisited = set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= 4
            }
            component += neighbors
            unvisited -= neighbors
        yield component


def classes(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    for component in connected_components(fingerprints):
        cluster = [
            (*row, fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in component
        ]
        yield sorted(cluster, key=lambda row: (row[0] is None, row[0] or 0))


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), dtype=np.uint64)
    bit_diffs = bits.sum(axis=1)
    for fixed_mask in (0, *simhash.build_covering_masks(4)[::10]):
        masks = np.array(simhash.build_covering_masks(4, fixed_mask), dtype=np.uint64)
        candidate_diffs = bit_diffs[bit_diffs & np.uint64(fixed_mask) == 0]
        assert (candidate_diffs[:, None] & masks == 0).any(axis=1).all()
        assert np.bitwise_count(masks).min() >= (48 if fixed_mask else 32)


@pytest.mark.parametrize("crowded", [2048, 3])
def test_similarity_edges_yield_same_components_as_all_pairs(spark, crowded):
    rng = random.Random(6)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.choice([1, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = (
        np.array(fingerprints, dtype=np.uint64).view(np.int64).tolist()
    )
    df = create_small_frame(spark, zip(signed_fingerprints), "fingerprint bigint")
    actual = find_connected_components(
        simhash.build_similarity_edges(df, 4, crowded)
    ).collect()
    expected = [
        (node, min(component))
        for component in connected_components(signed_fingerprints)
        for node in component
        if node != min(component)
    ]
    assert sorted(actual) == sorted(expected)


def test_chain_and_hub_nodes_map_to_component_minimum(spark):
    chain = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, n) for n in range(100, 130)],
        (500, 500),
        (200, 100),
    ]
    actual = find_connected_components(
        create_small_frame(spark, edges, "node bigint, root bigint")
    ).collect()
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]
    assert sorted(actual) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [cluster[0][:2] for cluster in classes(ROWS)]
    assert len(expected) < len(ROWS) - 20
    assert_rows_kept(
        simhash.drop_near_duplicates(make_documents(spark, ROWS)), expected
    )


def test_simhash_components_job_matches_reference_with_edge_cases(
    spark, stored_rows, tmp_path
):
    rows = [(doc_id + 1000, text) for doc_id, text in stored_rows] + ROWS
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.simhash_components(spark, str(tmp_path))) == Counter(
        (doc_id, f"{fingerprint:016x}", cluster[0][0])
        for cluster in classes(rows)
        for doc_id, _, fingerprint in cluster
    )

"""Test sketch-based substring deduplication against an exact index of all windows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketcast.llm import queries, substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    generate_text,
    sha256,
    words,
)

PASSAGE = generate_text(1, 60)
ROWS = [
    (5, f"{generate_text(2, 20)} {PASSAGE} {PASSAGE}"),
    (6, f"{PASSAGE}\t{generate_text(3, 20)}\n {PASSAGE}"),
    (7, PASSAGE),
    (8, " ".join(PASSAGE.split()[:12])),
    (9, PASSAGE.upper()),
    (10, "again " * 13),
    (None, PASSAGE),
    (1000, generate_text(907, 55)),
    *[(n, generate_text(4, 40)) for n in range(100, 160)],
    *EDGE_CASE_ROWS,
]


def reference_deduplicate(rows, width=13):
    docs = [(doc_id, words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(
        docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        removed_positions = set()
        for start in range(len(tokens) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + width]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduplicated_text = " ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduplicated_text


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 9000, "counters_per_window": 0.3}]
)
def test_result_is_independent_of_block_and_sketch_size(spark, sizes):
    actual = substrings.remove_duplicate_substrings(
        make_documents(spark, ROWS), **sizes
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(reference_deduplicate(ROWS))
    removed_spans = {row.doc_id: row.removed for row in actual}
    assert [removed_spans[n] for n in (5, 6, 7)] == [
        [],
        [(0, 60), (80, 140)],
        [(0, 60)],
    ]


def test_hot_key_duplicates_can_span_multiple_blocks(spark, few_rows_make_an_id_hot):
    rows = [*ROWS[:8], *[(6, PASSAGE), (3, generate_text(3, 20))] * 20]
    actual_df = substrings.remove_duplicate_substrings(
        make_documents(spark, rows), block_bytes=2000
    )
    assert to_multiset(actual_df.drop("removed")) == Counter(
        reference_deduplicate(rows)
    )


@pytest.mark.parametrize("width", [1, 6])
def test_custom_window_widths_with_small_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("abc", k=n % 17))) for n in range(60)]
    actual_df = substrings.remove_duplicate_substrings(
        make_documents(spark, rows), width, block_bytes=150
    )
    assert to_multiset(actual_df.drop("removed")) == Counter(
        reference_deduplicate(rows, width)
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    codes = (
        np.random.default_rng(1).choice(2**31, 20_000, replace=False).astype(np.int32)
    )
    shard_table = pa.table(
        {"block": [0, 1], "shard": [0, 0], "codes": [codes, codes[:500]]}
    )
    estimates = substrings._query_sketch_shard(
        shard_table, substrings.COUNTERS_PER_WINDOW
    )
    first_block_flags, second_block_flags = estimates["answers"].to_pylist()
    assert (
        all(first_block_flags[:500] + second_block_flags)
        and sum(first_block_flags[500:]) < 100
    )


def test_repeated_passages_job_matches_reference(spark, small_dir, stored_rows):
    expected = Counter(
        (*row[:3], sha256(row[3])) for row in reference_deduplicate(stored_rows)
    )
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == expected

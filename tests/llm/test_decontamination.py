"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from basketcast.llm import queries
from basketcast.llm.decontamination import drop_contaminated, find_overlaps
from basketcast.operators import lookup
from basketcast.workspace import create_small_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_kept,
    to_multiset,
    make_documents,
    lower,
    generate_text,
    sha256,
)
from tests.support import read_rows

QUESTION = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (11, "one"),
    (12, "straße İi no break"),
    (13, "again, again, again, again"),
    (14, "école"),
    (15, None),
    (16, "?!"),
    (None, generate_text(907, 12)),
]
DOCUMENT_ROWS = [
    (1, f"{generate_text(2, 30)} {QUESTION.upper()} {generate_text(3, 30)} {QUESTION}"),
    (2, " -- ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12])),
    *EDGE_CASE_ROWS,
]


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_overlaps(rows, items):
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ids_by_window[tuple(tokens[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_window)):
            for start in range(len(tokens) - length + 1):
                if ids := ids_by_window.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        yield doc_id, len(tokens), len(matched_positions), tuple(sorted(matched_ids))


def make_benchmark(spark, items):
    return create_small_frame(spark, items, "item_id bigint, text string")


def test_finds_overlaps_with_edge_case_rows_and_short_items(spark):
    actual = find_overlaps(
        make_documents(spark, DOCUMENT_ROWS), make_benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    summary = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    )
    assert summary == Counter(reference_overlaps(DOCUMENT_ROWS, BENCHMARK_ITEMS))
    spans = {row.doc_id: row.spans for row in actual}
    assert (spans[1], spans[2], spans[3]) == ([(30, 55), (85, 110)], [(0, 10)], [])


def test_benchmark_overlap_job_matches_reference(spark, small_dir, stored_rows):
    items = [tuple(row.values()) for row in read_rows(small_dir, "benchmark")]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_overlaps(stored_rows, items)
    )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, small_dir)) == expected


def test_partial_containment_finds_all_matches_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    rng = random.Random(4)
    item, *docs = (rng.choices("abc", k=size) for size in (9, *[40] * 30))

    def count_matched_words(doc):
        matched_positions = set()
        for window in (item[:8], item[1:]):
            for start in range(len(doc) - 7):
                n_shared = sum(
                    window[k : k + 2] == doc[start + k : start + k + 2]
                    for k in range(7)
                )
                matched_positions.update(
                    range(start, start + 8) if n_shared >= math.ceil(0.7 * 7) else ()
                )
        return len(matched_positions)

    rows = [(doc_id, " ".join(doc)) for doc_id, doc in enumerate(docs)]
    overlaps_df = find_overlaps(
        make_documents(spark, rows),
        make_benchmark(spark, [(1, " ".join(item))]),
        8,
        2,
        0.7,
    )
    expected = dict(enumerate(map(count_matched_words, docs)))
    assert dict(overlaps_df.select("doc_id", "n_hit").collect()) == expected
    assert 0 < sum(map(bool, expected.values())) < len(docs)


def test_only_contaminated_rows_are_dropped(spark, either_join):
    clean_rows = [
        row
        for row, overlap in zip(
            DOCUMENT_ROWS, reference_overlaps(DOCUMENT_ROWS, BENCHMARK_ITEMS)
        )
        if not overlap[2]
    ]
    assert_rows_kept(
        drop_contaminated(
            make_documents(spark, DOCUMENT_ROWS), make_benchmark(spark, BENCHMARK_ITEMS)
        ),
        clean_rows,
    )


def test_empty_benchmark_produces_no_overlaps(spark):
    overlaps_df = find_overlaps(
        make_documents(spark, DOCUMENT_ROWS[:2]), make_benchmark(spark, [])
    )
    assert to_multiset(overlaps_df.select("doc_id", "n_words", "n_hit")) == Counter(
        [(1, 110, 0), (2, 10, 0)]
    )


def test_rejects_invalid_min_containment(spark):
    with pytest.raises(ValueError, match="min_containment"):
        find_overlaps(
            make_documents(spark, []), make_benchmark(spark, []), min_containment=0
        )

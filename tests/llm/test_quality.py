"""Test text statistics against a Python reference, and rule learning on synthetic labels."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, expr

from basketcast.llm import quality, queries
from basketcast.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from basketcast.sources.tables import read_table
from basketcast.workspace import create_small_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_kept,
    to_multiset,
    make_documents,
    generate_text,
    words,
)

# Synthetic texts, deliberately corrupted for the tests.
LOW_QUALITY_DOCS = [(n, generate_text(n, 80).replace(" ", " ### ")) for n in range(10)]
ROWS = [
    *LOW_QUALITY_DOCS,
    *[(n, generate_text(n, 80)) for n in range(10, 30)],
    (30, "a b c d a b c\n\n \nx <y>\nx <y>\n \nx <y>\r"),
    (31, "a a a a"),
    (32, generate_text(32, 49)),
    (33, generate_text(33, 50)),
    (34, " ".join([generate_text(34, 15)] * 2 + [generate_text(35, 30)])),
    (35, " ".join([generate_text(34, 15)] * 2 + [generate_text(35, 29)])),
    *EDGE_CASE_ROWS,
]


def counted(doc_id, text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def labels(spark, rows):
    return create_small_frame(spark, rows, "doc_id bigint, quality int")


def test_counts_and_base_rules_match_reference(spark):
    verdicts_df = quality.evaluate_quality(make_documents(spark, ROWS), [])
    expected = [counted(*row) for row in ROWS]
    assert to_multiset(verdicts_df.drop("reason")) == Counter(
        (*row, not row[-1]) for row in expected
    )
    assert [row[-1] for row in expected if row[0] in range(32, 36)] == [
        True,
        False,
        False,
        True,
    ]


def test_statistics_for_short_and_null_text(spark):
    docs_df = make_documents(spark, [(1, "a 12 #!\na 12 #!\nxyz end."), (2, None)])
    stats_df = quality.compute_text_statistics(docs_df).select(
        *quality.STATISTIC_COLUMNS
    )
    short_text_stats = (8, 17 / 8, 2 / 8, 2 / 8, 3 / 8, 8 / 3, 1 / 3, 6 / 8)
    assert to_multiset(stats_df) == Counter(
        [short_text_stats, (0,) * len(short_text_stats)]
    )


def test_quality_verdicts_job_matches_reference(spark, small_dir, stored_rows):
    verdicts_df = queries.quality_verdicts(spark, small_dir).drop("kept", "reason")
    assert to_multiset(verdicts_df) == Counter(counted(*row) for row in stored_rows)


def test_rule_learning_tolerates_null_and_conflicting_labels(spark):
    docs_df = make_documents(spark, ROWS)
    label_rows = [(n, int(n >= 10)) for n in range(3, 25)] + [
        (None, 0),
        (4, 0),
        (12, 0),
        (26, None),
    ]
    rules = quality.learn_quality_rules(docs_df, labels(spark, label_rows))
    clean_rows = [
        row for row in ROWS if row not in LOW_QUALITY_DOCS and not counted(*row)[-1]
    ]
    assert_rows_kept(quality.drop_low_quality(docs_df, rules), clean_rows)


def test_empty_or_single_class_labels_produce_no_rules(spark):
    for label_rows in ([], [(1, 0), (2, 0)], [(11, 1), (12, 1)]):
        assert (
            quality.learn_quality_rules(
                make_documents(spark, ROWS[:20]), labels(spark, label_rows)
            )
            == []
        )


def test_rules_generalize_to_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=150
    )
    held_out_df = quality.evaluate_quality(
        docs_df.filter("doc_id % 2 = 1"), rules
    ).join(labels_df, "doc_id")
    confusion_matrix = to_multiset(
        held_out_df.filter("not base_failed").select("kept", "quality")
    )
    assert (
        confusion_matrix[False, 0] >= 5
        and confusion_matrix[False, 1] + confusion_matrix[True, 0] <= 1
    )


def test_recovers_known_decision_list_from_noisy_labels(spark):
    rng = random.Random(3)
    points = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(3000)]
    rows = [(n, *point, rng.random() < 0.03) for n, point in enumerate(points)]
    df = create_small_frame(
        spark, rows, "n int, a double, b double, c double, d double, flip boolean"
    )
    true_label = expr("a > 0.2 and b <= -0.1 or c > 0.8")
    noisy_label = true_label != col("flip")
    is_held_out = expr("n % 3 = 0")
    rules = learn_rules(df.filter("n < 2000"), list("abcd"), noisy_label, is_held_out)
    rule_features = [
        sorted({condition.statistic for condition in rule.conditions}) for rule in rules
    ]
    assert rule_features[:2] == [["a", "b"], ["c"]]
    assert (
        df.filter("n >= 2000")
        .filter(first_matching_rule(rules).isNotNull() != true_label)
        .count()
        < 20
    )


def test_returns_first_matching_rule_and_none_for_missing_values(spark):
    rules = [Rule((Condition("a", True, 2.0),)), Rule((Condition("a", False, 5.0),))]
    df = create_small_frame(
        spark, [(3.0,), (1.0,), (None,), (float("nan"),)], "a double"
    )
    matched_rules = [row[0] for row in df.select(first_matching_rule(rules)).collect()]
    assert matched_rules == ["a > 2.0", "a <= 5.0", None, None]

"""Test GRU gradients against finite differences, and scores against reference unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from basketcast.llm import gru, queries
from basketcast.llm.language_model import GruSettings, LanguageModel
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, lower, generate_text, words
from tests.support import read_rows


@pytest.fixture
def weights():
    template = gru.Weights.initial(np.ones((3, 4)), hidden=5, seed=1)
    return template.viewing(
        np.random.default_rng(2).normal(0, 0.5, len(template.flat()))
    )


def reference_score(weights, symbols):
    """Compute one document's log-likelihood directly from the model equations."""
    state = np.zeros(weights.recurrent.shape[1])
    previous = gru.END
    total = 0.0
    for symbol in symbols:
        x = np.split(
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0], 3
        )
        h = np.split(weights.recurrent @ state, 3)
        reset, update = (1 / (1 + np.exp(-x[k] - h[k])) for k in (0, 1))
        state = update * state + (1 - update) * np.tanh(x[2] + reset * h[2])
        class_id, member_id = divmod(symbol, weights.members.shape[1])
        class_logits = weights.classes @ state + weights.class_bias[:, 0]
        member_logits = (
            weights.members[class_id] @ state + weights.member_bias[class_id, :, 0]
        )
        total += class_logits[class_id] - np.logaddexp.reduce(class_logits)
        total += member_logits[member_id] - np.logaddexp.reduce(member_logits)
        previous = symbol
    return total


def tokens(text):
    return [*words(lower(text)), None]


def assert_unigram_scores(actual, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in actual
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4], rel=1e-10
        )


def test_gradients_match_finite_differences(weights):
    batch = [[[3, 7, 0], [11, 3, 0]], [[5, 5, 9, 1, 2, 0]]]
    targets = np.array([sum(docs, []) for docs in batch], dtype=np.int16).T
    analytic_grads, _ = gru.gradients(
        weights, np.roll(targets, 1, axis=0), targets, np.zeros((5, 2))
    )

    def loss(params):
        return -sum(
            reference_score(weights.viewing(params), doc)
            for docs in batch
            for doc in docs
        )

    params = weights.flat()
    numeric_grads = [
        (loss(params + h) - loss(params - h)) / 2e-6 for h in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(analytic_grads.flat(), numeric_grads, atol=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "MAX_LANES", 3)
    monkeypatch.setattr(gru, "SYMBOLS_PER_WINDOW", 8)
    rng = np.random.default_rng(3)
    docs = [[*rng.integers(1, 12, size), gru.END] for size in (0, 40, 7, 7, 0, 19, 1)]
    scores = gru.compute_log_likelihoods(weights, np.concatenate(docs).astype(np.int16))
    np.testing.assert_allclose(scores, [reference_score(weights, doc) for doc in docs])


def test_training_learns_dependency_that_requires_hidden_state():
    first_words = np.random.default_rng(4).integers(1, 3, 3000)
    symbols = np.array(
        [[word, 3, 3, word, gru.END] for word in first_words], dtype=np.int16
    ).ravel()
    weights = gru.Weights.initial(np.bincount(symbols).reshape(2, 2), hidden=8, seed=1)
    for _ in range(8):
        weights = gru.train(weights, symbols, window=16, learning_rate=0.03)
    assert gru.compute_log_likelihoods(weights, symbols).mean() > 1.3 * math.log(0.5)


def test_edge_case_scores_are_independent_of_count_lookup_size(spark):
    train_rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 300))]
    rows = [
        *train_rows,
        (2, "ONE unheard-of word"),
        (3, generate_text(3, 200, vocabulary=9000)),
    ]
    model = LanguageModel.fit(
        make_documents(spark, train_rows), GruSettings(n_stages=2)
    )
    full_lookup_rows, small_lookup_rows = (
        model.score(make_documents(spark, rows), size).collect() for size in (10_000, 5)
    )
    for actual in (full_lookup_rows, small_lookup_rows):
        assert_unigram_scores(actual, rows, [text for _, text in train_rows])
    scores = sorted(row.score for row in full_lookup_rows)
    assert (
        scores == pytest.approx(sorted(row.score for row in small_lookup_rows))
        and scores[-1] < 0
    )


def test_model_fit_on_empty_corpus_scores_uniformly(spark):
    rows = [(1, "some words"), (2, None)]
    model = LanguageModel.fit(make_documents(spark, []), GruSettings(n_stages=1))
    actual = model.score(make_documents(spark, rows)).collect()
    assert_unigram_scores(actual, rows, [])
    for row in actual:
        assert row.score == pytest.approx(
            -row.n_tokens * math.log10(model.symbols.count)
        )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    actual = queries.language_model_scores(spark, medium_dir).collect()
    assert_unigram_scores(
        actual, rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        r.n_tokens for r in held_out_rows
    )

"""Test the fold-based BPE merges against the tiktoken library."""

import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketcast.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, sha256


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


def make_tiktoken_encoding(vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_round_trip_with_small_blocks(spark, vocabulary, library):
    rng = random.Random(5)
    fragments = [*"aab eE\n\t'sd1٣é漢😀.  \x85\x1f́", "'ll", "  ", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(fragments, k=80))) for n in range(100)]
    rows += [
        (n, "".join(rng.choices("etaoinshr", k=n))) for n in (255, 256, 257, 50_000)
    ]
    rows += [
        (300, "a" * 100_001),
        (301, " " * 5000 + "x"),
        (302, "=" * 255),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode(
        make_documents(spark, rows), vocabulary, block_bytes=2000, known_words=300
    )
    result_df = encoded_df.withColumn(
        "bytes", bpe.decode_tokens(col("ids"), vocabulary)
    )
    assert to_multiset(result_df) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_token_digests_job_matches_tiktoken(spark, small_dir, stored_rows, library):
    encoded = [
        (doc_id, text, library.encode_ordinary(text)) for doc_id, text in stored_rows
    ]
    assert to_multiset(queries.token_digests(spark, small_dir)) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )


def test_handles_out_of_order_and_unreachable_merges(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aab",
        b"bb",
        b"aa",
        b"cab",
        b"aabaab",
    ]
    tiny_vocab = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    rows = list(enumerate(["cab", "ccab", "aaaaab", "aabaabb", "aabaaba" * 50, None]))
    expected = {
        n: make_tiktoken_encoding(tiny_vocab).encode_ordinary(text or "")
        for n, text in rows
    }
    assert (
        dict(
            bpe.encode(make_documents(spark, rows), tiny_vocab, block_bytes=1).collect()
        )
        == expected
    )


@given(st.text("abeinrstéß", min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_heap_merge_matches_tiktoken(vocabulary, library, word):
    assert bpe._merge_with_heap(
        word.encode(), vocabulary.ranks
    ) == library.encode_ordinary(word)


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_query_plan_does_not_inline_rank_map(spark, vocabulary, capsys):
    bpe.encode(make_documents(spark, [(1, "some words")]), vocabulary).explain(
        "formatted"
    )
    assert len(capsys.readouterr().out) < 50_000

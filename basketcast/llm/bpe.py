"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions.

Texts are pre-tokenized into words with the tokenizer's pattern. Higher-order functions then apply
the ranked merges to the bytes of each distinct word, with the rank map as a per-task constant.

Words are deduplicated within each task, not across the corpus, because joining them back would
shuffle several times the input size. One Arrow step dictionary-encodes the documents and emits the
words the task has not cached yet, and another maps the dictionary codes to token ids. No shuffle
is needed.
"""

import base64
import heapq
import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    get,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

from basketcast.llm.blocks import CodedWords, rebatch_by_size
from basketcast.llm.documents import estimate_text_bytes, select_texts, extract_words
from basketcast.operators.columns import complex_literal
from basketcast.workspace import get_parallelism, create_small_frame

# Pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 4 << 20

# Small partitions are coalesced to about this much text per task, so most words are cache hits.
TASK_BYTES = 128 << 20

# A task clears its word cache once it holds more words than this.
MAX_CACHED_WORDS = 1 << 21

# The Spark merge expression is quadratic in word length, so words of at least LONG_WORD_BYTES are
# merged in Python with a heap.
POSITION_BITS = 8
LONG_WORD_BYTES = 1 << POSITION_BITS

_BLOCK_SCHEMA = "doc_ids array<bigint>, codes array<array<int>>, words array<array<int>>, n_known bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Byte sequences with their ranks. A token's id is its rank, and lower ranks merge first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` rank file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def keys(self) -> np.ndarray:
        """Map each rank to an order-preserving key, spacing out the frequent low ranks."""
        size = max(self.ranks.values()) + 1
        return np.array(
            [math.isqrt(4 * size * rank) for rank in range(size)], dtype=np.int32
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left, right, merged) ranks for every token pair that concatenates to a token."""
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self.ranks and token[split:] in self.ranks:
                    yield self.ranks[token[:split]], self.ranks[token[split:]], rank


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    known_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Return the `doc_id` and token `ids` of each row. Null or empty text yields no tokens.

    Special token strings are treated as ordinary text. Among equally ranked pairs, the leftmost
    merges first. Letters and digits follow the JVM's Unicode version. `block_bytes` and
    `known_words` bound a task's memory usage and do not affect the result.
    """
    docs, keys = select_texts(docs), vocabulary.keys()
    n_tasks = max(
        get_parallelism(docs.sparkSession), estimate_text_bytes(docs) // TASK_BYTES
    )
    words = extract_words(col("text"), f"(?U){vocabulary.pattern}").alias("words")
    blocks = docs.coalesce(n_tasks).select("doc_id", words)
    blocks = blocks.mapInArrow(
        lambda batches: _dictionary_encode_blocks(
            rebatch_by_size(batches, block_bytes), vocabulary, known_words
        ),
        _BLOCK_SCHEMA,
    )
    with_rank_map = blocks.withColumn(
        "rank_map", _build_rank_map(docs.sparkSession, vocabulary)
    )
    merged_words = transform("words", lambda word: _apply_merges(word, col("rank_map")))
    merged_blocks = with_rank_map.withColumn("words", merged_words).drop("rank_map")
    return merged_blocks.mapInArrow(
        lambda batches: _lookup_token_ids(batches, keys),
        "doc_id bigint, ids array<int>",
    )


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. An out-of-range id raises an error."""
    by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens = complex_literal(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], "array<binary>"
    )
    # Casts between binary and string are lossless, and array_join only accepts strings.
    tokens = tokens.cast("array<string>")
    return array_join(transform(ids, lambda token_id: tokens[token_id]), "").cast(
        "binary"
    )


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a lookup of merged token keys, indexed by the XOR of a pair's keys, then its left key.

    Spark map lookups are linear scans, so the rank map is bucketed into an array of small maps. It
    is a scalar subquery because the driver would retain a full literal in every past query plan.
    """
    keys = vocabulary.keys().tolist()
    buckets = [None] * (1 << keys[-1].bit_length())
    for left, right, merged in vocabulary.merges():
        bucket = keys[left] ^ keys[right]
        entry = (keys[left], keys[merged] << POSITION_BITS)
        buckets[bucket] = [*(buckets[bucket] or ()), entry]
    return create_small_frame(
        spark, [(buckets,)], "rank_map array<map<int, int>>"
    ).scalar()


def _apply_merges(word: Column, rank_map: Column) -> Column:
    """Repeatedly merge the lowest-ranked pair in an array of token keys until none can be merged.

    A pair's position is packed into the bits below its rank, so a single `array_min` finds both the
    merged token and its position.
    """

    def lookup_rank(left: Column, right: Column) -> Column:
        return rank_map[left.bitwiseXOR(right)][left]

    def merge_step(tokens: Column, size_if_unfinished: Column) -> Column:
        def pack_rank(token: Column, position: Column) -> Column:
            return lookup_rank(token, get(tokens, position + 1)).bitwiseOR(position)

        def merge_pair(best_pair: Column) -> Column:
            position = best_pair.bitwiseAND(LONG_WORD_BYTES - 1)
            before = F.slice(tokens, 1, position)
            after = F.slice(tokens, position + 3, LONG_WORD_BYTES)
            return concat(before, array(shiftright(best_pair, POSITION_BITS)), after)

        merged = transform(array(array_min(transform(tokens, pack_rank))), merge_pair)[
            0
        ]
        return coalesce(when(F.size(tokens) == size_if_unfinished, merged), tokens)

    return aggregate(sequence(F.size(word), lit(2)), word, merge_step)


def _dictionary_encode_blocks(
    blocks: Iterator[pa.RecordBatch], vocabulary: Vocabulary, known_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block, with codes indexing the `n_known` cached words, then its new ones."""
    cache = pa.array([], pa.string())
    for block in blocks:
        if len(cache) > known_words or cache.nbytes > 32 * known_words:
            cache = cache[:0]
        words = CodedWords.of_lists(block["words"])
        indices = pc.index_in(cache, words.distinct).fill_null(-1).to_numpy()
        codes = np.full(len(words.distinct), -1, dtype=np.int32)
        codes[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        new_words = words.distinct.take(np.flatnonzero(codes < 0))
        codes[codes < 0] = len(cache) + np.arange(len(new_words))
        columns = {
            "doc_ids": block["doc_id"],
            "codes": pa.ListArray.from_arrays(words.offsets, codes[words.codes]),
            "words": _get_initial_tokens(new_words.cast(pa.binary()), vocabulary),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        yield pa.record_batch(row | {"n_known": [len(cache)]})
        cache = pa.concat_arrays([cache, new_words])


def _lookup_token_ids(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    id_by_key = np.searchsorted(keys, np.arange(keys[-1] + 1)).astype(np.int32)
    cache = None
    for batch in batches:
        for doc_ids, codes, words, n_cached in zip(*batch.columns):
            cache = pa.concat_arrays(
                [cache, words.values] if n_cached.as_py() else [words.values]
            )
            tokens = cache.take(codes.values.flatten())
            doc_offsets = codes.values.offsets.to_numpy()
            offsets = tokens.offsets.take(doc_offsets - doc_offsets[0])
            ids = id_by_key[tokens.values.to_numpy()]
            ids_per_doc = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch({"doc_id": doc_ids.values, "ids": ids_per_doc})


def _get_initial_tokens(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's byte-level token keys. Single-token and long words are pre-merged."""
    ranks, keys = vocabulary.ranks, vocabulary.keys()
    lengths = pc.binary_length(words).to_numpy()
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    raw_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
    byte_keys = keys[[ranks[bytes([byte])] for byte in range(256)]]
    unmerged = pa.ListArray.from_arrays(offsets, byte_keys[raw_bytes])

    is_token = pc.is_in(words, pa.array(ranks.keys())).to_numpy(zero_copy_only=False)
    premerge_indices = np.flatnonzero(is_token | (lengths >= LONG_WORD_BYTES))
    merged = [
        keys[_merge_with_heap(word, ranks)]
        for word in words.take(premerge_indices).to_pylist()
    ]
    source_indices = np.arange(len(words))
    source_indices[premerge_indices] = len(words) + np.arange(len(premerge_indices))
    return pa.concat_arrays([unmerged, pa.array(merged, unmerged.type)]).take(
        source_indices
    )


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_pair(start: int | None) -> None:
        end = end_by_start.get(end_by_start.get(start))
        if end and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(end_by_start.get(start)) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start_by_end.get(start))
            push_pair(start)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]

"""Substring deduplication: remove passages that also appear in an earlier document.

Most word windows in a corpus are unique, and grouping them all would shuffle several times the
corpus size, so they are prefiltered with a count-min sketch (Cormode and Muthukrishnan, 2005):

1. Each block of documents emits a sparse partial sketch: four bytes per window, which identify one
   counter in each sketch row. The sketch is hash-partitioned into shards of bounded size, so it
   scales with the corpus. Each shard merges its partial sketches and reports to each block which
   windows have an estimated count of at least two.
2. Only those candidates are grouped, by a 128-bit key and once per block, to find their earliest
   document. The sketch never underestimates, so no duplicate is missed.
3. Each block removes the words covered by windows that occur in an earlier document.

The texts are shuffled once, into blocks, and all three steps reuse that shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from basketcast.kernels.arrays import to_list_array
from basketcast.llm.blocks import CodedWords, mix64
from basketcast.llm.documents import (
    doc_join_key,
    estimate_text_bytes,
    select_texts,
    salt_hot_ids,
)

# Every block sends a partial sketch to every shard. So that each one covers about PART_BYTES of
# text, block size grows with the square root of the corpus size, within the bounds below.
PART_BYTES = 256
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
BLOCKS_PER_TASK = 4

SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 8

_MAX_DOC_ID = np.iinfo(np.int64).max
_LOOKUP_SCHEMA = "block int, shard int, answers array<boolean>"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string, "
    "removed array<struct<start: int, end: int>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = 13,
    block_bytes: int | None = None,
    counters_per_window: float = COUNTERS_PER_WINDOW,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input. Duplicates within a document, or across rows
    with the same id, are kept. Null ids sort last. No words are removed from texts shorter than one
    window, including null texts.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        window_words: Window length in words.
        block_bytes: Bytes of text per block and per sketch shard, which bounds task memory.
            Derived from the corpus size by default.
        counters_per_window: Sketch width per window. Fewer counters let more false positives
            through to the grouping step but do not change the result.

    Returns:
        One row per input row: `doc_id`, `n_words`, `n_removed`, the remaining words joined by
        spaces as `text`, and the `removed` word ranges (end-exclusive).
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    docs = select_texts(docs)
    n_blocks = _count_blocks(estimate_text_bytes(docs), block_bytes)
    n_tasks = max(math.ceil(n_blocks / BLOCKS_PER_TASK), min(n_blocks, 8))
    block = pmod(xxhash64("doc", "copy"), lit(n_blocks)).cast("int").alias("block")
    partitioned_df = salt_hot_ids(docs.select("*", doc_join_key())).select(
        "doc_id", "text", block
    )
    partitioned_df = partitioned_df.repartition(n_tasks, "block")

    def group_docs_by_block():
        return partitioned_df.toDF(*partitioned_df.columns).groupBy("block")

    def group_by_shard(parts: DataFrame):
        return parts.repartition(n_tasks, "shard").groupBy("shard")

    def group_by_block(lookup_results: DataFrame):
        return lookup_results.repartition(n_tasks, "block").groupBy("block")

    def build_windows(rows: pa.Table) -> _Windows:
        return _Windows.of(rows, window_words, n_blocks)

    parts = group_docs_by_block().applyInArrow(
        lambda rows: build_windows(rows).sketch_parts(),
        "block int, shard int, codes array<int>",
    )
    candidate_flags = group_by_shard(parts).applyInArrow(
        lambda shard: _query_sketch_shard(shard, counters_per_window), _LOOKUP_SCHEMA
    )
    candidates = group_docs_by_block().cogroup(group_by_block(candidate_flags))
    candidates = candidates.applyInArrow(
        lambda rows, flags: build_windows(rows).suspect_parts(flags),
        "block int, shard int, high array<bigint>, low array<bigint>, first_id array<bigint>",
    )
    duplicate_flags = group_by_shard(candidates).applyInArrow(
        _flag_duplicate_windows, _LOOKUP_SCHEMA
    )
    all_flags = candidate_flags.withColumn("step", lit(1)).union(
        duplicate_flags.withColumn("step", lit(2))
    )
    cogrouped = group_docs_by_block().cogroup(group_by_block(all_flags))
    return cogrouped.applyInArrow(
        lambda rows, flags: build_windows(rows).rewrite(flags), _RESULT_SCHEMA
    )


def _count_blocks(corpus_bytes: int, block_bytes: int | None) -> int:
    default_block_bytes = min(
        max(math.isqrt(corpus_bytes * PART_BYTES), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    return corpus_bytes // (block_bytes or default_block_bytes) + 1


class _Windows(NamedTuple):
    """The distinct windows of a block, sorted by key so that every step sees the same order."""

    rows: pa.Table
    words: CodedWords
    width: int
    starts: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    high: np.ndarray
    low: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int, n_shards: int) -> "_Windows":
        """Hash all window occurrences in a block and sort them by key.

        `starts` and `ids` hold each occurrence's word offset and document id. `firsts` holds the
        index of each key's first occurrence.
        """
        words = CodedWords.of_texts(rows["text"].combine_chunks())
        vocabulary = words.distinct.cast(pa.binary()).to_pylist()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), np.uint64
        )
        high, low = (
            _rolling_hash(half[words.codes], width) for half in digests.reshape(-1, 2).T
        )

        doc_indices = words.owners
        starts = np.flatnonzero(doc_indices[: len(high)] == doc_indices[width - 1 :])
        order, group_starts = _group_by_key(high[starts], low[starts])
        starts = starts[order]
        doc_ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices[starts]]
        high = high[starts[group_starts]]
        low = low[starts[group_starts]]
        shards = ((high >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
        return cls(rows, words, width, starts, doc_ids, group_starts, high, low, shards)

    def sketch_parts(self) -> pa.Table:
        """Emit one sketch entry per distinct window. Duplicates within a block are found locally."""
        return self._by_shard(self.shards, codes=self.low.astype(np.int32))

    def suspect_parts(self, candidate_flags: pa.Table) -> pa.Table:
        """Return the key and smallest document id of each window that may occur in another block."""
        candidates = np.flatnonzero(_flatten_lookup_results(candidate_flags))
        return self._by_shard(
            self.shards[candidates],
            high=self.high[candidates].view(np.int64),
            low=self.low[candidates].view(np.int64),
            first_id=np.minimum.reduceat(self.ids, self.firsts)[candidates],
        )

    def rewrite(self, lookup_results: pa.Table) -> pa.Table:
        """Remove windows seen in an earlier document, in this block or per `lookup_results`."""
        is_candidate, is_duplicate = (
            _flatten_lookup_results(lookup_results.filter(pc.field("step") == step))
            for step in (1, 2)
        )
        seen_in_other_block = np.zeros(len(self.firsts), dtype=bool)
        seen_in_other_block[is_candidate] = is_duplicate
        group_sizes = np.diff(self.firsts, append=len(self.ids))
        seen_in_block = self.ids > np.repeat(
            np.minimum.reduceat(self.ids, self.firsts), group_sizes
        )
        duplicate_starts = self.starts[
            seen_in_block | np.repeat(seen_in_other_block, group_sizes)
        ]

        coverage_deltas = np.zeros(len(self.words.codes) + 1, dtype=np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.width] -= 1
        return _remove_words(
            self.rows["doc_id"], self.words, np.cumsum(coverage_deltas[:-1]) > 0
        )

    def _by_shard(self, shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        offsets = np.append(shard_starts, len(shards)).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        block = pa.repeat(self.rows["block"][0], len(shard_starts))
        return pa.table({"block": block, "shard": shards[shard_starts], **list_columns})


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly combining shorter windows."""
    length = 1
    while length < width:
        step = min(length, width - length)
        hashes = mix64(hashes[:-step] + np.uint64(length)) + hashes[step:]
        length += step
    return hashes


def _group_by_key(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the 128-bit keys and the start offset of each key group."""
    order = np.argsort(high)
    high_changed, low_changed = (np.diff(half[order]) != 0 for half in (high, low))
    if (low_changed & ~high_changed).any():
        order = np.lexsort((low, high))
        low_changed = np.diff(low[order]) != 0
    return order, np.flatnonzero(
        np.append(True, high_changed | low_changed)[: len(order)]
    )


def _query_sketch_shard(parts: pa.Table, counters_per_window: float) -> pa.Table:
    """Merge a shard's partial sketches and flag codes with an estimated count of at least two."""
    codes = pc.list_flatten(parts["codes"]).to_numpy().astype(np.uint64)
    width = np.uint64(math.ceil(len(codes) * counters_per_window))
    is_candidate = np.ones(len(codes), dtype=bool)
    for row in range(SKETCH_DEPTH):
        counter_indices = (
            (mix64(codes + np.uint64(row << 32)) >> 32) * width >> 32
        ).view(np.int64)
        counters = np.zeros(width, dtype=np.uint32)
        np.add.at(counters, counter_indices, np.uint32(1))
        is_candidate &= counters[counter_indices] >= 2
    return _build_lookup_results(parts, "codes", is_candidate)


def _flag_duplicate_windows(parts: pa.Table) -> pa.Table:
    """Flag each candidate window that occurs in another block with a smaller document id."""
    high, low, doc_ids = (
        pc.list_flatten(parts[name]).to_numpy() for name in ("high", "low", "first_id")
    )
    order, group_starts = _group_by_key(high, low)
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    is_duplicate = np.empty(len(doc_ids), dtype=bool)
    is_duplicate[order] = doc_ids[order] > min_ids
    return _build_lookup_results(parts, "first_id", is_duplicate)


def _build_lookup_results(
    parts: pa.Table, query_column: str, flags: np.ndarray
) -> pa.Table:
    offsets = np.append(0, np.cumsum(pc.list_value_length(parts[query_column]))).astype(
        np.int32
    )
    flag_lists = pa.ListArray.from_arrays(offsets, pa.array(flags))
    return parts.select(["block", "shard"]).append_column("answers", flag_lists)


def _flatten_lookup_results(lookup_results: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(lookup_results.sort_by("shard")["answers"])
        .to_numpy()
        .astype(bool)
    )


def _remove_words(
    doc_ids: pa.ChunkedArray, words: CodedWords, is_removed: np.ndarray
) -> pa.Table:
    doc_indices, n_docs = words.owners, len(doc_ids)
    remaining_words = to_list_array(
        doc_indices[~is_removed], words.distinct.take(words.codes[~is_removed]), n_docs
    )
    # Offset positions by document index so that ranges never merge across document boundaries.
    removed_positions = np.flatnonzero(is_removed)
    shifted_positions = removed_positions + doc_indices[removed_positions]
    starts = removed_positions[np.diff(shifted_positions, prepend=-2) > 1]
    inclusive_ends = removed_positions[
        np.diff(shifted_positions, append=_MAX_DOC_ID) > 1
    ]
    doc_offsets = words.offsets[doc_indices[starts]]
    bounds = [
        (bound - doc_offsets).astype(np.int32) for bound in (starts, inclusive_ends + 1)
    ]
    ranges = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.lengths,
            "n_removed": np.bincount(doc_indices[removed_positions], minlength=n_docs),
            "text": pc.binary_join(remaining_words, " "),
            "removed": to_list_array(doc_indices[starts], ranges, n_docs),
        }
    )

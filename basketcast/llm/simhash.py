"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

In a covering family (Pagh, SODA 2016), every set of `radius` bits is excluded by at least one mask.
Two fingerprints within that Hamming distance always share a bucket, so there are no false negatives.

Identical fingerprints are deduplicated first. A hot bucket is split with a second covering family
over the bits its mask excludes, which limits it to about 2^16 fingerprints. Each bucket emits a
spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from basketcast.llm.components import find_connected_components, union_components
from basketcast.llm.documents import (
    doc_join_key,
    lower_ascii,
    text_or_empty,
    join_verdicts,
    extract_words,
)
from basketcast.operators.columns import complex_literal, add_columns_without_pushdown
from basketcast.operators.lookup import join_lookup
from basketcast.workspace import materialize, get_parallelism

N_BITS = 64
MAX_RADIUS = 7
HOT_BUCKET_THRESHOLD = 2048

# Each fingerprint is exploded into every LSH table, so size tasks by output rows, not input rows.
ENTRIES_PER_TASK = 500_000

# Maximum number of hashes a task unpacks into bits at a time.
HASHES_PER_CHUNK = 65_535


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return 2^(radius + 1) - 1 masks such that any `radius` free bits are excluded by some mask.

    Each free bit (one outside `fixed_mask`) is assigned a vector over GF(2), and mask v keeps the
    bits whose vector has an odd dot product with v. Any `radius` vectors of length `radius + 1` are
    orthogonal to some nonzero v.
    """
    n_masks = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(N_BITS) if not fixed_mask >> bit & 1]
    vectors = {bit: i % n_masks + 1 for i, bit in enumerate(free_bits)}
    return [
        fixed_mask
        | sum(
            1 << bit for bit, vector in vectors.items() if (vector & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    ]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's `doc` key and its SimHash `fingerprint` as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates,
    so ties yield 0. A short text is a single shingle, and a text with no words has fingerprint 0.
    """
    words = col("words")
    columns = {
        "doc": doc_join_key(),
        "words": extract_words(lower_ascii(text_or_empty())),
    }
    starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))

    def hash_shingle(start: Column) -> Column:
        shingle = [get(words, start + k) for k in range(shingle_words)]
        return xxhash64(concat_ws(" ", *shingle))

    hashes = when(size(words) > 0, transform(starts, hash_shingle)).otherwise(array())
    hashed_docs = add_columns_without_pushdown(
        add_columns_without_pushdown(docs.select("doc_id", "text"), columns),
        {"h": hashes},
    )
    return hashed_docs.select(
        "doc", arrow_udf(_bitwise_majority, "bigint")("h").alias("fingerprint")
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within `radius`."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    masks = build_covering_masks(radius)
    refined_masks = complex_literal(
        [
            _to_signed_int64(build_covering_masks(radius, base_mask))
            for base_mask in masks
        ],
        "array<array<long>>",
    )
    mask = complex_literal(_to_signed_int64(masks), "array<long>")[col("table")]
    fingerprint = col("fingerprint")

    table_ids = explode(sequence(lit(0), lit(len(masks) - 1))).alias("table")
    n_tasks = max(
        get_parallelism(fingerprints.sparkSession),
        fingerprints.count() * len(masks) // ENTRIES_PER_TASK,
    )
    entries = (
        fingerprints.select(fingerprint)
        .distinct()
        .repartition(n_tasks)
        .select(fingerprint, table_ids)
    )
    entries = entries.withColumn("key", fingerprint.bitwiseAND(mask))
    hot_buckets = (
        entries.groupBy("table", "key")
        .count()
        .filter(col("count") > hot_bucket_threshold)
    )
    entries = join_lookup(entries, hot_buckets, ["table", "key"], spread_by=fingerprint)
    bucket_masks = when(col("count").isNull(), array(mask)).otherwise(
        refined_masks[col("table")]
    )
    entries = entries.select(fingerprint, explode(bucket_masks).alias("mask"))

    buckets = entries.groupBy("mask", fingerprint.bitwiseAND(col("mask")))
    buckets = buckets.agg(collect_set(fingerprint).alias("members")).filter(
        "size(members) > 1"
    )
    return buckets.select("members").mapInArrow(
        lambda batches: _find_spanning_edges(batches, radius),
        "node bigint, root bigint",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `radius`.

    Null and empty texts have fingerprint 0 and so share a cluster. Duplicate rows are preserved.

    Returns:
        One row per document: `doc_id`, its `doc` key, `fingerprint`, the cluster's `first` document
        key and `class_size`, and `component_id`. The component id is the smallest id in the
        cluster, or null if all its ids are null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = find_connected_components(
        build_similarity_edges(fingerprints, radius, hot_bucket_threshold)
    )
    labeled_df = join_lookup(
        fingerprints, components.toDF("fingerprint", "root"), ["fingerprint"], "doc"
    )
    labeled_df = labeled_df.withColumn("root", coalesce("root", "fingerprint"))
    sort_key = struct(col("doc.doc_id").isNull(), "doc")
    clusters = labeled_df.groupBy("root").agg(
        F.min(sort_key)["doc"].alias("first"), count("*").alias("class_size")
    )
    clustered_df = join_lookup(
        labeled_df, clusters.filter("class_size > 1"), ["root"], spread_by="doc"
    )
    return clustered_df.selectExpr(
        "doc.doc_id",
        "doc",
        "fingerprint",
        "ifnull(first, doc) as first",
        "ifnull(class_size, 1) as class_size",
        "ifnull(first, doc).doc_id as component_id",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, choosing the smallest id."""
    clustered_df = cluster_near_duplicates(docs, **options).filter("class_size > 1")
    doc_counts = clustered_df.groupBy("doc", expr("doc = first").alias("stays")).count()
    keep_flags = materialize(
        doc_counts.filter("not stays or count > 1").select("doc", "stays")
    )
    flagged_df = join_verdicts(docs, keep_flags)
    deduplicated_df = flagged_df.filter("stays is null")
    if not keep_flags.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(["doc"])
        )
    return deduplicated_df.select("row.*")


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _bitwise_majority(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, N_BITS // 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), N_BITS), dtype=np.int64)
    for doc_idx, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        for chunk_start in range(start, end, HASHES_PER_CHUNK):
            bits = np.unpackbits(
                hash_bytes[chunk_start : min(chunk_start + HASHES_PER_CHUNK, end)]
            )
            bit_counts[doc_idx] += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and link each to the smallest in its component."""
    for batch in batches:
        buckets = batch.column(0)
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        positions = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            positions = positions[positions + offset < bucket_ends[positions]]
            matches = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= radius
            ]
            roots = union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )

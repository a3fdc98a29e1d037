"""Deterministic shuffling of rows into shards.

Rows are numbered by document key, and a seeded permutation maps each row number to its shuffled
position. The permutation is a Feistel network with cycle walking to stay below the row count
(Black and Rogaway, CT-RSA 2002). It needs no lookup table and is invertible, so a data loader can
compute which row occupies any slot of any shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, struct, xxhash64

from basketcast.llm.blocks import mix64
from basketcast.llm.documents import doc_join_key, salt_hot_ids
from basketcast.operators.columns import complex_literal

N_PASSES = 8

# Target bucket size for row numbering. Every task receives one offset per bucket.
BUCKET_ROWS = 2_000
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ShardPermutation:
    """A permutation of `range(n_rows)`, distributed round-robin across `n_shards` shards."""

    n_rows: int
    n_shards: int
    seed: int = 42

    def __post_init__(self):
        if self.n_shards < 1:
            raise ValueError("there has to be at least one shard")

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row."""
        slots, shards = np.divmod(
            self._walk(row_numbers, range(N_PASSES)), self.n_shards
        )
        return shards, slots

    def rows_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number at each (shard, slot) position."""
        return self._walk(
            np.asarray(slots) * self.n_shards + shards, range(N_PASSES)[::-1]
        )

    def _walk(self, positions: np.ndarray, rounds: range) -> np.ndarray:
        positions = np.array(positions, dtype=np.int64, ndmin=1).view(np.uint64)
        if (positions >= self.n_rows).any():
            raise ValueError(f"a position is outside the {self.n_rows} rows")
        half_bits = max(math.ceil((self.n_rows - 1).bit_length() / 2), 1)
        mask = np.uint64((1 << half_bits) - 1)
        round_keys = np.random.SeedSequence(self.seed).generate_state(
            N_PASSES, np.uint64
        )
        pending = np.arange(len(positions))
        while len(pending):
            halves = [positions[pending] >> half_bits, positions[pending] & mask]
            for k in rounds:
                halves[k % 2] ^= mix64(halves[1 - k % 2] + round_keys[k]) & mask
            positions[pending] = halves[0] << half_bits | halves[1]
            pending = pending[positions[pending] >= self.n_rows]
        return positions.view(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Return each document as a `row` struct with its `row_number`, `shard` and `slot`.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends only
    on ids and texts, not on file layout or partitioning. Duplicate rows and rows with a null text
    or id each get their own slot.
    """
    numbered_df, n_rows = _assign_row_numbers(docs)
    permutation = ShardPermutation(n_rows, n_shards, seed)

    @arrow_udf("struct<shard: int, slot: bigint>")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shards, slots = permutation.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    return numbered_df.withColumn("place", locate("row_number")).select(
        "row", "row_number", "place.*"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 10_000
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet and read it back.

    The file in `shard=s/part=p` holds rows of shard s in slot order, from slot `p * rows_per_file`.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path, compression="zstd")
    return (
        sharded_df.sparkSession.read.schema(parts_df.schema)
        .parquet(path)
        .select(sharded_df.columns)
    )


def _assign_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Number rows by hash bucket, then by document key, and return them with the row count.

    Unlike range partitioning, hash bucketing needs no sampling, so the texts are shuffled once and
    never persisted.
    """
    n_buckets = min(docs.count() // BUCKET_ROWS + 1, MAX_BUCKETS)
    bucket = pmod(xxhash64("doc", "copy"), lit(n_buckets)).cast("int")
    keyed_df = salt_hot_ids(docs.select(struct("*").alias("row"), doc_join_key()))
    keyed_df = keyed_df.withColumn("bucket", bucket)
    bucket_sizes = np.zeros(n_buckets, dtype=np.int64)
    bucket_counts = keyed_df.groupBy("bucket").count().toArrow()
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    offset = complex_literal(
        (np.cumsum(bucket_sizes) - bucket_sizes).tolist(), "array<bigint>"
    )[col("bucket")]
    row_number = (
        offset + F.row_number().over(Window.partitionBy("bucket").orderBy("doc")) - 1
    )
    return keyed_df.select("row", row_number.alias("row_number")), int(
        bucket_sizes.sum()
    )

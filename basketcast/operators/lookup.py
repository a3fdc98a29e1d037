"""Joining a skewed table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from basketcast.functions.numeric import total
from basketcast.workspace import materialize

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

# Target rows per salt bucket, and the maximum number of keys to salt. Any key beyond that limit
# holds less than 1 / MAX_HOT_KEYS of all rows.
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 10_000

# Number of bits the Bloom filter sets per key, all within one 64-bit block.
BITS_PER_KEY = 4


def can_broadcast(lookup: DataFrame) -> bool:
    """Check a materialised DataFrame's row count and JSON size against the broadcast limits."""
    json_size = total(octet_length(to_json(struct("*"))))
    n_rows, n_bytes = lookup.agg(count("*"), json_size).first()
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def bloom_might_contain(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Test a row's keys against a blocked Bloom filter built from a materialised lookup table.

    Key types must match on both sides. There are no false negatives, and the false positive rate
    is about 1 in 5,000. The filter is capped at the broadcast size limit, so that rate rises
    beyond a few million keys.
    """
    n_blocks = min(lookup.count() + 1, BROADCAST_BYTES // 8)
    key_hash = xxhash64(*keys)
    block_index = pmod(shiftright(key_hash, 32), lit(n_blocks))
    mask = lit(0)
    for k in range(BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * k).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    empty_blocks = lookup.sparkSession.range(n_blocks).selectExpr(
        "id as cell", "0L as bits"
    )
    blocks = (
        empty_blocks.union(lookup.select(block_index, mask))
        .groupBy("cell")
        .agg(bit_or("bits").alias("on"))
    )
    bloom_filter = blocks.agg(
        sort_array(collect_list(struct("cell", "on")))["on"]
    ).scalar()
    return bitwise_not(bloom_filter[block_index]).bitwiseAND(mask) == 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    sparse: bool = False,
) -> DataFrame:
    """Left-join a lookup table without sending all rows of a hot key to one task.

    The lookup is broadcast if it is small enough. Otherwise rows are counted per key, and each
    hot key is salted by a hash of `spread_by`, with a bucket count proportional to its size.

    Use `sparse` for a wide, materialised input where few rows match. It costs an extra scan, but
    a Bloom filter keeps rows that cannot match out of the shuffle.
    """
    # New attribute IDs avoid an ambiguous self-join when the lookup is derived from `df`.
    lookup = materialize(lookup.toDF(*lookup.columns))
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    if not sparse:
        return _join_with_hot_key_salting(df, lookup, keys, spread_by)
    may_match = bloom_might_contain(lookup, keys)
    joined = _join_with_hot_key_salting(df.filter(may_match), lookup, keys, spread_by)
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)


def _join_with_hot_key_salting(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    key_hash = xxhash64(*keys).alias("_key")
    hot_keys = df.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SALT)
    top_hot_keys = hot_keys.orderBy(desc("count"), "_key").limit(MAX_HOT_KEYS)
    n_salts = ceil(col("count") / ROWS_PER_SALT).cast("int").alias("_salts")
    salt_counts = broadcast(materialize(top_hot_keys.select("_key", n_salts)))
    df, lookup = (
        side.select("*", key_hash).join(salt_counts, "_key", "left")
        for side in (df, lookup)
    )
    joined = salted_join(df, lookup, keys, spread_by, coalesce("_salts", lit(1)))
    return joined.drop("_key", "_salts")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    n_salts: Column,
) -> DataFrame:
    """Left-join, salting each key `n_salts` ways by a hash of `spread_by`. Supports streaming."""
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")

"""Row numbering and top-N selection that never sort a whole table or group in one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from basketcast.operators.columns import complex_literal
from basketcast.workspace import materialize

SortOrder = Sequence[Column | str]

# Maximum top-N size for which per-partition heaps are merged in a single task.
HEAP_LIMIT = 100_000
GROUP_SALTS = 64

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    name: str,
    start: int = 0,
    unique: bool = False,
    stored: bool = False,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers in the given sort order.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the
    preceding partitions. Unless the sort key is `unique`, a tie-breaker is added first so that a
    heavily duplicated key can be split across partitions. This requires materializing the input,
    unless `stored` indicates that it is read from storage in a deterministic order.
    `keep` is the function that materializes the sorted rows.
    """
    if not unique:
        df = df.withColumn("_tie", monotonically_increasing_id())
        order = [*order, "_tie"]
        df = df if stored else materialize(df)
    partitioned = (
        df.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    )
    numbered = keep(partitioned.withColumn("_serial", monotonically_increasing_id()))
    partition_id = shiftright("_serial", _ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    row_number = complex_literal(list(offsets), "array<bigint>")[partition_id] + col(
        "_serial"
    ) % (1 << _ROW_BITS)
    return numbered.withColumn(name, row_number).drop("_serial")


def add_running_totals(
    df: DataFrame, order: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals that exclude the current row.

    `totals` maps each output column to the column to sum. `order` must have no ties.
    """
    partitioned = df.repartitionByRange(*order)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    preceding_rows = (Window.unboundedPreceding, -1)
    # This global window processes only one aggregated row per partition.
    offset_window = Window.orderBy("_range").rowsBetween(*preceding_rows)
    offsets = [
        F.sum(F.sum(column)).over(offset_window).alias(name)
        for name, column in totals.items()
    ]
    with_offsets = partitioned.join(
        broadcast(partitioned.groupBy("_range").agg(*offsets)), "_range"
    )
    partition_window = (
        Window.partitionBy("_range").orderBy(*order).rowsBetween(*preceding_rows)
    )
    running_totals = {
        name: zeroifnull(name) + zeroifnull(F.sum(column).over(partition_window))
        for name, column in totals.items()
    }
    return with_offsets.withColumns(running_totals).drop("_range")


def top_n_rows(
    df: DataFrame, order: SortOrder, size: int, rank_column: str
) -> DataFrame:
    """Return the top `size` rows, ranked from 1 in `rank_column`. `order` must have no ties."""
    if size < 0:
        raise ValueError("a list cannot have a negative size")
    if size > HEAP_LIMIT:
        ranked = add_row_numbers(df, order, rank_column, start=1, unique=True)
        return ranked.filter(col(rank_column) <= size).withColumn(
            rank_column, col(rank_column).cast("int")
        )
    # Apply the limit first so the global window processes at most `size` rows.
    top_rows = df.orderBy(*order).limit(size)
    return top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def top_n_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    size: int,
    rank_column: str,
    row_key: str = "id",
) -> DataFrame:
    """Return the top `size` rows of each group, ranked from 1 in `rank_column`.

    Each group is first salted with a hash of `row_key`, so the final ranking processes at most
    `GROUP_SALTS * size` rows per group, even for skewed keys.
    """
    salt = pmod(xxhash64(row_key), lit(GROUP_SALTS))
    for partition_keys in ([*keys, salt], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        df = df.withColumn(rank_column, row_number).filter(col(rank_column) <= size)
    return df

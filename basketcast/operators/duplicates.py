"""Detect duplicate rows and keys. Raw values are compared using null-safe equality."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from basketcast.functions.numeric import quoted, total
from basketcast.operators.columns import matching_names_array, nullify_non_finite
from basketcast.operators.lookup import join_lookup


def count_duplicates(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return a single row with the total row count and the duplicate row and key counts."""
    row_counts_df = nullify_non_finite(df).groupBy(*map(quoted, df.columns)).count()
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("rows"), count("*").alias("kinds")
    )
    return key_counts_df.agg(
        total("rows").alias("n_rows"),
        total(F.col("rows") - F.col("kinds")).alias("duplicate_rows"),
        total(F.col("rows") - 1).alias("duplicate_ids"),
    )


def find_key_conflicts(sources: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Find duplicate keys in the union of the sources and report how their rows differ.

    The result has a `<name>_rows` count column per source. `n_versions` is the number of distinct
    rows for a key, and `differing_columns` lists the columns with conflicting values.
    """
    tagged_dfs = [df.withColumn("_source", lit(name)) for name, df in sources.items()]
    combined_df = nullify_non_finite(reduce(DataFrame.unionByName, tagged_dfs))
    value_cols = sorted(set(combined_df.columns) - {key, "_source"})
    source_counts = [
        count_if(F.col("_source") == name).alias(f"{name}_rows") for name in sources
    ]
    # Find duplicate keys first, so that only their rows need a full comparison.
    duplicate_keys_df = (
        combined_df.groupBy(key)
        .agg(*source_counts, (count("*") > 1).alias("_repeats"))
        .filter("_repeats")
    )
    joined_df = join_lookup(
        combined_df, duplicate_keys_df, [key], spread_by=monotonically_increasing_id()
    )
    versions_df = joined_df.filter("_repeats").drop("_source").distinct()
    conflict_flags = {
        name: expr(
            f"min({col}) < max({col}) or count({col}) between 1 and count(*) - 1"
        )
        for name, col in zip(value_cols, map(quoted, value_cols))
    }
    return versions_df.groupBy(key, *[f"{name}_rows" for name in sources]).agg(
        count("*").alias("n_versions"),
        matching_names_array(conflict_flags).alias("differing_columns"),
    )

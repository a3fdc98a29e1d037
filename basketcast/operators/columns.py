"""Helpers for selecting, validating, ordering and unpivoting columns."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from basketcast.functions.numeric import finite_or_null, quoted

COLUMN_KINDS = {
    "numeric": (NumericType,),
    "floating": (FloatType, DoubleType),
    "string": (StringType,),
    "non_numeric": (StringType, BooleanType),
}


def get_columns_by_kind(
    df: DataFrame, kind: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return column names matching a kind in `COLUMN_KINDS`. Nested and temporal types never match."""
    excluded_cols = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, COLUMN_KINDS[kind])
        and field.name not in excluded_cols
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns missing from the DataFrame."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, in order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {name: finite_or_null(name) for name in get_columns_by_kind(df, "floating")}
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble columns into one `array<double>`, in the given order."""
    return expr(f"cast(array({', '.join(map(quoted, columns))}) as array<double>)")


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map from one JSON literal; `lit` would create an expression per entry."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def matching_names_array(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def add_columns_without_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator so predicate pushdown cannot duplicate their expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions. For large
    expressions this repeats work and can stall planning. Generator output cannot be inlined.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))


def stack_entries(
    key_col: str, entries: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in `key_col` followed by its value columns.

    Unlike `unpivot`, this supports multiple value columns per entry, including aggregates.
    """
    structs = [
        struct(
            lit(key).alias(key_col),
            *[value.alias(name) for name, value in values.items()],
        )
        for key, values in entries.items()
    ]
    return inline(array(*structs))

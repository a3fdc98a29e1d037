"""Arithmetic that treats NaN and infinities as missing and never divides by zero.

Every Column operation is a call into the JVM, which adds up to seconds over dozens of columns. The
`*_sql` variants let a wide projection build each column expression in a single call.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, try_divide, when

ZERO_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Return a Column, treating a string as a single identifier even with dots or backticks."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name. Indicator names are derived from data and can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: Column | str) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    if isinstance(value, str):
        return F.expr(finite_sql(value))
    return when(F.abs(value) < math.inf, value.cast("double"))


def finite_sql(name: str) -> str:
    """Return the SQL equivalent of `finite_or_null` for a named column."""
    cast_expr = f"double({quoted(name)})"
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, null)"


def any_missing(names: Sequence[str]) -> Column:
    """Return whether any of the named numeric columns is null, NaN or infinite."""
    return F.expr(" or ".join(f"{finite_sql(name)} is null" for name in names))


def to_sql_double(value: float) -> str:
    """Format a number as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point error, such as sin(2 * pi), with an exact 0."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def snap_to_zero_sql(expr: str) -> str:
    """Return the SQL equivalent of `snap_to_zero` for an expression."""
    return f"if(abs({expr}) < {to_sql_double(ZERO_TOLERANCE)}, 0d, {expr})"


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))

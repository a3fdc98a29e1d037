"""Cleaning, counting, imputation and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
)

from basketcast.functions.numeric import as_column
from basketcast.functions.text import (
    LABEL_PATTERNS,
    canonicalize_label,
    normalize_label,
)
from basketcast.operators.columns import (
    get_columns_by_kind,
    require_columns,
    stack_entries,
)
from basketcast.operators.ranking import add_row_numbers
from basketcast.operators.stage import Stage, param
from basketcast.schema import FACTORS
from basketcast.workspace import collect_bounded, materialize

# Each level becomes a column, so high-cardinality inputs such as identifiers must be rejected.
MAX_INDICATORS = 10_000


def clean_labels(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Mapping[str, Mapping[str, str]] = LABEL_PATTERNS,
) -> DataFrame:
    """Normalise text columns and map their misspellings to canonical levels.

    If `columns` is None, all string and boolean columns are cleaned. Rules are looked up by
    lowercase column name. This operation is idempotent.
    """
    if columns is None:
        columns = get_columns_by_kind(df, "non_numeric")
    column_rules = {
        name: rules[name.lower()] for name in columns if name.lower() in rules
    }
    return df.withColumns(
        {name: normalize_label(as_column(name)) for name in columns}
    ).withColumns(
        {
            name: canonicalize_label(as_column(name), patterns)
            for name, patterns in column_rules.items()
        }
    )


def stack_levels(factors: Sequence[str] = FACTORS) -> Column:
    """Unpivot the factors into one `(factor, level_value)` row each."""
    return stack_entries(
        "factor", {name: {"level_value": as_column(name)} for name in factors}
    )


def count_levels(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Count rows per `(factor, level_value)` in one pass. Null counts as a separate level."""
    levels_df = df.select(stack_levels(factors))
    return levels_df.groupBy("factor", "level_value").agg(count("*").alias("n_rows"))


def most_frequent_level(count_col: str = "n_rows") -> Column:
    """Aggregate level counts to the mode, ignoring nulls. Ties resolve to the smallest level."""
    level = col("level_value")
    return min_by(level, when(level.isNotNull(), struct(-col(count_col), level)))


def fit_modes(df: DataFrame, factors: Sequence[str] = FACTORS) -> dict[str, str | None]:
    """Return the mode of each factor, or None if it has no non-null values."""
    return _collect_modes(count_levels(df, factors), factors)


def fill_modes(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Impute nulls in each factor with its mode."""
    return df.withColumns(
        {name: coalesce(as_column(name), lit(mode)) for name, mode in modes.items()}
    )


def build_vocabulary(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """List the indicators that one-hot encoding would produce, with no cardinality limit.

    `n_rows` is the row count for each level after mode imputation.
    """
    counts_df = materialize(count_levels(df, factors))
    level = col("level_value")
    # One row per factor.
    modes_df = counts_df.groupBy("factor").agg(
        most_frequent_level().alias("mode"),
        F.sum(when(level.isNull(), col("n_rows")).otherwise(0)).alias("n_gaps"),
    )
    sort_keys = [array_position(lit(list(factors)), col("factor")), level]
    levels_df = add_row_numbers(
        counts_df.filter(level.isNotNull()), sort_keys, "indicator_no", unique=True
    )
    is_mode = level == col("mode")
    return levels_df.join(broadcast(modes_df), "factor").select(
        "factor",
        "level_value",
        _indicator_name().alias("feature"),
        col("indicator_no").cast("int"),
        (col("n_rows") + when(is_mode, col("n_gaps")).otherwise(0)).alias("n_rows"),
        is_mode.alias("is_mode"),
    )


class LabelCleaner(Stage, Transformer):
    """Pipeline stage that applies `clean_labels`."""

    columns = param(
        "columns", "columns to clean, or None for all string and boolean ones"
    )
    rules = param("rules", "per column, the spelling patterns and their levels")
    defaults = {"columns": None, "rules": LABEL_PATTERNS}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_labels(dataset, self["columns"], self["rules"])


class CategoryEncoder(Stage, Estimator):
    """Estimator that learns the mode and levels of each cleaned factor in one pass."""

    factors = param("factors", "columns to encode")
    max_indicators = param("max_indicators", "most indicator columns to accept")
    only = param("only", "names of the indicators to make, or None for all")
    defaults = {"factors": FACTORS, "max_indicators": MAX_INDICATORS, "only": None}

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        levels = {factor: [] for factor in self["factors"]}
        if not levels:
            return CategoryEncoderModel(levels={}, modes={})
        counts_df = materialize(count_levels(dataset, self["factors"]).dropna())
        selected_df = (
            counts_df
            if self["only"] is None
            else counts_df.filter(_indicator_name().isin(*self["only"]))
        )
        error_context = (
            f"levels to encode in {', '.join(levels)}; is one of them an identifier?"
        )
        for factor, level, _ in sorted(
            collect_bounded(selected_df, self["max_indicators"], error_context)
        ):
            levels[factor].append(level)
        return CategoryEncoderModel(
            levels=levels, modes=_collect_modes(counts_df, self["factors"])
        )


class CategoryEncoderModel(Stage, Model):
    """Imputes nulls with the mode and replaces each factor with one-hot indicator columns.

    The columns are named `<factor>_<level>`. Levels not seen during fitting encode as all zeros.
    """

    levels = param("levels", "per factor, its levels in code point order")
    modes = param("modes", "per factor, the level that fills its gaps")

    @property
    def indicators(self) -> list[str]:
        """Indicator column names, ordered by factor and then by level."""
        return [
            f"{name}_{level}"
            for name, levels in self["levels"].items()
            for level in levels
        ]

    def count_unseen(self) -> Column:
        """Count the factors in a cleaned row whose level was not seen during fitting."""
        unseen_flags = [
            (as_column(name).isNotNull() & ~as_column(name).isin(levels)).cast("int")
            for name, levels in self["levels"].items()
        ]
        return sum(unseen_flags, lit(0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self["levels"])
        factors = {name: as_column(name) for name in self["levels"]}
        indicators = {
            f"{name}_{level}": factor.eqNullSafe(level).cast("double")
            for name, factor in factors.items()
            for level in self["levels"][name]
        }
        return fill_modes(dataset, self["modes"]).withColumns(indicators).drop(*factors)


def _indicator_name() -> Column:
    return concat_ws("_", "factor", "level_value")


def _collect_modes(
    counts_df: DataFrame, factors: Sequence[str]
) -> dict[str, str | None]:
    modes_df = counts_df.groupBy("factor").agg(most_frequent_level())
    return dict.fromkeys(factors) | dict(modes_df.collect())

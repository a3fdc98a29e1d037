"""Data quality checks and profiling for raw sessions, to run before fitting."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    stddev_pop,
    when,
    xxhash64,
)

from basketcast.functions.calendar import is_in_campaign
from basketcast.functions.numeric import as_column, finite_or_null, total
from basketcast.functions.text import (
    LABEL_PATTERNS,
    canonicalize_label,
    normalize_label,
)
from basketcast.operators.categories import clean_labels, count_levels, stack_levels
from basketcast.operators.columns import (
    get_columns_by_kind,
    matching_names_array,
    nullify_non_finite,
    stack_entries,
)
from basketcast.operators.scaling import RangeScaler
from basketcast.schema import FACTORS, KNOWN_LEVELS, MEASURES, VALUE_RANGES
from basketcast.sources.tables import union_datasets

# Factors restricted to their documented levels. Other factors accept any level.
FIXED_LEVEL_FACTORS = ("time_of_day", "device_type")

# 2**14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


def build_validity_checks(sessions: DataFrame) -> dict[str, Column]:
    """Return a boolean validity expression per checked column, which is null for missing values."""
    checks = {}
    for name, (low, high) in VALUE_RANGES.items():
        checks[name] = (
            finite_or_null(name) >= low
            if high is None
            else finite_or_null(name).between(low, high)
        )
    for name in FIXED_LEVEL_FACTORS:
        level = canonicalize_label(
            normalize_label(col(name)), LABEL_PATTERNS.get(name, {})
        )
        checks[name] = level.isin(*KNOWN_LEVELS[name])
    return {name: checks[name] for name in sessions.columns if name in checks}


def split_violations(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sessions into valid and invalid rows, adding `failing_columns` to the invalid ones."""
    violations = {
        name: is_valid.eqNullSafe(False)
        for name, is_valid in build_validity_checks(sessions).items()
    }
    has_violation = reduce(or_, violations.values())
    invalid_rows = sessions.filter(has_violation).withColumn(
        "failing_columns", matching_names_array(violations)
    )
    return sessions.filter(~has_violation), invalid_rows


def count_violations(sessions: DataFrame) -> DataFrame:
    """Count the valid, missing and invalid values of each checked column, in one pass."""
    checks = {
        name: {"valid": is_valid}
        for name, is_valid in build_validity_checks(sessions).items()
    }
    is_valid = col("valid")
    # Add one null placeholder per column so empty input still gets a report. `n_missing` subtracts it.
    null_checks = {name: {"valid": lit(None)} for name in checks}
    placeholders = sessions.sparkSession.range(1).select(
        lit(None), stack_entries("column_name", null_checks)
    )
    check_results = sessions.select("id", stack_entries("column_name", checks)).union(
        placeholders
    )
    return check_results.groupBy("column_name").agg(
        count_if(is_valid).alias("n_valid"),
        (count_if(is_valid.isNull()) - 1).alias("n_missing"),
        count_if(~is_valid).alias("n_invalid"),
        F.min(when(~is_valid, col("id"))).alias("first_invalid_id"),
    )


def check_campaign_flag(sessions: DataFrame) -> DataFrame:
    """Derive `campaign_period` from the day, keep the original as `recorded` and add a `status`."""
    recorded = col("recorded")
    derived = col("derived")
    status = (
        when(derived.isNull(), "no_day")
        .when(recorded.isNull(), "filled")
        .when(recorded != derived, "corrected")
        .otherwise("agrees")
    )
    return sessions.withColumns(
        {
            "recorded": col("campaign_period"),
            "derived": is_in_campaign(col("day_index")),
        }
    ).withColumns({"campaign_period": coalesce(derived, recorded), "status": status})


def profile_columns(frame: DataFrame, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Return each column's kind, missing count, exact distinct count and numeric summary statistics."""
    frame = nullify_non_finite(frame)
    numeric_columns = get_columns_by_kind(frame, "numeric", exclude)
    float_columns = get_columns_by_kind(frame, "floating", exclude)
    summary_exprs, value_exprs = {}, {}
    for name in [*numeric_columns, *get_columns_by_kind(frame, "non_numeric", exclude)]:
        value = as_column(name)
        numeric_value = (value if name in numeric_columns else lit(None)).cast("double")
        summary_exprs[name] = {
            "kind": lit("numeric" if name in numeric_columns else "non_numeric"),
            "n_missing": count_if(value.isNull()),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean_value": avg(numeric_value),
            "std_value": stddev_pop(numeric_value),
        }
        value_exprs[name] = {
            "number": numeric_value if name in float_columns else lit(None),
            "text": lit(None) if name in float_columns else value.cast("string"),
        }
    values = frame.select(stack_entries("column_name", value_exprs)).dropna(
        "all", subset=["number", "text"]
    )
    distinct_counts = (
        values.distinct().groupBy("column_name").agg(count("*").alias("n_distinct"))
    )
    profile = frame.agg(stack_entries("column_name", summary_exprs)).join(
        distinct_counts, "column_name", "left"
    )
    return profile.fillna({"n_distinct": 0}).select(
        "column_name",
        "kind",
        "n_missing",
        "n_distinct",
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
    )


def estimate_distinct(frame: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per column, in one pass without shuffling rows."""
    frame = nullify_non_finite(frame)
    counts = {}
    for name in frame.columns:
        value = as_column(name)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        estimate = least(hll_sketch_estimate(sketch), count(value))
        counts[name] = {"n_values": count(value), "n_distinct": estimate}
    return frame.agg(stack_entries("column_name", counts))


def audit_spellings(sessions: DataFrame) -> DataFrame:
    """Report the cleaned value of each raw label, and whether it is a documented level.

    Labels are aggregated first, so each distinct value is cleaned only once.
    """
    level_counts = count_levels(sessions, list(KNOWN_LEVELS)).dropna()
    factor = col("factor")
    label = col("label")
    cleaned = col("cleaned_value")
    canonical_labels = [
        when(factor == name, canonicalize_label(label, patterns))
        for name, patterns in LABEL_PATTERNS.items()
    ]
    level_checks = [
        when(factor == name, cleaned.isin(*levels))
        for name, levels in KNOWN_LEVELS.items()
    ]
    return (
        level_counts.withColumn("label", normalize_label(col("level_value")))
        .withColumn("cleaned_value", coalesce(*canonical_labels, label))
        .select(
            factor,
            col("level_value").alias("raw_value"),
            cleaned,
            "n_rows",
            coalesce(*level_checks, lit(False)).alias("documented"),
        )
    )


def compare_feature_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare test values with the training ranges and levels, per measure and indicator."""
    combined = union_datasets(train, test)
    is_test = col("dataset") == "test"
    measure_counts = {}
    for name, (low, high) in RangeScaler(columns=MEASURES).fit(train)["ranges"].items():
        is_present = finite_or_null(name).isNotNull()
        in_range = finite_or_null(name).between(lit(low), lit(high))
        measure_counts[name] = {
            "train_rows": count_if(is_present & ~is_test),
            "test_rows": count_if(is_present & is_test),
            "outside": count_if(~in_range),
        }
    levels = clean_labels(combined, FACTORS).select("dataset", stack_levels()).dropna()
    indicator_counts = levels.groupBy(concat_ws("_", "factor", "level_value")).agg(
        count_if(~is_test), count_if(is_test), total(lit(0))
    )
    not_in_train = col("train_rows") == 0
    status = (
        when(not_in_train, "not_in_train")
        .when(col("test_rows") == 0, "not_in_test")
        .when(col("outside") > 0, "out_of_range")
        .otherwise("aligned")
    )
    n_out_of_range = when(not_in_train, col("test_rows")).otherwise(col("outside"))
    coverage = combined.agg(stack_entries("feature", measure_counts)).union(
        indicator_counts
    )
    return coverage.withColumns(
        {"test_outside": n_out_of_range, "status": status}
    ).drop("outside")

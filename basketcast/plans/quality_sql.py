"""DuckDB SQL equivalents of the jobs in `basketcast.plans.quality`."""

from basketcast.plans.shared_sql import (
    BOTH_DATASETS,
    cleaned_label_sql,
    cleaned_rows_sql,
    expand_template,
    finite_rows_sql,
    unpivot_factors_sql,
)
from basketcast.schema import FACTORS, KNOWN_LEVELS, MEASURES

_VALIDITY_RULES = {
    "purchase": "IN (0, 1)",
    "age": "BETWEEN 18 AND 65",
    "gender": "IN (0, 1)",
    "reviews_read": ">= 0",
    "price": ">= 0",
    "discount": "BETWEEN 0 AND 100",
    "category": "BETWEEN 0 AND 4",
    "items_in_cart": ">= 0",
    "email_interaction": "IN (0, 1)",
    "day_index": "BETWEEN 1 AND 100",
    "time_of_day": "IN ('morning', 'afternoon', 'evening')",
    "device_type": "IN ('mobile', 'desktop', 'tablet')",
}

VIOLATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name,
           count(*) FILTER ({name} {rule}) AS n_valid,
           count(*) - count({name}) AS n_missing,
           count(*) FILTER (NOT ({name} {rule})) AS n_invalid,
           min(id) FILTER (NOT ({name} {rule})) AS first_invalid_id
    FROM {cleaned_rows_sql(f"{dataset}_sessions")}"""
    for dataset in ("train", "test")
    for name, rule in _VALIDITY_RULES.items()
    if (dataset, name) != ("test", "purchase")
)

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '@' AS column_name, 'numeric' AS kind, count(*) - count(@) AS n_missing,
       count(DISTINCT @) AS n_distinct, min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value,
       avg(@) AS mean_value, stddev_pop(@) AS std_value FROM train"""
_TEXT_PROFILE_TEMPLATE = """
SELECT '@', 'non_numeric', count(*) - count(@), count(DISTINCT @), NULL, NULL, NULL, NULL
FROM train"""

COLUMN_PROFILE = f"""
WITH train AS {finite_rows_sql("train_sessions")}
{expand_template(_NUMERIC_PROFILE_TEMPLATE, ["purchase", *MEASURES], " UNION ALL ")}
UNION ALL {expand_template(_TEXT_PROFILE_TEMPLATE, ["session_id", *FACTORS], " UNION ALL ")}
"""

CAMPAIGN_FLAGS = f"""
SELECT *, coalesce(derived, recorded) AS campaign_period,
       CASE WHEN day_index IS NULL THEN 'no_day' WHEN recorded IS NULL THEN 'filled'
            WHEN recorded <> derived THEN 'corrected' ELSE 'agrees' END AS status
FROM (SELECT dataset, id, day_index, campaign_period AS recorded,
             day_index BETWEEN 25 AND 50 OR day_index BETWEEN 75 AND 90 AS derived
      FROM {BOTH_DATASETS})
"""

_MEASURE_COVERAGE_TEMPLATE = """
SELECT '@', count(@) FILTER (dataset = 'train'), count(@) FILTER (dataset = 'test'),
       count(*) FILTER (@ NOT BETWEEN (SELECT min(@) FROM sessions WHERE dataset = 'train')
                                  AND (SELECT max(@) FROM sessions WHERE dataset = 'train'))
FROM sessions"""

FEATURE_ALIGNMENT = f"""
WITH sessions AS {cleaned_rows_sql(BOTH_DATASETS)},
coverage AS (
    SELECT factor || '_' || level_value AS feature,
           count(*) FILTER (dataset = 'train') AS train_rows,
           count(*) FILTER (dataset = 'test') AS test_rows, 0 AS outside
    FROM {unpivot_factors_sql("sessions", "dataset")} WHERE level_value IS NOT NULL GROUP BY feature
    UNION ALL {expand_template(_MEASURE_COVERAGE_TEMPLATE, MEASURES, " UNION ALL ")})
SELECT feature, train_rows, test_rows, if(train_rows = 0, test_rows, outside) AS test_outside,
       CASE WHEN train_rows = 0 THEN 'not_in_train' WHEN test_rows = 0 THEN 'not_in_test'
            WHEN outside > 0 THEN 'out_of_range' ELSE 'aligned' END AS status
FROM coverage
"""

SPELLING_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS factor, {name} AS raw_value, {cleaned_label_sql(name)} AS cleaned_value, n_rows,
           coalesce(cleaned_value IN {levels}, false) AS documented
    FROM (SELECT {name}, count(*) AS n_rows FROM {BOTH_DATASETS} GROUP BY ALL)
    WHERE {name} IS NOT NULL""" for name, levels in KNOWN_LEVELS.items())

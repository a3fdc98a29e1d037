"""Brute-force DuckDB reference queries for `basketcast.plans.cleaning`."""

from basketcast.plans.imputation_sql import knn_imputed_rows_sql
from basketcast.plans.preparation_sql import VOCABULARY
from basketcast.plans.shared_sql import (
    BOTH_DATASETS,
    expand_template,
    mode_imputed_rows_sql,
    scaled_rows_sql,
    seasonal_rows_sql,
    snap_to_zero_sql,
)
from basketcast.schema import FACTORS, MEASURES, SEASONAL_COLUMNS

_NUMERIC_COLUMNS = [*MEASURES, *SEASONAL_COLUMNS]
_NUMERIC_SELECT_LIST = expand_template(
    snap_to_zero_sql("@") + " AS @", _NUMERIC_COLUMNS
)

# Rows with different levels of a factor differ in two one-hot indicators, or in one if the level
# of the row being imputed has no indicator.
_INDICATOR_DISTANCE_TERMS = {
    "more_squares": expand_template(
        "CASE WHEN g.@ <> d.@ THEN 1 + g.known_@::INT ELSE 0 END", FACTORS, " + "
    ),
    "more_columns": "g.n_indicators",
}

_CLEANED_CTE = f"""
WITH known AS MATERIALIZED (
    SELECT coalesce(list(feature ORDER BY indicator_no), []) AS names,
           coalesce(list(feature) FILTER (n_rows = (SELECT count(*) FROM train_sessions)), [])
               AS constant
    FROM ({VOCABULARY})),
encoded AS MATERIALIZED (
    SELECT s.*, len(names) AS n_indicators,
           {expand_template("list_contains(names, '@_' || @) AS known_@", FACTORS)}
    FROM {mode_imputed_rows_sql(seasonal_rows_sql(BOTH_DATASETS))} s, known),
donors AS MATERIALIZED (SELECT * FROM encoded WHERE dataset = 'train'),
awaiting AS (SELECT * FROM encoded WHERE dataset = 'test'),
complete AS MATERIALIZED (
    {knn_imputed_rows_sql("donors", "donors", _NUMERIC_COLUMNS, **_INDICATOR_DISTANCE_TERMS)}
    UNION ALL {knn_imputed_rows_sql("awaiting", "donors", _NUMERIC_COLUMNS, **_INDICATOR_DISTANCE_TERMS)}),
scaled AS (
    SELECT *, [{expand_template("'@_' || @", FACTORS)}] AS own
    FROM {scaled_rows_sql("complete", "complete WHERE dataset = 'train'", _NUMERIC_COLUMNS)}, known),
cleaned AS (
    SELECT *,
           [list_contains(own, x)::DOUBLE - list_contains(constant, x)::INT FOR x IN names]
               AS flags,
           list_sort([x FOR x IN names IF list_contains(own, x) AND NOT list_contains(constant, x)])
               AS indicators
    FROM scaled)
"""

CLEANED_TRAIN = f"""{_CLEANED_CTE}
SELECT id, session_id, purchase, {_NUMERIC_SELECT_LIST}, indicators FROM cleaned WHERE dataset = 'train'
"""

CLEANED_TEST = f"""{_CLEANED_CTE}
SELECT id, session_id, {_NUMERIC_SELECT_LIST}, indicators FROM cleaned WHERE dataset = 'test'
"""

FEATURE_MATRICES = f"""{_CLEANED_CTE}
SELECT dataset, id, purchase,
       CASE purchase WHEN 0 THEN 1 WHEN 1 THEN (
           SELECT count(*) FILTER (purchase = 0) / count(*) FILTER (purchase = 1)
           FROM train_sessions) END AS weight,
       [{expand_template(snap_to_zero_sql("@"), _NUMERIC_COLUMNS)}] || flags AS features
FROM cleaned WHERE dataset = 'test' OR purchase IN (0, 1)
"""

"""DuckDB SQL equivalents of the final results of `basketcast.streaming.cleaning`."""

from basketcast.plans.shared_sql import (
    cleaned_rows_sql,
    expand_template,
    finite_rows_sql,
    mode_imputed_rows_sql,
    scaled_rows_sql,
    seasonal_rows_sql,
)
from basketcast.schema import FACTORS, MEASURES, SEASONAL_COLUMNS

CLEANED_DELIVERIES = f"""
SELECT feed_id, id, session_id, {expand_template("@", [*FACTORS, *MEASURES, *SEASONAL_COLUMNS])}
FROM {scaled_rows_sql(mode_imputed_rows_sql(seasonal_rows_sql("session_feed")), finite_rows_sql("train_sessions"))}
"""

_MEASURE_STATE_TEMPLATE = """
SELECT '@' AS column_name, count(@) AS n_values, count(*) - count(@) AS n_missing,
       min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value, avg(@) AS mean_value,
       NULL::BIGINT AS n_levels, NULL::VARCHAR AS mode_value FROM pooled"""
_FACTOR_STATE_TEMPLATE = """
SELECT '@', count(@), count(*) - count(@), NULL, NULL, NULL, count(DISTINCT @),
       (SELECT @ FROM pooled WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)
FROM pooled"""

CLEANING_STATE = f"""
WITH pooled AS {cleaned_rows_sql("(FROM train_sessions UNION ALL BY NAME FROM session_feed)")}
{expand_template(_MEASURE_STATE_TEMPLATE, MEASURES, " UNION ALL ")}
UNION ALL {expand_template(_FACTOR_STATE_TEMPLATE, FACTORS, " UNION ALL ")}
"""

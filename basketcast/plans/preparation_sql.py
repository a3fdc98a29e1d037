"""DuckDB SQL equivalents of the jobs in `basketcast.plans.preparation`."""

from basketcast.plans.shared_sql import (
    BOTH_DATASETS,
    cleaned_rows_sql,
    expand_template,
    finite_rows_sql,
    unpivot_factors_sql,
    mode_imputed_rows_sql,
    scaled_rows_sql,
    seasonal_rows_sql,
)
from basketcast.schema import FACTORS, MEASURES, SEASONAL_COLUMNS

_TRAIN = cleaned_rows_sql("train_sessions")
_MODE_IMPUTED_ROWS = mode_imputed_rows_sql(cleaned_rows_sql(BOTH_DATASETS))
_NULL_FACTOR_COUNT = expand_template("(@ IS NULL)::INT", FACTORS, " + ")

CLEANED_CATEGORIES = (
    f"SELECT id, session_id, {expand_template('@', FACTORS)} FROM {_TRAIN}"
)

MODE_IMPUTED = f"""
SELECT id, {expand_template("@", FACTORS)}, gaps - ({_NULL_FACTOR_COUNT}) AS n_filled
FROM {mode_imputed_rows_sql(f"(SELECT *, {_NULL_FACTOR_COUNT} AS gaps FROM {_TRAIN})")}
"""

VOCABULARY = f"""
WITH filled AS {mode_imputed_rows_sql(_TRAIN)}
SELECT factor, level_value, factor || '_' || level_value AS feature,
       (row_number() OVER (ORDER BY list_position({list(FACTORS)}, factor), level_value) - 1)::INT
           AS indicator_no,
       count(*) AS n_rows,
       row_number() OVER (PARTITION BY factor ORDER BY count(*) DESC, level_value) = 1 AS is_mode
FROM {unpivot_factors_sql("filled")} WHERE level_value IS NOT NULL GROUP BY factor, level_value
"""

ENCODED = f"""
WITH known AS (
    SELECT coalesce(list(feature ORDER BY indicator_no), []) AS names FROM ({VOCABULARY})),
held AS (SELECT dataset, id, [{expand_template("'@_' || @", FACTORS)}] AS own FROM {_MODE_IMPUTED_ROWS})
SELECT dataset, id, [list_contains(own, name)::INT FOR name IN names] AS indicators,
       len([name FOR name IN own IF NOT list_contains(names, name)])::INT AS n_unseen
FROM held, known
"""

SCALED = f"""
SELECT dataset, id, {expand_template("@", MEASURES)}
FROM {scaled_rows_sql(finite_rows_sql(BOTH_DATASETS), _TRAIN)}
"""

SEASONAL_FEATURES = f"SELECT id, {expand_template('@', SEASONAL_COLUMNS)} FROM {seasonal_rows_sql('train_sessions')}"

INTERACTIONS = f"""
WITH known AS (SELECT coalesce(list(feature), []) AS names FROM ({VOCABULARY})),
prepared AS (
    SELECT *, list_intersect([{expand_template("'@_' || @", FACTORS)}], names) AS ones
    FROM {scaled_rows_sql(_MODE_IMPUTED_ROWS, _TRAIN)}, known)
SELECT dataset, id,
       price / nullif(1 + discount, 0) AS price_discount_ratio,
       engagement_score * socioeconomic_status_score AS engagement_x_socio,
       email_interaction * engagement_score AS email_x_engagement,
       price * (1 - discount) AS effective_price,
       email_interaction * list_contains(ones, 'campaign_period_true')::INT
           AS email_campaign_interaction,
       coalesce(engagement_score > 0.5, false)::DOUBLE AS high_engagement,
       price * discount AS price_discount_interaction,
       items_in_cart * price AS cart_value_proxy,
       engagement_score / nullif(reviews_read + 0.01, 0) AS engagement_per_review,
       list_has_all(ones, ['device_type_mobile', 'time_of_day_evening'])::DOUBLE AS mobile_evening,
       list_has_all(ones, ['device_type_desktop', 'time_of_day_morning'])::DOUBLE AS desktop_morning
FROM prepared
"""

"""DuckDB SQL equivalents of the jobs in `basketcast.plans.targeting`."""

from basketcast.plans.evaluation_sql import BEST_THRESHOLD
from basketcast.plans.imputation_sql import knn_imputed_rows_sql
from basketcast.plans.ingest_sql import MERGED_SESSIONS
from basketcast.plans.shared_sql import (
    NET_PRICE,
    SCORED_TRAIN,
    cleaned_rows_sql,
    expand_template,
    finite_or_null_sql,
    finite_rows_sql,
    unpivot_factors_sql,
)

_TEST = finite_rows_sql("test_sessions")
_EXPECTED_REVENUE = "coalesce(sum(expected_value), 0)"
_EXPECTED_PURCHASES = "coalesce(sum(purchase_proba), 0)"

REPORT_METRICS = f"""count(id) AS targeted_users, {_EXPECTED_REVENUE} AS expected_revenue,
    {_EXPECTED_REVENUE} / 200 AS roi, {_EXPECTED_PURCHASES} AS expected_purchases"""


def _ranked_sessions_sql(sessions: str = _TEST) -> str:
    return f"""(
    SELECT row_number() OVER (ORDER BY expected_value DESC NULLS LAST, id) AS place, *
    FROM (SELECT *, {NET_PRICE} AS price_after_discount,
                 purchase_proba * {NET_PRICE} AS expected_value
          FROM {sessions} LEFT JOIN (
              SELECT id, {finite_or_null_sql("purchase_proba")} AS purchase_proba FROM test_scores
          ) USING (id)))"""


CAMPAIGN_REPORT = (
    f"SELECT {REPORT_METRICS} FROM {_ranked_sessions_sql()} WHERE place <= 2000"
)

TARGET_LIST = f"""
SELECT place::INT AS target_rank, * EXCLUDE (place) FROM {_ranked_sessions_sql()} WHERE place <= 2000
"""

SUBMISSION = f"""
SELECT id, purchase_proba AS purchase_probability,
       (purchase_proba >= threshold)::INT AS purchase_prediction, threshold
FROM {_ranked_sessions_sql()}, ({BEST_THRESHOLD})
"""

EXPECTED_VALUES = f"""
SELECT id, purchase_proba, price_after_discount, expected_value, place AS value_rank
FROM {_ranked_sessions_sql()}
"""

IMPUTED_REPORT = f"""
WITH test AS (SELECT *, price IS NULL OR discount IS NULL AS imputed FROM {_TEST})
SELECT count(*) AS targeted_users, count(*) FILTER (imputed) AS imputed_users,
       {_EXPECTED_REVENUE} AS expected_revenue,
       coalesce(sum(expected_value) FILTER (imputed), 0) AS imputed_revenue,
       {_EXPECTED_REVENUE} / 200 AS roi, {_EXPECTED_PURCHASES} AS expected_purchases
FROM {_ranked_sessions_sql(knn_imputed_rows_sql("test", finite_rows_sql("train_sessions")))} WHERE place <= 2000
"""

DAILY_LISTS = f"""
SELECT day_index, row_number() OVER (PARTITION BY day_index ORDER BY place)::INT AS day_rank,
       id, purchase_proba, expected_value
FROM {_ranked_sessions_sql()} WHERE day_index IS NOT NULL AND expected_value IS NOT NULL QUALIFY day_rank <= 100
"""

RETURNS_BY_SIZE = f"""
SELECT top_n::BIGINT AS top_n, {REPORT_METRICS}, min(expected_value) AS lowest_value
FROM unnest([100, 500, 1000, 2000, 5000, 10000, 100000, 1000000, 10000000]) t(top_n)
LEFT JOIN {_ranked_sessions_sql()} ON place <= top_n GROUP BY top_n
"""

SEGMENT_MIX = f"""
WITH ranked AS {cleaned_rows_sql(_ranked_sessions_sql())}
SELECT factor, coalesce(level_value, 'MISSING') AS level_value, count(*) AS n_sessions,
       count(place) AS targeted_users, count(place) / count(*) AS target_rate,
       {_EXPECTED_REVENUE} AS expected_revenue, {_EXPECTED_PURCHASES} AS expected_purchases
FROM {unpivot_factors_sql("ranked")} LEFT JOIN (SELECT * FROM ranked WHERE place <= 2000) USING (id)
GROUP BY ALL
"""

_STRATEGY_TEMPLATE = f"""
SELECT '@' AS strategy, count(*) AS targeted_users, {_EXPECTED_REVENUE} AS expected_revenue,
       {_EXPECTED_PURCHASES} AS expected_purchases, count(*) FILTER (purchase = 1) AS actual_purchases,
       coalesce(sum(price_after_discount * purchase), 0) AS actual_revenue,
       expected_revenue / 200 AS expected_roi, actual_revenue / 200 AS actual_roi
FROM (SELECT * FROM candidates ORDER BY @ DESC, id LIMIT 2000)"""

BACKTEST = f"""
WITH candidates AS (
    SELECT DISTINCT id, purchase, purchase_proba, {NET_PRICE} AS price_after_discount,
           purchase_proba * {NET_PRICE} AS expected_value
    FROM {SCORED_TRAIN} WHERE {NET_PRICE} IS NOT NULL)
{expand_template(_STRATEGY_TEMPLATE, ["expected_value", "purchase_proba", "price_after_discount"], " UNION ALL ")}
"""

CONVERSION_RATES = f"""
WITH rates AS (
    SELECT CASE WHEN day_index BETWEEN 25 AND 50 THEN 'first'
                WHEN day_index BETWEEN 75 AND 90 THEN 'second' ELSE 'none' END AS campaign,
           coalesce(referral_source, 'MISSING') AS referral_source, count(*) AS n_sessions,
           count(*) FILTER (purchase = 1) AS n_buyers, avg(purchase) AS conversion,
           coalesce(sum({NET_PRICE} * purchase), 0) AS revenue
    FROM {cleaned_rows_sql(f"({MERGED_SESSIONS})")}
    WHERE purchase IN (0, 1) AND day_index IS NOT NULL GROUP BY 1, 2)
SELECT r.*, r.conversion / nullif(o.conversion, 0) AS lift
FROM rates r LEFT JOIN rates o ON o.campaign = 'none' AND o.referral_source = r.referral_source
"""

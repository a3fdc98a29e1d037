"""DuckDB SQL equivalents of the final results of `basketcast.streaming.monitoring`."""

from basketcast.plans.evaluation_sql import DAILY_THRESHOLD_SWEEP
from basketcast.plans.shared_sql import (
    SESSION_SELECT_LIST,
    cleaned_rows_sql,
    expand_template,
    f1,
    finite_rows_sql,
)
from basketcast.schema import FACTORS, MEASURES

DAILY_DUPLICATES = f"""
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) FILTER (row_copy > 1) AS duplicate_rows,
       count(*) FILTER (id_copy > 1) AS duplicate_ids
FROM (SELECT received_at,
             row_number() OVER (PARTITION BY {SESSION_SELECT_LIST} ORDER BY received_at, feed_id) AS row_copy,
             row_number() OVER (PARTITION BY id ORDER BY received_at, feed_id) AS id_copy
      FROM {finite_rows_sql("session_feed")})
GROUP BY ALL
"""

_UNSEEN_LEVEL_TEMPLATE = (
    "(f.@ IS NOT NULL AND NOT EXISTS (FROM train WHERE train.@ = f.@))"
)

HOURLY_QUALITY = f"""
WITH train AS {cleaned_rows_sql("train_sessions")}
SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER ({expand_template("@ IS NULL", MEASURES, " OR ")}) AS n_with_gaps,
       count(*) FILTER ({expand_template(_UNSEEN_LEVEL_TEMPLATE, FACTORS, " OR ")}) AS n_unseen,
       count(*) - count(*) FILTER (purchase IN (0, 1)) AS n_unlabelled
FROM {cleaned_rows_sql("session_feed")} f GROUP BY hour_start
"""

DAILY_THRESHOLDS = f"""
SELECT day_index, n_rows, tp + fn AS n_buyers,
       max({f1()}) FILTER (step = 50) OVER (PARTITION BY day_index) AS default_f1,
       if({f1()} > 0, threshold, 0.5) AS threshold, {f1()} AS best_f1
FROM {DAILY_THRESHOLD_SWEEP}
QUALIFY row_number() OVER (PARTITION BY day_index ORDER BY {f1()} DESC, step) = 1
"""

"""DuckDB reference queries for `basketcast.plans.evaluation`."""

from basketcast.plans.shared_sql import (
    NET_PRICE,
    SCORED_TRAIN,
    THRESHOLDS,
    f1,
    confusion_counts_sql,
)

FOLDS = """
SELECT row_position, id, day_index,
       CASE WHEN row_position >= n - 5 * (n // 6)
            THEN (4 - (n - 1 - row_position) // (n // 6))::INT END AS valid_fold
FROM (SELECT *, row_number() OVER (ORDER BY day_index NULLS FIRST, id) - 1 AS row_position,
             count(*) OVER () AS n
      FROM train_sessions WHERE purchase IN (0, 1))
"""

CLASS_WEIGHT = """
SELECT count(*) FILTER (purchase = 1) AS n_buyers, count(*) FILTER (purchase = 0) AS n_non_buyers,
       count(*) - n_buyers - n_non_buyers AS n_unlabelled,
       n_non_buyers / nullif(n_buyers, 0) AS pos_weight
FROM train_sessions
"""

F1_BY_FOLD = f"""
SELECT *, {f1()} AS f1, avg({f1()}) OVER () AS f1_mean, stddev_pop({f1()}) OVER () AS f1_std
FROM (SELECT valid_fold AS fold, count(*) - count(purchase_proba) AS n_unscored,
             {confusion_counts_sql("purchase_proba >= 0.5")}
      FROM ({FOLDS}) JOIN (SELECT DISTINCT id, purchase FROM train_sessions) USING (id)
      LEFT JOIN (SELECT DISTINCT * FROM train_scores WHERE isfinite(purchase_proba)) USING (id)
      WHERE valid_fold IS NOT NULL GROUP BY valid_fold)
"""

THRESHOLD_SWEEP = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score, {f1()} AS f1
FROM (SELECT segment, step AS threshold_pct, {confusion_counts_sql("purchase_proba >= threshold")}
      FROM (VALUES ('all'), ('campaign'), ('regular')) s(segment) CROSS JOIN {THRESHOLDS}
      LEFT JOIN (SELECT *, unnest(['all', CASE campaign_period WHEN true THEN 'campaign'
                                          WHEN false THEN 'regular' END]) AS segment
                 FROM {SCORED_TRAIN}) USING (segment)
      GROUP BY ALL)
"""

BEST_THRESHOLD = f"""
SELECT if({f1()} > 0, threshold, 0.5) AS threshold, {f1()} AS f1, tp + fp + fn + tn AS n_rows
FROM (SELECT step, threshold, {confusion_counts_sql("purchase_proba >= threshold")}
      FROM {THRESHOLDS} LEFT JOIN {SCORED_TRAIN} ON true GROUP BY ALL)
ORDER BY f1 DESC, step LIMIT 1
"""

DAILY_THRESHOLD_SWEEP = f"""(
    SELECT day_index, step, threshold, count(*) AS n_rows, {confusion_counts_sql("purchase_proba >= threshold")}
    FROM {SCORED_TRAIN}, {THRESHOLDS} WHERE day_index IS NOT NULL GROUP BY ALL)"""

WALK_FORWARD = f"""
WITH daily AS {DAILY_THRESHOLD_SWEEP},
judged AS (
    SELECT d.day_index, d.n_rows, d.step, d.threshold,
           {f1("sum(p.tp)", "sum(p.fp)", "sum(p.fn)")} AS past_f1,
           any_value({f1("d.tp", "d.fp", "d.fn")}) AS day_f1
    FROM daily d LEFT JOIN daily p ON p.step = d.step AND p.day_index < d.day_index GROUP BY ALL)
SELECT day_index, n_rows, threshold, past_f1, day_f1,
       max(day_f1) FILTER (step = 50) OVER (PARTITION BY day_index) AS default_f1
FROM judged
QUALIFY row_number() OVER (
    PARTITION BY day_index ORDER BY past_f1 DESC, past_f1 = 0 AND step <> 50, step) = 1
"""

CALIBRATION = f"""
SELECT least(greatest(floor(10 * purchase_proba), 0), 9)::INT AS band, count(*) AS n_rows,
       count(*) FILTER (purchase = 1) AS n_buyers, avg(purchase_proba) AS mean_proba,
       avg(purchase) AS purchase_rate,
       coalesce(sum(purchase_proba * {NET_PRICE}), 0) AS expected_revenue,
       coalesce(sum({NET_PRICE}) FILTER (purchase = 1), 0) AS actual_revenue
FROM {SCORED_TRAIN} GROUP BY band
"""

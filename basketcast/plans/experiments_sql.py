"""DuckDB reference queries for `basketcast.plans.experiments`."""

from basketcast.models.parameters import TUNED_PARAMETERS
from basketcast.plans.shared_sql import snap_to_zero_sql

_PARAMETER_COLUMNS = ", ".join(TUNED_PARAMETERS)
_IS_COMPLETE = (
    "coalesce(len(fold_f1) = 5 AND len([x FOR x IN fold_f1 IF isfinite(x)]) = 5, false)"
)
_FOLD_SCORES = f"(CASE WHEN {_IS_COMPLETE} THEN fold_f1 END)"
_F1_SUMMARY = f"list_avg({_FOLD_SCORES}) AS f1_mean, {snap_to_zero_sql(f'list_stddev_pop({_FOLD_SCORES})')} AS f1_std"

TRIAL_HISTORY = f"""
SELECT trial_id, study_id, {_PARAMETER_COLUMNS}, {_IS_COMPLETE} AS is_complete, {_F1_SUMMARY}
FROM (SELECT DISTINCT * FROM search_trials)
"""

BEST_TRIALS = f"""
SELECT study_id, trial_id, {_PARAMETER_COLUMNS}, f1_mean,
       count(*) OVER (PARTITION BY study_id) AS n_complete
FROM ({TRIAL_HISTORY}) WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY round(f1_mean, 9) DESC, trial_id) = 1
"""

RANKED_SUBSETS = f"""
SELECT *, row_number() OVER (
           PARTITION BY run_id ORDER BY round(f1_mean, 9) DESC, n_features, subset_id
       )::INT AS subset_rank
FROM (SELECT subset_id, run_id, n_features, {_F1_SUMMARY} FROM subset_trials WHERE {_IS_COMPLETE})
"""

GAIN_RANKING = """
SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0), 0)
           AS importance,
       row_number() OVER (PARTITION BY model_id ORDER BY round(mean_gain, 9) DESC, feature)::INT
           AS feature_rank
FROM (SELECT model_id, feature, count(*) AS n_splits, avg(gain) AS mean_gain
      FROM model_nodes WHERE NOT is_leaf AND feature IS NOT NULL GROUP BY ALL)
"""

BEST_SUBSETS = f"""
SELECT s.run_id, t.model_id, s.n_features, s.f1_mean,
       coalesce(list(feature ORDER BY feature_rank) FILTER (feature IS NOT NULL), []) AS features
FROM ({RANKED_SUBSETS}) s JOIN subset_trials t USING (subset_id)
LEFT JOIN ({GAIN_RANKING}) r ON r.model_id = t.model_id AND feature_rank <= s.n_features
WHERE subset_rank = 1 GROUP BY ALL
"""

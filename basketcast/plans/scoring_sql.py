"""DuckDB SQL equivalents of the jobs in `basketcast.plans.scoring`."""

from basketcast.plans.experiments_sql import GAIN_RANKING
from basketcast.plans.shared_sql import (
    BOTH_DATASETS,
    NET_PRICE,
    expand_template,
    f1,
    confusion_counts_sql,
    seasonal_rows_sql,
)
from basketcast.plans.targeting_sql import REPORT_METRICS
from basketcast.schema import FACTORS, MEASURES, SEASONAL_COLUMNS

LATEST_MODEL_ID = "(SELECT max(model_id) FROM model_nodes)"

# Look up the feature named by the `feature` column in the session row aliased as `s`.
_FEATURE_VALUE = f"""(CASE {expand_template("WHEN feature = '@' THEN s.@::DOUBLE", [*MEASURES, *SEASONAL_COLUMNS], " ")}
    {expand_template("WHEN starts_with(feature, '@_') THEN (feature = '@_' || s.@)::DOUBLE", FACTORS, " ")}
    END)"""


def scoring_cte(table: str, model_filter: str = f"model_id = {LATEST_MODEL_ID}") -> str:
    """Build a WITH clause defining `sessions`, per-tree `leaves` and per-model `scores`."""
    return f"""
WITH RECURSIVE sessions AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {seasonal_rows_sql(table)}),
trees AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY tree_no) AS place
    FROM (SELECT DISTINCT model_id, tree_no FROM model_nodes WHERE {model_filter})),
walk AS (
    SELECT row_no, model_id, tree_no, 1::BIGINT AS node_no FROM sessions, trees
    UNION ALL
    SELECT row_no, model_id, tree_no,
           2 * node_no + (NOT coalesce({_FEATURE_VALUE} < node_value, missing_left))::INT
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN sessions s USING (row_no)
    WHERE NOT is_leaf),
leaves AS (
    SELECT row_no, model_id, place, coalesce(sum(node_value) FILTER (is_leaf), 0) AS leaf_value
    FROM walk JOIN trees USING (model_id, tree_no)
    LEFT JOIN model_nodes USING (model_id, tree_no, node_no) GROUP BY ALL),
scores AS (
    SELECT *, purchase_proba * {NET_PRICE} AS expected_value
    FROM (SELECT row_no, model_id, 1 / (1 + exp(-sum(leaf_value))) AS purchase_proba
          FROM leaves GROUP BY ALL) JOIN sessions USING (row_no))
"""


TARGET_RANK = """row_number() OVER (
    PARTITION BY model_id ORDER BY round(expected_value, 6) DESC NULLS LAST, id)::INT"""

LATEST_MODEL_SCORES = (
    f"{scoring_cte('test_sessions')} SELECT id, model_id, purchase_proba FROM scores"
)

TOP_FEATURES = f"""
SELECT dataset, id, purchase, [{_FEATURE_VALUE} FOR feature IN names] AS features,
       (len(features) - list_count(features))::INT AS n_missing
FROM {seasonal_rows_sql(BOTH_DATASETS)} s,
     (SELECT coalesce(list(feature ORDER BY feature_rank), []) AS names FROM ({GAIN_RANKING})
      WHERE model_id = {LATEST_MODEL_ID} AND feature_rank <= 20)
"""

LEARNING_CURVES = f"""
{scoring_cte("(SELECT * FROM train_sessions WHERE purchase IN (0, 1))", "true")},
staged AS (
    SELECT model_id, place, purchase,
           1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_no, model_id ORDER BY place))) AS p,
           least(greatest(p, 1e-15), 1 - 1e-15) AS kept
    FROM leaves JOIN sessions USING (row_no)),
measured AS (
    SELECT model_id, place::INT AS n_trees, count(p) AS n_rows, {confusion_counts_sql("p >= 0.5")},
           avg(-ln(if(purchase = 1, kept, 1 - kept))) AS log_loss
    FROM (SELECT * FROM trees
          QUALIFY place % 10 = 0 OR place = max(place) OVER (PARTITION BY model_id))
    LEFT JOIN staged USING (model_id, place) GROUP BY ALL)
SELECT * EXCLUDE (tn), {f1()} AS f1 FROM measured
"""

MODEL_CAMPAIGNS = f"""
{scoring_cte("test_sessions", "true")},
targets AS (SELECT * FROM scores QUALIFY {TARGET_RANK} <= 2000)
SELECT model_id, {REPORT_METRICS},
       count(*) FILTER (id IN (SELECT id FROM targets WHERE model_id = {LATEST_MODEL_ID}))
           AS shared_with_newest
FROM (SELECT DISTINCT model_id FROM model_nodes) LEFT JOIN targets USING (model_id) GROUP BY ALL
"""

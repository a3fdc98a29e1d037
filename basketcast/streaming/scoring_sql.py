"""DuckDB reference queries for the final results of `basketcast.streaming.scoring`."""

from basketcast.plans.scoring_sql import TARGET_RANK, scoring_cte
from basketcast.plans.shared_sql import LATEST_DELIVERIES

SCORED_DELIVERIES = f"""{scoring_cte("session_feed")}
SELECT feed_id, id, model_id, purchase_proba, (purchase_proba >= 0.5)::INT AS purchase_prediction
FROM scores
"""

TOP_BUYERS = f"""{scoring_cte(LATEST_DELIVERIES)}
SELECT {TARGET_RANK} AS target_rank, id, feed_id, purchase_proba, expected_value
FROM scores QUALIFY target_rank <= 2000
"""

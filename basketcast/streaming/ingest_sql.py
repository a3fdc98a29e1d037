"""DuckDB SQL equivalents of the final results of `basketcast.streaming.ingest`."""

from basketcast.plans.ingest_sql import PARSED_LINES
from basketcast.plans.shared_sql import SESSION_SELECT_LIST, LATEST_DELIVERIES

LOAD_LOG = f"""{PARSED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (skipped) AS n_skipped,
       count(reason) AS n_rejected, count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (loaded AND purchase = 1) AS n_buyers,
       min(id) FILTER (loaded) AS min_id, max(id) FILTER (loaded) AS max_id
FROM parsed GROUP BY file_name
"""

CURRENT_SESSIONS = f"SELECT {SESSION_SELECT_LIST}, feed_id, updated_at, n_deliveries FROM {LATEST_DELIVERIES}"

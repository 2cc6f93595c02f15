"""Plain SQL queries for the expected contents of the streaming tables once all input is processed."""

from vitrine.plans.graphs_sql import SESSION_GRAPH_BUILD_SQL, USER_ASSET_EDGES_SQL
from vitrine.plans.reports_sql import SLIDING_TRENDS_SQL
from vitrine.plans.shared_sql import (
    CUTOFF,
    PRE_CUTOFF_EVENTS,
    EVENTS_CTE,
    RECENCY_EXPR,
    jaccard_cte,
    utc_date_sql,
)

STREAM_INTERACTION_INGEST_SQL = (
    f"SELECT DISTINCT *, {utc_date_sql('logged_at')} AS log_date FROM interactions"
)

STREAM_TREND_COUNTS_SQL = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY interaction_count DESC, asset_id)::INT AS rank,
       asset_id, interaction_count
FROM ({SLIDING_TRENDS_SQL}) WHERE period_seconds = 86400 QUALIFY rank <= 20"""

STREAM_USER_EDGES_SQL = (
    f"SELECT * EXCLUDE (normalized_weight) FROM ({USER_ASSET_EDGES_SQL})"
)

STREAM_SESSION_GRAPH_SQL = SESSION_GRAPH_BUILD_SQL

STREAM_SESSION_CONTEXT_SQL = f"""
WITH {EVENTS_CTE}
SELECT session_id, list(asset_id ORDER BY event_order, asset_id) AS asset_ids,
       min(event_order) AS first_event_order, max(event_order) AS last_event_order
FROM (FROM events QUALIFY {RECENCY_EXPR} <= 5) GROUP BY session_id"""

STREAM_SESSION_RECOMMENDATIONS_SQL = f"""
WITH {EVENTS_CTE}, {jaccard_cte("graph", PRE_CUTOFF_EVENTS)},
context AS (
    FROM events SEMI JOIN (FROM sessions WHERE started_at > {CUTOFF}) USING (session_id) QUALIFY {RECENCY_EXPR} <= 5),
scores AS (
    SELECT session_id, target_id AS asset_id, sum(weight) AS score
    FROM context JOIN graph_links ON source_id = asset_id GROUP BY 1, 2)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY round(score, 9) DESC, asset_id)::INT AS rank,
       asset_id, score
FROM scores ANTI JOIN context USING (session_id, asset_id) QUALIFY rank <= 10"""

"""Plain SQL queries for session sequences, training examples and session contexts."""

from vitrine.plans.shared_sql import EVENTS_CTE, RECENCY_EXPR

_SEQUENCES_CTE = f"""{EVENTS_CTE},
sequences AS (SELECT session_id, list(asset_id ORDER BY event_order, asset_id) AS ids FROM events GROUP BY 1)"""

SESSION_SEQUENCES_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT session_id, user_id, ids AS asset_ids, len(ids)::INT AS event_count, list_unique(ids)::INT AS distinct_assets
FROM sequences LEFT JOIN sessions USING (session_id)"""

SESSION_SEQUENCE_SEGMENTS_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT session_id, skipped // 26 AS segment, ids[skipped + 1:skipped + 26] AS asset_ids
FROM (SELECT *, unnest(range(0, len(ids), 26)) AS skipped FROM sequences)"""

NEXT_ITEM_EXAMPLES_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT session_id, context_window, ids[greatest(1, len(ids) - context_window):len(ids) - 1] AS history,
       ids[-2] AS query_id, ids[-1] AS target_id, len(ids) - 1 > context_window AS truncated, 1 AS label
FROM sequences, (SELECT unnest([13, 26]) AS context_window) WHERE len(ids) > 1"""

PURCHASE_SESSION_FILTER_SQL = """
SELECT *, (count(*) FILTER (purchased) OVER (PARTITION BY session_id))::INT AS purchase_count
FROM (
    SELECT session_id, event_order, asset_id, coalesce(bool_or(action_type = 'purchase'), false) AS purchased
    FROM session_events WHERE session_id IS NOT NULL AND event_order IS NOT NULL AND asset_id IS NOT NULL GROUP BY ALL)
QUALIFY purchase_count >= 3"""

SESSION_CONTEXT_SQL = f"""
WITH {EVENTS_CTE}
SELECT session_id, {RECENCY_EXPR} AS recency, event_order, asset_id, text_embedding, image_embedding
FROM events JOIN assets USING (asset_id) QUALIFY recency <= 5"""

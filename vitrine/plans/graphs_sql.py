"""The asset and user graphs in plain SQL."""

from vitrine.plans.shared_sql import PRE_CUTOFF_EVENTS, FEED_CTE, USAGE_CTE, jaccard_cte

SESSION_GRAPH_BUILD_SQL = f"WITH {jaccard_cte('graph', 'session_events')} FROM graph"

SESSION_GRAPH_REFRESH_SQL = f"""
WITH {jaccard_cte("earlier", PRE_CUTOFF_EVENTS)}, {jaccard_cte("graph", "session_events")}
SELECT source_id, target_id, earlier.weight AS old_weight, graph.weight AS new_weight,
       CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
            WHEN old_weight = new_weight THEN 'same' ELSE 'changed' END AS change
FROM earlier FULL JOIN graph USING (source_id, target_id)"""

USED_TOGETHER_EXPLANATIONS_SQL = f"""
WITH {jaccard_cte("graph", "session_events")}
SELECT source_id AS asset_id, row_number() OVER (PARTITION BY source_id ORDER BY weight DESC, target_id)::INT AS rank,
       target_id AS partner_id, partner.display_name AS partner_title, overlap AS shared_sessions,
       overlap / sizes.n AS session_share, weight
FROM graph_links JOIN assets partner ON partner.asset_id = target_id JOIN assets own ON own.asset_id = source_id
JOIN (SELECT DISTINCT asset_id, n FROM graph_sized) sizes ON sizes.asset_id = source_id
QUALIFY rank <= 10"""

_NORMALIZED_EDGES_SQL = """
SELECT a.asset_id AS source_id, b.asset_id AS target_id, edge_type, count(*) AS weight,
       count(*) / sum(count(*)) OVER (PARTITION BY a.asset_id) AS normalized_weight
FROM members a JOIN members b USING (session_id, edge_type) WHERE a.asset_id <> b.asset_id
GROUP BY a.asset_id, b.asset_id, edge_type"""

OFFLINE_GRAPH_BUILD_SQL = f"""
WITH {USAGE_CTE}, members AS (SELECT session_id, asset_id, 'session' AS edge_type FROM usage) {_NORMALIZED_EDGES_SQL}"""

TYPED_ITEM_GRAPH_SQL = f"""
WITH {USAGE_CTE},
members AS (
    SELECT session_id, asset_id, 'session' AS edge_type FROM usage
    UNION SELECT session_id, unnest(modified_assets), 'modified' FROM sessions)
{_NORMALIZED_EDGES_SQL}"""

USER_ASSET_EDGES_SQL = f"""
WITH {FEED_CTE}
SELECT user_id, asset_id, action_type, count(*) AS weight,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS normalized_weight, max(event_time) AS last_event_time
FROM feed WHERE user_id IS NOT NULL AND asset_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY user_id, asset_id, action_type"""

ASSET_VARIANT_LINEAGE_SQL = """
WITH RECURSIVE documents AS (SELECT asset_id, try_cast(metadata_text AS JSON) AS doc FROM assets),
links AS (
    SELECT documents.asset_id, parent.asset_id AS parent_id FROM documents LEFT JOIN assets parent
    ON parent.asset_id = if(json_type(doc, '$.isVariantOf') = 'VARCHAR', doc ->> '$.isVariantOf', NULL)),
descent AS (
    SELECT asset_id, asset_id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL SELECT links.asset_id, root_id, depth + 1 FROM links JOIN descent ON parent_id = descent.asset_id)
SELECT asset_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
       root_id IS NULL AS cyclic
FROM links LEFT JOIN descent USING (asset_id)"""

"""Plain SQL queries for user recommendations, using brute-force scoring of all candidates."""

from vitrine.plans.shared_sql import (
    FEED_CTE,
    MODEL_VECTORS_CTE,
    SUMMARY_CTE,
    jaccard_cte,
)

PAIR_SCORES_SQL = f"""
WITH {MODEL_VECTORS_CTE}
SELECT user_id, asset_id, u IS NOT NULL AS user_known, v IS NOT NULL AS asset_known, list_dot_product(u, v) AS score
FROM (SELECT DISTINCT user_id, asset_id FROM interactions WHERE user_id IS NOT NULL AND asset_id IS NOT NULL)
LEFT JOIN user_vectors USING (user_id) LEFT JOIN asset_vectors USING (asset_id)"""

_TOP_ASSETS_CTE = f"""{FEED_CTE}, {SUMMARY_CTE}, {MODEL_VECTORS_CTE},
candidates AS (
    SELECT user_id, asset_id, list_dot_product(u, v) AS score, 'model' AS source FROM user_vectors, asset_vectors
    UNION ALL
    SELECT user_id, asset_id, interaction_count, 'popular'
    FROM (FROM user_profiles ANTI JOIN user_vectors USING (user_id)), summary),
top_assets AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, asset_id)::INT AS rank,
           asset_id, score, source
    FROM candidates ANTI JOIN feed USING (user_id, asset_id) QUALIFY rank <= 7)"""

USER_TOP_ASSETS_SQL = f"WITH {_TOP_ASSETS_CTE} FROM top_assets"

HOME_PAGE_FEED_SQL = f"""
WITH {_TOP_ASSETS_CTE},
trending AS (
    SELECT asset_id, row_number() OVER (ORDER BY count(*) DESC, asset_id) AS place
    FROM feed SEMI JOIN assets USING (asset_id)
    WHERE event_time >= (SELECT max(event_time) FROM feed) - 604800 GROUP BY asset_id),
personal AS (SELECT user_id, asset_id, rank AS place, 'personal' AS shelf FROM top_assets WHERE source = 'model'),
entries AS (
    FROM personal UNION ALL
    FROM (SELECT user_id, asset_id, place, 'trending' FROM user_profiles, trending)
    ANTI JOIN personal USING (user_id, asset_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shelf, place)::INT AS rank, asset_id, shelf,
       display_name AS title, genre
FROM entries JOIN assets USING (asset_id) QUALIFY rank <= 20"""

RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {_TOP_ASSETS_CTE}
SELECT asset_id, coalesce(n, 0) AS list_count, coalesce(n / sum(n) OVER (), 0) AS exposure_share,
       coalesce(interaction_count / nullif(sum(interaction_count) OVER (), 0), 0) AS interaction_share,
       avg_rating, avg_rating >= 4 AND n IS NULL AS underexposed
FROM summary LEFT JOIN (SELECT asset_id, count(*) AS n FROM top_assets GROUP BY 1) USING (asset_id)"""

RETRIEVE_THEN_RANK_SQL = f"""
WITH {FEED_CTE}, {MODEL_VECTORS_CTE}, {jaccard_cte("graph", "session_events")},
recent AS (
    FROM feed SEMI JOIN user_profiles USING (user_id) WHERE asset_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, interaction_id DESC) <= 13),
linked AS (
    SELECT user_id, target_id AS asset_id, sum(weight) AS retrieval_score
    FROM recent JOIN graph_links ON source_id = asset_id GROUP BY 1, 2),
retrieved AS (
    FROM linked SEMI JOIN assets USING (asset_id)
    ANTI JOIN (FROM feed WHERE action_type = 'purchase') USING (user_id, asset_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(retrieval_score, 9) DESC, asset_id) <= 100),
scored AS (
    SELECT retrieved.*, list_dot_product(u, v) AS score
    FROM retrieved LEFT JOIN user_vectors USING (user_id) LEFT JOIN asset_vectors USING (asset_id))
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC NULLS LAST, round(retrieval_score, 9) DESC, asset_id
       )::INT AS rank, asset_id, retrieval_score, score
FROM scored QUALIFY rank <= 20"""

"""SQL equivalents of the request handling jobs."""

from vitrine.plans.shared_sql import FAVORITES_CTE, FEED_CTE, SUMMARY_CTE, UUID

_REQUESTS_CTE = f"""
filled AS (
    SELECT request_id, route, lower(config_id) AS config_id, lower(user_id) AS user_id,
           lower(context_asset_id) AS context_id, coalesce(k, 20) AS k,
           coalesce(exploration_factor, 0.1) AS exploration_factor, coalesce(time_period, 604800) AS time_period,
           coalesce(detailed_output, false) AS detailed_output,
           coalesce(retriever_strategy, 'default') AS retriever_strategy,
           coalesce(ranker_strategy, 'default') AS ranker_strategy,
           [lower(x) FOR x IN coalesce(promoted_items, []) IF x IS NOT NULL] AS promoted,
           [lower(x) FOR x IN coalesce(excluded_items, []) IF x IS NOT NULL] AS excluded
    FROM rec_requests),
validated AS (
    SELECT r.*, [x FOR x IN coalesce(c.promoted_items, []) IF x IS NOT NULL] AS stored, CASE
        WHEN coalesce(route, '') NOT IN ('recommendations', 'trends', 'random') THEN 'route'
        WHEN len([x FOR x IN [r.config_id, user_id, coalesce(context_id, user_id)] || promoted || excluded
                  IF x IS NULL OR NOT regexp_full_match(x, {UUID})]) > 0 THEN 'id'
        WHEN k NOT BETWEEN 1 AND 100 THEN 'k'
        WHEN route <> 'random' AND exploration_factor NOT BETWEEN 0 AND 1 THEN 'exploration'
        WHEN route = 'trends' AND time_period NOT BETWEEN 3600 AND 1209600 THEN 'period'
        WHEN route <> 'recommendations' THEN NULL
        WHEN c.config_id IS NULL THEN 'config'
        WHEN r.retriever_strategy <> coalesce(c.retriever_strategy, 'default') THEN 'retriever'
        WHEN r.ranker_strategy <> coalesce(c.ranker_strategy, 'default') THEN 'ranker'
    END AS error
    FROM filled r LEFT JOIN rec_configs c ON r.config_id = c.config_id),
accepted AS (FROM validated WHERE error IS NULL)"""

_SERVING_RULES_CTE = """
firsts AS (FROM chained QUALIFY row_number() OVER (PARTITION BY request_id, asset_id ORDER BY tier, place) = 1),
cut AS (
    SELECT firsts.* FROM firsts JOIN accepted USING (request_id) WHERE NOT list_contains(excluded, asset_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tier, place) <= k),
served AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY tier, place)::INT AS rank, asset_id, tier
    FROM cut SEMI JOIN assets USING (asset_id))"""

_PEERS_CTE = """
peer_means AS (
    SELECT asker.user_id, asset_id, 20 * avg(rating) AS score, count(*) AS peer_count
    FROM (SELECT DISTINCT user_id FROM accepted WHERE route = 'recommendations') asker
    JOIN (FROM feed SEMI JOIN assets USING (asset_id) WHERE rating IS NOT NULL) peer ON peer.user_id <> asker.user_id
    GROUP BY ALL),
peers AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, asset_id)::INT AS rank,
           asset_id, score, peer_count
    FROM accepted JOIN peer_means USING (user_id) WHERE route = 'recommendations' QUALIFY rank <= k)"""


def _promotions_sql(column: str, tier: int, route: str) -> str:
    return f"""
    SELECT request_id, unnest({column}) AS asset_id, {tier} AS tier, generate_subscripts({column}, 1) AS place
    FROM accepted WHERE route = '{route}'"""


REQUEST_VALIDATION_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, error, k, exploration_factor, time_period, detailed_output, retriever_strategy, ranker_strategy
FROM validated"""

TRENDING_LISTS_SQL = f"""
WITH {FEED_CTE}, {SUMMARY_CTE}, {_REQUESTS_CTE},
counts AS (
    SELECT time_period, asset_id, count(*) AS n
    FROM (SELECT DISTINCT time_period FROM accepted WHERE route = 'trends')
    JOIN feed ON event_time >= (SELECT max(event_time) FROM feed) - time_period
    WHERE asset_id IS NOT NULL GROUP BY ALL),
trends AS (
    SELECT request_id, asset_id, row_number() OVER (PARTITION BY request_id ORDER BY n DESC, asset_id) AS place,
           if(detailed_output, n, NULL) AS score
    FROM accepted JOIN counts USING (time_period) WHERE route = 'trends' QUALIFY place <= k),
chained AS ({_promotions_sql("promoted", 1, "trends")} UNION ALL SELECT request_id, asset_id, 2, place FROM trends),
{_SERVING_RULES_CTE}
SELECT request_id, rank, asset_id, title, genre, avg_rating, interaction_count, score
FROM served JOIN summary USING (asset_id) LEFT JOIN trends USING (request_id, asset_id)"""

PEER_RATING_SCORES_SQL = f"WITH {FEED_CTE}, {_REQUESTS_CTE}, {_PEERS_CTE} FROM peers"

STORED_PROMOTION_LISTS_SQL = f"""
WITH {FEED_CTE}, {_REQUESTS_CTE}, {_PEERS_CTE},
chained AS (
    {_promotions_sql("promoted", 1, "recommendations")} UNION ALL {_promotions_sql("stored", 2, "recommendations")}
    UNION ALL SELECT request_id, asset_id, 3, rank FROM peers),
{_SERVING_RULES_CTE}
SELECT request_id, rank, asset_id, ['request', 'stored', 'ranked'][tier] AS origin FROM served"""

REQUEST_TARGET_GENRES_SQL = f"""
WITH {FEED_CTE}, {FAVORITES_CTE}, {_REQUESTS_CTE},
targets AS (
    SELECT request_id, if(context_id IS NULL, 'history', 'context') AS origin,
           if(context_id IS NULL, favorites.genre, assets.genre) AS genre
    FROM accepted LEFT JOIN favorites USING (user_id) LEFT JOIN assets ON asset_id = context_id
    WHERE route = 'recommendations')
SELECT *, (SELECT count(*) FROM assets WHERE assets.genre = targets.genre) AS matching_assets FROM targets"""

OVER_EXCLUDED_ASSETS_SQL = f"""
WITH {_REQUESTS_CTE},
counts AS (
    SELECT asset_id, display_name AS title, count(DISTINCT request_id) AS exclusion_count
    FROM (SELECT request_id, unnest(excluded) AS asset_id FROM accepted) JOIN assets USING (asset_id) GROUP BY ALL)
SELECT *, exclusion_count / (SELECT count(*) FROM accepted) AS exclusion_rate,
       exclusion_count >= 5 AND exclusion_count * count(*) OVER () > 3 * sum(exclusion_count) OVER () AS flagged
FROM counts"""

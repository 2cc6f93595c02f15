"""SQL equivalents of the session recommendation jobs, using brute-force scoring of all candidates."""

from vitrine.plans.shared_sql import (
    EVENTS_CTE,
    MODEL_VECTORS_CTE,
    RECENCY_EXPR,
    TEXT_VECTORS_CTE,
    jaccard_cte,
    valid_vector_sql,
)

_RANK_EXPR = "row_number() OVER (PARTITION BY session_id ORDER BY round(score, 9) DESC, asset_id)::INT AS rank"

_OPEN_EVENTS_CTE = f"""{EVENTS_CTE},
served_events AS (FROM events SEMI JOIN (FROM sessions WHERE duration_seconds IS NULL) USING (session_id))"""

_AFFINITY_CTE = f"""{jaccard_cte("graph", "session_events")},
context AS (FROM served_events SEMI JOIN assets USING (asset_id) QUALIFY {RECENCY_EXPR} <= 5),
affinity AS (
    SELECT session_id, target_id AS asset_id, sum(weight) AS graph_score
    FROM context JOIN graph_links ON source_id = asset_id GROUP BY 1, 2)"""


def _mean_vectors_cte(vector_table: str) -> str:
    return f"""
means AS MATERIALIZED (
    SELECT session_id, list(x ORDER BY i) AS m FROM (
        SELECT session_id, i, avg(x) AS x FROM (
            SELECT session_id, unnest(v) AS x, generate_subscripts(v, 1) AS i
            FROM served_events JOIN {vector_table} USING (asset_id))
        GROUP BY ALL)
    GROUP BY session_id)"""


_MODEL_SCORES_CTE = f"""{MODEL_VECTORS_CTE}, {_mean_vectors_cte("asset_vectors")},
model AS (
    SELECT session_id, {_RANK_EXPR}, asset_id, score
    FROM (SELECT session_id, asset_id, list_dot_product(m, v) AS score FROM means, asset_vectors)
    ANTI JOIN served_events USING (session_id, asset_id) QUALIFY rank <= 100)"""

SESSION_MODEL_SCORES_SQL = f"WITH {_OPEN_EVENTS_CTE}, {_MODEL_SCORES_CTE} FROM model"

SESSION_MODEL_GRAPH_BLEND_SQL = f"""
WITH {_OPEN_EVENTS_CTE}, {_MODEL_SCORES_CTE}, {_AFFINITY_CTE},
linked AS (FROM affinity SEMI JOIN assets USING (asset_id) ANTI JOIN context USING (session_id, asset_id)),
sides AS (
    SELECT session_id, asset_id, coalesce(score, 0) AS model_score, coalesce(graph_score, 0) AS graph_score
    FROM model FULL JOIN linked USING (session_id, asset_id))
SELECT session_id, {_RANK_EXPR}, asset_id, model_score, graph_score, score
FROM (SELECT *, 0.6 * model_score + 0.4 * graph_score AS score FROM sides) QUALIFY rank <= 10"""

SESSION_HYBRID_RECOMMENDATIONS_SQL = f"""
WITH {_OPEN_EVENTS_CTE}, {_AFFINITY_CTE},
vectors AS MATERIALIZED (
    SELECT asset_id, text_embedding::DOUBLE[] AS t, image_embedding::DOUBLE[] AS i FROM assets
    WHERE {valid_vector_sql("text_embedding", 384)} AND {valid_vector_sql("image_embedding", 512)}),
terms AS MATERIALIZED (
    SELECT a.asset_id, b.asset_id AS candidate_id,
           0.6 * list_cosine_similarity(a.t, b.t) + 0.4 * list_cosine_similarity(a.i, b.i) AS term
    FROM (FROM vectors SEMI JOIN context USING (asset_id)) a, vectors b),
content AS (
    SELECT session_id, candidate_id AS asset_id, avg(term) AS content_score
    FROM context JOIN terms USING (asset_id) GROUP BY 1, 2),
sides AS (
    SELECT content.*, coalesce(graph_score, 0) AS graph_score, n
    FROM content LEFT JOIN affinity USING (session_id, asset_id) ANTI JOIN context USING (session_id, asset_id)
    JOIN (SELECT session_id, count(*) AS n FROM context GROUP BY 1) USING (session_id))
SELECT session_id, {_RANK_EXPR}, asset_id, content_score, graph_score, score
FROM (
    SELECT *, if(n < 3, 0.8 * content_score + 0.2 * graph_score, (content_score + graph_score) / 2) AS score FROM sides)
QUALIFY rank <= 10"""

COLD_SESSION_RECOMMENDATIONS_SQL = f"""
WITH {_OPEN_EVENTS_CTE}, {TEXT_VECTORS_CTE}, {_mean_vectors_cte("text_vectors")},
cold AS (
    FROM means SEMI JOIN (SELECT session_id FROM served_events GROUP BY 1 HAVING count(*) <= 2) USING (session_id)
    WHERE list_dot_product(m, m) > 0)
SELECT session_id, {_RANK_EXPR}, asset_id, score
FROM (SELECT session_id, asset_id, list_cosine_similarity(m, v) AS score FROM cold, text_vectors)
ANTI JOIN served_events USING (session_id, asset_id) QUALIFY rank <= 10"""

"""Common table expressions (CTEs) shared by the plain SQL queries of several jobs (DuckDB dialect)."""

CUTOFF = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def whole(vector: str, dim: int) -> str:
    """Return a SQL predicate checking that the vector has exactly ``dim`` values, all finite."""
    return f"coalesce(len({vector}) = {dim} AND len([x FOR x IN {vector} IF isfinite(x)]) = {dim}, false)"


def valid_vector_sql(vector: str, dim: int) -> str:
    """Return a SQL predicate checking that the vector has exactly ``dim`` finite values and is not all zeros."""
    return f"({whole(vector, dim)} AND len([x FOR x IN {vector} IF x <> 0]) > 0)"


def utc_date_sql(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def jaccard_cte(name: str, events_table: str) -> str:
    """Build Jaccard graph CTEs from an events table: ``<name>`` (each edge once) and ``<name>_links`` (both directions)."""
    return f"""
{name}_members AS (
    SELECT DISTINCT session_id, asset_id FROM {events_table} WHERE session_id IS NOT NULL AND asset_id IS NOT NULL),
{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY asset_id) AS n FROM {name}_members),
{name} AS (
    SELECT a.asset_id AS source_id, b.asset_id AS target_id, count(*) AS overlap,
           count(*) / (a.n + b.n - count(*)) AS weight
    FROM {name}_sized a JOIN {name}_sized b ON a.session_id = b.session_id AND a.asset_id < b.asset_id
    GROUP BY a.asset_id, b.asset_id, a.n, b.n HAVING 11 * count(*) > a.n + b.n),
{name}_links AS (FROM {name} UNION ALL SELECT target_id, source_id, overlap, weight FROM {name})"""


FEED_CTE = "feed AS (SELECT DISTINCT * FROM interactions)"

EVENTS_CTE = """
events AS (
    SELECT DISTINCT session_id, event_order, asset_id FROM session_events
    WHERE session_id IS NOT NULL AND event_order IS NOT NULL AND asset_id IS NOT NULL)"""

RECENCY_EXPR = "row_number() OVER (PARTITION BY session_id ORDER BY event_order DESC, asset_id DESC)::INT"

PRE_CUTOFF_EVENTS = f"(FROM session_events SEMI JOIN (FROM sessions WHERE started_at <= {CUTOFF}) USING (session_id))"

SUMMARY_CTE = """
summary AS (
    SELECT asset_id, display_name AS title, genre, coalesce(avg(rating), 0) AS avg_rating,
           count(rating) AS rating_count, count(interaction_id) AS interaction_count
    FROM assets LEFT JOIN feed USING (asset_id) GROUP BY ALL)"""

FAVORITES_CTE = """
favorites AS (
    SELECT user_id, genre, count(*) AS interaction_count,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM feed JOIN assets USING (asset_id) WHERE user_id IS NOT NULL AND genre IS NOT NULL
    GROUP BY user_id, genre QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)"""

UUID = "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"

USAGE_CTE = f"""
fields AS (
    SELECT line_id, raw_line, string_split(raw_line, '|') AS f FROM session_asset_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)),
faults AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'fields'
        WHEN NOT (regexp_full_match(lower(f[1]), {UUID}) AND regexp_full_match(lower(f[2]), {UUID})) THEN 'id'
        WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR try_cast(f[3] AS INT) IS NULL) THEN 'count'
    END AS fault FROM fields),
classified AS (
    SELECT *, coalesce(fault, if(
        line_id = min(line_id) OVER (PARTITION BY fault, lower(f[1]), lower(f[2])), 'loaded', 'duplicate')) AS status
    FROM faults),
usage AS (
    SELECT line_id, lower(f[1]) AS session_id, lower(f[2]) AS asset_id, try_cast(f[3] AS INT) AS usage_count,
           string_split(nullif(f[4], ''), ';') AS node_paths
    FROM classified WHERE status = 'loaded')"""

MODEL_VECTORS_CTE = f"""
user_vectors AS MATERIALIZED (
    SELECT user_id, behavior_embedding[1:64]::DOUBLE[] AS u FROM user_profiles
    WHERE {valid_vector_sql("behavior_embedding", 256)}),
asset_vectors AS MATERIALIZED (
    SELECT asset_id, structural_embedding::DOUBLE[] AS v FROM assets WHERE {valid_vector_sql("structural_embedding", 64)})"""

TEXT_VECTORS_CTE = f"""
text_vectors AS MATERIALIZED (
    SELECT asset_id, text_embedding::DOUBLE[] AS v FROM assets WHERE {valid_vector_sql("text_embedding", 384)})"""

RATING_EXAMPLES_CTE = f"""
examples AS (
    SELECT interaction_id, user_id, asset_id, event_time, rating / nullif(max(rating) OVER (), 0) AS label,
           if(logged_at < {CUTOFF}, 'train', 'test') AS split
    FROM feed SEMI JOIN user_profiles USING (user_id) SEMI JOIN assets USING (asset_id)
    WHERE rating IS NOT NULL AND event_time IS NOT NULL)"""

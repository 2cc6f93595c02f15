"""SQL equivalents of the trend report and dashboard metric jobs."""

from vitrine.plans.shared_sql import FAVORITES_CTE, FEED_CTE, SUMMARY_CTE, utc_date_sql

ASSET_RATING_SUMMARY_SQL = f"WITH {FEED_CTE}, {SUMMARY_CTE} FROM summary"

FAVORITE_GENRES_SQL = f"WITH {FEED_CTE}, {FAVORITES_CTE} FROM favorites"

SLIDING_TRENDS_SQL = f"""
WITH {FEED_CTE},
series AS (
    SELECT *, unnest(range(period_seconds // slide)) AS slides_back
    FROM (VALUES (86400, 3600), (604800, 86400)) AS given(period_seconds, slide))
SELECT period_seconds, (floor(event_time / slide)::BIGINT - slides_back) * slide AS window_start, asset_id,
       count(*) AS interaction_count
FROM feed, series WHERE asset_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

TREND_GENRE_MIX_SQL = f"""
WITH {FEED_CTE}
SELECT period_seconds, genre, count(*) AS interaction_count, count(DISTINCT asset_id) AS asset_count,
       count(*) / sum(count(*)) OVER (PARTITION BY period_seconds) AS share
FROM feed JOIN assets USING (asset_id), (SELECT unnest([86400, 604800]) AS period_seconds)
WHERE event_time >= (SELECT max(event_time) FROM feed) - period_seconds GROUP BY period_seconds, genre"""

NIGHTLY_TRENDS_EXPORT_SQL = f"""
WITH {FEED_CTE},
nights AS (
    SELECT run_date, epoch(run_date + 1)::BIGINT AS midnight, unnest([86400, 604800]) AS period_seconds
    FROM (SELECT DISTINCT {utc_date_sql("logged_at")} AS run_date FROM feed)),
counts AS (
    SELECT run_date, period_seconds, asset_id, display_name AS title, count(*) AS interaction_count
    FROM feed JOIN assets USING (asset_id) JOIN nights
    ON epoch(logged_at) < midnight AND event_time >= midnight - period_seconds AND event_time < midnight GROUP BY ALL)
SELECT run_date, period_seconds,
       row_number() OVER (PARTITION BY run_date, period_seconds ORDER BY interaction_count DESC, asset_id)::INT AS rank,
       asset_id, title, interaction_count
FROM counts QUALIFY rank <= 20"""

NEW_ASSET_BOOST_SQL = f"""
WITH {FEED_CTE}, {SUMMARY_CTE},
scored AS (
    SELECT assets.genre, asset_id, 20 * avg_rating AS base_score,
           coalesce(epoch_us(latest) - epoch_us(created_at) BETWEEN 0 AND 604800000000, false) AS boosted,
           base_score + if(boosted, 25, 0) AS score
    FROM assets JOIN summary USING (asset_id), (SELECT max(logged_at) AS latest FROM feed)
    WHERE assets.genre IS NOT NULL)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, asset_id)::INT AS rank,
       asset_id, base_score, boosted, score
FROM scored QUALIFY rank <= 20"""

CONTRIBUTION_IMPACT_SQL = """
SELECT user_id, username, count(*) AS contribution_count, count(DISTINCT resource_path) AS file_count,
       count(DISTINCT assets.asset_id) AS assets_improved,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM contributions LEFT JOIN user_profiles USING (user_id) LEFT JOIN assets ON assets.asset_id = contributions.asset_id
WHERE user_id IS NOT NULL GROUP BY ALL"""

_FILES_CTE = """files AS (
    SELECT *, regexp_extract(lower(string_split(resource_path, '/')[-1]), '^(rig|image|voice|expression)_', 1) AS word
    FROM contributions SEMI JOIN assets USING (asset_id) WHERE resource_path IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY submitted_at, contribution_id) = 1)"""

CONTRIBUTION_RETRAINING_BATCHES_SQL = f"""
WITH {_FILES_CTE}
SELECT date_trunc('week', {utc_date_sql("submitted_at")})::DATE AS week_start, asset_id,
       if(word = '', 'other', word) AS kind, count(*) AS file_count, count(DISTINCT user_id) AS contributor_count,
       max(submitted_at) AS last_submitted_at
FROM files GROUP BY ALL"""

CONTRIBUTION_TRAINING_PAIRS_SQL = f"""
WITH {_FILES_CTE},
turns AS (
    SELECT *, if(word IN ('image', 'rig'), 'rigging', 'expression') AS task,
           if(word IN ('image', 'voice'), 'input', 'label') AS role,
           row_number() OVER (
               PARTITION BY word, user_id, session_id, asset_id ORDER BY submitted_at, contribution_id) AS turn
    FROM files WHERE word <> '')
SELECT own.contribution_id, own.task, own.role, own.user_id, own.session_id, own.asset_id, own.resource_path,
       other.contribution_id AS partner_id, other.resource_path AS partner_path
FROM turns own LEFT JOIN turns other
ON own.task = other.task AND own.user_id = other.user_id AND own.session_id = other.session_id
   AND own.asset_id = other.asset_id AND own.turn = other.turn AND own.role <> other.role"""

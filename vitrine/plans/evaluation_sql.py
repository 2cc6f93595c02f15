"""Offline evaluation in plain SQL."""

from vitrine.plans.shared_sql import (
    CUTOFF,
    PRE_CUTOFF_EVENTS,
    EVENTS_CTE,
    FEED_CTE,
    RATING_EXAMPLES_CTE,
    RECENCY_EXPR,
    jaccard_cte,
    utc_date_sql,
)

_WINDOW_LISTS_CTE = f"""{EVENTS_CTE}, {jaccard_cte("graph", PRE_CUTOFF_EVENTS)},
later AS (FROM sessions WHERE started_at > {CUTOFF}),
aged AS (SELECT *, {RECENCY_EXPR} - 1 AS age FROM events SEMI JOIN later USING (session_id)),
truth AS (SELECT session_id, arg_min(asset_id, age) AS asset_id FROM aged GROUP BY 1 HAVING count(*) > 1),
windows AS (SELECT unnest([1, 5, 13, 26]) AS context_window),
context AS (FROM aged JOIN windows ON age BETWEEN 1 AND context_window),
scores AS (
    SELECT context_window, session_id, target_id AS asset_id, sum(weight) AS score
    FROM context JOIN graph_links ON source_id = asset_id GROUP BY 1, 2, 3),
lists AS (
    SELECT *,
           row_number() OVER (PARTITION BY context_window, session_id ORDER BY round(score, 9) DESC, asset_id) AS rank
    FROM scores ANTI JOIN context USING (context_window, session_id, asset_id) QUALIFY rank <= 10)"""

HIT_RATE_MONITOR_SQL = f"""
WITH {_WINDOW_LISTS_CTE},
served AS (FROM lists WHERE context_window = 5),
outcomes AS (
    SELECT {utc_date_sql("started_at")}::VARCHAR AS start_date, session_id IN (SELECT session_id FROM served) AS has_list,
           session_id IN (SELECT session_id FROM served JOIN truth USING (session_id, asset_id)) AS hit
    FROM later)
SELECT coalesce(start_date, 'all') AS period, count(*) AS session_count, count(*) FILTER (has_list) AS served_count,
       count(*) FILTER (hit) AS hit_count, hit_count / nullif(session_count, 0) AS hit_rate
FROM outcomes GROUP BY ROLLUP (start_date)"""

CONTEXT_WINDOW_COMPARISON_SQL = f"""
WITH {_WINDOW_LISTS_CTE}
SELECT context_window, (SELECT count(*) FROM truth) AS example_count, count(rank) AS hit_count,
       count(rank) / (SELECT nullif(count(*), 0) FROM truth) AS recall,
       coalesce(sum(1 / rank), 0) / (SELECT nullif(count(*), 0) FROM truth) AS mrr
FROM windows LEFT JOIN (FROM lists JOIN truth USING (session_id, asset_id)) USING (context_window)
GROUP BY context_window"""

NEXT_ITEM_EVALUATION_SQL = f"""
WITH purchases AS (
    SELECT *, {RECENCY_EXPR} AS recency FROM (
        SELECT DISTINCT session_id, event_order, asset_id, started_at > {CUTOFF} AS is_test
        FROM session_events JOIN sessions USING (session_id)
        WHERE action_type = 'purchase' AND event_order IS NOT NULL AND asset_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY session_id) >= 3),
{jaccard_cte("graph", "(FROM purchases WHERE NOT is_test)")},
examples AS (
    SELECT session_id, any_value(asset_id) FILTER (recency = 1) AS truth_id,
           any_value(asset_id) FILTER (recency = 2) AS query_id
    FROM purchases WHERE is_test GROUP BY 1),
candidates AS (
    SELECT 'graph' AS method, examples.*, target_id AS asset_id, weight
    FROM examples JOIN graph_links ON source_id = query_id
    UNION ALL
    SELECT 'popular', examples.*, asset_id, n
    FROM examples JOIN (SELECT asset_id, count(*) AS n FROM purchases WHERE NOT is_test GROUP BY 1)
    ON asset_id <> query_id),
hits AS (
    SELECT method, row_number() OVER (PARTITION BY method, session_id ORDER BY weight DESC, asset_id) AS rank
    FROM candidates QUALIFY asset_id = truth_id),
lines AS (
    FROM (SELECT unnest(['graph', 'popular']) AS method), (SELECT unnest([5, 10, 20]) AS k),
         (SELECT count(*) AS example_count FROM examples))
SELECT lines.method, k, example_count, count(rank) AS hit_count, count(rank) / nullif(example_count, 0) AS recall,
       coalesce(sum(1 / rank), 0) / nullif(example_count, 0) AS mrr
FROM lines LEFT JOIN hits ON hits.method = lines.method AND rank <= k GROUP BY lines.method, k, example_count"""

RATING_ERROR_SQL = f"""
WITH {FEED_CTE}, {RATING_EXAMPLES_CTE},
train AS (FROM examples WHERE split = 'train'),
predicted AS (
    SELECT label, (SELECT avg(label) FROM train) AS overall, by_asset, by_user, asset_rows, user_rows
    FROM examples
    LEFT JOIN (SELECT asset_id, avg(label) AS by_asset, count(*) AS asset_rows FROM train GROUP BY 1) USING (asset_id)
    LEFT JOIN (SELECT user_id, avg(label) AS by_user, count(*) AS user_rows FROM train GROUP BY 1) USING (user_id)
    WHERE split = 'test')
SELECT 'global_mean' AS predictor, count(*) AS example_count, 0::BIGINT AS fallback_count,
       avg((overall - label) ** 2) AS mse FROM predicted
UNION ALL SELECT 'asset_mean', count(*), count(*) - count(asset_rows), avg((coalesce(by_asset, overall) - label) ** 2)
FROM predicted
UNION ALL SELECT 'user_mean', count(*), count(*) - count(user_rows), avg((coalesce(by_user, overall) - label) ** 2)
FROM predicted"""

SERVED_LIST_POLICY_VALUES_SQL = f"""
WITH genres AS (
    SELECT movie_id,
           coalesce([trim(g, ' ') FOR g IN string_split(genres, '|') IF trim(g, ' ') <> ''][1], 'missing') AS genre
    FROM movies),
firsts AS (FROM served_entries QUALIFY row_number() OVER (PARTITION BY list_id, movie_id ORDER BY entry_id) = 1),
candidates AS (
    SELECT *, if(position IS NULL, NULL, clicked::INT) AS reward
    FROM firsts JOIN served_lists USING (list_id) JOIN genres USING (movie_id)
    WHERE propensity > 0 AND propensity <= 1),
rated AS (FROM ratings JOIN genres USING (movie_id) WHERE isfinite(rating) AND rated_at < epoch({CUTOFF})),
shown AS (FROM candidates WHERE served_at < epoch({CUTOFF})),
scored AS (
    SELECT list_id, reward, if(reward IS NULL, NULL, 1 / propensity) AS weight,
           unnest(['random', 'most_rated', 'favorite_genre', 'most_clicked']) AS policy,
           unnest([0, coalesce(movie_ratings, 0), coalesce(genre_ratings, 0), coalesce(rate, 1 / 10)]) AS score
    FROM candidates
    LEFT JOIN (SELECT movie_id, count(*) AS movie_ratings FROM rated GROUP BY ALL) USING (movie_id)
    LEFT JOIN (SELECT user_id, genre, count(*) AS genre_ratings FROM rated GROUP BY ALL) USING (user_id, genre)
    LEFT JOIN (SELECT movie_id, (sum(reward) + 1) / (count(reward) + 10) AS rate FROM shown GROUP BY 1) USING (movie_id)
    WHERE served_at >= epoch({CUTOFF})),
lists AS (
    SELECT policy, sum(weight) / count(*) AS weight, sum(weight * reward) / count(*) AS clicks
    FROM (FROM scored QUALIFY score = max(score) OVER (PARTITION BY list_id, policy)) GROUP BY list_id, policy)
SELECT policy, count(*) AS list_count, count(weight) AS observed_count, coalesce(sum(clicks), 0) / count(*) click_rate,
       coalesce(sum(clicks), 0) / sum(weight) AS normalized_click_rate,
       sum(weight) ** 2 / sum(weight ** 2) AS effective_lists
FROM lists GROUP BY policy"""

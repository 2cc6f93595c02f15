"""SQL equivalents of the movie training data jobs."""

_SPLIT_CTE = """
ordered AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating)::INT AS position,
           movie_id, rating / nullif(max(rating) OVER (), 0) AS label, rated_at, title,
           [trim(g, ' ') FOR g IN string_split(genres, '|') IF trim(g, ' ') <> ''] AS tokens,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM ratings JOIN movies USING (movie_id) WHERE isfinite(rating) AND rated_at IS NOT NULL),
labelled AS (
    SELECT * EXCLUDE (tokens, n), coalesce(tokens[1], 'missing') AS genre_1, coalesce(tokens[2], 'missing') AS genre_2,
           coalesce(tokens[3], 'missing') AS genre_3,
           if(n <= 3 OR position <= floor(0.8 * n + 0.5), 'train', 'test') AS split
    FROM ordered),
train AS (FROM labelled WHERE split = 'train')"""

_FEATURES = ("user_id", "movie_id", "genre_1", "genre_2", "genre_3")

_VOCABULARIES_CTE = ", ".join(
    f"""{name}_values AS (
        SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS i, count(*) AS n FROM train GROUP BY {name})"""
    for name in _FEATURES
)

MOVIE_TRAINING_SET_SQL = f"WITH {_SPLIT_CTE} FROM labelled"

TRAINING_VOCABULARY_SQL = f"WITH {_SPLIT_CTE}, {_VOCABULARIES_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::VARCHAR AS value, i AS value_index, n AS row_count FROM {name}_values"
    for name in _FEATURES
)

_INDICES = ", ".join(
    f"coalesce({name}_values.i, (SELECT count(*) FROM {name}_values)) AS {name.removesuffix('_id')}_index"
    for name in _FEATURES
)

ENCODED_RATINGS_SQL = f"""
WITH {_SPLIT_CTE}, {_VOCABULARIES_CTE}
SELECT user_id, position, split, label, {_INDICES},
       {" OR ".join(f"{name}_values.i IS NULL" for name in _FEATURES)} AS has_unknown
FROM labelled {" ".join(f"LEFT JOIN {name}_values USING ({name})" for name in _FEATURES)}"""

SPLIT_STATISTICS_SQL = f"""
WITH {_SPLIT_CTE},
percents AS (SELECT unnest([20, 80, 95]) AS test_percent),
sides AS (
    SELECT *, n <= 3 OR position <= greatest(1, (n * (100 - test_percent) + 50) // 100) AS trains
    FROM ordered, percents),
marked AS (SELECT *, bool_or(trains) OVER (PARTITION BY test_percent, movie_id) AS seen FROM sides)
SELECT test_percent, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
       count(DISTINCT user_id) FILTER (trains) AS user_count, count(DISTINCT movie_id) FILTER (trains) AS movie_count,
       train_rows / nullif(user_count * movie_count, 0) AS density, count(*) FILTER (NOT seen) AS unseen_test_rows
FROM percents LEFT JOIN marked USING (test_percent) GROUP BY test_percent"""

RANKING_PRECISION_RECALL_SQL = f"""
WITH {_SPLIT_CTE},
relevant AS (SELECT DISTINCT user_id, movie_id FROM labelled WHERE split = 'test'),
lists AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank
    FROM (FROM (SELECT DISTINCT user_id FROM relevant), (SELECT movie_id, count(*) AS n FROM train GROUP BY 1))
    ANTI JOIN train USING (user_id, movie_id)),
ks AS (SELECT unnest([7, 10, 20]) AS k),
users AS (
    SELECT k, user_id, count(*) FILTER (rank <= k) AS hits, count(*) AS wanted
    FROM ks, (FROM relevant LEFT JOIN lists USING (user_id, movie_id)) GROUP BY ALL)
SELECT k, count(user_id) AS user_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       avg(hits / k) AS precision, avg(hits / wanted) AS recall
FROM ks LEFT JOIN users USING (k) GROUP BY k"""

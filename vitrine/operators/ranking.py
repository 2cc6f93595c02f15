"""Top-k selection and score adjustments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    rint,
    sort_array,
    struct,
    unix_micros,
    when,
)

from vitrine.operators.skew import Order, replicate_rows, skew_join, with_row_number

# Scores are compared at nine decimal places so that floating-point summation order cannot change a ranking.
SCORE_SCALE = 1e9


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression for the rounded score, with nulls last."""
    return rint(col(score_col) * SCORE_SCALE).desc()


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Because ``k`` is a constant, Spark limits every group to ``k`` rows per task before the shuffle, so a hot key
    never sends all its rows to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_k_subquery(counts: DataFrame, item_col: str, count_col: str, k: int) -> Column:
    """Build a scalar subquery returning an array of the top ``k`` items by count, with ties broken by lowest ID."""
    top_items = counts.orderBy(desc(count_col), item_col).limit(k)
    return top_items.agg(
        sort_array(collect_list(struct(-col(count_col), item_col)))[item_col]
    ).scalar()


def get_ranking_prefixes(
    queries: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    item_col: str,
    k: Column,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, for each query, a prefix of a shared ranking long enough to contain its top ``k`` unseen items.

    ``ranking`` numbers items by ``position`` within ``partition_cols``; ``seen`` holds the query keys and
    ``item_col``. A query with n seen items needs only the first k + n positions, so the cost scales with the queries
    and their histories rather than with a cross join of queries and items.
    """
    keys = [name for name in seen.columns if name != item_col]
    queries_with_counts = queries.join(
        seen.groupBy(*keys).agg(count("*").alias("_seen")), keys, "left"
    )
    positions = replicate_rows(
        queries_with_counts, keys, k + coalesce("_seen", lit(0)), "position"
    ).drop("_seen")
    return skew_join(positions, ranking, [*partition_cols, "position"])


def get_unseen_candidates(
    queries: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    item_col: str,
    k: Column,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``get_ranking_prefixes``, excluding each query's seen items."""
    keys = [name for name in seen.columns if name != item_col]
    return get_ranking_prefixes(
        queries, ranking, seen, item_col, k, partition_cols
    ).join(seen, [*keys, item_col], "left_anti")


def recommend_popular_unseen(
    users: DataFrame, popularity: DataFrame, seen: DataFrame, item_col: str, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items by ``score`` in ``popularity``, with ties broken by lowest ID."""
    ranking = with_row_number(popularity, [], [desc("score"), item_col], "position")
    candidates = get_unseen_candidates(
        users, ranking, seen.select("user_id", item_col), item_col, lit(k)
    )
    return top_k(candidates, ["user_id"], ["position"], k).select(
        "user_id", "rank", item_col, "score"
    )


def blend_scores(
    candidate_dfs: Sequence[DataFrame],
    weights: Mapping[str, float],
    key_col: str,
    item_col: str,
    k: int,
) -> DataFrame:
    """Rank the union of candidate lists by a weighted sum of their score columns, treating missing scores as 0."""
    candidates = reduce(
        lambda left, right: left.join(right, [key_col, item_col], "full"), candidate_dfs
    ).fillna(0.0, list(weights))
    scored = candidates.withColumn(
        "score", sum(weight * col(name) for name, weight in weights.items())
    )
    return top_k(scored, [key_col], [score_desc("score"), item_col], k).select(
        key_col, "rank", item_col, *weights, "score"
    )


def boost_new_items(
    items: DataFrame, now: Column, max_age: timedelta, boost: float
) -> DataFrame:
    """Add ``boosted`` and ``score``: ``base_score``, plus ``boost`` if ``created_at`` is at most ``max_age`` ago."""
    age_micros = unix_micros(now) - unix_micros("created_at")
    is_new = coalesce(
        age_micros.between(0, max_age // timedelta(microseconds=1)), lit(False)
    )
    applied_boost = when(col("boosted"), float(boost)).otherwise(0.0)
    return items.withColumn("boosted", is_new).withColumn(
        "score", col("base_score") + applied_boost
    )

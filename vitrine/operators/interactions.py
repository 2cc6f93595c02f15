"""Aggregations over the interaction feed, which has at-least-once delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, struct, when

from vitrine.operators.filters import filter_by_catalog, filter_by_users
from vitrine.operators.preparation import scale_labels
from vitrine.operators.skew import skew_join

USER_EDGE_KEY = ["user_id", "asset_id", "action_type"]


def deduplicate_interactions(interactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per interaction id with the given columns. Assumes rows sharing an id are exact duplicates."""
    return interactions.select("interaction_id", *columns).distinct()


def get_user_asset_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct, non-null (user_id, asset_id) pairs."""
    return interactions.select("user_id", "asset_id").dropna().distinct()


def count_interactions(interactions: DataFrame, *keys: str) -> DataFrame:
    """Count distinct interactions per combination of non-null keys."""
    deduplicated = deduplicate_interactions(interactions, *keys).dropna(
        subset=list(keys)
    )
    return deduplicated.groupBy(*keys).agg(count("*").alias("interaction_count"))


def summarize_assets(assets: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each asset's title, genre, mean rating and counts. Statistics are 0 for assets with no interactions."""
    stats = (
        deduplicate_interactions(interactions, "asset_id", "rating")
        .groupBy("asset_id")
        .agg(
            avg("rating").alias("avg_rating"),
            count("rating").alias("rating_count"),
            count("*").alias("interaction_count"),
        )
    )
    asset_details = assets.select(
        "asset_id", col("display_name").alias("title"), "genre"
    )
    return asset_details.join(stats, "asset_id", "left").fillna(0)


def favorite_genre(interactions: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each user's most frequent genre with its interaction count and share, breaking ties lexicographically."""
    deduplicated = deduplicate_interactions(
        interactions, "user_id", "asset_id"
    ).dropna()
    counts = (
        skew_join(
            deduplicated, assets.select("asset_id", "genre").dropna(), ["asset_id"]
        )
        .groupBy("user_id", "genre")
        .count()
    )
    return counts.groupBy("user_id").agg(
        min_by("genre", struct(-col("count"), "genre")).alias("genre"),
        F.max("count").alias("interaction_count"),
        (F.max("count") / F.sum("count")).alias("share"),
    )


def user_edges(distinct_interactions: DataFrame) -> DataFrame:
    """Build one edge per user, asset and action type, weighted by interaction count. Supports streaming input."""
    return (
        distinct_interactions.dropna(subset=USER_EDGE_KEY)
        .groupBy(*USER_EDGE_KEY)
        .agg(count("*").alias("weight"), F.max("event_time").alias("last_event_time"))
    )


def get_rated_interactions(
    interactions: DataFrame, users: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return deduplicated interactions that have a rating, timestamps, and a known user and asset."""
    rated = deduplicate_interactions(
        interactions, "user_id", "asset_id", "rating", "event_time", "logged_at"
    ).dropna()
    return filter_by_catalog(filter_by_users(rated, users), assets)


def build_rating_examples(
    interactions: DataFrame, users: DataFrame, assets: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return rated interactions with a scaled label and a train/test split on ``logged_at``."""
    split = when(col("logged_at") < lit(cutoff), "train").otherwise("test")
    return scale_labels(
        get_rated_interactions(interactions, users, assets), "rating"
    ).select(
        "interaction_id",
        "user_id",
        "asset_id",
        "event_time",
        "label",
        split.alias("split"),
    )

"""Trend reports and dashboard metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    unix_date,
)

from vitrine.functions.times import DAY, HOUR, WEEK, utc_date
from vitrine.operators.ballots import POINTS_PER_STAR
from vitrine.operators.contributions import (
    compute_creator_stats,
    pair_contribution_files,
    select_retraining_files,
)
from vitrine.operators.filters import filter_by_catalog
from vitrine.operators.interactions import (
    summarize_assets,
    favorite_genre,
    deduplicate_interactions,
)
from vitrine.operators.ranking import score_desc, boost_new_items, top_k
from vitrine.operators.skew import skew_join, with_group_share
from vitrine.operators.trends import (
    get_latest_event_time,
    get_most_used_assets,
    compute_nightly_counts,
    compute_sliding_counts,
    filter_by_period,
)
from vitrine.runtime import run_in_parallel, job, materialize
from vitrine.sources.json_lists import list_entries, list_records
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_table, read_tables


@job
def asset_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's title, genre, mean rating and counts for display in result lists."""
    return summarize_assets(*read_tables(spark, data_dir, "assets", "interactions"))


@job
def favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genre that each user interacts with most."""
    return favorite_genre(*read_tables(spark, data_dir, "interactions", "assets"))


@job
def sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per asset over one-day windows sliding hourly and one-week windows sliding daily."""
    return compute_sliding_counts(
        read_table(spark, data_dir, "interactions"), {DAY: HOUR, WEEK: DAY}
    )


@job
def trend_genre_mix(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (DAY, WEEK)
) -> DataFrame:
    """Compute each genre's share of interactions per lookback period (by default, the last day and week)."""
    interactions, assets = read_tables(spark, data_dir, "interactions", "assets")
    latest_event_time = get_latest_event_time(interactions)
    asset_counts = (
        deduplicate_interactions(
            filter_by_period(interactions, latest_event_time, max(periods)),
            "asset_id",
            "event_time",
        )
        .withColumn("period_seconds", explode(lit(list(periods))))
        .filter(latest_event_time - col("event_time") <= col("period_seconds"))
        .groupBy("period_seconds", "asset_id")
        .count()
    )
    genre_counts = (
        asset_counts.join(assets, "asset_id")
        .groupBy("period_seconds", "genre")
        .agg(F.sum("count").alias("interaction_count"), count("*").alias("asset_count"))
    )
    return with_group_share(
        genre_counts, ["period_seconds"], "interaction_count", "share"
    )


@job
def nightly_trends_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    periods: Sequence[int] = (DAY, WEEK),
) -> DataFrame:
    """Export each night's top assets as JSON for clients to cache, skipping runs that are already published."""
    interactions, assets = read_tables(spark, data_dir, "interactions", "assets")
    keys = ["run_date", "period_seconds"]
    table = OutputFolder(spark, output_dir).table("nightly_trends", format="json")
    run_dates = interactions.select(utc_date("logged_at").alias("run_date")).distinct()
    pending_runs = run_dates.select(
        "run_date", explode(lit(list(periods))).alias("period_seconds")
    )
    if table.exists():
        pending_runs = pending_runs.join(
            table.read().select("source.*"), keys, "left_anti"
        )
        earliest_cutoff = pending_runs.agg(
            (unix_date(F.min("run_date")).cast("bigint") + 1) * DAY
        ).first()[0]
        if earliest_cutoff is None:
            return list_entries(table.read(), keys)
        interactions = interactions.filter(
            col("event_time") >= earliest_cutoff - max(periods)
        )

    top_assets = get_most_used_assets(
        compute_nightly_counts(filter_by_catalog(interactions, assets), periods),
        keys,
        k,
    )
    titles = assets.select("asset_id", col("display_name").alias("title"))
    entries = skew_join(top_assets, titles, ["asset_id"]).select(
        *keys, "rank", "asset_id", "title", "interaction_count"
    )
    table.append(
        list_records(
            pending_runs.withColumn("updated_on", date_add("run_date", 1)),
            entries,
            keys,
        )
    )
    return list_entries(table.read(), keys)


@job
def new_asset_boost(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    max_age_days: float = 7.0,
    boost: float = 25.0,
) -> DataFrame:
    """Return each genre's top-rated assets, temporarily boosting new assets so that they can collect ratings."""
    assets, interactions = read_tables(spark, data_dir, "assets", "interactions")
    ratings = deduplicate_interactions(interactions, "asset_id", "rating").dropna()
    scores = ratings.groupBy("asset_id").agg(
        (POINTS_PER_STAR * avg("rating")).alias("base_score")
    )
    scored = (
        assets.dropna(subset=["genre"])
        .join(scores, "asset_id", "left")
        .fillna(0.0, ["base_score"])
    )
    latest_logged_at = interactions.agg(F.max("logged_at")).scalar()
    boosted = boost_new_items(
        scored, latest_logged_at, timedelta(days=max_age_days), boost
    )
    ranked = top_k(boosted, ["genre"], [score_desc("score"), "asset_id"], k)
    return ranked.select("genre", "rank", "asset_id", "base_score", "boosted", "score")


@job
def contribution_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for each creator, including submission counts and the number of assets improved."""
    contributions, assets, users = read_tables(
        spark, data_dir, "contributions", "assets", "user_profiles"
    )
    return users.select("user_id", "username").join(
        compute_creator_stats(contributions, assets), "user_id", "right"
    )


@job
def contribution_retraining_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly retraining manifests of crowdsourced files, and return batch statistics per week, asset and kind."""
    files = select_retraining_files(
        *read_tables(spark, data_dir, "contributions", "assets")
    )
    manifests = OutputFolder(spark, output_dir).publish(
        "manifests", files, partition_by=["week_start"]
    )
    return manifests.groupBy("week_start", "asset_id", "kind").agg(
        count("*").alias("file_count"),
        count_distinct("user_id").alias("contributor_count"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


@job
def contribution_training_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair crowdsourced images with rigs and voices with expressions, writing unpaired files to a separate table."""
    output = OutputFolder(spark, output_dir)
    pair_keys = ["user_id", "session_id", "asset_id"]
    files = pair_contribution_files(
        select_retraining_files(
            *read_tables(spark, data_dir, "contributions", "assets")
        )
    )
    files = files.select(
        "contribution_id",
        "task",
        "role",
        *pair_keys,
        "resource_path",
        "partner_id",
        "partner_path",
    )
    files, is_paired = materialize(files), col("partner_id").isNotNull()
    path_cols = [
        col("resource_path").alias("input_path"),
        col("partner_path").alias("label_path"),
    ]
    pairs = files.filter(is_paired & (col("role") == "input")).select(
        "task", *path_cols, *pair_keys
    )
    run_in_parallel(
        spark,
        lambda: output.publish("training_pairs", pairs, partition_by=["task"]),
        lambda: output.publish(
            "unpaired_files",
            files.filter(~is_paired).drop("partner_id", "partner_path"),
        ),
    )
    return files

"""User recommendation jobs that use the stored embeddings as the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    desc,
    lit,
    posexplode,
    size,
    when,
)

from vitrine.functions.ids import drop_null_ids
from vitrine.functions.times import WEEK
from vitrine.operators.affinity import Affinity, AffinityGraph
from vitrine.operators.filters import (
    filter_by_catalog,
    filter_by_users,
    apply_allow_deny_lists,
)
from vitrine.operators.interactions import (
    summarize_assets,
    count_interactions,
    deduplicate_interactions,
    get_user_asset_pairs,
)
from vitrine.operators.ranking import (
    score_desc,
    top_k_subquery,
    recommend_popular_unseen,
    top_k,
)
from vitrine.operators.requests import as_lists
from vitrine.operators.retrieval import (
    asset_vectors,
    recommend_unseen_assets,
    score_pairs,
    user_vectors,
)
from vitrine.operators.search import DEFAULT_RECALL
from vitrine.operators.sessions import PURCHASE
from vitrine.operators.skew import get_distinct_keys, skew_join
from vitrine.operators.trends import get_latest_event_time, filter_by_period
from vitrine.runtime import run_in_parallel, job, materialize, materialize_with_metrics
from vitrine.sources.json_lists import list_entries, list_records
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_tables

TOP_LIST_LENGTH = 7
_TABLES = ("user_profiles", "assets", "interactions")


@job
def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user-asset pair in the interaction log; pairs with an unknown user or asset get a null score."""
    users, assets, interactions = read_tables(spark, data_dir, *_TABLES)
    scored = score_pairs(
        get_user_asset_pairs(interactions), user_vectors(users), asset_vectors(assets)
    )
    return scored.withColumnRenamed("item_known", "asset_known")


def _recommend_top_assets(
    users: DataFrame,
    assets: DataFrame,
    interactions: DataFrame,
    asset_summary: DataFrame,
    k: int,
) -> DataFrame:
    """Build the ``user_top_assets`` recommendations, using ``asset_summary`` for the popularity fallback."""
    cold_users = users.select("user_id").join(
        user_vectors(users), "user_id", "left_anti"
    )
    popularity_score = col("interaction_count").cast("double").alias("score")
    popularity = asset_summary.select("asset_id", popularity_score)
    seen_pairs = get_user_asset_pairs(
        filter_by_users(interactions, get_distinct_keys(cold_users, "user_id"))
    )
    personalized, popular = run_in_parallel(
        users.sparkSession,
        lambda: recommend_unseen_assets(users, assets, interactions, k),
        lambda: recommend_popular_unseen(
            cold_users, popularity, seen_pairs, "asset_id", k
        ),
    )
    return personalized.withColumn("source", lit("model")).unionByName(
        popular.withColumn("source", lit("popular"))
    )


@job
def user_top_assets(
    spark: SparkSession, data_dir: str, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return each user's exact top-k unseen assets, falling back to popularity for users without a valid embedding."""
    users, assets, interactions = read_tables(spark, data_dir, *_TABLES)
    return _recommend_top_assets(
        users, assets, interactions, summarize_assets(assets, interactions), k
    )


@job
def approx_user_top_assets(
    spark: SparkSession, data_dir: str, k: int = 20, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return each user's approximate top-k unseen assets, without scoring the full catalog per user."""
    return recommend_unseen_assets(*read_tables(spark, data_dir, *_TABLES), k, recall)


@job
def retrieve_then_rank(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    context_window: int = 13,
    candidates: int = 100,
    allow: DataFrame | None = None,
    deny: DataFrame | None = None,
) -> DataFrame:
    """Retrieve graph neighbors of each user's recent assets, exclude their purchases, then rank by model score.

    ``allow`` and ``deny`` are optional DataFrames with a single ``asset_id`` column, applied before ranking.
    """
    users, assets, interactions, events = read_tables(
        spark, data_dir, *_TABLES, "session_events"
    )
    activity = deduplicate_interactions(
        filter_by_users(interactions, users), "user_id", "asset_id", "event_time"
    ).dropna()
    recent_activity = top_k(
        activity,
        ["user_id"],
        [desc("event_time"), desc("interaction_id")],
        context_window,
    )
    purchased_pairs = get_user_asset_pairs(
        interactions.filter(col("action_type") == PURCHASE)
    )
    eligible_assets = apply_allow_deny_lists(assets.select("asset_id"), allow, deny)
    affinity = Affinity(AffinityGraph.of(events), recent_activity, ["user_id"])
    candidate_pool = affinity.candidates(
        candidates, unwanted=purchased_pairs, among=eligible_assets
    )

    retrieval_order = [score_desc("graph_score"), "asset_id"]
    retrieved = top_k(candidate_pool, ["user_id"], retrieval_order, candidates).drop(
        "rank"
    )
    scored = score_pairs(retrieved, user_vectors(users), asset_vectors(assets))
    ranked = top_k(scored, ["user_id"], [score_desc("score"), *retrieval_order], k)
    return ranked.select(
        "user_id",
        "rank",
        "asset_id",
        col("graph_score").alias("retrieval_score"),
        "score",
    )


@job
def home_page_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    personal: int = 7,
) -> DataFrame:
    """Publish each user's home page as JSON: personalized recommendations padded with the week's trending assets."""
    users, assets, interactions = read_tables(spark, data_dir, *_TABLES)
    as_of = get_latest_event_time(interactions)
    weekly_counts = filter_by_catalog(
        count_interactions(filter_by_period(interactions, as_of, WEEK), "asset_id"),
        assets,
    )
    recommendations = as_lists(
        recommend_unseen_assets(users, assets, interactions, personal),
        ["user_id"],
        "rank",
    )
    shelves = users.join(recommendations, "user_id", "left").select(
        "user_id",
        drop_null_ids(col("ranked.asset_id")).alias("personal"),
        top_k_subquery(weekly_counts, "asset_id", "interaction_count", k).alias(
            "trending"
        ),
    )
    exploded_slots = posexplode(
        F.slice(array_union("personal", "trending"), 1, k)
    ).alias("slot", "asset_id")
    entries = skew_join(
        shelves.select("*", exploded_slots), assets, ["asset_id"]
    ).select(
        "user_id",
        (col("slot") + 1).alias("rank"),
        "asset_id",
        when(col("slot") < size("personal"), "personal")
        .otherwise("trending")
        .alias("shelf"),
        col("display_name").alias("title"),
        "genre",
    )
    page_metadata = users.select(
        "user_id", lit("home page").alias("kind"), lit(as_of).alias("as_of")
    )
    records = list_records(page_metadata, entries, ["user_id"])
    return list_entries(
        OutputFolder(spark, output_dir).publish("home_pages", records, format="json"),
        ["user_id"],
    )


@job
def recommendation_exposure(
    spark: SparkSession, data_dir: str, well_rated: float = 4.0
) -> DataFrame:
    """Compare each asset's exposure and interaction shares; flag highly rated assets that are never recommended."""
    users, assets, interactions = read_tables(spark, data_dir, *_TABLES)
    asset_summary = materialize(
        summarize_assets(assets, interactions).select(
            "asset_id", "interaction_count", "avg_rating"
        )
    )
    recommendations = _recommend_top_assets(
        users, assets, interactions, asset_summary, TOP_LIST_LENGTH
    )
    exposure_counts = recommendations.groupBy("asset_id").agg(
        count("*").alias("list_count")
    )
    asset_stats = asset_summary.join(exposure_counts, "asset_id", "left").fillna(0)
    asset_stats, totals = materialize_with_metrics(
        asset_stats,
        entries=F.sum("list_count"),
        interactions=F.sum("interaction_count"),
    )
    return asset_stats.select(
        "asset_id",
        "list_count",
        (col("list_count") / (totals["entries"] or 1)).alias("exposure_share"),
        (col("interaction_count") / (totals["interactions"] or 1)).alias(
            "interaction_share"
        ),
        "avg_rating",
        ((col("avg_rating") >= well_rated) & (col("list_count") == 0)).alias(
            "underexposed"
        ),
    )

"""Offline evaluation: train on data up to a cutoff and evaluate on the holdout period after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
)

from vitrine.functions.times import utc_date
from vitrine.operators.affinity import AffinityGraph, graph_recommendations
from vitrine.operators.evaluation import (
    compute_hit_rates,
    add_mean_predictions,
    compute_next_item_metrics,
    compute_mse,
)
from vitrine.operators.filters import filter_by_sessions
from vitrine.operators.interactions import build_rating_examples
from vitrine.operators.jaccard import strongest_links
from vitrine.operators.policies import get_logged_candidates, estimate_policy_values
from vitrine.operators.preparation import filter_valid_ratings, with_movie_features
from vitrine.operators.ranking import top_k_subquery
from vitrine.operators.sessions import (
    CONTEXT_EVENTS,
    PURCHASE,
    deduplicate_events,
    hold_out_last,
    filter_purchase_sessions,
    split_sessions,
)
from vitrine.operators.skew import skew_join
from vitrine.plans import HOLDOUT_START
from vitrine.runtime import run_in_parallel, job, materialize
from vitrine.sources.tables import read_tables


def _build_graph_and_holdout(
    sessions: DataFrame, events: DataFrame, cutoff: datetime, context_size: int
) -> tuple[AffinityGraph, DataFrame, DataFrame]:
    """Return the affinity graph of the training sessions, and the histories and targets of the test sessions."""
    train_sessions, test_sessions = split_sessions(sessions, cutoff)
    graph, (history, targets) = run_in_parallel(
        events.sparkSession,
        lambda: AffinityGraph.of(filter_by_sessions(events, train_sessions)),
        lambda: hold_out_last(
            deduplicate_events(filter_by_sessions(events, test_sessions)), context_size
        ),
    )
    return graph, history, targets


@job
def hit_rate_monitor(
    spark: SparkSession, data_dir: str, k: int = 10, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute the daily hit rate of graph recommendations, using each session's last asset as the target."""
    sessions, events = read_tables(spark, data_dir, "sessions", "session_events")
    graph, history, targets = _build_graph_and_holdout(
        sessions, events, cutoff, CONTEXT_EVENTS
    )
    _, test_sessions = split_sessions(sessions, cutoff)
    session_periods = test_sessions.select(
        "session_id", utc_date("started_at").cast("string").alias("period")
    )
    return compute_hit_rates(
        session_periods, graph_recommendations(history, graph, k), targets
    )


@job
def context_window_comparison(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    context_windows: Sequence[int] = (1, 5, 13, 26),
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Compare next-item recall and MRR of graph recommendations across context window sizes."""
    sessions, events = read_tables(spark, data_dir, "sessions", "session_events")
    graph, history, targets = _build_graph_and_holdout(
        sessions, events, cutoff, max(context_windows)
    )
    windows = history.withColumn("context_window", explode(lit(list(context_windows))))
    contexts = windows.filter(col("recency") <= col("context_window"))
    ranked = graph_recommendations(contexts, graph, k, ["session_id", "context_window"])
    return compute_next_item_metrics(
        ranked, targets, [k], {"context_window": context_windows}
    ).drop("k")


@job
def next_item_evaluation(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (5, 10, 20),
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Evaluate purchase graph and popularity predictions of each session's last purchase, given the previous one."""
    sessions, events = read_tables(spark, data_dir, "sessions", "session_events")
    purchases = materialize(
        filter_purchase_sessions(events.filter(col("action_type") == PURCHASE))
    )
    train, test = (
        filter_by_sessions(purchases, split)
        for split in split_sessions(sessions, cutoff)
    )
    edges, (queries, targets) = run_in_parallel(
        spark, lambda: strongest_links(train, max(ks)), lambda: hold_out_last(test, 1)
    )
    joined = skew_join(
        queries, edges.withColumnRenamed("source_id", "asset_id"), ["asset_id"]
    )
    by_graph = joined.select(
        "session_id",
        "rank",
        col("target_id").alias("asset_id"),
        lit("graph").alias("method"),
    )

    counts = train.groupBy("asset_id").count()
    with_popular = queries.withColumn(
        "popular", top_k_subquery(counts, "asset_id", "count", max(ks) + 1)
    )
    exploded = with_popular.select(
        "session_id", posexplode(array_remove("popular", col("asset_id")))
    )
    by_popularity = exploded.select("session_id", col("pos") + 1, "col", lit("popular"))
    return compute_next_item_metrics(
        by_graph.union(by_popularity), targets, ks, {"method": ["graph", "popular"]}
    )


@job
def rating_error(
    spark: SparkSession,
    data_dir: str,
    predictions: DataFrame | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Compute the mean squared error of rating predictors on the test split.

    ``predictions`` contains ``interaction_id`` and one column per predictor. If omitted, the predictors are the
    global, per-asset and per-user means of the training labels. A missing prediction falls back to the global mean.
    """
    tables = read_tables(spark, data_dir, "interactions", "user_profiles", "assets")
    examples = build_rating_examples(*tables, cutoff)
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    if predictions is None:
        baselines = {"asset_mean": "asset_id", "user_mean": "user_id"}
        scored = add_mean_predictions(train, test, baselines)
        is_fallback = {"global_mean": lit(False)} | {
            name: col(f"{name}_known").isNull() for name in baselines
        }
    else:
        scored = add_mean_predictions(train, test, {}).join(
            predictions, "interaction_id", "left"
        )
        is_fallback = {
            name: col(name).isNull()
            for name in predictions.drop("interaction_id").columns
        }
    return compute_mse(
        scored,
        {
            name: (coalesce(name, "global_mean"), flag)
            for name, flag in is_fallback.items()
        },
    )


@job
def served_list_policy_values(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Estimate off-policy click-through rates for policies that select one candidate per served movie list.

    The policies are fitted on ratings and clicks before the cutoff, and evaluated on lists served at or after it.
    """
    lists, entries = read_tables(spark, data_dir, "served_lists", "served_entries")
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    cutoff_epoch = int(cutoff.timestamp())
    candidates = materialize(
        with_movie_features(
            skew_join(get_logged_candidates(entries), lists, ["list_id"]), movies
        )
    )
    train = with_movie_features(
        filter_valid_ratings(ratings.filter(col("rated_at") < cutoff_epoch), movies),
        movies,
    )
    train_candidates_by_movie = candidates.filter(
        col("served_at") < cutoff_epoch
    ).groupBy("movie_id")
    test = candidates.filter(col("served_at") >= cutoff_epoch)
    for stats in (
        train.groupBy("movie_id").agg(count("*").alias("movie_ratings")),
        train.groupBy("user_id", "genre_1").agg(count("*").alias("genre_ratings")),
        train_candidates_by_movie.agg(
            F.sum("reward").alias("clicks"), count("reward").alias("showings")
        ),
    ):
        join_keys = [name for name in stats.columns if name in candidates.columns]
        test = skew_join(test, stats, join_keys, "left").fillna(
            0, stats.drop(*join_keys).columns
        )
    policies = {
        "random": lit(0),
        "most_rated": col("movie_ratings"),
        "favorite_genre": col("genre_ratings"),
        # Smooth with a prior of one click per ten impressions so a single chance click does not rank a movie first.
        "most_clicked": (col("clicks") + 1) / (col("showings") + 10),
    }
    return estimate_policy_values(test, policies)

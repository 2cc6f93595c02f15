"""Candidate retrieval using precomputed embeddings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import sqrt
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, when

from vitrine.functions.vectors import dot, is_normalizable, norm, scale_vector
from vitrine.operators.affinity import Affinity, AffinityGraph
from vitrine.operators.filters import apply_allow_deny_lists
from vitrine.operators.interactions import get_user_asset_pairs
from vitrine.operators.pooling import mean_pool_vectors
from vitrine.operators.ranking import blend_scores
from vitrine.operators.search import find_nearest_neighbors
from vitrine.operators.skew import get_distinct_keys, skew_join
from vitrine.runtime import materialize
from vitrine.sources.tables import VECTOR_WIDTHS

# Weights of text and image similarity in the content score.
CONTENT_WEIGHTS = {"text_embedding": 0.6, "image_embedding": 0.4}
# Weight of the content score relative to graph affinity: higher for sessions with fewer than three events.
SETTLED_CONTEXT = 3
EARLY_CONTENT_SHARE = 0.8
SETTLED_CONTENT_SHARE = 0.5
# Weights of model predictions and graph affinity in the blended score, and the number of model candidates.
BLEND_WEIGHTS = {"model_score": 0.6, "graph_score": 0.4}
MODEL_LIST_LENGTH = 100


def asset_vectors(assets: DataFrame, column: str = "structural_embedding") -> DataFrame:
    """Return (asset_id, vector) for assets with a valid embedding."""
    return assets.filter(is_normalizable(column, VECTOR_WIDTHS[column])).select(
        "asset_id", col(column).alias("vector")
    )


def user_vectors(users: DataFrame) -> DataFrame:
    """Return (user_id, vector), slicing valid behaviour embeddings to the assets' structural embedding space."""
    valid_users = users.filter(
        is_normalizable("behavior_embedding", VECTOR_WIDTHS["behavior_embedding"])
    )
    structural_slice = F.slice(
        "behavior_embedding", 1, VECTOR_WIDTHS["structural_embedding"]
    )
    return valid_users.select("user_id", structural_slice.alias("vector"))


def build_cosine_vectors(assets: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Build (asset_id, vector) rows whose dot products are weighted sums of the embeddings' cosine similarities."""
    is_valid = reduce(
        and_, [is_normalizable(column, VECTOR_WIDTHS[column]) for column in weights]
    )
    scaled_embeddings = [
        scale_vector(column, sqrt(weight) / norm(column))
        for column, weight in weights.items()
    ]
    return assets.filter(is_valid).select(
        "asset_id", concat(*scaled_embeddings).alias("vector")
    )


def build_session_vectors(
    events: DataFrame,
    vectors: DataFrame,
    small_groups: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build (session_id, vector) by averaging asset vectors over each session's events, skipping missing vectors.

    ``carried`` columns must have one non-null value per session. They are passed through to avoid a later join.
    """
    keys = ["session_id", *carried]
    event_counts = events.groupBy(*keys, "asset_id").agg(count("*").alias("weight"))
    return mean_pool_vectors(
        skew_join(event_counts, vectors, ["asset_id"]), keys, small_groups
    ).drop("weight")


def score_pairs(
    pairs: DataFrame, users: DataFrame, items: DataFrame, item_col: str = "asset_id"
) -> DataFrame:
    """Add ``user_known``, ``item_known`` and the dot product ``score``, which is null unless both are known."""
    joined_pairs = skew_join(
        pairs, users.withColumnRenamed("vector", "user_vector"), ["user_id"], "left"
    )
    return skew_join(joined_pairs, items, [item_col], "left").select(
        *pairs.columns,
        col("user_vector").isNotNull().alias("user_known"),
        col("vector").isNotNull().alias("item_known"),
        dot("user_vector", "vector").alias("score"),
    )


def recommend_unseen_assets(
    users: DataFrame,
    assets: DataFrame,
    interactions: DataFrame,
    k: int,
    recall: float | None = None,
) -> DataFrame:
    """For each user with a valid vector, return the top ``k`` assets they have never interacted with."""
    return find_nearest_neighbors(
        user_vectors(users),
        asset_vectors(assets),
        k,
        exclude=get_user_asset_pairs(interactions),
        recall=recall,
    )


def blend_with_graph(
    predictions: DataFrame, graph: AffinityGraph, context: DataFrame, k: int
) -> DataFrame:
    """Blend (session_id, asset_id, score) predictions with graph neighbours of ``context``; keep each session's top ``k``."""
    graph_scores = Affinity(graph, context, ["session_id"]).candidates(
        k, unwanted=context, extra=predictions
    )
    model_scores = predictions.select(
        "session_id", "asset_id", col("score").alias("model_score")
    )
    return blend_scores(
        [model_scores, graph_scores], BLEND_WEIGHTS, "session_id", "asset_id", k
    )


def build_hybrid_session_lists(
    context: DataFrame,
    assets: DataFrame,
    graph: AffinityGraph,
    k: int = 10,
    recall: float | None = None,
) -> DataFrame:
    """Return the top ``k`` assets outside each session's context by blended content similarity and graph affinity.

    Mean cosine similarity reduces to one dot product with a mean vector, and affinity is zero for all but a few
    linked assets. The blend therefore runs as a vector search with a score bonus for those assets. Setting
    ``recall`` makes the search approximate.
    """
    context = materialize(context.select("session_id", "asset_id"))
    content_vectors = build_cosine_vectors(assets, CONTENT_WEIGHTS)
    is_short_session = count("*") < SETTLED_CONTEXT
    content_weight = col("share")
    session_weights = context.groupBy("session_id").agg(
        when(is_short_session, EARLY_CONTENT_SHARE)
        .otherwise(SETTLED_CONTENT_SHARE)
        .alias("share")
    )
    affinity = Affinity(graph, context, ["session_id"])
    graph_scores = materialize(
        affinity.without_crowd().join(context, ["session_id", "asset_id"], "left_anti")
    )
    bonus = graph_scores.join(session_weights, "session_id").withColumn(
        "bonus", (1 - content_weight) * col("graph_score")
    )
    context_vectors = build_cosine_vectors(
        apply_allow_deny_lists(assets, get_distinct_keys(context, "asset_id")),
        CONTENT_WEIGHTS,
    )
    session_vectors = build_session_vectors(
        context.join(session_weights, "session_id"),
        context_vectors,
        small_groups=True,
        carried=["share"],
    )
    queries, items = affinity.into_vectors(
        session_vectors.withColumn("vector", scale_vector("vector", content_weight)),
        content_vectors,
        1 - content_weight,
    )

    neighbors = find_nearest_neighbors(
        queries.select("session_id", "vector"),
        items,
        k,
        exclude=context,
        bonus=bonus,
        recall=recall,
    )
    scored = affinity.with_crowd(
        neighbors.join(graph_scores, ["session_id", "asset_id"], "left").fillna(
            0.0, ["graph_score"]
        )
    )
    scored_with_weights = scored.join(session_weights, "session_id")
    content_score = (
        (col("score") - (1 - content_weight) * col("graph_score")) / content_weight
    ).alias("content_score")
    return scored_with_weights.select(
        "session_id", "rank", "asset_id", content_score, "graph_score", "score"
    )

"""Off-policy evaluation of ranking policies on another recommender's logs, using inverse propensity weighting.

A candidate shown with probability p gets weight 1 / p, so the weighted clicks on the candidates a policy would have
selected estimate its expected reward (Horvitz and Thompson, 1952; Swaminathan and Joachims, 2015).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from vitrine.operators.ranking import top_k
from vitrine.operators.skew import skew_join


def get_logged_candidates(entries: DataFrame) -> DataFrame:
    """Return the first logged entry for each list and candidate, dropping those without a valid ``propensity``.

    ``reward`` is 1 or 0 for candidates that were shown and have an outcome, and null otherwise.
    """
    first_entries = top_k(
        entries.dropna(subset=["list_id", "movie_id"]),
        ["list_id", "movie_id"],
        ["entry_id"],
        1,
    )
    reward = when(col("position").isNotNull(), col("clicked").cast("int")).alias(
        "reward"
    )
    is_valid = (col("propensity") > 0) & (col("propensity") <= 1)
    return first_entries.filter(is_valid).select(
        "list_id", "movie_id", "propensity", reward
    )


def estimate_policy_values(
    candidates: DataFrame, policies: Mapping[str, Column]
) -> DataFrame:
    """Estimate the click rate of each policy (name -> score) that picks a list's top candidate, breaking ties randomly.

    ``click_rate`` is unbiased if no outcomes are missing. ``normalized_click_rate`` is the lower-variance,
    self-normalized estimate, which divides by total weight instead of list count. ``effective_lists`` is its
    effective sample size.
    """
    scores = [
        struct(lit(name).alias("policy"), score.cast("double").alias("score"))
        for name, score in policies.items()
    ]
    weight = when(col("reward").isNotNull(), 1 / col("propensity"))
    scored = candidates.select(
        "list_id", "reward", weight.alias("weight"), inline(array(*scores))
    )
    group_keys = ["list_id", "policy"]
    weight = col("weight")
    tie_count = count("*")
    top_candidates = skew_join(
        scored,
        scored.groupBy(*group_keys).agg(F.max("score").alias("score")),
        [*group_keys, "score"],
        "left_semi",
    )
    list_stats = top_candidates.groupBy(*group_keys).agg(
        (F.sum(weight) / tie_count).alias("weight"),
        (F.sum(weight * col("reward")) / tie_count).alias("clicks"),
    )
    clicks = coalesce(F.sum("clicks"), lit(0.0))
    return list_stats.groupBy("policy").agg(
        count("*").alias("list_count"),
        count(weight).alias("observed_count"),
        (clicks / count("*")).alias("click_rate"),
        (clicks / F.sum(weight)).alias("normalized_click_rate"),
        (F.sum(weight) ** 2 / F.sum(weight**2)).alias("effective_lists"),
    )

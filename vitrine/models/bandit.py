"""A hierarchical contextual bandit that selects a genre, then a movie within it (Song et al., WSDM 2022).

Each arm is a ridge regression of reward on context, scored by its upper confidence bound (LinUCB; Li et al.,
WWW 2010). An arm's sufficient statistics are sums, so training is an aggregation and scoring is a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
)

from vitrine.functions.draws import DEFAULT_SEED, random_key
from vitrine.functions.matrices import to_matrix, to_vectors
from vitrine.functions.times import floor_div
from vitrine.operators.skew import skew_join, with_row_number
from vitrine.runtime import materialize

CONTEXT_FEATURES = ["constant", "genre_share", "genre_liking", "overall_liking"]
ARM_LEVELS = ["genre", "movie_id"]
# Prior strength: the number of observations needed to move an arm's estimate halfway from its prior.
RIDGE_PENALTY = 3.0

_FEATURE_PAIRS = list(product(CONTEXT_FEATURES, repeat=2))


def build_staged_candidates(history_df: DataFrame, num_stages: int) -> DataFrame:
    """Split the log into equal-sized chronological stages and add context features computed from earlier stages.

    Stage boundaries are shared by all users, so future ratings cannot leak into a selection.
    ``history_df`` must contain user_id, rated_at, position, movie_id, genre and a ``reward`` of 0 or 1.
    """
    order_cols = ["rated_at", "user_id", "position"]
    numbered_df = with_row_number(
        history_df.select(*order_cols, *ARM_LEVELS, "reward"),
        [],
        order_cols,
        "place",
        "log_size",
    )
    stage = floor_div((col("place") - 1) * num_stages, col("log_size")) + 1
    staged_df = materialize(
        numbered_df.select(
            "user_id", stage.cast("int").alias("stage"), *ARM_LEVELS, "reward"
        )
    )
    candidates_df = staged_df
    for scope, keys in (("overall", ["user_id"]), ("genre", ["user_id", "genre"])):
        history_window = (
            Window.partitionBy(*keys)
            .orderBy("stage")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        counts_df = staged_df.groupBy(*keys, "stage").agg(
            count("*").alias("seen"), F.sum("reward").alias("liked")
        )
        seen_count, liked_count = (
            coalesce(F.sum(name).over(history_window), lit(0))
            for name in ("seen", "liked")
        )
        affinity = ((2 * liked_count - seen_count) / (seen_count + 2)).alias(
            f"{scope}_liking"
        )
        candidates_df = skew_join(
            candidates_df,
            counts_df.select(
                *keys, "stage", seen_count.alias(f"{scope}_seen"), affinity
            ),
            [*keys, "stage"],
        )
    context_cols = {
        "constant": lit(1.0),
        "genre_share": col("genre_seen") / (col("overall_seen") + 1),
    }
    return candidates_df.withColumns(context_cols).select(
        *staged_df.columns, *CONTEXT_FEATURES
    )


def _solve_ridge(products: pa.Array, responses: pa.Array) -> pa.Array:
    dim = len(CONTEXT_FEATURES)
    covariance = np.linalg.inv(
        to_matrix(products).reshape(-1, dim, dim) + RIDGE_PENALTY * np.eye(dim)
    )
    coefficients = np.einsum("aij,aj->ai", covariance, to_matrix(responses))
    return pa.StructArray.from_arrays(
        [to_vectors(coefficients), to_vectors(covariance.reshape(-1, dim**2))],
        ["slope", "spread"],
    )


def fit_arms(selections_df: DataFrame, level: str) -> DataFrame:
    """Fit a ridge regression to the outcomes of each policy and arm at ``level``, returned in the ``fit`` column."""
    # Decimal sums are exact, so selections do not depend on aggregation order.
    products = array(
        *[F.sum((col(a) * col(b)).cast("decimal(18,12)")) for a, b in _FEATURE_PAIRS]
    )
    responses = array(
        *[
            F.sum((col(name) * col(f"{level}_outcome")).cast("decimal(18,12)"))
            for name in CONTEXT_FEATURES
        ]
    )
    ridge_udf = arrow_udf(
        _solve_ridge, "struct<slope:array<double>,spread:array<double>>"
    )
    fit = ridge_udf(products.cast("array<double>"), responses.cast("array<double>"))
    return selections_df.groupBy("policy", level).agg(fit.alias("fit"))


def _predict_with_std_error() -> tuple[Column, Column]:
    """Return an arm's predicted outcome and standard error, falling back to the prior when ``fit`` is null."""
    estimate = sum(
        col("fit.slope")[i] * col(name) for i, name in enumerate(CONTEXT_FEATURES)
    )
    variance = sum(
        col("fit.spread")[i] * col(a) * col(b)
        for i, (a, b) in enumerate(_FEATURE_PAIRS)
    )
    prior_variance = sum(col(name) ** 2 for name in CONTEXT_FEATURES) / RIDGE_PENALTY
    return coalesce(estimate, lit(0.0)), sqrt(coalesce(variance, prior_variance))


def replay_policies(
    candidates_df: DataFrame,
    num_stages: int,
    policies: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replay each policy offline and return the candidate it selects for each user and stage.

    ``policies`` maps policy names to exploration weights. Candidates are movies the user went on to rate, so every
    selection has an observed reward. Policies are updated between stages using only their own selections.
    Genre arms are fit to the centered reward, and movie arms to the residual from the genre estimate.
    """
    policy_structs = [
        struct(lit(name).alias("policy"), lit(float(alpha)).alias("daring"))
        for name, alpha in policies.items()
    ]
    candidates_df = candidates_df.select("*", inline(array(*policy_structs)))
    candidate_cols = [*ARM_LEVELS, "reward", *CONTEXT_FEATURES]
    centered_reward = col("reward") - 0.5
    outcomes = {
        "genre_outcome": centered_reward,
        "movie_id_outcome": centered_reward - col("genre_estimate"),
    }
    estimate, std_error = _predict_with_std_error()
    upper_bound = estimate + col("daring") * std_error
    ranking_keys = [
        key
        for level in ARM_LEVELS
        for key in (f"{level}_bound", random_key(seed, level, "user_id", level))
    ]
    # If a user rated the same movie twice within a stage, use the lower reward.
    choice = max_by(
        struct(*candidate_cols, *outcomes), struct(*ranking_keys, -col("reward"))
    ).alias("choice")

    selections_df = candidates_df.select(
        "policy",
        "user_id",
        "stage",
        *candidate_cols,
        *[lit(0.0).alias(name) for name in outcomes],
    ).limit(0)
    for stage in range(1, num_stages + 1):
        stage_df = candidates_df.filter(col("stage") == stage)
        for level in ARM_LEVELS:
            stage_df = skew_join(
                stage_df, fit_arms(selections_df, level), ["policy", level], "left"
            )
            stage_df = stage_df.withColumns(
                {f"{level}_estimate": estimate, f"{level}_bound": upper_bound}
            ).drop("fit")
        chosen_df = (
            stage_df.withColumns(outcomes)
            .groupBy("policy", "user_id", "stage")
            .agg(choice)
        )
        selections_df = selections_df.union(
            materialize(chosen_df.select("policy", "user_id", "stage", "choice.*"))
        )
    return selections_df

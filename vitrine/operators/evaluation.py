"""Offline evaluation metrics for ranked lists and predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    signum,
    struct,
    try_divide,
    when,
)

from vitrine.operators.skew import skew_join


def _build_metrics_report(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all metrics in a single aggregation and return one row per spec, even if the input is empty."""
    structs = [
        struct(*[value.alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def compute_precision_recall(
    ranked: DataFrame, relevant: DataFrame, item_col: str, ks: Sequence[int]
) -> DataFrame:
    """Compute precision@k and recall@k of (user_id, rank, item) lists, averaged over users with relevant items."""
    join_keys = ["user_id", item_col]
    best_ranks = ranked.groupBy(*join_keys).agg(F.min("rank").alias("rank"))
    joined = relevant.select(*join_keys).distinct().join(best_ranks, join_keys, "left")
    hits = [count_if(col("rank") <= k).alias(f"hits_{k}") for k in ks]
    user_stats = joined.groupBy("user_id").agg(F.count("*").alias("relevant"), *hits)
    row_specs = [
        {
            "k": lit(k),
            "user_count": F.count("*"),
            "hit_count": coalesce(F.sum(f"hits_{k}"), lit(0)),
            "precision": avg(f"hits_{k}") / k,
            "recall": avg(col(f"hits_{k}") / col("relevant")),
        }
        for k in ks
    ]
    return _build_metrics_report(user_stats, row_specs)


def compute_next_item_metrics(
    ranked: DataFrame,
    targets: DataFrame,
    ks: Sequence[int],
    variants: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Compute recall@k and MRR@k of (session_id, rank, asset_id) lists against one target per session.

    ``variants`` maps additional columns of ``ranked`` to their values. Each combination is reported separately.
    """
    variants = variants or {}
    examples = targets.select("session_id", "asset_id")
    for name, values in variants.items():
        examples = examples.withColumn(name, explode(lit(list(values))))
    joined = examples.join(ranked, examples.columns, "left")

    row_specs = []
    for *values, k in product(*variants.values(), ks):
        labels = {name: lit(value) for name, value in zip(variants, values)}
        in_variant = lit(True)
        for name, value in labels.items():
            in_variant &= col(name) == value
        reciprocal_rank = when(
            in_variant, when(col("rank") <= k, 1 / col("rank")).otherwise(0.0)
        )
        metrics = {
            "example_count": F.count(reciprocal_rank),
            "hit_count": count_if(reciprocal_rank > 0),
            "recall": avg(signum(reciprocal_rank)),
            "mrr": avg(reciprocal_rank),
        }
        row_specs.append({**labels, "k": lit(k), **metrics})
    return _build_metrics_report(joined, row_specs)


def compute_hit_rates(
    sessions: DataFrame, ranked: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the session, served and hit counts and the hit rate per ``period``, plus an 'all' total."""
    flagged = ranked.join(
        targets.withColumn("is_target", lit(True)), ["session_id", "asset_id"], "left"
    )
    outcomes = flagged.groupBy("session_id").agg(
        (F.count("is_target") > 0).alias("hit")
    )
    counts = {
        "session_count": F.count("*"),
        "served_count": F.count("hit"),
        "hit_count": count_if("hit"),
    }
    with_outcomes = sessions.join(outcomes, "session_id", "left")
    period_counts = with_outcomes.groupBy("period").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    with_overall = period_counts.withColumn(
        "period", explode(array("period", lit("all")))
    )
    zero_row = sessions.sparkSession.range(1).select(
        lit("all"), *[lit(0)] * len(counts)
    )
    totals = (
        with_overall.union(zero_row)
        .groupBy("period")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return totals.withColumn("hit_rate", try_divide("hit_count", "session_count"))


def add_mean_predictions(
    train: DataFrame, test: DataFrame, group_keys: Mapping[str, str]
) -> DataFrame:
    """Add mean training labels to ``test``: ``global_mean``, and a per-key mean for each (name, key) in ``group_keys``."""
    predictions = test.withColumn("global_mean", train.agg(avg("label")).scalar())
    for name, key in group_keys.items():
        means = train.groupBy(key).agg(
            avg("label").alias(name), lit(True).alias(f"{name}_known")
        )
        predictions = skew_join(predictions, means, [key], "left")
    return predictions


def compute_mse(
    predictions: DataFrame, predictors: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute mean squared error against ``label`` per predictor, given as name -> (prediction, is_fallback)."""
    row_specs = [
        {
            "predictor": lit(name),
            "example_count": F.count("*"),
            "fallback_count": count_if(is_fallback),
            "mse": avg(F.pow(prediction - col("label"), 2)),
        }
        for name, (prediction, is_fallback) in predictors.items()
    ]
    return _build_metrics_report(predictions, row_specs)

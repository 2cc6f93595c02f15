"""Tests that operators stay exact and distribute work across tasks under data skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_rows_equal, frame, to_sorted_tuples
from vitrine.operators import skew
from vitrine.operators.pooling import mean_pool_vectors
from vitrine.operators.ranking import recommend_popular_unseen, top_k
from vitrine.operators.trends import compute_nightly_counts
from vitrine.runtime import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 200_000, 1, 8).select(
        key.alias("key"), (xxhash64("id") % 10**9).alias("amount")
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("large_group", [0, 300, 800, 1000])
def test_row_numbers_are_exact_with_windows_and_range_partitioning(
    spark, settings, monkeypatch, large_group
):
    settings(NO_COALESCE_CONF)
    monkeypatch.setattr(skew, "LARGE_GROUP", large_group)
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), rng.randrange(40)) for _ in range(900)] + [
        ("lonely", 7)
    ]
    group_sizes = Counter(key for key, _ in rows)
    row_numbers = Counter()
    expected = []
    for key, value in sorted(rows):
        row_numbers[key] += 1
        expected.append((key, value, row_numbers[key], group_sizes[key]))
    numbered_df = skew.with_row_number(
        frame(spark, rows, "key string, value int"), ["key"], ["value"], "n", "size"
    )
    assert_rows_equal(numbered_df, expected)


def test_row_numbering_distributes_identical_rows_across_partitions(
    spark, settings, monkeypatch
):
    settings(NO_COALESCE_CONF)
    monkeypatch.setattr(skew, "LARGE_GROUP", 1000)
    materialized_dfs = []
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    duplicates_df = materialize(
        spark.range(0, 8000, 1, 8).select(lit("k").alias("key"), lit(1).alias("value"))
    )
    numbered_df = skew.with_row_number(duplicates_df, ["key"], ["value"], "n")
    assert sorted(row[2] for row in to_sorted_tuples(numbered_df)) == list(
        range(1, 8001)
    )
    assert (
        max(
            count
            for _, count in to_sorted_tuples(
                materialized_dfs[0].groupBy("_range").count()
            )
        )
        <= 3000
    )


def test_group_share_uses_skew_join_for_hot_key(hot_rows, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    shares_df = skew.with_group_share(hot_rows, ["key"], "amount", "share")
    assert "skew=true" in get_executed_plan(
        shares_df.groupBy("key").agg(F.sum("share"))
    )


def test_top_k_limits_groups_before_shuffle(hot_rows):
    assert "3, Partial" in get_executed_plan(top_k(hot_rows, ["key"], ["amount"], 3))


def test_row_replication_is_complete_and_distributed_across_tasks(spark):
    df = frame(
        spark,
        [("long", 20_000), ("one", 1), ("none", 0), ("null", None)],
        "key string, n int",
    )
    replicated_df = skew.replicate_rows(df, ["key"], col("n"), "i").withColumn(
        "task", spark_partition_id()
    )
    stats_df = replicated_df.groupBy("key").agg(
        F.count("*"), F.sum("i"), count_distinct("task") > 3
    )
    assert_rows_equal(
        stats_df, [("long", 20_000, 20_000 * 20_001 // 2, True), ("one", 1, 1, False)]
    )


@pytest.mark.parametrize("small_groups", [False, True])
def test_mean_pooling_handles_groups_spanning_arrow_batches(
    spark, settings, small_groups
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for key, count, dim in [
        ("hot", 300, 3),
        ("wide", 9, 5),
        ("single", 1, 3),
        ("é", 7, 1),
    ]:
        weights, vectors = rng.uniform(0.5, 2, count), rng.normal(size=(count, dim))
        rows += [
            (key, weight, vector)
            for weight, vector in zip(weights.tolist(), vectors.tolist())
        ]
        expected.append(
            (key, float(weights.sum()), np.average(vectors, 0, weights).tolist())
        )
    input_df = frame(spark, rows, "key string, weight double, vector array<double>")
    assert_rows_equal(mean_pool_vectors(input_df, ["key"], small_groups), expected)


def test_popular_recommendations_find_unseen_items_for_long_histories(spark):
    popularity_df = frame(
        spark, [(item, 3000 - item) for item in range(3000)], "item int, score int"
    )
    seen = [("most", item) for item in range(2999)] + [
        ("all", item) for item in range(3000)
    ]
    seen += [("odd", 1), ("odd", -5)]
    users_df = frame(spark, [("most",), ("all",), ("odd",), ("new",)], "user_id string")
    result_df = recommend_popular_unseen(
        users_df,
        popularity_df,
        frame(spark, seen, "user_id string, item int"),
        "item",
        2,
    )
    assert_rows_equal(
        result_df.drop("score"),
        [("most", 1, 2999), ("odd", 1, 0), ("odd", 2, 2), ("new", 1, 0), ("new", 2, 1)],
    )


def test_nightly_count_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_partition_size(num_rows: int) -> int:
        columns = [
            "id AS interaction_id",
            "id AS asset_id",
            "0L AS event_time",
            "timestamp_seconds(0) AS logged_at",
        ]
        counts_df = compute_nightly_counts(
            spark.range(num_rows).selectExpr(*columns), [100 * 86_400]
        )
        sizes = [
            size
            for _, size in to_sorted_tuples(
                counts_df.groupBy(spark_partition_id()).agg(F.sum("interaction_count"))
            )
        ]
        assert sum(sizes) == 100 * num_rows
        return max(sizes)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("vitrine.operators.trends.NIGHTS_PER_TASK", 10_000, raising=False)
        assert get_max_partition_size(4000) < 1.5 * get_max_partition_size(1000)

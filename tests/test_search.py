"""Tests comparing vector search with brute-force scoring, for broadcast and sharded catalogs."""

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, md5

from tests.support import (
    assert_rows_equal,
    frame,
    measure_shuffle_bytes,
    to_sorted_tuples,
)
from vitrine.operators.cells import assign_cells
from vitrine.operators.search import SearchLimits, find_nearest_neighbors
from vitrine.plans.similar_assets import approx_similar_assets
from vitrine.plans.user_lists import approx_user_top_assets

LAYOUTS = {
    "broadcast": SearchLimits(),
    "sharded": SearchLimits(broadcast_items=0, shard_items=70, shard_queries=25),
}


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(12, 8))
    return (
        centroids[rng.integers(12, size=count)] + 0.2 * rng.normal(size=(count, 8))
    ) * rng.uniform(0.5, 2, (count, 1))


def vectors(spark, name: str, matrix: np.ndarray):
    return frame(spark, enumerate(matrix.tolist()), f"{name} int, vector array<double>")


def brute_force_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    top_items = np.argsort(-scores.round(9), kind="stable")[:, :k].tolist()
    rows = [
        (q, rank, i, float(scores[q, i]))
        for q, items in enumerate(top_items)
        for rank, i in enumerate(items, 1)
    ]
    return [row for row in rows if row[3] > -np.inf]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_exact_search_with_ties_exclusions_and_bonuses(spark, layout):
    rng = np.random.default_rng(1)
    items = generate_clustered_vectors(rng, 450)
    queries = generate_clustered_vectors(rng, 60)
    items[::3], queries[0], queries[1], queries[2] = items[0], 0, items[0], -items[0]
    excluded = rng.random((60, 450)) < 0.2
    excluded[3], excluded[4, 3:] = True, True
    bonuses = np.where(
        ~excluded & (rng.random((60, 450)) < 0.01), rng.uniform(-5, 30, (60, 450)), 0
    )
    exclude_df = frame(
        spark,
        [*np.argwhere(excluded).tolist() * 2, (5, 999), (999, 5)],
        "query int, item int",
    )
    bonus_rows = [
        (q, item, bonuses[q, item]) for q, item in np.argwhere(bonuses).tolist()
    ]
    bonus_df = frame(
        spark,
        [*bonus_rows, (6, 999, 50.0), (999, 6, 50.0)],
        "query int, item int, bonus double",
    )

    inputs = vectors(spark, "query", queries), vectors(spark, "item", items)
    neighbors_df = find_nearest_neighbors(
        *inputs, 7, exclude_df, bonus_df, limits=LAYOUTS[layout]
    )
    assert_rows_equal(
        neighbors_df,
        brute_force_top_k(np.where(excluded, -np.inf, queries @ items.T + bonuses), 7),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_approximate_search_meets_recall_target(spark, layout):
    rng = np.random.default_rng(2)
    items = generate_clustered_vectors(rng, 800)
    queries = generate_clustered_vectors(rng, 90)
    inputs = vectors(spark, "query", queries), vectors(spark, "item", items)
    neighbors_df = find_nearest_neighbors(
        *inputs, 10, recall=0.9, limits=LAYOUTS[layout]
    )
    exact = {
        (query, item) for query, _, item, _ in brute_force_top_k(queries @ items.T, 10)
    }
    assert (
        0.9
        <= len(
            exact
            & {(query, item) for query, _, item, _ in to_sorted_tuples(neighbors_df)}
        )
        / len(exact)
        < 1
    )


@pytest.mark.parametrize("recall", [None, 0.9], ids=["exact", "approximate"])
def test_vectors_are_not_shuffled_once_per_shard(spark, monkeypatch, recall):
    monkeypatch.setattr("vitrine.operators.tiles.PACK_BYTES", 50_000)
    items, queries = np.random.default_rng(5).normal(size=(2, 400, 512))
    inputs = (vectors(spark, "query", queries), vectors(spark, "item", items))
    neighbors = []
    limits = SearchLimits(broadcast_items=0, shard_items=40, shard_queries=200)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: neighbors.extend(
            to_sorted_tuples(
                find_nearest_neighbors(*inputs, 3, recall=recall, limits=limits)
            )
        ),
    )
    exact = {
        (query, item) for query, _, item, _ in brute_force_top_k(queries @ items.T, 3)
    }
    assert len(exact & {(query, item) for query, _, item, _ in neighbors}) >= (
        recall or 1
    ) * len(exact)
    assert shuffle_bytes < 4 * (items.nbytes + queries.nbytes)


def test_candidate_pruning_reduces_shuffle_with_many_shards(spark, monkeypatch):
    rng, results = np.random.default_rng(6), []
    inputs = vectors(spark, "query", rng.normal(size=(600, 32))), vectors(
        spark, "item", rng.normal(size=(1800, 32))
    )
    limits = SearchLimits(broadcast_items=0, shard_items=75)

    def run_search() -> None:
        results.append(
            to_sorted_tuples(
                find_nearest_neighbors(*inputs, 10, recall=0.97, limits=limits)
            )
        )

    shuffle_bytes = measure_shuffle_bytes(spark, run_search)
    monkeypatch.setattr("vitrine.operators.search.UNSCOUTED_SHARDS", 24, raising=False)
    assert shuffle_bytes < 0.7 * measure_shuffle_bytes(spark, run_search)
    assert [row[:3] for row in results[0]] == [row[:3] for row in results[1]]


def test_large_k_uses_fewer_shards(spark):
    rng = np.random.default_rng(8)
    items = rng.normal(size=(1800, 16))
    queries = rng.normal(size=(600, 16))
    inputs = (vectors(spark, "query", queries), vectors(spark, "item", items))
    exact_scores = queries @ items.T

    def measure_search_shuffle(shard_items: int) -> int:
        limits = SearchLimits(
            broadcast_items=0,
            shard_items=shard_items,
            shard_queries=600,
            held_entries=3750,
        )
        expected = brute_force_top_k(exact_scores, 50)
        return measure_shuffle_bytes(
            spark,
            lambda: assert_rows_equal(
                find_nearest_neighbors(*inputs, 50, limits=limits), expected
            ),
        )

    assert measure_search_shuffle(225) < 1.1 * measure_search_shuffle(1800)


def test_sharding_adds_little_shuffle_overhead_for_exclusions(spark):
    rng = np.random.default_rng(7)
    inputs = vectors(spark, "query", generate_clustered_vectors(rng, 300)), vectors(
        spark, "item", generate_clustered_vectors(rng, 600)
    )
    queries_df, items_df = (
        df.withColumn(df.columns[0], md5(df[0].cast("string"))) for df in inputs
    )
    seen_df = spark.range(60_000).selectExpr(
        "md5(string(id % 300)) query", "md5(string(pmod(hash(id), 600))) item"
    )

    def measure_search_shuffle(limits: SearchLimits) -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: find_nearest_neighbors(
                queries_df, items_df, 3, seen_df.distinct(), limits=limits
            ).toArrow(),
        )

    assert measure_search_shuffle(
        SearchLimits(broadcast_items=0, shard_queries=40)
    ) < 1.4 * measure_search_shuffle(SearchLimits())


def test_duplicate_vectors_avoid_all_pairs_comparison(spark):
    duplicates_df = spark.range(120_000).withColumn("vector", array(lit(1.0), lit(0.0)))
    self_pairs_df = duplicates_df.select("id", "id").toDF("query", "item")
    bonus_df = frame(
        spark, [(5, 99_999, 0.5)], "query bigint, item bigint, bonus double"
    )
    neighbors_df = find_nearest_neighbors(
        duplicates_df.toDF("query", "vector"),
        duplicates_df.toDF("item", "vector"),
        2,
        self_pairs_df,
        bonus_df,
    )
    expected = [
        (1, 0, 119_998),
        (1, 1, 1),
        (1, 99_999, 1),
        (2, 0, 1),
        (2, 1, 119_997),
        (2, 2, 2),
    ]
    assert_rows_equal(neighbors_df.groupBy("rank", "item").count(), expected)


@pytest.mark.parametrize(
    "task_values", [16_000_000, 3000], ids=["one task", "many tasks"]
)
def test_cell_bounds_prune_most_of_a_clustered_catalog(spark, monkeypatch, task_values):
    monkeypatch.setattr("vitrine.operators.cells.TASK_VALUES", task_values)
    rng = np.random.default_rng(3)
    items = generate_clustered_vectors(rng, 3000)
    queries = generate_clustered_vectors(rng, 50)
    _, cells = assign_cells(vectors(spark, "item", items), "item", *items.shape)
    top_10_thresholds = np.sort(queries @ items.T)[:, -10]
    assert (cells.able_to_reach(queries, top_10_thresholds) @ cells.sizes).mean() < len(
        items
    ) / 3

"""Tests that negative samples and random walks match their exact distributions."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_counts_near_expected,
    assert_rows_equal,
    frame,
    collect_ranked_lists,
    to_records,
    write_reordered_copy,
    run_sql,
    measure_shuffle_bytes,
    to_sorted_tuples,
)
from vitrine.operators.sampling import _unseen_slots, sample_negatives
from vitrine.plans.movies import negative_samples, walk_neighbors, walk_training_pairs
from vitrine.plans.movies_sql import MOVIE_TRAINING_SET_SQL


@pytest.fixture(scope="module")
def train(odd_dir) -> list[tuple]:
    sql = f"SELECT user_id, position, movie_id FROM ({MOVIE_TRAINING_SET_SQL}) WHERE split = 'train'"
    return to_sorted_tuples(run_sql(odd_dir, sql))


@pytest.fixture(scope="module")
def transitions(train) -> tuple[list[int], np.ndarray]:
    """Return the movie IDs and the movie-to-movie transition probability matrix."""
    users, _, movies = (
        np.unique(column, return_inverse=True) for column in zip(*train)
    )
    adjacency = np.zeros((len(movies[0]), len(users[0])))
    adjacency[movies[1], users[1]] = 1
    return (
        movies[0].tolist(),
        (adjacency / adjacency.sum(1, keepdims=True))
        @ (adjacency / adjacency.sum(0)).T,
    )


def test_negatives_are_uniform_over_each_users_unseen_movies(
    spark, odd_dir, tmp_path, train
):
    movies = {movie for _, _, movie in train}
    seen = defaultdict(set)
    expected = Counter()
    for user, _, movie in train:
        seen[user].add(movie)
    for user, num_positives in Counter(user for user, _, _ in train).items():
        expected.update(
            dict.fromkeys(
                movies - seen[user], 3 * num_positives / len(movies - seen[user])
            )
        )

    samples = to_sorted_tuples(negative_samples(spark, odd_dir))
    assert sorted(row[:4] for row in samples) == sorted(
        (u, pos, draw, m) for u, pos, m in train for draw in (1, 2, 3)
    )
    assert not [row for row in samples if row[4] in seen[row[0]]]
    assert_counts_near_expected(Counter(row[4] for row in samples), expected)
    assert_rows_equal(
        negative_samples(spark, write_reordered_copy(odd_dir, tmp_path)), samples
    )


def test_negative_sampling_handles_small_and_empty_candidate_pools(spark):
    unseen = {"all": set(), "first": {0}, "last": {199}, "three": {0, 77, 78}}
    positives = [
        (user, item)
        for user in unseen
        for item in range(200)
        if item not in unseen[user]
    ]
    items_df = frame(spark, zip(range(200)), "item int")
    samples = to_records(
        sample_negatives(
            frame(spark, positives, "user_id string, item int"), items_df, "item", 2
        )
    )
    expected = {
        (user, item): 2 * (200 - len(pool)) / len(pool)
        for user, pool in unseen.items()
        for item in pool
    }
    assert len(samples) == 2 * (199 + 199 + 197)
    assert_counts_near_expected(
        Counter((row["user_id"], row["negative_id"]) for row in samples), expected
    )


def test_walks_follow_graph_edges_and_transition_probabilities(
    spark, odd_dir, train, transitions
):
    (movies, transition_matrix), edges = transitions, {
        (user, movie) for user, _, movie in train
    }
    walks = collect_ranked_lists(walk_training_pairs(spark, odd_dir), "walk_id", "step")
    assert sorted(walks) == list(range(10 * len(movies)))
    for steps in walks.values():
        assert all(
            prev_step["to_movie_id"] == next_step["from_movie_id"]
            for prev_step, next_step in pairwise(steps)
        )
        for step in steps:
            assert {
                (step["via_user_id"], step[column])
                for column in ("from_movie_id", "to_movie_id")
            } <= edges
            assert step["is_pair"] == (step["from_movie_id"] != step["to_movie_id"])

    expected = np.full(len(movies), 10.0)
    assert_counts_near_expected(
        Counter(steps[0]["from_movie_id"] for steps in walks.values()),
        dict(zip(movies, expected)),
    )
    for step in range(5):
        expected = expected @ transition_matrix
        destination_counts = Counter(
            walk[step]["to_movie_id"] for walk in walks.values()
        )
        assert_counts_near_expected(destination_counts, dict(zip(movies, expected)))


def test_neighbor_visit_counts_match_transition_probabilities(
    spark, odd_dir, tmp_path, transitions
):
    movies, transition_matrix = transitions
    expected = (
        10
        * (transition_matrix + transition_matrix @ transition_matrix / 2)
        * (1 - np.eye(len(movies)))
    )
    neighbors_by_movie = collect_ranked_lists(
        walk_neighbors(spark, odd_dir, k=20), "movie_id"
    )
    visits, expected_top_3 = Counter(), []
    for movie, rows in neighbors_by_movie.items():
        visits.update({row["neighbor_id"]: row["visits"] for row in rows})
        assert rows == sorted(
            rows, key=lambda row: (-row["visits"], row["neighbor_id"])
        )
        assert all(
            expected[movies.index(movie), movies.index(row["neighbor_id"])] > 0
            for row in rows
        )
        total = sum(row["visits"] for row in rows[:3])
        expected_top_3 += [
            tuple((row | {"weight": row["visits"] / total}).values())
            for row in rows[:3]
        ]
    assert_counts_near_expected(visits, dict(zip(movies, expected.sum(axis=0))))
    assert visits.total() == pytest.approx(expected.sum(), rel=0.02)
    assert_rows_equal(
        walk_neighbors(spark, write_reordered_copy(odd_dir, tmp_path)), expected_top_3
    )


def test_samples_do_not_depend_on_short_history_threshold(spark, monkeypatch):
    pairs = [
        (user, item) for user in range(1, 12) for item in range(user % 3, 60, user)
    ] + [(0, 99), (3, 99)]
    inputs = frame(spark, pairs, "user_id int, item int"), frame(
        spark, zip(range(60)), "item int"
    )
    baseline = to_sorted_tuples(sample_negatives(*inputs, "item", 4))
    assert len(baseline) == 4 * len(pairs)
    for threshold in (0, 10):
        monkeypatch.setattr("vitrine.operators.sampling.SHORT_HISTORY", threshold)
        assert_rows_equal(sample_negatives(*inputs, "item", 4), baseline)


def test_shuffle_size_does_not_scale_with_sample_count(spark):
    positives_df = spark.range(5000).selectExpr(
        "id % 200 AS user_id", "id % 997 AS item"
    )

    def measure_sampling_shuffle(num_samples: int) -> int:
        items_df = spark.range(997).toDF("item")
        return measure_shuffle_bytes(
            spark,
            lambda: sample_negatives(
                positives_df, items_df, "item", num_samples
            ).toArrow(),
        )

    assert measure_sampling_shuffle(18) < 1.5 * measure_sampling_shuffle(1)


def test_sampling_skips_slots_in_packed_history():
    history_a = np.int32([1, 3]).tobytes()
    history_b = np.int32([2]).tobytes()
    slots = _unseen_slots(
        np.int32,
        pa.array([[0, 1, 2]] * 4),
        pa.array([history_a, None, history_b, history_a]),
    )
    assert slots.to_pylist() == [[2, 4, 5], [1, 2, 3], [1, 3, 4], [2, 4, 5]]

"""Evaluate trained models against baselines on held-out data, and test model persistence."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, count_distinct, when

from tests.support import (
    assert_rows_equal,
    frame,
    collect_ranked_lists,
    to_records,
    write_reordered_copy,
    run_sql,
    to_sorted_tuples,
    write_tables,
)
from vitrine.models import training
from vitrine.models.saved import IncompleteModelError, SavedVectors
from vitrine.operators.vocabulary import fit_vocabulary
from vitrine.plans import movie_models, movies
from vitrine.plans.evaluation_sql import RATING_ERROR_SQL
from vitrine.plans.movies_sql import (
    MOVIE_TRAINING_SET_SQL,
    RANKING_PRECISION_RECALL_SQL,
)
from vitrine.plans.shared_sql import EVENTS_CTE
from vitrine.sources.store import OutputFolder


def quality(output: OutputFolder) -> list[dict]:
    return to_records(output.table("quality", format="json").read())


def assert_beats_popularity_baseline(
    spark, data_dir: str, recommendations_df, output: OutputFolder
) -> None:
    sql = f"SELECT DISTINCT user_id, movie_id FROM ({MOVIE_TRAINING_SET_SQL}) WHERE split = 'train'"
    seen_pairs = set(to_sorted_tuples(run_sql(data_dir, sql)))
    recommendations_by_user = collect_ranked_lists(recommendations_df, "user_id")
    assert recommendations_by_user.keys() == {user_id for user_id, _ in seen_pairs}
    assert all(
        len({(user_id, row["movie_id"]) for row in rows} - seen_pairs) == 7
        for user_id, rows in recommendations_by_user.items()
    )
    (baseline,) = to_records(
        run_sql(data_dir, f"FROM ({RANKING_PRECISION_RECALL_SQL}) WHERE k = 7")
    )
    (metrics,) = to_records(
        movies.ranking_precision_recall(spark, data_dir, recommendations_df, [7])
    )
    assert metrics["recall"] > 2 * baseline["recall"]
    assert quality(output) == [pytest.approx(metrics)]


@pytest.fixture(scope="module")
def movie_model(spark, odd_dir, tmp_path_factory):
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("movie_model")))
    return output, movie_models.movie_train_and_recommend(spark, odd_dir, output.path)


def test_user_to_movie_model_beats_popularity_baseline(spark, odd_dir, movie_model):
    output, recommendations_df = movie_model
    assert_beats_popularity_baseline(spark, odd_dir, recommendations_df, output)


def test_movie_to_movie_model_beats_popularity_baseline(spark, odd_dir, output):
    recommendations_df = movie_models.item_to_item_model_training(
        spark, odd_dir, output.path
    )
    assert_beats_popularity_baseline(spark, odd_dir, recommendations_df, output)


def test_multi_shard_training_beats_popularity_baseline(spark, odd_dir, output):
    schedule = replace(
        movie_models.MOVIE_TO_MOVIE_SCHEDULE, shard_examples=1500, passes=3
    )
    recommendations_df = movie_models.item_to_item_model_training(
        spark, odd_dir, output.path, schedule=schedule
    )
    assert_beats_popularity_baseline(spark, odd_dir, recommendations_df, output)


def test_model_is_independent_of_test_split_and_row_order(
    spark, odd_dir, tmp_path, movie_model
):
    modified_ratings_sql = f"""
        SELECT user_id, if(split = 'test', min(movie_id) OVER (), movie_id) AS movie_id, 5 * label AS rating,
               rated_at + (split = 'test')::INT AS rated_at
        FROM ({MOVIE_TRAINING_SET_SQL})"""
    data_dir = write_reordered_copy(
        odd_dir, tmp_path, ratings=run_sql(odd_dir, modified_ratings_sql)
    )
    assert_rows_equal(
        movie_models.movie_train_and_recommend(spark, data_dir),
        to_sorted_tuples(movie_model[1]),
    )


def test_reloaded_model_serves_same_recommendations_without_retraining(
    spark, odd_dir, movie_model, monkeypatch
):
    output, recommendations_df = movie_model
    monkeypatch.delattr(movie_models, "movie_train_and_recommend")
    served = movie_models.movie_reload_and_recommend(
        spark, odd_dir, output.path
    ).toArrow()
    assert_rows_equal(
        served.filter(pc.field("source") == "model").drop_columns("source"),
        to_sorted_tuples(recommendations_df),
    )
    fallback_sql = f"""
        WITH train AS (FROM ({MOVIE_TRAINING_SET_SQL}) WHERE split = 'train'),
        best AS (
            SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank, movie_id, title
            FROM train GROUP BY movie_id, title QUALIFY rank <= 7)
        SELECT user_id, best.*, 'popular'
        FROM (SELECT DISTINCT user_id FROM ratings ANTI JOIN train USING (user_id)), best"""
    unscored = served.filter(pc.field("score").is_null()).drop_columns("score")
    assert len(unscored) > 0
    assert_rows_equal(unscored, to_sorted_tuples(run_sql(odd_dir, fallback_sql)))


def test_pair_predictions_are_dot_products_of_saved_vectors(
    spark, odd_dir, movie_model
):
    output, _ = movie_model
    vector_dfs = SavedVectors(output).load(["user_id", "movie_id"])
    user_vectors, movie_vectors = (
        {int(row["value"]): np.array(row["vector"]) for row in to_records(df)}
        for df in vector_dfs
    )
    expected = []
    for user_id, movie_id in to_sorted_tuples(
        run_sql(odd_dir, "SELECT DISTINCT user_id, movie_id FROM ratings")
    ):
        in_vocabulary = (user_id in user_vectors, movie_id in movie_vectors)
        expected.append(
            (
                user_id,
                movie_id,
                *in_vocabulary,
                (
                    float(user_vectors[user_id] @ movie_vectors[movie_id])
                    if all(in_vocabulary)
                    else None
                ),
            )
        )
    assert_rows_equal(
        movie_models.movie_pair_predictions(spark, odd_dir, output.path), expected
    )


def test_requests_return_scores_and_per_request_top_k(
    spark, odd_dir, movie_model, monkeypatch
):
    output, _ = movie_model
    monkeypatch.delattr(movie_models, "movie_train_and_recommend")
    vector_dfs = SavedVectors(output).load(["user_id", "movie_id"])
    user_vectors, movie_vectors = (
        {int(row["value"]): np.array(row["vector"]) for row in to_records(df)}
        for df in vector_dfs
    )
    train_pairs = to_sorted_tuples(
        run_sql(
            odd_dir,
            f"SELECT user_id, movie_id FROM ({MOVIE_TRAINING_SET_SQL}) WHERE split = 'train'",
        )
    )
    seen_pairs = set(train_pairs)
    popularity = Counter(movie_id for _, movie_id in train_pairs)
    titles = dict(
        to_sorted_tuples(run_sql(odd_dir, "SELECT movie_id, title FROM movies"))
    )
    expected_recommendations = []
    expected_scores = []
    for request_id, request_type, user_id, requested_movie_id, k in to_sorted_tuples(
        run_sql(odd_dir, "FROM movie_requests")
    ):
        user_scores = {
            movie_id: float(user_vectors[user_id] @ vector)
            for movie_id, vector in movie_vectors.items()
            if user_id in user_vectors
        }
        if request_type == "predict":
            expected_scores.append(
                (
                    request_id,
                    user_id,
                    requested_movie_id,
                    user_id in user_vectors,
                    requested_movie_id in movie_vectors,
                    user_scores.get(requested_movie_id),
                )
            )
        elif request_type == "recommend":
            unseen_movies = (
                movie_id
                for movie_id in movie_vectors
                if (user_id, movie_id) not in seen_pairs
            )
            ranked_movies = sorted(
                unseen_movies,
                key=lambda movie_id: (
                    -round((user_scores or popularity)[movie_id], 9),
                    movie_id,
                ),
            )
            for rank, movie_id in enumerate(
                ranked_movies[: 7 if k is None else max(k, 0)], 1
            ):
                expected_recommendations.append(
                    (
                        request_id,
                        rank,
                        user_id,
                        movie_id,
                        titles[movie_id],
                        user_scores.get(movie_id),
                        "model" if user_scores else "popular",
                    )
                )
    assert_rows_equal(
        movie_models.movie_request_lists(spark, odd_dir, output.path),
        expected_recommendations,
    )
    assert_rows_equal(
        movie_models.movie_request_scores(spark, odd_dir, output.path), expected_scores
    )


def test_final_epoch_metrics_match_saved_model(spark, odd_dir, output):
    curves_by_k = collect_ranked_lists(
        movie_models.movie_training_curve(spark, odd_dir, output.path, epochs=2),
        "k",
        "epoch",
    )
    (first_epoch, last_epoch), metric_names = curves_by_k[7], [
        "user_count",
        "hit_count",
        "precision",
        "recall",
    ]
    recommendations_df = movie_models.movie_reload_and_recommend(
        spark, odd_dir, output.path
    )
    (reloaded_metrics,) = to_records(
        movies.ranking_precision_recall(spark, odd_dir, recommendations_df, [7])
    )
    (baseline,) = to_records(
        run_sql(odd_dir, f"FROM ({RANKING_PRECISION_RECALL_SQL}) WHERE k = 7")
    )
    assert [last_epoch[name] for name in metric_names] == pytest.approx(
        [reloaded_metrics[name] for name in metric_names]
    )
    assert (
        last_epoch["train_loss"] < first_epoch["train_loss"]
        and last_epoch["recall"] > baseline["recall"]
    )
    assert (
        last_epoch["hit_count"]
        <= curves_by_k[10][1]["hit_count"]
        <= curves_by_k[20][1]["hit_count"]
    )


def test_load_rejects_incomplete_model_files(spark, output, stop_before_writing):
    saved_vectors = SavedVectors(output)
    vocabulary = fit_vocabulary(frame(spark, [(1,)] * 4, "user_id int"), ["user_id"])
    vectors = {
        "user_id": frame(spark, [(1, [0.5])], "user_id int, vector array<float>")
    }
    for expected_error in ("missing", "counterpart"):
        stop_before_writing("model")
        with pytest.raises(RuntimeError, match="stopped"):
            saved_vectors.save(vocabulary, vectors)
        with pytest.raises(IncompleteModelError, match=expected_error):
            saved_vectors.load(["user_id"])
        saved_vectors.save(vocabulary, vectors)
        assert_rows_equal(saved_vectors.load(["user_id"])[0], [("1", 4, [0.5])])


@pytest.fixture(scope="module")
def reopened_dir(odd_dir, tmp_path_factory) -> str:
    """Copy the dataset, reopening each session and dropping its last event to match the evaluation history."""
    events_sql = f"""
        WITH {EVENTS_CTE}
        SELECT *, 'view' AS action_type, NULL::TIMESTAMPTZ AS occurred_at FROM events SEMI JOIN assets USING (asset_id)
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_order DESC, asset_id DESC) > 1"""
    sessions = run_sql(
        odd_dir, "SELECT * REPLACE (NULL::INT AS duration_seconds) FROM sessions"
    )
    output_dir = tmp_path_factory.mktemp("reopened")
    return write_reordered_copy(
        odd_dir,
        output_dir,
        sessions=sessions,
        session_events=run_sql(odd_dir, events_sql),
    )


def test_skewed_user_is_distributed_across_all_shards(spark):
    df = spark.range(60_000).withColumn(
        "user", when(col("id") < 40_000, -1).otherwise(col("id") % 500)
    )
    sharded_df = training.assign_shards(df, "user", 8, within=["id"])
    shard_counts_df = sharded_df.groupBy("user").agg(
        count_distinct("shard").alias("shards")
    )
    assert_rows_equal(
        shard_counts_df.groupBy(col("user") < 0, "shards").count(),
        [(True, 8, 1), (False, 1, 500)],
    )


def test_bandit_learns_synthetic_genre_preferences(spark, tmp_path):
    rng = random.Random(3)
    ratings = [
        {
            "user_id": user_id,
            "movie_id": movie_id,
            "rated_at": rated_at,
            "rating": 5.0 if movie_id % 4 == user_id % 4 else 2.0,
        }
        for user_id in range(200)
        for rated_at, movie_id in enumerate(rng.sample(range(40), 24))
    ]
    catalog = [
        {"movie_id": movie_id, "genres": f"genre {movie_id % 4}"}
        for movie_id in range(40)
    ]
    data_dir = write_tables(
        tmp_path, ratings=[*ratings, {"user_id": 1, "movie_id": 99}], movies=catalog
    )
    report = collect_ranked_lists(
        movie_models.contextual_bandit_ranking(spark, data_dir, stages=3),
        "policy",
        "stage",
    )
    first_stage, _, last_stage = report["exploring"]
    assert first_stage["mean_reward"] == pytest.approx(
        first_stage["random_reward"], abs=0.12
    )
    assert (
        0.85 * last_stage["best_reward"]
        < last_stage["mean_reward"]
        <= last_stage["best_reward"]
    )

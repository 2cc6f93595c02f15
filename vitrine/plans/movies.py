"""Training data from the movie rating log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from vitrine.operators.evaluation import compute_precision_recall
from vitrine.operators.preparation import (
    GENRE_COLUMNS,
    chronological_split,
    describe_splits,
    with_movie_features,
)
from vitrine.operators.ranking import recommend_popular_unseen
from vitrine.operators.sampling import sample_negatives
from vitrine.operators.vocabulary import encode, fit_vocabulary
from vitrine.operators.walks import important_neighbors, index_edges, sample_walks
from vitrine.runtime import run_in_parallel, job, materialize
from vitrine.sources.rating_files import ensure_rating_files, read_rating_files
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_table, read_tables

MOVIE_FEATURES = ["user_id", "movie_id", *GENRE_COLUMNS]
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def _split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return chronological_split(*read_tables(spark, data_dir, "ratings", "movies"))


def _load_ratings_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_movie_features(
        _split_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def _build_rating_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split_ratings(spark, data_dir).filter(IS_TRAIN)
    return index_edges(
        train.select("user_id", col("movie_id").alias("item_id")).distinct()
    )


@job
def movie_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Build train and test sets from the rating and movie CSV files, split chronologically per user.

    Holding out each user's latest ratings avoids temporal leakage. Labels are normalized by the maximum
    rating and genres are split into three columns.
    """
    output = OutputFolder(spark, output_dir)
    ratings, movies = read_rating_files(spark, ensure_rating_files(spark, data_dir))
    split_df = with_movie_features(
        chronological_split(ratings, movies, test_percent), movies
    )
    split_df = split_df.select(
        "user_id",
        "position",
        "movie_id",
        "label",
        "rated_at",
        "title",
        *GENRE_COLUMNS,
        "split",
    )
    train, test = run_in_parallel(
        spark,
        lambda: output.publish("train", split_df.filter(IS_TRAIN)),
        lambda: output.publish("test", split_df.filter(IS_TEST)),
    )
    return train.unionByName(test)


@job
def training_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a dense index to every user, movie and genre in the training set, and save the per-movie features."""
    output = OutputFolder(spark, output_dir)
    train = _load_ratings_with_features(spark, data_dir).filter(IS_TRAIN)
    vocabulary, _ = run_in_parallel(
        spark,
        lambda: output.publish("vocabulary", fit_vocabulary(train, MOVIE_FEATURES)),
        lambda: output.publish(
            "movie_features", train.select("movie_id", *GENRE_COLUMNS).distinct()
        ),
    )
    return vocabulary


@job
def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode train and test ratings with the training vocabulary; out-of-vocabulary values get a reserved index."""
    split_df = _load_ratings_with_features(spark, data_dir)
    vocabulary = materialize(fit_vocabulary(split_df.filter(IS_TRAIN), MOVIE_FEATURES))
    index_cols = [
        col(f"{name}_index").alias(f"{name.removesuffix('_id')}_index")
        for name in MOVIE_FEATURES
    ]
    encoded = encode(split_df, vocabulary, MOVIE_FEATURES)
    return encoded.select(
        "user_id", "position", "split", "label", *index_cols, "has_unknown"
    )


@job
def split_statistics(
    spark: SparkSession, data_dir: str, test_percents: Sequence[int] = (20, 80, 95)
) -> DataFrame:
    """Report the training set's row, user and movie counts and its density for each test percentage."""
    return describe_splits(
        *read_tables(spark, data_dir, "ratings", "movies"), test_percents
    )


@job
def negative_samples(
    spark: SparkSession, data_dir: str, per_positive: int = 3
) -> DataFrame:
    """Sample negatives for each training row from the training movies that the user has not rated."""
    train = (
        _split_ratings(spark, data_dir)
        .filter(IS_TRAIN)
        .select("user_id", "position", "movie_id")
    )
    negatives = sample_negatives(
        train, train.select("movie_id").distinct(), "movie_id", per_positive
    )
    return negatives.select("user_id", "position", "draw", "movie_id", "negative_id")


@job
def walk_neighbors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each movie's top k neighbors using short random walks over the rating graph."""
    return important_neighbors(
        _build_rating_graph(spark, data_dir), k
    ).withColumnRenamed("item_id", "movie_id")


@job
def walk_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample movie-to-movie training pairs from random walks; ``is_pair`` is false for self-loops."""
    steps = sample_walks(_build_rating_graph(spark, data_dir)).drop("start_id")
    flagged_steps = steps.withColumn("is_pair", col("from_id") != col("to_id"))
    return flagged_steps.withColumnsRenamed(
        {"from_id": "from_movie_id", "to_id": "to_movie_id"}
    )


@job
def ranking_precision_recall(
    spark: SparkSession,
    data_dir: str,
    ranked: DataFrame | None = None,
    ks: Sequence[int] = (7, 10, 20),
) -> DataFrame:
    """Compute precision@k and recall@k of (user_id, rank, movie_id) recommendations on the held-out ratings.

    If ``ranked`` is omitted, evaluates the popularity baseline: each user's most popular unseen movies.
    """
    split_df = _split_ratings(spark, data_dir)
    train = split_df.filter(IS_TRAIN)
    test = split_df.filter(IS_TEST)
    if ranked is None:
        popularity = train.groupBy("movie_id").agg(count("*").alias("score"))
        seen = train.select("user_id", "movie_id").distinct()
        ranked = recommend_popular_unseen(
            test.select("user_id").distinct(), popularity, seen, "movie_id", max(ks)
        )
    return compute_precision_recall(ranked, test, "movie_id", ks)

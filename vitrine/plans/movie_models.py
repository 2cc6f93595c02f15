"""Movie recommenders: training, evaluation, saving and serving."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    log,
)

from vitrine.models.bandit import (
    ARM_LEVELS,
    fit_arms,
    replay_policies,
    build_staged_candidates,
)
from vitrine.models.graph import GraphNetwork, GraphRecommender
from vitrine.models.saved import SavedVectors
from vitrine.models.training import Schedule
from vitrine.operators.evaluation import compute_precision_recall
from vitrine.operators.filters import filter_by_users
from vitrine.operators.pooling import mean_pool_vectors
from vitrine.operators.preparation import (
    GENRE_COLUMNS,
    chronological_split,
    add_history_position,
    filter_valid_ratings,
    with_movie_features,
)
from vitrine.operators.ranking import recommend_popular_unseen
from vitrine.operators.retrieval import score_pairs
from vitrine.operators.search import find_nearest_neighbors
from vitrine.operators.skew import (
    replicate_rows,
    get_distinct_keys,
    skew_join,
    with_row_number,
)
from vitrine.operators.vocabulary import fit_vocabulary
from vitrine.operators.walks import (
    important_neighbors,
    index_edges,
    sample_walks,
    walk_pairs,
)
from vitrine.plans.movies import IS_TEST, IS_TRAIN, MOVIE_FEATURES
from vitrine.runtime import materialize_with_count, run_in_parallel, job, materialize
from vitrine.sources.rating_files import (
    ensure_rating_files,
    read_rating_files,
    read_rating_tables,
)
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_table

USER_TO_MOVIE = GraphNetwork(
    width=16, layers=2, negatives=3, item_categories=("item_id", *GENRE_COLUMNS)
)
MOVIE_TO_MOVIE = replace(USER_TO_MOVIE, user_categories=())
USER_TO_MOVIE_SCHEDULE = Schedule(embedding_rate=0.06, shrinkage=0.5)
MOVIE_TO_MOVIE_SCHEDULE = replace(USER_TO_MOVIE_SCHEDULE, passes=2, local_epochs=1)
# Average the shards after every epoch so that each epoch produces a model to evaluate.
CURVE_SCHEDULE = replace(USER_TO_MOVIE_SCHEDULE, passes=4, local_epochs=1)
DEFAULT_LENGTH = 7
# Users are bucketed by their largest requested k, in powers of this base. Each bucket shares one search.
LENGTH_CLASS = 32
_CURVE = "epoch int, k int, train_loss double, user_count bigint, hit_count bigint, precision double, recall double"


class _Experiment:
    """A train/test split of the ratings, with the pipeline steps shared by the movie models."""

    def __init__(self, ratings: DataFrame, movies: DataFrame, test_percent: int):
        split_df = chronological_split(ratings, movies, test_percent)
        self.train = split_df.filter(IS_TRAIN)
        self.test = split_df.filter(IS_TEST)
        self._movies = movies
        self.edges, self.vocabulary = run_in_parallel(
            ratings.sparkSession,
            lambda: index_edges(
                self.train.select(
                    "user_id", col("movie_id").alias("item_id")
                ).distinct()
            ),
            lambda: fit_vocabulary(
                with_movie_features(self.train, movies), MOVIE_FEATURES
            ),
        )

    def recommender(
        self, network: GraphNetwork, schedule: Schedule
    ) -> GraphRecommender:
        rated_movies = with_movie_features(
            self.train.select("movie_id").distinct(), self._movies
        )
        items = rated_movies.select(col("movie_id").alias("item_id"), *GENRE_COLUMNS)
        neighbors = important_neighbors(
            self.edges, network.neighbors, seed=schedule.seed
        )
        return GraphRecommender(
            network, schedule, items, self.train.select("user_id").distinct(), neighbors
        )

    def positives(self) -> DataFrame:
        examples = self.train.select("user_id", "movie_id", "position", lit(1.0))
        return examples.toDF("query_id", "item_id", "position", "weight")

    def save(
        self, output: OutputFolder, users: DataFrame, items: DataFrame
    ) -> SavedVectors:
        saved_model = SavedVectors(output)
        saved_model.save(
            self.vocabulary,
            {
                "user_id": users,
                "movie_id": items.withColumnRenamed("item_id", "movie_id"),
            },
        )
        return saved_model

    def publish(
        self, output: OutputFolder, users: DataFrame, items: DataFrame, k: int
    ) -> DataFrame:
        """Save and reload the model, then write its recommendations and their precision and recall."""
        recs = output.publish(
            "lists",
            _recommend_unseen_movies(
                *_load_vectors(self.save(output, users, items)), self.train, k
            ),
        )
        output.publish(
            "quality",
            compute_precision_recall(recs, self.test, "movie_id", [k]),
            format="json",
        )
        return recs


def _load_vectors(saved_model: SavedVectors) -> list[DataFrame]:
    keys = ["user_id", "movie_id"]
    return [
        df.withColumn(key, col("value").cast("bigint"))
        for key, df in zip(keys, saved_model.load(keys))
    ]


def _recommend_unseen_movies(
    users: DataFrame, movies: DataFrame, train: DataFrame, k: int
) -> DataFrame:
    return find_nearest_neighbors(
        users.select("user_id", "vector"),
        movies.select("movie_id", "vector"),
        k,
        exclude=train,
    )


def _score_movie_pairs(pairs: DataFrame, saved_model: SavedVectors) -> DataFrame:
    users, movies = _load_vectors(saved_model)
    scored = score_pairs(
        pairs,
        users.select("user_id", "vector"),
        movies.select("movie_id", "vector"),
        "movie_id",
    )
    return scored.withColumnRenamed("item_known", "movie_known")


def _with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    return skew_join(recs, movies, ["movie_id"]).select(
        *recs.columns[:3], "title", *recs.columns[3:]
    )


@job
def movie_train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_LENGTH,
    test_percent: int = 20,
    schedule: Schedule = USER_TO_MOVIE_SCHEDULE,
) -> DataFrame:
    """Train, save and evaluate a user-to-movie graph model on the rating files, and return each user's top k movies."""
    ratings, movies = read_rating_files(spark, ensure_rating_files(spark, data_dir))
    experiment = _Experiment(ratings, movies, test_percent)
    recommender = experiment.recommender(USER_TO_MOVIE, schedule)
    model = recommender.fit(experiment.positives())
    return _with_titles(
        experiment.publish(
            OutputFolder(spark, output_dir), *recommender.vectors(model), k
        ),
        movies,
    )


@job
def movie_training_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = (7, 10, 20),
    test_percent: int = 20,
    epochs: int = CURVE_SCHEDULE.passes,
) -> DataFrame:
    """Train the user-to-movie model, logging training loss and held-out precision and recall after each epoch.

    The metrics are for monitoring only and are not used for tuning or early stopping. The final model is saved.
    """
    experiment = _Experiment(*read_rating_tables(spark, data_dir), test_percent)
    recommender = experiment.recommender(
        USER_TO_MOVIE, replace(CURVE_SCHEDULE, passes=epochs)
    )
    output = OutputFolder(spark, output_dir)
    training_log = output.table("training_log", format="json")
    columns = training_log.replace(spark.createDataFrame([], _CURVE)).columns
    for epoch, model in enumerate(recommender.passes(experiment.positives()), 1):
        if model.loss is None:
            break
        users, items = run_in_parallel(
            spark, *[partial(materialize, df) for df in recommender.vectors(model)]
        )
        recs = _recommend_unseen_movies(
            users,
            items.withColumnRenamed("item_id", "movie_id"),
            experiment.train,
            max(ks),
        )
        metrics = compute_precision_recall(recs, experiment.test, "movie_id", ks)
        training_log.append(
            metrics.withColumns(
                {"epoch": lit(epoch), "train_loss": lit(model.loss)}
            ).select(*columns)
        )
        if epoch == epochs:
            experiment.save(output, users, items)
    return training_log.read()


def _get_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, test_percent: int
) -> SavedVectors:
    folder = OutputFolder(spark, model_dir)
    saved_model = SavedVectors(folder)
    if saved_model.is_absent():
        movie_train_and_recommend(
            spark, data_dir, folder.path, test_percent=test_percent
        )
    return saved_model


@job
def movie_reload_and_recommend(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_LENGTH,
    test_percent: int = 20,
) -> DataFrame:
    """Recommend movies to every user from the saved model, falling back to popularity for cold-start users.

    ``model_dir`` is the output directory of ``movie_train_and_recommend``, which runs first only if it is empty.
    """
    saved_model = _get_saved_model(spark, data_dir, model_dir, test_percent)
    ratings, movies = read_rating_tables(spark, data_dir)
    (users, items), split_df = run_in_parallel(
        spark,
        lambda: _load_vectors(saved_model),
        lambda: chronological_split(ratings, movies, test_percent),
    )
    cold_start_users = (
        ratings.select("user_id").distinct().join(users, "user_id", "left_anti")
    )
    popularity = items.select("movie_id", col("row_count").alias("score"))
    train = split_df.filter(IS_TRAIN)
    model_recs, popular_recs = run_in_parallel(
        spark,
        lambda: _recommend_unseen_movies(users, items, train, k).withColumn(
            "source", lit("model")
        ),
        lambda: recommend_popular_unseen(
            cold_start_users, popularity, train, "movie_id", k
        ),
    )
    fallback_recs = popular_recs.withColumns(
        {"score": lit(None), "source": lit("popular")}
    )
    return _with_titles(model_recs.unionByName(fallback_recs), movies)


@job
def movie_pair_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Score every rated user-movie pair with the saved model; the score is null if the user or movie is unknown."""
    ratings, _ = read_rating_tables(spark, data_dir)
    pairs = ratings.select("user_id", "movie_id").distinct()
    return _score_movie_pairs(
        pairs, _get_saved_model(spark, data_dir, model_dir, test_percent)
    )


def _get_requests(
    spark: SparkSession, data_dir: str, requests: DataFrame | None, kind: str
) -> DataFrame:
    requests = (
        read_table(spark, data_dir, "movie_requests") if requests is None else requests
    )
    return requests.filter(col("kind") == kind)


@job
def movie_request_lists(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: DataFrame | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Return the top k movies, with titles, for each 'recommend' request using the saved model.

    ``requests`` has columns (request_id, kind, user_id, k) and defaults to the request log. Recommendations are
    computed once per user, at the largest requested k. Cold-start users get the most popular movies.
    """
    saved_model = _get_saved_model(spark, data_dir, model_dir, test_percent)
    ratings, movies = read_rating_tables(spark, data_dir)
    (users, items), split_df = run_in_parallel(
        spark,
        lambda: _load_vectors(saved_model),
        lambda: chronological_split(ratings, movies, test_percent),
    )
    popularity_ranks = with_row_number(
        items.select("movie_id", "row_count"),
        [],
        [desc("row_count"), "movie_id"],
        "rank",
    )
    popularity_ranks, movie_count = materialize_with_count(
        popularity_ranks.drop("row_count")
    )
    capped_k = least(coalesce("k", lit(DEFAULT_LENGTH)), lit(movie_count)).alias("k")
    rec_requests = _get_requests(spark, data_dir, requests, "recommend").select(
        "request_id", "user_id", capped_k
    )
    known_users = users.select("user_id", lit("model").alias("source"))
    rec_requests = materialize(
        skew_join(
            rec_requests.filter(col("k") > 0), known_users, ["user_id"], "left"
        ).fillna({"source": "popular"})
    )

    user_queries = users.select("user_id", "vector").join(
        rec_requests.groupBy("user_id").agg(F.max("k").alias("k")), "user_id"
    )
    user_queries = materialize(
        user_queries.withColumn("class", floor(log(float(LENGTH_CLASS), "k")))
    )
    bucket_recs = []
    for bucket, k in user_queries.groupBy("class").agg(F.max("k")).collect() or [
        (0, DEFAULT_LENGTH)
    ]:
        bucket_users = user_queries.filter(col("class") == bucket)
        bucket_recs.append(
            _recommend_unseen_movies(
                bucket_users,
                items,
                filter_by_users(
                    split_df.filter(IS_TRAIN),
                    get_distinct_keys(bucket_users, "user_id"),
                ),
                k,
            )
        )
    request_ranks = replicate_rows(rec_requests, ["request_id"], col("k"), "rank")
    model_recs = skew_join(
        request_ranks, reduce(DataFrame.union, bucket_recs), ["user_id", "rank"]
    )
    popular_recs = skew_join(
        request_ranks.filter(col("source") == "popular"), popularity_ranks, ["rank"]
    )
    recs = skew_join(
        model_recs.unionByName(popular_recs, allowMissingColumns=True),
        movies,
        ["movie_id"],
    )
    return recs.select(
        "request_id",
        col("rank").cast("int"),
        "user_id",
        "movie_id",
        "title",
        "score",
        "source",
    )


@job
def movie_request_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: DataFrame | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Score each 'predict' request with the saved model; the score is null if the user or movie is unknown.

    ``requests`` has columns (request_id, kind, user_id, movie_id) and defaults to the request log.
    """
    pairs = _get_requests(spark, data_dir, requests, "predict").select(
        "request_id", "user_id", "movie_id"
    )
    return _score_movie_pairs(
        pairs, _get_saved_model(spark, data_dir, model_dir, test_percent)
    )


@job
def item_to_item_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_LENGTH,
    test_percent: int = 20,
    schedule: Schedule = MOVIE_TO_MOVIE_SCHEDULE,
) -> DataFrame:
    """Train the graph model on random-walk movie pairs; each user vector is the mean of their rated movies' vectors."""
    experiment = _Experiment(*read_rating_tables(spark, data_dir), test_percent)
    recommender, pairs = run_in_parallel(
        spark,
        lambda: experiment.recommender(MOVIE_TO_MOVIE, schedule),
        lambda: materialize(
            walk_pairs(sample_walks(experiment.edges, seed=schedule.seed))
        ),
    )
    positives = pairs.withColumnsRenamed(
        {"from_id": "query_id", "to_id": "item_id"}
    ).withColumn("weight", lit(1.0))
    items = materialize(recommender.item_vectors(recommender.fit(positives)))
    mean_vectors = mean_pool_vectors(
        skew_join(experiment.edges, items, ["item_id"]), ["user_id"]
    )
    users = mean_vectors.select("user_id", col("vector").cast("array<float>"))
    return experiment.publish(OutputFolder(spark, output_dir), users, items, k)


@job
def contextual_bandit_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: int = 6,
    exploration: float = 0.3,
    liked_from: float = 4.0,
) -> DataFrame:
    """Replay the rating log through a hierarchical (genre, then movie) bandit and save its arms.

    For each stage, reports the mean reward (share of selected movies the user liked) and distinct movie count of the
    exploring and greedy policies, along with the rewards of random and oracle baselines.
    """
    ratings, movies = read_rating_tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    history = with_movie_features(
        add_history_position(filter_valid_ratings(ratings, movies)), movies
    )
    rewards = history.withColumns(
        {"genre": col("genre_1"), "reward": (col("rating") >= liked_from).cast("int")}
    )
    candidates = materialize(build_staged_candidates(rewards, stages))
    actions = replay_policies(
        candidates, stages, {"exploring": exploration, "greedy": 0}
    )
    run_in_parallel(
        spark,
        *[
            partial(output.publish, f"arms_by_{level}", fit_arms(actions, level))
            for level in ARM_LEVELS
        ],
    )

    decision_stats = candidates.groupBy("user_id", "stage").agg(
        avg("reward").alias("mean"), F.max("reward").alias("best")
    )
    baselines = decision_stats.groupBy("stage").agg(
        avg("mean").alias("random_reward"), avg("best").alias("best_reward")
    )
    policy_metrics = actions.groupBy("policy", "stage").agg(
        count("*").alias("decision_count"),
        count_distinct("movie_id").alias("movie_count"),
        avg("reward").alias("mean_reward"),
    )
    return policy_metrics.join(baselines, "stage").select(
        *policy_metrics.columns, "random_reward", "best_reward"
    )

"""Prepare labelled train and test sets from a rating log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from vitrine.functions.text import tokens
from vitrine.functions.vectors import is_finite
from vitrine.operators.filters import apply_allow_deny_lists
from vitrine.operators.skew import skew_join, with_row_number
from vitrine.runtime import materialize_with_metrics

GENRE_COLUMNS = ["genre_1", "genre_2", "genre_3"]
# Users with at most this many rows are never held out.
SHORT_HISTORY = 3


def scale_labels(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` and add ``label``: ``column`` divided by its maximum, or null if the maximum is 0."""
    materialized_df, metrics = materialize_with_metrics(df, largest=F.max(column))
    return materialized_df.withColumn(
        "label", try_divide(column, lit(metrics["largest"]).cast("double"))
    )


def split_delimited_column(
    df: DataFrame,
    column: str,
    output_cols: Sequence[str],
    separator: str = "|",
    fill_value: str = "missing",
) -> DataFrame:
    """Replace a delimited column with its leading tokens in ``output_cols``, padded with ``fill_value``."""
    token_exprs = {
        name: coalesce(get(column, i), lit(fill_value))
        for i, name in enumerate(output_cols)
    }
    return (
        df.withColumn(column, tokens(column, separator))
        .withColumns(token_exprs)
        .drop(column)
    )


def filter_valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep ratings with a finite value, a non-null timestamp and a movie in the catalogue."""
    valid_ratings = ratings.filter(
        is_finite(col("rating")) & col("rated_at").isNotNull()
    )
    return apply_allow_deny_lists(valid_ratings, movies.select("movie_id"))


def add_history_position(ratings: DataFrame) -> DataFrame:
    """Add each rating's ``position`` in its user's history and that history's length, ``history_size``."""
    return with_row_number(
        ratings,
        ["user_id"],
        ["rated_at", "movie_id", "rating"],
        "position",
        "history_size",
    )


def is_train(test_percent: int) -> Column:
    """Return a predicate for training rows when the latest ``test_percent`` of each history is held out.

    Requires the columns added by ``add_history_position``.
    """
    if not 0 <= test_percent <= 100:
        raise ValueError(f"test_percent must lie in 0..100, not {test_percent}")
    size = col("history_size")
    position = col("position")
    return (
        (size <= SHORT_HISTORY)
        | (position == 1)
        | (position * 100 <= size * (100 - test_percent) + 50)
    )


def chronological_split(
    ratings: DataFrame, movies: DataFrame, test_percent: int = 20
) -> DataFrame:
    """Split each user's valid ratings chronologically, adding ``position``, a scaled ``label`` and ``split``."""
    labelled_ratings = scale_labels(
        add_history_position(filter_valid_ratings(ratings, movies)), "rating"
    )
    split = when(is_train(test_percent), "train").otherwise("test").alias("split")
    return labelled_ratings.select(
        "user_id", col("position").cast("int"), "movie_id", "label", "rated_at", split
    )


def with_movie_features(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each movie's title and three genre columns onto ``df``."""
    return skew_join(
        df, split_delimited_column(movies, "genres", GENRE_COLUMNS), ["movie_id"]
    )


def describe_splits(
    ratings: DataFrame, movies: DataFrame, test_percents: Sequence[int]
) -> DataFrame:
    """Report training set size and density for each test percentage, sorting the ratings only once."""
    # Every user's first row is always in the training set, so counting those rows gives the user count for any split.
    movie_counts = (
        add_history_position(filter_valid_ratings(ratings, movies))
        .groupBy("movie_id")
        .agg(
            count("*").alias("rows"),
            count_if(col("position") == 1).alias("first_rows"),
            *[
                count_if(is_train(percent)).alias(f"train_{percent}")
                for percent in test_percents
            ],
        )
    )

    def build_split_stats(percent: int) -> Column:
        train_rows = col(f"train_{percent}")
        total_rows = col("rows")
        metric_exprs = {
            "train_rows": train_rows,
            "test_rows": total_rows - train_rows,
            "user_count": col("first_rows"),
            "movie_count": (train_rows > 0).cast("int"),
            "unseen_test_rows": when(train_rows == 0, total_rows),
        }
        totals = [
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in metric_exprs.items()
        ]
        return struct(lit(percent).alias("test_percent"), *totals)

    report = movie_counts.agg(
        array(*map(build_split_stats, test_percents)).alias("splits")
    ).select(inline("splits"))
    density = try_divide(
        "train_rows", col("user_count").cast("double") * col("movie_count")
    ).alias("density")
    return report.select(*report.columns[:-1], density, "unseen_test_rows")

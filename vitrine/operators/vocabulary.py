"""Dense indices for ids and categories, stored as a table: (feature, value, value_index, row_count)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType

from vitrine.operators.skew import skew_join, with_row_number

VOCABULARY_KEY = ["feature", "value"]


def _count_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    entries = []
    for feature in features:
        numeric_value = (
            col(feature)
            if isinstance(rows.schema[feature].dataType, IntegralType)
            else lit(None)
        )
        string_value = col(feature).cast("string").alias("value")
        entries.append(
            struct(
                lit(feature).alias("feature"),
                string_value,
                numeric_value.cast("bigint").alias("number"),
            )
        )
    values = rows.select(inline(array(*entries))).dropna(subset=["value"])
    return values.groupBy("feature", "value", "number").agg(
        count("*").alias("row_count")
    )


def _index_values(value_counts: DataFrame) -> DataFrame:
    numbered = with_row_number(value_counts, ["feature"], ["number", "value"], "place")
    return numbered.select(
        "feature", "value", (col("place") - 1).alias("value_index"), "row_count"
    )


def fit_vocabulary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's non-null values from 0 in ascending order: integers numerically, strings by code point."""
    return _index_values(_count_values(rows, features))


def extend_vocabulary(
    vocabulary: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Assign the next available indices to unseen values in ``rows``. Existing entries are unchanged."""
    new_entries = _index_values(
        _count_values(rows, features).join(vocabulary, VOCABULARY_KEY, "left_anti")
    )
    vocab_sizes = vocabulary.groupBy("feature").count()
    shifted_index = col("value_index") + coalesce("count", lit(0))
    reindexed = skew_join(new_entries, vocab_sizes, ["feature"], "left").withColumn(
        "value_index", shifted_index
    )
    return vocabulary.unionByName(reindexed.drop("count"))


def encode(
    rows: DataFrame,
    vocabulary: DataFrame,
    features: Sequence[str],
    drop_unknown: bool = False,
) -> DataFrame:
    """Add a ``<feature>_index`` column per feature and a ``has_unknown`` flag.

    Null or unseen values get a reserved index equal to the feature's vocabulary size, unless their rows are dropped.
    """
    count_exprs = [
        count_if(col("feature") == feature).alias(feature) for feature in features
    ]
    vocab_sizes = vocabulary.agg(*count_exprs).first()
    encoded, unknown_indices = rows, {}
    for feature in features:
        index_col = f"{feature}_index"
        entries = vocabulary.filter(col("feature") == feature).select(
            col("value").try_cast(rows.schema[feature].dataType).alias(feature),
            col("value_index").alias(index_col),
        )
        encoded = skew_join(
            encoded, entries, [feature], "inner" if drop_unknown else "left"
        )
        unknown_indices[index_col] = vocab_sizes[feature]
    has_unknown = array_contains(
        array(*[col(index_col).isNull() for index_col in unknown_indices]), True
    )
    return encoded.withColumn("has_unknown", has_unknown).fillna(unknown_indices)

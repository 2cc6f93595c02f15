"""Storage for inference-only models: a vocabulary table and a vector table keyed by vocabulary index."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from vitrine.operators.vocabulary import VOCABULARY_KEY
from vitrine.runtime import materialize_with_metrics
from vitrine.sources.store import OutputFolder


class IncompleteModelError(RuntimeError):
    """Raised when a saved model's artifacts are missing or inconsistent."""


class SavedVectors:
    """Saves and loads the artifacts of a dot-product scoring model."""

    def __init__(self, folder: OutputFolder):
        self._path = folder.path
        self._vocabulary = folder.table("vocabulary")
        self._vectors = folder.table("model")

    def is_absent(self) -> bool:
        """Return True if no write has been started for either table."""
        return not (self._vocabulary.was_begun() or self._vectors.was_begun())

    def save(self, vocabulary_df: DataFrame, vectors: Mapping[str, DataFrame]) -> None:
        """Save the vocabulary and each feature's (<feature>, vector) rows, tagged with the same new model ID."""
        saved_vocabulary_df = self._vocabulary.replace(
            vocabulary_df.withColumn("model_id", lit(uuid.uuid4().hex))
        )
        feature_dfs = [
            df.select(
                lit(feature).alias("feature"),
                col(feature).cast("string").alias("value"),
                "vector",
            )
            for feature, df in vectors.items()
        ]
        indexed_df = reduce(DataFrame.union, feature_dfs).join(
            saved_vocabulary_df, VOCABULARY_KEY
        )
        self._vectors.replace(
            indexed_df.select("model_id", "feature", "value_index", "vector")
        )

    def load(self, features: Sequence[str]) -> list[DataFrame]:
        """Load a (value, row_count, vector) DataFrame per feature. Raise if any value or vector is unmatched."""
        for table in (self._vocabulary, self._vectors):
            if not table.exists():
                raise IncompleteModelError(
                    f"{table.path} is missing or was not written to its end"
                )
        table_dfs = [
            table.read().filter(col("feature").isin(*features))
            for table in (self._vocabulary, self._vectors)
        ]
        joined_df = table_dfs[0].join(
            table_dfs[1], ["model_id", "feature", "value_index"], "full"
        )
        vectors_df, metrics = materialize_with_metrics(
            joined_df,
            unmatched=count_if(col("value").isNull() | col("vector").isNull()),
        )
        if metrics["unmatched"]:
            raise IncompleteModelError(
                f"{self._path}: {metrics['unmatched']} values or vectors lack their counterpart"
            )
        return [
            vectors_df.filter(col("feature") == name).select(
                "value", "row_count", "vector"
            )
            for name in features
        ]

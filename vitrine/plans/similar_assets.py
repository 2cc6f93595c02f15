"""Asset similarity search over text embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine.operators.retrieval import build_cosine_vectors
from vitrine.operators.search import DEFAULT_RECALL, find_nearest_neighbors
from vitrine.runtime import job
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_table, read_tables


def _find_similar_assets(
    query_assets: DataFrame, assets: DataFrame, k: int, recall: float | None = None
) -> DataFrame:
    embedding_weights = {"text_embedding": 1}
    catalog = build_cosine_vectors(assets, embedding_weights).withColumnRenamed(
        "asset_id", "neighbor_id"
    )
    self_pairs = query_assets.select("asset_id", col("asset_id").alias("neighbor_id"))
    neighbors = find_nearest_neighbors(
        build_cosine_vectors(query_assets, embedding_weights),
        catalog,
        k,
        exclude=self_pairs,
        recall=recall,
    )
    return neighbors.withColumnRenamed("score", "similarity")


@job
def cold_asset_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find exact nearest neighbors by text cosine similarity for cold-start assets, which lack interactions for a graph."""
    assets, interactions = read_tables(spark, data_dir, "assets", "interactions")
    return _find_similar_assets(
        assets.join(
            interactions.select("asset_id").distinct(), "asset_id", "left_anti"
        ),
        assets,
        k,
    )


@job
def approx_similar_assets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Publish the similar-assets carousel for every asset, using approximate nearest neighbor search."""
    assets = read_table(spark, data_dir, "assets")
    return OutputFolder(spark, output_dir).publish(
        "similar_assets", _find_similar_assets(assets, assets, k, recall)
    )

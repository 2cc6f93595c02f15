"""Feature extraction and model inputs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from vitrine.functions.encoders import Encoder
from vitrine.operators.features import (
    MEDIA_VECTORS,
    USER_CATEGORIES,
    asset_text,
    interaction_targets,
    media_embedding,
    pair_features,
    stored_vectors,
    text_embedding,
    tfidf,
    usage_features,
)
from vitrine.operators.filters import filter_by_catalog, filter_by_users
from vitrine.operators.interactions import build_rating_examples
from vitrine.operators.media import MODALITIES, audit_media, extract_media_content
from vitrine.operators.metadata import flatten_metadata
from vitrine.operators.sampling import sample_negatives
from vitrine.operators.scenes import count_scene_elements, build_scene_profiles
from vitrine.operators.skew import repartition_for_compute, skew_join
from vitrine.operators.vocabulary import encode, fit_vocabulary
from vitrine.plans import HOLDOUT_START
from vitrine.runtime import run_in_parallel, job, materialize
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import VECTOR_WIDTHS, read_table, read_tables
from vitrine.sources.usage_files import loaded_usage


@job
def metadata_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each asset's JSON-LD or XMP into columns, quarantining malformed metadata for repair."""
    output = OutputFolder(spark, output_dir)
    parsed = materialize(
        flatten_metadata(
            read_table(spark, data_dir, "assets").select("asset_id", "metadata_text")
        )
    )
    malformed = parsed.filter(col("status") == "malformed").select(
        "asset_id", "metadata_text"
    )
    flattened, _ = run_in_parallel(
        spark,
        lambda: output.publish("metadata", parsed.drop("metadata_text")),
        lambda: output.publish("malformed_metadata", malformed),
    )
    return flattened


@job
def scene_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the node types, script languages and shaders in each uploaded scene."""
    uploads = read_table(spark, data_dir, "asset_uploads")
    elements = materialize(count_scene_elements(uploads, "upload_id", "scene_input"))
    OutputFolder(spark, output_dir).publish(
        "scene_features", build_scene_profiles(uploads, elements, "upload_id")
    )
    return elements


@job
def media_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded images, audio and meshes before encoding."""
    return audit_media(read_table(spark, data_dir, "asset_uploads"))


@job
def slug_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each asset's slug, using the catalog as the corpus."""
    return tfidf(read_table(spark, data_dir, "assets"), "asset_id", "slug")


@job
def text_embedding_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    width: int = VECTOR_WIDTHS["text_embedding"],
) -> DataFrame:
    """Embed each asset's full description and scene text as a unit vector, using ``encoder`` or hashing by default."""
    text = asset_text("description", "scene_text").alias("text")
    texts = repartition_for_compute(
        read_table(spark, data_dir, "assets").select("asset_id", text), "asset_id"
    )
    has_text = col("text").isNotNull()
    vector = text_embedding("text", encoder, width)
    embeddings = texts.select(
        "asset_id", has_text.alias("has_text"), vector.alias("embedding")
    )
    return OutputFolder(spark, output_dir).publish("text_embeddings", embeddings)


@job
def media_embedding_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoders: Mapping[str, Encoder] | None = None,
) -> DataFrame:
    """Embed every valid uploaded image, mesh and audio clip, and quarantine invalid media with the failure reason.

    ``encoders`` maps each modality to an encoder. Omitted modalities fall back to the hashing encoder.
    """
    uploads = read_table(spark, data_dir, "asset_uploads")
    output = OutputFolder(spark, output_dir)
    embedding_dfs, invalid_dfs = [], []
    for modality in MODALITIES:
        media = extract_media_content(uploads, modality)
        width = VECTOR_WIDTHS[f"{modality}_embedding"]
        vector = media_embedding("content", modality, encoders)
        valid = repartition_for_compute(
            media.filter(col("status") == "ok"), "upload_id"
        )
        embedding_dfs.append(
            valid.select(
                "upload_id",
                "modality",
                lit(width).alias("width"),
                vector.alias("embedding"),
            )
        )
        invalid_dfs.append(
            media.filter(~col("status").isin("ok", "missing")).drop("content")
        )
    published, _ = run_in_parallel(
        spark,
        lambda: output.publish(
            "media_embeddings", reduce(DataFrame.union, embedding_dfs)
        ),
        lambda: output.publish("invalid_media", reduce(DataFrame.union, invalid_dfs)),
    )
    return published


@job
def session_training_features(
    spark: SparkSession, data_dir: str, view: str = "session_training_features"
) -> DataFrame:
    """Join users, sessions, usage and assets into one training row per session asset, and register a temp view."""
    lines, sessions, users, assets = read_tables(
        spark, data_dir, "session_asset_lines", "sessions", "user_profiles", "assets"
    )
    features = usage_features(
        loaded_usage(lines),
        sessions,
        users,
        assets,
        sessions.agg(F.max("started_at")).scalar(),
    )
    features.createOrReplaceTempView(view)
    return features


@job
def training_pair_features(
    spark: SparkSession,
    data_dir: str,
    negatives: int = 1,
    view: str = "training_pair_features",
) -> DataFrame:
    """Register a temp view of features and targets for all observed user-asset pairs and random negative samples.

    These are the training pairs for a ranking model. All other pairs have target 0, and including them would require
    a cross join of users and assets; ``operators.features.pair_features`` computes their features on demand.
    """
    users, assets, interactions = read_tables(
        spark, data_dir, "user_profiles", "assets", "interactions"
    )
    targets = materialize(
        filter_by_catalog(
            interaction_targets(filter_by_users(interactions, users)), assets
        )
    )
    observed = targets.select("user_id", "asset_id")
    unobserved = (
        sample_negatives(observed, assets, "asset_id", negatives)
        .select("user_id", "negative_id")
        .distinct()
    )
    features = pair_features(observed.union(unobserved), users, assets, targets)
    features.createOrReplaceTempView(view)
    return features.select(
        "user_id", "asset_id", "feature_length", "feature_norm", "target"
    )


@job
def rating_model_inputs(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Assemble category indices, media vectors, event time and label into one model input per rated interaction."""
    interactions, users, assets = read_tables(
        spark, data_dir, "interactions", "user_profiles", "assets"
    )
    categorical_columns = ["user_id", *USER_CATEGORIES, "asset_id"]
    profiles = users.select("user_id", *USER_CATEGORIES)
    examples = skew_join(
        build_rating_examples(interactions, users, assets, cutoff),
        profiles,
        ["user_id"],
    )
    vocabulary = materialize(
        fit_vocabulary(examples.filter("split = 'train'"), categorical_columns)
    )
    media = assets.select(
        "asset_id", stored_vectors(MEDIA_VECTORS).cast("array<double>").alias("media")
    )
    return skew_join(
        encode(examples, vocabulary, categorical_columns), media, ["asset_id"]
    ).select(
        "interaction_id",
        "split",
        "label",
        array(*[f"{name}_index" for name in categorical_columns]).alias(
            "category_indices"
        ),
        concat("media", array(col("event_time").cast("double"))).alias("dense"),
    )

"""Built-in corpus jobs. Each applies one operator to all documents in a data directory and reports per document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from vitrine.functions.draws import DEFAULT_SEED
from vitrine.llm.corpus import configure_for_text, read_documents, read_labels
from vitrine.llm.mixing import SourceMix
from vitrine.llm.piece_tokenizer import PieceTokenizer
from vitrine.llm.quality import evaluate_quality
from vitrine.llm.sharding import write_shards
from vitrine.llm.simhash import find_near_duplicate_groups
from vitrine.llm.stages import (
    MAX_EPOCHS,
    MIX_VOLUME,
    MIX_WEIGHTS,
    TOXICITY_THRESHOLD,
    held_out,
    train_toxicity_model,
)
from vitrine.llm.substring_dedup import remove_repeated_passages
from vitrine.llm.suffix_dedup import remove_repeated_bytes
from vitrine.runtime import new_shared_path


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(configure_for_text(spark), data_dir)


def _removal_count_columns() -> list[Column]:
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return [
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
    ]


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% whose labels were held out of training."""
    docs = _load_documents(spark, data_dir)
    score = train_toxicity_model(spark, docs, data_dir).score("text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning its token count and digests of both results."""
    docs = _load_documents(spark, data_dir)
    tokenizer = PieceTokenizer(spark, model_path)
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 200) -> DataFrame:
    """Remove all occurrences of repeated byte strings, returning removal counts and a digest of the remaining bytes."""
    docs = remove_repeated_bytes(
        _load_documents(spark, data_dir).select("doc_id", "text"), length
    )
    counts = docs.select("doc_id", "kept", *_removal_count_columns())
    original_size = (F.length("kept") + col("n_removed")).alias("n_bytes")
    return counts.select(
        "doc_id",
        original_size,
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Compute quality signals and flag documents that pass the base rules and their language's certified thresholds."""
    results = evaluate_quality(
        _load_documents(spark, data_dir),
        read_labels(spark, data_dir),
        "lang",
        max_rejection,
        error,
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *signal_cols, "base_failed", "kept", failed_rules)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the documents in random order to shards of equal row counts, and return a manifest of the written rows.

    ``size`` is the text's byte length plus one separator. ``law`` records that shards are balanced by row count.
    Shard assignment therefore depends on the whole corpus, so ``grown_shard``, the assignment after adding one more
    shard, is always null.
    """
    docs = _load_documents(spark, data_dir)
    sharded_docs = write_shards(
        docs, output_dir or new_shared_path(spark, "shards"), shards, seed
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = MIX_WEIGHTS,
    volume: float = MIX_VOLUME,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mix the sources using weights assigned in source order, returning the word count sampled from each document."""
    report = SourceMix.plan(
        _load_documents(spark, data_dir), weights, volume, max_epochs, seed
    ).report()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping first occurrences; return the remaining text and removal counts."""
    docs = remove_repeated_passages(
        _load_documents(spark, data_dir).select("doc_id", "text"), min_words, threshold
    )
    return docs.select("doc_id", *_removal_count_columns(), "text")

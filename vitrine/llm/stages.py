"""Pipeline stages from raw documents to training tokens, each with the signature (spark, docs, data_dir).

All stages except ``tokenize`` preserve their input columns, so they can be run independently or reordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size, struct, when

from vitrine.llm.corpus import configure_for_text, read_labels, from_keyed_corpus
from vitrine.llm.mixing import SourceMix
from vitrine.llm.piece_tokenizer import PieceTokenizer
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.llm.substring_dedup import remove_repeated_passages
from vitrine.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.5
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2.0


def held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout labels."""
    return fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out()))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows scored as toxic. Null and empty texts match no toxic terms, and identical texts get the same score."""
    return docs.filter(
        train_toxicity_model(configure_for_text(spark), docs, data_dir).score("text")
        < TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    configure_for_text(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence, and update ``n_chars``.

    Rows that lose all their words are dropped. Rows with nothing removed, including null and empty texts, are unchanged.
    """
    configure_for_text(spark)
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return from_keyed_corpus(
        deduplicated.filter(is_unchanged | col("text").rlike(r"\S")),
        text=col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. Each row keeps its id and appears at most twice."""
    configure_for_text(spark)
    return SourceMix.plan(docs, MIX_WEIGHTS, MIX_VOLUME, MAX_EPOCHS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` flag for whether the text round-trips.

    Null text is treated as empty and produces no tokens.
    """
    tokenizer = PieceTokenizer(configure_for_text(spark))
    encoded = docs.withColumn("token_ids", tokenizer.encode("text"))
    is_lossless = tokenizer.decode("token_ids") == coalesce("text", lit(""))
    return encoded.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "lossless": is_lossless}
    ).drop("text")

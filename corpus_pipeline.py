"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate and substring deduplication, mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import stages
from vitrine.llm.corpus import read_documents, stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back as the next stage's input.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

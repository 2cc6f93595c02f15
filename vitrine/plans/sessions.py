"""Sequences, training examples and contexts built from the session event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, size

from vitrine.operators.filters import filter_by_catalog
from vitrine.operators.sessions import (
    deduplicate_events,
    build_history_examples,
    filter_purchase_sessions,
    get_recent_events,
    sequence_segments,
    concat_segments,
)
from vitrine.operators.skew import skew_join
from vitrine.runtime import job
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_table, read_tables


@job
def session_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one ordered asset sequence per session, for training.

    Each row holds an entire session. Use ``session_sequence_segments`` if sessions may be too large for one row.
    """
    events, sessions = read_tables(spark, data_dir, "session_events", "sessions")
    sequences = concat_segments(sequence_segments(deduplicate_events(events))).join(
        sessions, "session_id", "left"
    )
    count_cols = size("asset_ids").alias("event_count"), size(
        array_distinct("asset_ids")
    ).alias("distinct_assets")
    output_df = sequences.select("session_id", "user_id", "asset_ids", *count_cols)
    return OutputFolder(spark, output_dir).publish("sequences", output_df)


@job
def session_sequence_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 26
) -> DataFrame:
    """Write each session's asset sequence as numbered segments of one context window each, without truncation."""
    segments = sequence_segments(
        deduplicate_events(read_table(spark, data_dir, "session_events")), length
    )
    return OutputFolder(spark, output_dir).publish("sequence_segments", segments)


@job
def next_item_examples(
    spark: SparkSession, data_dir: str, context_windows: Sequence[int] = (13, 26)
) -> DataFrame:
    """Split each session into history, query item and target, once per context window."""
    return build_history_examples(
        deduplicate_events(read_table(spark, data_dir, "session_events")),
        context_windows,
    )


@job
def purchase_session_filter(
    spark: SparkSession, data_dir: str, min_purchases: int = 3
) -> DataFrame:
    """Keep sessions with enough purchases to provide a training example in addition to a query item and target."""
    return filter_purchase_sessions(
        read_table(spark, data_dir, "session_events"), min_purchases
    )


@job
def session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's last five events on catalog assets, joining their embeddings after truncation."""
    events, assets = read_tables(spark, data_dir, "session_events", "assets")
    context = skew_join(
        get_recent_events(filter_by_catalog(deduplicate_events(events), assets)),
        assets,
        ["asset_id"],
    )
    return context.select(
        "session_id",
        "recency",
        "event_order",
        "asset_id",
        "text_embedding",
        "image_embedding",
    )

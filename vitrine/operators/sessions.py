"""Ordered views of the session event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from vitrine.functions.times import floor_div
from vitrine.operators.ranking import top_k
from vitrine.operators.skew import skew_join, with_row_number
from vitrine.runtime import materialize

EVENT_KEY = ["session_id", "event_order", "asset_id"]
# Number of most recent events used to generate a session's recommendations.
CONTEXT_EVENTS = 5
PURCHASE = "purchase"


def deduplicate_events(event_log: DataFrame) -> DataFrame:
    """Return distinct, non-null (session_id, event_order, asset_id) rows. Sorting by these gives the event order."""
    return event_log.select(*EVENT_KEY).dropna().distinct()


def filter_open_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions that have not ended."""
    return sessions.filter(col("duration_seconds").isNull())


def split_sessions(
    sessions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split sessions into those started at or before the cutoff and those after it, dropping null start times."""
    is_after_cutoff = col("started_at") > lit(cutoff)
    return sessions.filter(~is_after_cutoff), sessions.filter(is_after_cutoff)


def get_recent_events(events: DataFrame, count: int = CONTEXT_EVENTS) -> DataFrame:
    """Return each session's last ``count`` events, with ``recency`` 1 for the most recent."""
    return top_k(
        events,
        ["session_id"],
        [desc("event_order"), desc("asset_id")],
        count,
        "recency",
    )


def hold_out_last(events: DataFrame, context_size: int) -> tuple[DataFrame, DataFrame]:
    """Split sessions with at least two events into history and target.

    The target (session_id, asset_id) is the last event. The history is up to ``context_size`` events before it, with
    ``recency`` renumbered from 1.
    """
    recent = materialize(get_recent_events(events, context_size + 1))
    history = recent.filter(col("recency") > 1).withColumn(
        "recency", col("recency") - 1
    )
    targets = recent.groupBy("session_id").agg(
        min_by("asset_id", "recency").alias("asset_id"), F.count("*").alias("n")
    )
    return history, targets.filter(col("n") > 1).drop("n")


def collect_ordered_assets() -> Column:
    """Return an aggregate expression that collects a group's asset ids in event order."""
    return sort_array(collect_list(struct("event_order", "asset_id")))["asset_id"]


def sequence_segments(events: DataFrame, max_length: int = 1024) -> DataFrame:
    """Split each session's ordered assets into numbered segments of at most ``max_length`` events per row."""
    numbered = with_row_number(
        events, ["session_id"], ["event_order", "asset_id"], "position"
    )
    segment = floor_div(col("position") - 1, max_length).alias("segment")
    return numbered.groupBy("session_id", segment).agg(
        collect_ordered_assets().alias("asset_ids")
    )


def concat_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each session's segments in order into one row. Row size grows with session length."""
    sorted_segments = sort_array(collect_list(struct("segment", "asset_ids")))[
        "asset_ids"
    ]
    return segments.groupBy("session_id").agg(
        flatten(sorted_segments).alias("asset_ids")
    )


def build_history_examples(
    events: DataFrame, context_windows: Sequence[int]
) -> DataFrame:
    """Build an example per session and context window, with the last asset as target and preceding ones as history."""
    # Fetch one event beyond the longest history to detect truncation.
    tails = (
        get_recent_events(events, max(context_windows) + 2)
        .groupBy("session_id")
        .agg(collect_ordered_assets().alias("tail"))
    )
    prior_count = size("tail") - 1
    window_size = col("context_window")
    history_length = least(prior_count, window_size)
    return (
        tails.filter(prior_count > 0)
        .withColumn("context_window", explode(lit(list(context_windows))))
        .select(
            "session_id",
            "context_window",
            F.slice("tail", prior_count - history_length + 1, history_length).alias(
                "history"
            ),
            element_at("tail", -2).alias("query_id"),
            element_at("tail", -1).alias("target_id"),
            (prior_count > window_size).alias("truncated"),
            lit(1).alias("label"),
        )
    )


def filter_purchase_sessions(event_log: DataFrame, min_purchases: int = 3) -> DataFrame:
    """Return all events of sessions meeting ``min_purchases``, with ``purchased`` and per-session ``purchase_count``."""
    is_purchase = col("action_type").eqNullSafe(PURCHASE)
    events = (
        event_log.dropna(subset=EVENT_KEY)
        .groupBy(*EVENT_KEY)
        .agg(bool_or(is_purchase).alias("purchased"))
    )
    counts = events.groupBy("session_id").agg(
        count_if("purchased").cast("int").alias("purchase_count")
    )
    return skew_join(
        events, counts.filter(col("purchase_count") >= min_purchases), ["session_id"]
    )

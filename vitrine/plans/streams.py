"""Backfill jobs for the streaming tables: each replays a source table as a stream in several micro-batches.

After a backfill, the same query can be started on ``<output_dir>/inbox`` with a trigger interval to resume processing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.affinity import AffinityGraph
from vitrine.operators.filters import filter_by_sessions
from vitrine.operators.sessions import split_sessions
from vitrine.plans import HOLDOUT_START
from vitrine.runtime import job
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import read_tables
from vitrine.streaming.interactions import (
    InteractionLog,
    TrendingAssetsTable,
    UserEdgeTable,
)
from vitrine.streaming.runner import LiveTable, backfill_stream
from vitrine.streaming.sessions import (
    LiveRecommendations,
    LiveSessionGraph,
    SessionContexts,
)

BACKFILL_BATCHES = 3


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    table_factory: Callable[..., LiveTable],
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    table = table_factory(output)
    table.start(
        backfill_stream(spark, data_dir, source, output, BACKFILL_BATCHES)
    ).awaitTermination()
    return table.read()


@job
def stream_interaction_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the at-least-once interaction feed to the stored log, exactly once per interaction."""
    return _backfill(spark, data_dir, output_dir, "interactions", InteractionLog)


@job
def stream_trend_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top assets per 24-hour window, sliding hourly, and update past windows when late data arrives."""
    return _backfill(spark, data_dir, output_dir, "interactions", TrendingAssetsTable)


@job
def stream_user_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the typed user-asset edges as interactions arrive."""
    return _backfill(spark, data_dir, output_dir, "interactions", UserEdgeTable)


@job
def stream_session_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the Jaccard asset graph from session events; the result matches a full rebuild."""
    return _backfill(spark, data_dir, output_dir, "session_events", LiveSessionGraph)


@job
def stream_session_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each session's last five events as context for scoring."""
    return _backfill(spark, data_dir, output_dir, "session_events", SessionContexts)


@job
def stream_session_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Update recommendations for sessions started after the cutoff as events arrive, using the pre-cutoff graph."""
    sessions, events = read_tables(spark, data_dir, "sessions", "session_events")
    train_sessions, holdout_sessions = split_sessions(sessions, cutoff)

    def create_recommendations_table(output: OutputFolder) -> LiveRecommendations:
        return LiveRecommendations(
            output,
            AffinityGraph.of(filter_by_sessions(events, train_sessions)),
            holdout_sessions,
        )

    return _backfill(
        spark, data_dir, output_dir, "session_events", create_recommendations_table
    )

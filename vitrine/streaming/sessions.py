"""Streaming queries over session events, which may be out of order, late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.affinity import AffinityGraph, graph_recommendations
from vitrine.operators.filters import filter_by_sessions
from vitrine.operators.sessions import (
    CONTEXT_EVENTS,
    EVENT_KEY,
    deduplicate_events,
    get_recent_events,
)
from vitrine.operators.skew import get_distinct_keys
from vitrine.runtime import materialize
from vitrine.sources.store import OutputFolder
from vitrine.streaming.runner import start
from vitrine.upkeep.session_graph import SessionGraph


class LiveSessionGraph:
    """The Jaccard asset graph over all events processed so far."""

    def __init__(self, output: OutputFolder):
        self._output = output
        self._graph = SessionGraph(output)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the graph from incoming events."""
        return start(
            stream.select("session_id", "asset_id"),
            self._graph.add_events,
            self._output,
            interval,
        )

    def read(self) -> DataFrame:
        """Read the current edges."""
        return self._graph.edges()


class SessionContexts:
    """The most recent events per session. The stored table is the only state, so idle sessions use no memory."""

    def __init__(self, output: OutputFolder, length: int = CONTEXT_EVENTS):
        self._output, self._length = output, length
        self._contexts = output.table(
            "contexts", keys=["session_id"], bucket_by="session_id"
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that merges incoming events into the session contexts."""
        return start(stream.select(*EVENT_KEY), self.merge, self._output, interval)

    def read(self) -> DataFrame:
        """Return each session's context assets, oldest first, with their minimum and maximum ``event_order``."""
        return self._contexts.read().select(
            "session_id",
            col("events.asset_id").alias("asset_ids"),
            array_min("events.event_order").alias("first_event_order"),
            array_max("events.event_order").alias("last_event_order"),
        )

    def merge(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Upsert and return the updated contexts of the sessions in ``batch_df``. The merge is idempotent."""
        events = batch_df.select(*EVENT_KEY).dropna()
        if self._contexts.exists():
            existing = self._contexts.read(only=get_distinct_keys(events, "session_id"))
            events = events.unionByName(existing.select("session_id", inline("events")))
        sorted_events = sort_array(
            collect_list(struct("event_order", "asset_id"))
        ).alias("events")
        contexts = materialize(
            get_recent_events(deduplicate_events(events), self._length)
            .groupBy("session_id")
            .agg(sorted_events)
        )
        self._contexts.upsert(contexts, batch_name)
        return contexts


class LiveRecommendations:
    """The latest recommendations for each served session, computed from a static graph."""

    def __init__(
        self,
        output: OutputFolder,
        graph: AffinityGraph,
        served_sessions: DataFrame,
        k: int = 10,
    ):
        self._output = output
        self._graph = graph.materialized()
        self._served = served_sessions
        self._k = k
        self._contexts = SessionContexts(output)
        self._lists = output.table("recommendations", keys=["session_id"])

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that refreshes a session's recommendations whenever one of its events arrives."""
        return start(stream.select(*EVENT_KEY), self._apply, self._output, interval)

    def read(self) -> DataFrame:
        """Read the current recommendations."""
        return self._lists.read()

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        contexts = self._contexts.merge(
            filter_by_sessions(batch_df, self._served), batch_name
        )
        recommendations = graph_recommendations(
            contexts.select("session_id", inline("events")), self._graph, self._k
        )
        self._lists.upsert(recommendations, batch_name, clear=contexts)

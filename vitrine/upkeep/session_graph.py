"""An incrementally maintained Jaccard graph that always matches a full rebuild from all ingested events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from vitrine.operators.cooccurrence import (
    MEMBERSHIP_KEY,
    PAIR_KEY,
    MAX_SHORT_SESSION_SIZE,
    symmetrize_edges,
    get_memberships,
    generate_short_session_pairs,
)
from vitrine.operators.jaccard import (
    EDGE_COLUMNS,
    MIN_WEIGHT,
    SessionCounts,
    find_crowd,
    with_crowd_edges,
)
from vitrine.operators.skew import get_distinct_keys, skew_join
from vitrine.runtime import run_in_parallel, materialize, materialize_with_metrics
from vitrine.sources.store import OutputFolder, StoredTable


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the last column grouped by all other columns, dropping zero totals."""
    *keys, count_column = counts.columns
    return (
        counts.groupBy(*keys)
        .agg(F.sum(count_column).alias(count_column))
        .filter(col(count_column) != 0)
    )


def _add_counts(table: StoredTable, deltas: DataFrame, batch_name: str) -> None:
    table.append(deltas, batch_name)
    table.compact(_sum_counts)


def _sum_pair_counts_for_assets(
    pair_counts: StoredTable, assets: DataFrame
) -> DataFrame:
    """Return the total count of each pair involving any of ``assets``: one row per pair, smaller id first."""
    totals = _sum_counts(pair_counts.read(only=assets.toDF("source_id")))
    return totals.withColumns(
        {"source_id": least(*PAIR_KEY), "target_id": greatest(*PAIR_KEY)}
    ).distinct()


def _add_members(table: StoredTable, memberships: DataFrame, batch_name: str) -> None:
    table.append(memberships.select(*MEMBERSHIP_KEY), batch_name)
    table.compact()


class SessionGraph:
    """The pruned graph edges and the unpruned counts needed to update them incrementally.

    A new session changes the weight of every edge incident to its assets and can push a pruned pair above the
    threshold, so the state is additive: session counts per asset, short-session co-occurrence counts per pair, and
    the memberships of long sessions, whose pairs are never enumerated. The low-frequency assets of one very large
    session form a clique (the "crowd"), stored in the edge table as one row per asset rather than one per pair.
    Pairs are stored in both directions, so a batch reads only the buckets of its own sessions and assets. Once long
    sessions exist, it also reads their memberships, the per-asset counts and the clique rows.
    """

    def __init__(
        self,
        output: OutputFolder,
        min_weight: float = MIN_WEIGHT,
        short_session: int = MAX_SHORT_SESSION_SIZE,
    ):
        self._min_weight = min_weight
        self._short_session = short_session
        self._edges = output.table("edges", keys=PAIR_KEY, bucket_by="source_id")
        self._asset_counts = output.table("asset_sessions", bucket_by="asset_id")
        self._pair_counts = output.table(
            "short_session_overlaps", bucket_by="source_id"
        )
        self._long_members = output.table("long_session_members")
        self._members = output.table("session_members", bucket_by="session_id")

    def edges(self) -> DataFrame:
        """Return the current edges: one row per pair, smaller id first."""
        stored_df = self._edges.read()
        is_edge = col("crowd_session").isNull()
        edges = stored_df.filter(
            is_edge & (col("source_id") < col("target_id"))
        ).select(*EDGE_COLUMNS)
        if not self._long_members.exists():
            return edges
        clique_members = stored_df.filter(~is_edge).select(
            "crowd_session", "source_id", "overlap"
        )
        return with_crowd_edges(
            edges,
            clique_members.toDF("session_id", "asset_id", "sessions"),
            self._min_weight,
        )

    def add_sessions(self, events: DataFrame, batch_name: str) -> None:
        """Add complete sessions that appear in no other batch. Idempotent per batch name."""
        if not self._edges.has_batch(batch_name):
            self._fold(
                get_memberships(events).withColumn("fresh", lit(True)), batch_name
            )

    def add_events(self, events: DataFrame, batch_name: str) -> None:
        """Add events that may duplicate earlier events or extend existing sessions. Idempotent per batch name."""
        if self._members.has_batch(batch_name):
            return
        memberships = events.select(*MEMBERSHIP_KEY, lit(True).alias("fresh")).dropna()
        if self._members.exists():
            existing = self._members.read(
                only=get_distinct_keys(memberships, "session_id")
            )
            memberships = memberships.unionByName(
                existing.withColumn("fresh", lit(False))
            )
        updated = self._fold(
            memberships.groupBy(*MEMBERSHIP_KEY).agg(bool_and("fresh").alias("fresh")),
            batch_name,
        )
        # Write memberships last, so that a retry of an unfinished batch sees the same memberships as new.
        _add_members(self._members, updated.filter("fresh"), batch_name)

    def _fold(self, memberships: DataFrame, batch_name: str) -> DataFrame:
        """Given each session's full memberships, apply the ``fresh`` ones and return all rows of sessions that grew."""
        is_new = col("fresh")
        is_short, was_short = (
            col(size_column) <= self._short_session
            for size_column in ("size", "earlier_size")
        )
        sizes = memberships.groupBy("session_id").agg(
            count("*").alias("size"), count_if(~is_new).alias("earlier_size")
        )
        updated = skew_join(
            memberships, sizes.filter(col("size") > col("earlier_size")), ["session_id"]
        )
        updated, metrics = materialize_with_metrics(updated, long=count_if(~is_short))

        # Retract each session's previous pairs and, if it is still short, add its current pairs.
        retractions = updated.filter(~is_new & was_short).withColumn("overlap", lit(-1))
        membership_deltas = (
            updated.filter(is_short)
            .withColumn("overlap", lit(1))
            .unionByName(retractions)
        )
        pair_deltas = generate_short_session_pairs(
            membership_deltas, ["session_id", "overlap"]
        ).select(*PAIR_KEY, "overlap")
        asset_deltas = updated.filter(is_new).select(
            "asset_id", lit(1).alias("sessions")
        )
        affected_assets, *_ = run_in_parallel(
            memberships.sparkSession,
            lambda: get_distinct_keys(asset_deltas, "asset_id"),
            lambda: _add_counts(
                self._pair_counts,
                symmetrize_edges(_sum_counts(pair_deltas)),
                batch_name,
            ),
            lambda: _add_counts(
                self._asset_counts, _sum_counts(asset_deltas), batch_name
            ),
        )
        if metrics["long"]:
            _add_members(
                self._long_members,
                updated.filter(~is_short & (is_new | was_short)),
                batch_name,
            )
        self._update_edges(affected_assets, batch_name)
        return updated

    def _update_edges(self, affected_assets: DataFrame, batch_name: str) -> None:
        """Recompute the edges incident to assets that gained a session, and write only the changes."""
        long_memberships = clique = None
        if self._long_members.exists():
            # Long sessions link assets without stored pairs, so their members' counts are needed as well.
            long_memberships = self._long_members.read()
            asset_counts = _sum_counts(self._asset_counts.read())
            clique = find_crowd(
                long_memberships, asset_counts, self._min_weight, self._short_session
            )
            if self._edges.exists():
                # A different session may now be the largest, which changes how the old and new cliques are stored.
                clique_assets = (
                    self._edges.read()
                    .dropna(subset=["crowd_session"])
                    .select("source_id")
                )
                clique_assets = (
                    clique_assets
                    if clique is None
                    else clique_assets.union(clique.members.select("asset_id"))
                )
                affected_assets = get_distinct_keys(
                    affected_assets.union(clique_assets), "asset_id"
                )
        pair_counts = materialize(
            _sum_pair_counts_for_assets(self._pair_counts, affected_assets)
        )
        if long_memberships is None:
            endpoints = pair_counts.select(explode(array(*PAIR_KEY)).alias("asset_id"))
            asset_counts = _sum_counts(
                self._asset_counts.read(only=get_distinct_keys(endpoints, "asset_id"))
            )

        counts = SessionCounts(
            pair_counts, asset_counts, long_memberships, self._min_weight
        )
        edges = symmetrize_edges(
            counts.edges_beside(
                [clique.session_id] if clique else [], around=affected_assets
            )
        )
        edges = edges.withColumn("crowd_session", lit(None).cast("string"))
        if clique is not None:
            edges = edges.union(
                clique.members.select(
                    "asset_id", "asset_id", "sessions", lit(1.0), "session_id"
                )
            )
        if not self._edges.exists():
            self._edges.append(edges, batch_name)
        else:
            edges = materialize(edges)
            existing = symmetrize_edges(
                self._edges.read(only=affected_assets.toDF("source_id"))
            )
            self._edges.upsert(
                edges.subtract(existing),
                batch_name,
                clear=existing.join(edges, PAIR_KEY, "left_anti"),
            )

"""Compare session graphs with brute-force results, using a low short-session threshold to cover long sessions."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import assert_rows_equal, frame
from vitrine.operators.cooccurrence import (
    get_top_cooccurring_assets,
    get_memberships,
    count_shared_sessions,
)
from vitrine.operators.lineage import resolve_roots
from vitrine.streaming.sessions import SessionContexts
from vitrine.upkeep.session_graph import SessionGraph

LOG_SCHEMA = "session_id string, asset_id string"


def generate_random_log(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    session_sizes = [rng.choice([1, 2, 3, 3, 4, 6, 9, 20]) for _ in range(70)] + [
        150,
        60,
    ]
    rows = [
        (f"s{n}", f"a{int(rng.random() ** 2 * 90):02d}")
        for n, size in enumerate(session_sizes)
        for _ in range(size)
    ]
    rows += [
        (f"s{rng.choice([70, 70, 71, n % 70])}", f"rare{rng.randrange(100)}")
        for n in range(300)
    ]
    return [*rows, (None, "a01"), ("s1", None), (None, None)]


def count_cooccurrences(events: list[tuple]) -> tuple[Counter, Counter]:
    assets_by_session = defaultdict(set)
    for session_id, asset_id in events:
        if session_id is not None and asset_id is not None:
            assets_by_session[session_id].add(asset_id)
    pair_counts = Counter(
        pair
        for assets in assets_by_session.values()
        for pair in combinations(sorted(assets), 2)
    )
    return pair_counts, Counter(
        asset_id for assets in assets_by_session.values() for asset_id in assets
    )


def reference_jaccard_edges(
    events: list[tuple], min_weight: float = 0.1
) -> list[tuple]:
    pair_counts, session_counts = count_cooccurrences(events)
    edges = [
        (a, b, overlap, overlap / (session_counts[a] + session_counts[b] - overlap))
        for (a, b), overlap in pair_counts.items()
    ]
    return [edge for edge in edges if edge[3] > min_weight]


def reference_top_neighbors(events: list[tuple], k: int) -> dict[str, list[tuple]]:
    adjacency = defaultdict(list)
    for (a, b), overlap in count_cooccurrences(events)[0].items():
        adjacency[a].append((b, overlap))
        adjacency[b].append((a, overlap))
    return {
        asset_id: sorted(neighbors, key=lambda neighbor: (-neighbor[1], neighbor[0]))[
            :k
        ]
        for asset_id, neighbors in adjacency.items()
    }


def test_shared_session_counts_are_additive_across_batches(spark):
    memberships = sorted({row for row in generate_random_log(5) if None not in row}) + [
        ("wide", f"w{n}") for n in range(300)
    ]
    first_df = frame(spark, memberships[::3], LOG_SCHEMA)
    second_df = frame(spark, memberships[1::3] + memberships[2::3], LOG_SCHEMA)
    partial_counts_df = count_shared_sessions(first_df, short_session=4).union(
        count_shared_sessions(second_df, first_df, short_session=4)
    )
    totals_df = partial_counts_df.groupBy("source_id", "target_id").sum("overlap")
    assert_rows_equal(
        totals_df,
        [(*pair, count) for pair, count in count_cooccurrences(memberships)[0].items()],
    )


@pytest.mark.parametrize("short_session", [0, 5, 1000])
def test_top_cooccurring_assets_match_brute_force(spark, short_session):
    events = generate_random_log(6)
    top_neighbors = reference_top_neighbors(events, 3)
    expected = [
        (asset_id, *neighbor, rank)
        for asset_id in top_neighbors
        for rank, neighbor in enumerate(top_neighbors[asset_id], 1)
    ]
    assert_rows_equal(
        get_top_cooccurring_assets(
            get_memberships(frame(spark, events, LOG_SCHEMA)), 3, short_session
        ),
        expected,
    )


def test_incremental_graph_matches_full_rebuild_as_sessions_grow(
    spark, output, stop_before_writing
):
    events = generate_random_log(7)
    graph = SessionGraph(output, short_session=4)
    random.Random(7).shuffle(events)
    graph.add_events(frame(spark, events[:250], LOG_SCHEMA), "first")
    assert_rows_equal(graph.edges(), reference_jaccard_edges(events[:250]))

    stop_before_writing("edges")
    with pytest.raises(RuntimeError, match="stopped"):
        graph.add_events(frame(spark, events[200:], LOG_SCHEMA), "second")
    assert_rows_equal(graph.edges(), reference_jaccard_edges(events[:250]))
    for _ in range(2):
        graph.add_events(frame(spark, events[200:], LOG_SCHEMA), "second")
    assert_rows_equal(graph.edges(), reference_jaccard_edges(events))


def test_incremental_graph_keeps_all_edges_when_largest_session_changes(spark, output):
    graph = SessionGraph(output, short_session=3)
    events = []
    for session_id, assets in {"first": "abcdef", "larger": "efghijkl"}.items():
        events += [(session_id, asset_id) for asset_id in assets]
        graph.add_sessions(frame(spark, events[-len(assets) :], LOG_SCHEMA), session_id)
        assert_rows_equal(graph.edges(), reference_jaccard_edges(events))
    stored_pairs_df = (
        output.table("edges", keys=["source_id", "target_id"])
        .read()
        .filter("source_id <= target_id")
    )
    assert stored_pairs_df.count() < len(reference_jaccard_edges(events))


def test_batch_reads_only_buckets_matching_its_keys(spark, output, settings):
    settings({"spark.sql.shuffle.partitions": "12"})
    events = [(f"s{n // 2}", f"a{n}") for n in range(100)]
    batch = [("s0", "new")]
    graph = SessionGraph(output)
    contexts = SessionContexts(output)

    def merge_batch(rows: list[tuple], batch_id: str):
        graph.add_events(frame(spark, rows, LOG_SCHEMA), batch_id)
        return contexts.merge(
            frame(spark, rows, LOG_SCHEMA).withColumn("event_order", lit(1)), batch_id
        )

    merge_batch(events, "first")
    keys_df = frame(spark, zip(["s0", "a0", "a1", "new"]), "key string")
    batch_buckets = {
        f"key_bucket={bucket}"
        for (bucket,) in keys_df.select(pmod(xxhash64("key"), lit(12))).collect()
    }
    unrelated_files = {
        file: file.read_bytes()
        for file in Path(output.path).rglob("*.parquet")
        if file.parent.name not in batch_buckets
    }
    for file in unrelated_files:
        # Intentionally corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable" * 9)
    assert_rows_equal(
        merge_batch(batch, "second").select("events.asset_id"), [(["a0", "a1", "new"],)]
    )
    for file, contents in unrelated_files.items():
        file.write_bytes(contents)
    assert len(unrelated_files) > 30
    assert_rows_equal(graph.edges(), reference_jaccard_edges(events + batch))


def test_pruned_edge_can_be_restored_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("vitrine.sources.store.MAX_LIVE_VERSIONS", 2)
    graph = SessionGraph(output)
    batches = {
        "linked": ([("s0", "a"), ("s0", "b")], [("a", "b", 1, 1.0)]),
        "diluted": ([(f"t{n}", "a") for n in range(9)], []),
        "revived": ([("u", "a"), ("u", "b")], [("a", "b", 2, 2 / 11)]),
    }
    for batch_id, (events, expected) in batches.items():
        for _ in range(2):
            graph.add_sessions(frame(spark, events, LOG_SCHEMA), batch_id)
        assert_rows_equal(graph.edges(), expected)


def test_lineage_resolves_long_chains_and_detects_cycles(spark):
    chain_rows = [("c0", None)] + [(f"c{n}", f"c{n - 1}") for n in range(1, 70)]
    cyclic_rows = [("self", "self"), ("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x")]
    lineage_df = resolve_roots(
        frame(
            spark,
            [*chain_rows, *cyclic_rows, ("alone", None)],
            "asset_id string, parent_id string",
        )
    )
    expected = [(f"c{n}", "c0", n, 70, False) for n in range(70)] + [
        ("alone", "alone", 0, 1, False)
    ]
    assert_rows_equal(
        lineage_df,
        expected + [(asset_id, None, None, None, True) for asset_id, _ in cyclic_rows],
    )

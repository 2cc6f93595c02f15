"""Asset co-occurrence counts across sessions.

Short sessions have a bounded number of pairs, which are counted directly. For long sessions,
``get_top_cooccurring_assets`` considers only the pairs that could reach the top k. ``count_shared_sessions`` must
return every pair, so it enumerates them in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from vitrine.operators.ranking import top_k
from vitrine.operators.skew import repartition_for_compute, skew_join
from vitrine.runtime import materialize, materialize_with_metrics

PAIR_KEY = ["source_id", "target_id"]
MEMBERSHIP_KEY = ["session_id", "asset_id"]
# Maximum number of distinct assets in a short session. Affects performance only, never the result.
MAX_SHORT_SESSION_SIZE = 128
# Approximate number of targets per block when self-joining a long session.
JOIN_BLOCK_SIZE = 128
# Huge sessions are represented by equivalence classes of assets instead of pairs. These limits cap the number of such
# sessions and of the classes they produce. Any others are processed as regular long sessions, which is also exact.
MAX_HUGE_SESSIONS = 32
MAX_CLASSES = 256


def get_memberships(events: DataFrame) -> DataFrame:
    """Return the distinct, non-null (session_id, asset_id) pairs."""
    return events.select(*MEMBERSHIP_KEY).dropna().distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, swapping all ``source_*`` and ``target_*`` columns in the reverse edge."""
    opposite = {"source": "target", "target": "source"}
    swapped = []
    for name in edges.columns:
        prefix, _, suffix = name.partition("_")
        swapped.append(
            col(f"{opposite[prefix]}_{suffix}" if prefix in opposite else name).alias(
                name
            )
        )
    return edges.select(inline(array(struct(*edges.columns), struct(*swapped))))


def rename_for_endpoint(assets: DataFrame, endpoint: str) -> DataFrame:
    """Rename a per-asset table's columns to ``<endpoint>_id`` and ``<endpoint>_<column>`` for joining to edges."""
    return assets.toDF(
        *[
            f"{endpoint}_id" if name == "asset_id" else f"{endpoint}_{name}"
            for name in assets.columns
        ]
    )


def generate_short_session_pairs(
    memberships: DataFrame, keys: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Generate each session's asset pairs, smaller id first, with the grouping keys. Assumes short sessions."""
    baskets = (
        repartition_for_compute(memberships, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("asset_id")).alias("basket"))
    )
    sources = baskets.select("*", posexplode("basket").alias("place", "source_id"))
    target_ids = F.slice("basket", col("place") + 2, F.size("basket"))
    return sources.select(*keys, "source_id", explode(target_ids).alias("target_id"))


def count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("overlap"))


def sum_overlaps(*dfs: DataFrame) -> DataFrame:
    """Sum ``overlap`` per pair across the given DataFrames."""
    combined = reduce(DataFrame.union, [df.select(*PAIR_KEY, "overlap") for df in dfs])
    return combined.groupBy(*PAIR_KEY).agg(F.sum("overlap").alias("overlap"))


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least(*PAIR_KEY).alias("source_id"), greatest(*PAIR_KEY).alias("target_id")
    )


def split_by_session_length(
    memberships: DataFrame, short_session: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return all memberships, those in short sessions, and those in long sessions (None if there are none)."""
    sizes = memberships.groupBy("session_id").agg(F.count("*").alias("session_size"))
    is_long = col("session_size") > short_session
    with_sizes, metrics = materialize_with_metrics(
        skew_join(memberships, sizes, ["session_id"]), long=count_if(is_long)
    )
    return (
        with_sizes,
        with_sizes.filter(~is_long),
        with_sizes.filter(is_long) if metrics["long"] else None,
    )


def find_huge_sessions(
    long_sessions: DataFrame, attributes: DataFrame | None = None
) -> tuple[list[str], DataFrame]:
    """Return the ids of the huge sessions and a per-asset bitmask (``mask``) of membership in them.

    The largest session is always huge. Others qualify if their pair count exceeds the row count of ``long_sessions``.
    Assets with the same mask and ``attributes`` values form one equivalence class. If ``attributes`` is given, assets
    missing from it are ignored when counting classes.
    """
    sizes = long_sessions.groupBy("session_id").count()
    largest = sizes.withColumn(
        "rows", long_sessions.agg(F.count("*")).scalar()
    ).orderBy(desc("count"), "session_id")
    first, *others = largest.take(MAX_HUGE_SESSIONS)
    ids = [
        first["session_id"],
        *(
            session_id
            for session_id, size, total_rows in others
            if size * size > 2 * total_rows
        ),
    ]
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        array_position(lit(ids), col("session_id")) - 1,
    )
    masks = (
        long_sessions.filter(col("session_id").isin(ids))
        .groupBy("asset_id")
        .agg(bit_or(bit).alias("mask"))
    )
    if len(ids) > 1:
        with_attributes = (
            masks if attributes is None else masks.join(attributes, "asset_id")
        )
        prefix_bits = explode(
            array(
                *[
                    lit((1 << count) - 1).cast("bigint")
                    for count in range(2, len(ids) + 1)
                ]
            )
        )
        truncated = (
            with_attributes.drop("asset_id")
            .withColumn("bits", prefix_bits)
            .withColumn("mask", expr("mask & bits"))
        )
        over_limit = (
            truncated.distinct()
            .groupBy("bits")
            .count()
            .filter(col("count") > MAX_CLASSES)
        )
        ids = ids[: len(ids) - over_limit.count()]
    masks = masks.withColumn("mask", col("mask").bitwiseAND((1 << len(ids)) - 1))
    return ids, masks.filter(col("mask") != 0)


def join_in_blocks(
    sources: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join sources to targets, excluding self-pairs. Targets are hashed into blocks to spread each key across tasks."""
    block_counts = targets.groupBy(*keys).agg(
        ceil(F.count("*") / JOIN_BLOCK_SIZE).alias("blocks")
    )
    salted_targets = skew_join(targets, block_counts, keys).withColumn(
        "block", pmod(xxhash64("target_id"), "blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated_sources = repartition_for_compute(
        skew_join(sources, block_counts, keys), *keys, "source_id"
    ).withColumn("block", block_ids)
    joined = repartition_for_compute(
        replicated_sources.drop("blocks"), *keys, "block"
    ).join(salted_targets.drop("blocks"), [*keys, "block"])
    return joined.filter(col("source_id") != col("target_id"))


def _generate_session_pairs(sources: DataFrame, targets: DataFrame) -> DataFrame:
    source_ids = sources.select("session_id", col("asset_id").alias("source_id"))
    target_ids = targets.select("session_id", col("asset_id").alias("target_id"))
    return join_in_blocks(source_ids, target_ids, ["session_id"]).select(*PAIR_KEY)


def count_shared_sessions(
    memberships: DataFrame,
    previous_memberships: DataFrame | None = None,
    short_session: int = MAX_SHORT_SESSION_SIZE,
) -> DataFrame:
    """Count the sessions each asset pair shares, as (source_id, target_id, overlap) with the smaller id first.

    If already-counted ``previous_memberships`` are given, return only the increment from the new memberships.
    """
    all_sessions, short_sessions, long_sessions = split_by_session_length(
        memberships.select(*MEMBERSHIP_KEY), short_session
    )
    pairs = generate_short_session_pairs(short_sessions).select(*PAIR_KEY)
    if long_sessions is not None:
        pairs = pairs.unionByName(
            _generate_session_pairs(long_sessions, long_sessions).filter(
                col("source_id") < col("target_id")
            )
        )
    if previous_memberships is not None:
        pairs = pairs.unionByName(
            canonicalize_pairs(
                _generate_session_pairs(all_sessions, previous_memberships)
            )
        )
    return count_pairs(pairs)


def get_top_cooccurring_assets(
    memberships: DataFrame, k: int, short_session: int = MAX_SHORT_SESSION_SIZE
) -> DataFrame:
    """Return the ``k`` assets that share the most sessions with each asset (source_id), breaking ties by smaller id.

    Huge sessions and each asset's largest remaining long session are not expanded into pairs. Instead, candidates
    from other sessions are looked up in them. Assets that co-occur only in unexpanded sessions tie when they belong
    to the same ones, so only the smallest ids can reach the top k.
    """
    _, short_sessions, long_sessions = split_by_session_length(
        memberships, short_session
    )
    counts = symmetrize_edges(count_pairs(generate_short_session_pairs(short_sessions)))
    if long_sessions is not None:
        huge_session_ids, masks = find_huge_sessions(long_sessions)
        masks = materialize(masks)
        long_sessions = long_sessions.filter(~col("session_id").isin(huge_session_ids))
        largest_session_id = max_by(
            "session_id", struct("session_size", "session_id")
        ).alias("session_id")
        largest_sessions = materialize(
            long_sessions.groupBy("asset_id").agg(largest_session_id)
        )
        expanded_pairs = _generate_session_pairs(
            long_sessions.join(largest_sessions, MEMBERSHIP_KEY, "left_anti"),
            long_sessions,
        ).withColumn("overlap", lit(1))
        sources = largest_sessions.withColumnRenamed("asset_id", "source_id")
        targets = long_sessions.select("session_id", col("asset_id").alias("target_id"))

        # Treat all huge sessions as a single session when selecting the smallest ids.
        merged_huge_sessions = masks.select(
            "asset_id", lit(huge_session_ids[0]).alias("session_id")
        )
        with_masks = skew_join(
            long_sessions.select(*MEMBERSHIP_KEY).unionByName(merged_huge_sessions),
            masks,
            ["asset_id"],
            "left",
        )
        smallest_ids = top_k(with_masks, ["session_id", "mask"], ["asset_id"], k + 1)
        tie_candidates = skew_join(
            sources.union(merged_huge_sessions), smallest_ids, ["session_id"]
        )
        tie_candidates = tie_candidates.select(
            "source_id", col("asset_id").alias("target_id"), lit(0).alias("overlap")
        )

        candidates = sum_overlaps(
            counts,
            expanded_pairs,
            tie_candidates.filter(col("source_id") != col("target_id")),
        )
        candidates = skew_join(
            candidates,
            sources.join(rename_for_endpoint(masks, "source"), "source_id", "full"),
            ["source_id"],
            "left",
        )
        candidates = skew_join(
            candidates, rename_for_endpoint(masks, "target"), ["target_id"], "left"
        )
        flagged = candidates.join(
            targets.withColumn("found", lit(1)), ["session_id", "target_id"], "left"
        ).fillna(0)
        counts = flagged.select(
            *PAIR_KEY,
            expr("overlap + found + bit_count(source_mask & target_mask) AS overlap"),
        )
    return top_k(counts, ["source_id"], [desc("overlap"), "target_id"], k)

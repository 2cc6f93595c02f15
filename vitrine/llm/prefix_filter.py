"""Prefix filtering to prune paragraph pairs that cannot reach a Jaccard threshold (Xiao et al., WWW 2008).

Variants of one template collide in MinHash buckets even when their similarity is below the threshold. Shingles are
sorted in the same order for every paragraph in a group, with template shingles last. A pair can only reach the
threshold if enough shingles follow its first shared one, so a paragraph that differs too much from the template is
only compared with paragraphs that share its edits. No pair at or above the threshold is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vitrine.llm.components import assign_block
from vitrine.llm.texts import TextBuffer, counts_to_run_ids, ranges, iter_text_slices
from vitrine.operators.skew import skew_join
from vitrine.runtime import materialize

# A group's template is the shingles found in at least this fraction of its paragraphs, so it is a few paragraphs long.
TEMPLATE_FREQUENCY_THRESHOLD = 0.25

_MEMBER_COLUMNS = ["node", "component", "load"]
_PREFIXES_SCHEMA = "group bigint, node bigint, component bigint, load bigint, shingle bigint, size bigint, longest double"
_TOLERANCE = 1e-6


def _build_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    shingles = TextBuffer.of(batch["text"]).lowered().words().shingles(shingle_words)
    return [np.unique(hashes.view(np.int64)) for hashes in shingles]


def _find_template_shingles(paragraphs: DataFrame, shingle_words: int) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = _build_shingle_sets(batch, shingle_words)
            groups = batch["group"].take(
                counts_to_run_ids(
                    np.array([len(shingles) for shingles in shingle_sets])
                )
            )
            exploded = pa.table(
                {"group": groups, "shingle": np.concatenate(shingle_sets)}
            )
            yield from exploded.group_by(
                exploded.column_names, use_threads=False
            ).aggregate([([], "count_all")]).to_batches()

    counts = paragraphs.mapInArrow(
        count_shingles, "group bigint, shingle bigint, count_all bigint"
    )
    counts = counts.groupBy("group", "shingle").agg(F.sum("count_all").alias("holders"))
    counts = skew_join(counts, paragraphs.groupBy("group").count(), ["group"], "left")
    frequent_shingles = counts.filter(
        col("holders") >= TEMPLATE_FREQUENCY_THRESHOLD * col("count")
    )
    return frequent_shingles.groupBy("group").agg(
        collect_list("shingle").alias("template")
    )


def _extract_prefixes(
    batch: pa.RecordBatch, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Return each paragraph's prefix shingles, with the maximum size of a match that first overlaps at each one."""
    sorted_sets = [
        shingles[np.argsort(np.isin(shingles, template or []), kind="stable")]
        for shingles, template in zip(
            _build_shingle_sets(batch, shingle_words), batch["template"].to_pylist()
        )
    ]
    sizes = np.array([len(shingles) for shingles in sorted_sets])
    row_idx = counts_to_run_ids(sizes)
    position = ranges(np.zeros_like(sizes), sizes)
    max_size = (
        (sizes[row_idx] - position) * (1 + threshold) / threshold
        - sizes[row_idx]
        + _TOLERANCE
    )
    in_prefix = max_size >= threshold * sizes[row_idx]
    columns = {
        "shingle": np.concatenate(sorted_sets)[in_prefix],
        "size": sizes[row_idx[in_prefix]],
        "longest": max_size[in_prefix],
    }
    return pa.record_batch(
        {
            name: batch[name].take(row_idx[in_prefix])
            for name in ["group", *_MEMBER_COLUMNS]
        }
        | columns
    )


def _split_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Split multi-component buckets into bounded blocks by ``is_host`` and membership of the highest-load component."""
    loads = members.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    buckets = loads.groupBy("bucket").agg(
        F.max(struct("load", "component")).alias("main"), count("*").alias("n")
    )
    candidates = skew_join(members, buckets.filter(col("n") > 1), ["bucket"])
    group_keys = ["bucket", "is_host", "is_main"]
    candidates = candidates.withColumn(
        "is_main", col("component") == col("main.component")
    )
    with_totals = skew_join(
        candidates,
        candidates.groupBy(*group_keys).agg(F.sum("load").alias("total")),
        group_keys,
    )
    with_blocks = with_totals.withColumn(
        "block", assign_block("bucket", "node", col("total"), block_size)
    )
    blocks = with_blocks.repartition("bucket", "block").groupBy(*group_keys, "block")
    return materialize(
        blocks.agg(
            sort_array(collect_list(struct("node", "component"))).alias("members")
        )
    )


def build_candidate_blocks(
    paragraphs: DataFrame, shingle_words: int, threshold: float, block_size: int
) -> DataFrame:
    """Build bounded blocks of (node, component) ``members`` from (group, node, component, load, text) rows.

    Any two paragraphs in a group that reach the threshold and are in different components share at least one block.
    """

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_prefixes(batch, shingle_words, threshold)
            for batch in iter_text_slices(batches)
        )

    with_templates = skew_join(
        paragraphs,
        _find_template_shingles(paragraphs, shingle_words),
        ["group"],
        "left",
    )
    prefixes = materialize(
        with_templates.mapInArrow(explode_prefixes, _PREFIXES_SCHEMA)
    )
    size = col("size")
    # The shorter paragraph of a pair is the index side (is_host), bucketed by the shared shingle and its own size.
    index = prefixes.filter(col("longest") >= size).withColumns(
        {"host_size": size, "is_host": lit(True)}
    )
    probes = skew_join(
        prefixes,
        index.select("group", "shingle", "host_size").distinct(),
        ["group", "shingle"],
    )
    size_filter = col("host_size").between(
        threshold * size - _TOLERANCE, least(size, "longest")
    )
    members = index.unionByName(
        probes.filter(size_filter).withColumn("is_host", lit(False))
    )
    members = members.select(
        xxhash64("group", "shingle", "host_size").alias("bucket"),
        "is_host",
        *_MEMBER_COLUMNS,
    )
    blocks = _split_into_blocks(materialize(members), block_size)
    is_main = col("is_main")

    # Probes in the main component are already connected to it, so they only join index blocks outside it.
    target_is_main = explode(
        when(is_main, lit([False])).otherwise(lit([False, True]))
    ).alias("is_main")
    probe_blocks = blocks.filter(~col("is_host")).select(
        "bucket", target_is_main, col("members").alias("visitors")
    )
    block_pairs = skew_join(
        probe_blocks, blocks.filter("is_host"), ["bucket", "is_main"]
    )
    return block_pairs.select(
        sort_array(array_union("members", "visitors")).alias("members")
    ).distinct()

"""Finds near-duplicate paragraphs with MinHash LSH, exact Jaccard verification and connected components."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitrine.functions.matrices import to_vectors
from vitrine.llm.components import (
    EDGES_SCHEMA,
    assign_block,
    connected_components,
    build_spanning_edges,
)
from vitrine.llm.corpus import DOC_KEY, SPAN_COLUMNS, stored
from vitrine.llm.prefix_filter import build_candidate_blocks
from vitrine.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    ranges,
    find_run_starts,
    mix64,
    iter_text_slices,
    iter_grouped_slices,
    hash_windows,
)
from vitrine.operators.skew import repartition_for_compute, skew_join
from vitrine.runtime import materialize_with_count, materialize_with_metrics

# Maximum number of hash functions in a MinHash signature.
SIGNATURE_SIZE = 128
# Approximate number of paragraphs per comparison block. A paragraph counts as one extra per BYTES_PER_LOAD_UNIT bytes.
BLOCK_SIZE = 256
BYTES_PER_LOAD_UNIT = 4096

_PARAGRAPHS_SCHEMA = "doc_id bigint, variant bigint, start int, end int, digest binary, buckets array<bigint>"


def tune_bands(
    threshold: float, recall: float, signature_size: int = SIGNATURE_SIZE
) -> tuple[int, int]:
    """Return the most selective (bands, rows) whose collision probability at ``threshold`` is at least ``recall``."""
    for rows_per_band in range(signature_size, 0, -1):
        for num_bands in range(1, signature_size // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{signature_size} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def _compute_lsh_buckets(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH bucket per paragraph and band. ``offsets`` holds the index of each paragraph's first shingle."""
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    ).reshape(num_bands, rows_per_band)
    buckets = np.zeros((len(offsets), num_bands), np.uint64)
    for row_multipliers in multipliers.T:
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in row_multipliers
        ]
        buckets = mix64(buckets + np.column_stack(minhashes))
    return buckets.view(np.int64)


def _extract_paragraphs(
    batch: pa.RecordBatch,
    min_words: int,
    shingle_words: int,
    num_bands: int,
    rows_per_band: int,
) -> pa.RecordBatch:
    texts = TextBuffer.of(batch["text"]).lowered()
    words = texts.words()
    line_offsets = texts.line_offsets()
    word_hashes = words.hashes()
    word_offsets = np.searchsorted(words.starts, line_offsets)
    paragraph_lines = np.flatnonzero(np.diff(word_offsets) >= min_words)
    start_words = word_offsets[paragraph_lines]
    end_words = word_offsets[paragraph_lines + 1]
    shingle_counts = end_words - start_words - shingle_words + 1
    shingles = hash_windows(word_hashes, shingle_words)[
        ranges(start_words, shingle_counts)
    ]
    text_idx = (
        np.searchsorted(texts.offsets, line_offsets[paragraph_lines], "right") - 1
    )
    digests = [
        xxhash.xxh3_128_digest(word_hashes[start:end])
        for start, end in zip(start_words.tolist(), end_words.tolist())
    ]
    columns = {
        "start": (line_offsets[paragraph_lines] - texts.offsets[text_idx]).astype(
            np.int32
        ),
        "end": (
            np.minimum(
                line_offsets[paragraph_lines + 1], texts.offsets[text_idx + 1] - 1
            )
            - texts.offsets[text_idx]
        ).astype(np.int32),
        "digest": pa.array(digests, pa.binary()),
        "buckets": to_vectors(
            _compute_lsh_buckets(
                shingles,
                counts_to_offsets(shingle_counts)[:-1],
                num_bands,
                rows_per_band,
            )
        ),
    }
    return pa.record_batch(
        {name: batch[name].take(text_idx) for name in DOC_KEY} | columns
    )


def _meets_jaccard_threshold(left: set[int], right: set[int], threshold: float) -> bool:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size) >= threshold


def _link_components(
    components: dict[int, list[set[int]]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges between components with similar shingle sets. Sets that are already connected are not compared."""
    merged: dict[int, list[set[int]]] = {}
    for component_id, shingle_sets in components.items():
        matching_ids = [
            other_id
            for other_id, other_sets in merged.items()
            if any(
                _meets_jaccard_threshold(a, b, threshold)
                for a in shingle_sets
                for b in other_sets
            )
        ]
        merged[component_id] = [
            member for other_id in matching_ids for member in merged.pop(other_id)
        ] + shingle_sets
        yield from ((component_id, other_id) for other_id in matching_ids)


class DuplicateParagraphFinder:
    """Finds duplicate paragraphs in two phases: ``wanted`` selects candidates and ``duplicates`` verifies their text.

    A paragraph is a line of at least ``min_words`` words, including its line break. Paragraphs with the same words
    are collapsed into one node, so exact duplicates never collide in a bucket.
    """

    def __init__(
        self,
        corpus: DataFrame,
        min_words: int,
        shingle_words: int,
        threshold: float,
        recall: float,
        block_size: int,
    ):
        if min_words < shingle_words:
            raise ValueError(
                f"paragraphs of {min_words} words hold no shingle of {shingle_words}"
            )
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.block_size = block_size
        num_bands, rows_per_band = tune_bands(threshold, recall)

        def hash_paragraphs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _extract_paragraphs(
                    batch, min_words, shingle_words, num_bands, rows_per_band
                )
                for batch in iter_text_slices(batches)
            )

        self.paragraphs = stored(
            corpus.select(*DOC_KEY, "text").mapInArrow(
                hash_paragraphs, _PARAGRAPHS_SCHEMA
            ),
            "paragraphs",
        )
        nodes = self.paragraphs.groupBy("digest").agg(
            F.min(struct(*SPAN_COLUMNS)).alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        self.nodes = stored(
            nodes.withColumn("node", monotonically_increasing_id()),
            "distinct-paragraphs",
        )
        self.members, metrics = materialize_with_metrics(
            self._collisions(), largest=F.max("bucket_load")
        )
        self.crowded = (metrics["largest"] or 0) > block_size

    def _collisions(self) -> DataFrame:
        """Return the members of multi-node buckets, with each bucket's load and ``leader`` (most duplicated node)."""
        load = 1 + floor((col("first.end") - col("first.start")) / BYTES_PER_LOAD_UNIT)
        node_buckets = self.nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
        node_weights = self.nodes.select("node", "copies", load.alias("load"))
        members = stored(
            skew_join(node_buckets, shared_buckets, ["bucket"], "left_semi").join(
                node_weights, "node"
            ),
            "collisions",
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.sum("load").alias("bucket_load"),
            F.max(struct("copies", "node"))["node"].alias("leader"),
        )
        return skew_join(members.drop("copies"), bucket_stats, ["bucket"])

    def wanted(self) -> DataFrame:
        """Return the ``SPAN_COLUMNS`` of each candidate paragraph's first occurrence, with its node id as ``tag``."""
        return self.nodes.join(self.members, "node", "left_semi").select(
            "first.*", col("node").alias("tag")
        )

    def duplicates(self, texts: DataFrame) -> DataFrame:
        """Return the spans of all paragraphs except the first in each component, given the candidates' ``text``."""
        components = self._components(texts.select(col("tag").alias("node"), "text"))
        duplicate_nodes = self.nodes.select("node", "digest", "first", "copies").join(
            components, "node", "left"
        )
        duplicate_nodes = duplicate_nodes.filter(
            (col("copies") > 1) | isnotnull("component")
        )
        duplicate_nodes = duplicate_nodes.select(
            "digest", "first", coalesce("component", "node").alias("component")
        )
        canonical_spans = duplicate_nodes.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        canonical_by_digest = skew_join(
            duplicate_nodes, canonical_spans, ["component"]
        ).select("digest", "keeper")
        occurrences = skew_join(
            self.paragraphs.select(*SPAN_COLUMNS, "digest"),
            canonical_by_digest,
            ["digest"],
        )
        return occurrences.filter(struct(*SPAN_COLUMNS) != col("keeper")).select(
            *SPAN_COLUMNS
        )

    def _components(self, texts: DataFrame) -> DataFrame:
        """Compute the same connected components as verifying every candidate pair would.

        Each bucket is verified in blocks that all include its leader, which connects a large cluster of near
        duplicates in linear time. If a split bucket still has several components, ``prefix_filter`` finds all
        remaining edges.
        """
        block = assign_block(
            "bucket", "node", col("bucket_load"), self.block_size
        ).alias("block")
        block_nodes = array_union(array("leader"), sort_array(collect_list("node")))
        # Deduplicate blocks, since paragraphs that collide in several bands produce the same block several times.
        blocks = (
            self.members.groupBy("bucket", "leader", block)
            .agg(block_nodes.alias("nodes"))
            .select("nodes")
            .distinct()
        )
        singletons = transform(
            "nodes", lambda node: struct(node.alias("node"), node.alias("component"))
        )
        components = connected_components(
            self._verified(blocks.select(singletons.alias("members")), texts)
        )
        if not self.crowded:
            return components

        split_members = self.members.filter(col("bucket_load") > self.block_size).join(
            components, "node", "left"
        )
        split_members = split_members.withColumn(
            "component", coalesce("component", "node")
        )
        bucket_flags = split_members.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("is_mixed")
        )
        split_members = skew_join(
            split_members, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
        )
        split_members = split_members.select(
            col("leader").alias("group"), "node", "component", "load"
        ).distinct()
        split_members, unresolved_count = materialize_with_count(
            skew_join(split_members, texts, ["node"])
        )
        if not unresolved_count:
            return components
        split_members = split_members.coalesce(1 + unresolved_count // BLOCK_SIZE)
        edges = self._verified(
            build_candidate_blocks(
                split_members, self.shingle_words, self.threshold, self.block_size
            ),
            texts,
        )
        return connected_components(edges.union(components))

    def _verified(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        """Return Jaccard-verified edges between the components of each block's (node, component) ``members``."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_grouped_slices(batches, "block"):
                shingles = (
                    TextBuffer.of(batch["text"])
                    .lowered()
                    .words()
                    .shingles(shingle_words)
                )
                component_ids = batch["component"].to_pylist()
                edges = []
                for start, end in pairwise(
                    [*find_run_starts(batch["block"].to_numpy()), len(batch)]
                ):
                    components = defaultdict(list)
                    for component_id, hashes in zip(
                        component_ids[start:end], shingles[start:end]
                    ):
                        components[component_id].append(set(hashes.tolist()))
                    edges.extend(_link_components(components, threshold))
                yield build_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)

        keyed_blocks = blocks.select(xxhash64("members").alias("block"), "members")
        block_members = keyed_blocks.select(
            "block", posexplode("members").alias("place", "member")
        )
        members_with_text = skew_join(
            block_members.select("block", "place", "member.*"), texts, ["node"]
        )
        return (
            repartition_for_compute(members_with_text, "block")
            .sortWithinPartitions("block", "place")
            .mapInArrow(verify_blocks, EDGES_SCHEMA)
        )

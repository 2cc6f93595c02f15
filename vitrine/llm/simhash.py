"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance r differ by at most r // m bits in at least one of their m segments. Each
segment is indexed, each fingerprint probes the small Hamming ball around its segments, and every candidate is
verified on all 64 bits. Wide segments keep the index buckets nearly empty up to billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, inline, struct

from vitrine.llm.components import (
    EDGES_SCHEMA,
    assign_block,
    connected_components,
    build_spanning_edges,
)
from vitrine.llm.corpus import (
    DOC_KEY,
    to_keyed_corpus,
    stored,
    make_text_udf,
    from_keyed_corpus,
)
from vitrine.llm.texts import TextBuffer, counts_to_offsets, counts_to_run_ids, ranges
from vitrine.operators.skew import skew_join

SHINGLE_SEED = 42
# Approximate number of fingerprints stored per row of an index bucket.
BLOCK_SIZE = 512

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TextBuffer.of(texts).lowered().words()
    # Put exactly one space after each word so that every shingle is a slice of the same buffer.
    padded_lengths = words.ends - words.starts + 1
    buffer = words.data[ranges(words.starts, padded_lengths)]
    byte_offsets = counts_to_offsets(padded_lengths)
    buffer[byte_offsets[1:] - 1] = ord(" ")

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    raw = buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [digest(raw[start:end], SHINGLE_SEED) for start, end in bounds], "<u8"
    )

    bin_offsets = counts_to_run_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with single spaces to form shingles. A text with
    fewer than ``shingle_words`` words is one shingle. Null or blank texts have a fingerprint of zero.
    """
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )(text)


def _bit_mask(bits: tuple[int, ...] | range) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (node, other) edges that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Defaults to the fewest segments that keep the search radius at most one. Skewed buckets are split into blocks
    and their probes spread across tasks. Each task returns a spanning forest of its matches instead of every pair,
    which gives the same connected components.
    """
    num_segments = num_segments or max_distance // 2 + 1
    segment_bits = [
        range(64 * i // num_segments, 64 * (i + 1) // num_segments)
        for i in range(num_segments)
    ]
    probe_masks = [
        (_bit_mask(bits), _bit_mask(flipped))
        for bits in segment_bits
        for radius in range(max_distance // num_segments + 1)
        for flipped in combinations(bits, radius)
    ]
    masks_sql = ", ".join(
        f"named_struct('mask', {mask}L, 'flip', {flip}L)" for mask, flip in probe_masks
    )
    segment = col("fingerprint").bitwiseAND(col("mask"))
    exploded = fingerprints.select("fingerprint", inline(expr(f"array({masks_sql})")))
    exploded = exploded.withColumn("bucket", segment.bitwiseXOR(col("flip")))

    entries = exploded.filter(col("flip") == 0).select("bucket", "fingerprint")
    with_counts = skew_join(entries, entries.groupBy("bucket").count(), ["bucket"])
    with_blocks = with_counts.withColumn(
        "block", assign_block("bucket", "fingerprint", col("count"), block_size)
    )
    blocks = with_blocks.repartition("bucket", "block").groupBy("bucket", "block")
    index = blocks.agg(collect_list("fingerprint").alias("matches")).select(
        "bucket", "matches"
    )
    # Hamming distance is symmetric, so only the fingerprint with the larger segment value needs to probe.
    probes = exploded.filter(col("bucket") <= segment).select("bucket", "fingerprint")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = np.repeat(
                batch["fingerprint"].to_numpy(), pc.list_value_length(batch["matches"])
            )
            candidates = pc.list_flatten(batch["matches"]).to_numpy()
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            ) & (queries != candidates)
            yield build_spanning_edges(queries[is_match], candidates[is_match])

    # Spark's size estimates ignore the Hamming ball expansion, so hint a sort-merge join to prevent a broadcast.
    return (
        skew_join(probes, index.hint("merge"), ["bucket"])
        .select("fingerprint", "matches")
        .mapInArrow(verify, EDGES_SCHEMA)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, original id, fingerprint and that fingerprint's connected ``component``."""
    columns = [
        col("row.doc_id").alias("given_id"),
        simhash("text", shingle_words).alias("fingerprint"),
    ]
    fingerprints = stored(
        to_keyed_corpus(docs).select(*DOC_KEY, *columns), "fingerprints"
    )
    components = connected_components(
        find_hamming_edges(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    labelled = skew_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, identifying each connected component by its smallest id.

    Rows with equal fingerprints always share a component, so all null or blank texts are grouped together. Duplicate
    rows are preserved. Rows with null ids still contribute edges, and a component with only null ids has a null id.
    """
    labelled = _assign_components(docs, shingle_words, max_distance)
    component_ids = labelled.groupBy("component").agg(
        F.min("given_id").alias("component_id")
    )
    return skew_join(labelled, component_ids, ["component"]).select(
        col("given_id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id, nulls last."""
    groups = _assign_components(docs, shingle_words, max_distance).groupBy("component")
    canonical_keys = groups.agg(F.min(struct(*DOC_KEY)).alias("first")).select(
        "first.*"
    )
    return from_keyed_corpus(
        to_keyed_corpus(docs)
        .join(canonical_keys, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
    )

"""Remove all occurrences of long repeated byte strings from a corpus using suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Identical strings share an anchor (see ``anchors``),
so suffixes are partitioned by anchor and each task sorts them in bounded blocks, using the two-stage algorithm of
Itoh and Tanaka (1999). Adjacent suffixes with a long common prefix identify the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from vitrine.llm.anchors import CONTENT_KEY, distinct_pieces, suspect_pieces
from vitrine.llm.corpus import (
    DOC_KEY,
    excerpts,
    to_keyed_corpus,
    stored,
    from_keyed_corpus,
    remove_spans,
)
from vitrine.llm.texts import (
    read_uint64_windows,
    flatten_bytes,
    counts_to_run_ids,
    ranges,
    find_run_starts,
    iter_grouped_slices,
)
from vitrine.operators.skew import repartition_for_compute, skew_join
from vitrine.runtime import materialize_with_count

# Approximate bytes per suffix array, and the maximum total size of one anchor's distinct pieces within a block.
BLOCK_BYTES = 1 << 20


def _pad_data(data: np.ndarray, depth: int) -> np.ndarray:
    """Append an S-type sentinel suffix and enough padding to read ``depth`` bytes from any position."""
    return np.concatenate([data, np.array([0, 1], np.uint8), np.zeros(depth, np.uint8)])


def _find_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than their successor), excluding the last suffix.

    Within a run of equal bytes, the type is determined by the byte after the run.
    """
    is_s_type = text[:-1] < text[1:]
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts = find_run_starts(ties - np.arange(len(ties)))
    run_lengths = np.diff(run_starts, append=len(ties))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties on the full ``depth``-byte prefix."""
    sort_keys = read_uint64_windows(text)[suffixes].byteswap()
    order = np.argsort(sort_keys)
    suffixes = suffixes[order]
    equals_next = np.diff(sort_keys[order]) == 0
    ties = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    prefixes = (
        sliding_window_view(text, depth)[suffixes[ties]].view(f"S{depth}").ravel()
    )
    suffixes[ties] = suffixes[ties][np.argsort(prefixes, kind="stable")]
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in order, appending each predecessor flagged in ``is_induced`` to its own bucket."""
    pending = [[s_suffixes[:0]] for _ in range(256)]
    bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    buckets = []
    for byte in range(256):
        parts = [np.concatenate(pending[byte])]
        while len(predecessors := parts[-1] - 1):
            parts.append(
                predecessors[is_induced[predecessors] & (text[predecessors] == byte)]
            )
        buckets.append(
            np.concatenate([*parts, s_suffixes[bounds[byte] : bounds[byte + 1]]])
        )
        predecessors = buckets[-1] - 1
        if len(
            predecessors := predecessors[
                is_induced[predecessors] & (text[predecessors] > byte)
            ]
        ):
            predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
            for group in np.split(
                predecessors, find_run_starts(text[predecessors])[1:]
            ):
                pending[text[group[0]]].append(group)
    return np.concatenate(buckets)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least ``depth`` bytes long.

    Only S-type suffixes are sorted directly; the order of L-type suffixes is induced from their successors.
    """
    text = _pad_data(data, depth)
    is_s_type = _find_s_type_suffixes(text[: len(data) + 2])
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[starts] = True
    # Inducing an L-type suffix requires all its successors up to and including the next S-type suffix.
    is_included = is_requested.copy()
    successors = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(successors):
        is_included[successors] = True
        successors = successors[~is_s_type[successors]] + 1
        successors = successors[~is_included[successors]]
    suffixes = _induced_sort(
        text,
        _sort_directly(text, np.flatnonzero(is_included & is_s_type), depth),
        is_included & ~is_s_type,
    )
    return suffixes[is_requested[suffixes]]


def compute_lcp_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    chunks = read_uint64_windows(data)
    lengths = np.full(len(suffixes[1:]), depth)
    active_pairs = np.arange(len(lengths))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        differences = chunks[left + offset] ^ chunks[right + offset]
        mismatches = np.flatnonzero(differences)
        is_equal = differences == 0
        equal_bits = np.bitwise_count(
            ~differences[mismatches] & (differences[mismatches] - 1)
        ).astype(np.int64)
        lengths[active_pairs[mismatches]] = np.minimum(offset + equal_bits // 8, depth)
        active_pairs = active_pairs[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    return lengths


def _find_repeats_in_block(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(pieces["text"])
    suffix_counts = np.diff(offsets) - length + 1
    starts, piece_ids = ranges(offsets[:-1], suffix_counts), counts_to_run_ids(
        suffix_counts
    )
    suffixes = sort_suffixes(data, starts, length)

    # Suffixes with the same prefix are adjacent. Weight each by the number of copies of its piece.
    occurrences = np.zeros(len(data), np.int64)
    occurrences[starts] = pieces["copies"].to_numpy()[piece_ids]
    group_starts = np.flatnonzero(
        np.append(True, compute_lcp_lengths(data, suffixes, length) < length)
    )
    group_totals = np.add.reduceat(occurrences[suffixes], group_starts)
    occurrences[suffixes] = np.repeat(
        group_totals, np.diff(group_starts, append=len(suffixes))
    )

    is_repeated = occurrences[starts] > 1
    starts, piece_ids = starts[is_repeated], piece_ids[is_repeated]
    run_starts = find_run_starts(piece_ids, starts - np.arange(len(starts)))
    span_starts = starts[run_starts] - offsets[piece_ids[run_starts]]
    span_ends = span_starts + np.diff(run_starts, append=len(starts)) + length - 1
    bounds = {"first": span_starts.astype(np.int32), "last": span_ends.astype(np.int32)}
    return pa.record_batch(
        {name: pieces[name].take(piece_ids[run_starts]) for name in CONTENT_KEY}
        | bounds
    )


def _find_repeats_by_sorting(
    pieces: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return the [first, last) byte ranges covered by repeated substrings in each distinct piece."""

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_block(block, length)
            for block in iter_grouped_slices(batches, "anchor", block_bytes)
        )

    partitioned = repartition_for_compute(
        pieces.select(*CONTENT_KEY, "copies", "text"), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        find_partition_repeats, "anchor bigint, digest bigint, first int, last int"
    )


def _find_repeats_by_counting(pieces: DataFrame, length: int) -> DataFrame:
    """Find repeated byte ranges with a distributed substring count, for skewed anchors too large for one block."""
    positions = sequence(lit(1), F.length("text") - length + 1)
    hashes = transform(
        positions, lambda position: xxhash64(substring("text", position, length))
    )
    substrings = pieces.select(
        *CONTENT_KEY, "copies", posexplode(hashes).alias("first", "string")
    )
    substring_counts = (
        substrings.groupBy("anchor", "string")
        .agg(F.sum("copies").alias("total"))
        .hint("merge")
    )
    repeats = skew_join(
        substrings,
        substring_counts.filter(col("total") > 1),
        ["anchor", "string"],
        "left_semi",
    )
    repeat_starts = repeats.groupBy(*CONTENT_KEY).agg(
        sort_array(collect_list("first")).alias("starts")
    )
    run_starts = array_except("starts", transform("starts", lambda start: start + 1))
    run_ends = array_except("starts", transform("starts", lambda start: start - 1))
    spans = zip_with(
        run_starts, run_ends, lambda first, last: struct(first, last + length)
    )
    return repeat_starts.select(*CONTENT_KEY, inline(spans)).toDF(
        *CONTENT_KEY, "first", "last"
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal [start, end) ranges of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a ``length``-byte substring that also occurs elsewhere, in the same row or another,
    overlapping or not. All occurrences are removed, so duplicate texts and rows are emptied unless they are shorter
    than ``length``. Substrings never span documents, and a range may split a multi-byte character. Null text is treated
    as empty, and ids may be null or duplicated. ``block_bytes`` limits memory per task and does not affect the result.
    """
    corpus = to_keyed_corpus(docs)
    pieces = suspect_pieces(corpus, length)
    distinct = stored(distinct_pieces(pieces).drop("sightings"), "distinct-pieces")
    anchor_sizes = distinct.groupBy("anchor").agg(
        F.sum(col("end") - col("start")).alias("bytes")
    )
    skewed_anchors, skewed_count = materialize_with_count(
        anchor_sizes.filter(col("bytes") > block_bytes).select("anchor")
    )

    repeats = _find_repeats_by_sorting(
        excerpts(
            corpus,
            (
                skew_join(distinct, skewed_anchors, ["anchor"], "left_anti")
                if skewed_count
                else distinct
            ),
        ),
        length,
        block_bytes,
    )
    if skewed_count:
        skewed_pieces = excerpts(
            corpus, skew_join(distinct, skewed_anchors, ["anchor"], "left_semi")
        )
        repeats = repeats.unionByName(_find_repeats_by_counting(skewed_pieces, length))

    occurrences = skew_join(pieces, stored(repeats, "repeats"), CONTENT_KEY)
    start, end = (col("start") + col(bound) for bound in ("first", "last"))
    result = remove_spans(
        corpus, occurrences.select(*DOC_KEY, start.alias("start"), end.alias("end"))
    )
    return from_keyed_corpus(result, removed=col("removed"), kept=col("kept"))

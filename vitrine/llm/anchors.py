"""Finds candidate duplicates among the fixed-length windows of a corpus, without enumerating the windows.

A window's anchor is the minimum hash of its n-grams (winnowing; Schleimer et al., 2003). Identical windows have the
same anchor, and adjacent windows usually share one. A chunk is a span of text whose windows all have the same
anchor, so every window belongs to exactly one chunk and can only have duplicates in chunks with that anchor.
Windows can be measured in bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from vitrine.llm.corpus import DOC_KEY, SPAN_COLUMNS, stored
from vitrine.llm.texts import (
    TextBuffer,
    hash_ranges,
    find_run_starts,
    iter_text_slices,
    hash_windows,
)
from vitrine.operators.skew import skew_join

# Chunks with the same anchor and the same 64-bit digest are treated as identical.
CONTENT_KEY = ["anchor", "digest"]
# The anchor never changes in periodic text, so chunks are split after about this many windows.
MAX_CHUNK_LENGTH = 1024

_CHUNKS_SCHEMA = "doc_id bigint, variant bigint, start int, end int, anchor bigint, digest bigint, sightings int"
_POSITION_MASK = (1 << 32) - 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_chunk_boundaries(
    tokens: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end token offsets, anchor and anchor occurrence count of each chunk."""
    ngram_size = max(1, window_size // 3)
    ngram_hashes = hash_windows(tokens, ngram_size)
    indexed_hashes = ngram_hashes & (_POSITION_MASK << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    window_minima = _sliding_minimum(indexed_hashes, window_size - ngram_size + 1)

    stops = np.maximum(text_ends - window_size + 1, text_starts)
    boundaries = np.sort(
        np.concatenate([find_run_starts(window_minima), text_starts, stops])
    )
    text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < boundaries[1:]) & (boundaries[:-1] < stops[text_idx])
    text_idx = text_idx[is_valid]
    starts = boundaries[:-1][is_valid]
    stops = boundaries[1:][is_valid]
    anchors = ngram_hashes[window_minima[starts] & _POSITION_MASK]

    run_starts = find_run_starts(text_idx, anchors)
    offset_in_run = starts - np.repeat(
        starts[run_starts], np.diff(run_starts, append=len(starts))
    )
    chunk_idx = find_run_starts(text_idx, anchors, offset_in_run // MAX_CHUNK_LENGTH)
    anchor_counts = np.diff(chunk_idx, append=len(starts))
    return (
        text_idx[chunk_idx],
        starts[chunk_idx],
        stops[chunk_idx + anchor_counts - 1] + window_size - 1,
        anchors[chunk_idx],
        anchor_counts,
    )


def _extract_chunks(
    batch: pa.RecordBatch, window_size: int, by_words: bool
) -> pa.RecordBatch:
    texts = TextBuffer.of(batch["text"])
    if by_words:
        words = texts.lowered().words()
        word_hashes = words.hashes()
        text_idx, start_word, end_word, anchors, anchor_counts = _find_chunk_boundaries(
            word_hashes, words.offsets[:-1], words.offsets[1:], window_size
        )
        starts = words.starts[start_word]
        ends = words.ends[end_word - 1]
        digests = hash_ranges(word_hashes.view(np.uint8), 8 * start_word, 8 * end_word)
    else:
        text_idx, starts, ends, anchors, anchor_counts = _find_chunk_boundaries(
            texts.data, texts.offsets[:-1], texts.offsets[1:] - 1, window_size
        )
        digests = hash_ranges(texts.data, starts, ends)
    columns = {
        "start": (starts - texts.offsets[text_idx]).astype(np.int32),
        "end": (ends - texts.offsets[text_idx]).astype(np.int32),
        "anchor": anchors.view(np.int64),
        "digest": digests.view(np.int64),
        "sightings": anchor_counts.astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(text_idx) for name in DOC_KEY} | columns
    )


def suspect_pieces(
    corpus: DataFrame, window_size: int, by_words: bool = False
) -> DataFrame:
    """Return the ``SPAN_COLUMNS``, ``CONTENT_KEY`` and ``sightings`` of chunks whose anchor occurs more than once.

    These candidate chunks contain every occurrence of every duplicate window. No text is shuffled to find them.
    """
    if window_size < 1:
        raise ValueError(f"a window needs a positive length, not {window_size}")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_chunks(batch, window_size, by_words)
            for batch in iter_text_slices(batches)
        )

    chunks = stored(
        corpus.select(*DOC_KEY, "text").mapInArrow(chunk_partition, _CHUNKS_SCHEMA),
        "pieces",
    )
    anchor_counts = chunks.groupBy("anchor").agg(F.sum("sightings").alias("total"))
    repeated_anchors = anchor_counts.filter(col("total") > 1).select("anchor")
    return stored(
        skew_join(chunks, repeated_anchors, ["anchor"], "left_semi"), "suspect-pieces"
    )


def distinct_pieces(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by ``CONTENT_KEY``, keeping the first one's span and ``sightings`` and counting ``copies``."""
    first_occurrence = F.min(struct(*SPAN_COLUMNS, "sightings")).alias("first")
    return (
        chunks.groupBy(*CONTENT_KEY)
        .agg(first_occurrence, count("*").alias("copies"))
        .select(*CONTENT_KEY, "first.*", "copies")
    )

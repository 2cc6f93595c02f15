"""Deduplicate long substrings across a corpus, keeping the first occurrence.

Near-duplicate paragraphs are detected with MinHash banding (see ``paragraphs``). Paragraph matching misses passages
that are quoted inside a longer paragraph or span several short ones, so those are detected with sliding-window
minimizers instead (see ``anchors``). Both searches share a single read of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from vitrine.llm.anchors import CONTENT_KEY, distinct_pieces, suspect_pieces
from vitrine.llm.corpus import (
    DOC_KEY,
    SPAN_COLUMNS,
    excerpts,
    to_keyed_corpus,
    stored,
    from_keyed_corpus,
    remove_spans,
)
from vitrine.llm.paragraphs import BLOCK_SIZE, DuplicateParagraphFinder
from vitrine.llm.texts import (
    TextBuffer,
    counts_to_run_ids,
    ranges,
    iter_text_slices,
    hash_windows,
)
from vitrine.operators.skew import skew_join

_PASSAGES_SCHEMA = (
    "doc_id bigint, variant bigint, tag bigint, start int, end int, passage bigint"
)


def _extract_passages(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = TextBuffer.of(pieces["text"]).lowered()
    words = texts.words()
    passage_counts = np.diff(words.offsets) - length + 1
    start_words = ranges(words.offsets[:-1], passage_counts)
    piece_ids = counts_to_run_ids(passage_counts)
    offset_shifts = (pieces["start"].to_numpy() - texts.offsets[:-1])[piece_ids]
    columns = {
        "start": (words.starts[start_words] + offset_shifts).astype(np.int32),
        "end": (words.ends[start_words + length - 1] + offset_shifts).astype(np.int32),
        "passage": hash_windows(words.hashes(), length)[start_words].view(np.int64),
    }
    return pa.record_batch(
        {name: pieces[name].take(piece_ids) for name in [*DOC_KEY, "tag"]} | columns
    )


class DuplicatePassageFinder:
    """Finds repeats of earlier ``length``-word passages, in the same two phases as ``DuplicateParagraphFinder``."""

    def __init__(self, corpus: DataFrame, length: int):
        self.length = length
        self.pieces = suspect_pieces(corpus, length, by_words=True)
        self.distinct = stored(distinct_pieces(self.pieces), "distinct-pieces")

    def wanted(self) -> DataFrame:
        """Return the ``SPAN_COLUMNS`` of pieces that may partially match others, with their anchor as ``tag``."""
        anchor_counts = self.distinct.groupBy("anchor").agg(
            F.sum("sightings").alias("total")
        )
        candidates = skew_join(
            self.distinct,
            anchor_counts.filter(col("total") > 1),
            ["anchor"],
            "left_semi",
        )
        return candidates.select(*SPAN_COLUMNS, col("anchor").alias("tag"))

    def duplicates(self, texts: DataFrame) -> DataFrame:
        """Return the ``SPAN_COLUMNS`` of later occurrences of pieces, and of passages in the candidates' ``text``."""
        length = self.length
        span = struct(*SPAN_COLUMNS)

        def extract_partition_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _extract_passages(batch, length) for batch in iter_text_slices(batches)
            )

        piece_matches = skew_join(
            self.pieces,
            self.distinct.select(*CONTENT_KEY, span.alias("first")),
            CONTENT_KEY,
        )
        passages = texts.mapInArrow(extract_partition_passages, _PASSAGES_SCHEMA)
        first_occurrences = passages.groupBy("tag", "passage").agg(
            F.min(span).alias("first")
        )
        # Avoid a broadcast join: Spark estimates size from the stored texts, but the passages are much larger.
        passage_matches = skew_join(
            passages, first_occurrences.hint("merge"), ["tag", "passage"]
        )
        all_matches = piece_matches.select(*SPAN_COLUMNS, "first").union(
            passage_matches.select(*SPAN_COLUMNS, "first")
        )
        return all_matches.filter(span != col("first")).select(*SPAN_COLUMNS)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and record their [start, end) UTF-8 byte ranges in ``removed``.

    Lines of at least ``min_words`` words match if the Jaccard similarity of their shingles is at least ``threshold``.
    A pair at the threshold is found with probability ``recall``, and more similar pairs with higher probability. The
    first line of each connected component is kept, ordered by id (nulls last) and then position. Any ``min_words``
    consecutive words are also removed if they occur earlier. Matching ignores ASCII case and the amount of whitespace.

    All rows are returned, even if all their text is removed. Null, empty and short texts are unchanged. Rows with the
    same id and text count as one document and get the same result. ``block_size`` limits the work per task without
    losing any matches.
    """
    corpus = to_keyed_corpus(docs).withColumn("has_text", isnotnull("row.text"))
    paragraph_finder = DuplicateParagraphFinder(
        corpus, min_words, shingle_words, threshold, recall, block_size
    )
    passage_finder = DuplicatePassageFinder(corpus, min_words)
    candidates = paragraph_finder.wanted().withColumn("is_paragraph", lit(True))
    candidates = candidates.unionByName(
        passage_finder.wanted().withColumn("is_paragraph", lit(False))
    )
    texts = stored(excerpts(corpus, candidates), "excerpts")
    is_paragraph = col("is_paragraph")
    spans = paragraph_finder.duplicates(texts.filter(is_paragraph)).union(
        passage_finder.duplicates(texts.filter(~is_paragraph))
    )
    text = when(col("has_text"), col("kept").cast("string"))
    return from_keyed_corpus(
        remove_spans(corpus, stored(spans, "duplicate-spans")),
        text=text,
        removed=col("removed"),
    )

"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the k smallest distinct hashes of a text's shingles. The sketch of a union is the
k smallest hashes across the input sketches, so parts of a document or corpus can be sketched separately and merged.
A sketch with fewer than k values contains every shingle. Sketches must use the same k to be merged or compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from vitrine.functions.matrices import to_list_array
from vitrine.llm.corpus import make_text_udf
from vitrine.llm.texts import TextBuffer, find_run_starts

# Estimates have a standard error of about 1 / sqrt(k) or less.
SKETCH_SIZE = 128

_HASH_RANGE = float(1 << 63)


def _compute_sketches(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    sketches = []
    for hashes in TextBuffer.of(texts).lowered().words().shingles(shingle_words):
        sorted_hashes = np.sort(hashes >> 1)
        sketches.append(sorted_hashes[find_run_starts(sorted_hashes)[:k]])
    return to_list_array(
        np.concatenate(sketches).view(np.int64),
        np.array([len(sketch) for sketch in sketches]),
    )


def bottom_k_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k sketch of the ASCII-lowercased text, without truncating it.

    A text with fewer than ``shingle_words`` words is one shingle. Null or blank texts have an empty sketch.
    """
    return make_text_udf(
        lambda texts: _compute_sketches(texts, k, shingle_words), "array<bigint>"
    )(text)


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two shingle sets.

    Merging chunks of a text reproduces its full sketch exactly if the chunks overlap by ``shingle_words - 1`` words.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one per group, for groups of any size. Null keys form a group; null sketches are ignored."""
    hashes = df.select(
        struct(*keys).alias("group"), explode_outer(sketch_col).alias("hash")
    ).distinct()
    # Spark applies the limit within each task before the shuffle, so each task shuffles at most k rows per group.
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(col("place") <= k)
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", col("merged").alias(sketch_col))


def _count_comparable_hashes(
    sketch: Column | str, other: Column | str, k: int
) -> Column:
    """Count hashes in ``sketch`` up to the k-th hash of ``other`` (if any), beyond which membership is unknown."""
    max_hash = coalesce(get(other, k - 1), lit((1 << 63) - 1))
    return size(F.filter(sketch, lambda value: value <= max_hash))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return when(denominator == 0, 1.0).otherwise(numerator / denominator)


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets: 1 if both are empty, null if either sketch is null."""
    overlap = size(array_intersect(left, right))
    return _safe_ratio(
        overlap,
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - overlap,
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``; 1 if ``query`` is empty.

    Returns null if either sketch is null, or if ``reference`` is so much larger that no ``query`` hash is comparable.
    """
    estimate = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when((size(query) == 0) & isnotnull(reference), 1.0).otherwise(estimate)


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return the distinct shingle count: exact below k, otherwise an unbiased estimate from the k-th hash."""
    estimate = (k - 1) * _HASH_RANGE / (get(sketch, k - 1) + 1.0)
    return coalesce(estimate, array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a single string, with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )

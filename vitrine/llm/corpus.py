"""Helpers for reading a corpus, working with document keys and byte spans, and persisting intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from vitrine.llm.texts import SLICE_BYTES, byte_sizes, slice_by_size
from vitrine.operators.skew import skew_join
from vitrine.runtime import configure, new_shared_path
from vitrine.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Key columns for a document and for a span of its UTF-8 bytes. Their sort order also defines the "first" occurrence.
DOC_KEY = ["doc_id", "variant"]
SPAN_COLUMNS = [*DOC_KEY, "start", "end"]

_MAX_DOC_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, with Arrow batches small enough for rows that hold whole documents."""
    return configure(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate table to shared storage as Parquet and read it back.

    Downstream steps then read only the columns they need and survive executor loss. The table's shuffle files are
    cleaned up immediately, so local disks hold shuffle data for only one step at a time.
    """
    spark = df.sparkSession
    path = new_shared_path(df.sparkSession, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of about ``slice_bytes`` bytes."""

    def apply(texts):
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_size(byte_sizes(texts), slice_bytes)
            ]
        )

    return arrow_udf(apply, return_type)


def to_keyed_corpus(docs: DataFrame) -> DataFrame:
    """Return each document's ``DOC_KEY``, its ``text`` as non-null bytes, and the whole input ``row`` as a struct.

    The key is never null and distinguishes different texts with the same id. Rows with a null id sort last, and
    rows with the same id and text are treated as one document.
    """
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc_id"),
        xxhash64("doc_id", "text").alias("variant"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
        struct("*").alias("row"),
    )


def from_keyed_corpus(corpus: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input rows of a keyed corpus, adding or replacing the given columns."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return corpus.select(row.alias("row")).select("row.*")


def excerpts(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's bytes as ``text``. Duplicate document rows in the corpus do not duplicate the output.

    Spans are grouped before the join, so a document is shuffled once regardless of how many spans it has.
    """
    non_key_cols = [name for name in spans.columns if name not in DOC_KEY]
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_list(struct(*non_key_cols)).alias("ranges")
    )
    span_texts = _extract_byte_ranges(col("ranges.start"), col("ranges.end"))
    spans_with_text = zip_with(
        "ranges", span_texts, lambda span, text: span.withField("text", text)
    )
    joined = skew_join(corpus.select(*DOC_KEY, "text"), spans_by_doc, DOC_KEY).select(
        *DOC_KEY, spans_with_text.alias("ranges")
    )
    return joined.dropDuplicates(DOC_KEY).select(*DOC_KEY, inline("ranges"))


def remove_spans(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed``, the merged byte ranges covered by ``spans``, and ``kept``, the remaining bytes."""
    gap_starts = array_prepend("removed.end", lit(0))
    gap_ends = array_append("removed.start", length("text"))
    gaps = _extract_byte_ranges(gap_starts, gap_ends).cast("array<string>")
    remaining_bytes = coalesce(array_join(gaps, "").cast("binary"), "text")
    docs_with_spans = skew_join(corpus, _merge_spans(spans), DOC_KEY, "left")
    return docs_with_spans.withColumns(
        {"kept": remaining_bytes, "removed": coalesce("removed", array())}
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``removed``, deduplicating before the shuffle.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    bounds = spans_by_doc.select(
        *DOC_KEY,
        sort_array("spans.start").alias("starts"),
        sort_array("spans.end").alias("ends"),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    merged_spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return bounds.select(*DOC_KEY, merged_spans.alias("removed"))


def _extract_byte_ranges(starts: Column, ends: Column) -> Column:
    """Return an array with the bytes of ``text`` in each [start, end) range."""

    def slice_ranges(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    # Spark copies a binary column on every read, so bind it to a lambda variable once for all ranges.
    return transform(array("text"), slice_ranges)[0]

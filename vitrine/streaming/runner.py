"""File stream sources and the micro-batch sink shared by all streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.runtime import materialize, get_shuffle_partitions
from vitrine.sources import files
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import SCHEMAS, read_table, table_path

# Approximate minimum file size when splitting a backfill batch, to avoid writing many small files.
MIN_FILE_BYTES = 4 << 20

_BACKFILL_MARKER = "_backfilled"


class LiveTable(Protocol):
    """A stored table maintained by a streaming query."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using a source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def backfill_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: OutputFolder,
    num_batches: int,
) -> DataFrame:
    """Copy a source table to the output folder's inbox, range-partitioned by time, and stream it from there.

    The copy is skipped if the inbox already has a backfill completion marker.
    """
    source_df = read_table(spark, data_dir, table_name)
    inbox = f"{output.path}/inbox"
    batch_bytes = files.size(spark, table_path(data_dir, table_name)) / num_batches
    files_per_batch = min(
        1 + int(batch_bytes / MIN_FILE_BYTES), get_shuffle_partitions(spark)
    )
    if not files.exists(spark, f"{inbox}/{_BACKFILL_MARKER}"):
        range_keys = [
            *[name for name, dtype in source_df.dtypes if dtype == "timestamp"],
            F.hash(*source_df.columns),
        ]
        source_df.repartitionByRange(
            num_batches * files_per_batch, *range_keys
        ).write.mode("append").parquet(inbox)
        files.write_text(spark, f"{inbox}/{_BACKFILL_MARKER}", table_name)
    return read_file_stream(spark, inbox, table_name, files_per_batch)


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    output: OutputFolder,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, batch_name)`` for each micro-batch, checkpointing to the output folder.

    With a trigger ``interval`` such as '1 minute' the query keeps running; otherwise it stops after processing all
    available data. On restart Spark replays the unfinished batch under the same name, so tables can detect the replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(materialize(batch_df), f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=f"{output.path}/progress")

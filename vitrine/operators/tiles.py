"""Block nested loop join of two large tables, without replicating either on disk for each partition of the other.

Each task buffers one bounded group of the first table and streams one bounded shard of the second. Rows are serialized
into packs of a few megabytes, so Spark joins packs instead of individual rows and reads each from where it is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from vitrine.runtime import materialize

PACK_BYTES = 4_000_000
# Minimum group size when groups are shrunk below their limit to use all cores.
SMALL_GROUP_SIZE = 1024
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

# Takes a group and the packs of a shard, and returns the result rows.
TileTask = Callable[[pa.Table, Iterator[pa.Table]], pa.Table]


def _packs(
    batches: Iterator[pa.RecordBatch], close: bool = False
) -> Iterator[pa.RecordBatch]:
    """Serialize batches into Arrow IPC streams. With ``close``, append a null sentinel after the last one."""
    has_rows = False
    for batch in filter(len, batches):
        rows_per_pack = ceil(len(batch) / ceil(batch.nbytes / PACK_BYTES))
        has_rows = True
        for start in range(0, len(batch), rows_per_pack):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch[start : start + rows_per_pack])
            yield pa.record_batch(
                {"pack": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
            )
    if close and has_rows:
        yield pa.record_batch({"pack": pa.nulls(1, pa.binary())})


def materialize_packs(rows: DataFrame) -> DataFrame:
    """Materialize rows as packs for ``apply_in_tiles`` to stream, preserving partitioning and order."""
    return materialize(rows.mapInArrow(_packs, "pack binary"))


def compute_group_count(rows: DataFrame, num_keys: int, max_size: int) -> int:
    """Return a group count for ``num_keys`` keys, with at most about ``max_size`` per group, balanced across cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_groups = ceil(num_keys / max_size)
    return (
        cores * ceil(min_groups / cores)
        if min_groups > cores
        else max(1, min_groups, min(cores, num_keys // SMALL_GROUP_SIZE))
    )


def apply_in_tiles(
    rows: DataFrame,
    key: str,
    num_groups: int,
    packs: DataFrame,
    num_shards: int,
    task: TileTask,
    schema: str,
) -> DataFrame:
    """Partition ``rows`` into groups by ``key`` and call ``task`` on each group with each shard of ``packs``.

    Uses ``num_shards`` shards, or more if there are too few groups to use all cores.
    """
    num_shards = max(
        num_shards, rows.sparkSession.sparkContext.defaultParallelism // num_groups, 1
    )
    buffered = (
        rows.repartition(num_groups, key)
        .mapInArrow(partial(_packs, close=True), "pack binary")
        .toDF("held")
    )
    streamed = packs.coalesce(num_shards).withColumn(
        "is_first", monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    )
    # A shard's first pack joins to the whole group, loading it into the task; later packs match only its null sentinel.
    pairs = streamed.hint("shuffle_replicate_nl").join(
        buffered, col("is_first") | col("held").isNull()
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        records = (
            record
            for batch in batches
            for record in zip(batch["is_held"].to_pylist(), batch["pack"])
        )
        for run_index, (is_buffered, run_records) in enumerate(
            groupby(records, lambda record: record[0])
        ):
            if is_buffered != (run_index == 0):
                raise RuntimeError("a tile must get its whole group before its shard")
            tables = (
                pa.ipc.open_stream(pack.as_py()).read_all() for _, pack in run_records
            )
            if is_buffered:
                group = pa.concat_tables(tables)
            else:
                yield from task(group, tables).to_batches()

    tagged_packs = pairs.select(
        col("held").isNotNull().alias("is_held"), coalesce("held", "pack").alias("pack")
    )
    return tagged_packs.mapInArrow(process_tile, schema)

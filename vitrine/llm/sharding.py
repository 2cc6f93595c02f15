"""Shuffles a corpus into equal shards using the two-pass external shuffle of Rao (1961) and Sandelius (1962).

The first pass distributes rows uniformly into buckets that fit in memory. The second shuffles each bucket with
Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of all rows, which is split into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from vitrine.functions.draws import DEFAULT_SEED, random_key
from vitrine.llm.corpus import from_keyed_corpus
from vitrine.llm.texts import mix64
from vitrine.operators.skew import (
    replicate_rows,
    get_distinct_keys,
    skew_join,
    with_row_number,
    with_running_total,
)
from vitrine.runtime import materialize_with_metrics
from vitrine.sources import files

BUCKET_BYTES = 16 << 20
# Estimated memory overhead per row, excluding its text.
ROW_BYTES = 128


def fisher_yates(count: int, seed: str) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``, deterministic for a given seed."""
    indices = np.arange(count, dtype=np.uint64)
    swap_indices = (
        mix64(indices + xxhash.xxh64_intdigest(seed)) % (indices + 1)
    ).tolist()
    order = list(range(count))
    for i in reversed(range(count)):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return order


def _rekey_duplicates(
    df: DataFrame, key_counts: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Give (draw, row) rows that share a ``draw`` key new random keys, based on their row number within that key.

    Returns all rows, and a separate DataFrame of just their keys. Only duplicates are sorted for numbering.
    """
    copies = col("copies")
    new_key = random_key(seed, "repeat", "draw", "copy").alias("draw")
    duplicate_keys = get_distinct_keys(key_counts.filter(copies > 1), "draw")
    duplicates = skew_join(df, duplicate_keys, ["draw"], "left_semi").withColumn(
        "tie", xxhash64(col("row").cast("string"))
    )
    duplicates = with_row_number(duplicates, ["draw"], ["tie"], "copy").select(
        new_key, "row"
    )
    replacement_keys = replicate_rows(
        key_counts.filter(copies > 1), ["draw"], copies, "copy"
    ).select(new_key)
    unique_rows = skew_join(df, duplicate_keys, ["draw"], "left_anti")
    return unique_rows.union(duplicates), key_counts.filter(copies == 1).select(
        "draw"
    ).union(replacement_keys)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both 0-based. Shard sizes differ by at most one row.

    The order depends only on the rows and parameters, not on the input's physical layout. Every row gets a unique
    slot, including duplicates and rows with nulls. Duplicates, such as multiple epochs in a data mix, are bucketed
    independently, so they cannot cause bucket skew.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    shuffle_key = random_key(seed, "scatter", "doc_id", "text").alias("draw")
    row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    keys = docs.groupBy(shuffle_key).agg(
        F.count("*").alias("copies"), F.sum(row_size).alias("size")
    )
    keys, totals = materialize_with_metrics(
        keys, distinct=F.count("*"), count=F.sum("copies"), bytes=F.sum("size")
    )
    keyed_docs = docs.select(shuffle_key, struct("*").alias("row"))
    row_count = totals["count"] or 0
    if totals["distinct"] < row_count:
        keyed_docs, keys = _rekey_duplicates(keyed_docs, keys, seed)
    bucket = pmod("draw", lit(1 + (totals["bytes"] or 0) // bucket_bytes)).alias(
        "bucket"
    )
    bucket_ends = with_running_total(
        keys.groupBy(bucket).count(), [], ["bucket"], col("count"), "end"
    )
    shard_starts = np.array(
        [row_count * shard // num_shards for shard in range(num_shards)]
    )

    def shuffle_bucket(rows: pa.Table, bucket_stats: pa.Table) -> pa.Table:
        (stats,) = bucket_stats.to_pylist()
        order = np.argsort(rows["draw"].to_numpy())[
            fisher_yates(len(rows), f"{seed}:{stats['bucket']}")
        ]
        positions = np.arange(stats["end"] - stats["count"], stats["end"])
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        slot = positions - shard_starts[shard]
        return pa.table(
            {
                "row": rows["row"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    bucketed = keyed_docs.select("draw", "row", bucket)
    schema = bucketed.select("row").schema.add("shard", "integer").add("slot", "long")
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_ends.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return from_keyed_corpus(shuffled, shard=col("shard"), slot=col("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write shuffled rows to new ``<path>/shard=N`` partitions, each file sorted by slot, and read them back."""
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(
        files.escape_glob(path)
    )

"""Weighted sums and means of vectors per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vitrine.functions.matrices import to_list_array
from vitrine.operators.skew import repartition_for_compute


def _aggregate_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Aggregate a batch to one row per key with its total weight and weighted mean vector."""
    batch = batch.sort_by([(key, "ascending") for key in keys])
    is_group_start = np.arange(len(batch)) == 0
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    group_ids = np.cumsum(is_group_start) - 1
    weights = batch["weight"].to_numpy()
    total_weights = np.bincount(group_ids, weights)

    # Vector length can vary between keys, so values are summed into one flat array.
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    group_dims = lengths[is_group_start]
    values = pc.list_flatten(batch["vector"]).to_numpy(zero_copy_only=False)
    output_indices = np.arange(len(values)) + np.repeat(
        np.cumsum(group_dims)[group_ids] - np.cumsum(lengths), lengths
    )
    means = np.bincount(
        output_indices, values * np.repeat(weights, lengths)
    ) / np.repeat(total_weights, group_dims)
    group_keys = batch.select(list(keys)).filter(is_group_start)
    return pa.record_batch(
        [*group_keys.columns, total_weights, to_list_array(means, group_dims)],
        names=[*keys, "weight", "vector"],
    )


def _aggregate_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch, buffering its last group in case that group spans a batch boundary."""
    pending_group = None
    for batch in filter(len, batches):
        aggregated = _aggregate_batch(batch, keys)
        if pending_group is not None:
            aggregated = _aggregate_batch(
                pa.concat_batches([pending_group, aggregated]), keys
            )
        yield aggregated[:-1]
        pending_group = aggregated.take([len(aggregated) - 1])
    if pending_group is not None:
        yield pending_group


def mean_pool_vectors(
    df: DataFrame, keys: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute the total ``weight`` and weighted mean ``vector`` per non-null key, in double precision.

    Weights must be positive and default to 1 if the column is absent. Rows are partially aggregated before the
    shuffle and streamed after it, so groups can be any size. Set ``small_groups`` to skip the map-side aggregation
    when it would not reduce the row count.
    """
    weight = col("weight") if "weight" in df.columns else lit(1)
    df = df.select(*keys, weight.cast("double").alias("weight"), "vector")
    schema = (
        df.select(*keys).schema.add("weight", "double").toDDL()
        + ", vector array<double>"
    )
    aggregate_partition = partial(_aggregate_batches, keys=list(keys))
    if not small_groups:
        df = df.mapInArrow(aggregate_partition, schema)
    return (
        repartition_for_compute(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(aggregate_partition, schema)
    )

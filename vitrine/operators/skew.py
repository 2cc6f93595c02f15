"""Skew-resistant joins, running totals and row expansion for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_divide,
)

from vitrine.runtime import materialize_with_count, materialize, get_shuffle_partitions

# Maximum number of keys to broadcast.
BROADCAST_KEYS = 1_000_000
# Maximum number of rows in a group that is sorted by a single task.
LARGE_GROUP = 100_000
# Maximum number of rows per expansion chunk. Longer expansions are split into chunks and shuffled across tasks.
EXPANSION_PIECE = 1024

Order = Sequence[Column | str]


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A table just
    aggregated by the join key would skip that shuffle and leave the hot key in one task, so its key is wrapped in a
    no-op expression that hides its partitioning from the planner. Tables that turn out small are still broadcast.
    """
    return rows.join(
        lookup.withColumns({key: coalesce(key, key) for key in keys}), list(keys), how
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    materialized, count = materialize_with_count(keys)
    return broadcast(materialized) if count <= BROADCAST_KEYS else materialized


def get_distinct_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys of ``rows`` for filtering a large table, with a broadcast hint if there are few."""
    return _broadcast_if_small(rows.select(*keys).distinct())


def assign_surrogate_keys(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``get_distinct_keys``, but add an arbitrary unique integer ``name`` to replace a long key in shuffles."""
    return _broadcast_if_small(
        rows.select(key).distinct().withColumn(name, monotonically_increasing_id())
    )


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive relative to its input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def replicate_rows(
    rows: DataFrame, keys: Sequence[str], count: Column, name: str
) -> DataFrame:
    """Replicate each row with ``name`` numbered from 1 to ``count``, distributing large expansions across tasks."""
    start, end = col("_start"), col("_end")
    to_replicate = rows.withColumn("_end", count.cast("bigint")).filter(end > 0)
    chunks = to_replicate.withColumn(
        "_start", explode(sequence(lit(1), end, lit(EXPANSION_PIECE)))
    )
    replica_index = explode(sequence(start, least(end, start + (EXPANSION_PIECE - 1))))
    return repartition_for_compute(chunks, *keys, "_start").select(
        *rows.columns, replica_index.alias(name)
    )


def _running_total_by_window(
    rows: DataFrame, keys: Sequence[str], order: Order, amount: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_running": F.sum(amount).over(running_frame),
            "_total": F.sum(amount).over(full_frame),
        }
    )


def _running_total_by_range(
    rows: DataFrame, keys: Sequence[str], order: Order, amount: Column
) -> DataFrame:
    # Use the input partition id as the last sort key so that even identical rows are spread over several ranges.
    repartitioned = rows.withColumn("_range", spark_partition_id()).repartitionByRange(
        *keys, *order, "_range"
    )
    ranged = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    range_sums = _running_total_by_window(
        ranged.groupBy(*range_keys).agg(F.sum(amount).alias("_sum")),
        keys,
        ["_range"],
        col("_sum"),
    )
    offsets = range_sums.select(
        *range_keys, (col("_running") - col("_sum")).alias("_before"), "_total"
    )
    local_totals = (
        _running_total_by_window(ranged, range_keys, order, amount)
        .drop("_total")
        .join(offsets, range_keys)
    )
    return local_totals.withColumn("_running", col("_before") + col("_running")).drop(
        "_range", "_before"
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    amount: Column,
    name: str,
    total_name: str | None = None,
) -> DataFrame:
    """Add the per-group running total of ``amount`` as ``name``, and optionally the group total as ``total_name``.

    A window sorts a whole group in one task, so only small groups use one directly. Large groups are range
    partitioned, summed within each range, and offset by the totals of the preceding ranges. Keys must not be null.
    """
    group_keys = list(keys) or ["_all"]
    df, count = materialize_with_count(
        rows if keys else rows.withColumn("_all", lit(0))
    )
    hot_results = []
    if count > LARGE_GROUP:
        hot_keys = get_distinct_keys(
            df.groupBy(*group_keys).count().filter(col("count") > LARGE_GROUP),
            *group_keys,
        )
        if not hot_keys.isEmpty():
            hot_results.append(
                _running_total_by_range(
                    df.join(hot_keys, group_keys, "left_semi"),
                    group_keys,
                    order,
                    amount,
                )
            )
            df = df.join(hot_keys, group_keys, "left_anti")
    with_totals = reduce(
        DataFrame.unionByName,
        hot_results,
        _running_total_by_window(df, group_keys, order, amount),
    )
    total_cols = [
        col(column).alias(alias)
        for column, alias in (("_running", name), ("_total", total_name))
        if alias
    ]
    return with_totals.select(*rows.columns, *total_cols)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``size`` optionally names a group row count column."""
    return with_running_total(rows, keys, order, lit(1), name, size)


def with_group_share(
    rows: DataFrame, keys: Sequence[str], amount_col: str, name: str
) -> DataFrame:
    """Add each row's ``amount_col`` as a fraction of its group total."""
    totals = rows.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    return skew_join(rows, totals, keys).select(
        *rows.columns, try_divide(amount_col, "_total").alias(name)
    )

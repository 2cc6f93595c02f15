"""Interaction counts over time periods. Times and periods are in seconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from vitrine.functions.times import (
    DAY,
    epoch_seconds_to_date,
    floor_to_multiple,
    utc_date,
)
from vitrine.operators.interactions import count_interactions
from vitrine.operators.ranking import top_k
from vitrine.operators.requests import MAX_PERIOD
from vitrine.operators.skew import repartition_for_compute, skew_join
from vitrine.runtime import materialize, get_shuffle_partitions

# Number of requested periods that are fully ranked to prune candidate assets for the others.
ANCHOR_PERIODS = 32
# Maximum number of rows per task after exploding interactions over their nightly run dates.
NIGHTS_PER_TASK = 1_000_000


def get_most_used_assets(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` assets by ``interaction_count`` per key, breaking ties by smaller id."""
    return top_k(counts, keys, [desc("interaction_count"), "asset_id"], k)


def _total(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("interaction_count").alias("interaction_count")
    )


def get_latest_event_time(interactions: DataFrame) -> int:
    """Return the latest event time, used as the log's current time, or 0 if no interaction has one."""
    return interactions.agg(F.max("event_time")).first()[0] or 0


def filter_by_period(interactions: DataFrame, now: int, period: int) -> DataFrame:
    """Return interactions from ``now - period`` to ``now``, both inclusive."""
    return interactions.filter(col("event_time").between(now - period, now))


def top_assets_per_period(
    interactions: DataFrame,
    periods: DataFrame,
    now: int,
    k: int,
    num_anchors: int = ANCHOR_PERIODS,
) -> DataFrame:
    """Return the ``k`` most used assets for each ``time_period`` ending at ``now``, in one pass over the interactions.

    With periods indexed from shortest to longest, an asset's count is a non-decreasing step function of the index. A
    few anchor periods are fully ranked. The k-th entry can only improve as periods grow, so a step that ranks below
    it at the preceding anchor cannot reach the top k and is pruned before being exploded over its periods.
    """
    # Periods are whole seconds up to MAX_PERIOD, which bounds the number of distinct values collected.
    valid_periods = (
        periods.select("time_period")
        .filter(col("time_period").between(0, MAX_PERIOD))
        .distinct()
    )
    lengths = np.sort(valid_periods.toArrow()["time_period"].to_numpy())
    longest_period = int(lengths.max(initial=-1))
    stride = max(1, ceil(len(lengths) / num_anchors))

    @arrow_udf("int")
    def find_first_period_index(times: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(lengths, now - times.to_numpy()), pa.int32())

    recent_counts = count_interactions(
        filter_by_period(interactions, now, longest_period), "asset_id", "event_time"
    )
    asset_window = Window.partitionBy("asset_id").orderBy("first")
    first = col("first")
    last = col("last")
    anchor = col("anchor")
    steps = _total(
        recent_counts.withColumn("first", find_first_period_index("event_time")),
        "asset_id",
        "first",
    ).select(
        "asset_id",
        "first",
        (lead("first", 1, len(lengths)).over(asset_window) - 1).alias("last"),
        F.sum("interaction_count").over(asset_window).alias("interaction_count"),
    )
    spans = materialize(steps).withColumn(
        "anchor", explode(sequence(floor_to_multiple(first, stride), last, lit(stride)))
    )

    sort_key = struct((-col("interaction_count")).alias("count"), "asset_id")
    kth_assets = get_most_used_assets(
        spans.filter(first <= anchor), ["anchor"], k
    ).filter(col("rank") == k)
    thresholds = broadcast(kth_assets.select("anchor", sort_key.alias("bar")))
    candidates = spans.join(thresholds, "anchor", "left").filter(
        col("bar").isNull() | (sort_key <= col("bar"))
    )
    period_index = explode(
        sequence(greatest(first, anchor), least(last, anchor + (stride - 1)))
    )
    ranked = get_most_used_assets(
        candidates.select(
            "asset_id", "interaction_count", period_index.alias("number")
        ),
        ["number"],
        k,
    )
    period_lookup = pa.table(
        {"number": np.arange(len(lengths), dtype=np.int32), "time_period": lengths}
    )
    with_periods = skew_join(
        ranked, periods.sparkSession.createDataFrame(period_lookup), ["number"]
    )
    return with_periods.select("time_period", "rank", "asset_id", "interaction_count")


def window_starts(time: Column, period: int, slide: int) -> Column:
    """Return the starts of the half-open sliding windows containing ``time``. ``slide`` must divide ``period``."""
    if period % slide:
        raise ValueError(
            f"a period of {period} s is no multiple of its slide of {slide} s"
        )
    latest_start = floor_to_multiple(time, slide)
    return sequence(
        latest_start - (period - slide), latest_start, lit(slide).cast("bigint")
    )


def sum_slots_into_windows(
    slot_counts: DataFrame, period: int, slide: int
) -> DataFrame:
    """Aggregate counts per asset and ``slot_start`` into sliding windows.

    A slot's count is added at its first window and subtracted after its last, so one row per slot is shuffled however
    many windows overlap. The number of slots per asset is bounded by the log's time span, regardless of traffic.
    """
    starts = window_starts(col("slot_start"), period, slide)
    count = col("interaction_count")
    increment = struct(array_min(starts).alias("since"), count)
    decrement = struct(
        (array_max(starts) + slide).alias("since"), (-count).alias("interaction_count")
    )
    deltas = repartition_for_compute(slot_counts, "asset_id").select(
        "asset_id", inline(array(increment, decrement))
    )
    asset_window = Window.partitionBy("asset_id").orderBy("since")
    running_counts = _total(deltas, "asset_id", "since").withColumns(
        {
            "until": lead("since").over(asset_window) - slide,
            "interaction_count": F.sum(count).over(asset_window),
        }
    )
    window_start = explode(sequence("since", "until", lit(slide))).alias("window_start")
    return running_counts.filter(count > 0).select(window_start, "asset_id", count)


def compute_sliding_counts(
    interactions: DataFrame, slides: Mapping[int, int]
) -> DataFrame:
    """Count interactions per asset and window for each ``period: slide`` entry, using shared per-slot counts."""
    slotted = interactions.withColumn(
        "slot_start", floor_to_multiple(col("event_time"), gcd(*slides.values()))
    )
    slot_counts = count_interactions(slotted, "asset_id", "slot_start")
    series = [
        sum_slots_into_windows(slot_counts, period, slide).select(
            lit(period).alias("period_seconds"), "*"
        )
        for period, slide in slides.items()
    ]
    return reduce(DataFrame.union, series)


def compute_nightly_counts(
    interactions: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Count interactions per ``run_date``, whole-day period and asset, using data logged by the end of that date."""
    if any(period <= 0 or period % DAY for period in periods):
        raise ValueError(f"nightly periods must be whole days: {periods}")
    date_cols = {
        "event_date": epoch_seconds_to_date(col("event_time")),
        "log_date": utc_date("logged_at"),
    }
    max_exploded_rows = interactions.count() * sum(periods) / DAY
    num_partitions = max(
        get_shuffle_partitions(interactions.sparkSession),
        ceil(max_exploded_rows / NIGHTS_PER_TASK),
    )
    with_dates = interactions.withColumns(date_cols).repartition(
        num_partitions, "interaction_id"
    )
    # Repartition by asset before exploding so that the nightly rows are aggregated without a shuffle.
    daily_counts = count_interactions(with_dates, "asset_id", *date_cols).repartition(
        num_partitions, "asset_id"
    )
    first_run_date = greatest(*date_cols)
    last_run_date = date_add(
        "event_date", (col("period_seconds") / DAY).cast("int") - 1
    )
    period_counts = daily_counts.withColumn(
        "period_seconds", explode(lit(list(periods)))
    ).filter(first_run_date <= last_run_date)
    nightly_counts = period_counts.withColumn(
        "run_date", explode(sequence(first_run_date, last_run_date))
    )
    return _total(nightly_counts, "run_date", "period_seconds", "asset_id")

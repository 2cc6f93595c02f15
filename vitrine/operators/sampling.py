"""Uniform sampling from a catalogue without a cross join against users or requests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from vitrine.functions.draws import DEFAULT_SEED, random_below, random_key
from vitrine.functions.matrices import to_matrix, to_vectors
from vitrine.operators.ranking import top_k
from vitrine.operators.requests import MAX_K
from vitrine.operators.skew import (
    get_distinct_keys,
    skew_join,
    with_row_number,
    with_running_total,
)
from vitrine.runtime import materialize_with_count, materialize

# Maximum number of seen items per user to collect into a single array.
SHORT_HISTORY = 2048
# Maximum catalogue size to broadcast when mapping sampled slots to item IDs.
MAX_BROADCAST_SLOTS = 1_000_000


def index_catalog(items: DataFrame, item_col: str) -> tuple[DataFrame, int]:
    """Return the items with a 1-based ``slot`` index, along with the item count."""
    return materialize_with_count(
        with_row_number(items.select(item_col), [], [item_col], "slot")
    )


def _serialize_histories(histories: pa.Array) -> pa.Array:
    """Serialize each slot list to a binary value so Spark copies it in bulk rather than element by element."""
    return pa.array(
        [slots.tobytes() for slots in histories.to_numpy(zero_copy_only=False)],
        pa.binary(),
    )


def _unseen_slots(
    slot_dtype: type, sample_indices: pa.Array, histories: pa.Array
) -> pa.Array:
    """Map each 0-based sample index j to the j-th slot absent from that row's sorted history."""
    indices = to_matrix(sample_indices, np.int64)
    encoded = histories.dictionary_encode(null_encoding="encode")
    unique_histories = encoded.dictionary.fill_null(b"")
    history_ids = encoded.indices.to_numpy()[:, None]
    seen = np.frombuffer(b"".join(unique_histories.to_pylist()), slot_dtype).astype(
        np.int64
    )
    lengths = (
        pc.binary_length(unique_histories).to_numpy() // np.dtype(slot_dtype).itemsize
    )
    starts = np.cumsum(lengths) - lengths
    # Offset the histories into disjoint ranges so they can all be binary-searched in one sorted array.
    offsets = np.arange(len(unique_histories)) * (
        1 + max(indices.max(initial=0), seen.max(initial=0))
    )
    unseen_before = (
        seen - np.arange(1, len(seen) + 1) + np.repeat(starts + offsets, lengths)
    )
    return to_vectors(
        indices
        + np.searchsorted(unseen_before, indices + offsets[history_ids], "right")
        - starts[history_ids]
        + 1
    )


def _draw_random_indices(
    positives: DataFrame, unseen_count: Column, num_samples: int, seed: int
) -> Column:
    return array(
        *[
            random_below(unseen_count, seed, "negative", *positives.columns, lit(n + 1))
            for n in range(num_samples)
        ]
    )


def _sample_from_lists(
    positives: DataFrame,
    seen: DataFrame,
    catalog_size: int,
    num_samples: int,
    seed: int,
) -> DataFrame:
    sql_type, slot_dtype = (
        ("int", np.int32)
        if catalog_size <= np.iinfo(np.int32).max
        else ("bigint", np.int64)
    )
    seen_lists = seen.groupBy("user_id").agg(
        sort_array(collect_list(col("slot").cast(sql_type))).alias("seen")
    )
    serialized_history = arrow_udf(_serialize_histories, "binary")("seen").alias("seen")
    histories = seen_lists.select(
        "user_id", array_size("seen").alias("seen_count"), serialized_history
    )
    unseen_count = catalog_size - coalesce("seen_count", lit(0)).cast("bigint")

    @arrow_udf("array<bigint>")
    def resolve_unseen_slots(sample_indices: pa.Array, history: pa.Array) -> pa.Array:
        return _unseen_slots(slot_dtype, sample_indices, history)

    slots = resolve_unseen_slots(
        _draw_random_indices(positives, unseen_count, num_samples, seed), "seen"
    )
    eligible_positives = skew_join(positives, histories, ["user_id"], "left").filter(
        unseen_count > 0
    )
    return eligible_positives.select(
        *positives.columns, lit(0).alias("earlier"), slots.alias("slots")
    )


def _sample_by_sorting(
    positives: DataFrame,
    seen: DataFrame,
    catalog_size: int,
    num_samples: int,
    seed: int,
) -> DataFrame:
    unseen_count = catalog_size - col("seen")
    eligible_positives = skew_join(
        positives, seen.groupBy("user_id").agg(count("*").alias("seen")), ["user_id"]
    ).filter(unseen_count > 0)
    sample_indices = posexplode(
        _draw_random_indices(positives, unseen_count, num_samples, seed)
    ).alias("earlier", "unseen_before")
    ranked_seen = with_row_number(seen, ["user_id"], ["slot"], "seen_so_far")
    seen_markers = ranked_seen.select(
        "user_id", (col("slot") - col("seen_so_far")).alias("unseen_before")
    )
    merged = eligible_positives.select(*positives.columns, sample_indices).unionByName(
        seen_markers, allowMissingColumns=True
    )
    is_seen_marker = col("earlier").isNull()
    running_totals = with_running_total(
        merged,
        ["user_id"],
        ["unseen_before", "earlier"],
        is_seen_marker.cast("int"),
        "seen_before",
    )
    slots = array(col("unseen_before") + col("seen_before") + 1)
    return running_totals.filter(~is_seen_marker).select(
        *positives.columns, "earlier", slots.alias("slots")
    )


def sample_negatives(
    positives: DataFrame,
    items: DataFrame,
    item_col: str,
    negatives_per_positive: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``draw`` and ``negative_id`` by sampling uniformly, with replacement, from items outside a user's positives.

    ``positives`` and ``items`` must not contain duplicates. Instead of rejection sampling, each draw picks the j-th
    unseen item, whose slot in the indexed catalogue is j plus the number of seen items before it. That count comes
    from a binary search for short histories, while long histories are sorted together with their draws. A user with
    a single unseen item therefore needs no special handling. Sampled slots are materialized in compact form, so the
    result is cheap to reuse.
    """
    catalog, catalog_size = index_catalog(items, item_col)
    catalog = broadcast(catalog) if catalog_size <= MAX_BROADCAST_SLOTS else catalog
    seen = materialize(
        skew_join(positives.select("user_id", item_col), catalog, [item_col])
        .drop(item_col)
        .distinct()
    )
    heavy_users = get_distinct_keys(
        seen.groupBy("user_id").count().filter(col("count") > SHORT_HISTORY), "user_id"
    )
    light_user_dfs = (
        df.join(heavy_users, "user_id", "left_anti").select(*df.columns)
        for df in (positives, seen)
    )
    samples = _sample_from_lists(
        *light_user_dfs, catalog_size, negatives_per_positive, seed
    )
    if not heavy_users.isEmpty():
        heavy_user_dfs = (
            df.join(heavy_users, "user_id", "left_semi").select(*df.columns)
            for df in (positives, seen)
        )
        samples = samples.union(
            _sample_by_sorting(
                *heavy_user_dfs, catalog_size, negatives_per_positive, seed
            )
        )
    sampled_slots = materialize(samples).select(
        *positives.columns, "earlier", posexplode("slots").alias("draw", "slot")
    )
    negatives = skew_join(
        sampled_slots, catalog.withColumnRenamed(item_col, "negative_id"), ["slot"]
    )
    return negatives.select(
        *positives.columns,
        (col("earlier") + col("draw") + 1).alias("draw"),
        "negative_id",
    )


def sample_lists(
    requests: DataFrame, assets: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` distinct assets per request in random order, omitting its ``excluded_items``.

    Each request samples k catalogue slots plus one per exclusion, so enough remain after filtering. Floyd's
    algorithm samples without replacement and needs no retries, however small the catalogue.
    """
    catalog, catalog_size = index_catalog(assets, "asset_id")

    def sample_next_slot(acc: Column, upper_bound: Column) -> Column:
        slot = random_below(upper_bound, seed, "list", "request_id", upper_bound) + 1
        return array_append(
            acc, when(array_contains(acc, slot), upper_bound).otherwise(slot)
        )

    max_slot = lit(max(catalog_size, 1)).cast("bigint")
    upper_bounds = sequence(
        greatest(max_slot - col("k") - size("excluded_items") + 1, lit(1)), max_slot
    )
    slots = explode(
        aggregate(upper_bounds, array().cast("array<bigint>"), sample_next_slot)
    ).alias("slot")
    samples = skew_join(requests.select("request_id", "k", slots), catalog, ["slot"])
    samples = samples.withColumn(
        "draw", random_key(seed, "list order", "request_id", "slot")
    )
    excluded = requests.select(
        "request_id", explode("excluded_items").alias("asset_id")
    )
    allowed = samples.join(excluded, ["request_id", "asset_id"], "left_anti")
    ranked = top_k(allowed, ["request_id"], ["draw"], MAX_K).filter(
        col("rank") <= col("k")
    )
    return ranked.select("request_id", "rank", "asset_id")

"""Top-k dot product search between two vector tables, without materializing the query-item cross join.

A small catalog is broadcast and searched within each query partition. A larger one is clustered into index cells and
materialized once; each task holds a group of queries in memory and streams one shard, scoring only the cells that
each query probes. Exact search probes every cell that score bounds cannot prune; approximate search probes a fixed
number of cells, calibrated by measuring recall on a sample. Queries are partitioned into groups once, and a pre-scan
of their nearest cells provides a minimum score that every shard uses to prune its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from vitrine.functions.matrices import find_indices, to_matrix
from vitrine.operators.cells import CellStats, assign_cells, sample_vectors
from vitrine.operators.ranking import score_desc, top_k
from vitrine.operators.scan import (
    RESULT_COLUMNS,
    MAX_SCORES_PER_BATCH,
    TIE_MARGIN,
    ItemBlock,
    search_blocks,
)
from vitrine.operators.skew import repartition_for_compute, skew_join, with_row_number
from vitrine.operators.tiles import (
    compute_group_count,
    apply_in_tiles,
    materialize_packs,
)
from vitrine.runtime import (
    BroadcastDataclass,
    materialize_with_count,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
)

# Target recall for approximate search jobs.
DEFAULT_RECALL = 0.97
# Minimum number of cells to pre-scan for an initial lower bound on each query's k-th score.
SCOUTED_CELLS = 4
# Up to this many shards, approximate search is cheaper with a full top-k from each shard than with a pre-scan.
UNSCOUTED_SHARDS = 8
CALIBRATION_QUERIES = 512
# Duplicate vectors are pruned before searching once they exceed this fraction of the catalog.
MANY_COPIES = 0.15

# Returns a mask of the cells to probe for a batch of queries.
Probe = Callable[[CellStats, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class SearchLimits:
    """Per-task memory and compute limits. They affect execution but never the results of an exact search.

    A task scores ``shard_items`` items against ``shard_queries`` queries, or fewer queries if their vectors would
    exceed ``held_values`` values or their results ``held_entries`` entries. Smaller query groups get larger shards
    for the same work per task, because each additional shard may return another top-k list per query.
    """

    broadcast_items: int = 100_000
    broadcast_values: int = 24_000_000
    shard_items: int = 262_144
    shard_queries: int = 8_192
    held_values: int = 8_000_000
    held_entries: int = 250_000

    def group_size(self, width: int, k: int) -> int:
        """Return the maximum number of queries a task holds in memory."""
        return max(
            1,
            min(
                self.shard_queries,
                self.held_values // width,
                self.held_entries // max(k, 1),
            ),
        )

    def shard_count(self, items: int, width: int, k: int) -> int:
        """Return the number of shards for a catalog of ``items`` vectors."""
        return ceil(
            items * self.group_size(width, k) / (self.shard_items * self.shard_queries)
        )


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    bonus: DataFrame | None = None,
    recall: float | None = None,
    limits: SearchLimits | None = None,
) -> DataFrame:
    """Return each query's top ``k`` items as (query id, rank, item id, score), breaking ties by smaller item id.

    ``queries`` and ``items`` each have one id column and a finite ``vector``. ``exclude`` lists id pairs to omit.
    ``bonus`` lists distinct, non-excluded pairs with a ``bonus`` column that is added to their score. If ``recall``
    is set, the search is approximate and targets that recall; the returned scores are still exact.
    """
    (query_col,), (item_col,) = (
        set(df.columns) - {"vector"} for df in (queries, items)
    )
    adjustments = None
    for pairs, amount in ((exclude, lit(None)), (bonus, col("bonus"))):
        if pairs is not None:
            normalized = pairs.select(query_col, item_col, amount.cast("double")).toDF(
                "query_id", "item_id", "bonus"
            )
            adjustments = (
                normalized if adjustments is None else adjustments.union(normalized)
            )

    limits = limits or SearchLimits()
    catalog = _VectorCatalog(items.withColumnRenamed(item_col, "item_id"), k, limits)
    if catalog.has_many_copies:
        adjustments = None if adjustments is None else materialize(adjustments)
        catalog = _VectorCatalog(
            _prune_duplicate_vectors(catalog.items, k, adjustments), k, limits
        )
    neighbors = catalog.search(
        queries.withColumnRenamed(query_col, "query_id"), adjustments, recall
    )
    return neighbors.select(*RESULT_COLUMNS).toDF(query_col, "rank", item_col, "score")


def _prune_duplicate_vectors(
    items: DataFrame, k: int, adjustments: DataFrame | None
) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top k.

    Duplicates tie on score and rank in id order, so a query needs at most the first k plus one for each it adjusts.
    """
    hashed = items.select(
        "item_id", struct(xxhash64("vector"), F.hash("vector")).alias("copies")
    )
    numbered = with_row_number(hashed, ["copies"], ["item_id"], "place")
    if adjustments is None:
        retained = numbered.filter(col("place") <= k)
    else:
        per_query = (
            skew_join(adjustments, hashed, ["item_id"])
            .groupBy("copies", "query_id")
            .count()
        )
        with_skips = skew_join(
            numbered,
            per_query.groupBy("copies").agg(F.max("count").alias("skips")),
            ["copies"],
            "left",
        )
        retained = with_skips.filter(
            col("place") <= k + coalesce("skips", lit(0))
        ).select("item_id")
        retained = retained.union(
            adjustments.dropna(subset=["bonus"]).select("item_id").distinct()
        )
    return items.join(retained, "item_id", "left_semi")


def _make_nearest_cells_probe(count: int, margin: float = 0) -> Probe:
    return lambda cells, queries: cells.most_promising(
        to_matrix(queries["vector"]), count, margin
    )


def _probe_cells_above_threshold(
    cells: CellStats, queries: pa.RecordBatch
) -> np.ndarray:
    return cells.able_to_reach(
        to_matrix(queries["vector"]), queries["floor"].fill_null(-np.inf).to_numpy()
    )


def _chunk_queries(
    batches: Iterable[pa.RecordBatch], cell_count: int
) -> Iterator[pa.RecordBatch]:
    """Split query batches into chunks whose query-by-cell score matrix fits in memory."""
    chunk_size = 1 + MAX_SCORES_PER_BATCH // cell_count
    return (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _group_adjustments(adjustments: DataFrame) -> DataFrame:
    """Collect adjustments into one set per query. The catalog must be small, as it bounds the set size."""
    return adjustments.groupBy("query_id").agg(
        collect_set(struct("item_id", "bonus")).alias("adjustments")
    )


def _search_tile(
    cells: BroadcastDataclass[CellStats],
    probe: Probe,
    k: int,
    group: pa.Table,
    shard: Iterator[pa.Table],
) -> pa.Table:
    """Return a shard's top items for a query group. Rows of the group with a non-null item_id are adjustments."""
    is_query = group["item_id"].is_null()
    cell_count = len(cells.value.sizes)
    queries = group.drop_columns(["item_id", "bonus"]).filter(is_query).combine_chunks()
    adjustments = group.select(["query_id", "item_id", "bonus"]).filter(
        group["item_id"].is_valid()
    )
    probe_mask = np.zeros((len(queries), cell_count), bool, order="F")
    start = 0
    for chunk in filter(len, _chunk_queries(queries.to_batches(), cell_count)):
        probe_mask[start : start + len(chunk)] = probe(cells.value, chunk)
        start += len(chunk)
    return search_blocks(queries, adjustments, map(ItemBlock.of, shard), k, probe_mask)


class _VectorCatalog:
    """Materialized (item_id, vector) rows that support top-``k`` search for (query_id, vector) rows."""

    def __init__(self, items: DataFrame, k: int, limits: SearchLimits):
        self._spark = items.sparkSession
        self._k = k
        self._limits = limits
        distinct_count = approx_count_distinct(xxhash64("vector"))
        self.items, metrics = materialize_with_metrics(
            items,
            count=F.count("*"),
            width=F.max(size("vector")),
            different=distinct_count,
        )
        self._count = metrics["count"]
        self._width = metrics["width"] or 1
        self._is_small = self._count <= min(
            limits.broadcast_items, limits.broadcast_values // self._width
        )
        self._shards = limits.shard_count(self._count, self._width, k)
        self.has_many_copies = metrics["different"] < (1 - MANY_COPIES) * self._count

    def search(
        self, queries: DataFrame, adjustments: DataFrame | None, recall: float | None
    ) -> DataFrame:
        if self._count == 0:
            return self._spark.createDataFrame([], self._result_schema(queries))
        if recall is None and self._is_small:
            return self._search_broadcast(queries, adjustments, None)
        (queries, count), _ = run_in_parallel(
            self._spark, lambda: materialize_with_count(queries), lambda: self._index
        )
        if recall is None:
            return self._exact(queries, count, adjustments)
        return self._approximate(
            queries,
            count,
            adjustments,
            self._cells_for_recall(queries, adjustments, recall),
        )

    @cached_property
    def _index(self) -> tuple[DataFrame, BroadcastDataclass[CellStats]]:
        """The items with their cell assignments, and the broadcast cell statistics."""
        indexed, cells = assign_cells(self.items, "item_id", self._count, self._width)
        return indexed, BroadcastDataclass(self._spark, cells)

    def _result_schema(self, queries: DataFrame) -> str:
        query_type = dict(queries.dtypes)["query_id"]
        item_type = dict(self.items.dtypes)["item_id"]
        return f"query_id {query_type}, rank int, item_id {item_type}, score double"

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        return top_k(
            candidates, ["query_id"], [score_desc("score"), "item_id"], self._k
        )

    def _exact(
        self, queries: DataFrame, count: int, adjustments: DataFrame | None
    ) -> DataFrame:
        if self._is_small:
            return self._search_broadcast(queries, adjustments, None)
        return self._search_shards(
            queries,
            count,
            adjustments,
            _probe_cells_above_threshold,
            self._cells_to_scout(),
        )

    def _approximate(
        self,
        queries: DataFrame,
        count: int,
        adjustments: DataFrame | None,
        num_probes: int,
    ) -> DataFrame:
        if self._is_small:
            return self._search_broadcast(
                queries, adjustments, _make_nearest_cells_probe(num_probes)
            )
        if min(self._shards, num_probes) <= UNSCOUTED_SHARDS:
            return self._search_shards(
                queries, count, adjustments, _make_nearest_cells_probe(num_probes)
            )
        # The margin prevents rounding errors from excluding a pre-scanned cell.
        probe = _make_nearest_cells_probe(num_probes, margin=TIE_MARGIN)
        return self._search_shards(
            queries, count, adjustments, probe, min(num_probes, self._cells_to_scout())
        )

    def _cells_to_scout(self) -> int:
        return SCOUTED_CELLS * ceil(self._k / self._index[1].value.sizes.mean())

    def _cells_for_recall(
        self, queries: DataFrame, adjustments: DataFrame | None, recall: float
    ) -> int:
        """Estimate how many cells to probe to reach ``recall``, using exact results for a sample of queries."""
        indexed, cells = self._index
        sample = sample_vectors(queries, "query_id", CALIBRATION_QUERIES)
        sample_df = self._spark.createDataFrame(sample, queries.schema)
        if adjustments is not None:
            sample_ids = broadcast(sample_df.select("query_id"))
            adjustments = materialize(
                adjustments.join(sample_ids, "query_id", "left_semi")
            )
        ground_truth = self._exact(sample_df, len(sample), adjustments).join(
            indexed.select("item_id", "cell"), "item_id"
        )
        if adjustments is not None:
            # Items with a bonus are scored regardless of which cells are probed.
            ground_truth = ground_truth.join(
                adjustments, ["query_id", "item_id"], "left_anti"
            )
        target_cells = ground_truth.select("query_id", "cell").toArrow()
        if len(target_cells) == 0:
            return SCOUTED_CELLS
        cell_ranks = np.argsort(
            np.argsort(-cells.value.promise(to_matrix(sample["vector"])))
        )
        required_probes = (
            cell_ranks[
                find_indices(target_cells["query_id"], sample["query_id"]),
                target_cells["cell"].to_numpy(),
            ]
            + 1
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def _search_broadcast(
        self, queries: DataFrame, adjustments: DataFrame | None, probe: Probe | None
    ) -> DataFrame:
        items, cells = self._index if probe else (self.items, None)
        block = BroadcastDataclass(self._spark, ItemBlock.of(items.toArrow()))
        k = self._k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _chunk_queries(
                batches, len(cells.value.sizes) if probe else 1
            ):
                yield block.value.search(
                    batch, k, probe(cells.value, batch) if probe else None
                )

        if adjustments is not None:
            valid_adjustments = skew_join(
                adjustments, self.items.select("item_id"), ["item_id"], "left_semi"
            )
            queries = queries.join(
                _group_adjustments(valid_adjustments), "query_id", "left"
            )
        return repartition_for_compute(queries, xxhash64("query_id")).mapInArrow(
            search_partition, self._result_schema(queries)
        )

    def _search_shards(
        self,
        queries: DataFrame,
        count: int,
        adjustments: DataFrame | None,
        probe: Probe,
        prescan_cells: int = 0,
    ) -> DataFrame:
        """Search every shard for ``count`` queries and merge the results into one top-k list per query.

        If ``prescan_cells`` is set, each query first gets a ``floor``: its k-th score in that many nearest cells.
        """
        if adjustments is None:
            adjustments = self.items.select(
                "item_id", lit(None).cast("double").alias("bonus")
            ).limit(0)
        rows = queries.unionByName(
            adjustments.dropna(subset=["item_id"]).distinct(), allowMissingColumns=True
        )
        num_groups = compute_group_count(
            rows, count, self._limits.group_size(self._width, self._k)
        )
        # Repartition before the pre-scan so that both passes and the join between them reuse the same shuffle.
        rows = rows.repartition(num_groups, "query_id")
        # Spark converts long runs of null arrays to Arrow many times slower than runs of empty arrays.
        rows = rows.withColumn("vector", coalesce("vector", array()))

        def get_shard_candidates(query_rows: DataFrame, cell_probe: Probe) -> DataFrame:
            task = partial(_search_tile, self._index[1], cell_probe, self._k)
            return apply_in_tiles(
                query_rows,
                "query_id",
                num_groups,
                self._packs,
                self._shards,
                task,
                self._result_schema(queries),
            )

        if prescan_cells:
            scores = get_shard_candidates(
                rows, _make_nearest_cells_probe(prescan_cells)
            ).select("query_id", "score")
            kth_scores = top_k(scores, ["query_id"], [desc("score")], self._k).filter(
                col("rank") == self._k
            )
            thresholds = kth_scores.select(
                "query_id",
                (col("score") - TIE_MARGIN * (1 + F.abs("score"))).alias("floor"),
            )
            rows = rows.join(
                thresholds.repartition(num_groups, "query_id").hint("shuffle_hash"),
                "query_id",
                "left",
            )
        return self._ranked(get_shard_candidates(rows, probe).drop("rank"))

    @cached_property
    def _packs(self) -> DataFrame:
        """The packed items, ordered by cell in evenly sized partitions so that a large cell spans several."""
        indexed, cells = self._index
        sizes, limits = cells.value.sizes, self._limits
        items_per_core = ceil(self._count / self._spark.sparkContext.defaultParallelism)
        partition_size = max(
            1,
            min(limits.shard_items, limits.held_values // self._width, items_per_core),
        )
        cell_offsets = pa.table(
            {
                "cell": np.arange(len(sizes), dtype=np.int32),
                "size": sizes,
                "end": np.cumsum(sizes),
            }
        )
        position = col("end") - 1 - pmod(xxhash64("item_id"), "size")
        with_offsets = indexed.join(
            broadcast(self._spark.createDataFrame(cell_offsets)), "cell"
        )
        partitioned = with_offsets.select(
            *indexed.columns, floor(position / partition_size).cast("int").alias("part")
        )
        partitioned = partitioned.repartitionById(
            ceil(self._count / partition_size), "part"
        ).sortWithinPartitions("cell")
        return materialize_packs(partitioned.drop("part"))

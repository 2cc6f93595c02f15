"""Connected components of an edge list, and the preceding step that splits large buckets into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, least, pmod, when, xxhash64

from vitrine.operators.skew import skew_join
from vitrine.runtime import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

EDGES_SCHEMA = "node bigint, other bigint"
# Approximate number of edges contracted together in one task.
EDGES_PER_TASK = 1_000_000


def assign_block(
    bucket_col: str, member_col: str, bucket_load: Column, block_size: int
) -> Column:
    """Hash-partition a bucket with total ``bucket_load`` into blocks with a load of at most about ``block_size``."""
    return pmod(xxhash64(bucket_col, member_col), ceil(bucket_load / block_size))


def build_spanning_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    node_ids, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    (left, right), parents = node_indices.reshape(2, -1), np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_child = parents != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_child], "other": node_ids[parents[is_child]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node connected to another by a (node, other) edge.

    A component's id is its smallest node. Each iteration contracts the edges within tasks, then applies the
    large-star and small-star steps of Kiveris et al. (2014), until every component is a star. A node's neighbours
    are only aggregated and joined, never collected into a list.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
            return build_spanning_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_buffer(buffer)
                buffer = []
        if buffer:
            yield contract_buffer(buffer)

    node = col("node")
    other = col("other")
    min_neighbour = col("lowest")
    while True:
        edges, edge_count = materialize_with_count(edges.select("node", "other"))
        edges = materialize(
            edges.coalesce(1 + edge_count // links_per_task).mapInArrow(
                contract_partition, EDGES_SCHEMA
            )
        )
        neighbours = edges.union(edges.select(other, node)).groupBy("node")
        neighbour_bounds = neighbours.agg(
            F.min(other).alias("lowest"), F.max(other).alias("highest")
        )
        neighbour_bounds, metrics = materialize_with_metrics(
            neighbour_bounds,
            tangled=count_if((min_neighbour < node) & (min_neighbour < col("highest"))),
        )
        labels = neighbour_bounds.select(
            node, least(node, min_neighbour).alias("component")
        )
        if not metrics["tangled"]:
            return labels
        large_star = (
            skew_join(edges, labels.toDF("other", "component"), ["other"])
            .select(node, "component")
            .distinct()
        )
        edges_with_min = skew_join(
            large_star,
            large_star.groupBy("node").agg(F.min("component").alias("lowest")),
            ["node"],
        )
        small_star_src = when(col("component") == min_neighbour, node).otherwise(
            col("component")
        )
        edges = edges_with_min.select(
            small_star_src.alias("node"), min_neighbour.alias("other")
        )

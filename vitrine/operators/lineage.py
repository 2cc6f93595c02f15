"""Asset lineage: families of variants that share a root asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from vitrine.operators.metadata import parse_json_object, extract_json_string
from vitrine.operators.skew import skew_join
from vitrine.runtime import materialize_with_metrics


def extract_variant_links(assets: DataFrame) -> DataFrame:
    """Extract each asset's ``parent_id`` from its ``isVariantOf`` metadata; null if absent or not in the catalog."""
    documents = assets.select(
        "asset_id", parse_json_object(col("metadata_text")).alias("document")
    )
    parent_refs = documents.select(
        "asset_id",
        extract_json_string(col("document"), "$.isVariantOf").alias("named_id"),
    )
    catalog_ids = assets.select(
        col("asset_id").alias("named_id"), col("asset_id").alias("parent_id")
    )
    return skew_join(parent_refs, catalog_ids, ["named_id"], "left").drop("named_id")


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve (asset_id, parent_id) links to (root_id, depth, family_size), which are null for ``cyclic`` assets.

    Uses pointer jumping: each iteration doubles the distance traversed, so a chain of n links takes log n iterations.
    If an iteration resolves no assets, the remaining ones are on a cycle or lead into one.
    """
    is_resolved = col("rooted")
    unresolved_count = count_if(~is_resolved)
    initial_state = links.select(
        "asset_id",
        coalesce("parent_id", "asset_id").alias("root_id"),
        col("parent_id").isNotNull().cast("bigint").alias("depth"),
        col("parent_id").isNull().alias("rooted"),
    )
    state, metrics = materialize_with_metrics(initial_state, climbing=unresolved_count)
    previous_metrics = None
    while metrics["climbing"] and metrics != previous_metrics:
        ancestors = state.toDF("root_id", "next_id", "further", "arrives")
        joined = skew_join(state.filter(~is_resolved), ancestors, ["root_id"])
        updated = joined.select(
            "asset_id", "next_id", col("depth") + col("further"), "arrives"
        )
        previous_metrics = metrics
        state, metrics = materialize_with_metrics(
            state.filter(is_resolved).union(updated), climbing=unresolved_count
        )

    resolved = state.filter(is_resolved)
    family_sizes = resolved.groupBy("root_id").agg(count("*").alias("family_size"))
    cyclic = state.filter(~is_resolved).select("asset_id", "rooted")
    all_assets = skew_join(resolved, family_sizes, ["root_id"]).unionByName(
        cyclic, allowMissingColumns=True
    )
    return all_assets.select(
        "asset_id",
        "root_id",
        col("depth").cast("int"),
        "family_size",
        (~is_resolved).alias("cyclic"),
    )

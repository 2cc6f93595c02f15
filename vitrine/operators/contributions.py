"""Crowdsourced corrections and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from vitrine.functions.times import week_start
from vitrine.operators.filters import filter_by_catalog
from vitrine.operators.ranking import top_k
from vitrine.operators.skew import skew_join, with_row_number
from vitrine.runtime import materialize

FILE_KINDS = ("rig", "image", "voice", "expression")
# Maps each file kind to its (task, role).
FILE_ROLES = {
    "image": ("rigging", "input"),
    "rig": ("rigging", "label"),
    "voice": ("expression", "input"),
    "expression": ("expression", "label"),
}


def select_retraining_files(contributions: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the earliest submission of each file for a catalog asset, adding ``week_start`` and ``kind``."""
    valid = filter_by_catalog(
        contributions.dropna(subset=["resource_path", "submitted_at"]), assets
    )
    first_submissions = top_k(
        valid, ["resource_path"], ["submitted_at", "contribution_id"], 1
    ).drop("rank")
    prefix = regexp_extract(
        substring_index("resource_path", "/", -1), f"(?i)^({'|'.join(FILE_KINDS)})_", 1
    )
    kind = when(prefix == "", "other").otherwise(lower(prefix))
    return first_submissions.withColumns(
        {"week_start": week_start("submitted_at"), "kind": kind}
    )


def pair_contribution_files(files: DataFrame) -> DataFrame:
    """Return the files whose ``kind`` has a role, adding ``task``, ``role``, ``partner_id`` and ``partner_path``.

    Within each task, user, session and asset, the nth input by submission time is paired with the nth label.
    """
    roles = [
        when(
            col("kind") == kind,
            struct(lit(task).alias("task"), lit(role).alias("role")),
        )
        for kind, (task, role) in FILE_ROLES.items()
    ]
    with_roles = materialize(files.select("*", inline(array_compact(array(*roles)))))
    group_keys = ["task", "user_id", "session_id", "asset_id"]
    numbered = with_row_number(
        with_roles.dropna(subset=group_keys),
        [*group_keys, "role"],
        ["submitted_at", "contribution_id"],
        "turn",
    )
    other_role = when(col("role") == "input", "label").otherwise("input")
    partners = numbered.select(
        *group_keys, other_role, "turn", "contribution_id", "resource_path"
    )
    join_keys = [*group_keys, "role", "turn"]
    paired = numbered.join(
        partners.toDF(*join_keys, "partner_id", "partner_path"), join_keys, "left"
    ).drop("turn")
    anonymous = with_roles.filter(col("user_id").isNull() | col("session_id").isNull())
    return paired.unionByName(anonymous, allowMissingColumns=True)


def compute_creator_stats(contributions: DataFrame, assets: DataFrame) -> DataFrame:
    """Count each user's contributions, distinct files and distinct catalog assets, with first and last submission times."""
    catalog_ids = assets.select("asset_id", col("asset_id").alias("improved_id"))
    return (
        skew_join(
            contributions.dropna(subset=["user_id"]), catalog_ids, ["asset_id"], "left"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("contribution_count"),
            count_distinct("resource_path").alias("file_count"),
            count_distinct("improved_id").alias("assets_improved"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )

"""Merge creator uploads into the stored asset catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vitrine.operators.skew import get_distinct_keys
from vitrine.sources.store import OutputFolder

_REQUIRED_COLUMNS = ["display_name", "slug", "scene_input", "uploaded_at"]
_CONTENT_COLUMNS = ["upload_id", "display_name", "slug", "genre", "scene_text"]


def first_missing_field() -> Column:
    """Return the name of an upload's first missing required field, or null if all are present."""
    return coalesce(*[when(col(name).isNull(), name) for name in _REQUIRED_COLUMNS])


class UploadCatalog:
    """The asset catalog, with the timestamp and id of each row's source upload.

    A merge keeps the maximum ``(uploaded_at, upload_id)`` per asset, so it is idempotent and independent of batch order.
    """

    def __init__(self, output: OutputFolder):
        self._table = output.table("catalog", keys=["asset_id"], bucket_by="asset_id")

    def start_from(self, assets: DataFrame) -> None:
        """Initialize the catalog from the source assets, unless it already exists."""
        if not self._table.exists():
            null_upload_columns = {
                "upload_id": lit(None).cast("bigint"),
                "uploaded_at": lit(None).cast("timestamp"),
            }
            seed_df = assets.withColumns(
                {**null_upload_columns, "delivered": lit(True)}
            )
            self._table.replace(
                seed_df.select(
                    "asset_id",
                    "uploaded_at",
                    *_CONTENT_COLUMNS,
                    "created_at",
                    "delivered",
                )
            )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert the content of each asset's latest valid upload. Only the uploaded assets are written."""
        valid_uploads = uploads.filter(
            first_missing_field().isNull()
        ).withColumnRenamed("scene_input", "scene_text")
        existing = self._table.read(only=get_distinct_keys(valid_uploads, "asset_id"))
        incoming = valid_uploads.withColumns(
            {"created_at": col("uploaded_at"), "delivered": lit(False)}
        )
        merged = (
            existing.unionByName(incoming.select(*existing.columns))
            .groupBy("asset_id")
            .agg(
                max_by(
                    struct("uploaded_at", *_CONTENT_COLUMNS),
                    struct("uploaded_at", "upload_id"),
                ).alias("latest"),
                min_by("created_at", struct(~col("delivered"), "created_at")).alias(
                    "created_at"
                ),
                bool_or("delivered").alias("delivered"),
            )
        )
        self._table.upsert(
            merged.select("asset_id", "latest.*", "created_at", "delivered")
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read all assets, or the ids in ``only``, with their change type: ``kept``, ``updated`` or ``inserted``."""
        change_type = (
            when(col("upload_id").isNull(), "kept")
            .when(col("delivered"), "updated")
            .otherwise("inserted")
        )
        return self._table.read(only).select(
            "asset_id", change_type.alias("change"), *_CONTENT_COLUMNS, "created_at"
        )

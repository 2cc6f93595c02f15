"""Enrich the catalog with features derived from each asset's latest upload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from vitrine.functions.encoders import Encoder
from vitrine.operators.features import asset_text, media_embedding, text_embedding
from vitrine.operators.media import MODALITIES, decode_media, get_media_status
from vitrine.operators.metadata import METADATA_FIELDS, flatten_metadata
from vitrine.operators.scenes import count_scene_elements, build_scene_profiles
from vitrine.operators.skew import repartition_for_compute, get_distinct_keys
from vitrine.runtime import run_in_parallel, materialize
from vitrine.sources.store import OutputFolder
from vitrine.upkeep.catalog import UploadCatalog, first_missing_field


def _validation_errors() -> Column:
    """Return an array of (part, reason) structs, one per error in a validated upload."""
    reasons = {"upload": concat(lit("lacks "), first_missing_field())}
    for part in ("metadata", *MODALITIES):
        status = col(f"{part}_status")
        reasons[part] = when(~status.isin("ok", "missing", "jsonld", "xmp"), status)
    errors = [
        struct(lit(part).alias("part"), reason.alias("reason"))
        for part, reason in reasons.items()
    ]
    return F.filter(array(*errors), lambda error: error["reason"].isNotNull())


class EnrichedCatalog:
    """A catalog of ``assets`` and uploads. Uploaded assets get flattened metadata, scene features and embeddings.

    ``encoders`` maps 'text' and each modality to an encoder; missing entries default to the hashing encoder.
    Only an asset's latest valid upload is embedded, and only once, so batches may be replayed or arrive out of order.
    """

    def __init__(
        self,
        output: OutputFolder,
        assets: DataFrame,
        encoders: Mapping[str, Encoder] | None = None,
    ):
        self._assets = assets
        self._encoders = encoders or {}
        self._catalog = UploadCatalog(output)
        self._features = output.table(
            "asset_features", keys=["asset_id"], bucket_by="asset_id"
        )
        self._set_aside = output.table("set_aside", keys=["upload_id", "part"])
        self._catalog.start_from(assets)

    def merge(self, uploads: DataFrame) -> None:
        """Merge a batch of raw uploads, recording validation errors in the ``set_aside`` quarantine table."""
        parsed = flatten_metadata(
            repartition_for_compute(uploads, "upload_id").withColumnRenamed(
                "metadata_input", "metadata_text"
            )
        )
        status_columns = {
            f"{modality}_status": get_media_status(modality) for modality in MODALITIES
        }
        validated, affected_assets, _ = run_in_parallel(
            uploads.sparkSession,
            lambda: materialize(
                parsed.withColumnRenamed("status", "metadata_status").withColumns(
                    status_columns
                )
            ),
            lambda: get_distinct_keys(uploads, "asset_id"),
            lambda: self._catalog.merge(uploads),
        )
        errors = validated.select(
            "upload_id", "asset_id", inline(_validation_errors())
        ).distinct()
        latest_uploads = self._catalog.read(only=affected_assets).select(
            "upload_id", "change"
        )
        if self._features.exists():
            latest_uploads = latest_uploads.join(
                self._features.read(only=affected_assets), "upload_id", "left_anti"
            )
        pending_uploads = validated.join(latest_uploads, "upload_id").dropDuplicates(
            ["upload_id"]
        )
        run_in_parallel(
            uploads.sparkSession,
            lambda: self._set_aside.append(self._set_aside.unknown(errors)),
            lambda: self._features.upsert(self._derived(pending_uploads)),
        )

    def read(self) -> DataFrame:
        """Read every asset ``inserted`` or ``updated`` by an upload, with that upload's features."""
        return self._features.read()

    def _derived(self, uploads: DataFrame) -> DataFrame:
        scene_profiles = build_scene_profiles(
            uploads,
            count_scene_elements(uploads, "upload_id", "scene_input"),
            "upload_id",
        )
        with_descriptions = uploads.join(
            self._assets.select("asset_id", "description"), "asset_id", "left"
        )
        embeddings = {
            "text": text_embedding(
                asset_text("description", "scene_input"), self._encoders.get("text")
            )
        }
        for modality in MODALITIES:
            content = decode_media(modality, col(f"{modality}_status"))
            embeddings[modality] = media_embedding(content, modality, self._encoders)
        return repartition_for_compute(
            with_descriptions.join(scene_profiles, "upload_id"), "upload_id"
        ).select(
            "asset_id",
            "change",
            "upload_id",
            "metadata_status",
            *METADATA_FIELDS,
            *scene_profiles.columns[1:],
            *[vector.alias(f"{name}_embedding") for name, vector in embeddings.items()],
        )

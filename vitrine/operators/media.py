"""Validation of uploaded images, audio and meshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    flatten,
    floor,
    lit,
    octet_length,
    to_json,
    unbase64,
    when,
)

from vitrine.functions.vectors import length_or_zero

MODALITIES = ("image", "mesh", "audio")
MAX_MESHLET_TRIANGLES = 126


def _base64_status(text: Column) -> Column:
    is_valid = (octet_length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(is_valid, "ok")
        .otherwise("invalid")
    )


def _decoded_size(text: Column) -> Column:
    padding = text.endswith("=").cast("int") + text.endswith("==").cast("int")
    return floor(octet_length(text) / 4) * 3 - padding


def _mesh_status(meshlets: Column) -> Column:
    def is_invalid_triple(entry: Column) -> Column:
        return (length_or_zero(entry) != 3) | exists(
            entry, lambda value: value.isNull()
        )

    def has_out_of_bounds_index(meshlet: Column) -> Column:
        indices = flatten(meshlet["triangles"])
        return (array_min(indices) < 0) | (
            array_max(indices) >= length_or_zero(meshlet["vertices"])
        )

    checks = {
        "shape": lambda meshlet: exists(meshlet["vertices"], is_invalid_triple)
        | exists(meshlet["triangles"], is_invalid_triple),
        "oversized": lambda meshlet: length_or_zero(meshlet["triangles"])
        > MAX_MESHLET_TRIANGLES,
        "index": has_out_of_bounds_index,
    }
    status = when(length_or_zero(meshlets) == 0, "missing")
    for name, is_invalid in checks.items():
        status = status.when(exists(meshlets, is_invalid), name)
    return status.otherwise("ok")


def audit_media(uploads: DataFrame) -> DataFrame:
    """Report the status and size of each upload's image, audio and mesh without decoding them."""
    meshlets = col("mesh_input.meshlets")

    def count_elements(field: str) -> Column:
        zero = lit(0).cast("bigint")
        return coalesce(
            aggregate(
                meshlets,
                zero,
                lambda acc, meshlet: acc + length_or_zero(meshlet[field]),
            ),
            zero,
        )

    audit_columns = []
    for modality in ("image", "audio"):
        text = col(f"{modality}_input")
        status = _base64_status(text)
        audit_columns.append(status.alias(f"{modality}_status"))
        audit_columns.append(
            when(status == "ok", _decoded_size(text)).alias(f"{modality}_bytes")
        )
    return uploads.select(
        "upload_id",
        *audit_columns,
        _mesh_status(meshlets).alias("mesh_status"),
        length_or_zero(meshlets).alias("meshlet_count"),
        count_elements("vertices").alias("vertex_count"),
        count_elements("triangles").alias("triangle_count"),
    )


def get_media_status(modality: str) -> Column:
    """Return the validation status for one modality of an upload: 'ok', 'missing' or an error code."""
    payload = col(f"{modality}_input")
    return (
        _mesh_status(payload["meshlets"])
        if modality == "mesh"
        else _base64_status(payload)
    )


def decode_media(modality: str, status: Column) -> Column:
    """Return one modality of an upload as bytes, or null unless ``status`` is 'ok'. Meshes are serialized as JSON."""
    payload = col(f"{modality}_input")
    return when(
        status == "ok",
        to_json(payload).cast("binary") if modality == "mesh" else unbase64(payload),
    )


def extract_media_content(uploads: DataFrame, modality: str) -> DataFrame:
    """Return the ``status`` and binary ``content`` of the given modality for every upload."""
    with_status = uploads.withColumns(
        {"modality": lit(modality), "status": get_media_status(modality)}
    )
    return with_status.select(
        "upload_id",
        "modality",
        "status",
        decode_media(modality, col("status")).alias("content"),
    )

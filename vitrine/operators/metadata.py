"""Flatten JSON-LD and XMP metadata into columns using Spark's built-in JSON and XML parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    schema_of_variant,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

METADATA_FIELDS = ["author_id", "genres", "license", "created_date"]

_XML_TEXT_TYPE = "struct<_VALUE:string>"
_RDF_CONTAINERS = ["rdf:Bag", "rdf:Seq", "rdf:Alt"]
_RDF_CONTAINER_FIELDS = ", ".join(
    f"`{container}`:struct<`rdf:li`:array<{_XML_TEXT_TYPE}>>"
    for container in _RDF_CONTAINERS
)
_RDF_DESCRIPTIONS_TYPE = f"""array<struct<
    `dc:creator`:{_XML_TEXT_TYPE}, `dc:rights`:{_XML_TEXT_TYPE}, `xmp:CreateDate`:{_XML_TEXT_TYPE},
    `dc:subject`:struct<{_RDF_CONTAINER_FIELDS}>>>"""
_XMP_SCHEMA = f"`rdf:RDF` struct<`rdf:Description`:{_RDF_DESCRIPTIONS_TYPE}>, `rdf:Description` {_RDF_DESCRIPTIONS_TYPE}, broken string"
_XMP_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "ignoreSurroundingSpaces": "false",
}
_XML_MISC_PATTERN = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_QUOTED_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_DOCTYPE_PATTERN = rf"""<!DOCTYPE\s(?:[^\[>"']++|{_QUOTED_PATTERN})*+(?:\[(?:<!--.*?-->|[^\]"'<]++|<|{_QUOTED_PATTERN})*+\]\s*+)?>"""
_PROLOG_PATTERN = (
    rf"(?s)\A﻿?({_XML_MISC_PATTERN})({_DOCTYPE_PATTERN})?({_XML_MISC_PATTERN})"
)
_DOCUMENT_PATTERN = rf"{_PROLOG_PATTERN}<([\p{{L}}_:][-.\p{{L}}\p{{N}}_:]*+)(?:(.*</)\4\s*>|((?:[^<>\"']++|{_QUOTED_PATTERN})*+(?<=/)>))"
_PLAIN_ENTITY_PATTERN = r"""<!ENTITY\s+([^\s%]+)\s+(["'])([^&<]*?)\2\s*>"""
_WRAPPER_TAG = "whole-document"


def parse_json_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one well-formed JSON object."""
    # The parser ignores anything after the first value. Wrap the text in an array to detect trailing non-whitespace.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    is_single_value = array_size(wrapped.try_cast("array<variant>")) == 2
    return when(
        text.rlike(r"(?s)\A\s*\{.*\}\s*\z") & is_single_value, try_parse_json(text)
    )


def _variant_as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_string(document: Column, path: str) -> Column:
    """Return the string at ``path`` in a variant, or null if the value is missing or not a string."""
    return _variant_as_string(try_variant_get(document, path, "variant"))


def _extract_json_fields(document: Column) -> list[Column]:
    genre_array = transform(
        try_variant_get(document, "$.genre", "array<variant>"), _variant_as_string
    )
    genres = coalesce(genre_array, array(extract_json_string(document, "$.genre")))
    return [
        coalesce(
            extract_json_string(document, "$.author"),
            extract_json_string(document, "$.author['@id']"),
        ),
        when(forall(genres, lambda genre: genre.isNotNull()), genres),
        extract_json_string(document, "$.license"),
        extract_json_string(document, "$.dateCreated"),
    ]


def _normalize_xml(text: Column) -> Column:
    """Rewrite the text so Spark's XML parser validates all of it. Return null if it cannot be a single document.

    The parser rejects DOCTYPE declarations and stops after the first element. To work around this, strip the DOCTYPE,
    expand its plain entities, and rename the first and last tags so that they match only if there is a single root.
    """
    pattern = lit(rf"{_DOCUMENT_PATTERN}({_XML_MISC_PATTERN})\z")
    renamed = regexp_replace(
        text, pattern, lit(f"$1$3<{_WRAPPER_TAG}$5$6{_WRAPPER_TAG}>$7")
    )
    doctype = regexp_extract(text, _PROLOG_PATTERN, 2)
    names, values = (
        regexp_extract_all(doctype, lit(_PLAIN_ENTITY_PATTERN), group)
        for group in (1, 3)
    )
    entities = arrays_zip(names.alias("name"), values.alias("value"))

    def expand_entity(xml: Column, entity: Column) -> Column:
        return replace(xml, concat(lit("&"), entity["name"], lit(";")), entity["value"])

    return when(regexp_like(text, pattern), aggregate(entities, renamed, expand_entity))


def _extract_xmp_fields(document: Column) -> list[Column]:
    descriptions = coalesce(
        document["rdf:RDF"]["rdf:Description"], document["rdf:Description"]
    )

    def first_non_null(name: str) -> Column:
        return get(array_compact(descriptions[name]), 0)

    subject = first_non_null("dc:subject")
    genres = coalesce(*[subject[container] for container in _RDF_CONTAINERS])["rdf:li"][
        "_VALUE"
    ]
    return [
        first_non_null("dc:creator")["_VALUE"],
        genres,
        first_non_null("dc:rights")["_VALUE"],
        first_non_null("xmp:CreateDate")["_VALUE"],
    ]


def flatten_metadata(assets: DataFrame) -> DataFrame:
    """Add ``status`` (missing, jsonld, xmp or malformed) and the fields parsed from ``metadata_text``.

    All parsed fields are null for malformed text. Genres are trimmed and joined with '|'.
    """
    text = col("metadata_text")
    json = col("_json")
    xml = col("_xml")
    parsed_xml = from_xml(_normalize_xml(text), _XMP_SCHEMA, _XMP_OPTIONS)
    is_xml = xml.isNotNull() & xml["broken"].isNull()
    status = (
        when(text.isNull() | (text == ""), "missing")
        .when(json.isNotNull(), "jsonld")
        .when(is_xml, "xmp")
        .otherwise("malformed")
    )
    field_pairs = zip(_extract_xmp_fields(xml), _extract_json_fields(json))
    author, genres, license_name, created = (
        when(is_xml, xmp_field).otherwise(json_field)
        for xmp_field, json_field in field_pairs
    )
    joined_genres = array_join(transform(genres, lambda genre: trim(genre)), "|", "")
    return assets.withColumns(
        {"_json": parse_json_object(text), "_xml": parsed_xml}
    ).select(
        *assets.columns,
        status.alias("status"),
        author.alias("author_id"),
        when(array_size(genres) > 0, joined_genres).alias("genres"),
        license_name.alias("license"),
        regexp_extract(created, r"\A(?!0000)\d{4}-\d\d-\d\d", 0)
        .try_cast("date")
        .alias("created_date"),
    )

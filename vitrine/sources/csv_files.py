"""Lossless CSV I/O that preserves quotes, line breaks, surrounding whitespace and nulls versus empty strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import require_columns

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = _DIALECT | {"lineSep": "\n"}
# An unquoted empty field is null and a quoted one is an empty string. The reader distinguishes them only when
# nullValue is non-empty, so use a sentinel that does not occur in real data.
READ_OPTIONS = _DIALECT | {"multiLine": "true", "nullValue": "\uffffnull\uffff"}


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def flatten(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings."""
    return rows.withColumns(
        {field.name: to_json(field.name) for field in _nested_fields(rows.schema)}
    )


def unflatten(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON columns produced by ``flatten`` back into their types in ``schema``."""
    return rows.withColumns(
        {
            field.name: from_json(field.name, field.dataType)
            for field in _nested_fields(schema)
        }
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    flatten(rows).write.options(**WRITE_OPTIONS).csv(path)


def publish_csv(output: OutputFolder, name: str, rows: DataFrame) -> DataFrame:
    """Replace an output table with flat CSV files, and return the rows as read back from them."""
    published = output.publish(
        name,
        flatten(rows),
        format="csv",
        write_options=WRITE_OPTIONS,
        read_options=READ_OPTIONS,
    )
    return unflatten(published, rows.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the columns of ``schema`` from CSV files with identical headers.

    Headers are matched case-insensitively and in any order, directly or through ``aliases`` (lowercase header to
    column name). A missing column raises ``ValueError``; a header or type mismatch fails the job.
    Spark can split a file across tasks only if ``multiline`` is false, meaning no field contains a line break.
    """
    header = spark.read.options(**_DIALECT).csv(path).columns
    names = [
        (aliases or {}).get(name, name)
        for name in (raw_name.strip().lower() for raw_name in header)
    ]
    require_columns(names, schema.names, path)
    types = [
        schema[name].dataType if name in schema.names else StringType()
        for name in names
    ]
    reader = spark.read.schema(
        StructType(list(map(StructField, header, types)))
    ).options(**READ_OPTIONS)
    rows = reader.csv(path, multiLine=multiline, mode="FAILFAST", enforceSchema=False)
    return rows.toDF(*names).select(*schema.names)

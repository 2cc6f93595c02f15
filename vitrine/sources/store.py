"""Versioned table storage for job outputs.

Each write goes to a new subdirectory and is committed only once its schema file exists. A job that fails midway
therefore leaves the previous snapshot readable, replayed batches are detected by batch ID, and no files are
ever overwritten or deleted. A table supports one writer at a time.

Tables that are updated by key are bucketed, so that a batch reads only the buckets containing its keys.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from vitrine.runtime import new_shared_path, get_shuffle_partitions
from vitrine.sources import files

# The newest versions are compacted into one once a table has this many live versions.
MAX_LIVE_VERSIONS = 24

_SCHEMA_FILE = "_schema.json"
_VERSION = "table_version"
_DELETED = "row_deleted"
_BUCKET = "key_bucket"
# A compacted version has "~<number>" in place of a batch ID and supersedes the versions from that number onward.
_SINCE = "~"


class _Version(NamedTuple):
    number: str
    kind: str
    batch: str
    attempt: str

    @property
    def folder(self) -> str:
        return f"{_VERSION}={'.'.join(self)}"


def _validate_batch_id(batch_id: str | None) -> str | None:
    if batch_id is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", batch_id):
        raise ValueError(
            f"a batch name may hold only letters, digits, '_' and '-': {batch_id!r}"
        )
    return batch_id


def _bucket_expr(by: str, span: int | None, count: int) -> Column:
    return floor(col(by) / span) if span else pmod(xxhash64(by), lit(count))


@dataclass(frozen=True)
class StoredTable:
    """A versioned output table. With ``keys``, later versions replace all earlier rows with matching keys.

    ``bucket_by`` is the column to hash-bucket by, and must be one of ``keys`` if any are set. The bucket count is the
    first writer's shuffle partition count. With ``bucket_span``, each bucket is instead a value range, such as a day.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    bucket_span: int | None = None
    format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def was_begun(self) -> bool:
        """Return whether any write has started, committed or not."""
        return files.exists(self.spark, self.path)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch with this ID has been committed."""
        return any(version.batch == batch_id for version in self._versions())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, unaffected by later writes. If ``only`` is given, semi-join against it."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"{self.path} holds no completely written table")
        rows = self._merged(live_versions, only)
        return (
            rows.filter(col(_DELETED).isNull()).drop(_DELETED)
            if _DELETED in rows.columns
            else rows
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(
                self.spark.range(0).select(
                    *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
                )
            )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot."""
        self._write(rows, "full", None)
        return self.read()

    def append(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, unless a batch with this ID has already been committed."""
        self._write(rows, "append", _validate_batch_id(batch_id))

    def upsert(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        clear: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete any keys in ``clear`` that are not in ``rows``."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if clear is not None:
            rows = rows.unionByName(
                clear.select(*self.keys, lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )
        self._write(rows, "upsert", _validate_batch_id(batch_id))
        self.compact()

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Once ``MAX_LIVE_VERSIONS`` is reached, merge the newest versions into one, applying ``combine`` to the rows.

        An older version is included only if it is not much larger, which keeps write amplification logarithmic.
        """
        live_versions = self._live_versions()
        if len(live_versions) < MAX_LIVE_VERSIONS:
            return
        sizes = [
            files.size(self.spark, f"{self.path}/{version.folder}")
            for version in live_versions
        ]
        start = len(live_versions) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            self.replace(combine(self.read()))
        else:
            rows = combine(self._merged(live_versions[start:]))
            self._write(
                rows,
                "upsert" if _DELETED in rows.columns else "append",
                _SINCE + live_versions[start].number,
            )

    def unknown(self, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        keys = list(keys or self.keys)
        if not self.exists():
            return rows
        existing = self.read(
            only=(
                rows.select(self.bucket_by).distinct()
                if self.bucket_by in keys
                else None
            )
        )
        return rows.join(existing.select(*keys), keys, "left_anti").select(
            *rows.columns
        )

    def _description(self, version: _Version) -> dict[str, Any]:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/{version.folder}/{_SCHEMA_FILE}")
        )

    def _merged(
        self, versions: Sequence[_Version], only: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive versions, resolving upserts to the latest rows per key and keeping tombstones."""
        metadata = self._description(versions[-1])
        schema = StructType.fromJson(metadata)
        bucket_spec = metadata.get("buckets")
        has_upserts = any(version.kind == "upsert" for version in versions)
        columns = (
            schema.add(_DELETED, "boolean") if has_upserts else schema
        ).fieldNames()
        schema.add(_VERSION, "string")
        reader = self.spark.read.schema(
            schema.add(_BUCKET, "long") if bucket_spec else schema
        ).options(**self.read_options)
        version_paths = [
            files.escape_glob(f"{self.path}/{version.folder}") for version in versions
        ]
        rows = reader.load(version_paths, self.format, basePath=self.path)
        if only is not None:
            if bucket_spec and bucket_spec["by"] in only.columns:
                lookup_keys = only.select(
                    col(bucket_spec["by"]).cast(schema[bucket_spec["by"]].dataType)
                )
                rows = rows.filter(
                    col(_BUCKET).isin(
                        lookup_keys.agg(
                            collect_set(_bucket_expr(**bucket_spec))
                        ).first()[0]
                    )
                )
            rows = rows.join(only, only.columns, "left_semi")
        if has_upserts and len(versions) > 1:
            rows = rows.withColumn(
                "_latest", F.max(_VERSION).over(Window.partitionBy(*self.keys))
            )
            rows = rows.filter(col(_VERSION) == col("_latest"))
        return rows.select(*columns)

    def _versions(self) -> list[_Version]:
        folders = files.list_folders_containing(self.spark, self.path, _SCHEMA_FILE)
        return [
            _Version(*folder.removeprefix(f"{_VERSION}=").split("."))
            for folder in folders
        ]

    def _live_versions(self) -> list[_Version]:
        live_versions = []
        for version in self._versions():
            if version.kind == "full":
                live_versions = []
            elif version.batch.startswith(_SINCE):
                live_versions = [
                    earlier
                    for earlier in live_versions
                    if earlier.number < version.batch.removeprefix(_SINCE)
                ]
            live_versions.append(version)
        return live_versions

    def _write(self, rows: DataFrame, kind: str, batch_id: str | None) -> None:
        versions = self._versions()
        if any(version.batch == batch_id for version in versions):
            return
        next_number = int(versions[-1].number) + 1 if versions else 1
        version_path = f"{self.path}/{_Version(f'{next_number:09d}', kind, batch_id or '', uuid.uuid4().hex[:8]).folder}"
        metadata = rows.drop(_DELETED).schema.jsonValue()
        partition_by = list(self.partition_by)
        bucket_spec = self.bucket_by and {
            "by": self.bucket_by,
            "span": self.bucket_span,
        }
        if versions and kind != "full":
            bucket_spec = self._description(versions[-1]).get("buckets")
        if bucket_spec:
            metadata["buckets"] = {
                "count": get_shuffle_partitions(self.spark)
            } | bucket_spec
            rows = rows.withColumn(_BUCKET, _bucket_expr(**metadata["buckets"]))
            partition_by = [*partition_by, _BUCKET]
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.options(**self.write_options).save(
            version_path, self.format, partitionBy=partition_by or None
        )
        files.write_text(
            self.spark, f"{version_path}/{_SCHEMA_FILE}", json.dumps(metadata)
        )


class OutputFolder:
    """The directory for a job's output tables. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_shared_path(spark, "output")

    def table(self, name: str, **table_options: Any) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", **table_options)

    def publish(self, name: str, rows: DataFrame, **table_options: Any) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the new snapshot."""
        return self.table(name, **table_options).replace(rows)

    def child(self, name: str) -> OutputFolder:
        """Return a nested output folder for a group of tables."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

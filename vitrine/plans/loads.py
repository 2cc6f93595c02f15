"""Jobs that load, validate and export the stored tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, col, lit, map_values, when

from vitrine.functions.encoders import Encoder
from vitrine.functions.times import utc_date
from vitrine.functions.vectors import length_or_zero
from vitrine.operators.constraints import (
    TableConstraints,
    count_violations,
    first_invalid_asset_column,
)
from vitrine.operators.features import USER_CATEGORIES
from vitrine.operators.filters import filter_by_catalog, filter_by_users
from vitrine.operators.interactions import deduplicate_interactions
from vitrine.operators.metadata import METADATA_FIELDS, flatten_metadata
from vitrine.operators.requests import DEFAULT_CONFIG_ID, STRATEGY_DEFAULTS
from vitrine.operators.skew import skew_join
from vitrine.plans import HOLDOUT_START
from vitrine.runtime import run_in_parallel, job, materialize
from vitrine.sources.csv_files import publish_csv
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import (
    ASSET_VECTOR_WIDTHS,
    USER_VECTOR_WIDTHS,
    read_asset_file,
    read_table,
    read_tables,
    table_path,
)
from vitrine.sources.usage_files import USAGE_COLUMNS, USAGE_KEY, classify_usage_lines
from vitrine.upkeep.catalog import UploadCatalog, first_missing_field
from vitrine.upkeep.enrichment import EnrichedCatalog
from vitrine.upkeep.inserts import insert_missing

_USER = {"user_id": "user_profiles"}
_ASSET = {"asset_id": "assets"}
_SESSION = {"session_id": "sessions"}
TABLE_RULES = {
    "assets": TableConstraints("asset_id", widths=ASSET_VECTOR_WIDTHS),
    "user_profiles": TableConstraints("user_id", widths=USER_VECTOR_WIDTHS),
    "sessions": TableConstraints("session_id", _USER),
    "session_events": TableConstraints(parents=_SESSION | _ASSET),
    "interactions": TableConstraints("interaction_id", _USER | _ASSET),
    "contributions": TableConstraints("contribution_id", _USER | _ASSET | _SESSION),
}


def _scene_totals() -> list[Column]:
    return [
        aggregate(
            array_compact(map_values(counts)),
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        ).alias(name)
        for name, counts in (
            ("node_count", "node_types"),
            ("script_count", "script_languages"),
        )
    ]


@job
def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys, null, malformed or orphaned foreign keys, and wrong-length vectors per table."""
    return count_violations(
        dict(zip(TABLE_RULES, read_tables(spark, data_dir, *TABLE_RULES))), TABLE_RULES
    )


@job
def asset_catalog_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source asset file into the catalog, quarantining rows that fail schema validation."""
    output = OutputFolder(spark, output_dir)
    validated = read_asset_file(spark, table_path(data_dir, "assets")).withColumn(
        "reason", first_invalid_asset_column()
    )
    is_valid = col("reason").isNull()
    loaded, rejected = run_in_parallel(
        spark,
        lambda: output.publish("catalog", validated.filter(is_valid).drop("reason")),
        lambda: output.publish("rejected_assets", validated.filter(~is_valid)),
    )
    report = loaded.unionByName(rejected, allowMissingColumns=True).select(
        "asset_id",
        when(is_valid, "loaded").otherwise("rejected").alias("status"),
        "reason",
        *_scene_totals(),
        length_or_zero("shaders").alias("shader_count"),
        sum(col(name).isNotNull().cast("int") for name in ASSET_VECTOR_WIDTHS).alias(
            "vector_count"
        ),
    )
    return report.fillna(0)


@job
def session_asset_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse usage lines into the keyed session-asset table, quarantining malformed lines and duplicate keys."""
    output = OutputFolder(spark, output_dir)
    usage = output.table("session_assets", keys=USAGE_KEY)
    quarantine = output.table("rejected_lines", keys=["file_name", "line_id"])
    lines = materialize(
        classify_usage_lines(read_table(spark, data_dir, "session_asset_lines"))
    )
    is_loaded = col("status") == "loaded"
    run_in_parallel(
        spark,
        lambda: usage.append(
            usage.unknown(lines.filter(is_loaded).select(*USAGE_COLUMNS))
        ),
        lambda: quarantine.append(
            quarantine.unknown(lines.filter(~is_loaded).drop(*USAGE_COLUMNS))
        ),
    )
    return lines.select("line_id", "status", *USAGE_COLUMNS)


@job
def upload_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Upsert creator uploads into the catalog in two batches: the backlog up to the cutoff, then newer uploads."""
    assets, uploads = read_tables(spark, data_dir, "assets", "asset_uploads")
    output = OutputFolder(spark, output_dir)
    catalog = UploadCatalog(output)
    invalid = uploads.withColumn("lacks", first_missing_field()).dropna(
        subset=["lacks"]
    )
    run_in_parallel(
        spark,
        lambda: catalog.start_from(assets),
        lambda: output.publish("rejected_uploads", invalid),
    )
    is_backlog = col("uploaded_at") <= lit(cutoff)
    catalog.merge(uploads.filter(is_backlog))
    catalog.merge(uploads.filter(~is_backlog))
    return catalog.read()


@job
def upload_catalog_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    encoders: Mapping[str, Encoder] | None = None,
) -> DataFrame:
    """Enrich raw uploads with flattened metadata, scene features and embeddings, and upsert them into the catalog.

    The backlog up to the cutoff is merged first, then the rest. An update overwrites all features of its asset.
    """
    assets, uploads = read_tables(spark, data_dir, "assets", "asset_uploads")
    catalog = EnrichedCatalog(OutputFolder(spark, output_dir), assets, encoders)
    is_backlog = (col("uploaded_at") <= lit(cutoff)).eqNullSafe(True)
    catalog.merge(uploads.filter(is_backlog))
    catalog.merge(uploads.filter(~is_backlog))
    enriched = catalog.read()
    embedding_columns = [
        name for name in enriched.columns if name.endswith("_embedding")
    ]
    base_columns = [
        "asset_id",
        "change",
        "upload_id",
        "metadata_status",
        *METADATA_FIELDS,
    ]
    return enriched.select(
        *base_columns, *_scene_totals(), "shaders", *embedding_columns
    )


@job
def service_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Create and load the service's four keyed tables, then rerun the load to verify that it is idempotent."""
    configs, users, assets, interactions = read_tables(
        spark, data_dir, "rec_configs", "user_profiles", "assets", "interactions"
    )
    output = OutputFolder(spark, output_dir)
    strategies = {name: lit(value) for name, value in STRATEGY_DEFAULTS.items()}
    seed = spark.createDataFrame(
        pa.Table.from_pylist([{"config_id": DEFAULT_CONFIG_ID, **STRATEGY_DEFAULTS}])
    )
    as_of = interactions.agg(F.max("logged_at")).scalar()
    sources_and_defaults = {
        "configs": ([configs, seed.to(configs.schema)], strategies),
        "users": ([users.select("user_id", "username")], {}),
        "catalog": (
            [assets.select("asset_id", "display_name", "genre", "created_at")],
            {"created_at": as_of},
        ),
        "interactions": ([interactions], {}),
    }

    def load_table(name: str, run: int) -> dict:
        sources, defaults = sources_and_defaults[name]
        table = output.table(name, keys=sources[0].columns[:1])
        counts = Counter()
        table.create(sources[0].schema)
        for source in sources:
            counts.update(insert_missing(table, source, defaults))
        return {
            "table_name": name,
            "run": run,
            **counts,
            "stored": table.read().count(),
        }

    report = []
    for run in range(1, runs + 1):
        report += run_in_parallel(
            spark, *[partial(load_table, name, run) for name in sources_and_defaults]
        )
    return spark.createDataFrame(pa.Table.from_pylist(report)).withColumn(
        "run", col("run").cast("int")
    )


@job
def nightly_training_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export users, assets with flattened metadata, and interactions for training, as Parquet and flat CSV.

    Returns the exported interactions joined to their user and asset, all read back from the CSV files.
    """
    interactions, assets, users = read_tables(
        spark, data_dir, "interactions", "assets", "user_profiles"
    )
    output = OutputFolder(spark, output_dir)
    valid = filter_by_users(
        filter_by_catalog(interactions.dropna(subset=["event_time"]), assets), users
    )
    labeled = valid.withColumns(
        {"label": col("rating"), "log_date": utc_date("logged_at")}
    )
    raw_assets = assets.select(
        "asset_id",
        "display_name",
        "slug",
        "scene_text",
        *ASSET_VECTOR_WIDTHS,
        "metadata_text",
    )
    events, flattened = run_in_parallel(
        spark,
        lambda: materialize(
            deduplicate_interactions(
                labeled, "log_date", "user_id", "asset_id", "label", "event_time"
            )
        ),
        lambda: materialize(flatten_metadata(raw_assets)),
    )
    catalog = flattened.drop("metadata_text")
    profiles = users.select("user_id", *USER_CATEGORIES)
    malformed = flattened.filter(col("status") == "malformed").select(
        "asset_id", "metadata_text"
    )
    csv_events, csv_catalog, csv_profiles, *_ = run_in_parallel(
        spark,
        lambda: publish_csv(output, "csv/interactions", events),
        lambda: publish_csv(output, "csv/assets", catalog),
        lambda: publish_csv(output, "csv/users", profiles),
        lambda: output.publish(
            "parquet/interactions", events, partition_by=["log_date"]
        ),
        lambda: output.publish("parquet/assets", catalog),
        lambda: output.publish("parquet/users", profiles),
        lambda: output.publish("malformed_metadata", malformed),
    )

    total_vector_length = sum(map(length_or_zero, ASSET_VECTOR_WIDTHS)).alias(
        "vector_values"
    )
    summary = csv_catalog.select(
        "asset_id", "display_name", "slug", *METADATA_FIELDS, total_vector_length
    )
    joined = skew_join(
        skew_join(csv_events, csv_profiles, ["user_id"]), summary, ["asset_id"]
    )
    return joined.select(*events.columns, *USER_CATEGORIES, *summary.columns[1:])

"""The declared schemas of the source tables and their Parquet readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared dimensions of the embedding columns.
ASSET_VECTOR_WIDTHS = {
    "structural_embedding": 64,
    "text_embedding": 384,
    "mesh_embedding": 256,
    "image_embedding": 512,
    "audio_embedding": 128,
}
USER_VECTOR_WIDTHS = {"behavior_embedding": 256}
VECTOR_WIDTHS = ASSET_VECTOR_WIDTHS | USER_VECTOR_WIDTHS

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_requests": "request_id bigint, kind string, user_id bigint, movie_id bigint, k int",
    "served_lists": "list_id bigint, user_id bigint, served_at bigint",
    "served_entries": """
        entry_id bigint, list_id bigint, movie_id bigint, propensity double, position int, clicked boolean""",
    "assets": """
        asset_id string, created_at timestamp, display_name string, slug string, genre string,
        description string, metadata_text string, scene_text string,
        node_types map<string,int>, script_languages map<string,int>, shaders array<string>,
        structural_embedding array<float>, text_embedding array<float>, mesh_embedding array<float>,
        image_embedding array<float>, audio_embedding array<float>""",
    "user_profiles": """
        user_id string, username string, engine_version string, gpu_vendor string, os_family string,
        behavior_embedding array<float>, session_patterns string""",
    "sessions": """
        session_id string, user_id string, started_at timestamp, duration_seconds int,
        modified_assets array<string>""",
    "session_events": "session_id string, asset_id string, event_order int, action_type string, occurred_at timestamp",
    "session_asset_lines": "line_id bigint, file_name string, raw_line string",
    "interactions": """
        interaction_id string, user_id string, asset_id string, action_type string, rating int,
        event_time bigint, logged_at timestamp""",
    "rec_configs": "config_id string, retriever_strategy string, ranker_strategy string, promoted_items array<string>",
    "rec_requests": """
        request_id bigint, requested_at timestamp, route string, config_id string, user_id string,
        context_asset_id string, k int, retriever_strategy string, ranker_strategy string,
        exploration_factor double, promoted_items array<string>, excluded_items array<string>,
        detailed_output boolean, time_period int""",
    "asset_uploads": """
        upload_id bigint, asset_id string, user_id string, uploaded_at timestamp, display_name string,
        slug string, genre string, scene_input string, metadata_input string, image_input string,
        audio_input string,
        mesh_input struct<meshlets:array<struct<vertices:array<array<float>>,triangles:array<array<int>>>>>""",
    "contributions": """
        contribution_id string, user_id string, asset_id string, session_id string, resource_path string,
        submitted_at timestamp""",
}


def get_schema(table_name: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source``."""
    missing = sorted(set(required_columns) - {name.lower() for name in columns})
    if missing:
        raise ValueError(f"{source} lacks the required columns: {', '.join(missing)}")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read ``<data_dir>/<name>.parquet`` for each table, with its declared schema."""
    return [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in table_names
    ]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one source table."""
    return read_tables(spark, data_dir, table_name)[0]


def read_asset_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a source asset file, checking that required columns exist. Missing optional columns are read as null."""
    require_columns(
        spark.read.parquet(path).columns,
        ["asset_id", "display_name", "slug", "scene_text"],
        path,
    )
    return spark.read.schema(SCHEMAS["assets"]).parquet(path)

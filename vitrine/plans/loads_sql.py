"""Table loads, validation and exports in plain SQL."""

from vitrine.plans.features_sql import METADATA_CTE
from vitrine.plans.shared_sql import FEED_CTE, USAGE_CTE, UUID, utc_date_sql

_VECTOR_WIDTHS = {
    "structural_embedding": 64,
    "text_embedding": 384,
    "mesh_embedding": 256,
    "image_embedding": 512,
    "audio_embedding": 128,
}
_PRIMARY_KEYS = {
    "assets": "asset_id",
    "user_profiles": "user_id",
    "sessions": "session_id",
    "interactions": "interaction_id",
    "contributions": "contribution_id",
}
_PARENT_TABLES = {
    "sessions": ["user_profiles"],
    "session_events": ["sessions", "assets"],
    "interactions": ["user_profiles", "assets"],
    "contributions": ["user_profiles", "assets", "sessions"],
}


def _build_constraint_checks() -> list[tuple[str, str, str, str]]:
    checks = [
        (table, key, "duplicate", f"- count(DISTINCT {key})")
        for table, key in _PRIMARY_KEYS.items()
    ]
    checks += [
        ("assets", name, "length", f"FILTER (len({name}) <> {width})")
        for name, width in _VECTOR_WIDTHS.items()
    ]
    checks += [
        (
            "user_profiles",
            "behavior_embedding",
            "length",
            "FILTER (len(behavior_embedding) <> 256)",
        )
    ]
    for table, parents in _PARENT_TABLES.items():
        for parent in parents:
            key = _PRIMARY_KEYS[parent]
            checks += [
                (table, key, "null", f"FILTER ({key} IS NULL)"),
                (
                    table,
                    key,
                    "format",
                    f"FILTER (NOT regexp_full_match({key}, {UUID}))",
                ),
                (
                    table,
                    key,
                    "orphan",
                    f"FILTER ({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}))",
                ),
            ]
    return checks


CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count(*) AS checked,
               count(*) {count_modifier} AS violations FROM {table}"""
    for table, column, kind, count_modifier in _build_constraint_checks()
)

ASSET_CATALOG_LOAD_SQL = f"""
SELECT asset_id, if(reason IS NULL, 'loaded', 'rejected') AS status, reason,
       coalesce(list_sum(map_values(node_types)), 0)::BIGINT AS node_count,
       coalesce(list_sum(map_values(script_languages)), 0)::BIGINT AS script_count,
       coalesce(len(shaders), 0)::INT AS shader_count,
       {" + ".join(f"({name} IS NOT NULL)::INT" for name in _VECTOR_WIDTHS)} AS vector_count
FROM (
    SELECT *, CASE WHEN NOT regexp_full_match(lower(asset_id), {UUID}) THEN 'asset_id'
        {" ".join(f"WHEN len({name}) <> {width} THEN '{name}'" for name, width in _VECTOR_WIDTHS.items())} END AS reason
    FROM assets)"""

SESSION_ASSET_LOAD_SQL = f"""
WITH {USAGE_CTE}
SELECT line_id, status, session_id, asset_id, usage_count, node_paths FROM classified LEFT JOIN usage USING (line_id)"""

UPLOAD_CATALOG_UPSERT_SQL = """
WITH winners AS (
    SELECT *, min(uploaded_at) OVER (PARTITION BY asset_id) AS first_uploaded_at FROM asset_uploads
    WHERE display_name IS NOT NULL AND slug IS NOT NULL AND scene_input IS NOT NULL AND uploaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY uploaded_at DESC, upload_id DESC) = 1)
SELECT w.asset_id, if(a.asset_id IS NULL, 'inserted', 'updated') AS change, upload_id, w.display_name, w.slug, w.genre,
       scene_input AS scene_text, if(a.asset_id IS NULL, first_uploaded_at, created_at) AS created_at
FROM winners w LEFT JOIN assets a ON a.asset_id = w.asset_id
UNION ALL
SELECT asset_id, 'kept', NULL, display_name, slug, genre, scene_text, created_at
FROM assets ANTI JOIN winners USING (asset_id)"""

SERVICE_STORE_LOAD_SQL = """
WITH offers(table_name, offered, stored, lacking) AS (
    SELECT 'configs', count(*) + 1, 1 + count(*) FILTER (config_id <> '00000000-0000-0000-0000-000000000000'),
           count(*) FILTER (retriever_strategy IS NULL OR ranker_strategy IS NULL) FROM rec_configs
    UNION ALL SELECT 'users', count(*), count(*), 0 FROM user_profiles
    UNION ALL SELECT 'catalog', count(*), count(*), count(*) - count(created_at) FROM assets
    UNION ALL SELECT 'interactions', count(*), count(DISTINCT interaction_id), 0 FROM interactions)
SELECT table_name, run, offered, if(run = 1, stored, 0) AS inserted, offered - inserted AS ignored,
       if(run = 1, lacking, 0) AS defaulted, stored
FROM offers, (SELECT unnest([1, 2]) AS run)"""

NIGHTLY_TRAINING_EXPORT_SQL = f"""
WITH {FEED_CTE}, {METADATA_CTE}
SELECT interaction_id, {utc_date_sql("logged_at")} AS log_date, user_id, asset_id, rating AS label, event_time,
       engine_version, gpu_vendor, os_family, display_name, slug, author_id, genres, license, created_date,
       ({" + ".join(f"coalesce(len({name}), 0)" for name in _VECTOR_WIDTHS)})::INT AS vector_values
FROM feed JOIN user_profiles USING (user_id) JOIN assets USING (asset_id) JOIN metadata USING (asset_id)
WHERE event_time IS NOT NULL"""

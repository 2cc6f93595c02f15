"""Feature extraction in plain SQL. DuckDB has no XML parser, so XMP is parsed with regexes for its typical layout."""

from vitrine.plans.shared_sql import FEED_CTE, RATING_EXAMPLES_CTE, USAGE_CTE, whole


def _json_string_sql(path: str) -> str:
    return f"if(json_type(doc, '{path}') = 'VARCHAR', doc ->> '{path}', NULL)"


def _xml_texts_sql(tag: str) -> str:
    decoded = "x"
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("amp", "&"),
    ):
        decoded = f"replace({decoded}, '&{entity};', '{character}')"
    return f"[{decoded} FOR x IN regexp_extract_all(xmp, '<{tag}>([^<]*)</{tag}>', 1)]"


METADATA_CTE = f"""
documents AS (
    SELECT asset_id, metadata_text,
           if(json_type(try_cast(metadata_text AS JSON)) = 'OBJECT', try_cast(metadata_text AS JSON), NULL) AS doc,
           if(metadata_text LIKE '<x:xmpmeta%</x:xmpmeta>', metadata_text, NULL) AS xmp
    FROM assets),
extracted AS (
    SELECT asset_id,
           CASE WHEN coalesce(metadata_text, '') = '' THEN 'missing' WHEN doc IS NOT NULL THEN 'jsonld'
                WHEN xmp IS NOT NULL THEN 'xmp' ELSE 'malformed' END AS status,
           coalesce({_json_string_sql("$.author")}, {_json_string_sql("/author/@id")}, {_xml_texts_sql("dc:creator")}[1]) AS author,
           CASE json_type(doc, '$.genre') WHEN 'VARCHAR' THEN [doc ->> '$.genre'] WHEN 'ARRAY' THEN doc ->> '$.genre[*]'
                ELSE {_xml_texts_sql("rdf:li")} END AS entries,
           coalesce({_json_string_sql("$.license")}, {_xml_texts_sql("dc:rights")}[1]) AS license,
           coalesce({_json_string_sql("$.dateCreated")}, {_xml_texts_sql("xmp:CreateDate")}[1]) AS created
    FROM documents),
metadata AS (
    SELECT asset_id, status, author AS author_id,
           if(len(entries) > 0, array_to_string([trim(g, ' ') FOR g IN entries], '|'), NULL) AS genres, license,
           try_cast(regexp_extract(created, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS created_date
    FROM extracted)"""

METADATA_FLATTEN_SQL = f"WITH {METADATA_CTE} FROM metadata"

SCENE_FEATURES_SQL = r"""
WITH lines AS (SELECT upload_id, unnest(regexp_split_to_array(scene_input, '\r?\n')) AS line FROM asset_uploads),
kinds(kind, opening, wanted_type, attribute) AS (VALUES
    ('node_type', '[node ', NULL, 'type'),
    ('script_language', '[resource ', 'Script', 'language'),
    ('shader', '[resource ', 'Shader', 'path'))
SELECT upload_id, kind, regexp_extract_all(line, ' ' || attribute || '="([^"]*)"', 1)[1] AS name,
       count(*)::INT AS line_count
FROM lines JOIN kinds
ON starts_with(line, opening) AND (wanted_type IS NULL OR wanted_type = regexp_extract(line, ' type="([^"]*)"', 1))
WHERE name IS NOT NULL GROUP BY ALL"""


def _base64_audit_sql(modality: str) -> str:
    column = f"{modality}_input"
    return f"""
    CASE WHEN coalesce({column}, '') = '' THEN 'missing'
         WHEN regexp_full_match({column}, '[A-Za-z0-9+/]*=?=?') AND length({column}) % 4 = 0 THEN 'ok'
         ELSE 'invalid' END AS {modality}_status,
    if({modality}_status = 'ok', length(rtrim({column}, '=')) * 3 // 4, NULL) AS {modality}_bytes"""


MEDIA_AUDIT_SQL = f"""
WITH meshlets AS (
    SELECT upload_id, coalesce(m.vertices, []) AS vs, coalesce(m.triangles, []) AS ts
    FROM (SELECT upload_id, unnest(mesh_input.meshlets) AS m FROM asset_uploads)),
meshes AS (
    SELECT upload_id, count(*) AS parts, sum(len(vs)) AS vertices, sum(len(ts)) AS triangles, CASE
        WHEN bool_or(len([v FOR v IN vs IF len(v) = 3 AND list_count(v) = 3]) < len(vs)
                  OR len([t FOR t IN ts IF len(t) = 3 AND list_count(t) = 3]) < len(ts)) THEN 'shape'
        WHEN max(len(ts)) > 126 THEN 'oversized'
        WHEN bool_or(len([i FOR i IN flatten(ts) IF i < 0 OR i >= len(vs)]) > 0) THEN 'index'
        ELSE 'ok' END AS status
    FROM meshlets GROUP BY 1)
SELECT upload_id, {_base64_audit_sql("image")}, {_base64_audit_sql("audio")}, coalesce(status, 'missing') AS mesh_status,
       coalesce(parts, 0)::INT AS meshlet_count, coalesce(vertices, 0)::BIGINT AS vertex_count,
       coalesce(triangles, 0)::BIGINT AS triangle_count
FROM asset_uploads LEFT JOIN meshes USING (upload_id)"""

SLUG_TFIDF_SQL = """
WITH terms AS (SELECT asset_id, lower(unnest(regexp_extract_all(slug, '[A-Za-z0-9]+'))) AS term FROM assets)
SELECT asset_id, term, count(*)::INT AS term_count, count(*) OVER (PARTITION BY term) AS document_count,
       count(*) * ln(((SELECT count(*) FROM assets) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS tfidf
FROM terms GROUP BY asset_id, term"""

SESSION_TRAINING_FEATURES_SQL = f"""
WITH {USAGE_CTE}
SELECT session_id, asset_id, user_id, engine_version, gpu_vendor, os_family, node_types, script_languages, shaders,
       behavior_embedding AS user_embedding,
       coalesce(structural_embedding, []) || coalesce(text_embedding, []) AS asset_embedding, usage_count,
       ((SELECT floor(epoch(max(started_at)) / 3600) FROM sessions) - floor(epoch(started_at) / 3600))::BIGINT
       AS hours_since_use
FROM usage JOIN sessions USING (session_id) JOIN user_profiles USING (user_id) JOIN assets USING (asset_id)"""

_CATEGORIES = ("user_id", "engine_version", "gpu_vendor", "os_family", "asset_id")
_MEDIA = " || ".join(
    f"if({whole(name, width)}, {name}::DOUBLE[], repeat([0::DOUBLE], {width}))"
    for name, width in (
        ("mesh_embedding", 256),
        ("image_embedding", 512),
        ("audio_embedding", 128),
    )
)
_VALUE_LISTS = ", ".join(
    f"coalesce(list_sort(list_distinct(list({name}))), []) AS {name}s"
    for name in _CATEGORIES
)
_INDICES = ", ".join(
    f"coalesce(list_position({name}s, {name}) - 1, len({name}s))"
    for name in _CATEGORIES
)

RATING_MODEL_INPUTS_SQL = f"""
WITH {FEED_CTE}, {RATING_EXAMPLES_CTE},
profiled AS (FROM examples JOIN user_profiles USING (user_id)),
vocabularies AS (SELECT {_VALUE_LISTS} FROM profiled WHERE split = 'train')
SELECT interaction_id, split, label, [{_INDICES}]::BIGINT[] AS category_indices, media || [event_time::DOUBLE] AS dense
FROM profiled JOIN (SELECT asset_id, {_MEDIA} AS media FROM assets) USING (asset_id), vocabularies"""

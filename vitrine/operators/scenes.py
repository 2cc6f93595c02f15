"""Extract sparse features from raw scene text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)


def _extract_attribute(name: str) -> Column:
    return get(regexp_extract_all("line", lit(f' {name}="([^"]*)"')), 0)


def count_scene_elements(scenes: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Count the lines declaring each node type, script language and shader path per scene."""
    line = col("line")
    resource_type = when(line.startswith("[resource "), _extract_attribute("type"))

    def build_element(kind: str, attribute: str) -> Column:
        return struct(
            lit(kind).alias("kind"), _extract_attribute(attribute).alias("name")
        )

    parsed_element = (
        when(line.startswith("[node "), build_element("node_type", "type"))
        .when(resource_type == "Script", build_element("script_language", "language"))
        .when(resource_type == "Shader", build_element("shader", "path"))
    )
    lines = scenes.select(key_col, explode(split(text_col, "\r?\n")).alias("line"))
    elements = lines.select(key_col, inline(array(parsed_element))).dropna(
        subset=["name"]
    )
    return elements.groupBy(key_col, "kind", "name").agg(
        count("*").cast("int").alias("line_count")
    )


def build_scene_profiles(
    scenes: DataFrame, elements: DataFrame, key_col: str
) -> DataFrame:
    """Build one row per scene in the catalogue schema: node type and script language counts, and distinct shaders."""

    def collect_sorted(kind: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("kind") == kind, value)))

    map_entry = struct("name", "line_count")
    return (
        scenes.select(key_col)
        .join(elements, key_col, "left")
        .groupBy(key_col)
        .agg(
            map_from_entries(collect_sorted("node_type", map_entry)).alias(
                "node_types"
            ),
            map_from_entries(collect_sorted("script_language", map_entry)).alias(
                "script_languages"
            ),
            collect_sorted("shader", col("name")).alias("shaders"),
        )
    )

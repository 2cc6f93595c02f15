"""Compare the enriched catalog with the output of the individual jobs it combines."""

from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    to_records,
    write_reordered_copy,
    run_sql,
    get_reference_sql,
    to_sorted_tuples,
)
from vitrine.plans import features, loads
from vitrine.sources.tables import read_tables
from vitrine.upkeep.enrichment import EnrichedCatalog


def test_enrichment_matches_individual_jobs_regardless_of_batch_order(
    spark, odd_dir, output, tmp_path
):
    upserted_sql = f"(FROM ({get_reference_sql(loads.upload_catalog_upsert)}) WHERE change <> 'kept')"
    assets_sql = f"""
        SELECT asset_id, description, metadata_input AS metadata_text, scene_input AS scene_text
        FROM asset_uploads SEMI JOIN {upserted_sql} USING (upload_id) LEFT JOIN assets USING (asset_id)"""
    data_dir = write_reordered_copy(
        odd_dir, tmp_path / "winners", assets=run_sql(odd_dir, assets_sql)
    )
    metadata = {
        asset_id: fields
        for asset_id, *fields in to_sorted_tuples(
            run_sql(data_dir, get_reference_sql(features.metadata_flatten))
        )
    }
    text_embeddings = {
        row["asset_id"]: row["embedding"]
        for row in to_records(features.text_embedding_batch(spark, data_dir))
    }
    media_embeddings = {
        row[:2]: row[-1]
        for row in to_sorted_tuples(features.media_embedding_batch(spark, odd_dir))
    }
    scene_rows = to_records(
        run_sql(odd_dir, get_reference_sql(features.scene_features))
    )
    expected = []
    for asset_id, change, upload_id in to_sorted_tuples(
        run_sql(odd_dir, f"SELECT asset_id, change, upload_id FROM {upserted_sql}")
    ):
        upload_scene_rows, kinds = [
            row for row in scene_rows if row["upload_id"] == upload_id
        ], ("node_type", "script_language")
        counts = [
            sum(row["line_count"] for row in upload_scene_rows if row["kind"] == kind)
            for kind in kinds
        ]
        shaders = sorted(
            row["name"] for row in upload_scene_rows if row["kind"] == "shader"
        )
        vectors = [
            media_embeddings.get((upload_id, modality))
            for modality in ("image", "mesh", "audio")
        ]
        expected.append(
            (
                asset_id,
                change,
                upload_id,
                *metadata[asset_id],
                *counts,
                shaders,
                text_embeddings[asset_id],
                *vectors,
            )
        )
    assert_rows_equal(
        loads.upload_catalog_enrichment(spark, odd_dir, output.path), expected
    )

    assets_df, uploads_df = read_tables(spark, odd_dir, "assets", "asset_uploads")
    reordered_output = output.child("other order")
    catalog = EnrichedCatalog(reordered_output, assets_df)
    for batch_df in (uploads_df.filter(col("upload_id") % 2 == 1), uploads_df):
        catalog.merge(batch_df)
    assert_rows_equal(
        catalog.read(), to_sorted_tuples(EnrichedCatalog(output, assets_df).read())
    )
    quarantined_rows = to_sorted_tuples(output.table("set_aside").read())
    assert {"metadata", "image", "mesh"} <= {part for _, _, part, _ in quarantined_rows}
    assert_rows_equal(reordered_output.table("set_aside").read(), quarantined_rows)

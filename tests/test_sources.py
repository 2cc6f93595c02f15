"""Tests for file sources and stored tables: round trips, idempotent reruns and failure recovery."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    to_records,
    write_reordered_copy,
    run_sql,
    get_sample_dir,
    get_reference_sql,
)
from vitrine.plans import loads, movies, reports
from vitrine.runtime import CHECKPOINT_SETTING, new_shared_path
from vitrine.sources import store
from vitrine.sources.csv_files import publish_csv, read_csv, write_csv
from vitrine.sources.rating_files import read_rating_files
from vitrine.sources.tables import read_asset_file, read_tables
from vitrine.upkeep.catalog import UploadCatalog

# Synthetic strings that CSV readers and writers tend to corrupt.
EDGE_CASE_STRINGS = [None, "", " ", '"', '""', "a,b", ' "x" ', "back\\slash\\"]
EDGE_CASE_STRINGS += [
    "l1\nl2",
    "\n\n \n",
    "a\x00b",
    "l1\r\nl2",
    "\r",
    "#é🏮",
    "null",
    "\\N",
]
HEADER = "session_id|asset_id|usage_count|node_paths"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS)]
    input_df = frame(spark, rows, "first string, number int, last string")
    write_csv(input_df, str(tmp_path / "csv"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "csv"), input_df.schema), rows)


def test_published_csv_preserves_nested_values(spark, output):
    rows = [
        (1, [0.5, float("nan"), None, float("inf")], {"a,": 1}),
        (2, [], {}),
        (3, None, None),
    ]
    published_df = publish_csv(
        output,
        "flat",
        frame(spark, rows, "id int, vector array<float>, counts map<string,int>"),
    )
    assert_rows_equal(
        published_df, [(1, rows[0][1], [("a,", 1)]), (2, [], []), (3, None, None)]
    )


def test_rating_file_headers_match_in_any_case_and_order(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'movieId,TITLE,genres\r\n7,"Raft, The",Drama| |War\r\n'
    )
    (tmp_path / "ratings.csv").write_bytes(
        b"Timestamp,userId,note,movieId,rating\r\n100,1,x,7,2.5\r\n"
    )
    expected = [(1, 1, 7, 1.0, 100, "Raft, The", "Drama", "War", "missing", "train")]
    assert_rows_equal(movies.movie_training_set(spark, str(tmp_path)), expected)
    (tmp_path / "ratings.csv").write_text("movieId,rating\n7,2.5\n")
    with pytest.raises(ValueError, match="rated_at, user_id"):
        read_rating_files(spark, str(tmp_path))


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        to_records(
            read_csv(spark, str(tmp_path), frame(spark, [], "a int, b int").schema)
        )


def test_asset_file_missing_required_columns_is_rejected(spark, tmp_path):
    incomplete_table = pa.table(
        {"asset_id": ["a"], "display_name": ["A"], "scene_text": [""]}
    )
    pq.write_table(incomplete_table, tmp_path / "assets.parquet")
    with pytest.raises(ValueError, match="slug"):
        read_asset_file(spark, str(tmp_path / "assets.parquet"))


def test_upserts_replace_and_delete_keys_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIVE_VERSIONS", 3)
    table = output.table("odd {name}", keys=["key"])

    def make_df(*rows):
        return frame(spark, rows, "key string, value int")

    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "one")
    snapshot_df = table.read()
    table.upsert(make_df(("a", 5)), "two", clear=make_df(("a", 0), ("b", 0)))
    assert_rows_equal(table.read(), [("a", 5), ("c", 4)])
    table.upsert(make_df(("b", 6)), "three")
    table.upsert(make_df(("a", 99)), "two")
    assert_rows_equal(table.read(), [("a", 5), ("b", 6), ("c", 4)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_rows_equal(snapshot_df, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LIVE_VERSIONS", 3)
    table = output.table("numbers", keys=["id"], bucket_by="id")
    base_files = set(
        table.replace(spark.range(50_000).withColumn("value", col("id"))).inputFiles()
    )
    for key in range(3):
        table.upsert(
            frame(spark, [(key, -1)], "id bigint, value bigint"),
            clear=spark.range(key + 4, key + 5),
        )
    files = set(table.read().inputFiles())
    assert base_files < files and len({Path(file).parent.parent for file in files}) == 2
    assert_rows_equal(
        table.read(only=spark.range(8)), [(0, -1), (1, -1), (2, -1), (3, 3), (7, 7)]
    )


def test_ratings_with_text_column_are_read_in_multiple_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n7,"Two\nlines",Drama\n')
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp,note\n" + "1,7,2.5,100,x\n" * 500
    )
    ratings_df, movies_df = read_rating_files(spark, str(tmp_path))
    assert ratings_df.select(spark_partition_id()).distinct().count() > 1
    assert (ratings_df.count(), movies_df.first()["title"]) == (500, "Two\nlines")


def test_only_jobs_modify_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.variant.allowDuplicateKeys"
    read_tables(session, get_sample_dir("sf0.001"), "assets")
    assert session.conf.get(config_key, None) is None
    reports.favorite_genres(session, get_sample_dir("sf0.001"))
    assert session.conf.get(config_key) == "true"


def test_failed_write_preserves_previous_contents(spark, output):
    table = output.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    files_before = set(Path(table.path).rglob("*"))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(1, numPartitions=1).select(
                raise_error("broken").cast("bigint").alias("id")
            )
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.replace(spark.range(5, 6)), [(5,)])
    assert files_before < set(Path(table.path).rglob("*"))


@pytest.mark.parametrize(
    "job",
    [
        loads.nightly_training_export,
        loads.asset_catalog_load,
        reports.contribution_retraining_batches,
    ],
)
def test_job_is_idempotent(spark, output, job):
    job(spark, get_sample_dir("sf0.001"), output.path)
    assert_matches_sql(
        job(spark, get_sample_dir("sf0.001"), output.path),
        get_sample_dir("sf0.001"),
        get_reference_sql(job),
    )


def test_session_asset_load_is_idempotent(spark, output):
    for _ in range(2):
        lines_df = loads.session_asset_load(
            spark, get_sample_dir("sf0.001"), output.path
        )
    assert (
        output.table("session_assets").read().count()
        == lines_df.filter("status = 'loaded'").count()
    )
    assert (
        output.table("rejected_lines").read().count()
        == lines_df.filter("status <> 'loaded'").count()
    )


def test_nightly_export_publishes_only_missing_dates(spark, tmp_path, output):
    data_dir = get_sample_dir("sf0.001")
    job = reports.nightly_trends_export
    early_interactions = run_sql(
        data_dir,
        "FROM interactions WHERE logged_at < TIMESTAMPTZ '2023-12-20 00:00:00+00'",
    )
    job(
        spark,
        write_reordered_copy(
            data_dir, tmp_path / "early", interactions=early_interactions
        ),
        output.path,
    )
    for _ in range(2):
        assert_matches_sql(
            job(spark, data_dir, output.path), data_dir, get_reference_sql(job)
        )


def test_catalog_merge_is_independent_of_upload_order(spark, odd_dir, output):
    assets_df, uploads_df = read_tables(spark, odd_dir, "assets", "asset_uploads")
    catalog = UploadCatalog(output)
    is_recent = col("uploaded_at") > lit(datetime(2023, 12, 15, tzinfo=UTC))
    catalog.start_from(assets_df)
    for batch_filter in (is_recent, ~is_recent, col("upload_id") % 2 == 0):
        catalog.merge(uploads_df.filter(batch_filter))
    assert_matches_sql(
        catalog.read(), odd_dir, get_reference_sql(loads.upload_catalog_upsert)
    )


def test_shared_paths_are_under_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert new_shared_path(session, "work").startswith(f"{tmp_path}/work-")


def test_shared_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_shared_path(cluster_session, "work")

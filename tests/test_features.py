"""Test feature extraction on handcrafted rows."""

import math
from datetime import UTC, date, datetime

import hypothesis
import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    run_sql,
    get_sample_dir,
    get_reference_sql,
    to_sorted_tuples,
    write_tables,
)
from vitrine.functions.times import epoch_hour, utc_date, week_start
from vitrine.functions.vectors import (
    cosine_similarity,
    is_normalizable,
    is_finite_vector,
)
from vitrine.operators.metadata import flatten_metadata
from vitrine.operators.vocabulary import encode, fit_vocabulary
from vitrine.plans import evaluation, features, loads, reports

NAN = float("nan")
ALL_NULLS = (None, None, None, None)


def xmp(*descriptions: str) -> str:
    body = "".join(
        f'<rdf:Description rdf:about="">{content}</rdf:Description>'
        for content in descriptions
    )
    namespaces = " ".join(
        f'xmlns:{prefix}="urn:example:{prefix}"' for prefix in ("x", "rdf", "dc", "xmp")
    )
    return f"<x:xmpmeta {namespaces}><rdf:RDF>{body}</rdf:RDF></x:xmpmeta>"


def test_metadata_is_parsed_strictly(spark):
    subject = "<dc:subject><rdf:Bag>\n <rdf:li> A </rdf:li>\n <rdf:li>b&#233;</rdf:li></rdf:Bag></dc:subject>"
    # Synthetic test data, including intentionally malformed documents.
    cases = {
        None: ("missing", *ALL_NULLS),
        "": ("missing", *ALL_NULLS),
        " ": ("malformed", *ALL_NULLS),
        "[1, 2]": ("malformed", *ALL_NULLS),
        '{"author": "a"': ("malformed", *ALL_NULLS),
        '{"author": "a"} {}': ("malformed", *ALL_NULLS),
        '{"author": "a"}, {}': ("malformed", *ALL_NULLS),
        "{'author': 'a'}": ("malformed", *ALL_NULLS),
        " {} ": ("jsonld", *ALL_NULLS),
        '{"license": "old", "license": "\\u00e9\\n"}': (
            "jsonld",
            None,
            None,
            "é\n",
            None,
        ),
        '{"author": 5, "genre": [], "license": true, "dateCreated": 20230101}': (
            "jsonld",
            *ALL_NULLS,
        ),
        '{"Author": "a", "x": {"license": "inner"}, "genre": {"a": "b"}}': (
            "jsonld",
            *ALL_NULLS,
        ),
        '{"author": {"@id": "a"}, "genre": " G ", "dateCreated": "2023-02-30"}': (
            "jsonld",
            "a",
            "G",
            None,
            None,
        ),
        '{"genre": ["b", "", "b "], "dateCreated": "2024-02-29T23"}': (
            "jsonld",
            None,
            "b||b",
            None,
            date(2024, 2, 29),
        ),
        "<other/>": ("xmp", *ALL_NULLS),
        xmp("<dc:creator>a</dc:creator>")[:-1]: ("malformed", *ALL_NULLS),
        xmp("<dc:creator>a</dc:creator>") + "tail": ("malformed", *ALL_NULLS),
        xmp("<dc:rights>a & b</dc:rights>"): ("malformed", *ALL_NULLS),
        xmp("<dc:creator>007</dc:creator><dc:rights> a &amp; b </dc:rights>"): (
            "xmp",
            "007",
            None,
            " a & b ",
            None,
        ),
        xmp("<dc:creator>a</dc:creator>") * 2: ("malformed", *ALL_NULLS),
        "<other/><other/>": ("malformed", *ALL_NULLS),
        "<other><other/></other><!-- end -->": ("xmp", *ALL_NULLS),
        "<other></another>": ("malformed", *ALL_NULLS),
        "<!DOCTYPE x:xmpmeta>\n"
        + xmp("<dc:creator>a</dc:creator>"): ("xmp", "a", None, None, None),
        '<!DOCTYPE x SYSTEM "absent.dtd" [<!ENTITY me "a]>b">]>'
        + xmp("<dc:creator>&me;</dc:creator>"): (("xmp", "a]>b", None, None, None)),
        xmp("<dc:creator>&me;</dc:creator>"): ("malformed", *ALL_NULLS),
        xmp(
            subject.replace("Bag", "Alt").replace("<rdf:li>", '<rdf:li xml:lang="en">')
        ): (("xmp", None, "A|bé", None, None)),
        xmp("<dc:subject><rdf:Bag/></dc:subject>"): ("xmp", *ALL_NULLS),
        '<?xml version="1.0"?>\n'
        + xmp(subject, "<xmp:CreateDate>2021-03-04</xmp:CreateDate>")
        + "\n": (("xmp", None, "A|bé", None, date(2021, 3, 4))),
    }
    flattened_df = flatten_metadata(frame(spark, zip(cases), "metadata_text string"))
    assert {
        text: tuple(fields) for text, *fields in to_sorted_tuples(flattened_df)
    } == cases


def test_scene_parsing_requires_exact_attribute_matches(spark, tmp_path, output):
    lines = [
        '[node type="Mesh" type="Light"]',
        '[node base_type="Light" type="Mesh"]\r',
        '; [node type="Light"]',
        ' [node type="Light"]',
        '[node type=""]',
        '[resource language="Quill" type="Script"]',
        '[resource type="Script" path="a.ql"]',
        '[resource type="shader" path="b.frag"]',
        '[resource type="Shader" path=" c.frag"]',
    ]
    uploads = [{"upload_id": 1, "scene_input": "\n".join(lines)}, {"upload_id": 2}]
    result_df = features.scene_features(
        spark, write_tables(tmp_path / "data", asset_uploads=uploads), output.path
    )
    expected = [
        ("node_type", "Mesh", 2),
        ("node_type", "", 1),
        ("script_language", "Quill", 1),
        ("shader", " c.frag", 1),
    ]
    assert_rows_equal(result_df, [(1, *feature) for feature in expected])
    profiles_df = output.table("scene_features").read()
    assert_rows_equal(
        profiles_df,
        [(1, [("", 1), ("Mesh", 2)], [("Quill", 1)], [" c.frag"]), (2, [], [], [])],
    )


def test_invalid_media_is_flagged_and_quarantined(spark, tmp_path, output):
    vertices = [[0.0, 0.0, 1.0]] * 3
    # Synthetic test data, including invalid base64 and malformed meshes.
    cases = [
        (
            "QUI=",
            "ok",
            [{"vertices": vertices, "triangles": [[0, 1, 2]] * 126}, None],
            "ok",
        ),
        (
            "QQ==",
            "ok",
            [{"vertices": vertices, "triangles": [[0, 1, 9]] * 127}],
            "oversized",
        ),
        ("QUI", "invalid", [{"vertices": vertices, "triangles": [[0, 1, 3]]}], "index"),
        ("QUJ\n", "invalid", [{"vertices": None, "triangles": [[0, 0, 0]]}], "index"),
        (
            "Q===",
            "invalid",
            [{"vertices": [[0.0, None, 1.0]], "triangles": None}],
            "shape",
        ),
        ("QQ=Q", "invalid", [{"vertices": vertices, "triangles": [None]}], "shape"),
        ("", "missing", [], "missing"),
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "image_input": image,
            "mesh_input": {"meshlets": meshlets},
        }
        for upload_id, (image, _, meshlets, _) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path / "data", asset_uploads=uploads)
    audit_df = features.media_audit(spark, data_dir)
    expected_statuses = [
        (upload_id, image_status, mesh_status)
        for upload_id, (_, image_status, _, mesh_status) in enumerate(cases)
    ]
    assert_rows_equal(
        audit_df.select("upload_id", "image_status", "mesh_status"), expected_statuses
    )
    assert_matches_sql(audit_df, data_dir, get_reference_sql(features.media_audit))

    encoders = {
        "image": lambda payloads: np.array(
            [[len(payload)] * 512 for payload in payloads]
        )
    }
    embeddings_df = features.media_embedding_batch(
        spark, data_dir, output.path, encoders
    )
    assert_rows_equal(
        embeddings_df.filter("modality = 'image'"),
        [(0, "image", 512, [2.0] * 512), (1, "image", 512, [1.0] * 512)],
    )
    assert (embeddings_df.count(), output.table("invalid_media").read().count()) == (
        3,
        9,
    )


def test_media_embeddings_depend_only_on_input(spark, odd_dir):
    embeddings = features.media_embedding_batch(spark, odd_dir).toArrow()
    for modality in ("image", "mesh", "audio"):
        sql = f"""
            SELECT count(*), count(embedding), count(DISTINCT embedding), count(DISTINCT {modality}_input),
                   count(DISTINCT (embedding, {modality}_input))
            FROM ({get_reference_sql(features.media_audit)}) JOIN asset_uploads USING (upload_id)
            LEFT JOIN (FROM vectors WHERE modality = '{modality}' AND len(embedding) = width) USING (upload_id)
            WHERE {modality}_status = 'ok'"""
        ((valid_count, embedded_count, *distinct_counts),) = to_sorted_tuples(
            run_sql(odd_dir, sql, vectors=embeddings)
        )
        assert valid_count == embedded_count > 0
        assert len(set(distinct_counts)) == 1


def test_pair_features_include_all_interactions_and_negative_samples(spark, odd_dir):
    pairs = features.training_pair_features(spark, odd_dir).toArrow()
    sql = """
        WITH targets AS (
            SELECT user_id, asset_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS target
            FROM (SELECT DISTINCT * FROM interactions) WHERE asset_id NOTNULL GROUP BY user_id, asset_id),
        described AS (
            SELECT *, coalesce(behavior_embedding, []) || coalesce(structural_embedding, [])
                      || coalesce(text_embedding, []) AS v
            FROM (SELECT user_id, asset_id FROM pairs) FULL JOIN targets USING (user_id, asset_id)
            JOIN user_profiles USING (user_id) JOIN assets USING (asset_id))
        SELECT user_id, asset_id, len(v), sqrt(coalesce(list_sum([x::DOUBLE ** 2 FOR x IN v IF isfinite(x)]), 0)),
               coalesce(target, 0) FROM described"""
    expected = to_sorted_tuples(run_sql(odd_dir, sql, pairs=pairs))
    assert_rows_equal(pairs, expected)
    assert 0.4 < np.mean([target == 0 for *_, target in expected]) <= 0.5
    assert spark.sql(
        "SELECT every(size(features) = feature_length) FROM training_pair_features"
    ).first()[0]


def test_vector_validation_and_cosine_similarity(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, -2.0],
        [0.0, -0.0],
        [1.0, NAN],
        [-math.inf, 1.0],
        [1.0, None],
        [1.0],
        [],
        None,
    ]
    df = frame(
        spark,
        [(n, v, [3.0, 0.0]) for n, v in enumerate(vectors)],
        "n int, v array<float>, x array<float>",
    )
    validation_df = df.select("n", is_finite_vector("v", 2), is_normalizable("v", 2))
    assert_rows_equal(validation_df, [(n, n < 3, n < 2) for n in range(len(vectors))])
    similarity_df = df.filter("n not in (3, 4)").select(
        "n", cosine_similarity("v", "x")
    )
    assert_rows_equal(
        similarity_df, [(0, 1.0), (1, 0.0)] + [(n, None) for n in (2, 5, 6, 7, 8)]
    )


def test_vocabulary_encoding_sorts_numerically_and_can_drop_unknown_values(spark):
    train_df = frame(
        spark, [(10, "a"), (9, "B"), (-1, ""), (9, None)], "id bigint, tag string"
    )
    df = train_df.union(frame(spark, [(11, "a")], "id bigint, tag string"))
    encoded_df = encode(
        df, fit_vocabulary(train_df, ["id", "tag"]), ["id", "tag"], drop_unknown=True
    )
    assert_rows_equal(
        encoded_df.select("id", "id_index", "tag_index"),
        [(-1, 0, 0), (9, 1, 1), (10, 2, 2)],
    )


def test_date_functions_use_utc(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
        datetime(2024, 1, 7, 23, 30, tzinfo=UTC),
    ]
    result_df = frame(spark, zip(timestamps), "time timestamp").select(
        epoch_hour("time"), utc_date("time"), week_start("time")
    )
    assert_rows_equal(
        result_df,
        [
            (-1, date(1969, 12, 31), date(1969, 12, 29)),
            (473519, date(2024, 1, 7), date(2024, 1, 1)),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.nightly_trends_export,
        evaluation.hit_rate_monitor,
        loads.nightly_training_export,
    ],
)
def test_jobs_ignore_session_time_zone(spark, settings, job):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(
        job(spark, get_sample_dir("sf0.001")),
        get_sample_dir("sf0.001"),
        get_reference_sql(job),
    )

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    make_shingles,
)
from tests.support import frame, to_records
from vitrine.llm.sketches import (
    SKETCH_SIZE,
    bottom_k_sketch,
    estimate_containment,
    estimate_distinct_shingles,
    merge_sketches_by_group,
    merge_sketches,
    estimate_jaccard,
)


def compare_sketches(spark, pairs: list[tuple]) -> list[dict]:
    df = frame(spark, pairs, "left string, right string")
    df = df.withColumns({"a": bottom_k_sketch("left"), "b": bottom_k_sketch("right")})
    estimates = {
        "near": estimate_jaccard("a", "b"),
        "within": estimate_containment("a", "b"),
        "distinct": estimate_distinct_shingles("a"),
    }
    return to_records(df.withColumns(estimates | {"merged": merge_sketches("a", "b")}))


@pytest.mark.parametrize(
    "size, tolerance", [(60, 1e-12), (3000, 0.15)], ids=["exact", "estimated"]
)
def test_estimates_are_within_tolerance(spark, size, tolerance):
    pairs = []
    for shift in range(40):
        words = generate_text(shift, 2 * size).split()
        pairs.append((" ".join(words[:size]), " ".join(words[shift * size // 40 :])))
    errors = []
    for row in compare_sketches(spark, pairs):
        left = set(make_shingles(row["left"], 5))
        right = set(make_shingles(row["right"], 5))
        errors.append(row["near"] - len(left & right) / len(left | right))
        assert row["within"] == pytest.approx(
            len(left & right) / len(left), abs=1.5 * tolerance
        )
        assert row["distinct"] == pytest.approx(len(left), rel=2.5 * tolerance)
    assert (
        max(map(abs, errors)) <= tolerance
        and abs(sum(errors) / len(errors)) <= tolerance / 8
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text("whole", 2000).split()
    chunked, full = compare_sketches(
        spark, [(" ".join(words[:704]), " ".join(words[700:])), (" ".join(words), None)]
    )
    assert chunked["merged"] == full["a"] == full["merged"] == sorted(set(full["a"]))


def test_merge_by_group_returns_bottom_k_of_union(spark):
    rows = [*((i % 2 or None, generate_text(i % 30, 50)) for i in range(90)), (5, None)]
    sketches = create_corpus_df(spark, rows).withColumn(
        "sketch", bottom_k_sketch("text")
    )
    expected = {}
    for row in to_records(sketches):
        expected[row["doc_id"]] = sorted(
            {*expected.get(row["doc_id"], []), *row["sketch"]}
        )[:SKETCH_SIZE]
    assert {
        row["doc_id"]: row["sketch"]
        for row in to_records(merge_sketches_by_group(sketches, ["doc_id"]))
    } == expected
    assert merge_sketches_by_group(sketches.limit(0), ["doc_id"]).count() == 0


def test_edge_case_jaccard_is_one_for_identical_and_zero_for_unrelated_texts(spark):
    texts = [text for _, text in make_edge_case_rows()]
    for row in compare_sketches(
        spark, [(text, other) for text in texts for other in (text, "something else")]
    ):
        assert len(row["a"]) == min(
            len(set(make_shingles(row["left"], 5))), SKETCH_SIZE
        )
        assert row["near"] == (row["left"] == row["right"])


def test_null_sketches_return_null_estimates(spark):
    null_sketch = lit(None).cast("array<bigint>")
    sketch = lit([1 << 40])
    estimates = spark.range(1).select(
        estimate_jaccard(null_sketch, sketch),
        estimate_containment(sketch, null_sketch),
        estimate_distinct_shingles(null_sketch),
    )
    assert tuple(estimates.first()) == (None, None, None)

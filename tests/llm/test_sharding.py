import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_corpus_df,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_counts_near_expected, assert_rows_equal, to_records
from vitrine.llm.jobs import shuffled_shards
from vitrine.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def sort_and_check_shards(rows: list[dict], num_shards: int) -> list[dict]:
    """Return the rows sorted by shard and slot, asserting that shards are balanced and slots are contiguous."""
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(num_shards)]
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert max(sizes) - min(sizes) <= 1
    assert [row["slot"] for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    return sorted_rows


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(tuple(fisher_yates(4, str(seed))) for seed in range(24_000))
    assert_counts_near_expected(counts, dict.fromkeys(permutations(range(4)), 1000))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = create_corpus_df(spark, [(i, "one text for all") for i in range(3000)])
    baseline, repartitioned, reseeded = (
        [
            row["doc_id"]
            for row in sort_and_check_shards(
                to_records(shuffle_into_shards(df, 7, seed, bucket_bytes=20_000)), 7
            )
        ]
        for df, seed in ((docs, 1), (docs.repartition(5, "doc_id"), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded and sorted(baseline) == list(
        range(3000)
    )
    assert (
        abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.08
        and abs(np.corrcoef(baseline[1:], baseline[:-1])[0, 1]) < 0.08
    )


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows()
    written = sort_and_check_shards(
        to_records(
            write_shards(
                create_corpus_df(spark, rows),
                str(tmp_path / "out"),
                3,
                bucket_bytes=99_000,
            )
        ),
        3,
    )
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(rows)
    assert_extra_columns_unchanged(written)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 3 and all(
        file_slots == sorted(file_slots) for file_slots in slots_per_file
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    assert (
        len(
            sort_and_check_shards(
                to_records(
                    shuffle_into_shards(
                        create_corpus_df(spark, make_edge_case_rows()[:3]), 16
                    )
                ),
                16,
            )
        )
        == 3
    )
    assert (
        write_shards(create_corpus_df(spark, []), str(tmp_path / "out"), 4).count() == 0
    )


def test_sample_report(spark, odd_dir):
    report = shuffled_shards(spark, odd_dir)
    sort_and_check_shards(to_records(report), 16)
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_sample_rows(odd_dir)
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in texts
    ]
    assert_rows_equal(report.drop("shard", "slot"), expected)


def test_duplicate_rows_are_shuffled_independently(spark, monkeypatch):
    monkeypatch.setattr("vitrine.operators.skew.LARGE_GROUP", 100)
    rows = (
        [(i, f"text {i}") for i in range(800)] * 2
        + [(None, "the same")] * 800
        + [(800, None)]
    )
    actual = to_records(
        shuffle_into_shards(create_corpus_df(spark, rows), 8, bucket_bytes=4000)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    expected_positions = [
        (shard, slot) for shard in range(8) for slot in range(300 + (shard == 7))
    ]
    assert sorted((row["shard"], row["slot"]) for row in actual) == expected_positions
    doc_shard_counts = Counter((row["doc_id"], row["shard"]) for row in actual)
    assert all(60 < doc_shard_counts[None, shard] < 140 for shard in range(8))
    assert 60 < list(doc_shard_counts.values()).count(2) < 140

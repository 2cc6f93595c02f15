import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import (
    assert_extra_columns_unchanged,
    replace_words,
    brute_force_components,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    make_shingles,
)
from tests.support import assert_rows_equal, frame, to_records
from vitrine.llm.components import EDGES_SCHEMA, connected_components
from vitrine.llm.jobs import simhash_groups
from vitrine.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text: str | None) -> int:
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in make_shingles(text, 3)
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_components(
        [value for _, value in fingerprints],
        lambda left, right: (left ^ right).bit_count() <= 3,
    )

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = generate_text("base", 600)
    near_duplicates = [(9 + i, replace_words(base, i)) for i in range(60)]
    return [
        *make_edge_case_rows(),
        (7, base.upper()),
        (8, base.replace(" ", " \n")),
        *near_duplicates,
    ]


def test_sample_groups_match_brute_force(spark, odd_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(odd_dir)]
    )
    assert_rows_equal(
        simhash_groups(spark, odd_dir),
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )


def test_edge_case_groups_match_brute_force(spark, rows):
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(create_corpus_df(spark, rows)), expected
    )


def test_dedup_keeps_one_row_per_group(spark, rows):
    # Two unrelated texts share ID 1007, so it is the representative of two groups.
    expected = Counter([*{group_id for _, _, group_id in reference_groups(rows)}, 1007])
    deduped = to_records(drop_near_duplicates(create_corpus_df(spark, rows)))
    assert Counter(row["doc_id"] for row in deduped) == expected
    assert_extra_columns_unchanged(deduped)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (row,) = (
        spark.range(1)
        .select(simhash(lit(" Two\tWörds ")), xxhash64(lit("two wörds")))
        .collect()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("max_distance, segments", [(3, None), (5, 2)])
def test_oversized_buckets_preserve_connected_components(spark, max_distance, segments):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(5)}
    while len(values) < 500:
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(32, 64)]), rng.randint(1, max_distance + 1)
        )
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in bits_to_flip))
    groups = brute_force_components(
        values, lambda left, right: (left ^ right).bit_count() <= max_distance
    )
    fingerprints = frame(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    )
    actual = connected_components(
        find_hamming_edges(fingerprints, max_distance, segments, block_size=3)
    )
    assert_rows_equal(
        actual,
        [
            (signed(value), min(map(signed, group)))
            for value, group in groups.items()
            if len(group) > 1
        ],
    )


def test_path_and_star_graphs_connect_across_partitions(spark):
    path_nodes = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (999, 100),
    ]
    actual = connected_components(
        frame(spark, edges, EDGES_SCHEMA).repartition(8), links_per_task=25
    )
    assert_rows_equal(
        actual,
        [
            *((node, 0) for node in path_nodes),
            *((node, 100) for node in [*range(100, 200), 999]),
        ],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).count() == 0

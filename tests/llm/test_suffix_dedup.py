import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_unchanged,
    replace_words,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_records, get_sample_dir
from vitrine.llm.jobs import repeated_bytes
from vitrine.llm.suffix_dedup import (
    compute_lcp_lengths,
    remove_repeated_bytes,
    sort_suffixes,
)


def reference_dedup(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=120),
    st.integers(1, 20),
    st.randoms(),
)
def test_two_stage_suffix_sort_matches_naive_sort(values, depth, rng):
    data = np.array(values, np.uint8)
    raw = bytes(values)
    positions = range(max(len(raw) - depth + 1, 0))
    starts = sorted(rng.sample(positions, rng.randint(0, len(positions))))
    suffixes = sort_suffixes(data, np.array(starts, np.int64), depth)
    prefixes = [raw[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == starts and prefixes == sorted(prefixes)
    expected_lcp = [
        max(n for n in range(depth + 1) if left[:n] == right[:n])
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_lengths(data, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, block_bytes", [(200, 1 << 20), (40, 300)], ids=["roomy", "crowded anchors"]
)
def test_dedup_matches_brute_force(spark, length, block_bytes):
    base = generate_text("base", 200)
    quote = generate_text("quote", 80).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        *((i, replace_words(base, 7 * i)) for i in range(25)),
        (30, f"1{quote[:length]}2"),
        (31, f"3{quote[:length]}4"),
        (32, f"5{quote[-length + 1 :]}"),
        (33, f"6{quote[-length + 1 :]}"),
        (34, "z" * length),
        (35, "y" * (length + 1)),
        (36, f"{generate_text('self', 60)} and {generate_text('self', 60)}"),
        (37, f"ä{generate_text('split', 60)}ö"),
        (38, f"Ĥ{generate_text('split', 60)}ü"),
    ]
    expected = reference_dedup([text for _, text in rows], length)
    actual = to_records(
        remove_repeated_bytes(create_corpus_df(spark, rows), length, block_bytes)
    )
    results = [
        (
            row["doc_id"],
            row["text"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept"],
        )
        for row in actual
    ]
    assert sorted(results, key=repr) == sorted(
        ((*row, *result) for row, result in zip(rows, expected)), key=repr
    )
    assert_extra_columns_unchanged(actual)


def test_very_long_near_duplicates(spark):
    text = (
        np.random.default_rng(8)
        .integers(97, 123, 3_000_000, np.uint8)
        .tobytes()
        .decode()
    )
    actual = remove_repeated_bytes(
        create_corpus_df(
            spark, [(1, text), (2, f"{text[:1_000_000]}?{text[1_000_000:]}")]
        )
    )
    assert_rows_equal(
        actual.select("doc_id", "kept", F.size("removed")), [(1, b"", 1), (2, b"?", 2)]
    )


def test_sample_report(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = read_sample_rows(data_dir)
    expected = []
    for doc, (spans, deduped) in zip(
        docs, reference_dedup([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    report = repeated_bytes(spark, data_dir)
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 4 + ["string"]
    assert_rows_equal(report, expected)


def test_empty_table(spark):
    assert remove_repeated_bytes(create_corpus_df(spark, [])).count() == 0

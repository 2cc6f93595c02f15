import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_records
from vitrine.llm.token_counts import TokenCounter

EDITED_DOCS_SCHEMA = "doc_id bigint, text string, edits array<struct<start: int, length: int, text: string>>"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "'",
    "'ll",
    "s",
    "it",
    "word",
    "12",
    ",",
    ".",
    "汉字",
    "。",
    "<|endoftext|>",
]

TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)
TOKENIZER.encode_special_tokens = True


def reference_token_count(text: str | None) -> int:
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter(spark)


def test_incremental_counts_match_reference_after_random_edits(
    spark, counter, tmp_path
):
    rng, rows, expected = random.Random(4), [], {}
    for doc_id in range(400):
        original_text = text = "".join(
            rng.choices(FRAGMENTS, k=rng.choice([0, 3, 100, 600]))
        )
        edits = []
        for _ in range(12):
            start = rng.choice(
                [
                    0,
                    len(text),
                    rng.randint(0, len(text)),
                    min(len(text), rng.randint(126, 134)),
                ]
            )
            length = rng.choice([0, 1, 5, 400])
            inserted = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 300])))
            edits.append({"start": start, "length": length, "text": inserted})
            text = text[:start] + inserted + text[start + length :]
        rows.append((doc_id, original_text, edits))
        expected[doc_id] = (text, reference_token_count(text))
    partially_edited = counter.apply_edits(
        counter.index(create_corpus_df(spark, rows, EDITED_DOCS_SCHEMA)),
        F.slice("edits", 1, 6),
    )
    partially_edited.write.parquet(str(tmp_path / "halfway"))
    actual = to_records(
        counter.apply_edits(
            spark.read.parquet(str(tmp_path / "halfway")), F.slice("edits", 7, 6)
        )
    )
    assert {row["doc_id"]: (row["text"], row["n_tokens"]) for row in actual} == expected
    for sums in (sums for row in actual for sums in row["token_tree"].values()):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )
    assert all(row["token_tree"]["chars"][1] == len(row["text"]) for row in actual)
    assert_extra_columns_unchanged(actual)


def test_small_edit_reencodes_only_small_part_of_long_text(spark, counter):
    docs = create_corpus_df(
        spark,
        [
            (
                1,
                generate_text("long", 30_000),
                [{"start": 90_000, "length": 3, "text": "new"}],
            )
        ],
        EDITED_DOCS_SCHEMA,
    )
    (row,) = to_records(counter.apply_edits(counter.index(docs), "edits"))
    assert row["n_reencoded"] < 300 and row["n_tokens"] == reference_token_count(
        row["text"]
    )


def test_edge_case_rows(spark, counter):
    rows = [*make_edge_case_rows(), (1, " " * 1_100_000 + "x")]
    actual = to_records(counter.index(create_corpus_df(spark, rows)))
    assert len(actual) == len(rows) and all(
        row["n_tokens"] == reference_token_count(row["text"]) for row in actual
    )
    assert (
        counter.apply_edits(
            counter.index(create_corpus_df(spark, [], EDITED_DOCS_SCHEMA)), "edits"
        ).collect()
        == []
    )


def test_edge_case_edits_and_null_token_trees(spark, counter):
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("some text", [None, (None, 4, "x")], "some text"),
        (
            "some text",
            [(-3, None, "a "), (99, 5, "!"), (2, 5, None), (1, -4, "")],
            "a text!",
        ),
    ]
    indexed = counter.index(
        create_corpus_df(
            spark, [(i, *case[:2]) for i, case in enumerate(cases)], EDITED_DOCS_SCHEMA
        )
    )
    indexed = indexed.withColumn(
        "token_tree", when(col("doc_id") < 3, col("token_tree"))
    )
    for row in to_records(counter.apply_edits(indexed, "edits")):
        assert (row["text"], row["n_tokens"]) == (
            cases[row["doc_id"]][2],
            reference_token_count(cases[row["doc_id"]][2]),
        )

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_records
from vitrine.llm.jobs import piece_round_trip
from vitrine.llm.piece_tokenizer import DEFAULT_MODEL, PieceTokenizer, read_vocabulary

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
VOCABULARY = read_vocabulary(MODEL_PATH)

REPEATED_CHAR_RUNS = [" " * 19, "a" * 70, "=" * 33]
FRAGMENTS = st.sampled_from(
    [
        *REPEATED_CHAR_RUNS,
        " ",
        "▁",
        "\r\n",
        "the",
        "ing",
        ");",
        "<s>",
        "<0x41>",
        "é",
        "7",
    ]
)
TOKEN_IDS = st.one_of(
    st.integers(0, 300),
    st.integers(0, 31_999),
    st.sampled_from([1, 2, 28_705, 229, 153, 132]),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.one_of(FRAGMENTS, st.text(max_size=6)), max_size=12).map("".join),
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(texts):
    assert VOCABULARY.encode(pa.array(texts, pa.string())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=6))
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_sequences):
    decoded = VOCABULARY.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) or "" for ids in id_sequences
    ]


def test_encode_matches_sentencepiece_for_every_piece():
    pieces = REFERENCE_TOKENIZER.id_to_piece(
        list(range(REFERENCE_TOKENIZER.get_piece_size()))
    )
    texts = [*pieces, *map(str.__add__, pieces, reversed(pieces))]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_decode_rejects_unknown_ids():
    with pytest.raises(ValueError, match="token ids"):
        VOCABULARY.decode(pa.array([[5, 32_000]]))


def test_round_trip_of_edge_case_rows_and_very_long_words(spark):
    rows = [
        *make_edge_case_rows(),
        (1, " " * 100_000),
        (2, generate_text("joined", 20_000).replace(" ", "")),
    ]
    tokenizer = PieceTokenizer(spark)
    encoded = create_corpus_df(spark, rows).withColumn("ids", tokenizer.encode("text"))
    actual = to_records(encoded.withColumn("decoded", tokenizer.decode("ids")))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == REFERENCE_TOKENIZER.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")
    assert (
        create_corpus_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_sample_report(spark, odd_dir):
    expected = []
    for doc in read_sample_rows(odd_dir):
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "")
        hash_inputs = (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids) or "")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_rows_equal(piece_round_trip(spark, odd_dir), expected)

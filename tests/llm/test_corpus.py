import random
import re

from tests.llm.support import create_corpus_df, generate_text
from tests.support import assert_rows_equal, frame, to_records
from vitrine.llm.corpus import DOC_KEY, excerpts, to_keyed_corpus, remove_spans


def create_spans_df(spark, docs, rows: list[tuple[int, int, int]]):
    return frame(spark, rows, "doc_id bigint, start int, end int").join(
        docs.select(*DOC_KEY).distinct(), "doc_id"
    )


def test_duplicate_rows_yield_each_excerpt_once(spark):
    docs = to_keyed_corpus(
        create_corpus_df(spark, [(1, "first text")] * 500 + [(2, "second text")])
    )
    actual = excerpts(
        docs, create_spans_df(spark, docs, [(1, 0, 5), (1, 3, 8), (2, 7, 11)])
    )
    assert_rows_equal(
        actual.select("doc_id", "text"), [(1, b"first"), (1, b"st te"), (2, b"text")]
    )


def test_nested_adjacent_and_duplicate_spans_are_merged(spark):
    rng = random.Random(4)
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(40)}
    starts = [(doc_id, rng.randrange(60)) for doc_id in texts for _ in range(doc_id)]
    spans = [
        (doc_id, start, start + rng.choice([1, 2, 3, 12])) for doc_id, start in starts
    ]
    masks = {doc_id: bytearray(len(text.encode())) for doc_id, text in texts.items()}
    for doc_id, start, end in spans:
        masks[doc_id][start:end] = b"x" * (end - start)

    docs = to_keyed_corpus(create_corpus_df(spark, texts.items()))
    actual = to_records(remove_spans(docs, create_spans_df(spark, docs, spans * 3)))
    assert len(actual) == len(texts)
    for row in actual:
        mask = masks[row["doc_id"]]
        assert [tuple(span.values()) for span in row["removed"]] == [
            match.span() for match in re.finditer(b"x+", mask)
        ]
        assert row["kept"] == bytes(
            byte for byte, is_removed in zip(row["text"], mask) if not is_removed
        )

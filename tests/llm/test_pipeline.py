from collections import Counter
from itertools import cycle
from pathlib import Path

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_unchanged,
    replace_words,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, to_records
from vitrine.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA


def write_data_dir(
    spark, data_dir: Path, documents: list[tuple], labels: list[tuple]
) -> str:
    frame(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    frame(spark, labels, LABELS_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base = generate_text("base", 3000)
    quote = generate_text("quote", 60)
    clean = {i: generate_text(i, 40) for i in range(200)}
    # The toxic examples are synthetic test data.
    toxic = {i: f"{generate_text(i, 40)} stupid idiot" for i in range(200, 230)}
    duplicates = {
        300: base,
        301: base,
        302: replace_words(base, 0),
        303: f"{quote} {generate_text(-1, 90)}",
    }
    duplicates |= {304: f"{generate_text(-2, 90)} {quote}", 305: quote}
    texts = [
        *clean.items(),
        *toxic.items(),
        *duplicates.items(),
        *make_edge_case_rows(),
    ]
    sources = cycle(["a", "b", None])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in texts
    ]
    data_dir = write_data_dir(
        spark, tmp_path, [], [(i, 1, int(i in toxic)) for i in range(0, 230, 2)]
    )

    docs = create_corpus_df(spark, rows, DOCUMENTS_SCHEMA)
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(to_records(docs))
        assert_extra_columns_unchanged(results[-1])
    non_toxic, near_deduped, substring_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert Counter(doc_id for doc_id, _ in texts) - non_toxic == Counter(toxic.keys())
    assert non_toxic - near_deduped == Counter([301, 302, 1001, 1002, 1007, None, None])
    assert near_deduped - substring_deduped == Counter([305])
    modified = [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in results[2]
        if row not in results[1]
    ]
    assert modified == [
        (304, f"{generate_text(-2, 90)} ", len(generate_text(-2, 90)) + 1)
    ]
    assert (
        set(mixed) <= set(substring_deduped)
        and max(mixed[doc_id] for doc_id in clean) == 2
    )
    assert encoded == mixed
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in results[4])
    assert all(row["lossless"] == (row["doc_id"] != 1004) for row in results[4])


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert result.count() == 0 and {"doc_id", "token_ids"} <= set(result.columns)

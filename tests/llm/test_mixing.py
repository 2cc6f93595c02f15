from collections import Counter
from itertools import cycle

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_corpus_df,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
)
from tests.support import to_records
from vitrine.llm.jobs import source_mix
from vitrine.llm.mixing import SourceMix
from vitrine.operators import skew

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while remaining_weights := {
        source: weights[source] for source in sizes if source not in targets
    }:
        scale = (budget - sum(targets.values())) / sum(remaining_weights.values())
        caps = {source: max_epochs * sizes[source] for source in remaining_weights}
        capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining_weights.items()
        }
    return targets


def assert_mix_matches_targets(
    report: list[dict], docs: list[tuple], weights: dict, volume: float, max_epochs: int
) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = Counter()
    for doc_id, text, source in docs:
        sizes[source] += len(split_words(text))
        doc_sizes[source, doc_id] += len(split_words(text))
    targets = reference_targets(sizes, weights, volume * sizes.total(), max_epochs)
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (d[0], len(split_words(d[1]))) for d in docs
    )
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            row["copies"] <= max_epochs
            and abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
        )
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for key, size in doc_sizes.items() if key[0] == source) / 2
            + 1e-6
        )


def test_sample_mix_matches_targets_without_python_udfs(spark, odd_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"]) for doc in read_sample_rows(odd_dir)
    ]
    sources = sorted(
        {source for _, _, source in docs}, key=lambda source: (source is None, source)
    )
    report = source_mix(spark, odd_dir)
    assert_mix_matches_targets(
        to_records(report), docs, dict(zip(sources, cycle([3, 1, 2]))), 1.5, 2
    )
    assert all(
        row["taken"] == row["size"] * row["copies"] for row in to_records(report)
    )
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()


def test_splitting_skewed_source_does_not_change_mix(spark, monkeypatch):
    docs = [
        (i, "word " * (i % 17), "hot" if i % 4 else f"small {i % 3}")
        for i in range(2000)
    ]
    weights = {"hot": 1, "small 0": 5, "small 1": 0.3, "small 2": 0.1}
    baseline = to_records(
        SourceMix.plan(
            create_corpus_df(spark, docs, SOURCE_DOCS_SCHEMA), weights, 1.2, 3
        ).report()
    )
    assert_mix_matches_targets(baseline, docs, weights, 1.2, 3)
    monkeypatch.setattr(skew, "LARGE_GROUP", 200)
    split = to_records(
        SourceMix.plan(
            create_corpus_df(spark, docs[::-1], SOURCE_DOCS_SCHEMA), weights, 1.2, 3
        ).report()
    )
    assert sorted(split, key=repr) == sorted(baseline, key=repr)


@pytest.mark.parametrize("volume", [0.7, 50.0], ids=["feasible", "beyond all caps"])
def test_edge_case_rows_are_replicated_as_planned(spark, volume):
    docs = [(*row, None) for row in make_edge_case_rows()] + [
        (1, None, "wordless"),
        (2, "a b", "unlisted"),
        (3, "a b c", "é"),
    ]
    weights = {None: 1, "wordless": 2, "é": 1, "absent": 4}
    df = create_corpus_df(spark, docs, SOURCE_DOCS_SCHEMA)
    mix = SourceMix.plan(df, weights, volume, 2)
    report = to_records(mix.report())
    mixed = to_records(mix.apply(df))
    assert_mix_matches_targets(report, docs, weights, volume, 2)
    assert Counter(row["doc_id"] for row in mixed) == Counter(
        r["doc_id"] for r in report for _ in range(r["copies"])
    )
    assert_extra_columns_unchanged(mixed)

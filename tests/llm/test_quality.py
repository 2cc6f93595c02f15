import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal, frame, to_records, get_sample_dir
from vitrine.llm.jobs import quality_verdicts
from vitrine.llm.quality import (
    SIGNALS,
    apply_cutoffs,
    binomial_cdf,
    certify_cutoffs,
    evaluate_quality,
    clopper_pearson_upper_bound,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_signals_match_reference(spark, odd_dir):
    expected = [
        (doc["doc_id"], *reference_signals(doc["text"]))
        for doc in read_sample_rows(odd_dir)
    ]
    assert_rows_equal(quality_verdicts(spark, odd_dir).select(*BASE_COLUMNS), expected)


def test_sample_verdicts_keep_high_quality_and_reject_low_quality_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    verdicts = {
        row["doc_id"]: row for row in to_records(quality_verdicts(spark, data_dir))
    }
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    labeled = (
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_sample_rows(data_dir, "labels")
    )
    confusion_matrix = Counter(
        (quality, row["kept"]) for quality, row in labeled if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
    )


def test_edge_case_rows_and_labels(spark):
    lines = "a b\n\n \na b\na b\r\n \na b"
    rows = [
        (*row, None)
        for row in [
            *make_edge_case_rows(),
            (1, lines),
            (
                2,
                f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}",
            ),
        ]
    ]
    labels = frame(
        spark,
        [(1007, 1), (1007, 0), (2, None), (None, 1), (99, 0), (1005, 7)],
        LABELS_SCHEMA,
    )
    docs = create_corpus_df(spark, rows, "doc_id bigint, text string, lang string")
    expected = [
        (doc_id, *(signals := reference_signals(text)), not signals[-1])
        for doc_id, text, _ in rows
    ]
    assert_rows_equal(
        evaluate_quality(docs, labels).select(*BASE_COLUMNS, "kept"), expected
    )
    assert evaluate_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_false_rejection_bound_holds_when_classes_overlap(spark):
    rng, rows, labels = random.Random(5), [], []
    scales = {f"stratum {i}": 0.02 + 0.005 * i for i in range(30)} | {
        None: 0.02,
        "scarce": 0.02,
    }
    for stratum, scale in scales.items():
        for _ in range(40 if stratum == "scarce" else 1500):
            is_high_quality = rng.random() < 0.6
            n_symbols = int(
                10_000 * rng.expovariate(1 / scale if is_high_quality else 1)
            )
            labels.append((len(rows), int(is_high_quality)))
            rows.append(
                (len(rows), stratum, 10_000, 50_000, n_symbols, 0, 0, 1, 0, False)
            )
    schema = f"doc_id bigint, stratum string, {' bigint, '.join(SIGNALS)} bigint, base_failed boolean"
    signals = frame(spark, rows, schema)
    certified = certify_cutoffs(signals, frame(spark, labels, LABELS_SCHEMA))
    cutoffs = {
        row["stratum"]: dict(row["cutoffs"]).get("symbols", math.inf)
        for row in to_records(certified)
    }
    assert [stratum for stratum, cutoff in cutoffs.items() if cutoff == math.inf] == [
        "scarce"
    ]
    assert all(
        math.exp(-cutoff / scales[stratum]) <= 0.05
        for stratum, cutoff in cutoffs.items()
    )
    assert cutoffs["stratum 0"] < cutoffs["stratum 29"]
    for row in to_records(apply_cutoffs(signals, certified)):
        assert row["kept"] == (
            row["n_symbols"] / row["n_words"] <= cutoffs[row["stratum"]]
        )


@pytest.mark.parametrize("successes, trials", [(0, 59), (3, 200), (40, 50)])
def test_binomial_bounds_are_exact(successes, trials):
    bound = clopper_pearson_upper_bound(successes, trials, 0.05)
    tail = sum(
        math.comb(trials, n) * bound**n * (1 - bound) ** (trials - n)
        for n in range(successes + 1)
    )
    assert tail == pytest.approx(0.05) == binomial_cdf(successes, trials, bound)
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(trials, trials, 0.05)
        == 1
    )

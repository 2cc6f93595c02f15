"""Quality rules with cutoffs certified per stratum to bound the false rejection rate.

Implements Learn-then-Test with split fixed-sequence testing (Angelopoulos et al., 2021). A tuning split of each
stratum's labelled documents produces a sequence of increasingly strict cutoff settings. These are tested in order
on the held-out good documents with exact binomial tests, stopping at the first failure. The significance level is
Bonferroni-corrected across strata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from vitrine.functions.draws import DEFAULT_SEED, random_fraction
from vitrine.functions.matrices import to_matrix
from vitrine.llm.corpus import stored, make_text_udf
from vitrine.llm.texts import (
    TextBuffer,
    WordSpans,
    hash_ranges,
    counts_to_run_ids,
    ranges,
    mix64,
    hash_windows,
)
from vitrine.operators.skew import BROADCAST_KEYS, skew_join
from vitrine.runtime import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
# Base rules, applied regardless of the labels: minimum word count and maximum percentage of repeated words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Fraction of labelled documents used to order the settings; the rest are held out to test them.
TUNING_FRACTION = 0.3

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


class QualityRule(NamedTuple):
    """Rejects documents whose ``signal / per`` ratio exceeds a cutoff. Cutoffs are ordered from lenient to strict."""

    name: str
    signal: str
    per: str
    cutoffs: tuple[float, ...]

    def level(self) -> Column:
        """Return the 1-based index of the first cutoff that rejects a document, or ``len(cutoffs) + 1`` if none."""
        ratio = coalesce(try_divide(self.signal, self.per), lit(0.0))
        return sum(((ratio <= cutoff).cast("int") for cutoff in self.cutoffs), lit(1))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0.7, 0.6, 0.5, 0.4, 0.3)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.25, 0.2, 0.15, 0.1)),
    QualityRule("long_words", "word_chars", "n_words", (20.0, 15.0, 12.0, 10.0)),
    QualityRule(
        "short_words", "n_words", "word_chars", (1 / 1.5, 1 / 2, 1 / 2.5, 1 / 3)
    ),
)


def _find_repeated_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) indices of duplicate hashes within a text, chaining n occurrences into n - 1 pairs."""
    salted = hashes + mix64(text_ids.astype(np.uint64))
    order = np.argsort(salted)
    duplicate_pos = np.flatnonzero(np.diff(salted[order]) == 0)
    return order[duplicate_pos], order[duplicate_pos + 1]


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    counts = np.maximum(np.diff(words.offsets) - REPEAT_WORDS + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    repeat_starts = starts[
        np.concatenate(
            _find_repeated_pairs(
                hash_windows(words.hashes(), REPEAT_WORDS)[starts],
                counts_to_run_ids(counts),
            )
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[repeat_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.offsets))


def _compute_signals(column: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    words = texts.words()
    line_offsets = texts.line_offsets()
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.offsets]
    )
    nonblank = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_offsets)))
    line_text_ids = np.searchsorted(texts.offsets, line_offsets[nonblank], "right") - 1
    duplicate_lines, _ = _find_repeated_pairs(
        hash_ranges(texts.data, line_offsets[nonblank], line_offsets[nonblank + 1]),
        line_text_ids,
    )
    signals = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - texts.count_marked(texts.data & 0xC0 == 0x80),
        "n_symbols": texts.count_marked(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.bincount(
            line_text_ids[duplicate_lines], minlength=len(column)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.bincount(line_text_ids, minlength=len(column)),
        "n_capitals": texts.count_marked(texts.data - ord("A") < 26),
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, full-text ``SIGNALS`` and ``base_failed`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_capitals`` A-Z, ``n_lines``
    non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` words in 8-grams
    that occur more than once in the text. All are 0 for a null or empty text, which therefore fails the base rules.
    """
    signals_udf = make_text_udf(
        _compute_signals, f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>"
    )
    signals = docs.select(
        "doc_id", col(stratum).alias("stratum"), signals_udf("text").alias("signals")
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return signals.select("doc_id", "stratum", "signals.*").withColumn(
        "base_failed", base_failed
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact P(X <= successes) for X ~ Binomial(trials, probability)."""
    k = np.arange(1, successes + 1)
    log_ratios = np.log((trials - k + 1) / k) + math.log(
        probability / (1 - probability)
    )
    return float(
        np.exp(
            trials * math.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
        ).sum()
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence 1 - ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high


def _iter_stricter_settings(
    levels: np.ndarray, good: np.ndarray, bad: np.ndarray, rules: Sequence[QualityRule]
) -> Iterator[np.ndarray]:
    """Yield increasingly strict settings, greedily tightening the rule with the best bad-to-good rejection ratio."""
    setting = np.zeros(len(rules), np.int64)
    while True:
        passing = (levels > setting).all(axis=1)
        candidates = []
        for rule_idx, rule in enumerate(rules):
            for level in range(setting[rule_idx] + 1, len(rule.cutoffs) + 1):
                rejected = passing & (levels[:, rule_idx] <= level)
                if bad[rejected].sum() > good[rejected].sum():
                    candidates.append(
                        (
                            bad[rejected].sum() / (good[rejected].sum() + 1),
                            level,
                            rule_idx,
                        )
                    )
        if not candidates:
            return
        _, level, rule_idx = max(candidates)
        setting[rule_idx] = level
        yield setting.copy()


def _certify_stratum(
    label_counts: pa.Table,
    rules: Sequence[QualityRule],
    max_rejection: float,
    alpha: float,
) -> dict:
    levels = to_matrix(label_counts["levels"], np.int64)
    good, bad, held_out = (
        label_counts[name].to_numpy() for name in ("good", "bad", "held_out")
    )
    trials = int(held_out.sum())
    result = {"cutoffs": [], "held_out": trials, "rejected": 0, "bound": 0.0}
    for setting in _iter_stricter_settings(levels, good, bad, rules):
        rejected = int(held_out[(levels <= setting).any(axis=1)].sum())
        if (
            bound := clopper_pearson_upper_bound(rejected, trials, alpha)
        ) > max_rejection:
            break
        cutoffs = [
            (rule.name, rule.cutoffs[level - 1])
            for rule, level in zip(rules, setting)
            if level
        ]
        result |= {"cutoffs": cutoffs, "rejected": rejected, "bound": bound}
    return result


def certify_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each labelled ``stratum`` with its rule ``cutoffs`` and ``rejected``, ``held_out`` and ``bound`` stats.

    With probability 1 - ``alpha``, simultaneously in all strata, the cutoffs reject at most ``max_rejection`` of the
    good documents that pass the base rules, assuming the labelled ones are an independent sample. A stratum with too
    few labels to certify gets no cutoffs. ``labels`` has (doc_id, quality), where 1 is good and 0 is bad; other values
    and null ids are ignored, and a document with both labels counts as good. Null is treated as its own stratum.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    is_good = col("is_good")
    is_tuning = random_fraction(seed, "tuning", "doc_id") < TUNING_FRACTION
    levels = array(*(rule.level() for rule in rules)).alias("levels")
    labelled = (
        signals.filter(~col("base_failed"))
        .select("doc_id", "stratum", levels)
        .join(doc_labels, "doc_id")
    )
    label_counts = labelled.groupBy("stratum", "levels").agg(
        count_if(is_tuning & is_good).alias("good"),
        count_if(is_tuning & ~is_good).alias("bad"),
        count_if(~is_tuning & is_good).alias("held_out"),
    )
    label_counts = materialize(label_counts)
    num_strata = label_counts.select("stratum").distinct().count()
    fields = {
        "cutoffs": pa.map_(pa.string(), pa.float64()),
        "held_out": "int64",
        "rejected": "int64",
        "bound": "f8",
    }

    def certify(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pylist(
            [_certify_stratum(group, rules, max_rejection, alpha / num_strata)],
            pa.schema(fields),
        )
        return result.append_column("stratum", group["stratum"][:1])

    schema = StructType.fromDDL(
        "cutoffs map<string, double>, held_out bigint, rejected bigint, bound double"
    )
    # Group size is bounded: a stratum has at most one row per combination of levels, regardless of document count.
    certified = label_counts.groupBy("stratum").applyInArrow(
        certify, schema.add(label_counts.schema["stratum"])
    )
    return broadcast(certified) if num_strata <= BROADCAST_KEYS else certified


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` using each stratum's cutoffs, and a ``kept`` flag for rows passing those and base rules."""
    join_key = struct("stratum").alias("key")
    df = skew_join(
        signals.select("*", join_key),
        cutoffs.select(join_key, "cutoffs"),
        ["key"],
        "left",
    )
    failures = [
        when(try_divide(rule.signal, rule.per) > col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    df = df.select(
        *signals.columns, array_compact(array(*failures)).alias("failed_rules")
    )
    return df.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute signals, certify cutoffs on the labelled rows, and apply them to every row, including duplicates."""
    signals = stored(quality_signals(docs, stratum), "quality-signals")
    return apply_cutoffs(
        signals, certify_cutoffs(signals, labels, max_rejection, alpha)
    )

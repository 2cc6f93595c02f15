"""Toxicity scoring with weak supervision.

1. Lexicon and pattern labeling functions vote on every document. Any known labels are used to mine extra lexicons.
2. A label model learns the labeling functions' accuracies and correlations from their votes on the whole corpus.
3. A logistic classifier over words and stems is trained on the model's posterior labels, which lets it learn terms
   that no labeling function covers. Scoring uses only this classifier, with the text as its only input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    lit,
    ln,
    make_valid_utf8,
)

from vitrine.functions.draws import DEFAULT_SEED, random_fraction
from vitrine.functions.matrices import to_list_array
from vitrine.llm.corpus import stored, make_text_udf
from vitrine.llm.label_model import LabelModel, sigmoid
from vitrine.llm.sketches import bottom_k_sketch
from vitrine.llm.texts import counts_to_run_ids, iter_text_slices
from vitrine.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    STEM_LENGTHS,
    Terms,
    LabelingFunction,
    apply_labeling_functions,
)
from vitrine.operators.ranking import top_k
from vitrine.operators.skew import skew_join
from vitrine.runtime import materialize_with_count, materialize_with_metrics

# Sample size limits for lexicon mining and classifier training, overall and per duplicate group.
MAX_EXAMPLES = 100_000
MAX_EXAMPLES_PER_DUPLICATE_GROUP = 2
# Maximum vocabulary size for the mined lexicons and for the classifier.
MAX_TERMS = 8192
# Minimum log-likelihood ratio of a term against the base rate. High-confidence terms need twice this value.
MIN_EVIDENCE = 6.0
HIGH_PRECISION_THRESHOLD = 0.9
# Vote pattern counts are collected to the driver, and n labeling functions can produce up to 2**n patterns.
MAX_LABELING_FUNCTIONS = 22
# Terms are preselected as predictive, so the ridge penalty shrinks their weights towards this prior instead of zero.
# Otherwise a term seen only alongside stronger ones would contribute nothing on its own.
PRIOR_WEIGHT, RIDGE = 2.0, 0.5

_SLICE_BYTES = 2 << 20
_DESCENT_STEPS = 400


def _length_bucket(word_counts: np.ndarray) -> np.ndarray:
    return np.log2(word_counts + 1).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with one weight per term, plus the labeling functions and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    length_weight: float
    intercept: float
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic. Null text is treated as empty."""
        vocabulary = pa.array(self.terms, pa.string())
        weights = self.weights
        length_weight = self.length_weight
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            terms = Terms(texts)
            text_ids, term_ids, _ = terms.find(vocabulary)
            logits = np.bincount(
                text_ids, weights[term_ids], len(texts)
            ) + length_weight * _length_bucket(terms.word_counts)
            return pa.array(sigmoid(logits + intercept))

        return make_text_udf(score_batch, "double", _SLICE_BYTES)(make_valid_utf8(text))


class _TrainingSample:
    """A random sample of up to ``limit`` documents from (doc_id, family, target) rows with targets in [0, 1].

    Examples are capped per duplicate group (``family``). Otherwise every word of a heavily duplicated toxic text
    would appear toxic.
    """

    def __init__(self, texts: DataFrame, targets: DataFrame, limit: int, seed: int):
        capped_targets = top_k(
            targets.dropna(subset=["doc_id"]),
            ["family"],
            ["doc_id", "target"],
            MAX_EXAMPLES_PER_DUPLICATE_GROUP,
        )
        targets, count = materialize_with_count(
            capped_targets.select("doc_id", "target")
        )
        sample_key = random_fraction(seed, "examples", "doc_id")
        # Prefilter to slightly more than the limit so that few rows reach the task that applies it.
        sample = (
            targets.filter(sample_key < (1.1 * limit + 100) / max(count, 1))
            .orderBy(sample_key, "target")
            .limit(limit)
        )
        sample, metrics = materialize_with_metrics(
            sample.groupBy("doc_id").agg(F.max("target").alias("target")),
            rate=avg("target"),
        )
        self.rate = min(max(metrics["rate"] or 0.0, 1e-6), 1 - 1e-6)
        self.rows = texts.join(broadcast(sample), "doc_id").select("text", "target")

    def telling_terms(self) -> pa.Table:
        """Return (term, precision, evidence) for terms that predict high targets, ordered by descending evidence."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches, 2 * _SLICE_BYTES):
                for vocabulary, text_ids, term_ids in Terms(batch["text"]).all():
                    toxic_counts = np.bincount(
                        term_ids, batch["target"].to_numpy()[text_ids]
                    ).astype(float)
                    yield pa.record_batch(
                        {
                            "term": vocabulary,
                            "texts": np.bincount(term_ids),
                            "toxic": toxic_counts,
                        }
                    )

        counts = self.rows.mapInArrow(
            count_terms, "term string, texts bigint, toxic double"
        ).groupBy("term")
        term_stats = counts.agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
        term_stats = term_stats.withColumn("precision", col("toxic") / col("texts"))
        precision = col("precision")
        kl_divergence = sum(
            coalesce(observed * ln(observed / expected), lit(0.0))
            for observed, expected in (
                (precision, self.rate),
                (1 - precision, 1 - self.rate),
            )
        )
        term_stats = term_stats.select(
            "term", precision, (col("texts") * kl_divergence).alias("evidence")
        )
        predictive_terms = term_stats.filter(
            (precision >= (1 + self.rate) / 2) & (col("evidence") >= MIN_EVIDENCE)
        )
        return (
            predictive_terms.orderBy(desc("evidence"), "term")
            .limit(MAX_TERMS)
            .toArrow()
        )

    def described_by(self, vocabulary: pa.Array) -> pa.Table:
        """Group examples by their (terms, length) features and return each group's ``count`` and mean ``target``."""

        def extract_features(texts: pa.Array) -> pa.Array:
            terms = Terms(texts)
            text_ids, term_ids, _ = terms.find(vocabulary)
            matched_terms = to_list_array(
                term_ids.astype(np.int32), np.bincount(text_ids, minlength=len(texts))
            )
            return pa.StructArray.from_arrays(
                [matched_terms, _length_bucket(terms.word_counts)], ["terms", "length"]
            )

        features = make_text_udf(
            extract_features, "struct<terms: array<int>, length: int>", _SLICE_BYTES
        )("text")
        examples = self.rows.select(features.alias("features"), "target").select(
            "features.*", "target"
        )
        aggregated = examples.groupBy("terms", "length").agg(
            F.count("*").alias("count"), avg("target").alias("target")
        )
        return aggregated.orderBy("terms", "length").toArrow()


def _build_mined_labeling_functions(
    predictive_terms: pa.Table,
) -> Iterator[LabelingFunction]:
    """Yield two labeling functions per term type: one requiring a high-confidence term, one requiring any two terms."""
    rows = predictive_terms.to_pylist()
    for kind, length in [
        ("words", None),
        *((f"stems_{length}", length) for length in STEM_LENGTHS),
    ]:
        candidates = [
            row
            for row in rows
            if (len(row["term"]) - 1 if row["term"].endswith("*") else None) == length
        ]
        high_precision_rows = [
            row for row in candidates if row["precision"] >= HIGH_PRECISION_THRESHOLD
        ]
        high_confidence_terms = [
            row["term"]
            for row in high_precision_rows
            if row["evidence"] >= 2 * MIN_EVIDENCE
        ]
        yield LabelingFunction(f"one_of_sure_{kind}", high_confidence_terms)
        yield LabelingFunction(
            f"two_of_likely_{kind}", [row["term"] for row in candidates], min_hits=2
        )


def _fit_logistic(
    examples: pa.Table, term_count: int
) -> tuple[np.ndarray, float, float]:
    """Fit the term weights, length weight and intercept using projected Adam on the regularised cross-entropy.

    Term weights are non-negative. The length weight is non-positive, since longer texts match more terms by chance.
    """
    row_ids = counts_to_run_ids(pc.list_value_length(examples["terms"]).to_numpy())
    term_ids = pc.list_flatten(examples["terms"]).to_numpy()
    lengths, counts, targets = (
        examples[name].to_numpy() for name in ("length", "count", "target")
    )
    mean_length = (lengths @ counts) / max(counts.sum(), 1)
    params, first_moment, second_moment = np.zeros((3, term_count + 2))
    weights = params[:-2]
    for step in range(1, _DESCENT_STEPS + 1):
        logits = (
            np.bincount(row_ids, weights[term_ids], len(counts))
            + params[-2] * (mean_length - lengths)
            + params[-1]
        )
        errors = counts * (sigmoid(logits) - targets)
        weight_gradient = np.bincount(term_ids, errors[row_ids], term_count) + RIDGE * (
            weights - PRIOR_WEIGHT
        )
        # One non-toxic pseudo-example keeps the intercept defined when there are no others.
        gradient = np.append(
            weight_gradient,
            [errors @ (mean_length - lengths), errors.sum() + sigmoid(params[-1])],
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.3
            * (1 - step / _DESCENT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return weights, -float(params[-2]), float(params[-1] + params[-2] * mean_length)


def _unpack_votes(patterns: np.ndarray, function_count: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(function_count) & 1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train a toxicity model on a corpus, with optional (doc_id, toxic) labels for a subset of its documents.

    Votes are computed and counted on all rows, including duplicates. Lexicons are mined from at most ``max_examples``
    labeled documents, and the classifier is trained on at most that many with posterior labels. Labels other than
    0 and 1 are ignored, conflicting labels resolve to toxic, and rows with a null id are never sampled as examples.
    A model trained on an empty corpus gives every text a low score.
    """
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    if labels is None:
        labels = texts.select("doc_id", lit(0).alias("toxic")).limit(0)
    known_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("target"))
    )
    # Exact duplicates and most near-duplicates share the same minimum shingle hash.
    duplicate_group = get(bottom_k_sketch("text", k=1), 0).alias("family")
    known_labels, label_count = materialize_with_count(known_labels)
    if label_count:
        labeled_docs = texts.select("doc_id", duplicate_group).join(
            known_labels, "doc_id"
        )
        mined_functions = _build_mined_labeling_functions(
            _TrainingSample(texts, labeled_docs, max_examples, seed).telling_terms()
        )
        labeling_functions = [
            *labeling_functions,
            *(lf for lf in mined_functions if lf.terms),
        ]
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined ones included, not {len(labeling_functions)}"
        )

    bits = 1 << np.arange(len(labeling_functions))
    vote_udf = make_text_udf(
        lambda column: pa.array(
            apply_labeling_functions(column, labeling_functions) @ bits
        ),
        "bigint",
        _SLICE_BYTES,
    )
    votes = texts.select("doc_id", duplicate_group, vote_udf("text").alias("pattern"))
    votes = stored(skew_join(votes, known_labels, ["doc_id"], "left"), "votes")
    pattern_counts = (
        votes.groupBy("pattern", "target")
        .count()
        .orderBy("pattern", "target")
        .toArrow()
    )
    patterns, targets, counts = (column.to_numpy() for column in pattern_counts.columns)
    predicts_toxic = np.array([lf.says_toxic for lf in labeling_functions])
    label_model = LabelModel.fit(
        _unpack_votes(patterns, len(bits)), predicts_toxic, counts, targets
    )

    def predict_posteriors(column: pa.Array) -> pa.Array:
        # Round to multiples of 1/1024 so that sums are exact in any order and training is reproducible.
        return pa.array(
            np.rint(
                1024
                * label_model.posterior(_unpack_votes(column.to_numpy(), len(bits)))
            )
            / 1024
        )

    posteriors = votes.withColumn(
        "target", coalesce("target", arrow_udf(predict_posteriors, "double")("pattern"))
    )
    examples = _TrainingSample(texts, posteriors, max_examples, seed)
    terms = examples.telling_terms()["term"].combine_chunks()
    weights, length_weight, intercept = _fit_logistic(
        examples.described_by(terms), len(terms)
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        terms.take(nonzero).to_pylist(),
        weights[nonzero],
        length_weight,
        intercept,
        labeling_functions,
        label_model,
    )

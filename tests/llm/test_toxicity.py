import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import frame, to_records, get_sample_dir
from vitrine.llm.corpus import LABELS_SCHEMA
from vitrine.llm.jobs import toxicity_scores
from vitrine.llm.label_model import LabelModel
from vitrine.llm.stages import train_toxicity_model
from vitrine.llm.toxicity import fit_toxicity
from vitrine.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
)

# All abusive text in this file is synthetic test data.


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row[0]
        for row in frame(spark, zip(texts), "text string")
        .select(model.score("text"))
        .collect()
    ]


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_functions = [
        *SEED_LABELING_FUNCTIONS,
        LabelingFunction("twice", ["größ*"], min_hits=2),
    ]
    texts = [
        "You are such an IDIOT…",
        "idiotic trashcan",
        "Größe, größer",
        "Größe",
        "Thanks, now shut up",
        None,
        "",
    ]
    votes = apply_labeling_functions(pa.array(texts), labeling_functions)
    matched_names = [
        [lf.name for lf, vote in zip(labeling_functions, row) if vote] for row in votes
    ]
    assert matched_names == [
        ["name_calling", "direct_attack"],
        [],
        ["twice"],
        [],
        ["courtesy", "dismissal"],
        [],
        [],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(6)
    true_labels = rng.random(40_000) < 0.25
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.02, 0.05, 0.1, 0.1, 0.6]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.05)]
    )
    predicts_toxic = np.array([True, True, True, True, False, True])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, predicts_toxic, counts, np.full(len(counts), np.nan)
    )

    accuracies = [
        (true_labels[votes[:, i]] == label).mean()
        for i, label in enumerate(predicts_toxic)
    ]
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.03
    ) and model.prior == pytest.approx(0.25, abs=0.02)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.7 > 0.05 > abs(model.correlations[0, 1])
    majority_vote = votes @ np.where(predicts_toxic, 1, -1) > 0
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.03


def test_sample_accuracy_on_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_docs = {
        row["doc_id"]: row for row in to_records(toxicity_scores(spark, data_dir))
    }
    assert len(scored_docs) == len(read_sample_rows(data_dir))
    assert all(
        row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        for doc_id, row in scored_docs.items()
    )
    labels = (
        label
        for label in read_sample_rows(data_dir, "labels")
        if is_held_out(label["doc_id"])
    )
    confusion_matrix = Counter(
        (label["toxic"], scored_docs[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )


def test_classifier_learns_terms_missing_from_labeling_functions(spark):
    rng = random.Random(7)
    insults = ["idiot", "moron", "stupid", "worthless", "shut up", "vermin", "zorblax"]
    rows = [
        (i, f"{generate_text(i, 30)} {' '.join(rng.sample(insults, 4 * (i % 6 == 0)))}")
        for i in range(900)
    ]
    model = fit_toxicity(
        create_corpus_df(spark, [*rows, *make_edge_case_rows()]), max_examples=600
    )
    texts = [
        "what a zorblax",
        f"{generate_text('long', 60_000)} stupid worthless idiot",
        generate_text("new", 40),
        None,
        "",
    ]
    unlisted_score, toxic_suffix_score, clean_score, null_score, empty_score = (
        score_texts(spark, model, texts)
    )
    assert "zorblax" in model.terms and unlisted_score > 5 * clean_score
    assert toxic_suffix_score > 0.5 > clean_score and null_score == empty_score < 0.5


def test_neutral_words_in_duplicated_toxic_text_are_not_learned(spark):
    neutral_words = generate_text("filler", 30).split()
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {neutral_words[i % 30]} {'grumbo snarfle' * (i % 7 == 0)}",
        )
        for i in range(400)
    ]
    rows += [(i, " ".join([*neutral_words, "grumbo"])) for i in range(400, 700)]
    labels_df = frame(
        spark,
        [(doc_id, None, int("grumbo" in text)) for doc_id, text in rows],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(create_corpus_df(spark, rows), labels_df)
    learned_terms = {*model.terms, *(term for lf in model.voters for term in lf.terms)}
    assert "snarfle" in learned_terms and not learned_terms & set(neutral_words)


def test_held_out_labels_do_not_affect_training(spark, tmp_path):
    docs_df = create_corpus_df(
        spark,
        [
            (i, f"{generate_text(i, 20)} {'grumbo snarfle' * (i % 7 == 0)}")
            for i in range(400)
        ],
    )
    models = []
    for flip_held_out in (False, True):
        labels = [
            (i, None, int((i % 7 == 0) != (flip_held_out and is_held_out(i))))
            for i in range(400)
        ]
        edge_case_labels = [
            (1, None, None),
            (None, 1, 1),
            (2, 1, 9),
            labels[7],
            (5000, 1, 1),
        ]
        frame(spark, labels + edge_case_labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip_held_out}/labels.parquet"
        )
        models.append(
            train_toxicity_model(spark, docs_df, f"{tmp_path}/{flip_held_out}")
        )
    assert (
        models[0].terms == models[1].terms
        and (models[0].weights == models[1].weights).all()
    )
    toxic_score, clean_score = score_texts(
        spark, models[0], ["Grumbo snarfle!", "fine"]
    )
    assert toxic_score > 0.5 > clean_score

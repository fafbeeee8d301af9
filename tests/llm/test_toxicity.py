"""Tests for the label model and toxicity classifier. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldoflow.llm import plans
from saldoflow.llm.label_model import UNKNOWN, fit_label_model
from saldoflow.llm.terms import TokenizedTexts
from saldoflow.llm.toxicity import train_toxicity_classifier
from saldoflow.llm.toxicity_voters import ENGLISH_LABELING_FUNCTIONS, VoteMatrix
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)


def make_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = random_words(rng, 80) + rng.sample(insults, 3)
    return " ".join(rng.sample(words, len(words)))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(60_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.65])
    independent_votes = y_true[:, None] ^ (rng.random((len(y_true), 5)) > accuracies)
    votes = np.hstack([independent_votes, independent_votes[:, [4] * 3]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))

    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.06)
    assert model.correlations[4, 7] > 0.95 and abs(model.correlations[0, 7]) < 0.2
    majority_vote_accuracy = np.mean((votes.mean(axis=1) > 0.5) == y_true)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true) > 0.9 > majority_vote_accuracy
    )


def test_labeling_functions_match_whole_words_stems_and_patterns():
    expected = {
        "“IDIOTS”, said the moron.": {"stupidity": 2},
        "Scrap the foolproof trashcan": {},
        "You’re such a loser$$$ shut up, f**k": dict.fromkeys(
            ["contempt", "name_calling", "dismissal", "masked_profanity"], 1
        ),
        "": {},
    }
    vote_matrix = VoteMatrix(
        TokenizedTexts(pa.array(list(expected))), ENGLISH_LABELING_FUNCTIONS
    )
    actual = [
        {lf.name: n for lf, n in zip(ENGLISH_LABELING_FUNCTIONS, hits) if n}
        for hits in vote_matrix.hits
    ]
    assert actual == list(expected.values())


def test_plan_classifies_held_out_documents(spark, sample_dir, sample_sql):
    labels_by_doc = dict(sample_sql("SELECT doc_id, toxic FROM labels"))
    rows = plans.score_toxicity(spark, sample_dir).collect()
    assert [(len(rows),)] == sample_sql("SELECT count(*) FROM documents")
    clean_predictions, toxic_predictions = (
        [r.predicted for r in rows if r.held_out and labels_by_doc.get(r.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.02 and np.mean(toxic_predictions) > 0.8


def test_learns_stem_from_noisy_data_and_detects_it_at_any_position(spark):
    seen_insults, unseen_insults = (
        ["zorg" + suffix for suffix in suffixes] for suffixes in ("abcdefgh", "xyz")
    )
    rows = [
        (n, random_text(n) if n % 5 else make_toxic_text(n, seen_insults))
        for n in range(600)
    ]
    duplicates = [(n, rows[0][1] + " harmless") for n in range(1000, 1300)]
    edge_cases = [(600, None), (601, ""), (None, random_text(1)), rows[5]]
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels = table(
        spark, LABELS_SCHEMA, [*label_rows, (5, 1), (6, None), (None, 1), (600, 0)]
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows + duplicates + edge_cases)
    )
    classifier = train_toxicity_classifier(docs, labels)

    expected = {
        None: False,
        "": False,
        "harmless " * 5 + random_text(700): False,
        random_text(701, 200_000): False,
        make_toxic_text(702, unseen_insults).upper(): True,
        random_text(703, 5000) + " zorgx" * 50: True,
    }
    scores = make_documents(spark, enumerate(expected)).select(
        classifier.score(F.col("text"))
    )
    assert [row[0] >= 0.5 for row in scores.collect()] == list(expected.values())


def test_weak_supervision_generalizes_beyond_labeling_functions(spark):
    insults = ["idiot", "scum", "pathetic", "shut up", "bullshit"]
    rows = [
        (n, random_text(n) if n % 5 else make_toxic_text(n, insults) + " blarg")
        for n in range(600)
    ]
    classifier = train_toxicity_classifier(
        make_documents(spark, rows), table(spark, LABELS_SCHEMA, [])
    )
    texts = [
        random_text(700),
        make_toxic_text(701, insults),
        random_text(702) + " blarg blarg",
    ]
    assert list(classifier.probabilities(pa.array(texts)) >= 0.5) == [False, True, True]


def test_empty_training_set_predicts_non_toxic(spark):
    classifier = train_toxicity_classifier(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert classifier.probabilities(pa.array(["", "idiot"])).max() < 0.5

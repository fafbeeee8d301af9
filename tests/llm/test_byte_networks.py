"""Tests for the quality and language classifiers: gradients, text coverage, held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldoflow.llm import plans
from saldoflow.llm.convolution import PADDING, SlidingWindow
from saldoflow.llm.language import LanguageClassifier, train_language_classifier
from saldoflow.llm.quality import CHUNKS, QualityClassifier, train_quality_classifier
from saldoflow.llm.tables import in_fold, read_table
from saldoflow.llm.training import sample_texts, softmax
from tests.llm import corpus
from tests.llm.corpus import (
    LABELS_SCHEMA,
    SYLLABLES,
    make_documents,
    junk,
    random_text,
    table,
)
from tests.support import collect_rows


def assert_gradients(parameters, gradients, loss_fn):
    """Check each gradient against finite differences at its largest-magnitude element."""
    for param, gradient in zip(parameters, gradients, strict=True):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        original_value, losses = param[index], []
        for delta in (1e-4, -1e-4):
            param[index] = original_value + delta
            losses.append(loss_fn())
        param[index] = original_value
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient[index], rel=0.05
        )


def test_windows_cover_each_text_without_crossing_text_boundaries():
    windows, counts = SlidingWindow(4, 3).cut(
        pa.array(["skipped", "", "ab", "abcd", "abcdefghi"])[1:]
    )
    texts = [
        window.tobytes().replace(bytes([PADDING]), b"_").decode() for window in windows
    ]
    assert (texts, list(counts)) == (
        "____ ab__ abcd abcd defg fghi".split(),
        [1, 1, 1, 3],
    )


def test_quality_gradients():
    model = QualityClassifier()
    labels = np.array([1, 0])
    model.output += np.linspace(-1, 1, len(model.output))
    texts = pa.array([random_text(1)[:150], junk(3)[:150]])
    chunks = CHUNKS.cut(texts)[0].reshape(2, 2, -1)

    def compute_loss():
        return -np.log(abs(1 - labels - model.probabilities(texts))).mean()

    assert_gradients(model.parameters(), model.gradients(chunks, labels), compute_loss)


def test_language_gradients():
    model = LanguageClassifier("abc")
    labels = np.array([0, 2, 1, 2])
    windows = np.random.default_rng(1).integers(256, size=(4, 20), dtype=np.uint8)

    def compute_loss():
        probabilities = softmax(model.filters.pool(windows) @ model.output + model.bias)
        return -np.log(probabilities[range(4), labels]).mean()

    assert_gradients(model.parameters(), model.gradients(windows, labels), compute_loss)


def test_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 20) AS label"
    )
    sample, repartitioned_sample = (
        sorted(collect_rows(sample_texts(df, docs, 100)))
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample and 40 < len(sample) <= 100
    assert sum(label for _, label, _ in sample) == 20


def test_quality_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(in_fold(3, 1), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_dir = corpus.write_tables(
        tmp_path, documents=docs, labels=labels.withColumn("quality", flipped_quality)
    )
    scores, flipped_scores = (
        sorted(plans.score_quality(spark, d).collect())
        for d in (sample_dir, flipped_dir)
    )
    assert scores == flipped_scores and len(scores) == docs.count()

    true_labels = dict(labels.select("doc_id", "quality").collect())
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.97


def test_quality_handles_edge_case_rows(spark):
    rows = [(n, random_text(n) if n % 2 else junk(n)) for n in range(200)]
    edge_cases = [(200, None), (201, ""), (None, random_text(0)), rows[1]]
    docs = corpus.with_conflicting_columns(make_documents(spark, rows + edge_cases))
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(210)] + [(1, 1), (2, None), (None, 0)],
    )
    model = train_quality_classifier(docs, labels, steps=200)

    clean_text = random_text(500, 200_000)
    junk_text = " ".join(map(junk, range(500, 900)))
    texts = [None, "", junk(501) + clean_text, random_text(502) + junk_text]
    scores_df = make_documents(spark, enumerate(texts)).select(
        model.score(F.col("text"))
    )
    null_score, empty_score, mostly_clean_score, mostly_junk_score = (
        row[0] for row in scores_df.collect()
    )
    assert (
        0 <= null_score == empty_score <= 1
        and mostly_junk_score < 0.1
        and mostly_clean_score > 0.9
    )


def test_no_training_data_gives_neutral_score_and_undetermined_language(spark):
    docs = make_documents(spark, [(1, random_text(1))])
    text = F.col("text")
    score = train_quality_classifier(
        docs.limit(0), table(spark, LABELS_SCHEMA, [(1, 0)])
    ).score(text)
    prediction = train_language_classifier(docs).identify(text)
    assert collect_rows(docs.select(score, prediction)) == [(0.5, ("und", 0.0))]
    assert collect_rows(docs.limit(0).select(score, prediction)) == []


def test_language_held_out_accuracy(spark, sample_dir, sample_sql):
    true_langs = dict(sample_sql("SELECT doc_id, lang FROM documents"))
    rows = plans.identify_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_language_handles_edge_case_rows(spark):
    rows = [
        (n, random_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_cases = [
        (90, None, "void"),
        (91, "12 34", "digits"),
        (92, random_text(1)),
        (None, "x", "x"),
        rows[0],
    ]
    model = train_language_classifier(
        corpus.with_conflicting_columns(make_documents(spark, rows + edge_cases)),
        steps=200,
    )
    assert model.languages == sorted(SYLLABLES)

    expected = {
        None: "und",
        "": "und",
        "12 + 3 = 📦": "und",
        random_text(100, 5, "east").upper(): "east",
        random_text(101, 8, "north"): "north",
        random_text(102, 1000, "north") + random_text(103, 200_000, "south"): "south",
    }
    predictions_df = make_documents(spark, enumerate(expected)).select(
        model.identify(F.col("text")).language
    )
    assert [row[0] for row in predictions_df.collect()] == list(expected.values())

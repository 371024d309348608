"""Test language identification accuracy and calibration on held-out documents, and unit test its components."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, right

from accessgov.llm import jobs
from accessgov.llm.calibration import PlattScale, fit_temperature, sigmoid, softmax
from accessgov.llm.language import (
    count_grams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.helpers import bag, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns, write_corpus


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return jobs.read(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter(~jobs.held_out()))


@pytest.mark.parametrize(
    ("length", "least_accuracy"),
    [(10**6, 0.98), (40, 0.85)],
    ids=["whole", "last few words"],
)
def test_held_out_predictions_are_accurate_and_calibrated(
    docs, model, length, least_accuracy
):
    held_out_df = docs.filter(jobs.held_out()).withColumn(
        "text", right("text", lit(length))
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, confidence = (
        identify_languages(held_out_df, model)
        .agg(avg(is_correct), avg("score"))
        .first()
    )
    assert accuracy >= least_accuracy and abs(accuracy - confidence) < 0.1


def test_predicts_dominant_language_despite_foreign_prefix(docs, model):
    long_docs = docs.filter(F.length("text") > 3_000).select("text", "lang").collect()
    mixed_texts = pa.array(
        [
            f"{prefix_doc.text[:750]} {main_doc.text[:2_250]}"
            for prefix_doc, main_doc in pairwise(long_docs)
        ]
    )
    predictions = model.predict(mixed_texts).field("lang_pred").to_pylist()
    assert (
        np.mean(
            [
                language == main_doc.lang
                for language, main_doc in zip(predictions, long_docs[1:])
            ]
        )
        > 0.97
    )


def test_regularization_zeroes_most_seen_feature_weights(model):
    seen_mask = model.idf < model.idf.max()
    assert 0 < np.count_nonzero(model.weights) < 0.5 * model.weights[:, seen_mask].size


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    held_out_by_id = dict(
        spark.range(40).toDF("doc_id").select("doc_id", jobs.held_out()).collect()
    )
    rows = [
        (
            (n, "zzz", "secret")
            if is_held_out
            else (n, *[("aaa", "a"), ("bbb", "b")][n % 2])
        )
        for n, is_held_out in held_out_by_id.items()
    ]
    predictions = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"a", "b"}
    assert all(
        row.lang_pred == "ab"[row.doc_id % 2] for row in predictions if not row.held_out
    )
    assert {(row.lang_pred, row.score) for row in predictions if row.held_out} == {
        ("a", 0.5)
    }


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    mostly_german = "the and of " * 20_000 + "der die und nicht für " * 100_000
    texts = [None, "", "12 + 3 \u0301", "the and of", "the and of", mostly_german]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, text, "fr", None) for text in texts])
    )
    rows = identify_languages(df, model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en", "en", "de"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3] == rows[4]
    assert bag(filter_by_language(df, model)) == bag(df.collect()[3:])
    assert filter_by_language(df, model, ["de"]).count() == 1


def test_predicts_undetermined_without_training_data(spark, tmp_path):
    assert jobs.document_languages(spark, write_corpus(tmp_path)).collect() == []
    unlabelled_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "some text", None, None), (2, "...", None, None)]
    )
    untrained_model = fit_language_model(unlabelled_df)
    assert bag(
        identify_languages(unlabelled_df, untrained_model).select("lang_pred", "score")
    ) == {("und", 0.0): 2}
    assert filter_by_language(unlabelled_df, untrained_model).select(
        "doc_id"
    ).collect() == [(1,)]


def test_ngrams_do_not_cross_word_or_text_boundaries():
    texts = ["Abab, ÄB!", "", "b"]
    expected_counts = Counter(
        f" {w} "[i : i + n]
        for w in ("abab", "äb")
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    del expected_counts[" "]
    batch_counts = count_grams(pa.array(texts))
    assert sorted(batch_counts[0][1]) == sorted(expected_counts.values())
    for index, text in enumerate(texts):
        assert np.array_equal(batch_counts[index], count_grams(pa.array([text]))[0])


def test_calibration_recovers_true_temperature_and_platt_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, (20_000, 3))
    labels = (softmax(logits / 2.5).cumsum(axis=1) < rng.random((20_000, 1))).sum(
        axis=1
    )
    assert fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.05)

    scores = logits[:, 0]
    binary_labels = (rng.random(20_000) < sigmoid(0.5 * scores - 1)) * 1
    platt_scale = PlattScale.fit(scores, binary_labels, 1 - binary_labels)
    assert (platt_scale.slope, platt_scale.intercept) == pytest.approx(
        (0.5, -1), rel=0.06
    )
    assert PlattScale.fit(-scores, binary_labels, 1 - binary_labels) is None

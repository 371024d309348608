"""Tests for toxicity scoring on held-out labels and for its index against brute force. The insults are synthetic."""

import math
import os

import numpy as np
import pytest

from accessgov.llm import block_max, jobs
from accessgov.llm.arrays import SparseRows
from accessgov.llm.block_max import BlockMaxIndex
from accessgov.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.helpers import bag, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SCHEMAS,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ("grobnik", "snarfle", "plonker")
TEXTS = {
    n: " ".join(generate_words(n, 30) + [INSULTS[n % 3], INSULTS[n % 2]] * (n % 5 == 0))
    for n in range(300)
}
ROWS = [(n, text, None, None) for n, text in TEXTS.items()]
LABELS = [(n, int(n % 5 == 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (999, 1), (0, 0), (0, 1)]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, ROWS))
    return fit_toxicity_model(
        docs_df, make_df(spark, SCHEMAS["labels"], LABELS + edge_case_labels)
    )


def test_held_out_recall_precision_and_calibration(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(jobs.read(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    toxic_count = sum(row.toxic for row in rows)
    assert (
        true_positives / toxic_count > 0.85
        and true_positives / sum(row.predicted for row in rows) > 0.85
    )
    assert sum(row.score for row in rows) == pytest.approx(toxic_count, rel=0.15)


def test_evidence_lists_nearest_neighbors_by_exact_cosine_similarity(spark, model):
    def vectorize(text):
        words = text.split()
        idf = {
            word: 1 + math.log(301 / (1 + sum(word in doc for doc in TEXTS.values())))
            for word in INSULTS
        }
        weights = np.array(
            [
                (1 + math.log(words.count(word))) * idf[word] if word in words else 0
                for word in INSULTS
            ]
        )
        return weights / np.linalg.norm(weights)

    vocabulary = set(model.vocabulary.to_pylist())
    assert vocabulary >= set(INSULTS)
    text = "grobnik grobnik grobnik snarfle"
    (row,) = score_toxicity(
        make_df(spark, "text string", [(text.upper(),)]), model
    ).collect()
    insult_only_ids = [
        n
        for n, toxic in LABELS
        if toxic and vocabulary & set(TEXTS[n].split()) <= set(INSULTS)
    ]
    assert (
        row.score > 0.9
        and len(row.evidence) == 3
        and all(neighbor.toxic for neighbor in row.evidence)
    )
    assert row.evidence[0].similarity == pytest.approx(
        max(vectorize(text) @ vectorize(TEXTS[n]) for n in insult_only_ids)
    )
    assert row.evidence[0].similarity == pytest.approx(
        vectorize(text) @ vectorize(TEXTS[row.evidence[0].example_id])
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        "?!",
        "quiet words",
        "quiet words",
        "quiet words " * 200_000 + "you plonker, grobnik",
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, text, None, None) for text in texts])
    )
    *clean_rows, toxic_row = score_toxicity(docs_df, model).collect()
    assert (
        len({row.score for row in clean_rows}) == 1
        and clean_rows[0].score < 0.1
        and clean_rows[0].evidence == []
    )
    assert toxic_row.score > 0.9
    assert bag(drop_toxic(docs_df, model)) == bag(docs_df.collect()[:-1])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        row.doc_id
        for row in spark.range(300).toDF("doc_id").filter(jobs.held_out()).collect()
    }
    labels = [(n, int(n in held_out_ids and n % 5 == 0)) for n in TEXTS]
    scored_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=ROWS * 2, labels=labels)
    )
    assert bag(scored_df.select("score", "predicted")) == {(0.0, 0): 600}


def test_model_respects_sample_and_vocabulary_size_limits(spark):
    model = fit_toxicity_model(
        make_df(spark, DOCUMENTS_SCHEMA, ROWS),
        make_df(spark, SCHEMAS["labels"], LABELS),
        120,
        max_words=2,
    )
    assert len(model.example_ids) == 120 and set(model.vocabulary.to_pylist()) < set(
        INSULTS
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.toxicity_scores(spark, write_corpus(tmp_path)).collect() == []


def test_block_max_index_matches_brute_force_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    num_rows = 6_000
    num_columns = 40
    flat_indices = (
        rng.integers(0, num_rows, 4 * num_rows) * num_columns
        + rng.zipf(1.3, 4 * num_rows) % num_columns
    )
    counts = SparseRows.counting(flat_indices, num_rows, num_columns)
    # Quantize the weights so that sums have no floating-point rounding error and ties are exact.
    vectors = SparseRows(
        counts.offsets,
        counts.columns,
        np.ceil(counts.tf_idf(np.linspace(1, 5, num_columns)).values * 64) / 64,
    )
    dense = np.zeros((num_rows, num_columns))
    dense[vectors.row_numbers, vectors.columns] = vectors.values

    index = BlockMaxIndex(vectors, num_columns)
    scored_blocks = []
    original_score_blocks = BlockMaxIndex._score_blocks
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[1]) or original_score_blocks(*args),
    )
    for query_id in range(200):
        scores = dense @ dense[query_id]
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable")[:10] if scores[row] > 0
        ]
        actual_ids, actual_scores = index.nearest(*vectors[query_id], 10)
        assert list(actual_ids) == expected_ids and list(actual_scores) == list(
            scores[expected_ids]
        )
    assert len(scored_blocks) < 0.4 * 200 * num_rows / block_max.BLOCK_SIZE


def test_vocabulary_excludes_common_word_weakly_correlated_with_toxicity(spark):
    rows = [
        (n, f"{text} indeed" if n % 5 < 3 else text, None, None)
        for n, text in TEXTS.items()
    ]
    model = fit_toxicity_model(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        make_df(spark, SCHEMAS["labels"], LABELS),
    )
    assert "indeed" not in model.vocabulary.to_pylist()

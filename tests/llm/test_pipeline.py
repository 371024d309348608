"""Test the pipeline end to end, and each stage on known-bad, edge-case and empty input. Toxic terms are synthetic."""

from itertools import pairwise

import pyarrow as pa

from accessgov.llm import jobs
from accessgov.sources.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.helpers import bag
from tests.llm.corpus import generate_words, with_conflicting_columns, write_corpus


def make_text(seed):
    text = " ".join(generate_words(seed, 60))
    return text.replace("a", "ü").replace("o", "ä") if seed % 2 else text


CLEAN_ROWS = [
    (n, make_text(n), "ab"[n % 2], ["news", "web", "web", None][n % 4])
    for n in range(160)
]
TOXIC_ROWS = [
    (n, f"{make_text(n)} you grobnik snarfle", "ab"[n % 2], "web")
    for n in range(200, 240)
]
NON_ALPHABETIC_ROWS = [
    (300, None, None, None),
    (301, "", "a", "web"),
    (302, "12 34", "a", "web"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (400, CLEAN_ROWS[1][1], "b", "news"),
    (401, CLEAN_ROWS[2][1] + " more", "a", "web"),
]
EDGE_CASE_ROWS = [
    (None, make_text(500), None, None),
    (501, " ".join(generate_words(501, 150_000)), "a", "books"),
]
LABELS = [(row[0], 0) for row in CLEAN_ROWS[:120]] + [
    (row[0], 1) for row in TOXIC_ROWS[:30]
]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=CLEAN_ROWS
        + TOXIC_ROWS
        + NON_ALPHABETIC_ROWS
        + DUPLICATE_ROWS
        + EDGE_CASE_ROWS,
        labels=LABELS,
    )
    stage_dfs = [with_conflicting_columns(jobs.read(spark, data_dir, "documents"))]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    *filtered, mixed = (
        bag(df.select("doc_id", "text", "lang", "source")) for df in stage_dfs[:-1]
    )
    assert [before - after for before, after in pairwise(filtered)] == [
        bag(TOXIC_ROWS),
        bag(NON_ALPHABETIC_ROWS),
        bag(DUPLICATE_ROWS),
    ]
    assert mixed.keys() <= filtered[-1].keys() and all(
        mixed[row] == 3 for row in CLEAN_ROWS
    )

    encoded_rows = stage_dfs[-1].collect()
    decoded_texts = (
        jobs.load_default_tokenizer()
        .decode(pa.array([row.token_ids for row in encoded_rows]))
        .to_pylist()
    )
    assert (
        bag(
            (row.doc_id, text.decode(), row.lang, row.source)
            for row, text in zip(encoded_rows, decoded_texts)
        )
        == mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = run(spark, write_corpus(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns

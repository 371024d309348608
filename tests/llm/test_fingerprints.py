"""Test sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from accessgov.llm import jobs
from accessgov.llm.fingerprints import (
    Sketcher,
    deserialize_sketch,
    estimate_jaccard,
    with_fingerprints,
)
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_words,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

SKETCHER = Sketcher()


def compute_sketches(spark, **texts):
    texts_df = make_df(
        spark,
        ", ".join(f"{name} string" for name in texts),
        [tuple(" ".join(words) for words in texts.values())],
    )
    return texts_df.select(*(SKETCHER.sketch(name).alias(name) for name in texts))


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text_df = make_df(spark, "text string", [(" ".join(generate_words(0, 2_004)),)])
    all_hashes, sampled_hashes = text_df.select(
        Sketcher(fraction=1).sketch("text"), SKETCHER.sketch("text")
    ).first()
    assert len(all_hashes) == 2_000 and sampled_hashes == [
        value for value in all_hashes if value < 2**63 / 8
    ]


def test_containment_detects_passage_in_much_longer_text(spark):
    book = generate_words("book", 300_000)
    sketches_df = compute_sketches(
        spark,
        book=book,
        passage=book[-400:],
        half=book[:2_000] + generate_words("other", 2_000),
        tiny=["x"],
    )
    estimates = sketches_df.select(
        *(SKETCHER.containment(name, "book") for name in ("passage", "half", "tiny")),
        estimate_jaccard("passage", "book"),
        SKETCHER.distinct_shingles("book"),
    ).first()
    assert estimates[:3] == (1.0, pytest.approx(0.5, abs=0.07), None)
    assert estimates[3] < 0.01 and estimates[4] == pytest.approx(300_000, rel=0.02)


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    words = generate_words(1, 900)
    parts = {
        "start": words[:5],
        "middle": words[1:6],
        "rest": words[2:],
        "short": words[:6],
        "whole": words,
    }
    sketches_df = compute_sketches(spark, **parts)
    merged = SKETCHER.merge("start", "middle")
    assert all(
        sketches_df.select(
            merged == col("short"), SKETCHER.merge(merged, "rest") == col("whole")
        ).first()
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = [None, "", " \n", "One  two", "one two", "one two", "two one"]
    docs = with_fingerprints(
        with_conflicting_columns(
            make_df(spark, "text string, sketch int", [(text, 0) for text in texts])
        )
    )
    rows = docs.withColumn("parsed", deserialize_sketch("fingerprint")).collect()
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]
    assert all(
        row.parsed == row.sketch and row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def test_job_uses_no_udfs_and_fingerprints_equal_texts_identically(
    spark, sample_dir, tmp_path
):
    result_df = jobs.document_fingerprints(spark, sample_dir)
    texts = read_document_texts(sample_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    pairs = {
        (texts[doc_id], fingerprint) for doc_id, fingerprint in result_df.collect()
    }
    assert len(pairs) == len(set(texts.values())) and len(
        {fingerprint for _, fingerprint in pairs}
    ) > 0.97 * len(pairs)
    assert jobs.document_fingerprints(spark, write_corpus(tmp_path)).collect() == []

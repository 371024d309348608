"""Test source mix targets against reference SQL and hand-computed values, and check the emitted copy counts."""

import math
from collections import Counter

import pytest

from accessgov.llm import jobs
from accessgov.llm.mixing import compute_doc_stats, apply_mix, plan_mix
from accessgov.llm.statements import MIX_TARGETS
from tests.helpers import bag, collect_as_dict, make_df, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_match_reference_sql_and_are_met_within_tolerance(spark, sample_dir):
    result_df = jobs.source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert "Python" not in get_physical_plan(result_df)
    assert bag(row[:4] for row in rows) == bag(run_corpus_sql(sample_dir, MIX_TARGETS))
    sampled_words = Counter()
    for row in rows:
        rate = row.target / row.source_size
        assert (
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            and row.taken == row.copies * row.size
        )
        sampled_words[row.source, row.target] += row.taken
    assert all(
        word_count == pytest.approx(target, rel=0.06)
        for (_, target), word_count in sampled_words.items()
    )

    docs = jobs.read(spark, sample_dir, "documents").repartition(5)
    mixed_df = apply_mix(docs, jobs.plan_default_mix(compute_doc_stats(docs))).select(
        "doc_id"
    )
    assert bag(mixed_df) == {(row.doc_id,): row.copies for row in rows if row.copies}


def test_redistributes_excess_until_no_target_exceeds_cap(spark, as_if_large, tmp_path):
    source_sizes = {"B": 1, "a": 9, "é": 60, "\U0001f600": 0, None: 30}
    rows = [(1, None, None, "a"), (None, "", None, "\U0001f600")]
    rows += [
        (n, "x\xa0y\x0b", None, source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    result_df = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert result_df.count() == len(rows)
    assert collect_as_dict(result_df, "source", "source_size") == source_sizes
    assert collect_as_dict(result_df, "source", "target") == pytest.approx(
        {"B": 3, "a": 27, "é": 70 / 3, "\U0001f600": 0, None: 140 / 3}
    )


def test_single_seed_rounds_fractional_rate_stochastically(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, "word", None, "a") for n in range(4_000)]
    )
    plan = plan_mix(
        compute_doc_stats(docs),
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]),
        budget_share=1.3,
        seeds=[7],
    )
    copy_histogram = Counter(bag(apply_mix(docs, plan)).values())
    assert copy_histogram.keys() == {1, 2} and copy_histogram[2] == pytest.approx(
        1_200, abs=90
    )


def test_upsampling_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None, None),
        (1, "a " * 1_000_000, None, None),
        (2, "b", None, None),
        (2, "b", None, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (3, "c", None, "unweighted")])
    )
    plan = plan_mix(
        compute_doc_stats(docs),
        make_df(spark, WEIGHTS_SCHEMA, [(None, 1.0), ("absent", 9.0)]),
        budget_share=5,
        max_repeats=2,
    )
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns and bag(mixed_df) == bag(
        docs.collect()[:4] * 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jobs.source_mix(spark, write_corpus(tmp_path)).collect() == []

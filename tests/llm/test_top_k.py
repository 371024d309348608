"""Tests for threshold-based top-k search against reference SQL and a brute-force baseline."""

import math
from random import Random

import pytest

from accessgov.errors import SourceError
from accessgov.llm import jobs, top_k
from accessgov.llm.statements import NEAREST_VECTORS
from accessgov.llm.top_k import top_k_by_inner_product
from tests.helpers import bag, make_df, get_physical_plan
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns, write_corpus

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = jobs.nearest_vectors(spark, sample_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert bag(result_df) == bag(run_corpus_sql(sample_dir, NEAREST_VECTORS))


@pytest.mark.parametrize(
    ("slices", "magnitude"), [(3, 2), (2, 2**29)], ids=["many ties", "beyond doubles"]
)
def test_matches_brute_force_across_multiple_tiles(
    spark, monkeypatch, slices, magnitude
):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 15)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_SHARD", 40)
    rng = Random(slices)
    rows = [
        (
            n,
            [
                rng.randint(-magnitude, magnitude)
                for _ in range(rng.choice((0, 4, 7, 7)))
            ],
        )
        for n in range(200)
    ]
    rows += [(n, [magnitude] * 7) for n in range(200, 300)]
    queries_df = make_df(spark, VECTORS_SCHEMA, rows[::7] * 2)
    candidates_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows + rows[:9])
    )
    assert bag(top_k_by_inner_product(queries_df, candidates_df, 4, slices)) == bag(
        brute_force_top_k(rows[::7], rows, 4)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [(0, [0.5, -0.001]), (1, [-1.0, 1.0]), (2, [-0.5, 0.0])]
    invalid_rows = [
        (50, None),
        (100, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = jobs.nearest_vectors(
        spark, write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    assert bag(result_df) == bag([(0, 1, 2, -128 * 128), (0, 2, 1, -128 * 256 - 256)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.nearest_vectors(spark, write_corpus(tmp_path)).collect() == []


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(SourceError, match="too large"):
        top_k_by_inner_product(large_values_df, large_values_df, 1)

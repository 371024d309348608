"""Test sharding against a reference implementation that splits buckets one hash bit at a time."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, regexp_extract, xxhash64

from accessgov.llm import jobs, sharding
from accessgov.llm.__main__ import main
from accessgov.llm.sharding import assign_shards, write_shards
from tests.helpers import bag, collect_as_dict, make_df, get_physical_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns, write_corpus

LIMIT = 1_000
ROWS = [
    (n, "the same" if n % 3 == 0 else "é" * Random(n).randrange(150), None, "one")
    for n in range(400)
]


def split(documents, prefix=""):
    """Return the expected shard for each document ID, given (doc_id, hash bit string, size) tuples."""
    if sum(size for _, _, size in documents) <= LIMIT or len(documents) == 1:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in documents}
    left_shards, right_shards = (
        split(
            [doc for doc in documents if doc[1].startswith(prefix + bit)], prefix + bit
        )
        for bit in "01"
    )
    return left_shards | right_shards


@pytest.mark.parametrize("bits_per_pass", [12, 4])
def test_splits_only_oversized_buckets(spark, request, monkeypatch, bits_per_pass):
    if bits_per_pass < sharding.BITS_PER_PASS:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*ROWS, (400, "x" * 2_000_000, None, None)])
    hashed_df = docs.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id", "text")), 64, "0"), octet_length("text")
    )
    assigned_df = assign_shards(docs, LIMIT)
    assert not any(
        operator in get_physical_plan(assigned_df)
        for operator in ("Python", "InArrow", "NestedLoop")
    )
    assert assigned_df.count() == 401 and collect_as_dict(
        assigned_df, "doc_id", "shard"
    ) == split(hashed_df.collect())


def test_corpus_growth_only_moves_documents_to_child_shards(spark):
    before, after = (
        collect_as_dict(
            assign_shards(make_df(spark, DOCUMENTS_SCHEMA, ROWS[:n]), LIMIT),
            "doc_id",
            "shard",
        )
        for n in (360, 400)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 200


def test_writes_all_edge_case_rows_and_splits_duplicates_across_shards(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (None, "", None, None),
        *ROWS[:20],
        *[(7, "x" * 300, None, None)] * 50,
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    written_df = write_shards(docs, str(tmp_path / "shards"), LIMIT)
    assert bag(written_df.drop("shard", "depth", "bytes")) == bag(docs)
    shard_sizes = collect_as_dict(
        written_df.groupBy("shard").agg(F.sum("bytes").alias("total")), "shard", "total"
    )
    assert max(shard_sizes.values()) <= LIMIT
    assert Counter(path.parent.name for path in tmp_path.rglob("*.parquet")) == {
        f"shard={name}": 1 for name in shard_sizes
    }


def test_write_tasks_scale_with_corpus_size_and_stay_balanced(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BYTES_PER_WRITER", 10 * LIMIT)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, "x" * 50, None, "one") for n in range(3_200)]
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 8 * LIMIT)
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task")
    bytes_per_task = collect_as_dict(
        written_df.groupBy(task_id).agg(F.sum("bytes").alias("total")), "task", "total"
    )
    assert len(bytes_per_task) == 16 and max(bytes_per_task.values()) < 13 * LIMIT


def test_cli_writes_shards_and_manifest(spark, sample_dir, tmp_path):
    assert (
        main(
            ["document_shards", "--input", sample_dir, "--output", str(tmp_path)], spark
        )
        == 0
    )
    docs = jobs.read(spark, sample_dir, "documents")
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs.columns)
    ) == bag(docs)
    assert spark.read.parquet(str(tmp_path / "document_shards")).count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jobs.document_shards(spark, write_corpus(tmp_path)).collect() == []

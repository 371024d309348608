"""Test duplicate clusters against an all-pairs comparison, and signatures against exact weighted Jaccard similarity."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from accessgov.llm import jobs, near_duplicates
from accessgov.llm.arrays import SparseRows, lengths_to_offsets
from accessgov.llm.bag_minhash import count_shingles, compute_signatures
from accessgov.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.helpers import bag, collect_as_dict, make_df
from tests.llm.corpus import (
    generate_words,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

TEXTS_SCHEMA = "doc_id bigint, text string"


def brute_force(texts):
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        for left_id, right_id in combinations(doc_ids, 2):
            overlaps[left_id, right_id] += min(
                shingle_counts[left_id][shingle], shingle_counts[right_id][shingle]
            )
    clusters = {doc_id: doc_id for doc_id in texts}
    for (left_id, right_id), overlap in overlaps.items():
        if 5 * overlap >= 4 * (
            shingle_counts[left_id].total() + shingle_counts[right_id].total() - overlap
        ):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def to_sparse_rows(*weights):
    shingles, counts = zip(
        *(entry for bag_weights in weights for entry in bag_weights.items())
    )
    return SparseRows(
        lengths_to_offsets(list(map(len, weights))),
        np.array(shingles),
        np.array(counts),
    )


def test_job_matches_brute_force(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    expected = brute_force(texts)
    cluster_sizes = Counter(expected.values())
    assert len(cluster_sizes) < len(set(texts.values()))
    expected_rows = [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id != cluster_id)
        for doc_id, cluster_id in expected.items()
    ]
    assert bag(jobs.near_duplicate_classes(spark, sample_dir)) == bag(expected_rows)


@pytest.mark.parametrize(
    "pivots_link",
    [True, False],
    ids=["templates, edits and a chain", "links that bypass the pivot"],
)
def test_skewed_buckets_produce_same_clusters_as_brute_force(
    spark, configure, monkeypatch, pivots_link
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", 20_000)
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    rng = Random(0)
    template = generate_words("template", 100)
    chain = generate_words("chain", 400)
    texts = [template + generate_words(n, rng.randrange(5, 60)) for n in range(90)]
    texts += [
        [word if rng.random() > 0.015 else f"new{n}" for word in texts[n % 9]]
        for n in range(60)
    ]
    if pivots_link:
        texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    else:
        # Every other text is too long to match the bare template, which is the pivot of the skewed buckets.
        texts = [template] + [
            template + generate_words(n // 3, 26) + generate_words(n + 99, 6 + n % 14)
            for n in range(120)
        ]
    texts = dict(enumerate(map(" ".join, texts)))
    expected = brute_force(texts)
    assert 10 < len(set(expected.values())) < len(texts) - 10
    assert (
        collect_as_dict(
            find_duplicate_clusters(make_df(spark, TEXTS_SCHEMA, list(texts.items()))),
            "doc_id",
            "class_id",
        )
        == expected
    )


def test_handles_threshold_boundary_repeated_shingles_edge_cases_and_conflicting_columns(
    spark,
):
    boundary_words = generate_words("edge", 104)
    repeated_phrase = generate_words("refrain", 5)
    long_words = generate_words("long", 200_000)
    texts = [
        boundary_words,
        boundary_words[:84],
        boundary_words[21:],
        repeated_phrase * 20,
        repeated_phrase * 40,
        repeated_phrase * 22,
        long_words,
        long_words[:-9],
        long_words[:100_000],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [
        (10, None),
        (11, ""),
        (12, " \n"),
        (13, "So  short"),
        (13, "So  short"),
        (None, "so short"),
        (13, "other"),
    ]
    docs = with_conflicting_columns(make_df(spark, TEXTS_SCHEMA, rows))
    expected_cluster_ids = [0, 0, 2, 3, 4, 3, 6, 6, 8, 10, 10, 10, 13, 13, 13, 13]
    assert bag(
        find_duplicate_clusters(docs).select("doc_id", "class_id", "duplicate")
    ) == bag(
        (doc_id, cluster_id, doc_id != cluster_id)
        for (doc_id, _), cluster_id in zip(rows, expected_cluster_ids)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        rows[index] for index in (0, 2, 3, 4, 6, 8, 9, 12, 15)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jobs.near_duplicate_classes(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 5, 3: 1}),
        ({1: 1_000_000, 2: 37}, {1: 700_000, 4: 90_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        to_sparse_rows(one, other), 10_000
    )
    exact_jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        exact_jaccard, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [" ".join(generate_words(n, n * n) * (n % 3 + 1)) for n in range(20)]
    batch_signatures = compute_signatures(count_shingles(pa.array(texts), 5), 125)
    assert np.array_equal(
        batch_signatures,
        [
            compute_signatures(count_shingles(pa.array([text]), 5), 125)[0]
            for text in texts
        ],
    )

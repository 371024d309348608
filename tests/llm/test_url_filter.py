"""Tests for URL rules (reference SQL, explicit cases) and language models (reference implementation, unseen URLs)."""

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from accessgov.llm import jobs, url_filter
from accessgov.llm.statements import RULED_URLS
from accessgov.llm.url_filter import (
    DISCOUNT,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.helpers import bag, make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_corpus_sql,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)

EXAMPLES_SCHEMA = "url string, rejected boolean"


def test_rules_match_reference_sql_and_model_classifies_unmatched_urls(
    spark, sample_dir
):
    classified_rows = jobs.url_verdicts(spark, sample_dir).collect()
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in classified_rows]
    assert bag(rule_verdicts) == bag(run_corpus_sql(sample_dir, RULED_URLS))
    model_verdicts = {
        (row.verdict, row.block_probability > 0.5)
        for row in classified_rows
        if not row.rule
    }
    assert model_verdicts == {("allow", False), ("block", True)}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "a://É.com/de/\nb://c.org/": ("É.com", "/de/\nb://c.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_df(spark, "url string", [(url,) for url in cases]), jobs.URL_RULES
    )
    assert {row.url: row[1:] for row in result_df.collect()} == cases
    tied_rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/bc")]
    assert (
        apply_rules(make_df(spark, "url string", [("x://a.org/bc",)]), tied_rules)
        .first()
        .verdict
        == "block"
    )


def test_log_ratios_match_reference_discounted_markov_models(spark):
    urls = [
        ("/".join(generate_words(n, 2)) + "?bet" * (n % 3 == 0), n % 3 == 0)
        for n in range(60)
    ]
    examples_df = make_df(spark, EXAMPLES_SCHEMA, urls)
    order = 3
    training_rows = examples_df.filter(
        pmod(xxhash64("url"), lit(url_filter.CALIBRATION_FOLDS)) != 0
    ).collect()
    ngram_counts = {False: Counter(), True: Counter()}
    for url, rejected in training_rows:
        padded = f"^{url}$"
        ngram_counts[rejected].update(
            padded[i : i + n]
            for n in range(1, order + 2)
            for i in range(len(padded) - n + 1)
        )
        ngram_counts[rejected][""] += len(padded)
    retained_ngrams = [
        ngram
        for ngram, count in (ngram_counts[False] + ngram_counts[True]).items()
        if ngram and count > 1
    ]

    def compute_probability(counts, context, character):
        discounted_probs = {
            ngram[-1]: max(counts[ngram] - DISCOUNT, 0) / max(counts[context], 1)
            for ngram in retained_ngrams
            if ngram[:-1] == context
        }
        backoff_prob = (
            compute_probability(counts, context[1:], character) if context else 1 / 256
        )
        return (
            discounted_probs.get(character, 0)
            + (1 - sum(discounted_probs.values())) * backoff_prob
        )

    def compute_log_ratio(url):
        padded = f"^{url}$"
        transitions = [
            (padded[max(i - order, 0) : i], padded[i]) for i in range(1, len(padded))
        ]
        return sum(
            math.log(
                compute_probability(ngram_counts[True], *transition)
                / compute_probability(ngram_counts[False], *transition)
            )
            for transition in transitions
        ) / len(transitions)

    test_urls = ["", "kalo/mine?bet", "never seen é", urls[1][0]]
    assert list(
        fit_url_model(examples_df, order).log_ratios(pa.array(test_urls))
    ) == pytest.approx(list(map(compute_log_ratio, test_urls)))


@pytest.mark.parametrize("max_grams", [300, 1_000_000])
def test_model_generalizes_to_unseen_urls(spark, max_grams):
    rng = Random(1)
    spam_keywords = ("casino", "free-bets", "cheap-pills", "win-cash")
    urls = [
        (
            f"http://{rng.choice(spam_keywords)}{rng.randrange(999)}.example/{generate_words(n, 1)[0]}",
            True,
        )
        for n in range(300)
    ]
    urls += [
        ("http://{}.example/{}".format(*generate_words(n, 2)), False)
        for n in range(900)
    ]
    model = fit_url_model(
        make_df(spark, EXAMPLES_SCHEMA, urls[::2]), max_grams=max_grams
    )
    classified_rows = classify_urls(
        make_df(spark, EXAMPLES_SCHEMA, urls[1::2]), [], model
    ).collect()
    assert all((row.verdict == "block") == row.rejected for row in classified_rows)
    assert sum(row.block_probability for row in classified_rows) == pytest.approx(
        150, rel=0.05
    )


def test_scores_are_independent_of_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "CHUNK_SIZE", 4000)
    # The URLs are synthetic.
    urls = [
        ("/".join(generate_words(n, 2)) + "?bet" * (n % 3 == 0), n % 3 == 0)
        for n in range(90)
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            EXAMPLES_SCHEMA,
            [*urls, urls[0], (None, None), ("", None), ("never seen é", None)],
        )
    )
    broadcast_model, split_model = (
        fit_url_model(make_df(spark, EXAMPLES_SCHEMA, urls), max_grams=limit)
        for limit in (1_000_000, 20)
    )
    assert bag(classify_urls(pages_df, [], split_model)) == bag(
        classify_urls(pages_df, [], broadcast_model)
    )
    assert (
        len(split_model.frequent.grams) == 20
        and split_model.rare.count() == len(broadcast_model.frequent.grams) - 20
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "http://a.com/de/",
        "http://a.com/de/",
        "http://b.net/" + "x" * 2_000_000,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string, verdict int", [(url, 0) for url in urls])
    )
    classified_rows = classify_urls(pages_df, jobs.URL_RULES).collect()
    assert [row.verdict for row in classified_rows] == [
        "allow",
        "allow",
        "block",
        "block",
        "allow",
    ]
    assert all(
        row[name] == name for row in classified_rows for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.url_verdicts(spark, write_corpus(tmp_path)).collect() == []

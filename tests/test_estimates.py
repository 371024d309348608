"""Tests for approximate aggregates against exact counts, and for stratified audit sampling."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, rand, when

from accessgov.operators import estimates, sampling
from accessgov.plans import reviews
from accessgov.plans.estate import Estate
from accessgov.plans.statements import load_statements
from tests.helpers import DEFAULT_APP, DEFAULT_CONNECTION, bag, run_sql, write_tables

STATEMENTS = load_statements()


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(values: set):
    return pytest.approx(len(values), abs=max(0.05 * len(values), 2) if values else 0)


def test_product_reach_approximates_exact_counts(spark, data_dir):
    rows_by_product = defaultdict(list)
    for row in run_sql(data_dir, STATEMENTS["clean_connections"]).to_pylist():
        rows_by_product[row["iam_product_id"]].append(row)
    assert {
        row[0]: row[1:]
        for row in reviews.approx_product_reach(spark, data_dir).collect()
    } == {
        product: (
            len(rows),
            approx_count({row["app_id"] for row in rows} - {None}),
            approx_count({row["reviewed_by"] for row in rows} - {"UNKNOWN"}),
        )
        for product, rows in rows_by_product.items()
        if product is not None
    }


def test_product_reach_is_zero_without_apps_or_reviewers(spark, tmp_path):
    input_dir = write_tables(tmp_path, connection_log=[{"iam_product_id": "P"}])
    assert reviews.approx_product_reach(spark, input_dir).collect() == [("P", 1, 0, 0)]


def test_rolling_reviewed_apps_approximates_exact_counts(spark, data_dir):
    apps_by_week = defaultdict(set)
    review_dates = run_sql(
        data_dir,
        "SELECT app_id, completed_at::DATE FROM access_reviews WHERE app_id IS NOT NULL",
    )
    for app_id, day in bag(review_dates):
        apps_by_week[day - timedelta(day.weekday())].add(app_id)
    weeks = [
        min(apps_by_week) + timedelta(days)
        for days in range(0, (max(apps_by_week) - min(apps_by_week)).days + 1, 7)
    ]
    assert {
        row[0]: row[1:]
        for row in reviews.approx_rolling_reviewed_apps(spark, data_dir).collect()
    } == {
        week: (
            approx_count(apps_by_week[week]),
            approx_count(
                set().union(
                    *(apps_by_week[week - timedelta(weeks=lag)] for lag in range(26))
                )
            ),
        )
        for week in weeks
    }


def test_busiest_reviewers_matches_exact_counts(spark, data_dir):
    review_counts = Counter(
        name.strip().lower()
        for name in run_sql(data_dir, STATEMENTS["clean_connections"])[
            "reviewed_by"
        ].to_pylist()
    )
    del review_counts[""], review_counts["unknown"]
    expected = [
        (name, count, review_counts.total())
        for name, count in review_counts.items()
        if 200 * count >= review_counts.total()
    ]
    assert bag(reviews.approx_busiest_reviewers(spark, data_dir)) == bag(expected)


def test_finds_frequent_reviewers_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 400_000, col("id") % 1000
    reviewer = (
        when(bucket < 333, "robot")
        .when(bucket < 338, "just busy")
        .when(bucket < 341, "not quite")
    )
    connections_df = spark.range(num_rows).select(
        reviewer.otherwise(col("id").cast("string")).alias("reviewed_by")
    )
    assert {
        row[0]: row[1:]
        for row in estimates.find_frequent_reviewers(connections_df).collect()
    } == {
        "robot": (pytest.approx(0.333 * num_rows, abs=0.001 * num_rows), num_rows),
        "just busy": (pytest.approx(0.005 * num_rows, abs=0.001 * num_rows), num_rows),
    }


def test_stratified_sample_is_unbiased_and_independent_of_input_order(spark, tmp_path):
    apps = [
        DEFAULT_APP | {"app_id": f"A{n}", "department": f"D{n}"} for n in range(200)
    ]
    # In each stratum, the first half of the connections appear five times each.
    connections = [
        DEFAULT_CONNECTION | {"app_id": app["app_id"], "connection_id": f"C{n}"}
        for app in apps
        for n in [*range(10), *[*range(5)] * 4]
    ]
    snapshot = Estate(
        spark, write_tables(tmp_path, app_inventory=apps, connection_log=connections)
    )
    sample = bag(
        sampling.draw_stratified_sample(snapshot.apps, snapshot.connections, size=5)
    )
    assert all(70 < count < 130 for count in Counter(row[3] for row in sample).values())
    assert (
        bag(
            sampling.draw_stratified_sample(
                snapshot.apps, snapshot.connections.orderBy(rand(1)), size=5
            )
        )
        == sample
    )
    assert (
        bag(
            sampling.draw_stratified_sample(
                snapshot.apps, snapshot.connections, size=5, seed=1
            )
        )
        != sample
    )

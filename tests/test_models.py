"""Model tests covering holdout accuracy, label leakage and output constraints."""

import os
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    to_date,
    when,
    xxhash64,
)

from accessgov.models import predictions, recommendations, reviewers
from accessgov.plans import insights
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate
from accessgov.plans.insights import SCORING_START_DATE
from accessgov.policy import SENSITIVITIES
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    bag,
    collect_as_dict,
    make_df,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def area_under_curve(scored_pdf, label_col):
    labelled_pdf = scored_pdf.dropna(subset=[label_col])
    is_positive = labelled_pdf[label_col].astype(bool)
    return (
        labelled_pdf.probability.rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_sensitivity_suggestions_match_holdout_labels(spark, sample_dir):
    suggestions_pdf = insights.suggest_sensitivity(spark, sample_dir).toPandas()
    labelled_pdf = suggestions_pdf[
        suggestions_pdf.recorded_sensitivity.isin(SENSITIVITIES)
    ]
    accuracy = (
        labelled_pdf.suggested_sensitivity == labelled_pdf.recorded_sensitivity
    ).mean()
    assert len(labelled_pdf) >= 1000 and accuracy >= 0.8
    assert labelled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_sensitivity_suggestions_have_no_label_leakage(spark, awkward_dir):
    snapshot = Estate(spark, awkward_dir)
    cutoff = date(2025, 12, 9)
    is_confirmed = (col("last_updated") > cutoff) & col("data_sensitivity").isin(
        *SENSITIVITIES
    )
    masked_df = snapshot.current_apps().withColumn(
        "data_sensitivity", when(is_confirmed, col("data_sensitivity"))
    )
    with_labels, without_labels = (
        bag(
            predictions.suggest_sensitivity(apps_df, snapshot.connections, cutoff).drop(
                "recorded_sensitivity"
            )
        )
        for apps_df in (snapshot.current_apps(), masked_df)
    )
    assert (
        with_labels == without_labels
        and with_labels.total() == masked_df.filter(isnull("data_sensitivity")).count()
    )
    assert all(
        suggestion in SENSITIVITIES and 0.33 <= confidence <= 1
        for _, suggestion, confidence in with_labels
    )


def test_revocation_scores_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    scored_pdf = (
        insights.predict_review_revocation(spark, sample_dir).toPandas().dropna()
    )
    assert (
        len(scored_pdf) >= 1000 and area_under_curve(scored_pdf, "was_revoked") >= 0.72
    )
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.was_revoked.mean(), abs=0.04
    )


def test_revocation_scores_have_no_label_leakage(spark, awkward_dir):
    snapshot = Estate(spark, awkward_dir)
    reviews_df = snapshot.table("access_reviews")
    in_training_period = to_date("completed_at") < SCORING_START_DATE
    with_labels, without_labels = (
        collect_as_dict(
            predictions.predict_revocation(
                df, snapshot.current_apps(), SCORING_START_DATE
            ),
            "review_id",
            "probability",
        )
        for df in (
            reviews_df,
            reviews_df.withColumn(
                "outcome", when(in_training_period, col("outcome"))
            ).drop("recorded_at"),
        )
    )
    assert with_labels == pytest.approx(without_labels, abs=1e-4) and all(
        0 <= probability <= 1 for probability in with_labels.values()
    )
    assert len(with_labels) == reviews_df.filter(~in_training_period).distinct().count()


def test_breach_scores_meet_auc_threshold(spark, sample_dir):
    scored_pdf = insights.predict_ticket_breach(spark, sample_dir).toPandas()
    assert (
        scored_pdf.was_breached.count() >= 400
        and area_under_curve(scored_pdf, "was_breached") >= 0.65
    )


def test_breach_scores_have_no_label_leakage(spark, awkward_dir):
    snapshot = Estate(spark, awkward_dir)
    tickets_df = snapshot.table("remediation_tickets")
    in_training_period = to_date("opened_at") < SCORING_START_DATE
    with_labels, without_labels = (
        collect_as_dict(
            predictions.predict_sla_breach(
                df,
                snapshot.current_apps(),
                snapshot.rules,
                SCORING_START_DATE,
                DEFAULT_RUN_DATE,
            ),
            "ticket_id",
            "probability",
        )
        for df in (
            tickets_df,
            tickets_df.withColumn(
                "closed_at", when(in_training_period, col("closed_at"))
            ).drop("acknowledged_at"),
        )
    )
    assert with_labels == pytest.approx(
        {ticket_id: without_labels[ticket_id] for ticket_id in with_labels}, abs=1e-4
    )


def test_breach_labels_and_default_score_without_training_data(spark, tmp_path):
    def make_ticket(ticket_id, opened, closed=None):
        return {
            "ticket_id": ticket_id,
            "gap_type": "OTHER",
            "opened_at": datetime(2026, *opened),
            "closed_at": closed and datetime(2026, *closed),
        }

    tickets = [
        make_ticket(1, (1, 1), (1, 31, 23)),
        make_ticket(2, (1, 1), (2, 1)),
        make_ticket(3, (2, 6)),
        make_ticket(4, (2, 7)),
        make_ticket(5, (1, 2), (1, 1)),
    ]
    assert bag(
        insights.predict_ticket_breach(
            spark, write_tables(tmp_path, remediation_tickets=tickets)
        )
    ) == bag(
        [
            (1, date(2026, 1, 31), False, 0.5),
            (2, date(2026, 1, 31), True, 0.5),
            (3, date(2026, 3, 8), True, 0.5),
            (4, date(2026, 3, 9), None, 0.5),
        ]
    )


def get_app_profiles(snapshot):
    product_ids = [row.product_id for row in snapshot.products.collect()]
    app_product_pairs = bag(snapshot.connections.select("app_id", "iam_product_id"))
    profiles = {
        row.app_id: tuple((row.app_id, p) in app_product_pairs for p in product_ids)
        for row in snapshot.current_apps().collect()
    }
    return {app_id: profile for app_id, profile in profiles.items() if any(profile)}


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "large_dir"])
def test_peer_groups_are_compact_with_exact_centroid_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = get_app_profiles(Estate(spark, data_dir))
    clustered_pdf = insights.app_peer_groups(spark, data_dir).toPandas()
    assert sorted(clustered_pdf.app_id) == sorted(profiles) and set(
        clustered_pdf.peer_group
    ) <= set(range(8))
    assert len(
        set(zip(clustered_pdf.app_id.map(profiles), clustered_pdf.peer_group))
    ) == len(set(profiles.values()))

    points = np.array([profiles[app_id] for app_id in clustered_pdf.app_id], float)
    centroids = {
        group: points[clustered_pdf.peer_group == group].mean(axis=0)
        for group in set(clustered_pdf.peer_group)
    }
    squared_distances = (
        (points - [centroids[group] for group in clustered_pdf.peer_group]) ** 2
    ).sum(axis=1)
    assert np.array_equal(clustered_pdf.products, points.sum(axis=1))
    assert np.allclose(
        clustered_pdf.squared_distance, squared_distances, rtol=0, atol=1e-6
    )
    assert squared_distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()


def test_single_profile_yields_single_peer_group(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        app_inventory=[DEFAULT_APP],
        connection_log=[DEFAULT_CONNECTION],
        iam_products=[("IAM001",)],
    )
    assert insights.app_peer_groups(spark, data_dir).collect() == [("A1", 1, 0, 0.0)]


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    snapshot = Estate(spark, sample_dir)
    optional_products = [
        row.product_id
        for row in snapshot.products.collect()
        if not row.required_for_sensitivity
    ]
    is_holdout = col("iam_product_id").isin(optional_products) & (
        xxhash64("app_id", "iam_product_id") % 5 == 0
    )
    holdout_pairs, train_pairs = (
        set(
            bag(
                snapshot.connections.filter(condition).select(
                    "app_id", "iam_product_id"
                )
            )
        )
        for condition in (is_holdout, ~is_holdout)
    )
    unrestricted_products_df = snapshot.products.withColumn(
        "supported_environments", lit(None).cast("array<string>")
    )
    recommendations_df = recommendations.recommend_products(
        snapshot.current_apps(),
        snapshot.connections.filter(~is_holdout),
        unrestricted_products_df,
    )

    popular_products = [
        product
        for product, _ in Counter(product for _, product in train_pairs).most_common()
        if product in optional_products
    ]
    baseline_hits = sum(
        product in [p for p in popular_products if (app, p) not in train_pairs][:3]
        for app, product in holdout_pairs
    )
    assert (
        len(holdout_pairs & set(bag(recommendations_df.select("app_id", "product_id"))))
        > 1.5 * baseline_hits
    )


def test_recommendations_exclude_connected_required_and_unsupported_products(
    spark, tmp_path
):
    products = [
        {"product_id": "BASE"},
        {"product_id": "IAM001"},
        {"product_id": "LISTED", "required_for_sensitivity": ["MEDIUM"]},
        {"product_id": "LIVE", "supported_environments": ["Production", None]},
        {"product_id": "UNUSED"},
    ]
    peers = [DEFAULT_APP | {"app_id": f"peer{n}"} for n in range(30)]
    apps = [
        *peers,
        DEFAULT_APP,
        DEFAULT_APP
        | {"app_id": "A2", "data_sensitivity": "MEDIUM", "environment": "Staging"},
    ]
    connections = [
        {"app_id": app["app_id"], "iam_product_id": p["product_id"]}
        for app in apps
        for p in products[: 4 if app in peers else 1]
    ]
    recommendations_df = insights.recommend_products(
        spark,
        write_tables(
            tmp_path,
            app_inventory=apps,
            connection_log=connections,
            iam_products=products,
        ),
    )
    assert bag(recommendations_df.select("app_id", "product_id", "because_of")) == bag(
        ("A1", p, "BASE") for p in ("IAM001", "LISTED", "LIVE")
    )


def test_rarely_used_product_is_recommended_to_all_peers(spark, tmp_path):
    apps = [DEFAULT_APP | {"app_id": f"A{n}"} for n in range(100)] + [
        DEFAULT_APP | {"app_id": "alone", "environment": "Staging"}
    ]
    tables = {
        "connection_log": [{"app_id": "A0", "iam_product_id": "RARE"}],
        "iam_products": [{"product_id": "RARE"}],
    }
    recommendations_df = insights.recommend_products(
        spark, write_tables(tmp_path, app_inventory=apps, **tables)
    )
    assert bag(recommendations_df) == bag(
        (f"A{n}", 1, "RARE", 0.01, None) for n in range(1, 100)
    )


def test_detects_injected_anomalous_reviewers(spark):
    # Synthetic reviewer profiles: (minutes between reviews, start hour, approval rate, review count).
    profiles = {f"p{n}": (7, 9, 0.6, 60) for n in range(60)}
    profiles |= {
        "racer": (0.1, 9, 0.6, 3000),
        "owl": (2, 1, 0.6, 60),
        "yes-sayer": (7, 9, 1.0, 60),
        "newcomer": (0.1, 1, 1.0, 4),
    }
    rng, rows = Random(6), []
    for name, (
        interval_minutes,
        start_hour,
        approval_rate,
        review_count,
    ) in profiles.items():
        for n in range(review_count):
            completed_at = datetime(2026, 3, 2, start_hour) + timedelta(
                minutes=interval_minutes * n
            )
            outcome = "APPROVED" if rng.random() < approval_rate else "CHANGED"
            rows.append(
                {
                    "review_id": len(rows),
                    "reviewer": rng.choice([name, name.upper()]),
                    "completed_at": completed_at,
                    "outcome": outcome,
                }
            )
    reviews_df = make_df(
        spark,
        "access_reviews",
        [*rows, *rows[:1] * 99, rows[0] | {"review_id": -1, "reviewer": None}],
    )
    staff_df = make_df(
        spark,
        "staff_directory",
        [(name, "Finance", "staff") for name in profiles if name != "racer"],
    )

    results_by_reviewer = {
        row.reviewer: row
        for row in reviewers.detect_unusual_reviewers(reviews_df, staff_df).collect()
    }
    assert {name: row.reviews for name, row in results_by_reviewer.items()} == {
        name: profile[3] for name, profile in profiles.items()
    }
    assert {
        name: (row.main_sign, row.peer_group)
        for name, row in results_by_reviewer.items()
        if row.is_unusual
    } == {
        "racer": ("pace", "everybody"),
        "owl": ("off_hours", "staff"),
        "yes-sayer": ("approval", "staff"),
    }


def test_audit_flagged_reviewers_score_higher_than_cleared_reviewers(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    audited_df = insights.unusual_reviewers(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/reviewer_audits.parquet"), "reviewer"
    )
    scores = collect_as_dict(
        audited_df.groupBy("verdict").agg(collect_list("score").alias("scores")),
        "verdict",
        "scores",
    )
    is_concordant = [
        flagged > cleared
        for flagged in scores["RUBBER_STAMPING"]
        for cleared in scores["CLEARED"]
    ]
    assert sum(is_concordant) / len(is_concordant) > 0.7

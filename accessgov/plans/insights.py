"""Analytics and ML jobs that derive insights from the data rather than from policy rules."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from accessgov.models import (
    bundles,
    peer_groups,
    predictions,
    recommendations,
    reviewers,
)
from accessgov.operators import duplicates
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate

# Default cutoff: prediction models train on history before this date and score the rest.
SCORING_START_DATE = date(2025, 12, 1)


def duplicate_app_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications registered under different ids with near-identical names.

    Names are fuzzy-matched within a department on alphanumeric characters only, with a maximum edit distance of one.
    Matches are grouped transitively. Names under eight characters are skipped because they often match by chance.
    """
    return duplicates.find_duplicate_groups(
        Estate(spark, data_dir).current_apps("app_name", "department")
    )


def suggest_sensitivity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    valid_days: int = 90,
) -> DataFrame:
    """Predict the sensitivity of each application whose value is missing or due for reconfirmation.

    The model trains on applications confirmed within the last ``valid_days`` and never sees the label of an application
    it scores. A high-confidence prediction that differs from the recorded label is worth reviewing.
    """
    snapshot = Estate(spark, data_dir)
    return predictions.suggest_sensitivity(
        snapshot.current_apps(), snapshot.connections, as_of - timedelta(valid_days)
    )


def predict_review_revocation(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the revocation probability of each recent review, to help prioritize connections.

    The model trains on reviews before ``scored_from``, using product, reviewer, account count and application features.
    The actual outcome is returned alongside the probability for model evaluation.
    """
    snapshot = Estate(spark, data_dir)
    return predictions.predict_revocation(
        snapshot.table("access_reviews"), snapshot.current_apps(), scored_from
    )


def predict_ticket_breach(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    scored_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict each recent ticket's SLA breach probability as of the time it was opened.

    The model trains on tickets due before ``scored_from``. ``was_breached`` is the actual outcome, and is null for
    open tickets that are not yet overdue.
    """
    snapshot = Estate(spark, data_dir)
    tickets = snapshot.table("remediation_tickets")
    return predictions.predict_sla_breach(
        tickets, snapshot.current_apps(), snapshot.rules, scored_from, as_of
    )


def app_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into eight peer groups by product usage, with each application's distance from its cluster.

    A large ``squared_distance`` indicates an outlier that fits no cluster and may be misconfigured.
    """
    snapshot = Estate(spark, data_dir)
    return peer_groups.cluster_peer_groups(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products that applications connect together, as candidates for new requirements.

    The minimum support is 2% of connected applications. A ``lift`` well above 1 means that the products co-occur more
    often than their individual popularity would explain.
    """
    return bundles.find_product_bundles(Estate(spark, data_dir).connections)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend additional products that similar applications use, beyond those required by policy.

    Returns up to three per application, excluding products that do not support its environment. ``because_of`` is the
    product already in use that contributes most to the recommendation. It is null for fallback recommendations, which
    are the most popular products among applications with the same sensitivity and environment. Applications without
    connections, for example, get this fallback.
    """
    snapshot = Estate(spark, data_dir)
    return recommendations.recommend_products(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def unusual_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reviewer's pace, working hours and approval rate with their peers' and flag outliers.

    The signals are multiple reviews within one minute, activity outside office hours and a near-total approval rate. A
    flag suggests possible rubber-stamping to audit; it is not a finding.
    """
    snapshot = Estate(spark, data_dir)
    return reviewers.detect_unusual_reviewers(
        snapshot.table("access_reviews"), snapshot.table("staff_directory")
    )

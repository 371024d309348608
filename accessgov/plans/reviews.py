"""Jobs that audit access reviews: timeliness, logging and reviewer activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators import circles, estimates, reviews, sampling
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate


def review_logging_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether completed reviews were logged within a day, by department and month.

    The audit only reads the connection log, so a review that is logged late or not at all causes a false-positive gap.
    """
    snapshot = Estate(spark, data_dir)
    return reviews.compute_logging_delays(
        snapshot.table("access_reviews"), snapshot.current_apps("department")
    )


def review_cycle_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether consecutive reviews of a connection follow the product's review cycle.

    Unlike the staleness check, which only uses the latest review, this checks every interval in the history. Returns
    one row per product in the registry.
    """
    snapshot = Estate(spark, data_dir)
    return reviews.compute_cycle_adherence(
        snapshot.table("access_reviews"), snapshot.products
    )


def review_evidence_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections whose log entry does not match the review tool's latest record.

    The most severe mismatch is revoked access that is still shown as active. In the other cases, the logged review
    date is missing, too early or too late. Connections with no record in the review tool are skipped.
    """
    snapshot = Estate(spark, data_dir)
    connections = snapshot.current_connections("connection_status", "last_reviewed")
    return reviews.find_evidence_mismatches(
        connections, snapshot.table("access_reviews")
    )


def stale_ticket_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each closed stale-review ticket has a review completed while it was open.

    Each ticket is joined to the latest review of its connection as of its close time. A ticket without a supporting
    review may have been closed without the work being done.
    """
    snapshot = Estate(spark, data_dir)
    return reviews.match_ticket_evidence(
        snapshot.table("remediation_tickets"), snapshot.table("access_reviews")
    )


def unauthorised_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per reviewer, the reviews signed after leaving or by someone not in the staff directory.

    These reviews are not valid evidence and must be repeated. A review on the leaving date is still valid.
    """
    snapshot = Estate(spark, data_dir)
    return reviews.unauthorised_reviews(
        snapshot.table("access_reviews"), snapshot.table("staff_directory")
    )


def dormant_account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dormant accounts that the latest reviews approved instead of removing, by department and sensitivity.

    An approved review passes the audit even if it leaves dormant accounts open. This shows where those accounts are
    concentrated. Unknown applications are grouped under null.
    """
    snapshot = Estate(spark, data_dir)
    apps = snapshot.current_apps("department", "data_sensitivity")
    return reviews.compute_dormant_exposure(snapshot.table("access_reviews"), apps)


def stale_trend_monthly(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, years: int = 2
) -> DataFrame:
    """Compute each department's month-end stale review rate for the ``years`` preceding the month of ``as_of``.

    The series is point-in-time: each month only uses reviews completed by its end, matching what monthly runs would
    have reported. A connection is included from its first review onwards.
    """
    snapshot = Estate(spark, data_dir)
    date_range = date(as_of.year - years, as_of.month, 1), as_of.replace(
        day=1
    ) - timedelta(1)
    return reviews.compute_stale_trend(
        snapshot.table("access_reviews"),
        snapshot.current_apps("department"),
        *date_range
    )


def review_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications by shared reviewers, so a review campaign can be split into independent batches.

    A circle is a connected component of applications linked by shared reviewers, identified by its minimum
    application ID. An application without a reviewer forms its own circle.
    """
    return circles.find_review_circles(Estate(spark, data_dir).connections)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of connections for audit testing, stratified by department and risk class.

    Sampling is uniform within each stratum, and ``weight`` is the number of connections a sampled row represents.
    The same ``seed`` produces the same sample.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return sampling.draw_stratified_sample(
        snapshot.apps, snapshot.connections, size, seed
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applications and reviewers per product.

    Returns one row per product ID in the connection log. The connection count is exact; the two estimates have a
    standard error below 1%.
    """
    return estimates.estimate_product_reach(Estate(spark, data_dir).connections)


def approx_review_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute review age percentiles by department and risk class.

    Returns the median, 90th and 99th percentiles, in days, over connections that have a review date.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return estimates.compute_review_age_quantiles(snapshot.apps, snapshot.connections)


def approx_busiest_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewers who each sign off at least 0.5% of all connections.

    That volume is too high to review thoroughly. The counts are approximate but never underestimate.
    """
    return estimates.find_frequent_reviewers(Estate(spark, data_dir).connections)


def approx_rolling_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applications reviewed each week and over a rolling six-month window.

    Weeks start on Monday, and weeks with no reviews are included. The estimates have a standard error below 1%.
    """
    return estimates.estimate_rolling_reviewed_apps(
        Estate(spark, data_dir).table("access_reviews")
    )

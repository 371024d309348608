"""Audit report jobs: the master map, governance gaps, remediation queue and KPIs."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from accessgov.operators import gaps, headline, mapping, metrics, remediation
from accessgov.operators.cleaning import with_review_age
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate, output_path
from accessgov.policy import (
    MISSING_CONNECTION,
    MISSING_REVIEW_DATE,
    STALE_REVIEW,
    UNDOCUMENTED_CONNECTION,
    UNKNOWN_OWNER,
)
from accessgov.sources.csv_files import export_csv
from accessgov.sources.workspace import materialize_all, scratch_scope
from accessgov.stores.audit_trail import AuditTrail


def master_map(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export every connection with its application, product and risk class as CSV, for audit systems.

    Sources are not deduplicated, so duplicate rows on either side of the join produce duplicates in the map.
    Connections to an unknown application or product are kept, with nulls in the unmatched columns.
    """
    snapshot = Estate(spark, data_dir, as_of)
    master_map_df = mapping.build_master_map(
        snapshot.apps, snapshot.connections, snapshot.products
    )
    return export_csv(master_map_df, output_path(spark, output_dir, "master_map"))


def governance_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export gaps of all five types as CSV, for application owners.

    Returns one row per gap type, application and description, sorted by type. Findings with the same description are
    deduplicated into one gap at their highest risk, so duplicate source rows never create extra work items.
    """
    report = gaps.format_gap_report(Estate(spark, data_dir, as_of).gaps())
    return export_csv(report, output_path(spark, output_dir, "governance_gaps"))


def _find_gaps_by_type(snapshot: Estate, gap_type: str) -> DataFrame:
    return gaps.find_gaps(
        gaps.build_app_facts(snapshot.apps), snapshot.connections, [gap_type]
    ).select(*gaps.GAP_COLUMNS)


def gap_missing_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that an application's tier requires but that it is not connected to.

    Returns one row per application and missing product. Any log row for the pair satisfies the requirement; see
    ``ineffective_required_connections`` for connections that are logged but not effective.
    """
    return _find_gaps_by_type(Estate(spark, data_dir), MISSING_CONNECTION)


def gap_stale_reviews(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return stale reviews, one row per application and review date.

    A review is stale once it is more than 180 days old, regardless of connection status. A connection without a review
    date is not stale; ``gap_missing_review_dates`` reports it if it is active.
    """
    return _find_gaps_by_type(Estate(spark, data_dir, as_of), STALE_REVIEW)


def gap_undocumented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections without a documented status, one row per application and connection id.

    Without a status, there is no way to tell whether a connection is active.
    """
    return _find_gaps_by_type(Estate(spark, data_dir), UNDOCUMENTED_CONNECTION)


def gap_unknown_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected applications without a registered owner.

    Without an owner, nobody is responsible for reviews. An application is flagged if any of its inventory rows has no
    owner, and the risk is always medium.
    """
    return _find_gaps_by_type(Estate(spark, data_dir), UNKNOWN_OWNER)


def gap_missing_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active connections without a valid review date.

    These would never become stale, so they would never come up for review. Dates that are invalid or not in
    year-month-day format are treated as missing.
    """
    return _find_gaps_by_type(Estate(spark, data_dir), MISSING_REVIEW_DATE)


def requirement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications that have required products, with their tier and those products.

    The high tier covers high-sensitivity, business-critical production applications; the medium tier covers
    medium-sensitivity ones. An application with duplicate inventory rows gets its highest tier.
    """
    return gaps.requirement_tiers(gaps.build_app_facts(Estate(spark, data_dir).apps))


def remediation_queue(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export every gap with its priority, responsible role and deadline as CSV, most urgent first.

    The policy rule for the gap's type and risk sets all three, plus the recommended action. Gaps with no matching rule
    default to 30 days at medium priority, so none are missed.
    """
    report = remediation.build_queue_report(Estate(spark, data_dir, as_of).queue())
    return export_csv(report, output_path(spark, output_dir, "remediation_queue"))


def remediation_top20(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the 20 most urgent items in the remediation queue.

    Items are ordered by priority, then by shortest deadline, then by the gap report's sort order.
    """
    return remediation.get_most_urgent_items(Estate(spark, data_dir, as_of).queue(), 20)


def governance_kpis(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    Applications are a distinct count. Connections, risk classes and stale reviews are counted as master map rows, so
    the KPIs can be reconciled with the exports.
    """
    snapshot = Estate(spark, data_dir, as_of)
    summaries = headline.summarize_inventory(snapshot.apps), headline.summarize_log(
        snapshot.connections
    )
    return headline.compute_kpis(*summaries, snapshot.rules)


def app_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return active, high-risk and stale connection counts for each connected application.

    An application with conflicting inventory rows appears once per version. Applications without a name or a
    sensitivity are excluded.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return metrics.app_summary(snapshot.apps, snapshot.per_app)


def risk_distribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the count and share of connections in each risk class.

    Always returns three rows. Connections are counted as master map rows.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return metrics.risk_distribution(snapshot.apps, snapshot.connections)


def risk_rollup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up risk class counts by department, environment and product type, including a company-wide total.

    ``depth`` ranges from 0 to 3 and distinguishes a subtotal from a group whose key is actually null. ``apps`` is a
    distinct count and, unlike the other metrics, is not additive across levels.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return metrics.risk_rollup(snapshot.apps, snapshot.connections, snapshot.products)


def run_audit_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    at: time = time(8),
    weeks: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Record one run per week starting at ``as_of`` and return the full audit trail.

    Each record holds the counts of applications, connections, gaps and critical items, with review ages as of its run
    date. The trail is append-only, and run times that are already recorded are skipped. Sources are read once for all
    weeks.
    """
    audit_trail = AuditTrail(spark, output_path(spark, output_dir, "run_audit_log"))
    run_times = (
        datetime.combine(as_of + timedelta(weeks=week), at) for week in range(weeks)
    )
    if pending_runs := [
        run_time for run_time in run_times if not audit_trail.has(run_time)
    ]:
        snapshot = Estate(spark, data_dir)
        connections_by_day = snapshot.connections.withColumn(
            "day", explode(lit([run_time.date() for run_time in pending_runs]))
        )
        connections_with_age = with_review_age(connections_by_day, col("day"))
        summaries = headline.summarize_inventory(snapshot.apps), headline.summarize_log(
            connections_with_age, ["day"]
        )
        with scratch_scope():
            inventory_summary, log_summary = materialize_all(*summaries)
            for run_time in pending_runs:
                run_log_summary = log_summary.filter(col("day") == run_time.date())
                audit_trail.record(
                    run_time,
                    headline.compute_kpis(
                        inventory_summary, run_log_summary, snapshot.rules
                    ),
                )
    return audit_trail.read()

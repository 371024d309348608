"""Department-level report jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accessgov.operators import departments, gaps
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate, output_path
from accessgov.scale.joins import repartition_with_salt
from accessgov.sources.csv_files import export_csv
from accessgov.sources.workspace import materialize


def department_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each department's counts, coverage and risk rating as CSV.

    Coverage is the share of a department's connections that are active. The rating also factors in stale reviews and
    high-sensitivity applications. Departments without connections are included with a coverage of 0.
    """
    report = departments.format_scorecard_report(
        departments.build_scorecard(Estate(spark, data_dir, as_of).by_department)
    )
    return export_csv(report, output_path(spark, output_dir, "department_scorecard"))


def department_coverage_bands(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dashboard's department table, with coverage bucketed into good, fair and poor.

    Good is at least 95% and fair is at least 80%. Active rows without a connection id can push coverage above 100%,
    so the displayed value is capped.
    """
    return departments.build_coverage_bands(
        departments.build_scorecard(Estate(spark, data_dir, as_of).by_department)
    )


def department_gap_views(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export gaps as CSV partitioned by department, so that access can be granted per department.

    Department names are matched exactly. Gaps for unknown applications go to the ``view=unassigned`` partition. Each
    export overwrites all existing partitions.
    """
    gaps_df = Estate(spark, data_dir, as_of).gaps("department")
    views = gaps_df.select(
        "department",
        *gaps.GAP_COLUMNS,
        departments.department_folder_name(col("department")).alias("view")
    )
    return export_csv(
        repartition_with_salt(views, "view"),
        output_path(spark, output_dir, "department_gap_views"),
        "view",
    )


def department_full_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count each department's applications that have all required products, and its gaps by type.

    Scorecard coverage considers only existing connections, whereas this report accounts for missing ones. An
    application with no required products counts as covered.
    """
    snapshot = Estate(spark, data_dir, as_of)
    app_facts = gaps.build_app_facts(snapshot.apps, "department")
    return departments.summarize_full_coverage(
        app_facts, gaps.find_gaps(app_facts, snapshot.connections)
    )


def department_worst_apps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top three applications needing remediation in each department.

    Applications are ranked by their number of critical queue items, then by their total number of items.
    """
    return departments.get_top_critical_apps(
        Estate(spark, data_dir, as_of).queue("department"), 3
    )


def department_rating_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    until: date = FEED_END_DATE,
) -> DataFrame:
    """Compare each department's coverage and rating at ``as_of`` and, after merging the connection feed, at ``until``.

    Both scorecards are built from deduplicated records, so changes come from the feed or from aging reviews, never
    from duplicate rows. ``trend`` is based on the rating.
    """
    snapshot = Estate(spark, data_dir, as_of)
    apps = materialize(snapshot.current_apps())
    per_app_counts = map(gaps.per_application, snapshot.logs_around_feed(until))
    scorecards = (
        departments.build_scorecard(departments.aggregate_by_department(apps, per_app))
        for per_app in per_app_counts
    )
    return departments.compare_ratings(*scorecards)


def reviews_coming_due(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the connections that will become stale, per department and upcoming week.

    Use this to schedule reviews before they become gaps. Weeks start on Monday, and each includes a running total.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return departments.forecast_due_reviews(snapshot.apps, snapshot.connections)

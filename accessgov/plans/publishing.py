"""Jobs that publish the HTML reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators import departments, gaps, metrics, reconciliation, remediation
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate, output_path
from accessgov.reports import dashboard, executive, pages, upkeep
from accessgov.sources.workspace import materialize, materialize_all, save


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the management dashboard as HTML and return the written pages.

    The overview shows the KPIs, the most urgent items, and the first 500 departments, applications and gaps. For a
    small dataset it is complete and can be shared as a single file. It links to the full tables, which are paginated
    so that a browser can load them.
    """
    snapshot = Estate(spark, data_dir, as_of)
    per_app = materialize(snapshot.per_app)
    gaps_df, by_department = materialize_all(
        gaps.find_gaps(
            gaps.build_app_facts(snapshot.apps), snapshot.connections, per_app=per_app
        ),
        departments.aggregate_by_department(snapshot.apps, per_app),
    )
    queue = remediation.apply_rules(gaps_df, snapshot.rules, as_of)
    report_dir = output_path(spark, output_dir, "dashboard")
    dashboard.publish_dashboard(
        report_dir,
        as_of,
        kpis=metrics.kpis(snapshot.apps, by_department, queue),
        scorecard=departments.build_scorecard(by_department),
        top_items=remediation.get_most_urgent_items(queue),
        app_summary=materialize(metrics.app_summary(snapshot.apps, per_app)),
        gaps=gaps_df,
    )
    return pages.read_pages(spark, report_dir)


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly one-page summary as HTML and return its metrics.

    The page shows application and connection totals, gaps by priority and type, departments by rating and the five
    worst-performing departments. Each month is written to its own directory, so earlier summaries are retained.
    """
    snapshot = Estate(spark, data_dir, as_of)
    report_dir = output_path(spark, output_dir, f"executive_summary/{as_of:%Y-%m}")
    metrics_df = executive.compute_summary_metrics(
        snapshot.apps, materialize(snapshot.by_department), snapshot.queue()
    )
    saved_df = save(metrics_df, f"{report_dir}/figures")
    executive.publish_summary(f"{report_dir}/index.html", as_of, saved_df)
    return saved_df


def dashboard_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each field's maintenance rule and workload as a single HTML file and return the report rows.

    Each field rule is listed with the number of refreshes due and with conflict counts across both feeds: total
    conflicts, affected records and overdue conflicts. ``refresh_due`` is null for fields that have no refresh
    schedule in the inventory.
    """
    snapshot = Estate(spark, data_dir)
    refresh_due = reconciliation.find_fields_due_for_refresh(
        snapshot.current_apps("owner", "last_updated"), snapshot.field_rules, as_of
    )
    report_dir = output_path(spark, output_dir, "dashboard_maintenance")
    saved_df = save(
        reconciliation.summarize_field_maintenance(
            snapshot.field_rules, refresh_due, snapshot.conflicts(), as_of
        ),
        f"{report_dir}/fields",
    )
    upkeep.publish_maintenance_report(f"{report_dir}/index.html", as_of, saved_df)
    return saved_df

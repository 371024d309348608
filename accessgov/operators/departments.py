"""Department-level metrics, risk ratings and scorecards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    least,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    when,
)

from accessgov import policy
from accessgov.functions.dates import week_start
from accessgov.functions.numbers import coverage_percent, percent, sum_columns
from accessgov.functions.ordering import sort_index
from accessgov.operators.mapping import (
    MAP_COUNTS,
    RISK_COUNTS,
    derive_map_counts,
    compute_map_counts,
)
from accessgov.operators.remediation import is_critical
from accessgov.scale.sequences import top_k_per_group
from accessgov.scale.totals import union_and_sum

SCORECARD_SCHEMA = (
    "department string, total_apps bigint, high_sensitivity_apps bigint, critical_apps bigint, "
    "total_connections bigint, active_connections bigint, high_risk_connections bigint, "
    "medium_risk_connections bigint, low_risk_connections bigint, stale_connections bigint, undocumented bigint, "
    "coverage_pct double, risk_rating string"
)

_GAP_TYPE_BY_COLUMN = {
    "missing_connections": policy.MISSING_CONNECTION,
    "stale_reviews": policy.STALE_REVIEW,
    "undocumented": policy.UNDOCUMENTED_CONNECTION,
    "unknown_owners": policy.UNKNOWN_OWNER,
    "missing_review_dates": policy.MISSING_REVIEW_DATE,
}


def _risk_rating() -> Column:
    coverage = col("coverage_pct")
    stale_count = col("stale")
    return (
        when(
            (col("high_sensitivity_apps") > 0)
            & (coverage < policy.CRITICAL_COVERAGE_THRESHOLD),
            "CRITICAL",
        )
        .when(
            (coverage < policy.AT_RISK_COVERAGE_THRESHOLD)
            | (stale_count > policy.AT_RISK_STALE_THRESHOLD),
            "AT RISK",
        )
        .when(
            (coverage >= policy.COMPLIANT_COVERAGE_THRESHOLD) & (stale_count == 0),
            "COMPLIANT",
        )
        .otherwise("MONITOR")
    )


def with_rating(by_department: DataFrame) -> DataFrame:
    """Add ``coverage_pct`` and ``risk_rating`` to per-department counts. The null department gets no rating."""
    with_coverage = by_department.withColumn(
        "coverage_pct", coverage_percent("active_connections", "total_connections")
    )
    return with_coverage.withColumn(
        "risk_rating", when(col("department").isNotNull(), _risk_rating())
    )


def aggregate_by_department(apps: DataFrame, per_app: DataFrame) -> DataFrame:
    """Compute inventory row counts, ``MAP_COUNTS``, coverage and rating per department from per-application log counts.

    Connections of unknown applications are counted under the null department, which gets no rating.
    """
    inventory_counts = apps.groupBy("department").agg(
        count("app_id").alias("total_apps"),
        count_if(col("data_sensitivity") == "HIGH").alias("high_sensitivity_apps"),
        count_if(col("business_critical") == "Yes").alias("critical_apps"),
    )
    map_counts = derive_map_counts(apps, per_app, ["department"]).select(
        "department", *MAP_COUNTS
    )
    return with_rating(union_and_sum([inventory_counts, map_counts], by=["department"]))


def build_scorecard(by_department: DataFrame) -> DataFrame:
    """Select the scorecard columns from :func:`aggregate_by_department` output, dropping the null department."""
    return by_department.filter(col("department").isNotNull()).select(
        "department",
        "total_apps",
        "high_sensitivity_apps",
        "critical_apps",
        "total_connections",
        "active_connections",
        *(col(name).alias(f"{name}_connections") for name in (*RISK_COUNTS, "stale")),
        "undocumented",
        "coverage_pct",
        "risk_rating",
    )


def scorecard_sort_order() -> list[Column]:
    """Return the sort keys: rating alphabetically, then high-sensitivity app count descending, then department."""
    return [asc("risk_rating"), desc("high_sensitivity_apps"), asc("department")]


def format_scorecard_report(scorecard: DataFrame) -> DataFrame:
    """Sort the scorecard for publication."""
    return scorecard.orderBy(*scorecard_sort_order())


def build_coverage_bands(scorecard: DataFrame) -> DataFrame:
    """Build the dashboard view of the scorecard, with coverage capped at 100 and bucketed into three bands."""
    capped_pct = least("coverage_pct", lit(100.0))
    is_good = capped_pct >= policy.COMPLIANT_COVERAGE_THRESHOLD
    is_fair = capped_pct >= policy.CRITICAL_COVERAGE_THRESHOLD
    return scorecard.select(
        "department",
        "total_apps",
        "high_sensitivity_apps",
        "stale_connections",
        "high_risk_connections",
        "risk_rating",
        capped_pct.alias("shown_pct"),
        when(is_good, "GOOD")
        .when(is_fair, "FAIR")
        .otherwise("POOR")
        .alias("coverage_band"),
    )


def compare_ratings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two scorecards of the same inventory and report whether each rating got better or worse."""
    metrics = {
        "coverage": "coverage_pct",
        "stale": "stale_connections",
        "rating": "risk_rating",
    }
    snapshots = [
        scorecard.select(
            "department",
            *(
                col(source).alias(f"{name}_{suffix}")
                for name, source in metrics.items()
            ),
        )
        for suffix, scorecard in (("before", before), ("after", after))
    ]
    rating_delta = sort_index("rating_after", policy.RATINGS) - sort_index(
        "rating_before", policy.RATINGS
    )
    trend = (
        when(rating_delta > 0, "better")
        .when(rating_delta < 0, "worse")
        .otherwise("same")
    )
    metric_columns = (
        f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")
    )
    return (
        snapshots[0]
        .join(snapshots[1], "department")
        .select("department", *metric_columns, trend.alias("trend"))
    )


def summarize_full_coverage(app_facts: DataFrame, gaps: DataFrame) -> DataFrame:
    """Count fully covered applications and gaps by type per department. Both inputs must have ``department``."""
    gap_type_counts = (
        count_if(col("gap_type") == gap_type).alias(name)
        for name, gap_type in _GAP_TYPE_BY_COLUMN.items()
    )
    known_app_gaps = gaps.dropna(subset="department")
    per_app = known_app_gaps.groupBy("department", "app_id").agg(
        count("*").alias("gap_count"), *gap_type_counts
    )
    with_gaps = per_app.drop("app_id").withColumn(
        "lacking_apps", (col("missing_connections") > 0).cast("int")
    )
    totals = union_and_sum(
        [app_facts.select("department", lit(1).alias("total_apps")), with_gaps],
        by=["department"],
    )
    return totals.withColumn(
        "fully_covered_apps", col("total_apps") - col("lacking_apps")
    ).select(
        "department",
        "total_apps",
        "fully_covered_apps",
        percent("fully_covered_apps", "total_apps").alias("full_coverage_pct"),
        "gap_count",
        *_GAP_TYPE_BY_COLUMN,
    )


def get_top_critical_apps(queue: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` applications per department by critical gap count. ``queue`` must have ``department``."""
    per_app = (
        queue.dropna(subset="department")
        .groupBy("department", "app_id", "app_name")
        .agg(count_if(is_critical()).alias("critical_gaps"), count("*").alias("gaps"))
    )
    top_apps = top_k_per_group(
        per_app,
        ["department"],
        [desc("critical_gaps"), desc("gaps"), "app_id"],
        k,
        "app_rank",
    )
    return top_apps.select(
        "department", "app_rank", "app_id", "app_name", "critical_gaps", "gaps"
    )


def forecast_due_reviews(
    apps: DataFrame,
    connections: DataFrame,
    stale_after_days: int = policy.STALE_AFTER_DAYS,
) -> DataFrame:
    """Count the connections that will become stale per department and week, with a running total."""
    fresh = connections.filter(col("last_reviewed").isNotNull() & ~col("is_stale"))
    with_due_week = fresh.withColumn(
        "week_start", week_start(date_add("last_reviewed", stale_after_days + 1))
    )
    counts = compute_map_counts(
        apps, with_due_week, ["department"], ["week_start"]
    ).withColumnRenamed("map_rows", "connections")
    weekly = counts.groupBy("department", "week_start").agg(
        *sum_columns("connections", "high_risk")
    )
    cumulative_window = Window.partitionBy("department").orderBy("week_start")
    return weekly.withColumn(
        "cumulative_connections", F.sum("connections").over(cumulative_window)
    )


def department_folder_name(department: Column) -> Column:
    """Build a readable, filesystem-safe folder name, with a hash suffix to keep distinct department values apart."""
    slug = substring(
        btrim(regexp_replace(lower(department), "[^a-z0-9]+", "-"), lit("-")), 1, 40
    )
    return coalesce(
        concat(slug, lit("_"), substring(sha2(department, 256), 1, 20)),
        lit("unassigned"),
    )

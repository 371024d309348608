"""One-page executive summary report."""

import html
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from accessgov.functions.numbers import coverage_percent, percent, sum_columns
from accessgov.functions.ordering import sort_index
from accessgov.policy import GAP_TYPES, PRIORITIES, RATINGS
from accessgov.reports import pages
from accessgov.scale.sequences import top_k_rows
from accessgov.scale.totals import union_and_sum
from accessgov.sources.filesystem import Location

NUM_LOWEST_COVERAGE_DEPARTMENTS = 5
DUE_SOON_DAYS = 7

# Value-count sections: column name -> (section heading, values to count).
_BREAKDOWNS = {
    "priority": ("Gaps by priority", PRIORITIES),
    "gap_type": ("Gaps by kind", GAP_TYPES),
    "risk_rating": ("Departments by rating", RATINGS),
}
_OVERVIEW_SECTION = "Overview"
_LOWEST_COVERAGE_SECTION = "Coverage of the weakest departments"
SECTIONS = (
    _OVERVIEW_SECTION,
    *(heading for heading, _ in _BREAKDOWNS.values()),
    _LOWEST_COVERAGE_SECTION,
)


def _metric_struct(
    section: str,
    item_no: Column | int,
    item: Column | str,
    value: Column,
    unit: str = "count",
) -> Column:
    fields = {
        "section": section,
        "item_no": item_no,
        "item": item,
        "value": value.cast("double"),
        "unit": unit,
    }
    return struct(*(lit(field).alias(name) for name, field in fields.items()))


def _value_counts(column: str) -> list[Column]:
    return [
        count_if(col(column) == value).alias(f"{column} {value}")
        for value in _BREAKDOWNS[column][1]
    ]


def _compute_company_metrics(
    apps: DataFrame, by_department: DataFrame, queue: DataFrame
) -> DataFrame:
    app_totals = apps.agg(count_distinct("app_id").alias("apps"))
    department_totals = by_department.agg(
        *sum_columns(
            "map_rows", "total_connections", "active_connections", "high_risk", "stale"
        ),
        *_value_counts("risk_rating"),
    )
    queue_totals = queue.agg(
        count("*").alias("gaps"),
        count_if(col("deadline_days") <= DUE_SOON_DAYS).alias("due_soon"),
        *_value_counts("priority"),
        *_value_counts("gap_type"),
    )
    overview = [
        ("Applications", col("apps")),
        ("Connections", col("map_rows")),
        (
            "Connections active",
            coverage_percent("active_connections", "total_connections"),
            "percent",
        ),
        (
            "Connections at high risk",
            F.round(percent("high_risk", "map_rows"), 1),
            "percent",
        ),
        ("Reviews stale", F.round(percent("stale", "map_rows"), 1), "percent"),
        ("Open gaps", col("gaps")),
        (f"Gaps due within {DUE_SOON_DAYS} days", col("due_soon")),
    ]
    metrics = [
        _metric_struct(_OVERVIEW_SECTION, item_no, *item)
        for item_no, item in enumerate(overview, start=1)
    ]
    for column, (heading, values) in _BREAKDOWNS.items():
        for item_no, value in enumerate(values, start=1):
            metrics.append(
                _metric_struct(
                    heading,
                    item_no,
                    value.replace("_", " ").capitalize(),
                    col(f"{column} {value}"),
                )
            )
    return union_and_sum([app_totals, department_totals, queue_totals]).select(
        inline(array(*metrics))
    )


def _get_lowest_coverage_departments(by_department: DataFrame) -> DataFrame:
    order_by = [
        sort_index("risk_rating", RATINGS),
        "coverage_pct",
        desc("high_sensitivity_apps"),
        "department",
    ]
    ranked_df = top_k_rows(
        by_department.dropna(subset="department"),
        order_by,
        NUM_LOWEST_COVERAGE_DEPARTMENTS,
        "place",
    )
    metric = _metric_struct(
        _LOWEST_COVERAGE_SECTION,
        col("place"),
        col("department"),
        col("coverage_pct"),
        "percent",
    )
    return ranked_df.select(metric.alias("figure")).select("figure.*")


def compute_summary_metrics(
    apps: DataFrame, by_department: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return up to 25 metrics with columns ``section``, ``item_no`` (per section), ``item``, ``value`` and ``unit``."""
    return _compute_company_metrics(apps, by_department, queue).unionByName(
        _get_lowest_coverage_departments(by_department)
    )


def _format_value(value: float | None, unit: str) -> str:
    if value is None:
        return "none"
    return f"{value:.1f}%" if unit == "percent" else f"{value:,.0f}"


def publish_summary(path: str, as_of: date, metrics_df: DataFrame) -> None:
    """Write the output of :func:`compute_summary_metrics` as a single HTML file."""
    rows = sorted(
        metrics_df.collect(), key=lambda row: (SECTIONS.index(row.section), row.item_no)
    )
    html_parts = []
    for section, section_rows in groupby(rows, key=lambda row: row.section):
        html_parts.append(f"<h2>{html.escape(section)}</h2>")
        html_parts.append(
            pages.tiles(
                {row.item: _format_value(row.value, row.unit) for row in section_rows}
            )
        )
    Location(metrics_df.sparkSession, path).write_text(
        pages.document(f"Access governance summary, {as_of:%B %Y}", html_parts)
    )

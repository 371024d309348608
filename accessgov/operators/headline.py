"""Compute headline KPIs directly from the sources, without building the gap report or the scorecard.

Each source is pre-aggregated to a few rows per application, with gaps reduced to counts, so one join combines them.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from accessgov.functions import risk
from accessgov.functions.numbers import total, sum_columns
from accessgov.operators import gaps
from accessgov.operators.departments import with_rating
from accessgov.operators.mapping import MAP_COUNTS, RISK_COUNTS, weight_counts_by_copies
from accessgov.operators.metrics import KPI_COLUMNS
from accessgov.policy import (
    DEFAULT_RULE,
    MISSING_CONNECTION,
    PRIORITIES,
    RISK_CLASSES,
    UNKNOWN_OWNER,
    RemediationRules,
)

# An application's connection gaps are counted by gap type and by the connection's own risk level.
_GAP_TYPE_LEVEL_PAIRS = list(
    product(gaps.CONNECTION_GAP_TYPES, (risk.LOW, risk.MEDIUM))
)


def summarize_inventory(apps: DataFrame) -> DataFrame:
    """Count ``copies`` per application, department and level in one scan. Only an app's first row has ``facts``."""
    variants = apps.groupBy(
        "app_id", "department", risk.app_risk_level().alias("app_level")
    ).agg(
        F.count("*").alias("copies"),
        count_if(col("data_sensitivity") == "HIGH").alias("high_sensitivity_apps"),
        F.max(risk.tier_level()).alias("tier_level"),
        F.max(risk.is_ownerless()).alias("ownerless"),
    )
    app_window = Window.partitionBy("app_id").orderBy("department", "app_level")
    unbounded_window = app_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    app_facts = struct(
        *(
            F.max(name).over(unbounded_window).alias(name)
            for name in ("app_level", "tier_level", "ownerless")
        )
    )
    return variants.withColumn(
        "facts",
        when(isnotnull("app_id") & (row_number().over(app_window) == 1), app_facts),
    )


def summarize_log(connections: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute connection counts and ``gap_counts`` per application and the ``by`` columns, in two scans."""
    gap_aggs = (
        count_if((col("gap_type") == gap_type) & (col("level") == level))
        for gap_type, level in _GAP_TYPE_LEVEL_PAIRS
    )
    gap_counts = (
        gaps.aggregate_violations(connections, by=by)
        .groupBy("app_id", *by)
        .agg(array(*gap_aggs).alias("gap_counts"))
    )
    connection_counts = gaps.per_application(connections, by)
    # Null join keys never match, so the gap counts of connections with a null app_id end up in a separate row.
    return connection_counts.join(gap_counts, ["app_id", *by], "full")


def compute_kpis(
    inventory_summary: DataFrame, log_summary: DataFrame, rules: RemediationRules
) -> DataFrame:
    """Compute a single row of ``KPI_COLUMNS`` from the inventory and log summaries."""

    def is_critical(gap_type: str, risk_range: Column) -> Column:
        priorities = {
            name: rules.get((gap_type, name), DEFAULT_RULE).priority
            for name in RISK_CLASSES
        }
        return risk_range.isin(
            [name for name, priority in priorities.items() if priority == PRIORITIES[0]]
        )

    violation_flags = {
        name: zeroifnull(condition.cast("int"))
        for name, condition in gaps.build_app_violation_checks().items()
    }
    gap_buckets = [
        (
            UNKNOWN_OWNER,
            lit(gaps.UNKNOWN_OWNER_RISK),
            violation_flags.pop(UNKNOWN_OWNER),
        ),
        (
            MISSING_CONNECTION,
            risk.risk_level_name(col("tier_level")),
            sum(violation_flags.values()),
        ),
    ]
    # Count connection gaps once: on the row that has ``facts``, or on the only row of an unknown application.
    gap_counts = when(isnotnull("facts") | isnull("department"), col("gap_counts"))
    for index, (gap_type, level) in enumerate(_GAP_TYPE_LEVEL_PAIRS):
        gap_buckets.append(
            (
                gap_type,
                risk.risk_class("facts.app_level", lit(level)),
                zeroifnull(gap_counts[index]),
            )
        )

    fact_columns = {
        "tier_level": coalesce("facts.tier_level", lit(risk.LOW)),
        "ownerless": col("facts.ownerless"),
    }
    by_department = (
        weight_counts_by_copies(
            inventory_summary.join(log_summary, "app_id", "full").withColumns(
                fact_columns
            )
        )
        .groupBy("department")
        .agg(
            *sum_columns(*MAP_COUNTS, "high_sensitivity_apps"),
            F.count("facts").alias("total_apps"),
            total(sum(count for _, _, count in gap_buckets)).alias("total_gaps"),
            total(
                sum(
                    is_critical(*bucket_key).cast("int") * count
                    for *bucket_key, count in gap_buckets
                )
            ).alias("critical_items"),
        )
    )
    kpis = with_rating(by_department).agg(
        *sum_columns("total_apps", *RISK_COUNTS, "total_gaps", "critical_items"),
        total("map_rows").alias("total_connections"),
        total("stale").alias("stale_connections"),
        count_if(col("risk_rating") == "COMPLIANT").alias("compliant_departments"),
    )
    return kpis.select(*KPI_COLUMNS)

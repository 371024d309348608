"""Detect the five types of governance gap and track findings across runs.

A *violation* is one failed check on one connection or application. Violations are deduplicated by ``GAP_KEY``
into *gaps* and by ``FINDING_KEY`` into *findings*.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from accessgov.functions import risk
from accessgov.functions.literals import lookup_string_array
from accessgov.functions.ordering import latest_row_agg, sort_index
from accessgov.functions.text import render_template
from accessgov.operators.mapping import count_connections
from accessgov.policy import (
    GAP_TYPES,
    MISSING_CONNECTION,
    MISSING_REVIEW_DATE,
    REQUIRED_PRODUCTS,
    STALE_AFTER_DAYS,
    STALE_REVIEW,
    UNDOCUMENTED_CONNECTION,
    UNKNOWN_OWNER,
)
from accessgov.scale.joins import skew_join
from accessgov.sources.schemas import APP_FIELDS

GAP_COLUMNS = (
    "gap_type",
    "risk_range",
    "app_id",
    "app_name",
    "detail",
    "recommended_action",
)
GAP_KEY = ("gap_type", "app_id", "detail")
FINDING_KEY = ("gap_type", "app_id", "subject")

# Gap types detectable from a connection record alone, and the fixed risk class of an unknown-owner gap.
CONNECTION_GAP_TYPES = (STALE_REVIEW, UNDOCUMENTED_CONNECTION, MISSING_REVIEW_DATE)
UNKNOWN_OWNER_RISK = "MEDIUM"

# Gap report text: detail templates, action templates (tier-dependent for a missing connection), and the placeholder
# for a null connection id. ``value`` is the product id, review age or connection id that the gap refers to.
_DETAIL_TEMPLATES = {
    MISSING_CONNECTION: "Required IAM product {value} not connected",
    STALE_REVIEW: "Last reviewed {value} days ago (threshold: {threshold} days)",
    UNDOCUMENTED_CONNECTION: "Connection {value} has no documented status",
    UNKNOWN_OWNER: "No registered application owner",
    MISSING_REVIEW_DATE: "Active connection {value} has no review date recorded",
}
_HIGH_TIER_ACTION_TEMPLATE = "Connect {app_id} to {value} immediately"
_ACTION_TEMPLATES = {
    MISSING_CONNECTION: "Connect {app_id} to {value} within 30 days",
    STALE_REVIEW: "Schedule immediate access review with application owner",
    UNDOCUMENTED_CONNECTION: "Review and document connection status within 14 days",
    UNKNOWN_OWNER: "Assign owner in application inventory within 7 days",
    MISSING_REVIEW_DATE: "Confirm review date with application owner",
}
_MISSING_ID_PLACEHOLDER = "nan"

Requirements = Mapping[str, Sequence[str]]


def _packed_max_aggs(*levels: Column) -> list[Column]:
    """Return the per-group maximum of each level column (0 to 2), using a single bit-packed aggregate.

    Each level is unary-encoded in its own two-bit field. Separate aggregates would be pruned differently in each
    branch of a plan; a single one lets Spark reuse the scan and shuffle across branches.
    """
    bitmask = bit_or(
        sum(expr("array(0, 1, 3)")[level] * 4**i for i, level in enumerate(levels))
    )
    return [bit_count(bitmask.bitwiseAND(3 * 4**i)) for i in range(len(levels))]


def build_app_facts(apps: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per application with the inputs to gap detection, taking the worst case across duplicates.

    ``app_name`` and ``extra_columns`` come from the latest row. These, and any columns the caller adds, are
    propagated to the application's gaps, which avoids joining the gaps back to the inventory.
    """
    columns = ("app_name", *extra_columns)
    latest_row = latest_row_agg("last_updated", APP_FIELDS, columns)
    app_level, tier_level, ownerless = _packed_max_aggs(
        risk.app_risk_level(), risk.tier_level(), risk.is_ownerless().cast("int")
    )
    return (
        apps.filter(col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(
            app_level.alias("app_level"),
            tier_level.alias("tier_level"),
            (ownerless == 1).alias("ownerless"),
            *(latest_row[name].alias(name) for name in columns),
        )
    )


def requirement_tiers(
    app_facts: DataFrame, required: Requirements = REQUIRED_PRODUCTS
) -> DataFrame:
    """Return the applications that have product requirements, with their ``tier`` and ``required_products``."""
    tier = risk.risk_level_name(col("tier_level"))
    tiers = app_facts.select(
        "app_id",
        tier.alias("tier"),
        lookup_string_array(tier, required).alias("required_products"),
    )
    return tiers.filter(col("tier").isin(*required))


def _explode_failed_checks(
    df: DataFrame, checks: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Emit one row per input row and failed check (condition is true), with the check name in ``output_column``."""
    failed_names = array(*(when(condition, name) for name, condition in checks.items()))
    return df.withColumn(output_column, explode(failed_names)).filter(
        isnotnull(output_column)
    )


def find_connection_violations(
    connections: DataFrame, gap_types: Sequence[str] = GAP_TYPES
) -> DataFrame:
    """Return one row per connection violation, with ``gap_type``, ``value`` and ``level``, in a single pass."""
    checks = {
        STALE_REVIEW: col("is_stale"),
        UNDOCUMENTED_CONNECTION: risk.is_undocumented(),
        MISSING_REVIEW_DATE: risk.is_active() & col("last_reviewed").isNull(),
    }
    violations = _explode_failed_checks(
        connections,
        {name: checks[name] for name in checks if name in gap_types},
        "gap_type",
    )
    review_age = when(
        col("gap_type") == STALE_REVIEW, col("days_since_review").cast("string")
    )
    return violations.withColumns(
        {
            "value": coalesce(
                review_age, "connection_id", lit(_MISSING_ID_PLACEHOLDER)
            ),
            "level": risk.connection_risk_level(),
        }
    )


def with_violation_risk(violations: DataFrame, app_facts: DataFrame) -> DataFrame:
    """Join aggregated connection violations to their application's columns and derive ``risk_range``."""
    joined = skew_join(
        violations, app_facts.drop("tier_level", "ownerless"), "app_id", costly=True
    )
    return joined.withColumn("risk_range", risk.risk_class("app_level", "level")).drop(
        "app_level", "level"
    )


def _required_product_ids(required: Requirements) -> list[str]:
    return sorted(set().union(*required.values()))


def per_application(
    connections: DataFrame,
    by: Sequence[str] = (),
    required: Requirements = REQUIRED_PRODUCTS,
) -> DataFrame:
    """Aggregate connections per application into counts and ``held``, an array with one flag per required product."""
    product_flags = (
        bool_or(col("iam_product_id") == product_id)
        for product_id in _required_product_ids(required)
    )
    return count_connections(connections, by, array(*product_flags).alias("held"))


def build_app_violation_checks(
    required: Requirements = REQUIRED_PRODUCTS,
) -> dict[str, Column]:
    """Build the unknown-owner and missing-product conditions for app facts joined to :func:`per_application`.

    Any connection satisfies a requirement, regardless of status. Only applications with at least one connection
    are flagged as ownerless.
    """
    tier = risk.risk_level_name(col("tier_level"))
    product_flags = col("held")
    checks = {UNKNOWN_OWNER: col("ownerless") & product_flags.isNotNull()}
    for index, product_id in enumerate(_required_product_ids(required)):
        is_required = tier.isin(
            [
                name
                for name, product_ids in required.items()
                if product_id in product_ids
            ]
        )
        checks[product_id] = is_required & ~product_flags[index].eqNullSafe(True)
    return checks


def find_app_violations(
    app_facts: DataFrame,
    per_app: DataFrame,
    gap_types: Sequence[str],
    required: Requirements,
) -> DataFrame:
    """Return one row per missing product (id in ``value``) and one per ownerless application (null ``value``)."""
    checks = {
        name: condition
        for name, condition in build_app_violation_checks(required).items()
        if (UNKNOWN_OWNER if name == UNKNOWN_OWNER else MISSING_CONNECTION) in gap_types
    }
    failed_check = col("fault")
    is_missing_product = failed_check != UNKNOWN_OWNER
    return (
        _explode_failed_checks(
            app_facts.join(per_app.select("app_id", "held"), "app_id", "left"),
            checks,
            "fault",
        )
        .withColumns(
            {
                "gap_type": when(is_missing_product, MISSING_CONNECTION).otherwise(
                    failed_check
                ),
                "risk_range": when(
                    is_missing_product, risk.risk_level_name(col("tier_level"))
                ).otherwise(UNKNOWN_OWNER_RISK),
                "value": when(is_missing_product, failed_check),
            }
        )
        .drop("app_level", "tier_level", "ownerless", "held", "fault")
    )


def aggregate_violations(
    connections: DataFrame, gap_types: Sequence[str] = GAP_TYPES, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate connection violations to one row per gap, keeping the maximum ``level`` and minimum connection id."""
    grouped = find_connection_violations(connections, gap_types).groupBy(
        "gap_type", "app_id", "value", *by
    )
    return grouped.agg(
        F.max("level").alias("level"),
        F.min("connection_id").alias("first_connection_id"),
    )


def with_gap_descriptions(
    violations: DataFrame, stale_after: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Replace ``value`` with the rendered ``detail`` and ``recommended_action``. Requires ``risk_range``."""
    gap_type = col("gap_type")

    def render_by_gap_type(templates: Mapping[str, str]) -> Column:
        cases = (
            when(gap_type == name, render_template(template, threshold=stale_after))
            for name, template in templates.items()
        )
        return coalesce(*cases)

    is_high_tier = (gap_type == MISSING_CONNECTION) & (col("risk_range") == "HIGH")
    action = when(is_high_tier, render_template(_HIGH_TIER_ACTION_TEMPLATE)).otherwise(
        render_by_gap_type(_ACTION_TEMPLATES)
    )
    return violations.withColumns(
        {"detail": render_by_gap_type(_DETAIL_TEMPLATES), "recommended_action": action}
    ).drop("value")


def find_gaps(
    app_facts: DataFrame,
    connections: DataFrame,
    gap_types: Sequence[str] = GAP_TYPES,
    required: Requirements = REQUIRED_PRODUCTS,
    stale_after: int = STALE_AFTER_DAYS,
    per_app: DataFrame | None = None,
) -> DataFrame:
    """Return the gaps of the given types, one row per ``GAP_KEY``, each with the highest risk among its violations.

    The output has ``GAP_COLUMNS`` plus ``first_connection_id``, the gap's minimum connection id, used as a sort
    tiebreaker. ``stale_after`` is the threshold already applied to ``connections``; here it only appears in the
    detail text. Pass ``per_app`` to reuse a materialized :func:`per_application` result for those connections.
    """
    app_gap_types = {MISSING_CONNECTION, UNKNOWN_OWNER}.intersection(gap_types)
    violation_dfs = []
    if app_gap_types:
        violations = find_app_violations(
            app_facts,
            per_app or per_application(connections, (), required),
            gap_types,
            required,
        )
        violation_dfs.append(
            violations.withColumn("first_connection_id", lit(None).cast("string"))
        )
    if set(gap_types) - app_gap_types:
        violation_dfs.append(
            with_violation_risk(aggregate_violations(connections, gap_types), app_facts)
        )
    return with_gap_descriptions(
        reduce(DataFrame.unionByName, violation_dfs), stale_after
    )


def gap_report_sort_order() -> list[Column]:
    """Return the gap report's sort keys: gap type, high tier first, then connection id, application id and detail."""
    is_lower_tier = (col("gap_type") == MISSING_CONNECTION) & (
        col("risk_range") != "HIGH"
    )
    tiebreakers = map(asc_nulls_last, ("first_connection_id", "app_id", "detail"))
    return [sort_index("gap_type", GAP_TYPES), is_lower_tier, *tiebreakers]


def format_gap_report(gaps: DataFrame) -> DataFrame:
    """Sort the gaps in report order and select the published columns."""
    return gaps.orderBy(*gap_report_sort_order()).select(*GAP_COLUMNS)


def collect_findings(
    app_facts: DataFrame,
    connections: DataFrame,
    required: Requirements = REQUIRED_PRODUCTS,
) -> DataFrame:
    """Return one row per ``FINDING_KEY`` with its ``risk_range``. Connections with a null id cannot be tracked."""
    return collect_app_findings(app_facts, connections, required).unionByName(
        collect_connection_findings(app_facts, connections)
    )


def collect_app_findings(
    app_facts: DataFrame,
    connections: DataFrame,
    required: Requirements = REQUIRED_PRODUCTS,
) -> DataFrame:
    """Return application-level findings. ``connections`` must include every connection of the apps in ``app_facts``."""
    per_app = per_application(connections, (), required)
    violations = find_app_violations(
        app_facts, per_app, GAP_TYPES, required
    ).withColumnRenamed("value", "subject")
    return violations.select(*FINDING_KEY, "risk_range")


def collect_connection_findings(
    app_facts: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return connection-level findings for the given connections."""
    violations = (
        find_connection_violations(
            connections.dropna(subset=["app_id", "connection_id"])
        )
        .groupBy("gap_type", "app_id", col("connection_id").alias("subject"))
        .agg(F.max("level").alias("level"))
    )
    return with_violation_risk(violations, app_facts.select("app_id", "app_level"))


def compare_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two runs, labeling each finding ``new``, ``resolved`` or ``persisting``, with its risk in each run."""
    unioned = before.withColumnRenamed("risk_range", "risk_before").unionByName(
        after.withColumnRenamed("risk_range", "risk_after"), allowMissingColumns=True
    )
    per_finding = unioned.groupBy(*FINDING_KEY).agg(
        *(F.max(name).alias(name) for name in ("risk_before", "risk_after"))
    )
    state = (
        when(isnull("risk_before"), "new")
        .when(isnull("risk_after"), "resolved")
        .otherwise("persisting")
    )
    return per_finding.select(
        *FINDING_KEY, state.alias("finding_state"), "risk_before", "risk_after"
    )

"""Detect and resolve conflicts between data sources according to the field rules."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_date,
    when,
    zeroifnull,
)

from accessgov.functions import risk
from accessgov.functions.literals import typed_lit
from accessgov.operators import feeds
from accessgov.operators.cleaning import (
    APP_DEFAULTS,
    clean_app_updates,
    clean_connections,
)
from accessgov.policy import (
    INVENTORY_SOURCE,
    LOG_SOURCE,
    UNDOCUMENTED,
    UNKNOWN,
    FieldRule,
    FieldRules,
)
from accessgov.scale.joins import skew_join
from accessgov.scale.totals import union_all
from accessgov.sources.schemas import APP_FIELDS, TABLE_SCHEMAS

# A candidate value for a field, taken from the feed. The candidate that sorts first takes precedence.
CANDIDATE_SCHEMA = (
    "struct<preference int, changed_at timestamp_ntz, update_id bigint, value string>"
)

_ROUTING_COLUMNS = ("conflict_resolution", "escalation", "due_date")
_RULE_SCHEMA = "struct<authoritative_source:string,conflict_resolution:string,escalation:string,sla_days:int>"


def _null_if_unknown(name: str) -> Column:
    return nullif(name, lit(UNKNOWN))


def owner_fallback(current_apps: DataFrame, connections: DataFrame) -> DataFrame:
    """Return each application's owner and its source: the inventory, falling back to the latest connection reviewer."""
    latest_reviewer = F.max(struct("last_reviewed", "connection_id", "reviewed_by"))[
        "reviewed_by"
    ].alias("reviewer")
    reviewers = (
        connections.filter(col("reviewed_by") != UNKNOWN)
        .groupBy("app_id")
        .agg(latest_reviewer)
    )
    source = (
        when(~risk.is_ownerless(), INVENTORY_SOURCE)
        .when(isnotnull("reviewer"), LOG_SOURCE)
        .otherwise("none")
    )
    owner = coalesce(_null_if_unknown("owner"), "reviewer", "owner").alias("owner")
    return current_apps.join(reviewers, "app_id", "left").select(
        "app_id", owner, source.alias("owner_source")
    )


def _detect_conflicts(
    current: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Mapping[str, Column],
    rules: FieldRules,
    *extra_cols: str,
) -> DataFrame:
    """Return one row per update and field where the authoritative source conflicts with an existing value.

    ``fields`` maps each field to the string expression compared on both sides, which is null for missing values.
    ``extra_cols`` are passed through from the current record.
    """
    values = array(*fields.values())
    incoming = updates.select(
        "update_id", key, "source_system", "arrived_at", values.alias("incoming_value")
    )
    joined = skew_join(
        incoming,
        current.select(key, *extra_cols, values.alias("current_value")),
        key,
        "inner",
    )
    field_specs = [
        {"field_name": name, "rule": asdict(rules[name]) if name in rules else None}
        for name in fields
    ]
    field_specs_col = typed_lit(
        field_specs, f"array<struct<field_name:string,rule:{_RULE_SCHEMA}>>"
    ).alias("field")
    exploded_fields = inline(
        arrays_zip(field_specs_col, "current_value", "incoming_value")
    )
    return (
        joined.select(
            "update_id",
            key,
            *extra_cols,
            "source_system",
            "arrived_at",
            exploded_fields,
        )
        .select("*", "field.field_name", "field.rule.*")
        .filter(col("source_system") == col("authoritative_source"))
        .filter(col("current_value") != col("incoming_value"))
        .withColumn("due_date", date_add(to_date("arrived_at"), col("sla_days")))
        .select(
            "update_id",
            "field_name",
            key,
            *extra_cols,
            "current_value",
            "incoming_value",
            *_ROUTING_COLUMNS,
        )
        .distinct()
    )


def find_app_conflicts(
    current_apps: DataFrame, feed: DataFrame, rules: FieldRules
) -> DataFrame:
    """Return incoming application values that conflict with the inventory, with their escalation and due date."""
    fields = {name: _null_if_unknown(name) for name in APP_FIELDS}
    return _detect_conflicts(
        current_apps, clean_app_updates(feed), "app_id", fields, rules
    )


def find_connection_conflicts(
    current_connections: DataFrame, feed: DataFrame, rules: FieldRules, *extra_cols: str
) -> DataFrame:
    """Return incoming statuses, review dates and reviewers that conflict with the log, with the resolved value."""
    fields = {
        "connection_status": nullif(risk.normalized_status(), lit(UNDOCUMENTED)),
        "last_reviewed": col("last_reviewed").cast("string"),
        "reviewed_by": _null_if_unknown("reviewed_by"),
    }
    upserts = clean_connections(feed.filter(feeds.is_upsert()))
    conflicts = _detect_conflicts(
        current_connections, upserts, "connection_id", fields, rules, *extra_cols
    )
    use_most_recent = (col("field_name") == "last_reviewed") & (
        col("conflict_resolution") == "use_most_recent"
    )
    resolved = when(
        use_most_recent, greatest("current_value", "incoming_value")
    ).otherwise(col("current_value"))
    return conflicts.select(
        *conflicts.drop(*_ROUTING_COLUMNS).columns,
        resolved.alias("kept_value"),
        *_ROUTING_COLUMNS,
    )


def find_all_conflicts(
    current_apps: DataFrame,
    current_connections: DataFrame,
    app_feed: DataFrame,
    log_feed: DataFrame,
    rules: FieldRules,
) -> DataFrame:
    """Union the conflicts from both feeds, tagged by ``feed``. Connection conflicts take ``app_id`` from the log."""
    by_feed = {
        "app_updates": find_app_conflicts(current_apps, app_feed, rules),
        "connection_updates": find_connection_conflicts(
            current_connections, log_feed, rules, "app_id"
        ).drop("kept_value"),
    }
    return union_all(
        [conflicts.withColumn("feed", lit(feed)) for feed, conflicts in by_feed.items()]
    )


def summarize_field_maintenance(
    rules: FieldRules, refreshes_due: DataFrame, conflicts: DataFrame, as_of: date
) -> DataFrame:
    """Return each field's rule with counts from :func:`find_fields_due_for_refresh` and :func:`find_all_conflicts`."""
    rule_rows = [{"field_name": name, **asdict(rule)} for name, rule in rules.items()]
    rules_array = typed_lit(rule_rows, f"array<struct<{TABLE_SCHEMAS['field_rules']}>>")
    rule_cols = (
        "update_mode",
        "authoritative_source",
        "schedule_days",
        "conflict_resolution",
        "escalation",
        "sla_days",
    )
    fields = (
        conflicts.sparkSession.range(1)
        .select(inline(rules_array))
        .select("field_name", *rule_cols)
    )
    refresh_counts = refreshes_due.groupBy("field_name").agg(
        count("*").alias("refresh_due")
    )
    conflict_counts = conflicts.groupBy("field_name").agg(
        count("*").alias("conflicts"),
        count_distinct(coalesce("connection_id", "app_id")).alias("disputed_records"),
        count_if(col("due_date") < as_of).alias("overdue_conflicts"),
    )
    summary = fields.join(refresh_counts, "field_name", "left").join(
        conflict_counts, "field_name", "left"
    )
    refresh_due = when(
        col("field_name").isin(list(_get_refresh_intervals(rules))),
        zeroifnull("refresh_due"),
    )
    return summary.fillna(0, conflict_counts.columns[1:]).withColumn(
        "refresh_due", refresh_due
    )


def merge_latest_review_dates(
    current_connections: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the later of each connection's current and incoming review dates, and flag whether it changed."""
    incoming = (
        feeds.get_log_records(feed)
        .groupBy("connection_id")
        .agg(F.max("last_reviewed").alias("incoming_review"))
    )
    previous = current_connections.select(
        "connection_id", col("last_reviewed").alias("previous_review")
    )
    latest = greatest("previous_review", "incoming_review")
    return previous.join(incoming, "connection_id", "left").withColumns(
        {
            "last_reviewed": latest,
            "overwritten": ~latest.eqNullSafe(col("previous_review")),
        }
    )


def _get_refresh_intervals(rules: FieldRules) -> dict[str, int]:
    """Return the refresh interval in days for each scheduled inventory field."""
    return {
        name: rule.schedule_days
        for name, rule in rules.items()
        if (rule.update_mode, rule.authoritative_source)
        == ("SCHEDULED", INVENTORY_SOURCE)
        and rule.schedule_days is not None
    }


def find_fields_due_for_refresh(
    current_apps: DataFrame, rules: FieldRules, as_of: date
) -> DataFrame:
    """Return the inventory fields whose scheduled refresh is due or whose due date is unknown."""
    schedule = [
        {"field_name": name, "days": days}
        for name, days in _get_refresh_intervals(rules).items()
    ]
    return (
        current_apps.select(
            "*",
            inline(typed_lit(schedule, "array<struct<field_name:string,days:int>>")),
        )
        .select(
            "app_id",
            "field_name",
            "owner",
            date_add("last_updated", col("days")).alias("due_date"),
        )
        .withColumn("days_overdue", datediff(lit(as_of), "due_date"))
        .filter(col("due_date").isNull() | (col("days_overdue") >= 0))
    )


def extract_candidate_values(feed: DataFrame, rules: FieldRules) -> DataFrame:
    """Extract each raw update's candidate values by field (``offers``) and its registration date (``registered_on``).

    A field accepts candidates from its authoritative source and, at lower priority, from its fallback source. Only the
    inventory system can register an application, so ``registered_on`` is null for other sources.
    """
    source = col("source_system")

    def build_candidate(name: str) -> Column:
        rule = rules.get(name, FieldRule(INVENTORY_SOURCE))
        preference = when(source == rule.authoritative_source, 0).when(
            source == lit(rule.fallback_source), 1
        )
        candidate = struct(
            preference.alias("preference"),
            "changed_at",
            "update_id",
            col(name).alias("value"),
        )
        return when(preference.isNotNull() & (col(name) != UNKNOWN), candidate).alias(
            name
        )

    registered_on = when(source == INVENTORY_SOURCE, to_date("changed_at")).alias(
        "registered_on"
    )
    updates = clean_app_updates(feed).dropna(subset="app_id")
    return updates.select(
        "app_id",
        struct(*map(build_candidate, APP_FIELDS)).alias("offers"),
        registered_on,
    )


def select_best_candidates(records: DataFrame) -> DataFrame:
    """Aggregate to one row per application, keeping the best candidate for each field.

    ``records`` holds the existing inventory rows (``own``) and any rows from :func:`extract_candidate_values`.
    """
    best_candidates = struct(
        *(F.min(f"offers.{name}").alias(name) for name in APP_FIELDS)
    )
    return records.groupBy("app_id").agg(
        F.max("own").alias("own"),
        when(count("offers") > 0, best_candidates).alias("offers"),
        F.min("registered_on").alias("registered_on"),
    )


def build_merged_inventory(records: DataFrame) -> DataFrame:
    """Build the merged inventory from the output of :func:`select_best_candidates`, with a ``merge_result`` per row.

    Candidates only fill missing values and never overwrite existing ones. New applications use their registration date
    as ``last_updated``. Filling a missing value does not confirm the other fields, so ``last_updated`` is unchanged.
    """
    merged_cols = {
        name: coalesce(
            _null_if_unknown(f"own.{name}"),
            f"offers.{name}.value",
            f"own.{name}",
            lit(APP_DEFAULTS.get(name)),
        )
        for name in APP_FIELDS
    }
    is_new = isnull("own")
    is_filled = struct(*APP_FIELDS) != col("own").dropFields("last_updated")
    return (
        records.filter(~is_new | isnotnull("registered_on"))
        .withColumns(merged_cols)
        .select(
            "app_id",
            *APP_FIELDS,
            when(is_new, col("registered_on"))
            .otherwise(col("own.last_updated"))
            .alias("last_updated"),
            when(is_new, "inserted")
            .when(is_filled, "filled")
            .otherwise("unchanged")
            .alias("merge_result"),
        )
    )


def reconcile_sheets(records: DataFrame, current_connections: DataFrame) -> DataFrame:
    """Compare each connection's latest spreadsheet record with the log and classify the difference."""
    entry = struct(
        struct("app_id", "iam_product_id").alias("link"),
        risk.normalized_status().alias("status"),
        "last_reviewed",
    )
    upload = struct("uploaded_at", "sheet_id", "record_no", entry.alias("sheet"))
    valid_records = clean_connections(records).dropna(subset="connection_id")
    latest_uploads = valid_records.groupBy("connection_id").agg(
        F.max(upload).alias("sent")
    )
    log_entries = current_connections.select("connection_id", entry.alias("log"))
    sheet_review = col("sheet.last_reviewed")
    log_review = col("log.last_reviewed")
    verdict = (
        when(col("log").isNull(), "not_in_log")
        .when(col("sheet.link") != col("log.link"), "other_link")
        .when(
            sheet_review.isNotNull()
            & (log_review.isNull() | (log_review < sheet_review)),
            "newer_review",
        )
        .when(col("sheet.status") != col("log.status"), "status_differs")
        .otherwise("nothing_new")
    )
    joined = latest_uploads.select("connection_id", "sent.sheet_id", "sent.sheet").join(
        log_entries, "connection_id", "left"
    )
    result_cols = {
        "sheet_review": sheet_review,
        "log_review": log_review,
        "verdict": verdict,
    }
    return joined.withColumns(result_cols).drop("sheet", "log")

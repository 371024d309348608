"""Schemas for all source tables."""

from collections.abc import Sequence

APP_FIELDS = (
    "app_name",
    "owner",
    "department",
    "sub_department",
    "environment",
    "data_sensitivity",
    "business_critical",
    "region",
)
APP_COLUMNS = ("app_id", *APP_FIELDS, "last_updated")

CONNECTION_IDS = ("connection_id", "app_id", "iam_product_id")
CONNECTION_COLUMNS = (
    *CONNECTION_IDS,
    "connection_status",
    "last_reviewed",
    "reviewed_by",
    "notes",
)
CONNECTION_FIELDS = CONNECTION_COLUMNS[1:]


def build_string_schema(columns: Sequence[str], **type_overrides: str) -> str:
    """Build a DDL schema in which every column is a string unless its type is overridden."""
    return ", ".join(f"{name} {type_overrides.get(name, 'string')}" for name in columns)


_FEED_METADATA_SCHEMA = (
    "source_system string, changed_at timestamp_ntz, arrived_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "app_inventory": build_string_schema(APP_COLUMNS),
    "connection_log": build_string_schema(CONNECTION_COLUMNS),
    "iam_products": (
        "product_id string, product_name string, type string, coverage array<string>, "
        "supported_environments array<string>, required_for_sensitivity array<string>, review_cycle_days int"
    ),
    "remediation_rules": (
        "gap_type string, risk_range string, deadline_days int, priority string, owner string, action string"
    ),
    "field_rules": (
        "field_name string, authoritative_source string, rule_type string, fallback_source string, "
        "update_mode string, schedule_days int, conflict_resolution string, escalation string, sla_days int"
    ),
    "registry_drafts": "draft_id bigint, submitted_at timestamp_ntz, body string",
    "review_sheets": "sheet_id bigint, uploaded_by string, uploaded_at timestamp_ntz, body string",
    "app_updates": f"update_id bigint, app_id string, {build_string_schema(APP_FIELDS)}, {_FEED_METADATA_SCHEMA}",
    "connection_updates": f"update_id bigint, change_type string, {build_string_schema(CONNECTION_COLUMNS)}, {_FEED_METADATA_SCHEMA}",
    "access_reviews": (
        f"review_id bigint, {build_string_schema(CONNECTION_IDS)}, reviewer string, completed_at timestamp_ntz, "
        "recorded_at timestamp_ntz, accounts int, dormant_accounts int, outcome string"
    ),
    "remediation_tickets": (
        "ticket_id bigint, gap_type string, risk_range string, app_id string, subject string, assignee string, "
        "opened_at timestamp_ntz, acknowledged_at timestamp_ntz, closed_at timestamp_ntz"
    ),
    "staff_directory": "email string, department string, job_role string, manager_email string, left_on date",
}

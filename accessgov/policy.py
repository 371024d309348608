"""Audit constants and built-in thresholds. Deadlines and field ownership are configuration loaded from a policy."""

from dataclasses import dataclass

STALE_AFTER_DAYS = 180

# Department rating thresholds: coverage percentages and stale review count.
CRITICAL_COVERAGE_THRESHOLD = 80
AT_RISK_COVERAGE_THRESHOLD = 90
AT_RISK_STALE_THRESHOLD = 3
COMPLIANT_COVERAGE_THRESHOLD = 95

# Fill values used during cleaning for a missing person or department, and for a missing status, respectively.
UNKNOWN = "UNKNOWN"
UNDOCUMENTED = "UNDOCUMENTED"

# Allowed values. Ranked lists are ordered from most to least severe.
RISK_CLASSES = ("HIGH", "MEDIUM", "LOW")
SENSITIVITIES = ("HIGH", "MEDIUM", "LOW")
PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
RATINGS = ("CRITICAL", "AT RISK", "MONITOR", "COMPLIANT")
ENVIRONMENTS = ("Production", "Development", "Staging")
STATUSES = ("ACTIVE", "PENDING", UNDOCUMENTED)

# Gap types, in report order.
MISSING_CONNECTION = "MISSING_CONNECTION"
STALE_REVIEW = "STALE_REVIEW"
UNDOCUMENTED_CONNECTION = "UNDOCUMENTED_CONNECTION"
UNKNOWN_OWNER = "UNKNOWN_OWNER"
MISSING_REVIEW_DATE = "MISSING_REVIEW_DATE"
GAP_TYPES = (
    MISSING_CONNECTION,
    STALE_REVIEW,
    UNDOCUMENTED_CONNECTION,
    UNKNOWN_OWNER,
    MISSING_REVIEW_DATE,
)

# Products that an application must be connected to, by tier.
REQUIRED_PRODUCTS = {
    "HIGH": ("IAM001", "IAM002", "IAM003", "IAM004", "IAM005"),
    "MEDIUM": ("IAM001", "IAM003", "IAM004"),
}

# System-of-record names, as used in the feeds and field rules.
INVENTORY_SOURCE = "application_inventory"
LOG_SOURCE = "connection_log"

# Roles that can be responsible for a gap.
APPLICATION_OWNER = "application_owner"
DEPARTMENT_HEAD = "department_head"
IAM_TEAM = "iam_team"


@dataclass(frozen=True)
class RemediationRule:
    """The deadline, priority, responsible role and action for remediating a gap."""

    deadline_days: int
    priority: str
    owner: str
    action: str


@dataclass(frozen=True)
class FieldRule:
    """The authoritative source, refresh schedule and conflict resolution strategy for a field."""

    authoritative_source: str
    rule_type: str = "AUTHORITATIVE"
    fallback_source: str | None = None
    update_mode: str = "MANUAL"
    schedule_days: int | None = None
    conflict_resolution: str | None = None
    escalation: str | None = None
    sla_days: int | None = None


# Remediation rules are keyed by (gap type, risk class); field rules by field name.
RemediationRules = dict[tuple[str, str], RemediationRule]
FieldRules = dict[str, FieldRule]

# Fallback for gaps with no matching policy rule.
DEFAULT_RULE = RemediationRule(
    30, "MEDIUM", APPLICATION_OWNER, "Review and remediate within 30 days."
)

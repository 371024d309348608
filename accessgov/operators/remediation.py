"""Build the remediation queue by assigning each gap a priority, a responsible role and a deadline."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, try_element_at

from accessgov.functions.literals import typed_lit
from accessgov.functions.ordering import sort_index
from accessgov.operators.gaps import gap_report_sort_order
from accessgov.policy import DEFAULT_RULE, PRIORITIES, RemediationRules
from accessgov.scale.sequences import top_k_rows
from accessgov.sources.schemas import build_string_schema

QUEUE_COLUMNS = (
    "priority",
    "gap_type",
    "risk_range",
    "app_id",
    "app_name",
    "detail",
    "recommended_action",
    "responsible_owner",
    "deadline",
    "deadline_days",
)
QUEUE_SCHEMA = build_string_schema(QUEUE_COLUMNS, deadline="date", deadline_days="int")

_RULE_TYPE = "struct<deadline_days:int,priority:string,owner:string,action:string>"


def get_remediation_rule(rules: RemediationRules) -> Column:
    """Look up the rule struct for a row's ``gap_type`` and ``risk_range``, falling back to the default rule."""
    rules_by_gap_type: dict[str, dict] = {}
    for (gap_type, risk_range), rule in rules.items():
        rules_by_gap_type.setdefault(gap_type, {})[risk_range] = asdict(rule)
    rule_map = typed_lit(rules_by_gap_type, f"map<string,map<string,{_RULE_TYPE}>>")
    matched_rule = try_element_at(try_element_at(rule_map, "gap_type"), "risk_range")
    return coalesce(matched_rule, typed_lit(asdict(DEFAULT_RULE), _RULE_TYPE))


def is_critical() -> Column:
    """Return whether a queue item or finding has the highest priority."""
    return col("priority") == PRIORITIES[0]


def apply_rules(
    gaps: DataFrame, rules: RemediationRules, as_of: date | Column
) -> DataFrame:
    """Convert gaps or findings to queue items.

    The rule's action overwrites the gap's ``recommended_action``. Deadlines are relative to ``as_of``.
    """
    rule = col("rule")
    remediation_cols = {
        "priority": rule["priority"],
        "recommended_action": rule["action"],
        "responsible_owner": rule["owner"],
        "deadline": date_add(lit(as_of), rule["deadline_days"]),
        "deadline_days": rule["deadline_days"],
    }
    return (
        gaps.withColumn("rule", get_remediation_rule(rules))
        .withColumns(remediation_cols)
        .drop("rule")
    )


def _urgency_order() -> list[Column]:
    return [
        sort_index("priority", PRIORITIES),
        col("deadline_days"),
        *gap_report_sort_order(),
    ]


def build_queue_report(queue: DataFrame) -> DataFrame:
    """Sort the queue for publication, most urgent first. Sort keys are unique, so range partitions stay balanced."""
    return queue.orderBy(*_urgency_order()).select(*QUEUE_COLUMNS)


def get_most_urgent_items(queue: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` items with their ``queue_rank``, without a global sort."""
    return top_k_rows(queue, _urgency_order(), k, "queue_rank").select(
        "queue_rank", *QUEUE_COLUMNS
    )

"""Load remediation and field rules from tables or a YAML policy file."""

from collections.abc import Mapping
from dataclasses import fields

import yaml
from pyspark.sql import DataFrame, SparkSession

from accessgov.errors import PolicyError
from accessgov.policy import FieldRule, FieldRules, RemediationRule, RemediationRules
from accessgov.sources.filesystem import Location
from accessgov.sources.tables import collect_config_rows


def _parse_remediation_rule(
    gap_type: str, risk: str, settings: Mapping
) -> RemediationRule:
    invalid = [
        field.name
        for field in fields(RemediationRule)
        if type(settings.get(field.name)) is not field.type
    ]
    if invalid:
        raise PolicyError(
            f"the rule for {gap_type} at {risk} risk has no valid {', '.join(invalid)}"
        )
    return RemediationRule(*(settings[field.name] for field in fields(RemediationRule)))


def remediation_rules_from_table(rules_df: DataFrame) -> RemediationRules:
    """Load rules from a table with one row per gap type and risk. Incomplete or conflicting rows raise an error."""
    rules: RemediationRules = {}
    for row in collect_config_rows(rules_df, "remediation rules"):
        key = (row.gap_type, row.risk_range)
        if None in key:
            raise PolicyError("a rule names no gap type or no risk")
        rule = _parse_remediation_rule(*key, row.asDict())
        if rules.setdefault(key, rule) != rule:
            raise PolicyError(
                f"there are different rules for {row.gap_type} at {row.risk_range} risk"
            )
    return rules


def field_rules_from_table(rules_df: DataFrame) -> FieldRules:
    """Load rules from a table with one row per field."""
    return {
        row.field_name: FieldRule(*(row[field.name] for field in fields(FieldRule)))
        for row in collect_config_rows(rules_df, "field rules")
    }


def _parse_section(value: object, name: str) -> Mapping:
    if value is not None and not isinstance(value, Mapping):
        raise PolicyError(f"{name} must be a mapping")
    return value or {}


def read_policy(spark: SparkSession, path: str) -> Mapping:
    """Read a YAML policy file and return its top-level sections."""
    try:
        return _parse_section(yaml.safe_load(Location(spark, path).read_text()), path)
    except yaml.YAMLError as error:
        raise PolicyError(f"{path} is not valid YAML: {error}") from error


def remediation_rules_from_policy(policy: Mapping) -> RemediationRules:
    """Parse the ``remediation_rules`` section, which is nested by gap type and risk.

    Empty rules are skipped; incomplete rules raise ``PolicyError``.
    """
    return {
        (gap_type, risk): _parse_remediation_rule(gap_type, risk, settings)
        for gap_type, rules_by_risk in _parse_section(
            policy.get("remediation_rules"), "remediation_rules"
        ).items()
        for risk, settings in _parse_section(rules_by_risk, gap_type).items()
        if _parse_section(settings, f"the rule for {gap_type} at {risk} risk")
    }


def field_rules_from_policy(policy: Mapping) -> FieldRules:
    """Parse the ``fields`` section, looking up each field's escalation and SLA in ``conflict_procedures``."""
    procedures = _parse_section(
        policy.get("conflict_procedures"), "conflict_procedures"
    )
    rules: FieldRules = {}
    for name, entry in _parse_section(policy.get("fields"), "fields").items():
        settings = _parse_section(entry, name)
        if not settings.get("authoritative_source"):
            raise PolicyError(f"the field {name} has no authoritative_source")
        resolution = settings.get("conflict_resolution")
        if resolution is not None and resolution not in procedures:
            raise PolicyError(
                f"the field {name} names the unknown conflict procedure {resolution}"
            )
        procedure = _parse_section(procedures.get(resolution), str(resolution))
        rules[name] = FieldRule(
            authoritative_source=settings["authoritative_source"],
            rule_type=settings.get("type", FieldRule.rule_type),
            fallback_source=settings.get("fallback_source"),
            update_mode=settings.get("update_mode", FieldRule.update_mode),
            schedule_days=settings.get("schedule_days"),
            conflict_resolution=resolution,
            escalation=procedure.get("escalation"),
            sla_days=procedure.get("sla_days"),
        )
    return rules

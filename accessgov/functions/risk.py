"""Risk classification expressions for applications and connections, evaluated on cleaned columns.

A connection's risk class is the higher of two levels: the application risk level and the connection risk level.
Because the two are independent, either side can be aggregated before the join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, upper, when

from accessgov.functions.text import strip
from accessgov.policy import UNDOCUMENTED, UNKNOWN

LOW, MEDIUM, HIGH = 0, 1, 2


def normalized_status() -> Column:
    """Return the connection status in upper case for case-insensitive comparison."""
    return upper("connection_status")


def is_active() -> Column:
    """Return whether the connection is active."""
    return normalized_status() == "ACTIVE"


def is_undocumented() -> Column:
    """Return whether the connection status is undocumented."""
    return normalized_status() == UNDOCUMENTED


def is_ownerless() -> Column:
    """Return whether the application has no registered owner."""
    return col("owner") == UNKNOWN


def has_medium_risk_flag() -> Column:
    """Return whether the connection is stale or has a pending, undocumented or empty status."""
    return col("is_stale") | normalized_status().isin("PENDING", UNDOCUMENTED, "")


def connection_risk_level() -> Column:
    """Return the connection's risk level, independent of its application."""
    return when(has_medium_risk_flag(), MEDIUM).otherwise(LOW)


def _compute_risk_level(business_critical: Column, environment: Column) -> Column:
    sensitivity = col("data_sensitivity")
    is_high_risk = (
        (sensitivity == "HIGH")
        & (business_critical == "Yes")
        & (environment == "Production")
    )
    return when(is_high_risk, HIGH).when(sensitivity == "MEDIUM", MEDIUM).otherwise(LOW)


def app_risk_level() -> Column:
    """Return the risk level inherited by all of an application's connections. Trims criticality and environment."""
    return _compute_risk_level(strip("business_critical"), strip("environment"))


def tier_level() -> Column:
    """Return the tier that determines an application's required products. Unlike for risk, values are not trimmed."""
    return _compute_risk_level(col("business_critical"), col("environment"))


def risk_level_name(level: Column) -> Column:
    """Map a numeric risk level to ``HIGH``, ``MEDIUM`` or ``LOW``."""
    return expr("array('LOW', 'MEDIUM', 'HIGH')")[level]


def risk_class(app_level: Column | str, connection_level: Column | str) -> Column:
    """Return the name of the higher risk level. ``app_level`` may be null for an unknown application."""
    return risk_level_name(greatest(app_level, connection_level))

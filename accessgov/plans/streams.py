"""Streaming job factories. Jobs read source tables from ``data_dir`` and keep checkpoints and tables in ``state_dir``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from accessgov.plans.estate import Estate
from accessgov.streaming.archive import UpdateArchive
from accessgov.streaming.coverage import DepartmentCoverage
from accessgov.streaming.followup import ReclassificationFollowup
from accessgov.streaming.hourly_risk import HourlyRisk
from accessgov.streaming.missing import MissingConnections
from accessgov.streaming.pending import PendingTimeouts
from accessgov.streaming.remediation import RemediationStream
from accessgov.streaming.sittings import ReviewSessions


def remediation(
    spark: SparkSession, data_dir: str, state_dir: str
) -> RemediationStream:
    """Queue a remediation item as soon as a connection record shows a gap, and send critical items to ticketing.

    Each gap is queued once, with a deadline based on its first arrival date. A later record that fixes the gap does
    not retract the item.
    """
    snapshot = Estate(spark, data_dir)
    return RemediationStream(spark, state_dir, snapshot.current_apps(), snapshot.rules)


def update_archive(spark: SparkSession, data_dir: str, state_dir: str) -> UpdateArchive:
    """Validate the connection feed and write it exactly once to an audit archive, along with its delivery lag.

    Valid updates are stored raw, partitioned by arrival date. Updates with an unexpected source, a missing ID or an
    unknown change type are quarantined.
    """
    return UpdateArchive(spark, state_dir)


def department_coverage(
    spark: SparkSession, data_dir: str, state_dir: str
) -> DepartmentCoverage:
    """Incrementally maintain each department's connection counts and coverage.

    State is bootstrapped from the connection log. Updating or deleting a connection retracts its previous
    contribution. A restart picks up changes to the inventory and the log.
    """
    snapshot = Estate(spark, data_dir)
    connections = snapshot.current_connections(*DepartmentCoverage.connection_fields)
    return DepartmentCoverage(
        spark, state_dir, snapshot.current_apps("department"), connections
    )


def hourly_risk(spark: SparkSession, data_dir: str, state_dir: str) -> HourlyRisk:
    """Count connection changes per hour and risk class.

    Used to detect spikes in changes to high-risk connections. Changes are bucketed by event time, regardless of how
    late they arrive.
    """
    return HourlyRisk(spark, state_dir, Estate(spark, data_dir).current_apps())


def pending_timeouts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    clock: Callable[[], datetime] = datetime.now,
) -> PendingTimeouts:
    """Alert when a connection stays pending for more than seven days.

    Timeouts are driven by ``clock``, so an alert fires even if no further update arrives. It is retracted if a late
    update shows that the connection left the pending state in time.
    """
    return PendingTimeouts(spark, state_dir, clock)


def review_sessions(
    spark: SparkSession, data_dir: str, state_dir: str
) -> ReviewSessions:
    """Group each reviewer's reviews into sessions.

    A session ends after more than 30 minutes of inactivity. Many approvals in a short session suggest bulk approval.
    """
    return ReviewSessions(spark, state_dir)


def reclassification_followup(
    spark: SparkSession, data_dir: str, state_dir: str
) -> ReclassificationFollowup:
    """Track whether connections are confirmed within seven days of a proposal to mark their application high-sensitivity.

    Produces one row per proposal, with the count of active connection records within that window and the earliest of
    them. Either feed may arrive first.
    """
    return ReclassificationFollowup(
        spark, state_dir, Estate(spark, data_dir).current_apps()
    )


def missing_connections(
    spark: SparkSession, data_dir: str, state_dir: str
) -> MissingConnections:
    """Detect when an application loses its last connection to a required product, and record how long the gap lasts.

    Produces one row per application, product and contiguous period, with the gap's policy priority. Changes with the
    same timestamp are applied together, and a late update may shift, split or retract a period.
    """
    snapshot = Estate(spark, data_dir)
    connections = snapshot.current_connections(*MissingConnections.connection_fields)
    return MissingConnections(
        spark, state_dir, snapshot.apps, connections, snapshot.rules
    )

"""Jobs that track audit findings and their remediation tickets."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accessgov.errors import GovernanceError
from accessgov.functions.dates import timestamp_lit
from accessgov.operators import gaps, remediation, tickets
from accessgov.operators.cleaning import with_review_age
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate, output_path
from accessgov.scale.concurrency import run_in_parallel
from accessgov.scale.key_sets import KeySet
from accessgov.scale.totals import union_all
from accessgov.sources.workspace import materialize, materialize_all, scratch_scope
from accessgov.stores.audit_trail import RunLog
from accessgov.stores.connections import ConnectionStore
from accessgov.stores.episodes import EpisodeStore
from accessgov.stores.inventory import InventoryStore
from accessgov.stores.tickets import TicketStore


def open_findings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every gap with a key that is stable across runs, plus its priority and days allowed for remediation.

    A gap's description can change from day to day. Findings are instead keyed by gap type, application and
    ``subject`` (the missing product or the connection), so they can be matched to tickets.
    """
    findings = Estate(spark, data_dir, as_of).findings()
    return findings.select(*gaps.FINDING_KEY, "risk_range", "priority", "deadline_days")


def finding_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    until: date = FEED_END_DATE,
) -> DataFrame:
    """Classify findings as new, resolved or persisting between ``as_of`` and ``until``, after applying the connection feed.

    Returns one row per finding present on either date, with its risk on each. A stale review that has only aged is
    classified as persisting.
    """
    snapshot = Estate(spark, data_dir, as_of)
    app_facts = materialize(gaps.build_app_facts(snapshot.current_apps()))
    return gaps.compare_findings(
        *(
            gaps.collect_findings(app_facts, connections)
            for connections in snapshot.logs_around_feed(until)
        )
    )


def _run_incremental_audit(
    app_facts: DataFrame,
    inventory_store: InventoryStore,
    connection_store: ConnectionStore,
    since: date,
    today: date,
) -> tuple[DataFrame, DataFrame]:
    """Re-audit the records affected by the latest merges or by reviews aging between ``since`` and ``today``.

    Returns the findings and the audited keys. A connection's findings depend only on its record and its staleness.
    An application's findings depend only on its record and the products it is connected to.
    """
    previous_staleness = with_review_age(
        connection_store.read(), since
    ).withColumnRenamed("is_stale", "was_stale")
    staleness_changes = (
        with_review_age(previous_staleness, today)
        .filter("is_stale != was_stale")
        .withColumn("sign", lit(0))
    )
    columns = (
        "connection_id",
        "app_id",
        "iam_product_id",
        "connection_status",
        "last_reviewed",
        "sign",
    )
    app_facts, changed_connections = materialize_all(
        app_facts,
        union_all([connection_store.last_merge(), staleness_changes]).select(*columns),
    )
    count_deltas = (
        changed_connections.filter("sign != 0")
        .groupBy("app_id", "iam_product_id")
        .agg(F.sum("sign").alias("gained"))
    )
    changed_apps = materialize(
        count_deltas.filter("gained != 0")
        .select("app_id")
        .union(inventory_store.last_merge())
        .dropna()
        .distinct()
    )

    changed_app_keys = KeySet(changed_apps)
    candidate_connections = with_review_age(
        changed_app_keys.candidates_in(connection_store.read()), today
    )
    findings = [
        gaps.collect_app_findings(
            changed_app_keys.kept_in(app_facts), candidate_connections
        ),
        gaps.collect_connection_findings(
            app_facts, with_review_age(changed_connections.filter("sign >= 0"), today)
        ),
    ]
    audited_keys = changed_apps.select("app_id", lit(False)).union(
        changed_connections.select("connection_id", lit(True))
    )
    return union_all(findings), audited_keys.toDF("id", "is_connection")


def weekly_audit_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    at: time = time(8),
    weeks: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a weekly audit starting at ``as_of`` and track each finding from detection to resolution.

    Each run merges new updates from both feeds into the inventory and connection stores and is recorded in the run
    log. Returns one row per episode, a sequence of consecutive runs with the same finding. An episode's deadline is
    fixed by its first run. Runs already in the run log are skipped. The first run of each call is a full audit,
    because the sources may have changed; later runs only audit records affected by the feeds or by elapsed time.
    """
    snapshot = Estate(spark, data_dir)
    base_path = output_path(spark, output_dir, "audit_cycle")
    inventory_store = InventoryStore(spark, base_path)
    connection_store = ConnectionStore(spark, base_path)
    episode_store = EpisodeStore(spark, base_path)
    run_log = RunLog(
        spark, f"{base_path}/runs", "open bigint, opened bigint, resolved bigint"
    )
    run_times = [
        datetime.combine(as_of + timedelta(weeks=week), at) for week in range(weeks)
    ]
    pending_runs = [run_time for run_time in run_times if not run_log.has(run_time)]
    last_run = run_log.latest() or datetime.min
    if pending_runs and pending_runs[0].date() <= last_run.date():
        raise GovernanceError(
            f"the cycle has reached {last_run}; a new run must be on a later day"
        )
    if pending_runs:
        run_in_parallel(
            spark,
            lambda: inventory_store.load(snapshot.current_apps()),
            lambda: connection_store.load(snapshot.current_connections()),
        )
    app_updates = snapshot.table("app_updates")
    connection_updates = snapshot.table("connection_updates")

    @scratch_scope()
    def run_audit(since: datetime, now: datetime) -> None:
        is_new = (col("arrived_at") >= timestamp_lit(since)) & (
            col("arrived_at") < timestamp_lit(now)
        )
        run_in_parallel(
            spark,
            lambda: inventory_store.merge(
                app_updates.filter(is_new), snapshot.field_rules
            ),
            lambda: connection_store.merge(connection_updates.filter(is_new)),
        )
        # Findings do not use app_name, and selecting one per application would require sorting the whole inventory.
        app_facts = gaps.build_app_facts(inventory_store.read()).drop("app_name")
        if now == pending_runs[0]:
            app_facts, connections = materialize_all(
                app_facts,
                connection_store.read().drop("reviewed_by", "notes", "last_update_id"),
            )
            findings = gaps.collect_findings(
                app_facts, with_review_age(connections, now.date())
            )
            audited_keys = None
        else:
            findings, audited_keys = _run_incremental_audit(
                app_facts, inventory_store, connection_store, since.date(), now.date()
            )
        episode_store.follow(
            remediation.apply_rules(findings, snapshot.rules, now.date()),
            now.date(),
            audited_keys,
        )
        run_log.append(now, episode_store.tally(now.date()))

    for interval in zip([last_run, *pending_runs], pending_runs):
        run_audit(*interval)
    return episode_store.read(
        max([last_run.date(), as_of, *(run_time.date() for run_time in pending_runs)])
    )


def ticket_sync(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    at: time = time(8),
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the ticket store: create tickets for critical findings and close resolved or duplicate tickets.

    Returns the action for each open or new ticket. If a finding has several tickets, the one with the lowest ID stays
    open. Closed tickets are never modified. Each sync first loads the tickets that the service desk has opened, updated
    or closed since the previous sync; without such changes, a rerun is a no-op. Generated tickets have negative IDs.
    """
    snapshot = Estate(spark, data_dir, as_of)
    ticket_store = TicketStore(spark, output_path(spark, output_dir, "stores"))
    ticket_store.load(snapshot.table("remediation_tickets"))
    return ticket_store.sync(snapshot.findings(), datetime.combine(as_of, at))


def ticket_sla_compliance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute ticket SLA compliance by month and gap type.

    Tickets are grouped by the month they were opened and counted as closed on time, closed late, overdue or open
    within SLA. The median time to close is exact. Tickets with a close time before their open time are excluded.
    """
    snapshot = Estate(spark, data_dir)
    return tickets.compute_sla_compliance(
        snapshot.table("remediation_tickets"), snapshot.rules, as_of
    )


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, days: int = 365
) -> DataFrame:
    """Count open and overdue tickets by gap type for each of the ``days`` before ``as_of``.

    The service desk only stores current state, so history is reconstructed from open and close timestamps. Days with
    no activity are included, so the result can be charted directly.
    """
    snapshot = Estate(spark, data_dir)
    date_range = as_of - timedelta(days), as_of - timedelta(1)
    return tickets.compute_daily_backlog(
        snapshot.table("remediation_tickets"), snapshot.rules, *date_range
    )


def ticket_escalations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find high-risk stale-review tickets with no response within a day, and the escalation contact for each.

    Both acknowledging and closing a ticket count as a response. Tickets escalate to the assignee's manager, or to the
    IAM team if there is no manager.
    """
    snapshot = Estate(spark, data_dir)
    midnight = datetime.combine(as_of, time())
    return tickets.find_escalations(
        snapshot.table("remediation_tickets"),
        snapshot.table("staff_directory"),
        midnight,
    )


def recurring_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that recurred after their ticket was closed.

    Recurrence indicates that the underlying problem was not fixed. Returns one row per finding, with its recurrence
    count and shortest time to recurrence. Overlapping tickets do not count as a recurrence.
    """
    return tickets.recurring_findings(
        Estate(spark, data_dir).table("remediation_tickets")
    )

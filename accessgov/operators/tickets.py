"""Sync remediation tickets with findings and compute ticket SLA metrics."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from accessgov.functions.dates import (
    seconds_to_hours,
    interval_lit,
    timestamp_lit,
    month_start,
    seconds_between,
    time_bucket,
)
from accessgov.operators.gaps import FINDING_KEY
from accessgov.operators.remediation import is_critical, get_remediation_rule
from accessgov.policy import IAM_TEAM, STALE_REVIEW, RemediationRules
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import (
    exact_median,
    with_row_number,
    with_running_aggregates,
)
from accessgov.scale.totals import union_and_sum, union_all
from accessgov.sources.workspace import materialize

RESPONSE_SLA = timedelta(hours=24)


def _filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Filter out tickets whose ``closed_at`` precedes their ``opened_at``."""
    return tickets.filter(
        col("closed_at").isNull() | (col("closed_at") >= col("opened_at"))
    )


def with_due_date(tickets: DataFrame, rules: RemediationRules) -> DataFrame:
    """Return tickets with valid timestamps, adding ``due_date`` as the open date plus the policy's deadline days."""
    due_date = date_add(
        to_date("opened_at"), get_remediation_rule(rules)["deadline_days"]
    )
    return _filter_valid_tickets(tickets).withColumn("due_date", due_date)


def was_breached(as_of: date) -> Column:
    """Return whether a ticket missed its ``due_date``, or null if it is open and not yet overdue."""
    due_date = col("due_date")
    return coalesce(to_date("closed_at") > due_date, when(due_date < lit(as_of), True))


def plan_sync_actions(findings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return a sync action for each open ticket and each ticket to create.

    ``findings`` must already have the remediation rules applied. Open tickets are deduplicated per finding, keeping
    the lowest id. New tickets are created only for critical findings.
    """
    finding_key = struct(*FINDING_KEY).alias("fault")
    open_tickets = tickets.filter(col("closed_at").isNull()).select(
        "ticket_id", finding_key
    )
    min_ticket_ids = open_tickets.groupBy("fault").agg(
        F.min("ticket_id").alias("oldest")
    )
    actionable_findings = materialize(
        findings.select(finding_key, "risk_range", "priority", "deadline")
        .join(min_ticket_ids, "fault", "left")
        .filter(isnotnull("oldest") | is_critical())
    )
    ticketed_findings = actionable_findings.dropna(subset="oldest").select(
        "fault", "oldest"
    )
    sync_action = (
        when(col("oldest").isNull(), "close_resolved")
        .when(col("oldest") == col("ticket_id"), "keep")
        .otherwise("close_duplicate")
    )
    open_ticket_actions = skew_join(
        open_tickets, ticketed_findings, "fault"
    ).withColumn("sync_action", sync_action)
    create_actions = actionable_findings.filter(col("oldest").isNull()).withColumn(
        "sync_action", lit("create")
    )
    return union_all([open_ticket_actions, create_actions]).select(
        "ticket_id", "fault.*", "sync_action", "deadline", "risk_range"
    )


def build_ticket_upserts(
    actions: DataFrame, tickets: DataFrame, now: datetime
) -> DataFrame:
    """Build the ticket rows to upsert for the close and create actions.

    New ids are negative and descending, so they never collide with ids assigned by the service desk.
    """
    close_actions = actions.filter(col("sync_action").startswith("close"))
    closed_tickets = tickets.join(close_actions, "ticket_id", "left_semi").withColumn(
        "closed_at", timestamp_lit(now)
    )
    id_offset = tickets.agg(least(F.min("ticket_id"), lit(0))).scalar()
    create_actions = actions.filter(col("sync_action") == "create").select(
        *FINDING_KEY, "risk_range"
    )
    new_tickets = with_row_number(create_actions, FINDING_KEY, "ticket_id").withColumns(
        {"ticket_id": id_offset - col("ticket_id"), "opened_at": timestamp_lit(now)}
    )
    return union_all([closed_tickets, new_tickets])


def compute_sla_compliance(
    tickets: DataFrame, rules: RemediationRules, as_of: date
) -> DataFrame:
    """Compute ticket counts by SLA outcome and the median hours to close, per opened month and gap type."""
    group_cols = ["opened_month", "gap_type"]
    ticket_durations = with_due_date(tickets, rules).withColumns(
        {
            "opened_month": month_start("opened_at"),
            "hours": seconds_to_hours(seconds_between("opened_at", "closed_at")),
        }
    )
    is_closed = col("closed_at").isNotNull()
    is_breached = was_breached(as_of).eqNullSafe(True)
    counts = ticket_durations.groupBy(*group_cols).agg(
        count("*").alias("tickets"),
        count_if(is_closed & ~is_breached).alias("closed_in_time"),
        count_if(is_closed & is_breached).alias("closed_late"),
        count_if(~is_closed & is_breached).alias("open_overdue"),
        count_if(~is_closed & ~is_breached).alias("open_in_time"),
    )
    medians = exact_median(
        ticket_durations, group_cols, "hours", step=1 / 60
    ).withColumnRenamed("median", "median_hours")
    return counts.join(medians, group_cols, "left")


def compute_daily_backlog(
    tickets: DataFrame, rules: RemediationRules, start_date: date, end_date: date
) -> DataFrame:
    """Count tickets opened and closed, and those open and overdue at end of day, per day and gap type.

    Each ticket emits at most three events, however long it stays open. The end-of-day counts are cumulative sums of
    those events over a date spine.
    """
    opened_date = to_date("opened_at")
    closed_date = to_date("closed_at")
    overdue_from = greatest(date_add("due_date", 1), opened_date)
    overdue_flag = (closed_date.isNull() | (closed_date > overdue_from)).cast("int")

    def make_event(
        day: Column, opened_count: int, closed_count: int, overdue_delta: Column | int
    ) -> Column:
        fields = {
            "day": day,
            "opened": opened_count,
            "closed": closed_count,
            "overdue": overdue_delta,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    lifecycle_events = array(
        make_event(opened_date, 1, 0, 0),
        make_event(overdue_from, 0, 0, overdue_flag),
        make_event(closed_date, 0, 1, -overdue_flag),
    )
    valid_tickets = with_due_date(tickets, rules)
    events = valid_tickets.select("gap_type", inline(lifecycle_events)).filter(
        col("day") <= lit(end_date)
    )
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias("day")
    daily_totals = union_and_sum(
        [
            events,
            valid_tickets.select("gap_type").distinct().select("gap_type", date_spine),
        ],
        by=["gap_type", "day"],
    )
    cumulative_window = Window.partitionBy("gap_type").orderBy("day")
    return daily_totals.select(
        col("day").alias("backlog_date"),
        "gap_type",
        "opened",
        "closed",
        F.sum(col("opened") - col("closed")).over(cumulative_window).alias("backlog"),
        F.sum("overdue").over(cumulative_window).alias("overdue"),
    ).filter(col("backlog_date") >= lit(start_date))


def find_escalations(tickets: DataFrame, staff: DataFrame, now: datetime) -> DataFrame:
    """Return high-risk stale-review tickets that breached the response SLA, with the manager or team to escalate to."""
    escalate_at = col("opened_at") + interval_lit(RESPONSE_SLA)
    responded_at = least("acknowledged_at", "closed_at")
    breached_tickets = (
        tickets.filter(
            (col("gap_type") == STALE_REVIEW) & (col("risk_range") == "HIGH")
        )
        .filter(
            (escalate_at < timestamp_lit(now))
            & (responded_at.isNull() | (responded_at > escalate_at))
        )
        .select(
            "ticket_id",
            "app_id",
            "assignee",
            escalate_at.alias("escalate_at"),
            responded_at.alias("responded_at"),
        )
    )
    managers = staff.select(col("email").alias("assignee"), "manager_email")
    escalate_to = coalesce("manager_email", lit(IAM_TEAM)).alias("escalate_to")
    return skew_join(breached_tickets, managers, "assignee").select(
        *breached_tickets.columns, escalate_to
    )


def recurring_findings(tickets: DataFrame) -> DataFrame:
    """Return findings for which a ticket was opened after an earlier one was closed.

    Open and close events are unpivoted into one timeline per finding to avoid a self-join on tickets.
    """
    is_open_event = col("kind") == "opened_at"
    events = (
        _filter_valid_tickets(tickets)
        .unpivot(list(FINDING_KEY), ["opened_at", "closed_at"], "kind", "at")
        .dropna(subset=["app_id", "at"])
        .groupBy(*FINDING_KEY, "at")
        .agg(
            count_if(is_open_event).alias("openings"),
            bool_or(~is_open_event).alias("closes"),
        )
    )
    event_date = to_date("at")
    last_closed_agg = {"last_closed": (F.max, when(col("closes"), event_date))}
    timeline = with_running_aggregates(
        events, FINDING_KEY, ["at"], time_bucket("at"), before=last_closed_agg
    )
    open_events = timeline.filter(col("openings") > 0)
    finding_stats = open_events.groupBy(*FINDING_KEY).agg(
        F.sum("openings").alias("tickets"),
        F.sum(when(isnotnull("last_closed"), col("openings"))).alias("recurrences"),
        F.min(datediff(event_date, "last_closed")).alias("shortest_quiet_days"),
        F.max("at").alias("last_opened_at"),
    )
    return finding_stats.dropna(subset="recurrences")

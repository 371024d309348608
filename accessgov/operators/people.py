"""Route and roll up work by application owner, department head and management hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from accessgov.functions.numbers import sum_columns
from accessgov.functions.text import normalize_email, is_real_email
from accessgov.operators.gaps import GAP_KEY
from accessgov.operators.remediation import is_critical
from accessgov.policy import APPLICATION_OWNER, DEPARTMENT_HEAD, IAM_TEAM
from accessgov.scale.hierarchy import (
    find_first_external_ancestor,
    compute_subtree_totals,
)
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import top_k_per_group
from accessgov.scale.totals import union_and_sum, union_all
from accessgov.sources.workspace import materialize


def _is_employed(as_of: date) -> Column:
    return col("left_on").isNull() | (col("left_on") > lit(as_of))


def with_contacts(per_app: DataFrame, staff: DataFrame, as_of: date) -> DataFrame:
    """Replace ``owner`` and ``department`` with the ``owner_email`` and ``head_email`` of current employees."""
    employed = staff.filter(_is_employed(as_of))
    owners = employed.select("email", col("email").alias("owner_email"))
    department_heads = (
        employed.filter(col("job_role") == DEPARTMENT_HEAD)
        .groupBy("department")
        .agg(F.min("email").alias("head_email"))
    )
    with_owner = skew_join(
        per_app.withColumn("email", normalize_email("owner")),
        owners,
        "email",
        costly=True,
    )
    return skew_join(
        with_owner.drop("email", "owner"), department_heads, "department", costly=True
    ).drop("department")


def _routing_columns(role: Column) -> list[Column]:
    """Resolve ``role`` to ``routed_to`` and ``assignee`` (null for the IAM team) on :func:`with_contacts` output."""
    owner_email = when(role == APPLICATION_OWNER, col("owner_email"))
    head_email = when(role.isin(APPLICATION_OWNER, DEPARTMENT_HEAD), col("head_email"))
    routed_to = (
        when(owner_email.isNotNull(), APPLICATION_OWNER)
        .when(head_email.isNotNull(), DEPARTMENT_HEAD)
        .otherwise(IAM_TEAM)
    )
    return [
        routed_to.alias("routed_to"),
        coalesce(owner_email, head_email).alias("assignee"),
    ]


def route_queue(queue: DataFrame) -> DataFrame:
    """Route each item to its owner, else the department head, else the IAM team. Requires :func:`with_contacts`."""
    return queue.select(
        *GAP_KEY,
        "priority",
        "responsible_owner",
        *_routing_columns(col("responsible_owner")),
    )


def route_conflicts(
    conflicts: DataFrame, contacts: DataFrame, as_of: date
) -> DataFrame:
    """Route each escalated conflict to its application's contact for the escalation role, and flag overdue ones."""
    return skew_join(
        conflicts.filter(col("escalation") != "none"), contacts, "app_id", costly=True
    ).select(
        "feed",
        "update_id",
        "field_name",
        "app_id",
        "connection_id",
        "current_value",
        "incoming_value",
        "conflict_resolution",
        "escalation",
        *_routing_columns(col("escalation")),
        "due_date",
        (col("due_date") < as_of).eqNullSafe(True).alias("is_overdue"),
    )


def build_owner_digest(queue: DataFrame, max_apps: int = 5) -> DataFrame:
    """Summarize open work per owner, listing the ``max_apps`` applications due first. ``queue`` must have ``owner``."""
    per_app = materialize(
        queue.withColumn("owner", normalize_email("owner"))
        .filter(is_real_email(col("owner")))
        .groupBy("owner", "app_id")
        .agg(
            count("*").alias("gaps"),
            count_if(is_critical()).alias("critical_gaps"),
            F.min("deadline").alias("due"),
        )
    )
    owner_totals = per_app.groupBy("owner").agg(
        *sum_columns("gaps", "critical_gaps"),
        count("*").alias("apps"),
        F.min("due").alias("first_deadline"),
    )
    ranked_app_ids = sort_array(collect_list(struct("place", "app_id")))[
        "app_id"
    ].alias("urgent_apps")
    urgent_apps = (
        top_k_per_group(per_app, ["owner"], ["due", "app_id"], max_apps, "place")
        .groupBy("owner")
        .agg(ranked_app_ids)
    )
    return owner_totals.join(urgent_apps, "owner")


def _find_successors(staff: DataFrame, as_of: date) -> DataFrame:
    """Map each leaver's ``email`` to the nearest employed manager, if any, as ``successor``, ``hops`` levels up."""
    leavers = (
        staff.filter(~_is_employed(as_of))
        .select("email", "manager_email")
        .toDF("node", "parent")
    )
    employed = staff.filter(_is_employed(as_of)).select(col("email").alias("ancestor"))
    employed_ancestors = skew_join(
        find_first_external_ancestor(leavers), employed, "ancestor", "left_semi"
    )
    successors = leavers.join(employed_ancestors, "node", "left").select(
        "node", "ancestor", col("hops").cast("int")
    )
    return materialize(successors.toDF("email", "successor", "hops"))


def find_owner_successors(
    current_apps: DataFrame, staff: DataFrame, as_of: date
) -> DataFrame:
    """Return applications whose owner has left, each with that owner's nearest employed manager, if any."""
    app_owners = current_apps.select("app_id", normalize_email("owner").alias("email"))
    orphaned_apps = skew_join(
        app_owners, _find_successors(staff, as_of), "email", "inner", costly=True
    )
    return orphaned_apps.select(
        "app_id", col("email").alias("former_owner"), "successor", "hops"
    )


def stranded_tickets(tickets: DataFrame, staff: DataFrame, as_of: date) -> DataFrame:
    """Return open tickets not assigned to a current employee, with ``reason`` and ``reassign_to``.

    A leaver's tickets go to the nearest employed manager in their reporting line; all others go to the IAM team.
    """
    employed = staff.filter(_is_employed(as_of)).select(
        "email", lit(False).alias("has_left")
    )
    directory = union_all(
        [employed, _find_successors(staff, as_of).withColumn("has_left", lit(True))]
    )
    ticket_columns = (
        "ticket_id",
        "gap_type",
        "risk_range",
        "app_id",
        "assignee",
        "opened_at",
    )
    open_tickets = tickets.filter(isnull("closed_at")).select(
        *ticket_columns, normalize_email("assignee").alias("email")
    )
    reason = (
        when(isnull("email") | ~is_real_email(col("email")), "unassigned")
        .when(isnull("has_left"), "not_in_directory")
        .when(col("has_left"), "assignee_left")
    )
    reassign_to = coalesce("successor", lit(IAM_TEAM)).alias("reassign_to")
    classified = skew_join(open_tickets, directory, "email").select(
        *ticket_columns, reason.alias("reason"), reassign_to
    )
    return classified.dropna(subset="reason")


def build_manager_rollup(
    app_facts: DataFrame, gaps: DataFrame, staff: DataFrame
) -> DataFrame:
    """Roll up team size, apps and gaps over each person's subtree. ``app_facts`` and ``gaps`` must have ``owner``."""
    owner = normalize_email("owner").alias("node")
    is_high_risk = (col("risk_range") == "HIGH").cast("int")
    app_rows = app_facts.select(owner, lit(1).alias("apps"))
    gap_rows = gaps.select(
        owner, lit(1).alias("gaps"), is_high_risk.alias("high_risk_gaps")
    )
    owner_totals = union_and_sum([app_rows, gap_rows], by=["node"])
    nodes = staff.select("email", "manager_email", lit(1).cast("bigint")).toDF(
        "node", "parent", "team_size"
    )
    measures = ["team_size", "apps", "gaps", "high_risk_gaps"]
    return compute_subtree_totals(
        nodes.join(owner_totals, "node", "left").fillna(0, measures), measures
    ).toDF("email", *measures)

"""Jobs that route remediation work to the responsible people."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators import gaps, people, remediation
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate, output_path
from accessgov.sources.workspace import materialize, save_all

# Output dataset for each conflict resolution strategy.
CONFLICT_OUTPUTS = {
    "flag_for_review": "review_queue",
    "escalate_to_iam_team": "governance_tickets",
    "reject_update": "alert_log",
}


def owner_gap_digest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize each application owner's open remediation items for the weekly email.

    Returns one row per normalized owner address, with item counts, the earliest deadline and the five applications
    that are due soonest.
    """
    return people.build_owner_digest(Estate(spark, data_dir, as_of).queue("owner"))


def queue_routing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Resolve the ticket assignee (a person or team) for each remediation queue item.

    The policy only specifies a role. If the owner is unknown or has left, the item falls back to the head of the
    application's department, then to the IAM team.
    """
    snapshot = Estate(spark, data_dir, as_of)
    app_facts = gaps.build_app_facts(snapshot.apps, "owner", "department")
    facts_with_contacts = materialize(
        people.with_contacts(app_facts, snapshot.table("staff_directory"), as_of)
    )
    gaps_df = gaps.find_gaps(facts_with_contacts, snapshot.connections)
    return people.route_queue(remediation.apply_rules(gaps_df, snapshot.rules, as_of))


def conflict_routing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign the escalated field conflicts from both feeds and flag those that are overdue.

    Routing uses the owner in the inventory, never a proposed owner. If that owner has left, it falls back to the
    department head, then to the IAM team. Conflicts are also split by resolution strategy and written to a review
    queue, a governance ticket feed and an alert log.
    """
    snapshot = Estate(spark, data_dir)
    contacts = people.with_contacts(
        snapshot.current_apps("owner", "department"),
        snapshot.table("staff_directory"),
        as_of,
    )
    routed = materialize(
        people.route_conflicts(snapshot.conflicts(), materialize(contacts), as_of)
    )
    base_path = output_path(spark, output_dir, "conflicts")
    resolution = routed["conflict_resolution"]
    save_all(
        spark,
        {
            f"{base_path}/{output}": routed.filter(resolution == name)
            for name, output in CONFLICT_OUTPUTS.items()
        },
    )
    return routed


def owner_succession(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the nearest active manager for each application whose owner has left.

    The gap report accepts any name as an owner, including former employees. There is no successor if the management
    chain ends or forms a cycle before reaching an active manager.
    """
    snapshot = Estate(spark, data_dir)
    return people.find_owner_successors(
        snapshot.current_apps("owner"), snapshot.table("staff_directory"), as_of
    )


def stranded_tickets(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find open tickets whose assignee is missing, unknown or has left, and suggest a new assignee for each.

    These tickets appear to be in progress, but will become overdue unless they are reassigned.
    """
    snapshot = Estate(spark, data_dir)
    return people.stranded_tickets(
        snapshot.table("remediation_tickets"), snapshot.table("staff_directory"), as_of
    )


def manager_gap_rollup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up application and gap counts over each person's direct and indirect reports.

    Returns one row per person in the staff directory, including their own applications and gaps. Former employees
    are included, and cycles in the hierarchy do not cause double counting.
    """
    snapshot = Estate(spark, data_dir, as_of)
    app_facts = gaps.build_app_facts(snapshot.apps, "owner")
    return people.build_manager_rollup(
        app_facts,
        gaps.find_gaps(app_facts, snapshot.connections),
        snapshot.table("staff_directory"),
    )

"""End-to-end job tests on small boundary cases with hand-computed results. All people are fictional."""

from datetime import date, datetime

import pytest

from accessgov.plans.catalog import BATCH_JOBS
from tests.helpers import DEFAULT_APP, DEFAULT_CONNECTION, bag, write_tables

at = datetime.fromisoformat
day = date.fromisoformat

STALE_REVIEW = "STALE_REVIEW"
RULES = [(STALE_REVIEW, "HIGH", 3, "CRITICAL", "application_owner", "Review it.")]
HIGH_SENSITIVITY_APP = DEFAULT_APP | {"data_sensitivity": "HIGH"}
STAFF = [
    ("ann@corp.example", "Finance", "staff", "bo@corp.example", None),
    ("bo@corp.example", "Finance", "manager", "di@corp.example", day("2026-03-09")),
    ("cy@corp.example", "Finance", "staff", "bo@corp.example", day("2026-01-31")),
    ("di@corp.example", "Finance", "department_head", None, day("2026-04-07")),
    ("ed@corp.example", "Finance", "department_head", None, None),
]
PRODUCTS = [
    {
        "product_id": "P1",
        "coverage": ["sso", "mfa", "mfa", None],
        "required_for_sensitivity": ["LOW"],
    },
    {
        "product_id": "P2",
        "coverage": ["Vault"],
        "required_for_sensitivity": ["LOW", "HIGH"],
    },
    {"product_id": "P3", "coverage": ["sso"]},
]
FIELD_RULES = [
    (
        "owner",
        "application_inventory",
        "FALLBACK",
        "connection_log",
        "MANUAL",
        None,
        "flag_for_review",
        "application_owner",
        7,
    ),
    (
        "data_sensitivity",
        "application_inventory",
        "AUTHORITATIVE",
        None,
        "SCHEDULED",
        90,
        "escalate_to_iam_team",
        "iam_team",
        5,
    ),
    (
        "connection_status",
        "connection_log",
        "AUTHORITATIVE",
        None,
        "AUTOMATIC",
        None,
        "reject_update",
        "department_head",
        None,
    ),
    (
        "last_reviewed",
        "connection_log",
        "AUTHORITATIVE",
        None,
        "AUTOMATIC",
        None,
        "use_most_recent",
        "none",
        None,
    ),
    (
        "review_cycle_days",
        "registry",
        "AUTHORITATIVE",
        None,
        "SCHEDULED",
        365,
        None,
        None,
        None,
    ),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, options=None, **tables):
        return bag(
            BATCH_JOBS[job_name](
                spark, write_tables(tmp_path / "tables", **tables), **(options or {})
            )
        )

    return run_job


def make_ticket(ticket_id, opened, closed=None, **values):
    timestamps = {"opened_at": at(opened), "closed_at": closed and at(closed)}
    return {
        "ticket_id": ticket_id,
        "gap_type": STALE_REVIEW,
        "risk_range": "HIGH",
        "app_id": "A1",
        **timestamps,
        **values,
    }


def make_review(review_id, completed, **values):
    ids = {"review_id": review_id, "connection_id": "C1", "app_id": "A1"}
    return {**ids, "completed_at": at(completed), "outcome": "APPROVED", **values}


def update(update_id, source, arrived, changed=None, **values):
    timestamps = {"arrived_at": at(arrived), "changed_at": at(changed or arrived)}
    return {
        "update_id": update_id,
        "source_system": source,
        "change_type": "UPSERT",
        **timestamps,
        **values,
    }


APP_FEED = [
    *[
        update(
            1,
            "application_inventory",
            "2026-03-29 23:59",
            app_id="A1",
            owner="x",
            data_sensitivity=" low",
        )
    ]
    * 2,
    update(
        2,
        "application_inventory",
        "2026-04-01",
        app_id="A1",
        owner="UNKNOWN",
        data_sensitivity="high",
        region="N",
    ),
    update(3, "connection_log", "2026-04-01", app_id="A1", owner="x"),
    update(
        4, "application_inventory", "2026-03-30", app_id="A2", owner="ann@corp.example"
    ),
    update(5, "application_inventory", "2026-03-30", app_id="new", owner="x"),
]
CONNECTION_LOG_FEED = [
    update(
        1,
        "connection_log",
        "2026-03-10",
        **DEFAULT_CONNECTION
        | {"connection_status": "ACTIVE", "last_reviewed": "2026-3-5"},
    ),
    update(
        2,
        "connection_log",
        "2026-03-10",
        **DEFAULT_CONNECTION | {"app_id": "A2", "connection_status": " pending"},
    ),
    update(
        3,
        "connection_log",
        "2026-03-10",
        **DEFAULT_CONNECTION
        | {"connection_status": None, "last_reviewed": "2026-02-01"},
    ),
    update(
        4,
        "connection_log",
        "2026-03-10",
        connection_id="C1",
        connection_status="Retired",
        change_type="DELETE",
    ),
]
CONFLICTING_SOURCES = {
    "app_inventory": [
        DEFAULT_APP,
        DEFAULT_APP
        | {"app_id": "A2", "owner": "cy@corp.example", "last_updated": "2026-01-07"},
    ],
    "connection_log": [DEFAULT_CONNECTION],
    "app_updates": APP_FEED,
    "connection_updates": CONNECTION_LOG_FEED,
    "field_rules": FIELD_RULES,
    "staff_directory": STAFF,
}
MANUAL_REVIEW_ACTION = ("flag_for_review", "application_owner")


def test_sla_is_met_until_end_of_deadline_day(result):
    tickets = [
        make_ticket(1, "2026-03-01", "2026-03-04 23:30"),
        make_ticket(2, "2026-03-01 23:00", "2026-03-05"),
        make_ticket(3, "2026-03-05 23:59"),
        make_ticket(4, "2026-03-06"),
        make_ticket(5, "2026-03-02", "2026-03-01"),
        make_ticket(6, "2026-02-07", risk_range=None),
    ]
    assert result(
        "ticket_sla_compliance", remediation_tickets=tickets, remediation_rules=RULES
    ) == bag(
        [
            (day("2026-03-01"), STALE_REVIEW, 4, 1, 1, 1, 1, (95.5 + 73) / 2),
            (day("2026-02-01"), STALE_REVIEW, 1, 0, 0, 0, 1, None),
        ]
    )


def test_backlog_includes_older_tickets_and_days_without_activity(result):
    tickets = [
        make_ticket(1, "2020-01-01", "2026-03-06"),
        make_ticket(2, "2026-03-04"),
        make_ticket(3, "2026-03-06", "2026-03-06"),
    ]
    daily_counts = [(0, 0, 2, 1), (1, 2, 1, 0), (0, 0, 1, 0), (0, 0, 1, 1)]
    assert result(
        "ticket_backlog_daily",
        {"days": 4},
        remediation_tickets=tickets,
        remediation_rules=RULES,
    ) == bag(
        (date(2026, 3, 5 + day_offset), STALE_REVIEW, *row)
        for day_offset, row in enumerate(daily_counts)
    )


def test_response_exactly_at_deadline_is_not_escalated(result):
    tickets = [
        make_ticket(1, "2026-03-01", acknowledged_at=at("2026-03-02")),
        make_ticket(
            2,
            "2026-03-01",
            "2026-03-02 00:00:01",
            acknowledged_at=at("2026-03-05"),
            assignee="ann@corp.example",
        ),
        make_ticket(3, "2026-03-07 23:59", assignee="ANN@corp.example"),
        make_ticket(4, "2026-03-08"),
        make_ticket(5, "2026-03-01", risk_range="MEDIUM"),
    ]
    assert result(
        "ticket_escalations", remediation_tickets=tickets, staff_directory=STAFF
    ) == bag(
        [
            (
                2,
                "A1",
                "ann@corp.example",
                at("2026-03-02"),
                at("2026-03-02 00:00:01"),
                "bo@corp.example",
            ),
            (3, "A1", "ANN@corp.example", at("2026-03-08 23:59"), None, "iam_team"),
        ]
    )


def test_recurrence_requires_ticket_opened_after_previous_closure(result):
    tickets = [
        make_ticket(1, "2026-01-01", "2026-01-05"),
        make_ticket(2, "2026-01-05", "2026-01-10 23:00"),
        make_ticket(3, "2026-01-12 01:00"),
        make_ticket(4, "2026-02-01"),
        make_ticket(5, "2026-03-01", "2026-01-11"),
        make_ticket(6, "2026-02-01", subject="C9"),
    ]
    assert result("recurring_findings", remediation_tickets=tickets) == {
        (STALE_REVIEW, "A1", None, 4, 2, 2, at("2026-02-01")): 1
    }


def test_orphaned_tickets_are_reassigned_to_active_manager_or_iam_team(result):
    assignees = [
        " Ann@corp.example",
        "cy@corp.example",
        "nobody@corp.example",
        "UNKNOWN",
    ]
    tickets = [
        make_ticket(n, "2026-01-01", assignee=assignee)
        for n, assignee in enumerate(assignees)
    ]
    expected_routing = {
        1: ("assignee_left", "di@corp.example"),
        2: ("not_in_directory", "iam_team"),
        3: ("unassigned", "iam_team"),
    }
    actual = result(
        "stranded_tickets",
        remediation_tickets=[*tickets, make_ticket(9, "2026-01-01", "2026-01-02")],
        staff_directory=STAFF,
    )
    assert actual == bag(
        (
            n,
            STALE_REVIEW,
            "HIGH",
            "A1",
            assignees[n],
            at("2026-01-01"),
            *expected_routing[n],
        )
        for n in expected_routing
    )


def test_review_is_stale_from_day_181_and_later_reviews_are_not_retroactive(result):
    reviews = [
        make_review(1, "2025-08-31 23:59"),
        make_review(2, "2026-03-01"),
        make_review(3, "2025-09-01", connection_id="C2"),
        make_review(4, "2025-09-01", connection_id="C2", app_id="unknown"),
    ]
    month_ends = list(
        map(
            day,
            "2025-08-31 2025-09-30 2025-10-31 2025-11-30 2025-12-31 2026-01-31 2026-02-28".split(),
        )
    )
    expected = [(month_end, "Finance", 1, 0, 0.0) for month_end in month_ends[:-1]] + [
        (month_ends[-1], "Finance", 1, 1, 100.0)
    ]
    assert result(
        "stale_trend_monthly", access_reviews=reviews, app_inventory=[DEFAULT_APP]
    ) == bag(expected + [(month_end, None, 1, 0, 0.0) for month_end in month_ends[1:]])


def test_review_on_departure_date_is_authorised(result):
    sign_offs = [
        ("cy@corp.example", "2026-01-31 23:59"),
        (" CY@corp.example", "2026-02-01"),
        ("x@y", "2026-01-01"),
    ]
    reviews = [
        make_review(n, completed, reviewer=reviewer)
        for n, (reviewer, completed) in enumerate(sign_offs)
    ]
    assert result(
        "unauthorised_reviews", access_reviews=reviews * 2, staff_directory=STAFF
    ) == bag(
        [
            (
                "cy@corp.example",
                "after_leaving",
                day("2026-01-31"),
                1,
                1,
                day("2026-02-01"),
                day("2026-02-01"),
            ),
            (
                "x@y",
                "not_in_directory",
                None,
                1,
                1,
                day("2026-01-01"),
                day("2026-01-01"),
            ),
        ]
    )


def test_dormant_account_exposure_uses_only_latest_approval(result):
    reviews = [
        make_review(1, "2026-01-01", accounts=50, dormant_accounts=50),
        make_review(2, "2026-02-01", accounts=10, dormant_accounts=4),
        make_review(
            3, "2026-02-01", connection_id="C2", accounts=30, dormant_accounts=0
        ),
        make_review(
            4, "2026-02-01", connection_id="C3", accounts=1, dormant_accounts=2
        ),
        make_review(
            5,
            "2026-02-01",
            connection_id="C4",
            accounts=9,
            dormant_accounts=9,
            outcome="CHANGED",
        ),
    ]
    assert result(
        "dormant_account_exposure", access_reviews=reviews, app_inventory=[DEFAULT_APP]
    ) == bag([("Finance", "LOW", 3, 1, 1, 40, 4, 10.0)])


def test_rollup_distinguishes_null_values_from_subtotals(result):
    tables = {
        "app_inventory": [
            HIGH_SENSITIVITY_APP,
            HIGH_SENSITIVITY_APP | {"environment": None},
        ],
        "connection_log": [
            DEFAULT_CONNECTION,
            DEFAULT_CONNECTION | {"app_id": None, "last_reviewed": "2025-09-09"},
        ],
        "iam_products": [{"product_id": "IAM001", "type": "SSO"}],
    }
    high_counts = (1, 1, 0, 0, 0, 1)
    low_counts = (1, 0, 0, 1, 0, 1)
    orphan_counts = (1, 0, 1, 0, 1, 0)
    counts_by_group = {
        ("Finance", "Production"): high_counts,
        ("Finance", None): low_counts,
        (None, None): orphan_counts,
    }
    assert result("risk_rollup", **tables) == bag(
        [
            (0, None, None, None, 3, 1, 1, 1, 1, 1),
            (1, "Finance", None, None, 2, 1, 0, 1, 0, 1),
            (1, None, None, None, *orphan_counts),
        ]
        + [
            (depth, *group, product_type, *counts)
            for group, counts in counts_by_group.items()
            for depth, product_type in ((2, None), (3, "SSO"))
        ]
    )


def test_risk_distribution_includes_zero_count_classes(result):
    connections = [DEFAULT_CONNECTION] + [
        DEFAULT_CONNECTION | {"app_id": "unknown"}
    ] * 3
    assert result(
        "risk_distribution",
        app_inventory=[HIGH_SENSITIVITY_APP],
        connection_log=connections,
    ) == bag([("HIGH", 1, 25.0), ("MEDIUM", 0, 0.0), ("LOW", 3, 75.0)])


def test_requirement_tiers_use_highest_tier_and_do_not_trim_environment(result):
    medium_app = DEFAULT_APP | {"data_sensitivity": "medium"}
    apps = [
        HIGH_SENSITIVITY_APP,
        medium_app,
        medium_app | {"app_id": "A2"},
        HIGH_SENSITIVITY_APP | {"app_id": "A3", "environment": "Production "},
    ]
    assert result("requirement_tiers", app_inventory=apps) == bag(
        [
            ("A1", "HIGH", [f"IAM00{n}" for n in range(1, 6)]),
            ("A2", "MEDIUM", ["IAM001", "IAM003", "IAM004"]),
        ]
    )


def test_capability_is_covered_by_any_active_product(result):
    connection_rows = [
        ("A1", "P3", "active"),
        ("A1", "P1", "PENDING"),
        *(("A2", product, "Active") for product in ("P1", "P2", "P3")),
    ]
    connections = [
        dict(zip(("app_id", "iam_product_id", "connection_status"), row))
        for row in connection_rows
    ]
    tables = {
        "app_inventory": [DEFAULT_APP, DEFAULT_APP | {"app_id": "A2"}],
        "connection_log": connections,
        "iam_products": PRODUCTS,
    }
    assert result("capability_gaps", **tables) == bag([("A1", 3, ["Vault", "mfa"])])
    assert result("product_retirement_impact", **tables) == bag(
        [("P1", 1, 0, 1, 1), ("P2", 1, 0, 1, 1), ("P3", 2, 1, 1, 1)]
    )


def test_registry_draft_impact_evaluates_hundreds_of_drafts(result):
    def make_draft(draft_id):
        entry_template = '{{"product_id": "P{}", "required_for_sensitivity": [{}]}}'
        entries = (
            entry_template.format(n, '"LOW"' if 0 < n <= draft_id % 4 else "")
            for n in range(32)
        )
        return {
            "draft_id": draft_id,
            "body": f'{{"iam_products": [{",".join(entries)}]}}',
        }

    impact = result(
        "registry_draft_impact",
        app_inventory=[DEFAULT_APP, HIGH_SENSITIVITY_APP | {"app_id": "A2"}],
        connection_log=[DEFAULT_CONNECTION | {"iam_product_id": "P1"}],
        iam_products=PRODUCTS,
        registry_drafts=map(make_draft, range(400)),
    )
    expected_by_requirement_count = [
        (0, 0, 2, 2),
        (0, 0, 2, 2),
        (1, 0, 1, 1),
        (2, 1, 1, 2),
    ]
    assert impact == bag(
        (draft_id, *expected_by_requirement_count[draft_id % 4])
        for draft_id in range(400)
    )


def test_missing_owner_falls_back_to_latest_non_null_reviewer(result):
    reviews = [
        ("C1", "2026-03-01", "z"),
        ("C2", "2026-03-01", " b"),
        ("C9", None, "y"),
        ("C3", "2026-03-05", "N/A"),
    ]
    connections = [
        {
            "app_id": "A2",
            "connection_id": connection_id,
            "last_reviewed": review_date,
            "reviewed_by": reviewer,
        }
        for connection_id, review_date, reviewer in reviews
    ]
    apps = [
        DEFAULT_APP,
        DEFAULT_APP | {"app_id": "A2", "owner": None},
        DEFAULT_APP | {"app_id": "A3", "owner": "NULL"},
    ]
    assert result(
        "owner_fallback", app_inventory=apps, connection_log=connections
    ) == bag(
        [
            ("A1", "ann@corp.example", "application_inventory"),
            ("A2", " b", "connection_log"),
            ("A3", "UNKNOWN", "none"),
        ]
    )


def test_queue_routing_falls_back_from_departed_owner_to_department_head_then_iam_team(
    result,
):
    owners = {
        "A1": (" ANN@corp.example", "Legal"),
        "A2": ("bo@corp.example", "Finance"),
        "A3": ("bo@corp.example", "Legal"),
    }
    routed = result(
        "queue_routing",
        app_inventory=[
            DEFAULT_APP | {"app_id": app_id, "owner": owner, "department": department}
            for app_id, (owner, department) in owners.items()
        ],
        connection_log=[
            DEFAULT_CONNECTION | {"app_id": app_id, "connection_status": None}
            for app_id in owners
        ],
        staff_directory=STAFF,
    )
    assert {row[1]: row[-2:] for row in routed} == {
        "A1": ("application_owner", "ann@corp.example"),
        "A2": ("department_head", "di@corp.example"),
        "A3": ("iam_team", None),
    }


def test_delivery_lag_of_exactly_one_hour_is_not_late(result):
    timestamp_pairs = [
        ("2026-03-10 01:00", "2026-03-10"),
        ("2026-03-10 01:30", "2026-03-10"),
        ("2026-03-10", "2026-03-10 00:00:01"),
    ]
    feed = [
        update(n, "scan", arrived, changed)
        for n, (arrived, changed) in enumerate(timestamp_pairs)
    ]
    assert result("feed_delivery_health", app_updates=[*feed, feed[1]]) == bag(
        [("app_updates", "scan", day("2026-03-10"), 3, 1, 1, 1, 1.5)]
    )


def test_only_updates_from_authoritative_source_create_conflicts(result):
    assert result("app_field_conflicts", **CONFLICTING_SOURCES) == bag(
        [
            (
                1,
                "owner",
                "A1",
                "ann@corp.example",
                "x",
                *MANUAL_REVIEW_ACTION,
                day("2026-04-05"),
            ),
            (
                2,
                "data_sensitivity",
                "A1",
                "LOW",
                "HIGH",
                "escalate_to_iam_team",
                "iam_team",
                day("2026-04-06"),
            ),
            (
                4,
                "owner",
                "A2",
                "cy@corp.example",
                "ann@corp.example",
                *MANUAL_REVIEW_ACTION,
                day("2026-04-06"),
            ),
        ]
    )
    assert result("connection_field_conflicts", **CONFLICTING_SOURCES) == bag(
        [
            (
                1,
                "last_reviewed",
                "C1",
                "2026-03-01",
                "2026-03-05",
                "2026-03-05",
                "use_most_recent",
                "none",
                None,
            ),
            (
                2,
                "connection_status",
                "C1",
                "ACTIVE",
                "PENDING",
                "ACTIVE",
                "reject_update",
                "department_head",
                None,
            ),
            (
                3,
                "last_reviewed",
                "C1",
                "2026-03-01",
                "2026-02-01",
                "2026-03-01",
                "use_most_recent",
                "none",
                None,
            ),
        ]
    )


def test_escalated_conflicts_are_routed_to_active_recipients(spark, result, tmp_path):
    routed = result(
        "conflict_routing", {"output_dir": str(tmp_path)}, **CONFLICTING_SOURCES
    )
    assert {row[:5]: row[-4:] for row in routed} == {
        ("app_updates", 1, "owner", "A1", None): (
            "application_owner",
            "ann@corp.example",
            day("2026-04-05"),
            True,
        ),
        ("app_updates", 2, "data_sensitivity", "A1", None): (
            "iam_team",
            None,
            day("2026-04-06"),
            False,
        ),
        ("app_updates", 4, "owner", "A2", None): (
            "department_head",
            "di@corp.example",
            day("2026-04-06"),
            False,
        ),
        ("connection_updates", 2, "connection_status", "A1", "C1"): (
            "department_head",
            "di@corp.example",
            None,
            False,
        ),
    }
    output_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / "conflicts").iterdir()
    }
    assert output_counts == {"review_queue": 2, "governance_tickets": 1, "alert_log": 1}


def test_maintenance_dashboard_reports_workload_per_field(result, tmp_path):
    field_stats = result(
        "dashboard_maintenance", {"output_dir": str(tmp_path)}, **CONFLICTING_SOURCES
    )
    assert {row[0]: row[-4:] for row in field_stats} == {
        "owner": (None, 2, 2, 1),
        "data_sensitivity": (1, 1, 1, 0),
        "connection_status": (None, 1, 1, 0),
        "last_reviewed": (None, 2, 1, 0),
        "review_cycle_days": (None, 0, 0, 0),
    }
    page = (tmp_path / "dashboard_maintenance" / "index.html").read_text()
    expected_order = [
        "Automatic updates",
        "last_reviewed",
        "Manual updates",
        "<td>owner",
        "Scheduled updates",
        "review_cycle_days",
    ]
    assert (
        sorted(expected_order, key=page.index) == expected_order and "href" not in page
    )

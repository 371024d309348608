"""Edge-case tests for the audit rules, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import rand

from accessgov.functions.numbers import coverage_percent
from accessgov.operators import cleaning, departments, gaps, mapping, remediation
from accessgov.policy import RemediationRule
from tests.helpers import DEFAULT_APP, DEFAULT_CONNECTION, bag, collect_as_dict, make_df

TODAY = date(2026, 3, 9)
HIGH_SENSITIVITY_APP = DEFAULT_APP | {"data_sensitivity": "HIGH"}
STALE_CONNECTION = DEFAULT_CONNECTION | {"last_reviewed": "2025-09-09"}


@pytest.fixture
def estate(spark):
    def build(apps, connections, stale_after=180):
        connections_df = cleaning.clean_connections(
            make_df(spark, "connection_log", connections)
        )
        apps_df = cleaning.clean_apps(make_df(spark, "app_inventory", apps))
        return apps_df, cleaning.with_review_age(connections_df, TODAY, stale_after)

    return build


def find_app_gaps(apps_df, connections_df, **options):
    return gaps.find_gaps(gaps.build_app_facts(apps_df), connections_df, **options)


def test_risk_classification(spark, estate):
    cases = {
        "exposed": (HIGH_SENSITIVITY_APP, DEFAULT_CONNECTION, "HIGH"),
        "padded": (
            HIGH_SENSITIVITY_APP
            | {"environment": " Production\xa0", "business_critical": "Yes "},
            DEFAULT_CONNECTION,
            "HIGH",
        ),
        "other case": (
            HIGH_SENSITIVITY_APP | {"environment": "production"},
            DEFAULT_CONNECTION,
            "LOW",
        ),
        "staging": (
            HIGH_SENSITIVITY_APP | {"environment": "Staging"},
            DEFAULT_CONNECTION,
            "LOW",
        ),
        "not critical": (
            HIGH_SENSITIVITY_APP | {"business_critical": None},
            DEFAULT_CONNECTION,
            "LOW",
        ),
        "medium": (
            DEFAULT_APP | {"data_sensitivity": "medium"},
            DEFAULT_CONNECTION,
            "MEDIUM",
        ),
        "stale": (DEFAULT_APP, STALE_CONNECTION, "MEDIUM"),
        "pending": (
            DEFAULT_APP,
            DEFAULT_CONNECTION
            | {"connection_status": "pending", "last_reviewed": None},
            "MEDIUM",
        ),
        "white space": (
            DEFAULT_APP,
            DEFAULT_CONNECTION | {"connection_status": "\t"},
            "MEDIUM",
        ),
        "retired": (
            DEFAULT_APP,
            DEFAULT_CONNECTION | {"connection_status": "Retired"},
            "LOW",
        ),
    }
    source_rows = (
        [case[index] | {"app_id": name} for name, case in cases.items()]
        for index in (0, 1)
    )
    master_map_df = mapping.build_master_map(
        *estate(*source_rows), make_df(spark, "iam_products", [])
    )
    assert collect_as_dict(master_map_df, "app_id", "risk_range") == {
        name: case[2] for name, case in cases.items()
    }


def test_duplicate_join_keys_fan_out_and_unmatched_connections_keep_nulls(
    spark, estate
):
    apps = [DEFAULT_APP, DEFAULT_APP | {"owner": None}, DEFAULT_APP | {"app_id": None}]
    connections = [
        DEFAULT_CONNECTION,
        DEFAULT_CONNECTION,
        DEFAULT_CONNECTION | {"app_id": "a1"},
        DEFAULT_CONNECTION | {"app_id": None},
    ]
    master_map_df = mapping.build_master_map(
        *estate(apps, connections), make_df(spark, "iam_products", [])
    )
    assert bag(master_map_df.select("app_id", "owner")) == {
        ("A1", DEFAULT_APP["owner"]): 2,
        ("A1", "UNKNOWN"): 2,
        ("a1", None): 1,
        (None, None): 1,
    }


def test_reports_missing_required_products(estate):
    apps = [
        HIGH_SENSITIVITY_APP,
        HIGH_SENSITIVITY_APP | {"app_id": "padded", "environment": " Production "},
        DEFAULT_APP
        | {
            "app_id": "A2",
            "data_sensitivity": "MEDIUM",
            "environment": "Development",
            "owner": None,
        },
    ]
    connections = [
        DEFAULT_CONNECTION
        | {"iam_product_id": f"IAM00{number}", "connection_status": "PENDING"}
        for number in (1, 3, 4, 5)
    ]
    assert bag(
        find_app_gaps(*estate(apps, connections)).select(
            "risk_range", "detail", "recommended_action"
        )
    ) == bag(
        [
            (
                "HIGH",
                "Required IAM product IAM002 not connected",
                "Connect A1 to IAM002 immediately",
            ),
            (
                "MEDIUM",
                "Required IAM product IAM001 not connected",
                "Connect A2 to IAM001 within 30 days",
            ),
            (
                "MEDIUM",
                "Required IAM product IAM003 not connected",
                "Connect A2 to IAM003 within 30 days",
            ),
            (
                "MEDIUM",
                "Required IAM product IAM004 not connected",
                "Connect A2 to IAM004 within 30 days",
            ),
        ]
    )


def test_required_products_and_staleness_threshold_are_configurable(estate):
    source_dfs = estate([DEFAULT_APP], [DEFAULT_CONNECTION], stale_after=7)
    gaps_df = find_app_gaps(
        *source_dfs, required={"LOW": ["IAM001", "SSO"]}, stale_after=7
    )
    assert collect_as_dict(gaps_df, "gap_type", "detail") == {
        "MISSING_CONNECTION": "Required IAM product SSO not connected",
        "STALE_REVIEW": "Last reviewed 8 days ago (threshold: 7 days)",
    }


def test_identical_gaps_are_deduplicated_but_findings_stay_separate(estate):
    connections = [
        STALE_CONNECTION,
        STALE_CONNECTION | {"connection_id": "C2", "connection_status": "undocumented"},
        DEFAULT_CONNECTION | {"connection_id": None, "last_reviewed": "2025-02-30"},
        STALE_CONNECTION | {"app_id": "gone"},
    ]
    apps_df, connections_df = estate([DEFAULT_APP | {"owner": "N/A"}], connections)
    assert bag(
        find_app_gaps(apps_df, connections_df).select(
            "app_name", "risk_range", "detail"
        )
    ) == bag(
        [
            ("Ledger", "MEDIUM", "Last reviewed 181 days ago (threshold: 180 days)"),
            (None, "MEDIUM", "Last reviewed 181 days ago (threshold: 180 days)"),
            ("Ledger", "MEDIUM", "Connection C2 has no documented status"),
            ("Ledger", "MEDIUM", "No registered application owner"),
            ("Ledger", "LOW", "Active connection nan has no review date recorded"),
        ]
    )
    assert bag(
        gaps.collect_findings(gaps.build_app_facts(apps_df), connections_df).drop(
            "risk_range"
        )
    ) == bag(
        [
            ("STALE_REVIEW", "A1", "C1"),
            ("STALE_REVIEW", "A1", "C2"),
            ("STALE_REVIEW", "gone", "C1"),
            ("UNDOCUMENTED_CONNECTION", "A1", "C2"),
            ("UNKNOWN_OWNER", "A1", None),
        ]
    )


def test_coverage_percent_rounds_scaled_double_half_to_even(spark):
    counts_df = make_df(
        spark, "active bigint, total bigint", [(1, 16), (17, 2000), (0, 0), (3, 2)]
    )
    coverage_by_total = collect_as_dict(
        counts_df.withColumn("share", coverage_percent("active", "total")),
        "total",
        "share",
    )
    assert coverage_by_total == {16: 6.2, 2000: 0.8, 0: 0.0, 2: 150.0}


def test_department_ratings_at_threshold_boundaries(estate):
    # Keys are (active, stale) counts out of 20 connections.
    cases = {
        (15, 0): "CRITICAL",
        (16, 0): "AT RISK",
        (18, 0): "MONITOR",
        (19, 0): "COMPLIANT",
        (20, 3): "MONITOR",
        (20, 4): "AT RISK",
    }
    apps = [
        HIGH_SENSITIVITY_APP | {"app_id": str(case), "department": str(case)}
        for case in [*cases, "unconnected"]
    ] + [DEFAULT_APP]
    connections = [
        (STALE_CONNECTION if index < stale_count else DEFAULT_CONNECTION)
        | {
            "app_id": str((active_count, stale_count)),
            "connection_status": "Active" if index < active_count else "Retired",
        }
        for active_count, stale_count in cases
        for index in range(20)
    ]
    apps_df, connections_df = estate(
        apps, [*connections, DEFAULT_CONNECTION | {"app_id": "gone"}]
    )
    scorecard_df = departments.build_scorecard(
        departments.aggregate_by_department(
            apps_df, gaps.per_application(connections_df)
        )
    )
    expected = {str(case): rating for case, rating in cases.items()} | {
        "unconnected": "CRITICAL",
        "Finance": "AT RISK",
    }
    assert collect_as_dict(scorecard_df, "department", "risk_rating") == expected


def test_remediation_queue_applies_rules_and_sorts_unknown_priorities_last(estate):
    rules = {
        ("STALE_REVIEW", "MEDIUM"): RemediationRule(1, "WHENEVER", "iam_team", "Look."),
        ("UNKNOWN_OWNER", "MEDIUM"): RemediationRule(
            60, "CRITICAL", "department_head", "Name one."
        ),
    }
    gaps_df = find_app_gaps(
        *estate(
            [DEFAULT_APP | {"owner": None}],
            [STALE_CONNECTION | {"connection_status": None}],
        )
    )
    queue_df = remediation.build_queue_report(
        remediation.apply_rules(gaps_df, rules, TODAY)
    )
    assert queue_df.select(
        "priority", "recommended_action", "responsible_owner", "deadline"
    ).collect() == [
        ("CRITICAL", "Name one.", "department_head", date(2026, 5, 8)),
        (
            "MEDIUM",
            "Review and remediate within 30 days.",
            "application_owner",
            date(2026, 4, 8),
        ),
        ("WHENEVER", "Look.", "iam_team", date(2026, 3, 10)),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_most_urgent_items_are_independent_of_input_order(estate, partitions):
    apps_df, connections_df = estate(
        [DEFAULT_APP],
        [
            DEFAULT_CONNECTION
            | {"connection_id": f"C{n:02}", "connection_status": None}
            for n in range(50)
        ],
    )
    shuffled_df = connections_df.repartition(partitions).sortWithinPartitions(
        rand(partitions)
    )
    most_urgent_df = remediation.get_most_urgent_items(
        remediation.apply_rules(find_app_gaps(apps_df, shuffled_df), {}, TODAY)
    )
    assert collect_as_dict(most_urgent_df, "queue_rank", "detail") == {
        n + 1: f"Connection C{n:02} has no documented status" for n in range(20)
    }


def test_connected_products_are_deduplicated_and_exclude_unlisted_ids(spark):
    product_ids = [f"P{number:03}" for number in range(130)]
    connected_ids = ["P000", "P063", "P064", "P129"]
    pairs = [
        ("A1", product) for product in [*connected_ids, *connected_ids, "other", None]
    ] + [("A2", "other"), (None, "P000")]
    product_sets_df = mapping.collect_connected_products(
        make_df(spark, "app_id string, iam_product_id string", pairs), product_ids
    )
    assert collect_as_dict(product_sets_df, "app_id", "products") == {
        "A1": connected_ids,
        "A2": [],
    }

"""Tests for rerunning stateful jobs against the same output directory after their sources change."""

from datetime import date, datetime

import pytest

from accessgov.errors import GovernanceError
from accessgov.plans import maintenance, streams, tickets
from accessgov.stores.tickets import TicketStore
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    bag,
    collect_as_dict,
    count_shuffled_rows,
    write_tables,
)
from tests.test_streaming import timestamp_at, write_feed_files, update

FEEDS = ("app_updates", "connection_updates")


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory):
    """Write an earlier version of the edge-case tables, with different rows and values and half of each feed."""
    tables = generate_edge_case_tables()
    apps = tables["app_inventory"]
    connections = tables["connection_log"]
    overrides = {
        "app_inventory": [
            app | {"department": "Before", "data_sensitivity": "LOW", "region": None}
            for app in apps[::2]
        ],
        "connection_log": [
            row | {"connection_status": "Retired"} for row in connections[::2]
        ],
        "iam_products": [
            product | {"type": "Before"} for product in tables["iam_products"][1:]
        ],
    }
    overrides["app_inventory"].append(
        DEFAULT_APP | {"app_id": "dropped", "data_sensitivity": "HIGH"}
    )
    overrides["connection_log"].append(
        DEFAULT_CONNECTION | {"connection_id": "dropped", "app_id": apps[0]["app_id"]}
    )
    return write_tables(
        tmp_path_factory.mktemp("earlier"),
        **tables | overrides | {feed: tables[feed][::2] for feed in FEEDS},
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_app_inventory,
        maintenance.merge_connection_log,
        maintenance.refresh_master_map,
    ],
)
def test_rerun_matches_fresh_run(spark, earlier_dir, awkward_dir, tmp_path, job):
    first_result = bag(job(spark, earlier_dir, output_dir=str(tmp_path)))
    assert (
        first_result
        != bag(job(spark, awkward_dir, output_dir=str(tmp_path)))
        == bag(job(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "stream", [streams.department_coverage, streams.missing_connections]
)
def test_restarted_stream_matches_fresh_stream(
    spark, earlier_dir, awkward_dir, tmp_path, stream
):
    updates = generate_edge_case_tables()["connection_updates"]
    feeds_dir = tmp_path / "feeds"
    write_feed_files(feeds_dir, connection_updates=updates[:20])
    stream(spark, earlier_dir, str(tmp_path / "kept")).catch_up(str(feeds_dir))
    for batch in (updates[20:30], updates[30:]):
        write_feed_files(feeds_dir, connection_updates=batch)
    restarted_job, fresh_job = (
        stream(spark, awkward_dir, str(tmp_path / name)) for name in ("kept", "fresh")
    )
    restarted_job.catch_up(str(feeds_dir), files_per_batch=1)
    fresh_job.catch_up(str(feeds_dir))
    assert bag(restarted_job.result()) == bag(fresh_job.result())


def test_earliest_update_takes_precedence_when_merged_out_of_order(spark, tmp_path):
    authoritative = {"source_system": "application_inventory"}
    first_batch = [
        update(1, timestamp_at(days=2), region="later", **authoritative),
        update(2, timestamp_at(days=1), app_id="A2", owner="waiting"),
    ]
    second_batch = [
        update(3, timestamp_at(days=1), region="earlier", **authoritative),
        update(4, timestamp_at(days=3), app_id="A2", **authoritative),
    ]
    rule = {
        "field_name": "owner",
        "authoritative_source": "application_inventory",
        "fallback_source": "connection_log",
    }
    for i, batch in enumerate((first_batch, second_batch)):
        input_dir = write_tables(
            tmp_path / str(i),
            app_inventory=[DEFAULT_APP],
            app_updates=batch,
            field_rules=[rule],
        )
        merged_df = maintenance.merge_app_inventory(spark, input_dir, str(tmp_path))
    assert bag(merged_df.select("app_id", "owner", "region", "merge_result")) == bag(
        [
            ("A1", DEFAULT_APP["owner"], "earlier", "filled"),
            ("A2", "waiting", None, "inserted"),
        ]
    )


def test_second_ticket_sync_picks_up_service_desk_changes(spark, tmp_path):
    def run_sync(dir_name, *source_tickets):
        input_dir = write_tables(
            tmp_path / dir_name,
            app_inventory=[DEFAULT_APP],
            connection_log=[
                DEFAULT_CONNECTION
                | {"connection_id": subject, "connection_status": None}
                for subject in ("C1", "C2")
            ],
            remediation_rules=[
                (
                    "UNDOCUMENTED_CONNECTION",
                    "MEDIUM",
                    1,
                    "CRITICAL",
                    "iam_team",
                    "Record it.",
                )
            ],
            remediation_tickets=[
                {"gap_type": "UNDOCUMENTED_CONNECTION", "app_id": "A1", **row}
                for row in source_tickets
            ],
        )
        return bag(
            tickets.ticket_sync(spark, input_dir, output_dir=str(tmp_path)).select(
                "ticket_id", "subject", "sync_action"
            )
        )

    first_ticket = {"ticket_id": 1, "subject": "C1"}
    assert run_sync("before", first_ticket) == bag(
        [(1, "C1", "keep"), (None, "C2", "create")]
    )
    assert run_sync(
        "after",
        first_ticket | {"closed_at": timestamp_at(days=0)},
        {"ticket_id": 2, "subject": "C3"},
    ) == bag([(-1, "C2", "keep"), (2, "C3", "close_resolved"), (None, "C1", "create")])
    stored_df = TicketStore(spark, str(tmp_path / "stores")).read()
    assert collect_as_dict(stored_df, "ticket_id", "subject") == {
        -2: "C1",
        -1: "C2",
        1: "C1",
        2: "C3",
    }


def test_weekly_cycle_resumes_from_last_run_and_preserves_deadlines(spark, tmp_path):
    undocumented = {"connection_status": None}
    updates = [
        update(1, timestamp_at(days=7, hours=8)),
        update(2, timestamp_at(days=15), **undocumented),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        app_inventory=[DEFAULT_APP],
        connection_log=[DEFAULT_CONNECTION | undocumented],
        connection_updates=updates,
    )

    def run_cycle(weeks, as_of=date(2026, 3, 9)):
        episodes_df = tickets.weekly_audit_cycle(
            spark, input_dir, as_of, weeks=weeks, output_dir=str(tmp_path)
        )
        return bag(
            episodes_df.select("first_seen", "resolved_on", "deadline", "is_overdue")
        )

    assert run_cycle(2) == bag([(date(2026, 3, 9), None, date(2026, 4, 8), False)])
    run_cycle(4)
    expected = [
        (date(2026, 3, 9), date(2026, 3, 23), date(2026, 4, 8), False),
        (date(2026, 3, 30), None, date(2026, 4, 29), True),
    ]
    assert run_cycle(1, date(2026, 4, 30)) == bag(expected)
    paths_before = set(tmp_path.rglob("*"))
    assert run_cycle(4) == bag(expected) and set(tmp_path.rglob("*")) == paths_before

    run_log = (
        spark.read.parquet(str(tmp_path / "audit_cycle" / "runs"))
        .orderBy("run_ts")
        .collect()
    )
    assert run_log[0].run_ts == datetime(2026, 3, 9, 8)
    assert [row[1:4] for row in run_log] == [
        (1, 1, 0),
        (1, 0, 0),
        (0, 0, 1),
        (1, 1, 0),
        (1, 0, 0),
    ]
    with pytest.raises(GovernanceError, match="later day"):
        run_cycle(5)


def test_incremental_audit_processes_only_changed_or_newly_stale_rows(spark, tmp_path):
    connections = [
        DEFAULT_CONNECTION | {"connection_id": f"C{i}", "connection_status": None}
        for i in range(2000)
    ]
    connections.append(
        DEFAULT_CONNECTION | {"connection_id": "ageing", "last_reviewed": "2025-09-12"}
    )
    updates = [update(1, timestamp_at(days=1))]
    input_dir = write_tables(
        tmp_path,
        app_inventory=[DEFAULT_APP],
        connection_log=connections,
        connection_updates=updates,
    )
    results = []
    shuffled_one_week, shuffled_two_weeks = (
        count_shuffled_rows(
            spark,
            lambda: results.append(
                tickets.weekly_audit_cycle(spark, input_dir, weeks=weeks)
            ),
        )
        for weeks in (1, 2)
    )
    assert shuffled_two_weeks - shuffled_one_week < 500
    changed_df = results[-1].filter("'2026-03-16' IN (first_seen, resolved_on)")
    assert collect_as_dict(changed_df, "subject", "resolved_on") == {
        "C1": date(2026, 3, 16),
        "ageing": None,
    }
    assert results[-1].count() == 2001

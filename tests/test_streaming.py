"""Tests for streaming jobs under late data, redelivery, arbitrary micro-batch boundaries, and mid-commit failures."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from threading import Event, Lock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from accessgov.cli import main
from accessgov.plans import streams
from accessgov.plans.catalog import STREAM_JOBS
from accessgov.sources.filesystem import Location
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    make_arrow_table,
    bag,
    count_shuffled_rows,
    write_tables,
)

START = datetime(2026, 3, 9)


def timestamp_at(**offset):
    return START + timedelta(**offset)


def update(update_id, changed_at, **values):
    metadata = {
        "source_system": "connection_log",
        "change_type": "UPSERT",
        "changed_at": changed_at,
        "arrived_at": changed_at,
    }
    return DEFAULT_CONNECTION | metadata | {"update_id": update_id} | values


def write_feed_files(feeds_dir, **feeds):
    for feed, rows in feeds.items():
        (feeds_dir / feed).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(feed, rows), feeds_dir / feed / f"{uuid.uuid4()}.parquet"
        )


@pytest.fixture
def receive(tmp_path):
    """Return a helper that writes feed rows, runs a job over all available data, and returns its result."""

    def run(job, **feeds):
        write_feed_files(tmp_path / "feeds", **feeds)
        job.catch_up(str(tmp_path / "feeds"))
        return bag(job.result())

    return run


@pytest.fixture
def small(spark, tmp_path):
    """Return the (spark, input_dir, state_dir) job arguments for two applications, one connection and one rule."""
    input_dir = write_tables(
        tmp_path / "tables",
        app_inventory=[
            DEFAULT_APP,
            DEFAULT_APP
            | {"app_id": "A2", "department": "Legal", "data_sensitivity": "HIGH"},
        ],
        connection_log=[DEFAULT_CONNECTION],
        remediation_rules=[
            ("UNDOCUMENTED_CONNECTION", "HIGH", 1, "CRITICAL", "iam_team", "Record it.")
        ],
    )
    return spark, input_dir, str(tmp_path / "state")


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_unaffected_by_batch_boundaries_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    baseline_job = STREAM_JOBS[name](spark, awkward_dir, str(tmp_path / "undisturbed"))
    write_feed_files(
        tmp_path / "whole", **{feed: tables[feed] for feed in baseline_job.feeds}
    )
    baseline_job.catch_up(str(tmp_path / "whole"))

    # The rows are not ordered by event time, and duplicates span both halves.
    for half in (0, 1):
        write_feed_files(
            tmp_path / "halves",
            **{feed: tables[feed][half::2] for feed in baseline_job.feeds},
        )
    # Tables may be written concurrently. Fail only one per attempt so that the others commit ahead of it.
    original_write_text = Location.write_text
    failed_paths = set()
    failure_lock = Lock()

    def fail_once_before_each_table_commit(location, text):
        if (
            "batch=2" in str(location)
            and str(location) not in failed_paths
            and failure_lock.acquire(blocking=False)
        ):
            failed_paths.add(str(location))
            raise InterruptedError
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", fail_once_before_each_table_commit)
    while True:
        try:
            job = STREAM_JOBS[name](spark, awkward_dir, str(tmp_path / "disturbed"))
            job.catch_up(str(tmp_path / "halves"), files_per_batch=1)
            break
        except (StreamingQueryException, InterruptedError) as error:
            assert isinstance(error, InterruptedError) or "InterruptedError" in str(
                error
            )
            failure_lock.release()

    assert failed_paths
    assert bag(job.result()) == bag(baseline_job.result()) != {}


def test_gap_is_queued_once_from_earliest_record_and_ticketed_if_critical(
    small, receive
):
    job = streams.remediation(*small)
    undocumented = {"app_id": "A2", "connection_status": None}
    receive(
        job,
        connection_updates=[
            update(2, timestamp_at(days=2), **undocumented),
            update(3, timestamp_at(days=2), last_reviewed=None),
        ],
    )
    receive(
        job,
        connection_updates=[
            update(1, timestamp_at(days=1), **undocumented),
            update(4, timestamp_at(days=3), app_id="A2"),
        ],
    )
    critical_gap = (
        "CRITICAL",
        "UNDOCUMENTED_CONNECTION",
        date(2026, 3, 11),
        timestamp_at(days=1),
    )
    columns = ("priority", "gap_type", "deadline", "detected_at")
    assert bag(job.result().select(*columns)) == bag(
        [
            critical_gap,
            ("MEDIUM", "MISSING_REVIEW_DATE", date(2026, 4, 10), timestamp_at(days=2)),
        ]
    )
    assert job.tickets.read().select(*columns).collect() == [critical_gap]


def test_archive_deduplicates_updates_regardless_of_redelivery_delay(
    small, receive, tmp_path
):
    job = streams.update_archive(*small)
    first_update = update(
        1, timestamp_at(seconds=0.5), arrived_at=START, connection_status=" raw "
    )
    receive(
        job,
        connection_updates=[
            first_update,
            update(2, timestamp_at(days=400)),
            update(3, START, connection_id="N/A"),
        ],
    )
    assert receive(
        job,
        connection_updates=[
            first_update,
            update(4, START, source_system="discovery_scan"),
        ],
    ) == bag(
        [
            (1, "C1", START.date(), -1, "accepted"),
            (2, "C1", timestamp_at(days=400).date(), 0, "accepted"),
            (3, None, START.date(), 0, "invalid"),
            (4, "C1", START.date(), 0, "ignored_source"),
        ]
    )
    assert bag(job.archive.read().select("update_id", "connection_status")) == bag(
        [(1, " raw "), (2, "Active")]
    )
    assert (tmp_path / "state/archive/arrival_date=2026-03-09/batch=1").is_dir()


def test_coverage_counts_connection_only_in_current_department(small, receive):
    job = streams.department_coverage(*small)
    zero_coverage = (0, 0, 0, 0.0)
    assert bag(job.result()) == bag(
        [("Finance", 1, 1, 0, 100.0), ("Legal", *zero_coverage)]
    )
    reassignment = update(1, timestamp_at(days=1), app_id="A2", connection_status=None)
    assert receive(job, connection_updates=[reassignment]) == bag(
        [("Finance", *zero_coverage), ("Legal", 1, 0, 1, 0.0)]
    )
    receive(
        job,
        connection_updates=[
            update(3, timestamp_at(days=3), change_type="DELETE", app_id=None)
        ],
    )
    assert receive(job, connection_updates=[update(2, timestamp_at(days=2))]) == bag(
        [("Finance", *zero_coverage), ("Legal", *zero_coverage)]
    )


def test_coverage_shuffles_only_connections_in_batch(spark, receive, tmp_path):
    connections = [DEFAULT_CONNECTION | {"connection_id": f"C{i}"} for i in range(2000)]
    input_dir = write_tables(
        tmp_path / "tables", app_inventory=[DEFAULT_APP], connection_log=connections
    )
    job = streams.department_coverage(spark, input_dir, str(tmp_path / "state"))
    assert (
        count_shuffled_rows(
            spark,
            lambda: receive(
                job, connection_updates=[update(1, START, change_type="DELETE")]
            ),
        )
        < 100
    )
    assert bag(job.result()) == bag([("Finance", 1999, 1999, 0, 100.0)])


def test_late_update_is_counted_in_its_event_time_window(small, receive):
    job = streams.hourly_risk(*small)
    first_update = update(1, timestamp_at(minutes=59), connection_status="PENDING")
    receive(
        job,
        connection_updates=[
            first_update,
            update(2, timestamp_at(days=200), app_id="A2"),
        ],
    )
    result = receive(
        job,
        connection_updates=[first_update, update(3, START, last_reviewed="2025-09-09")],
    )
    assert result == bag(
        [(START, "MEDIUM", 2, 1, 1), (timestamp_at(days=200), "HIGH", 1, 0, 1)]
    )


def test_alert_fires_on_timeout_and_is_retracted_by_late_update(small, receive):
    clock_times = [timestamp_at(days=7)]
    job = streams.pending_timeouts(*small, clock=lambda: clock_times[-1])
    pending_updates = [
        update(1, START, connection_status="pending"),
        update(2, timestamp_at(days=1), connection_status="PENDING", app_id="A2"),
    ]
    assert receive(job, connection_updates=pending_updates) == {}
    clock_times.append(timestamp_at(days=7, seconds=1))
    assert receive(job) == bag([("C1", START, "A1", timestamp_at(days=7), None)])
    assert receive(job, connection_updates=[update(4, timestamp_at(days=8))]) == bag(
        [("C1", START, "A1", timestamp_at(days=7), timestamp_at(days=8))]
    )
    assert (
        receive(
            job,
            connection_updates=[update(3, timestamp_at(days=7), change_type="DELETE")],
        )
        == {}
    )


def make_review(review_id, **offset):
    return {
        "review_id": review_id,
        "reviewer": "ann",
        "completed_at": timestamp_at(**offset),
        "outcome": "APPROVED",
        "accounts": 5,
    }


def test_late_review_merges_two_sessions(small, receive):
    job = streams.review_sessions(*small)
    assert (
        len(
            receive(
                job,
                access_reviews=[
                    make_review(1),
                    make_review(2, minutes=60),
                    make_review(3, minutes=90, seconds=1),
                ],
            )
        )
        == 3
    )
    late_review = make_review(4, minutes=30) | {"outcome": None, "accounts": None}
    last_review_ts = timestamp_at(minutes=90, seconds=1)
    assert receive(job, access_reviews=[late_review, make_review(1)]) == bag(
        [
            ("ann", START, timestamp_at(minutes=60), 3, 2, 10),
            ("ann", last_review_ts, last_review_ts, 1, 1, 5),
        ]
    )


def test_followups_are_counted_regardless_of_feed_arrival_order(small, receive):
    job = streams.reclassification_followup(*small)
    proposal = update(
        1, START, source_system="application_inventory", data_sensitivity=" high"
    )
    confirmations = [
        update(1, timestamp_at(seconds=-1)),
        update(2, timestamp_at(days=7)),
        update(3, timestamp_at(days=7, seconds=1)),
    ]
    assert receive(job, app_updates=[], connection_updates=confirmations) == {}
    already_high = proposal | {"update_id": 2, "app_id": "A2"}
    assert receive(job, app_updates=[proposal, already_high]) == bag(
        [(1, "A1", START, 1, timestamp_at(days=7))]
    )
    assert receive(job, connection_updates=[update(4, START), *confirmations]) == bag(
        [(1, "A1", START, 2, START)]
    )


def test_late_updates_shift_split_and_retract_missing_connection_intervals(
    small, receive
):
    def apply_and_get_intervals(*updates):
        result = receive(job, connection_updates=updates)
        return {row[2:4] for row in result if row[:2] == ("A2", "IAM001")}

    job = streams.missing_connections(*small)
    linked = {"app_id": "A2"}
    deleted = {"change_type": "DELETE"}
    assert apply_and_get_intervals(
        update(1, timestamp_at(days=2), **linked),
        update(2, timestamp_at(days=5), **deleted),
    ) == {
        (None, timestamp_at(days=2)),
        (timestamp_at(days=5), None),
    }
    second_connection = {"connection_id": "C2"}
    assert apply_and_get_intervals(
        update(3, timestamp_at(days=5), **linked, **second_connection),
        update(4, timestamp_at(days=9), **second_connection),
    ) == {
        (None, timestamp_at(days=2)),
        (timestamp_at(days=9), None),
    }
    assert apply_and_get_intervals(
        update(5, timestamp_at(days=2), **deleted),
        update(6, timestamp_at(days=3), **linked),
        update(7, timestamp_at(days=4)),
    ) == {
        (None, timestamp_at(days=3)),
        (timestamp_at(days=4), timestamp_at(days=5)),
        (timestamp_at(days=9), None),
    }


def test_duplicate_gap_and_idle_tick_write_nothing(spark, small, receive, tmp_path):
    pending_update = update(
        1, START, connection_status="PENDING", last_reviewed="2020-01-01"
    )
    remediation_job = streams.remediation(*small)
    for _ in range(2):
        assert len(receive(remediation_job, connection_updates=[pending_update])) == 1
    assert remediation_job.queue.changes(range(2, 3)).isEmpty()

    timeout_job = streams.pending_timeouts(spark, small[1], str(tmp_path / "alerts"))
    assert len(receive(timeout_job)) == 1
    paths_before = set((tmp_path / "alerts").rglob("*"))
    timeout_job.pass_time()
    assert set((tmp_path / "alerts").rglob("*")) == paths_before


def test_follow_runs_until_query_is_stopped(spark, small, tmp_path):
    job = streams.review_sessions(*small)
    tick_event = Event()
    job.pass_time = tick_event.set
    write_feed_files(tmp_path / "feeds", access_reviews=[make_review(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.follow, str(tmp_path / "feeds"), 1)
        assert tick_event.wait(60)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
        future.result(60)
    assert job.result().count() == 1


def test_cli_stream_processes_available_data(small, tmp_path):
    spark, input_dir, state_dir = small
    write_feed_files(tmp_path / "feeds", access_reviews=[make_review(1)])
    path_args = [
        "--input",
        input_dir,
        "--feeds",
        str(tmp_path / "feeds"),
        "--state",
        state_dir,
    ]
    assert main(["stream", "review_sessions", *path_args], spark) == 0
    assert streams.review_sessions(*small).result().count() == 1

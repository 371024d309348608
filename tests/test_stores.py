"""Tests for persisted tables and the jobs that write to them or publish side outputs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, to_date

from accessgov.plans import audit, departments, intake, maintenance, tickets
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate
from accessgov.plans.statements import load_statements
from accessgov.scale import key_sets
from accessgov.stores import tables
from accessgov.stores.connections import ConnectionStore
from accessgov.stores.tables import DailyTable, KeyedTable
from accessgov.stores.tickets import TicketStore
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    assert_matches_sql,
    bag,
    collect_as_dict,
    read_csv_records,
    make_df,
    count_shuffled_rows,
    write_tables,
)

STATEMENTS = load_statements()
KEY_VALUE_SCHEMA = "k string, v int"
KEY_DATE_SCHEMA = "k string, day date"


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    assert table.read().collect() == []
    table.replace(0, make_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("b", 0), (None, 0)]))
    table.upsert(
        1,
        make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), ("c", 1)]),
        withdrawn=make_df(spark, KEY_VALUE_SCHEMA, [("a", 0), (None, 0)]),
    )
    table.upsert(1, make_df(spark, KEY_VALUE_SCHEMA, [("sent again", 1)]))
    table.upsert(2, make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("c", None)]))
    table.upsert(
        3,
        make_df(spark, KEY_VALUE_SCHEMA, []),
        withdrawn=make_df(spark, KEY_VALUE_SCHEMA, [(None, 1)]),
    )
    table.upsert(4, make_df(spark, KEY_VALUE_SCHEMA, [("b", 4)]))
    assert (tmp_path / "snapshots" / "batch=3").exists() and table.next_batch() == 5
    assert bag(table.read(before=2)) == bag([("b", 0), ("c", 1), (None, 1)])
    assert bag(table.read(before=3)) == bag(
        [("a", 2), ("b", 0), ("c", None), (None, 1)]
    )
    assert bag(table.read()) == bag([("a", 2), ("b", 4), ("c", None)])
    keys_df = make_df(spark, "k string", [("a",), ("b",), ("b",), (None,)])
    assert bag(table.read(before=2, among=keys_df)) == bag([("b", 0), (None, 1)])


def test_keyed_table_read_shuffles_few_unchanged_rows(
    spark, as_if_large, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    initial_rows = dict.fromkeys([None, *map(str, range(5000))], 0)
    changes = dict.fromkeys([None, "new", *map(str, range(0, 5000, 100))], 1)
    table.replace(0, make_df(spark, KEY_VALUE_SCHEMA, initial_rows.items()).coalesce(2))
    table.upsert(1, make_df(spark, KEY_VALUE_SCHEMA, changes.items()))
    keys_df = make_df(
        spark, "k string", [("1",), ("1",), ("100",), (None,), ("absent",)]
    )

    def read_and_verify():
        assert bag(table.read()) == bag((initial_rows | changes).items())
        assert bag(table.read(among=keys_df)) == bag([("1", 0), ("100", 1), (None, 1)])

    assert count_shuffled_rows(spark, read_and_verify) < 1000
    monkeypatch.setattr(key_sets, "MAX_WORDS", 1)
    assert count_shuffled_rows(spark, read_and_verify) > 1000


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), KEY_DATE_SCHEMA)
    table.append(
        1,
        make_df(
            spark, KEY_DATE_SCHEMA, [("a", DEFAULT_RUN_DATE), ("old", date(2020, 1, 1))]
        ),
    )
    make_df(spark, "k string", [("left by a stopped job",)]).write.parquet(
        str(tmp_path / f"day={DEFAULT_RUN_DATE}" / "batch=2")
    )
    assert bag(table.read().select("k")) == bag([("a",), ("old",)])
    table.append(2, make_df(spark, KEY_DATE_SCHEMA, [("b", DEFAULT_RUN_DATE)]))
    partition_df = table.read(days=[DEFAULT_RUN_DATE, FEED_END_DATE])
    assert (
        bag(partition_df.select("k")) == bag([("a",), ("b",)])
        and len(partition_df.inputFiles()) == 2
    )


def test_keyed_table_prunes_past_date_partitions(spark, tmp_path):
    schema = "k string, until date"
    past_date = date(2020, 1, 1)
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], day=col("until"))
    table.upsert(
        1,
        make_df(
            spark,
            schema,
            [
                ("past", past_date),
                ("today", DEFAULT_RUN_DATE),
                ("open", None),
                ("to end", None),
            ],
        ),
    )
    table.upsert(2, make_df(spark, schema, [("to end", past_date)]))
    active_df = table.read(since=DEFAULT_RUN_DATE)
    assert collect_as_dict(active_df, "k", "until") == {
        "today": DEFAULT_RUN_DATE,
        "open": None,
    }
    assert not any(str(past_date) in path for path in active_df.inputFiles())


@pytest.mark.parametrize("first", [0, 1])
def test_finds_next_batch_number_in_few_probes(first):
    for next_batch in (*range(first + 1, 40), 500_000):
        probes = []
        assert (
            tables._find_next_batch_number(
                lambda batch: probes.append(batch) or first <= batch < next_batch
            )
            == next_batch
        )
        assert len(probes) < 45


def test_connection_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    snapshot = Estate(spark, awkward_dir)
    store = ConnectionStore(spark, str(tmp_path))
    updates_df = snapshot.table("connection_updates")
    is_older = to_date("changed_at") < "2026-03-20"
    store.load(snapshot.current_connections())
    for batch_filter in (~is_older, is_older, is_older):
        store.merge(updates_df.filter(batch_filter))
    assert_matches_sql(store.read(), awkward_dir, STATEMENTS["merge_connection_log"])
    missing_id_sql = "SELECT DISTINCT * FROM connection_updates WHERE coalesce(connection_id, '') IN ('', 'N/A', 'nan')"
    assert assert_matches_sql(store.quarantine.read(), awkward_dir, missing_id_sql) > 0


def test_app_inventory_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result, second_result = (
        bag(maintenance.merge_app_inventory(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_result == second_result
    assert spark.read.parquet(
        str(tmp_path / "stores/inventory/changes/batch=2")
    ).isEmpty()


def test_ticket_sync_closes_and_creates_tickets_exactly_once(
    spark, awkward_dir, tmp_path
):
    def read_stored_tickets():
        rows = TicketStore(spark, str(tmp_path / "stores")).read().collect()
        assert len({row.ticket_id for row in rows}) == len(rows)
        return {row.ticket_id: row.asDict() for row in rows}

    now = datetime(2026, 3, 9, 8)
    before = {
        row.ticket_id: row.asDict()
        for row in Estate(spark, awkward_dir).table("remediation_tickets").collect()
    }
    actions = tickets.ticket_sync(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row.sync_action for row in actions} == {
        "keep",
        "create",
        "close_resolved",
        "close_duplicate",
    }

    after = read_stored_tickets()
    closed_ids = {
        row.ticket_id for row in actions if row.sync_action.startswith("close")
    }
    assert all(
        after[ticket_id]
        == (row | {"closed_at": now} if ticket_id in closed_ids else row)
        for ticket_id, row in before.items()
    )
    created_tickets = [
        (row["gap_type"], row["app_id"], row["subject"], row["opened_at"])
        for ticket_id, row in after.items()
        if ticket_id not in before
    ]
    assert bag(created_tickets) == bag(
        (*row[1:4], now) for row in actions if row.sync_action == "create"
    )

    rerun_df = tickets.ticket_sync(spark, awkward_dir, output_dir=str(tmp_path))
    assert {row.sync_action for row in rerun_df.collect()} == {"keep"}
    assert read_stored_tickets() == after


def test_audit_log_appends_only_new_runs(spark, awkward_dir, tmp_path):
    one_week_log = bag(
        audit.run_audit_log(spark, awkward_dir, weeks=1, output_dir=str(tmp_path))
    )
    two_week_log = bag(
        audit.run_audit_log(spark, awkward_dir, weeks=2, output_dir=str(tmp_path))
    )
    assert one_week_log < two_week_log and two_week_log.total() == 2


def test_gap_views_partition_by_department_and_rerun_removes_stale_partitions(
    spark, awkward_dir, tmp_path
):
    views_dir = tmp_path / "department_gap_views"
    gaps_df = departments.department_gap_views(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    gap_counts = collect_as_dict(
        gaps_df.fillna("", "department").groupBy("department").count(),
        "department",
        "count",
    )
    partition_values = [
        [record["department"] for record in read_csv_records(partition_dir)]
        for partition_dir in views_dir.glob("view=*")
    ]
    assert sorted(partition_values) == sorted(
        [department] * count for department, count in gap_counts.items()
    )
    assert len(
        {partition_dir.name.lower() for partition_dir in views_dir.glob("view=*")}
    ) == len(gap_counts)

    rerun_input_dir = write_tables(
        tmp_path / "later",
        app_inventory=[DEFAULT_APP | {"owner": None}],
        connection_log=[DEFAULT_CONNECTION],
    )
    assert (
        departments.department_gap_views(
            spark, rerun_input_dir, output_dir=str(tmp_path)
        ).count()
        == 1
    )
    assert len(list(views_dir.glob("view=*"))) == 1


@pytest.mark.parametrize(
    ("job", "output", "sql"),
    [
        (
            maintenance.app_field_conflicts,
            "app_field_conflicts/review_queue",
            "FROM ({}) WHERE due_date IS NOT NULL",
        ),
        (
            maintenance.connection_field_conflicts,
            "connection_field_conflicts/review_queue",
            "FROM ({}) WHERE due_date IS NOT NULL",
        ),
        (
            maintenance.latest_review_wins,
            "review_dates/overwrites",
            "SELECT connection_id, previous_review, last_reviewed FROM ({}) WHERE overwritten",
        ),
    ],
)
def test_jobs_publish_side_outputs(spark, awkward_dir, tmp_path, job, output, sql):
    job(spark, awkward_dir, str(tmp_path))
    published_df = spark.read.parquet(str(tmp_path / output))
    assert (
        assert_matches_sql(
            published_df, awkward_dir, sql.format(STATEMENTS[job.__name__])
        )
        > 0
    )


def test_loaders_quarantine_rejected_records(spark, awkward_dir, tmp_path):
    def read_quarantine_reasons(source):
        return {
            row.reason
            for row in spark.read.parquet(
                str(tmp_path / source / "quarantine")
            ).collect()
        }

    intake.load_registry_drafts(spark, awkward_dir, str(tmp_path))
    intake.load_review_sheets(spark, awkward_dir, str(tmp_path))
    assert read_quarantine_reasons("registry_drafts") == {
        "no_body",
        "not_a_json_object",
        "no_product_array",
    }
    assert read_quarantine_reasons("review_sheets") == {
        "empty_sheet",
        "missing_id_column",
        "too_few_fields",
        "too_many_fields",
    }

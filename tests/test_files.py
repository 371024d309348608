"""Tests for reading and writing CSV, JSON and YAML. All malformed files are synthetic test data."""

import csv
import io
import json
from random import Random

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from accessgov.errors import OutputError, PolicyError, SourceError
from accessgov.functions.text import NULL_TOKENS
from accessgov.policy import FieldRule, RemediationRule
from accessgov.sources import registry, rules, sheets
from accessgov.sources.csv_files import export_csv, read_source_csv
from accessgov.sources.folder import SourceFolder
from accessgov.sources.schemas import CONNECTION_IDS, TABLE_SCHEMAS
from accessgov.sources.workspace import create_scratch_folder
from tests.helpers import (
    bag,
    collect_as_dict,
    read_csv_records,
    make_df,
    count_shuffled_rows,
    write_tables,
)

EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " padded\t",
    "#first",
    '"\x00',
    "é試\U0001f600",
]
text_strategy = st.text(alphabet="ab,\"\\\n\r \t#é'\x00\x85\u2028\ufeff", max_size=8)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    rows=st.lists(
        st.tuples(st.none() | text_strategy, st.none() | text_strategy),
        min_size=100,
        max_size=200,
    )
)
def test_export_round_trips_arbitrary_text(spark, rows):
    assert bag(
        export_csv(
            make_df(spark, "a string, b string", rows),
            f"{create_scratch_folder(spark)}/export",
        )
    ) == bag(rows)


def test_export_writes_standard_csv_and_overwrites_previous_output(spark, tmp_path):
    export_csv(make_df(spark, "a string, b string", [("old", "row")]), str(tmp_path))
    rows = [(text, text) for text in EDGE_CASE_STRINGS]
    assert bag(
        export_csv(make_df(spark, "a string, b string", rows), str(tmp_path))
    ) == bag(rows)
    assert read_csv_records(tmp_path) == [
        {"a": text, "b": text} for text in EDGE_CASE_STRINGS
    ]


@pytest.mark.parametrize(
    "target", ["", "notes.txt"], ids=["its folder", "the file itself"]
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(OutputError, match="notes.txt is no part"):
        export_csv(make_df(spark, "a string", [("new",)]), str(tmp_path / target))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep me"]


def test_empty_export_writes_header(spark, tmp_path):
    export_csv(make_df(spark, "a string, b date", []), str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["a,b\n"]


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_STRINGS, EDGE_CASE_STRINGS[:6] + EDGE_CASE_STRINGS[9:]],
    ids=["with line breaks", "without"],
)
@pytest.mark.parametrize(
    ("header_end", "line_end", "encoding"),
    [("\n", "\n", "utf-8"), ("\r\n", "\r\n", "utf-8-sig"), ("\n", "\r\n", "utf-8")],
    ids=["LF", "CRLF", "mixed"],
)
def test_source_columns_are_selected_by_name(
    spark, tmp_path, header_end, line_end, encoding, values
):
    quoted = (
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in values
    )
    content = f"b,extra,a{header_end}" + "".join(
        f"{text},x,007{line_end}" for text in quoted
    )
    (tmp_path / "source.csv").write_bytes(content.encode(encoding))
    df = read_source_csv(spark, str(tmp_path / "source.csv"), ["a", "b"])
    assert bag(df) == bag(("007", text) for text in values)


@pytest.mark.parametrize("last_value", ['a "b", c', "two\nlines"])
def test_medium_file_is_partitioned_even_with_multiline_values(
    spark, configure, tmp_path, last_value
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1000")
    records = [(f"row {i}",) for i in range(1000)] + [(last_value,)]
    with (tmp_path / "source.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("a",), *records])
    df = read_source_csv(spark, str(tmp_path), ["a"])
    assert bag(df) == bag(records)
    assert max(bag(df.select(spark_partition_id())).values()) < len(records) / 3


@pytest.mark.parametrize("codec", [None, "gzip"])
def test_only_multiline_records_are_shuffled(spark, configure, tmp_path, codec):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    records = [(f"row {i}",) for i in range(1000)] + [('many "lines"\n' * 20 + "end",)]
    export_csv(make_df(spark, "a string", records), str(tmp_path), codec=codec)
    collected_rows = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: collected_rows.extend(
                read_source_csv(spark, str(tmp_path), ["a"]).collect()
            ),
        )
        < 100
    )
    assert bag(collected_rows) == bag(records)


@pytest.fixture
def as_if_huge(configure):
    """Simulate large files by using input splits smaller than some of the records."""
    configure("spark.sql.files.maxPartitionBytes", "150")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_large_files_are_partitioned_when_values_span_lines_and_splits(
    spark, as_if_huge, tmp_path, line_end, encoding
):
    rng = Random(0)
    values = [
        *EDGE_CASE_STRINGS,
        *(
            "".join(rng.choices('a,"\n\r\\ ', k=rng.randrange(1, 12)))
            for _ in range(200)
        ),
    ]
    records = [(rng.choice(values), "x", rng.choice(values)) for _ in range(600)]
    records += [("no quotes\n\n" * 60, "x", 'looks,"like",records\n' * 30)]
    for file_index in (0, 1):
        with (tmp_path / f"{file_index}.csv").open(
            "w", newline="", encoding=encoding
        ) as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
            writer.writerows([("b", "extra", "a"), *records[file_index::2]])
    rows = (
        read_source_csv(spark, str(tmp_path), ["a", "b"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert bag((row.a, row.b) for row in rows) == bag((a, b) for b, _, a in records)
    assert max(bag((row.task,) for row in rows).values()) < len(records) / 3


def test_large_file_tolerates_stray_quotes_empty_lines_and_short_records(
    spark, as_if_huge, tmp_path
):
    (tmp_path / "source.csv").write_text(
        "\na,b\n" + '1,5" disk\n\n2,"two\n\nlines"\n3\n4,""\n' * 21 + "5,last"
    )
    expected = [
        ("1", '5" disk'),
        ("2", "two\n\nlines"),
        ("3", None),
        ("4", None),
    ] * 21 + [("5", "last")]
    assert bag(read_source_csv(spark, str(tmp_path), ["a", "b"])) == bag(expected)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a,b\n3,"never closed\n4,5\n', "ends within a quoted value"),
        ('a,b\n3,"see mail\n4,5\n6,"a later value"\n', "broken.csv has a stray quote"),
        ("a,b\n3,4\r5\n", "broken.csv has a line that ends in CR alone"),
        ("a,b\n3,4,shifted\n", "the record of 3 has more values"),
        ("b,a\n4,3\n", "header does not conform"),
    ],
)
def test_malformed_large_file_raises(spark, as_if_huge, tmp_path, text, complaint):
    (tmp_path / "good.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_source_csv(spark, str(tmp_path), ["a", "b"]).count()


def test_missing_column_fails_fast(spark, tmp_path):
    (tmp_path / "source.csv").write_text("a,c\n1,2\n")
    with pytest.raises(SourceError, match="required columns b"):
        read_source_csv(spark, str(tmp_path), ["a", "b"])


def test_column_validation_does_not_trigger_spark_job(spark, tmp_path):
    sources = SourceFolder(spark, write_tables(tmp_path / "50% done"))
    sc = spark.sparkContext
    sc.setJobGroup("column check", "")
    try:
        sources.table("connection_log")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("column check")


def test_partition_column_is_not_reported_missing(spark, tmp_path):
    staff_df = make_df(
        spark,
        TABLE_SCHEMAS["staff_directory"],
        [("a@example.org", "Legal", "staff", None, None)],
    )
    staff_df.write.partitionBy("department").parquet(
        str(tmp_path / "staff_directory.parquet")
    )
    assert bag(
        SourceFolder(spark, str(tmp_path))
        .table("staff_directory")
        .select(*staff_df.columns)
    ) == bag(staff_df)


@pytest.mark.parametrize("value", ["one line", "two\nlines"])
def test_short_record_is_null_padded_and_long_record_raises(spark, tmp_path, value):
    text = f'a,b\n1,"{value}"\n2\n3,"{value}",\n'
    (tmp_path / "short.csv").write_text(text)
    (tmp_path / "long.csv").write_text(f'{text}4,"{value}",shifted\n')
    assert bag(read_source_csv(spark, str(tmp_path / "short.csv"), ["b"])) == bag(
        [(value,), (None,), (value,)]
    )
    with pytest.raises(Exception, match="the record of 4 has more values"):
        read_source_csv(spark, str(tmp_path / "long.csv"), ["a"]).count()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_source_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_source_folder_reports_missing_tables_and_columns(spark, tmp_path):
    folder = SourceFolder(spark, str(tmp_path))
    for name in ("app_inventory", "staff_directory"):
        with pytest.raises(SourceError, match=f"there is no .*{name}"):
            folder.table(name)
    make_df(spark, "email string", []).write.parquet(
        str(tmp_path / "staff_directory.parquet")
    )
    with pytest.raises(
        SourceError, match="department, job_role, manager_email, left_on"
    ):
        folder.table("staff_directory")


def parse_sheet_bodies(spark, bodies):
    return sheets.parse_sheets(
        make_df(
            spark,
            "review_sheets",
            [{"sheet_id": n, "body": body} for n, body in enumerate(bodies)],
        )
    )


@few_examples
@given(
    records=st.lists(
        st.tuples(text_strategy, text_strategy, text_strategy),
        min_size=50,
        max_size=100,
    ),
    header=st.permutations(CONNECTION_IDS),
)
def test_sheet_parser_round_trips_csv_writer_output(spark, records, header):
    body = io.StringIO()
    csv.writer(body).writerows([header, *records])
    accepted_df = sheets.get_accepted_records(
        parse_sheet_bodies(spark, [body.getvalue()])
    )
    expected = [
        (n, *(None if cell in NULL_TOKENS else cell for cell in record))
        for n, record in enumerate(records, start=1)
    ]
    assert bag(accepted_df.select("record_no", *header)) == bag(expected)


def test_invalid_sheets_and_records_are_rejected_without_affecting_valid_ones(spark):
    header = "connection_id,app_id,iam_product_id"
    long_note = 'a"\n' * 50_000
    bodies = [
        None,
        "\ufeff\r\n",
        "connection_id,App_Id,iam_product_id\n1,2,3",
        f'\ufeff\n{header}\n\n1,2\n1,2,3,4\n \n"N/A",,3',
        f'{header},notes\r\n1,2,3,"{long_note.replace(chr(34), chr(34) * 2)}"\r\n',
        f'{header}\n1,"never closed,3,4\n',
    ]
    parsed_df = parse_sheet_bodies(spark, bodies)
    assert bag(sheets.get_rejected_records(parsed_df)) == bag(
        [
            (0, None, "empty_sheet", None),
            (1, None, "empty_sheet", bodies[1]),
            (2, None, "missing_id_column", bodies[2]),
            (3, 1, "too_few_fields", "1,2"),
            (3, 2, "too_many_fields", "1,2,3,4"),
            (3, 3, "too_few_fields", " "),
            (5, 1, "too_many_fields", '1,"never closed,3,4'),
        ]
    )
    accepted_df = sheets.get_accepted_records(parsed_df).select(
        "sheet_id", "record_no", *CONNECTION_IDS, "notes"
    )
    assert bag(accepted_df) == bag(
        [(3, 4, None, None, "3", None), (4, 1, "1", "2", "3", long_note)]
    )


def test_registry_document_is_rejected_unless_fully_valid(spark):
    valid_body = '{"iam_products": [{"product_id": "P"}]}'
    expected_reasons = {
        valid_body: None,
        f"\n{valid_body}\n": None,
        '{"iam_products": []}': None,
        None: "no_body",
    }
    expected_reasons |= dict.fromkeys(
        ["{}", '{"iam_products": null}', '{"iam_products": {"product_id": "P"}}'],
        "no_product_array",
    )
    invalid_bodies = [
        "",
        "7",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "] x",
        f"[{valid_body}]",
    ]
    invalid_bodies += [
        valid_body.replace('"P"', bad_token)
        for bad_token in ("'P'", "NaN", '"a\nb"', '"P",', '"\\q"')
    ]
    expected_reasons |= dict.fromkeys(invalid_bodies, "not_a_json_object")
    parsed_df = registry.parse_documents(
        make_df(spark, "body string", [(body,) for body in expected_reasons])
    )
    assert collect_as_dict(parsed_df, "body", "reason") == expected_reasons
    assert registry.extract_product_entries(parsed_df).count() == 2
    assert (
        registry.get_rejected_documents(parsed_df).count() == len(expected_reasons) - 3
    )


def test_non_integer_review_cycle_becomes_null_without_affecting_other_fields(spark):
    cycles = [90, "90", "quarterly", 90.0, True, [90], {"days": 90}, 2**40, None]
    entries = [
        {
            "review_cycle_days": cycle,
            "product_id": "é",
            "coverage": ["b", "a", "b"],
            "other": 1,
        }
        for cycle in cycles
    ]
    parsed_df = registry.parse_documents(
        make_df(
            spark, "body string", [(json.dumps({"iam_products": [*entries, None]}),)]
        )
    )
    entries_df = registry.extract_product_entries(parsed_df).select(
        "entry_no", "product_id", "coverage", "review_cycle_days"
    )
    expected = [
        (n, "é", ["b", "a", "b"], 90 if n == 1 else None) for n in range(1, 10)
    ] + [(10, None, None, None)]
    assert bag(entries_df) == bag(expected)


@pytest.mark.parametrize(
    "text", ["", '{"iam_products": [', '{"iam_products": [{"product_name": "No id"}]}']
)
def test_invalid_registry_file_fails_fast(spark, tmp_path, text):
    (tmp_path / "registry.json").write_text(text)
    with pytest.raises(SourceError, match="no usable product registry"):
        registry.read_registry(spark, str(tmp_path / "registry.json"))


POLICY = """
fields:
  owner:
    authoritative_source: application_inventory
    type: FALLBACK
    fallback_source: connection_log
    conflict_resolution: ask
conflict_procedures:
  ask: {escalation: application_owner, sla_days: 7}
remediation_rules:
  STALE_REVIEW:
    HIGH: {deadline_days: 3, priority: CRITICAL, owner: iam_team, action: Review it.}
    LOW: {}
  UNKNOWN_OWNER:
"""


def test_loads_remediation_and_field_rules_from_policy_file(spark, tmp_path):
    (tmp_path / "policy.yaml").write_text(POLICY)
    folder = SourceFolder(spark, str(tmp_path))
    assert folder.remediation_rules() == {
        ("STALE_REVIEW", "HIGH"): RemediationRule(
            3, "CRITICAL", "iam_team", "Review it."
        )
    }
    assert folder.field_rules() == {
        "owner": FieldRule(
            "application_inventory",
            "FALLBACK",
            "connection_log",
            "MANUAL",
            None,
            "ask",
            "application_owner",
            7,
        )
    }
    assert rules.remediation_rules_from_policy({}) == {}


@pytest.mark.parametrize(
    ("written", "instead", "complaint"),
    [
        (", owner: iam_team", "", "no valid owner"),
        ("deadline_days: 3", "deadline_days: soon", "no valid deadline_days"),
        ("LOW: {}", "LOW: 30", "must be a mapping"),
        (
            "conflict_resolution: ask",
            "conflict_resolution: shrug",
            "unknown conflict procedure",
        ),
        ("authoritative_source", "source", "no authoritative_source"),
    ],
)
def test_invalid_policy_raises(written, instead, complaint):
    policy = yaml.safe_load(POLICY.replace(written, instead))
    with pytest.raises(PolicyError, match=complaint):
        rules.remediation_rules_from_policy(policy)
        rules.field_rules_from_policy(policy)


def test_rule_table_rejects_incomplete_or_conflicting_rules(spark):
    rule = ("STALE_REVIEW", "HIGH", 3, "CRITICAL", "iam_team", "Review it.")
    assert (
        len(
            rules.remediation_rules_from_table(
                make_df(spark, "remediation_rules", [rule, rule])
            )
        )
        == 1
    )
    for invalid_rows in (
        [rule[:5]],
        [(None, *rule[1:])],
        [rule, (*rule[:5], "Ignore it.")],
    ):
        with pytest.raises(PolicyError):
            rules.remediation_rules_from_table(
                make_df(spark, "remediation_rules", invalid_rows)
            )

"""Tests for null handling, whitespace trimming, date parsing and latest-record selection."""

from datetime import date, timedelta

import regex
from pyspark.sql.functions import col

from accessgov.functions.dates import MANUAL_ENTRY_FORMATS
from accessgov.functions.text import NULL_TOKENS, WHITE_SPACE
from accessgov.operators import cleaning, quality
from tests.helpers import DEFAULT_APP, DEFAULT_CONNECTION, bag, collect_as_dict, make_df

TODAY = date(2026, 3, 9)


def clean_column_values(spark, table, column, values, clean_fn):
    key_column = "app_id" if table == "app_inventory" else "connection_id"
    rows = [
        {key_column: str(index), column: value} for index, value in enumerate(values)
    ]
    result = collect_as_dict(clean_fn(make_df(spark, table, rows)), key_column, column)
    return [result[str(index)] for index in range(len(values))]


def test_whitespace_matches_unicode_definition():
    assert list(WHITE_SPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(0x110000)))
    )


def test_only_exact_null_tokens_are_treated_as_missing(spark):
    preserved_values = [" NA ", "na", "none", " ", "unknown"]
    owners = clean_column_values(
        spark,
        "app_inventory",
        "owner",
        [None, *NULL_TOKENS, *preserved_values],
        cleaning.clean_apps,
    )
    assert owners == ["UNKNOWN"] * 20 + preserved_values


def test_sensitivity_is_uppercased_and_trimmed_without_filling_nulls(spark):
    values = ["\thigh\xa0", " ", "N/A", None]
    sensitivities = clean_column_values(
        spark, "app_inventory", "data_sensitivity", values, cleaning.clean_apps
    )
    assert sensitivities == ["HIGH", "", None, None]


def test_whitespace_only_status_becomes_empty_not_undocumented(spark):
    values = [" active\u3000", "\t", "", None, " NA "]
    statuses = clean_column_values(
        spark, "connection_log", "connection_status", values, cleaning.clean_connections
    )
    assert statuses == ["active", "", "UNDOCUMENTED", "UNDOCUMENTED", "NA"]


def test_parses_only_complete_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "0000-01-01",
        " 2025-03-07",
        "2025-03-07\n",
        "2025-03-07 10:00",
        "2025-03",
        "07/03/2025",
    ]
    dates = clean_column_values(
        spark,
        "app_inventory",
        "last_updated",
        ["2025-3-7", "2024-02-29", *invalid_dates],
        cleaning.clean_apps,
    )
    assert dates == [date(2025, 3, 7), date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_recover_dates_uses_first_matching_format(spark):
    expected_formats = {
        "2025-4-3": 1,
        "03/04/2025": 2,
        " 2025/04/03\xa0": 4,
        "03.04.2025": 5,
        "03-aPR-2025": 6,
        "20250403": 7,
    }
    edge_cases = [
        ("04/13/2025", date(2025, 4, 13), 3),
        ("3/4/2025", None, None),
        ("31/02/2025", None, None),
        (None, None, None),
    ]
    rows = [
        (text, date(2025, 4, 3), format_number)
        for text, format_number in expected_formats.items()
    ] + edge_cases
    raw_df = make_df(spark, "app_inventory", [{"last_updated": row[0]} for row in rows])
    assert bag(
        quality.recover_dates(raw_df, "app_id", "last_updated").drop("record_id")
    ) == bag(rows)


def test_cleaning_accepts_additional_date_formats(spark):
    raw_df = make_df(
        spark, "connection_log", [DEFAULT_CONNECTION | {"last_reviewed": "03.04.2025"}]
    )
    assert cleaning.clean_connections(
        raw_df, MANUAL_ENTRY_FORMATS
    ).first().last_reviewed == date(2025, 4, 3)


def test_review_is_stale_after_180_days(spark):
    reviews_df = make_df(
        spark,
        "last_reviewed date",
        [(None,), *((TODAY - timedelta(age),) for age in (-1, 180, 181))],
    )
    result_df = cleaning.with_review_age(reviews_df, TODAY)
    assert collect_as_dict(result_df, "days_since_review", "is_stale") == {
        None: False,
        -1: False,
        180: False,
        181: True,
    }


def test_current_apps_keeps_latest_record_and_breaks_ties_ascending_nulls_last(spark):
    expected_record = DEFAULT_APP | {"app_name": "B", "region": "West"}
    rows = [
        DEFAULT_APP | {"app_name": "A", "last_updated": None},
        DEFAULT_APP | {"app_name": "A", "last_updated": "2025-12-31"},
        DEFAULT_APP | {"app_name": None},
        DEFAULT_APP | {"app_name": "a"},
        expected_record | {"region": None},
        expected_record,
        expected_record,
        DEFAULT_APP | {"app_id": "N/A"},
    ]
    current_df = cleaning.current_apps(
        cleaning.clean_apps(make_df(spark, "app_inventory", rows)), with_counts=True
    )
    assert current_df.select(
        "app_name", "region", "row_count", "versions"
    ).collect() == [("B", "West", 7, 6)]


def test_validation_routes_each_raw_row_to_exactly_one_output(spark):
    rows = [
        DEFAULT_CONNECTION | {"connection_status": " active "},
        DEFAULT_CONNECTION
        | {"connection_id": "C2", "last_reviewed": "N/A", "connection_status": None},
        DEFAULT_CONNECTION
        | {
            "connection_id": "C3",
            "app_id": "",
            "connection_status": "\t",
            "last_reviewed": "soon",
        },
        DEFAULT_CONNECTION | {"connection_id": "C4", "last_reviewed": "2026-03-10"},
    ]
    raw_df = make_df(spark, "connection_log", rows * 2)
    valid_df, invalid_df = quality.build_log_validation(TODAY).split(raw_df)
    assert collect_as_dict(invalid_df, "connection_id", "failed_checks") == {
        "C3": ["missing_id", "bad_status", "bad_date"],
        "C4": ["future_review"],
    }
    assert bag(valid_df) + bag(invalid_df.drop("failed_checks")) == bag(raw_df)
    assert valid_df.filter(col("connection_status") == " active ").count() == 2

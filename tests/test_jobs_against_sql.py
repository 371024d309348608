"""Tests that compare each job with an exact result against its reference SQL statement."""

import pytest

from accessgov.plans.catalog import BATCH_JOBS
from accessgov.plans.estate import Estate
from accessgov.plans.statements import load_statements
from tests.helpers import bag

STATEMENTS = load_statements()
JOBS = {
    "clean_apps": lambda spark, data_dir: Estate(spark, data_dir).apps,
    "clean_connections": lambda spark, data_dir: Estate(spark, data_dir).connections,
    **BATCH_JOBS,
}
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]
HTML_REPORT_JOBS = ("dashboard_report", "executive_summary")


def test_source_profile_covers_every_column_of_empty_sources(spark, empty_dir):
    stats_df = JOBS["source_profile"](spark, empty_dir).drop(
        "source_table", "column_name"
    )
    assert bag(stats_df) == {(0, 0, 0, 0, None, None, 0): 17}

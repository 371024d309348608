"""Tests for the end-to-end pipeline run from source files, restarts, and the CLI."""

import csv
import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
import yaml

from accessgov.cli import main
from accessgov.errors import GovernanceError
from accessgov.plans.audit import gap_undocumented
from accessgov.plans.statements import load_statements
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    make_arrow_table,
    write_tables,
)

FIRST = datetime(2026, 3, 2, 8)
SECOND = datetime(2026, 3, 9, 8)
STATEMENTS = load_statements()


@pytest.fixture
def sources(tmp_path):
    tables = generate_edge_case_tables()
    source_dir = tmp_path / "sources"
    source_dir.mkdir()
    for name in ("app_inventory", "connection_log"):
        with (source_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                sorted(tables[name][0]),
                lineterminator="\n",
                quoting=csv.QUOTE_ALL,
            )
            writer.writeheader()
            writer.writerows(tables[name])
    (source_dir / "iam_products.json").write_text(
        json.dumps({"iam_products": tables["iam_products"]}, indent=2)
    )
    rules = {}
    for rule in tables["remediation_rules"]:
        rules.setdefault(rule.pop("gap_type"), {})[rule.pop("risk_range")] = rule
    (source_dir / "policy.yaml").write_text(
        yaml.safe_dump({"remediation_rules": rules})
    )
    return source_dir


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_job_rejects_table_missing_required_column(spark, tmp_path):
    input_dir = write_tables(tmp_path, app_inventory=[DEFAULT_APP])
    pq.write_table(
        make_arrow_table("connection_log", [DEFAULT_CONNECTION]).drop(
            "connection_status"
        ),
        f"{input_dir}/connection_log.parquet",
    )
    with pytest.raises(
        GovernanceError, match="lacks the required columns connection_status"
    ):
        gap_undocumented(spark, input_dir)


def test_cli_reports_missing_source(spark, tmp_path, capsys):
    assert main(["job", "recurring_findings", "--input", str(tmp_path)], spark) == 1
    assert "remediation_tickets" in capsys.readouterr().err

"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from accessgov.scale import components, joins
from accessgov.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST transition on 2026-03-08. Results must not depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: no broadcast joins, salted keys and multi-chunk graphs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 4)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

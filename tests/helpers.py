"""Helpers for building small test tables and comparing results."""

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accessgov.sources.schemas import TABLE_SCHEMAS

# Valid synthetic application and connection records. Tests override individual fields.
DEFAULT_APP = {
    "app_id": "A1",
    "app_name": "Ledger",
    "owner": "ann@corp.example",
    "department": "Finance",
    "environment": "Production",
    "data_sensitivity": "LOW",
    "business_critical": "Yes",
    "last_updated": "2026-01-01",
}
DEFAULT_CONNECTION = {
    "connection_id": "C1",
    "app_id": "A1",
    "iam_product_id": "IAM001",
    "connection_status": "Active",
    "last_reviewed": "2026-03-01",
    "reviewed_by": "ann@corp.example",
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null.

    ``schema`` is a DDL string or the name of a source table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        # The offset moves exact ties, such as 0.5, off the rounding boundary.
        return round(value + 1.234e-10, 8)
    return tuple(value) if isinstance(value, list) else value


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the same columns, types and rows as a SQL query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert bag(actual) == bag(expected)
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def read_csv_records(export_dir: Path) -> list[dict[str, str]]:
    """Read the records of a CSV export in file name order, without using Spark."""
    records = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dictionary."""
    return dict(df.select(key, value).collect())

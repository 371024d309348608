"""Read source tables stored as Parquet, with one file or directory per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from accessgov.errors import SourceError
from accessgov.sources.filesystem import first_file_has_columns
from accessgov.sources.schemas import TABLE_SCHEMAS

MAX_CONFIG_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_strict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but raise ``SourceError`` if a declared column is missing."""
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not first_file_has_columns(df):
        # The missing columns may be partition columns. Checking costs another file listing and a Spark job.
        require_columns(path, spark.read.parquet(path).columns, df.columns)
    return df


def require_columns(
    source: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``SourceError`` for missing columns, which would otherwise be read as nulls and reported as gaps."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise SourceError(f"{source} lacks the required columns {', '.join(missing)}")


def collect_config_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a policy or registry table to the driver for building expressions. Fails above ``MAX_CONFIG_ROWS``."""
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise SourceError(f"there are more than {MAX_CONFIG_ROWS} {description}")
    return rows

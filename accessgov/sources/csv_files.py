"""Read and write RFC 4180 CSV with a header, preserving commas, quotes, backslashes, line breaks and whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat_ws,
    from_csv,
    inline,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from accessgov.sources.csv_records import has_unclosed_quote, read_records
from accessgov.sources.schemas import build_string_schema
from accessgov.sources.tables import require_columns
from accessgov.sources.workspace import get_overwrite_writer

# A Unicode noncharacter, used as a placeholder for options that cannot be disabled.
_SENTINEL_CHAR = "\uffff"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, the parser treats NUL as a second escape character and drops it from quoted values.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
}

# Holds the raw text of a record that has fewer or more fields than the header.
_CORRUPT_RECORD_COLUMN = "_odd_record"

# Keeps each exported file small enough for a single task to read back.
ROWS_PER_FILE = 1_000_000


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote. The scan runs in parallel and stops at the first match."""
    return not spark.read.text(path).filter(has_unclosed_quote(col("value"))).isEmpty()


def _fail_on_extra_fields(df: DataFrame, num_columns: int, label: str) -> DataFrame:
    """Fail on a value beyond the header's ``num_columns``, which means an unquoted comma has shifted the fields."""
    reparsed = from_csv(
        _CORRUPT_RECORD_COLUMN,
        build_string_schema([f"c{i}" for i in range(num_columns + 1)]),
        {"escape": '"'},
    )
    error_message = concat_ws(
        " ",
        lit("the record of"),
        label,
        lit("has more values than the header has names"),
    )
    return df.filter(
        assert_true(reparsed[f"c{num_columns}"].isNull(), error_message).isNull()
    )


def _parse_lines(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    return (
        spark.read.options(
            **_READ_OPTIONS,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            columnPruning=False,
        )
        .option("multiLine", False)
        .schema(
            StructType(
                [
                    StructField(name, StringType())
                    for name in (*header, _CORRUPT_RECORD_COLUMN)
                ]
            )
        )
        .csv(path)
    )


def _parse_records(
    records: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from complete records. Every file's header must have them at the same positions as ``header``."""
    schema = build_string_schema(
        [*(f"c{i}" for i in range(len(header))), _CORRUPT_RECORD_COLUMN]
    )
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    fields = {name: col(f"c{header.index(name)}") for name in columns}
    header_matches = array(*fields.values()) == lit(list(fields))
    header_check = when(header_matches, False).otherwise(
        raise_error("a header does not conform to that of the others")
    )
    return (
        # Parse inside a generator to block filter pushdown, which would parse each record again.
        records.select("is_header", inline(array(from_csv("text", schema, options))))
        .filter(when(col("is_header"), header_check).otherwise(True))
        .select(
            *(field.alias(name) for name, field in fields.items()),
            _CORRUPT_RECORD_COLUMN,
        )
    )


def read_source_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a CSV file or directory as strings, matching them by header name.

    Extra columns are ignored. A missing column fails immediately, as does a stray quote that would consume subsequent
    records. A record with too few fields is padded with nulls. One with too many fails the read, as does a file whose
    header differs from the others in its directory. LF and CRLF line endings may be mixed. Files are parsed the same
    way regardless of size, and in parallel even if they contain multiline values.
    """
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    require_columns(path, header, columns)
    if _has_multiline_values(spark, path):
        df = _parse_records(read_records(spark, path), header, columns)
    else:
        df = _parse_lines(spark, path, header)
    return _fail_on_extra_fields(df, len(header), label=columns[0]).select(*columns)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with the given schema, distinguishing empty strings from nulls."""
    # Spark reads a quoted empty string as null unless nullValue is set to something else.
    options = {
        **_READ_OPTIONS,
        "nullValue": _SENTINEL_CHAR,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
    }
    return spark.read.options(**options).schema(schema).csv(path)


def export_csv(
    df: DataFrame,
    path: str,
    partition_column: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write a DataFrame as CSV, overwriting any previous export, and return the data as read back.

    Sort order is preserved when the part files are read in name order. With ``partition_column``, each of its values
    gets its own directory and the column is omitted from the files. ``codec`` sets the compression, such as gzip.
    """
    writer = get_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    if partition_column:
        writer = writer.partitionBy(partition_column)
        df = df.drop(partition_column)
    writer.csv(path, compression=codec)
    return read_export(df.sparkSession, path, df.schema)

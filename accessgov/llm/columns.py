"""Column helpers that let operators handle arbitrary input schemas without column name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across runs and retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_row(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Reverse :func:`pack_row`, retaining ``keep_cols`` and replacing any original columns with the same names."""
    row_struct = col("row")
    for name in keep_cols:
        row_struct = row_struct.withField(name, col(name))
    return df.select(row_struct.alias("row")).select("row.*")

"""Parse review spreadsheets that arrive as complete CSV documents, each with its own header.

Spark's CSV reader applies one header to all of its input, so the sheets are parsed with regular expressions instead.
All quantifiers are possessive to prevent backtracking on long fields or malformed quoting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from accessgov.functions.literals import string_array_lit
from accessgov.functions.text import blank_to_null
from accessgov.sources.schemas import CONNECTION_COLUMNS, CONNECTION_IDS

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def _fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse sheets into one row per record. A fully rejected sheet yields one row with a null ``record_no``.

    Accepted records have a null ``reason`` and the connection log columns; rejected rows keep their ``raw_text``.
    """
    text = regexp_replace("body", r"\A\ufeff", "")
    split_df = sheets.withColumn(
        "records", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    ).withColumn("header", _fields(get("records", 0)))
    is_missing_ids = size(array_except(string_array_lit(CONNECTION_IDS), "header")) > 0
    sheet_error = when(col("header").isNull(), "empty_sheet").when(
        is_missing_ids, "missing_id_column"
    )
    validated_df = split_df.select(
        "sheet_id",
        "uploaded_at",
        sheet_error.alias("sheet_fault"),
        size("header").alias("width"),
        array(
            *(
                array_position("header", name).cast("int") - 1
                for name in CONNECTION_COLUMNS
            )
        ).alias("places"),
        when(sheet_error.isNull(), F.slice("records", 2, size("records")))
        .otherwise(array("body"))
        .alias("rest"),
    )
    # Split the fields inside the generator so that filter pushdown cannot cause them to be parsed again.
    parsed = transform(
        "rest",
        lambda record: struct(record.alias("record"), _fields(record).alias("fields")),
    )
    records_df = validated_df.select(
        "*", posexplode(parsed).alias("place", "cut")
    ).select("*", "cut.*")
    width_diff = size("fields") - col("width")
    reason = coalesce(
        "sheet_fault",
        when(width_diff > 0, "too_many_fields").when(width_diff < 0, "too_few_fields"),
    )
    return records_df.select(
        "sheet_id",
        "uploaded_at",
        when(col("sheet_fault").isNull(), col("place") + 1).alias("record_no"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("record")).alias("raw_text"),
        *(
            get("fields", col("places")[i]).alias(name)
            for i, name in enumerate(CONNECTION_COLUMNS)
        ),
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records as raw connection log rows, with null tokens converted to null."""
    value_cols = (blank_to_null(name).alias(name) for name in CONNECTION_COLUMNS)
    return parsed_df.filter(col("reason").isNull()).select(
        "sheet_id", "uploaded_at", "record_no", *value_cols
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected sheets and records that need correction."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "sheet_id", "record_no", "reason", "raw_text"
    )

"""Parse product registry documents: JSON objects with an ``iam_products`` array of products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    json_array_length,
    lit,
    ltrim,
    posexplode,
    when,
)

from accessgov.errors import SourceError
from accessgov.sources.schemas import TABLE_SCHEMAS

# Entries are first parsed as strings, so that a field of the wrong type invalidates neither its document nor its entry.
_ENVELOPE_SCHEMA = "iam_products array<string>, _unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def _is_single_json_value(body: Column) -> Column:
    """Return whether ``body`` is exactly one JSON value with no trailing content.

    Spark's parser stops after the first value, so the body is wrapped in two arrays. Both have the expected length
    only if nothing follows that value.
    """
    wrapped_length = json_array_length(concat(lit("["), body, lit("]")))
    padded_length = json_array_length(concat(lit("["), body, lit(",0]")))
    return wrapped_length.eqNullSafe(1) & padded_length.eqNullSafe(2)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each row's ``body``, adding either its ``entries`` as JSON strings or a rejection ``reason``."""
    body = col("body")
    envelope = from_json(body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    is_object = from_json(body, "_unreadable string", _STRICT_JSON_OPTIONS)[
        "_unreadable"
    ].isNull()
    reason = (
        when(body.isNull(), "no_body")
        .when(~(_is_single_json_value(body) & is_object), "not_a_json_object")
        .when(envelope["iam_products"].isNull(), "no_product_array")
    )
    return documents.withColumn("reason", reason).withColumn(
        "entries", when(col("reason").isNull(), envelope["iam_products"])
    )


def extract_product_entries(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the valid documents into one typed row per entry, with its 1-based position in ``entry_no``."""
    entries = parsed.select(*keep_cols, posexplode("entries").alias("place", "entry"))
    product = from_json("entry", TABLE_SCHEMAS["iam_products"]).alias("product")
    return entries.select(
        *keep_cols, (col("place") + 1).alias("entry_no"), product
    ).select(*keep_cols, "entry_no", "product.*")


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the rejected documents unmodified, with their rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop("entries")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the products from the registry file, failing fast on a malformed file or a product without an ID."""
    raw_df = spark.read.text(path, wholetext=True)
    parsed = parse_documents(raw_df.select(ltrim("value", lit("\ufeff")).alias("body")))
    has_missing_id = exists(
        "entries",
        lambda entry: from_json(entry, "product_id string")["product_id"].isNull(),
    )
    errors_df = parsed.select(
        coalesce("reason", when(has_missing_id, "product_without_id")).alias("fault")
    )
    document_count, error = errors_df.agg(count("*"), F.min("fault")).first()
    if error or not document_count:
        raise SourceError(f"{path} is no usable product registry: {error or 'no_body'}")
    return extract_product_entries(parsed).drop("entry_no")

"""Data quality checks and profiling for the manually maintained sources."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    struct,
    when,
)

from accessgov.functions import risk
from accessgov.functions.dates import (
    MANUAL_ENTRY_FORMATS,
    DateFormat,
    parse_date_with_format_no,
)
from accessgov.functions.numbers import total
from accessgov.functions.text import normalize_code, blank_to_null, strip
from accessgov.operators import cleaning
from accessgov.operators.mapping import count_connections
from accessgov.policy import ENVIRONMENTS, SENSITIVITIES, STATUSES, UNDOCUMENTED
from accessgov.scale.totals import union_and_sum


def compute_quality_counts(
    apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with source row counts, counts of values filled or flagged by cleaning, and the map size."""
    app_stats = apps.agg(
        count("*").alias("app_rows"),
        count_if(risk.is_ownerless()).alias("unknown_owners"),
    )
    product_stats = products.agg(count("*").alias("product_rows"))
    filled_count = count_if(col("connection_status") == UNDOCUMENTED).alias("filled")
    app_copies = apps.groupBy("app_id").agg(count("*").alias("copies"))
    log_stats = (
        count_connections(connections, (), filled_count)
        .join(app_copies, "app_id", "left")
        .agg(
            F.sum("map_rows").alias("connection_rows"),
            F.sum("filled").alias("undocumented"),
            F.sum("stale").alias("stale"),
            F.sum(col("map_rows") * coalesce("copies", lit(1))).alias("map_rows"),
            count("app_id").alias("mapped_apps"),
        )
    )
    row_count_columns = ("app_rows", "product_rows", "connection_rows")
    return union_and_sum([app_stats, product_stats, log_stats]).select(
        *row_count_columns, "unknown_owners", *log_stats.columns[1:]
    )


@dataclass(frozen=True)
class ValidationSuite:
    """Named failure conditions for one source, evaluated on cleaned rows. They may also use the raw ``date_text``."""

    clean: Callable[[DataFrame], DataFrame]
    date_column: str
    checks: Mapping[str, Column]

    def split(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the raw rows into valid and invalid DataFrames, adding ``failed_checks`` to the invalid rows."""
        with_raw = raw.withColumns(
            {"raw": struct(*raw.columns), "date_text": blank_to_null(self.date_column)}
        )
        failed_checks = concat_ws(
            ",", *(when(condition, name) for name, condition in self.checks.items())
        )
        checked = self.clean(with_raw).select(
            "raw.*", failed_checks.alias("failed_checks")
        )
        is_valid = col("failed_checks") == ""
        invalid_df = checked.filter(~is_valid).withColumn(
            "failed_checks", F.split("failed_checks", ",")
        )
        return checked.filter(is_valid).drop("failed_checks"), invalid_df

    def summarise(self, valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
        """Return one row per check with its checked and failed row counts."""
        row_counter = lit(1).alias("checked_rows")
        failure_flags = (
            array_contains("failed_checks", name).cast("int").alias(name)
            for name in self.checks
        )
        counts = union_and_sum(
            [
                valid_df.select(row_counter),
                invalid_df.select(row_counter, *failure_flags),
            ]
        )
        by_check = counts.unpivot(
            "checked_rows", list(self.checks), "check_name", "failed_rows"
        )
        return by_check.select("check_name", "checked_rows", "failed_rows")


def _is_null_or_not_in(value: Column, allowed: Sequence[str]) -> Column:
    return value.isNull() | ~value.isin(*allowed)


def _is_unparseable_date(date_column: str) -> Column:
    return col("date_text").isNotNull() & col(date_column).isNull()


def build_inventory_validation() -> ValidationSuite:
    """Build the validation suite for the application inventory."""
    checks = {
        "missing_id": col("app_id").isNull(),
        "bad_sensitivity": _is_null_or_not_in(col("data_sensitivity"), SENSITIVITIES),
        "bad_environment": _is_null_or_not_in(col("environment"), ENVIRONMENTS),
        "bad_critical_flag": _is_null_or_not_in(
            col("business_critical"), ("Yes", "No")
        ),
        "bad_date": _is_unparseable_date("last_updated"),
    }
    return ValidationSuite(cleaning.clean_apps, "last_updated", checks)


def build_log_validation(as_of: date) -> ValidationSuite:
    """Build the validation suite for the connection log as of the run date."""
    checks = {
        "missing_id": isnull("connection_id")
        | isnull("app_id")
        | isnull("iam_product_id"),
        "bad_status": _is_null_or_not_in(risk.normalized_status(), STATUSES),
        "bad_date": _is_unparseable_date("last_reviewed"),
        "future_review": col("last_reviewed") > lit(as_of),
    }
    return ValidationSuite(cleaning.clean_connections, "last_reviewed", checks)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each string column: blank, distinct and whitespace-padded counts, max length and most frequent value.

    All statistics are derived from one value frequency table, so the source is scanned once.
    """
    unpivoted = raw.unpivot([], raw.columns, "column_name", "value")
    occurrences = unpivoted.select(
        "column_name", blank_to_null("value").alias("value"), lit(1).alias("frequency")
    )
    # Ensures every column gets an output row even when the source is empty.
    column_names = raw.sparkSession.sql(
        "SELECT explode(:names) AS column_name", {"names": lit(raw.columns)}
    )
    value = col("value")
    frequency = col("frequency")
    most_frequent = F.min(when(value.isNotNull(), struct(-frequency, value, frequency)))
    return (
        union_and_sum([occurrences, column_names], by=["column_name", "value"])
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            total(when(value != strip(value), frequency)).alias("padded_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["frequency"], lit(0)).alias("top_count"),
        )
    )


def find_orphan_references(
    apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Find application and product ids that appear only in the log, with any known id they match once normalized."""

    def find_orphans(
        id_kind: str, foreign_key: str, reference_ids: DataFrame
    ) -> DataFrame:
        known_ids = reference_ids.dropna().distinct()
        usage_counts = (
            connections.dropna(subset=foreign_key)
            .groupBy(col(foreign_key).alias("unknown_id"))
            .agg(
                count("*").alias("connections"),
                count_if(risk.is_active()).alias("active_connections"),
            )
        )
        unmatched = usage_counts.join(
            known_ids.toDF("unknown_id"), "unknown_id", "left_anti"
        )
        with_likely_id = unmatched.join(
            known_ids.toDF("likely_id"),
            normalize_code("unknown_id") == col("likely_id"),
            "left",
        )
        return with_likely_id.select(lit(id_kind).alias("id_kind"), "*")

    app_orphans = find_orphans("app", "app_id", apps.select("app_id"))
    return app_orphans.unionByName(
        find_orphans("product", "iam_product_id", products.select("product_id"))
    )


def recover_dates(
    raw: DataFrame,
    id_column: str,
    date_column: str,
    formats: Sequence[DateFormat] = MANUAL_ENTRY_FORMATS,
) -> DataFrame:
    """Return each row's raw date string with the parsed date and the number of the matching format."""
    parsed = parse_date_with_format_no(col("stripped"), formats).alias("found")
    date_strings = raw.select(id_column, date_column, strip(date_column)).toDF(
        "record_id", "date_text", "stripped"
    )
    return date_strings.select("record_id", "date_text", parsed).select(
        "record_id", "date_text", "found.*"
    )

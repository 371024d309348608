"""Ingestion and data quality jobs for the manually maintained sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accessgov.operators import cleaning, feeds, quality
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate, output_path
from accessgov.scale.concurrency import parallel_map
from accessgov.scale.totals import union_all
from accessgov.sources import registry, sheets
from accessgov.sources.workspace import cached, save, save_all


def _union_with_source_table(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(lit(table).alias("source_table"), "*")
            for table, df in dfs_by_table.items()
        ]
    )


def current_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each application, with its row count and number of distinct versions.

    The inventory has no enforced primary key. Deduplication keeps the entire most recently updated row and breaks ties
    on the remaining columns, so the result does not depend on input order.
    """
    return cleaning.current_apps(Estate(spark, data_dir).apps, with_counts=True)


def current_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each connection, with its row count and number of distinct versions.

    The log has no enforced primary key. Deduplication keeps the entire most recently reviewed row and breaks ties on
    the remaining columns, so the result does not depend on input order.
    """
    return cleaning.current_connections(
        Estate(spark, data_dir).connections, with_counts=True
    )


def load_registry_drafts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all registry drafts into typed product entries, quarantining malformed drafts with the rejection reason.

    Returns one row per entry, numbered within its draft. A missing field or a non-integer review cycle becomes null
    without affecting the other fields.
    """
    parsed_drafts = registry.parse_documents(
        Estate(spark, data_dir).table("registry_drafts")
    )
    save(
        registry.get_rejected_documents(parsed_drafts),
        output_path(spark, output_dir, "registry_drafts/quarantine"),
    )
    return registry.extract_product_entries(parsed_drafts, "draft_id")


def load_review_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the records of all review spreadsheets, quarantining invalid sheets and records with the rejection reason.

    Columns are mapped from each sheet's own header, which must include the three id columns. A record is accepted if
    its field count matches the header. Records are numbered within their sheet so that the sender can locate them.
    """
    base_path = output_path(spark, output_dir, "review_sheets")
    with cached(
        sheets.parse_sheets(Estate(spark, data_dir).table("review_sheets"))
    ) as parsed_sheets:
        save(sheets.get_rejected_records(parsed_sheets), f"{base_path}/quarantine")
        return save(
            sheets.get_accepted_records(parsed_sheets).drop("uploaded_at"),
            f"{base_path}/records",
        )


def source_quality_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a single row of source and master map row counts, plus counts of values filled or flagged by cleaning.

    A sudden change in any count between runs suggests a broken export. If the map has more rows than the log, the
    inventory contains duplicate applications.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return quality.compute_quality_counts(
        snapshot.apps, snapshot.connections, snapshot.products
    )


def validate_sources(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the inventory and the log into valid and quarantined rows, and count the failures per check.

    The checks cover missing ids, values outside the allowed set, unparseable dates and future review dates. Rows are
    saved with their raw values, and each invalid row lists all the checks it failed.
    """
    base_path = output_path(spark, output_dir, "validation")
    validations = {
        "app_inventory": quality.build_inventory_validation(),
        "connection_log": quality.build_log_validation(as_of),
    }

    def validate_table(table: str) -> DataFrame:
        valid_df, invalid_df = validations[table].split(
            Estate(spark, data_dir).table(table)
        )
        saved_dfs = save_all(
            spark,
            {
                f"{base_path}/{table}/passing": valid_df,
                f"{base_path}/{table}/quarantine": invalid_df,
            },
        )
        return validations[table].summarise(*saved_dfs)

    return _union_with_source_table(
        dict(zip(validations, parallel_map(spark, validate_table, validations)))
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each inventory and log column for blanks, whitespace padding, cardinality and most frequent value.

    Returns one row per column, computed on the raw strings. Use it to see what needs cleaning and which keys are skewed.
    """
    tables = ("app_inventory", "connection_log")
    return _union_with_source_table(
        {
            table: quality.profile_columns(Estate(spark, data_dir).table(table))
            for table in tables
        }
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application and product ids that the log references but that are missing from the inventory or registry.

    These connections are not attributed to any department, or do not satisfy any requirement. ``likely_id`` is the
    known id, if any, that differs only in case and whitespace padding.
    """
    snapshot = Estate(spark, data_dir)
    return quality.find_orphan_references(
        snapshot.apps, snapshot.connections, snapshot.products
    )


def mixed_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date string in the inventory and the log using an ordered list of accepted formats.

    The audit itself accepts only year-month-day; this job shows which other values are recoverable, and with which
    format. Ambiguous dates are parsed day-first.
    """
    snapshot = Estate(spark, data_dir)
    columns_by_table = {
        "app_inventory": ("app_id", "last_updated"),
        "connection_log": ("connection_id", "last_reviewed"),
    }
    return _union_with_source_table(
        {
            table: quality.recover_dates(snapshot.table(table), *columns)
            for table, columns in columns_by_table.items()
        }
    )


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, redelivered, late and future-dated updates per feed, source system and day.

    The merges tolerate all of these, so a failing upstream system would otherwise go unnoticed. An update is late if
    it arrives more than an hour after its event time.
    """
    snapshot = Estate(spark, data_dir)
    tables = ("app_updates", "connection_updates")
    return _union_with_source_table(
        {
            table: feeds.compute_delivery_metrics(snapshot.table(table))
            for table in tables
        }
    )

"""Process the CDC feed of full connection records. Changes are applied by event time, never by arrival time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from accessgov.functions import risk
from accessgov.functions.dates import seconds_to_hours, seconds_between
from accessgov.operators.cleaning import clean_connections
from accessgov.policy import LOG_SOURCE
from accessgov.scale.sequences import build_state_periods
from accessgov.scale.totals import union_all
from accessgov.sources.workspace import materialize

DELETED = "DELETED"

# An update that takes longer than this to arrive is late.
MAX_DELIVERY_DELAY = timedelta(hours=1)


def is_upsert() -> Column:
    """Check whether an update is an upsert."""
    return col("change_type") == "UPSERT"


def is_from_system_of_record() -> Column:
    """Check whether an update comes from the system of record."""
    return col("source_system") == LOG_SOURCE


def is_valid_update(connection_id: Column) -> Column:
    """Check whether an update has a connection id and a supported change type."""
    return connection_id.isNotNull() & col("change_type").isin("UPSERT", "DELETE")


def get_log_records(feed: DataFrame) -> DataFrame:
    """Return the cleaned upserts from the system of record, including redeliveries and records without an id."""
    return clean_connections(feed.filter(is_from_system_of_record() & is_upsert()))


def get_valid_updates(feed: DataFrame) -> DataFrame:
    """Return the cleaned, valid updates from the system of record. Redeliveries are not deduplicated."""
    return clean_connections(feed.filter(is_from_system_of_record())).filter(
        is_valid_update(col("connection_id"))
    )


def version_key() -> Column:
    """Return the sort key for a connection's versions: change time, then update id."""
    return struct("changed_at", "last_update_id")


def get_latest_updates(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest valid update per connection: its ``fields``, :func:`version_key` columns and ``is_deleted``."""
    versioned_record = struct(
        "changed_at",
        col("update_id").alias("last_update_id"),
        (~is_upsert()).alias("is_deleted"),
        *fields,
    )
    latest = (
        get_valid_updates(feed)
        .groupBy("connection_id")
        .agg(F.max(versioned_record).alias("newest"))
    )
    return latest.select("connection_id", "newest.*")


def filter_newer_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Keep the latest updates that are newer than their connection's version in ``target``, or have none there."""
    applied_versions = target.filter(col("last_update_id").isNotNull()).select(
        "connection_id", version_key().alias("applied")
    )
    joined = updates.join(applied_versions, "connection_id", "left")
    return joined.filter(
        col("applied").isNull() | (version_key() > col("applied"))
    ).drop("applied")


def merge_feed_into_log(current_connections: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply all of the feed's upserts and deletes to the log, keeping only the columns of ``current_connections``."""
    updates = materialize(
        get_latest_updates(feed, current_connections.drop("connection_id").columns)
    )
    unchanged = current_connections.join(updates, "connection_id", "left_anti")
    return unchanged.unionByName(
        updates.filter(~col("is_deleted")).select(*unchanged.columns)
    )


def get_state_changes(feed: DataFrame) -> DataFrame:
    """Return the connection's ``state`` after each valid update: its normalized status, or ``DELETED``."""
    state = (
        when(is_upsert(), risk.normalized_status()).otherwise(DELETED).alias("state")
    )
    return get_valid_updates(feed).select(
        "connection_id", "changed_at", "update_id", "app_id", state
    )


def deduplicate_state_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one event per connection and ``valid_from``, keeping the one with the highest update id."""
    grouped = changes.groupBy("connection_id", col("changed_at").alias("valid_from"))
    latest = grouped.agg(max_by(struct(*columns), "update_id").alias("last"))
    return latest.select("connection_id", "valid_from", "last.*")


def build_status_history(current_connections: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 state history per connection, starting from its log row with a null ``valid_from``."""
    changes = deduplicate_state_changes(get_state_changes(feed), "state")
    changed_ids = changes.select("connection_id").distinct()
    initial_states = current_connections.select(
        "connection_id", risk.normalized_status().alias("state")
    )
    periods = build_state_periods(
        union_all(
            [changes, initial_states.join(changed_ids, "connection_id", "left_semi")]
        ),
        "connection_id",
    )
    # Most connections never change, so they can skip the sort.
    unchanged = initial_states.join(
        changed_ids, "connection_id", "left_anti"
    ).withColumn("version_no", lit(1))
    return union_all([periods, unchanged]).select(
        "connection_id", "version_no", "state", "valid_from", "valid_to"
    )


def compute_delivery_metrics(feed: DataFrame) -> DataFrame:
    """Count total, redelivered, late and early updates per source system and arrival date, for either feed.

    An early update, one that arrives before its change time, indicates clock skew.
    """
    lag_seconds = seconds_between("changed_at", "arrived_at")
    return (
        feed.groupBy("update_id", "source_system", "changed_at", "arrived_at")
        .count()
        .groupBy("source_system", to_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("updates"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if(lag_seconds > int(MAX_DELIVERY_DELAY.total_seconds())).alias(
                "late"
            ),
            count_if(lag_seconds < 0).alias("early"),
            seconds_to_hours(F.max(lag_seconds)).alias("max_lag_hours"),
        )
    )

"""Jobs that apply the update feeds to the inventory, connection log and master map according to the field rules."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accessgov.functions.dates import timestamp_lit
from accessgov.operators import feeds, reconciliation
from accessgov.operators.mapping import MAP_APP_FIELDS, MAP_CONNECTION_FIELDS
from accessgov.plans.estate import FEED_END_DATE, DEFAULT_RUN_DATE, Estate, output_path
from accessgov.sources import sheets
from accessgov.sources.workspace import materialize, save, create_scratch_folder
from accessgov.stores.connections import ConnectionStore, MapStore
from accessgov.stores.inventory import InventoryStore


def owner_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each application's owner, falling back to the connection log when the inventory has none.

    The log has no owner column, so the fallback is the most recent reviewer of any of the application's connections.
    ``owner_source`` records where each owner came from.
    """
    snapshot = Estate(spark, data_dir)
    return reconciliation.owner_fallback(
        snapshot.current_apps("owner"), snapshot.connections
    )


def scheduled_refresh_due(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the application fields that are due for scheduled reconfirmation.

    The field rules define the refresh interval, measured from the application's last update. An application with no
    last-updated date is always due.
    """
    snapshot = Estate(spark, data_dir)
    return reconciliation.find_fields_due_for_refresh(
        snapshot.current_apps("owner", "last_updated"), snapshot.field_rules, as_of
    )


def _log_conflicts(conflicts: DataFrame, base_path: str) -> DataFrame:
    conflict_log = save(conflicts, f"{base_path}/log")
    save(conflict_log.dropna(subset="due_date"), f"{base_path}/review_queue")
    return conflict_log


def app_field_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log incoming application values that conflict with the inventory, and queue those with a due date for review.

    Returns one row per update and field. Only a field's authoritative source can raise a conflict, and only if both
    values are non-null. The inventory value is kept; the field's rule determines who is notified and the due date.
    """
    snapshot = Estate(spark, data_dir)
    conflicts = reconciliation.find_app_conflicts(
        snapshot.current_apps(), snapshot.table("app_updates"), snapshot.field_rules
    )
    return _log_conflicts(
        conflicts, output_path(spark, output_dir, "app_field_conflicts")
    )


def connection_field_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log incoming values that conflict with the connection log, and queue those with a due date for review.

    Returns one row per update and field, covering status, review date and reviewer. ``kept_value`` is the connection
    log's value, unless the field's rule gives precedence to the more recent review date.
    """
    snapshot = Estate(spark, data_dir)
    connections = snapshot.current_connections(
        "connection_status", "last_reviewed", "reviewed_by"
    )
    conflicts = reconciliation.find_connection_conflicts(
        connections, snapshot.table("connection_updates"), snapshot.field_rules
    )
    return _log_conflicts(
        conflicts, output_path(spark, output_dir, "connection_field_conflicts")
    )


def latest_review_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each connection's latest review date across the log and the feed, and record every overwrite.

    A date can be filled in or advanced but never moved back, so an update with an older review date cannot make a
    connection stale again.
    """
    snapshot = Estate(spark, data_dir)
    base_path = output_path(spark, output_dir, "review_dates")
    connections = snapshot.current_connections("last_reviewed")
    merged = save(
        reconciliation.merge_latest_review_dates(
            connections, snapshot.table("connection_updates")
        ),
        f"{base_path}/merged",
    )
    overwrites = merged.filter("overwritten").select(
        "connection_id", "previous_review", "last_reviewed"
    )
    save(overwrites, f"{base_path}/overwrites")
    return merged


def merge_app_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the application feed into the stored inventory, inserting new applications and filling missing values.

    A missing field takes the earliest value from its authoritative source, or else from its fallback source. Existing
    values are never overwritten; conflicts are handled by ``app_field_conflicts``. The merge is idempotent and
    independent of batch order. Each run first loads any changes from the source inventory.
    """
    snapshot = Estate(spark, data_dir)
    store = InventoryStore(spark, output_path(spark, output_dir, "stores"))
    store.load(snapshot.current_apps())
    store.merge(snapshot.table("app_updates"), snapshot.field_rules)
    return store.read()


def _split_by_arrival_time(feed: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Partition the feed into equal arrival-time intervals in a single pass, and yield them earliest first."""
    min_arrival, max_arrival = feed.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    if min_arrival is None:
        return
    boundaries = (
        timestamp_lit(min_arrival + (max_arrival - min_arrival) * batch_index / batches)
        for batch_index in range(1, batches)
    )
    bucketed_feed = feed.withColumn(
        "span",
        sum(
            ((col("arrived_at") >= boundary).cast("int") for boundary in boundaries),
            lit(0),
        ),
    )
    staging_path = f"{create_scratch_folder(feed.sparkSession)}/spans"
    bucketed_feed.write.partitionBy("span").parquet(staging_path)
    staged_feed = feed.sparkSession.read.schema(bucketed_feed.schema).parquet(
        staging_path
    )
    for batch_index in range(max(batches, 1)):
        yield staged_feed.filter(col("span") == batch_index).drop("span")


def merge_connection_log(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the stored log, in batches by arrival time.

    The merge is last-write-wins by event time, so late and duplicate updates are safe. Only updates from the log's own
    source system are applied, and updates without a connection id are quarantined.
    """
    snapshot = Estate(spark, data_dir)
    store = ConnectionStore(spark, output_path(spark, output_dir, "stores"))
    store.load(snapshot.current_connections())
    for batch in _split_by_arrival_time(snapshot.table("connection_updates"), batches):
        store.merge(batch)
    return store.read()


def refresh_master_map(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    until: date = FEED_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored map from ``as_of`` to ``until``, applying the connection feed and aging reviews.

    This map has one row per connection. The result matches a full rebuild from the merged log, but only rows affected
    by the feed or by changes to the inventory, log or registry are written.
    """
    snapshot = Estate(spark, data_dir)
    apps = materialize(snapshot.current_apps(*MAP_APP_FIELDS))
    store = MapStore(
        spark, output_path(spark, output_dir, "stores"), apps, snapshot.products
    )
    store.load(snapshot.current_connections(*MAP_CONNECTION_FIELDS), as_of)
    store.refresh(snapshot.table("connection_updates"), until)
    return store.read()


def connection_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each connection's state history as an SCD Type 2 table, for point-in-time audit queries.

    A state is a connection status or ``DELETED``. A period that starts from the original log row has a null
    ``valid_from``, and the latest period has a null ``valid_to``. Periods are contiguous and do not overlap.
    """
    snapshot = Estate(spark, data_dir)
    history = feeds.build_status_history(
        snapshot.current_connections("connection_status"),
        snapshot.table("connection_updates"),
    )
    return save(history, output_path(spark, output_dir, "connection_status_history"))


def review_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each connection's latest spreadsheet record against the connection log.

    ``verdict`` is the first match among ``not_in_log``, ``other_link``, ``newer_review``, ``status_differs`` and
    ``nothing_new``. The log is the source of truth and is not modified.
    """
    snapshot = Estate(spark, data_dir)
    sheet_records = sheets.get_accepted_records(
        sheets.parse_sheets(snapshot.table("review_sheets"))
    )
    connections = snapshot.current_connections(
        "app_id", "iam_product_id", "connection_status", "last_reviewed"
    )
    return reconciliation.reconcile_sheets(sheet_records, connections)

"""Persistent stores for the connection log and the master map, both updated from the connection feed.

Each row records the version that last set it, and deleted connections are kept as tombstones. Late or duplicate
updates therefore cannot overwrite newer data or restore a deleted connection.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from accessgov.functions.text import blank_to_null
from accessgov.operators import feeds, mapping
from accessgov.operators.cleaning import with_review_age
from accessgov.scale.concurrency import parallel_map
from accessgov.scale.totals import union_all
from accessgov.sources.filesystem import Location
from accessgov.sources.schemas import (
    CONNECTION_FIELDS,
    TABLE_SCHEMAS,
    build_string_schema,
)
from accessgov.stores.tables import KeyedTable

_KEY = ["connection_id"]
_VERSION_COLUMNS = ("changed_at", "last_update_id", "is_deleted")
_VERSION_SCHEMA = "changed_at timestamp_ntz, last_update_id bigint, is_deleted boolean"


def _build_baseline_versions(
    current_connections: DataFrame, table: KeyedTable
) -> DataFrame:
    """Return the log rows as baseline versions. Stored versions that came from the feed take precedence."""
    from_feed = (
        table.read()
        .dropna(subset="last_update_id")
        .select(*current_connections.columns, *_VERSION_COLUMNS)
    )
    return union_all(
        [
            current_connections.join(from_feed, _KEY, "left_anti").withColumn(
                "is_deleted", lit(False)
            ),
            from_feed,
        ]
    )


def _filter_not_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_deleted")).drop("changed_at", "is_deleted")


def _changes(table: KeyedTable, feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest update for each connection in a raw feed, if it is newer than the stored version."""
    stored_df = table.read(among=feed.select(*_KEY))
    return feeds.filter_newer_updates(feeds.get_latest_updates(feed, fields), stored_df)


class ConnectionStore:
    """Stores the current ``fields`` of each connection. Updates without a connection ID go to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[str] = CONNECTION_FIELDS,
    ):
        self._fields = fields
        schema = f"{build_string_schema([*_KEY, *fields], last_reviewed='date')}, {_VERSION_SCHEMA}"
        self._table = KeyedTable(spark, f"{folder}/connections", schema, _KEY)
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            TABLE_SCHEMAS["connection_updates"],
            ["update_id"],
        )

    def load(self, current_connections: DataFrame) -> None:
        """Load the current connection log. After the initial load, only changed rows are written."""
        self._table.align(
            _build_baseline_versions(
                current_connections.select(*_KEY, *self._fields), self._table
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Apply raw updates as the next batch."""
        upserts = {
            self._table: _changes(self._table, feed, self._fields),
            self.quarantine: feed.filter(
                blank_to_null("connection_id").isNull()
            ).distinct(),
        }
        parallel_map(
            feed.sparkSession,
            lambda table: table.upsert(table.next_batch(), upserts[table]),
            upserts,
        )

    def read(self) -> DataFrame:
        """Return the non-deleted connections, each with its ``last_update_id``."""
        return _filter_not_deleted(self._table.read())

    def last_merge(self) -> DataFrame:
        """Return the last merge's changelog: after-images with ``sign`` 1 and before-images with ``sign`` -1."""
        batch = self._table.next_batch() - 1
        after = self._table.changes(range(batch, batch + 1)).drop("removed")
        before = self._table.read(before=batch, among=after.select(*_KEY))
        return _filter_not_deleted(
            union_all(
                [after.withColumn("sign", lit(1)), before.withColumn("sign", lit(-1))]
            )
        )


class MapStore:
    """Stores the master map, with one row per connection.

    Review age, staleness and risk class can change daily on any row. They are derived at read time from the stored
    run date, so that a refresh writes only the rows changed by the feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        current_apps: DataFrame,
        products: DataFrame,
    ):
        schema = f"{build_string_schema(mapping.ENRICHED_COLUMNS, last_reviewed='date')}, {_VERSION_SCHEMA}"
        self._table = KeyedTable(spark, f"{folder}/master_map", schema, _KEY)
        self._run_date = Location(spark, f"{folder}/master_map/_RUN_DATE")
        self._apps = current_apps
        self._products = products

    def load(self, current_connections: DataFrame, as_of: date) -> None:
        """Write the initial map for ``as_of``. Later loads write only rows affected by changes in the three sources."""
        if self._table.next_batch() == 0:
            self._run_date.write_text(as_of.isoformat())
        log_df = current_connections.select(*_KEY, *mapping.MAP_CONNECTION_FIELDS)
        self._table.align(self._enriched(_build_baseline_versions(log_df, self._table)))

    def refresh(self, feed: DataFrame, as_of: date) -> None:
        """Apply raw updates and set the run date to ``as_of``."""
        changes_df = _changes(self._table, feed, mapping.MAP_CONNECTION_FIELDS)
        self._table.upsert(self._table.next_batch(), self._enriched(changes_df))
        self._run_date.write_text(as_of.isoformat())

    def read(self) -> DataFrame:
        """Return the master map as of the stored run date."""
        df = with_review_age(
            _filter_not_deleted(self._table.read()),
            date.fromisoformat(self._run_date.read_text()),
        )
        return mapping.classify_risk(df).select(*mapping.MAP_COLUMNS)

    def _enriched(self, connections: DataFrame) -> DataFrame:
        return mapping.enrich_connections(
            connections, self._apps, self._products, costly=True
        )

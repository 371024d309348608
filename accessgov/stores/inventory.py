"""Persistent store for the application inventory, updated from the application feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from accessgov.operators.reconciliation import (
    CANDIDATE_SCHEMA,
    select_best_candidates,
    build_merged_inventory,
    extract_candidate_values,
)
from accessgov.policy import FieldRules
from accessgov.scale.totals import union_all
from accessgov.sources.schemas import APP_COLUMNS, APP_FIELDS, build_string_schema
from accessgov.stores.tables import KeyedTable

_SCHEMA = (
    f"app_id string, own struct<{build_string_schema(APP_COLUMNS[1:], last_updated='date')}>, "
    f"offers struct<{', '.join(f'{name} {CANDIDATE_SCHEMA}' for name in APP_FIELDS)}>, registered_on date"
)


class InventoryStore:
    """Stores one row per application: inventory values in ``own`` and the feed's best candidates in ``offers``.

    Storing them separately means that a better candidate still wins if it arrives late, candidates are retained until
    their application is registered, and a value that filled a blank is superseded once the inventory provides one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, f"{folder}/inventory", _SCHEMA, ["app_id"])

    def load(self, current_apps: DataFrame) -> None:
        """Load the current inventory. After the initial load, only changed rows are written."""
        inventory_df = current_apps.select(
            "app_id", struct(*APP_COLUMNS[1:]).alias("own")
        )
        candidates_df = self._table.read().drop("own").filter(isnotnull("offers"))
        self._table.align(
            select_best_candidates(union_all([inventory_df, candidates_df]))
        )

    def merge(self, feed: DataFrame, rules: FieldRules) -> None:
        """Merge candidate values from a raw feed, writing only the applications whose best candidates change."""
        stored_df = self._table.read(among=feed.select("app_id"))
        changed_df = select_best_candidates(
            union_all([stored_df, extract_candidate_values(feed, rules)])
        ).exceptAll(stored_df)
        self._table.upsert(self._table.next_batch(), changed_df)

    def last_merge(self) -> DataFrame:
        """Return the ``app_id`` of each application written by the last merge."""
        batch = self._table.next_batch() - 1
        return self._table.changes(range(batch, batch + 1)).select("app_id")

    def read(self) -> DataFrame:
        """Return the current inventory, with ``merge_result`` describing how the feed affected each row."""
        return build_merged_inventory(self._table.read())

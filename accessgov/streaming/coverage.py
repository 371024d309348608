"""Incrementally maintained connection counts and coverage per department."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from accessgov.functions import risk
from accessgov.functions.dates import time_bucket
from accessgov.functions.numbers import coverage_percent
from accessgov.operators import feeds
from accessgov.scale.key_sets import KeySet
from accessgov.scale.totals import union_and_sum, union_all
from accessgov.sources.workspace import materialize, materialize_all
from accessgov.stores.tables import KeyedTable
from accessgov.streaming.job import FeedJob

_SCHEMA = "department string, total_connections bigint, active_connections bigint, undocumented bigint, coverage_pct double"
# Records are versioned by change time (in microseconds) and update id. Connection log records have no version, so
# they sort before any feed record. A deleted connection is represented by a null app_id.
_RECORD_TYPES = {
    "connection_id": "string",
    "app_id": "string",
    "connection_status": "string",
    "changed": "bigint",
    "update_id": "bigint",
}
_RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_TYPES.items())


class DepartmentCoverage(FeedJob):
    """Recomputes all counts on startup, then applies each batch as an incremental delta.

    A restart therefore picks up changes to the inventory and the connection log. Each batch scans the stored records
    for its own connections and shuffles little else.
    """

    connection_fields = ("app_id", "connection_status")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        current_apps: DataFrame,
        current_connections: DataFrame,
    ):
        super().__init__(spark, job_dir)
        self._departments, self._log = materialize_all(
            current_apps, current_connections
        )
        self._fed = KeyedTable(
            spark, f"{job_dir}/connections", _RECORD_SCHEMA, ["connection_id"]
        )
        self._coverage = KeyedTable(
            spark, f"{job_dir}/coverage", _SCHEMA, ["department"]
        )
        self._count_everything()
        self._last_counted: int | None = max(self._fed.next_batch() - 1, 0)

    def events(self, *streams: DataFrame) -> DataFrame:
        """Convert the feed's valid updates to versioned connection records."""
        (feed,) = streams
        updates = feeds.get_valid_updates(feed).withColumns(
            {
                "app_id": when(feeds.is_upsert(), col("app_id")),
                "changed": time_bucket("changed_at", timedelta(microseconds=1)),
            }
        )
        return updates.select(*_RECORD_TYPES).dropna(subset="changed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(self._replacements(materialize(batch_df), batch_id))
        last_counted_id, self._last_counted = self._last_counted, None
        self._fed.upsert(batch_id, changes.select("new.*"))
        # A batch replayed after an interruption may already be counted, so apply deltas only for the next batch id.
        if last_counted_id == batch_id - 1:
            deltas = array(
                col("new").withField("sign", lit(1)),
                col("old").withField("sign", lit(-1)),
            )
            self._count(
                self._coverage.read().drop("coverage_pct"),
                changes.select(inline(deltas)),
            )
        else:
            self._count_everything()
        self._last_counted = batch_id

    def result(self) -> DataFrame:
        """Return the connection counts and coverage for each department."""
        return self._coverage.read()

    def _replacements(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return each ``new`` record that becomes current in this batch, with the ``old`` one it replaces, if any."""
        batch_keys = records.select("connection_id")
        record = struct("changed", "update_id", *self._log.columns)
        existing = union_all(
            [
                self._fed.read(before=batch_id, among=batch_keys),
                KeySet(batch_keys).kept_in(self._log),
            ]
        )
        versions = union_all(
            [existing.withColumn("old", record), records.withColumn("new", record)]
        )
        latest = versions.groupBy("connection_id").agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        return latest.filter(isnull("old") | (col("new") > col("old"))).select(
            "old", "new"
        )

    def _count_everything(self) -> None:
        feed_records = self._fed.read().select(*self._log.columns)
        current = self._log.join(
            feed_records, "connection_id", "left_anti"
        ).unionByName(feed_records)
        self._count(
            self._departments.select("department"), current.withColumn("sign", lit(1))
        )

    def _count(self, base_counts: DataFrame, signed_records: DataFrame) -> None:
        sign = col("sign")
        app_deltas = signed_records.groupBy("app_id").agg(
            F.sum(sign).alias("total_connections"),
            F.sum(when(risk.is_active(), sign)).alias("active_connections"),
            F.sum(when(risk.is_undocumented(), sign)).alias("undocumented"),
        )
        # Materialize so the planner sees how few applications a batch affects and avoids shuffling all the others.
        department_deltas = (
            materialize(app_deltas).join(self._departments, "app_id").drop("app_id")
        )
        counts = union_and_sum([base_counts, department_deltas], by=["department"])
        coverage = coverage_percent("active_connections", "total_connections")
        self._coverage.replace(
            self._coverage.next_batch(), counts.withColumn("coverage_pct", coverage)
        )

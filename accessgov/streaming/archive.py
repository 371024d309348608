"""Audit archive for the connection feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, to_date, when

from accessgov.functions.dates import seconds_between
from accessgov.functions.text import blank_to_null
from accessgov.operators import feeds
from accessgov.scale.concurrency import parallel_map
from accessgov.sources.schemas import TABLE_SCHEMAS
from accessgov.stores.tables import DailyTable
from accessgov.streaming.job import FeedJob, append_new_rows

_SCHEMA = f"{TABLE_SCHEMAS['connection_updates']}, lag_seconds bigint, disposition string, arrival_date date"


class UpdateArchive(FeedJob):
    """Writes each raw update exactly once to either ``archive`` or ``quarantine``, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = DailyTable(spark, f"{folder}/archive", _SCHEMA, "arrival_date")
        self.quarantine = DailyTable(
            spark, f"{folder}/quarantine", _SCHEMA, "arrival_date"
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        disposition = (
            when(~feeds.is_from_system_of_record(), "ignored_source")
            .when(~feeds.is_valid_update(blank_to_null("connection_id")), "invalid")
            .otherwise("accepted")
        )
        classified_df = batch_df.withColumns(
            {
                "lag_seconds": floor(seconds_between("changed_at", "arrived_at")).cast(
                    "bigint"
                ),
                "disposition": disposition,
                "arrival_date": to_date("arrived_at"),
            }
        )
        is_accepted = col("disposition") == "accepted"
        outputs = {
            self.archive: classified_df.filter(is_accepted),
            self.quarantine: classified_df.filter(~is_accepted),
        }
        parallel_map(
            self._spark,
            lambda table: append_new_rows(table, batch, outputs[table], "update_id"),
            outputs,
        )

    def result(self) -> DataFrame:
        """Return the disposition and arrival lag of each update."""
        updates_df = self.archive.read().unionByName(self.quarantine.read())
        connection_id = blank_to_null("connection_id").alias("connection_id")
        return updates_df.select(
            "update_id", connection_id, "arrival_date", "lag_seconds", "disposition"
        )

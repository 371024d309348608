"""Hourly counts of connection changes by risk class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from accessgov.functions import risk
from accessgov.functions.dates import hour_start
from accessgov.operators import feeds
from accessgov.operators.cleaning import with_review_age
from accessgov.scale.joins import skew_join
from accessgov.scale.totals import union_and_sum
from accessgov.sources.workspace import materialize
from accessgov.stores.tables import DailyTable, KeyedTable
from accessgov.streaming.job import FeedJob, append_new_rows

_KEY = ["hour_start", "risk_range"]
_RECORDS_SCHEMA = (
    "update_id bigint, app_id string, hour_start timestamp_ntz, level int, "
    "is_active boolean, is_stale boolean, day date"
)
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, risk_range string, updates bigint, not_active bigint, stale bigint"


class HourlyRisk(FeedJob):
    """Counts each record exactly once in its event-time hour, no matter how late it arrives."""

    def __init__(self, spark: SparkSession, job_dir: str, current_apps: DataFrame):
        super().__init__(spark, job_dir)
        self._counted = DailyTable(spark, f"{job_dir}/counted", _RECORDS_SCHEMA)
        self._hours = KeyedTable(spark, f"{job_dir}/hours", _HOURLY_COUNTS_SCHEMA, _KEY)
        self._levels = materialize(
            current_apps.select("app_id", risk.app_risk_level().alias("app_level"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day = to_date("changed_at")
        records = with_review_age(feeds.get_log_records(batch_df), day).select(
            "update_id",
            "app_id",
            hour_start("changed_at").alias("hour_start"),
            risk.connection_risk_level().alias("level"),
            risk.is_active().alias("is_active"),
            "is_stale",
            day.alias("day"),
        )
        new_records = append_new_rows(self._counted, batch_id, records, "update_id")
        batch_counts = materialize(
            skew_join(new_records, self._levels, "app_id")
            .groupBy(
                "hour_start", risk.risk_class("app_level", "level").alias("risk_range")
            )
            .agg(
                count("*").alias("updates"),
                count_if(~col("is_active")).alias("not_active"),
                count_if("is_stale").alias("stale"),
            )
        )
        stored_counts = self._hours.read(
            before=batch_id, among=batch_counts.select(*_KEY)
        )
        self._hours.upsert(
            batch_id, union_and_sum([stored_counts, batch_counts], by=_KEY)
        )

    def result(self) -> DataFrame:
        """Return the counts for each hour and risk class with at least one change."""
        return self._hours.read()

"""Alerts for connections that stay pending too long."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, to_date

from accessgov.functions.dates import interval_lit, timestamp_lit
from accessgov.operators import feeds
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import build_state_periods
from accessgov.sources.filesystem import Location
from accessgov.sources.workspace import materialize, materialize_all
from accessgov.stores.tables import DailyTable, KeyedTable
from accessgov.streaming.job import FeedJob, append_new_rows, get_min_date

PENDING_TIMEOUT = timedelta(days=7)
PENDING = "PENDING"

_KEY = ["connection_id", "pending_since"]
_CHANGES_SCHEMA = "connection_id string, changed_at timestamp_ntz, update_id bigint, app_id string, state string, day date"
_PENDING_PERIODS_SCHEMA = (
    "connection_id string, pending_since timestamp_ntz, app_id string, "
    "timeout_at timestamp_ntz, resolved_at timestamp_ntz"
)


def build_pending_periods(
    events: DataFrame, timeout: timedelta = PENDING_TIMEOUT
) -> DataFrame:
    """Build contiguous pending periods, given one ``state`` and ``app_id`` per connection and ``valid_from``."""
    return (
        build_state_periods(events, "connection_id")
        .filter(col("state") == PENDING)
        .select(
            "connection_id",
            col("valid_from").alias("pending_since"),
            "app_id",
            (col("valid_from") + interval_lit(timeout)).alias("timeout_at"),
            col("valid_to").alias("resolved_at"),
        )
    )


class PendingTimeouts(FeedJob):
    """Raises an alert for each pending period that has timed out according to ``clock``.

    A late update can split, merge or close periods. Each connection's periods are recomputed from its earliest change
    in the batch onward, using the period open at that time in place of the earlier history. Alerts that no longer
    apply are retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(spark, job_dir)
        self._changes = DailyTable(spark, f"{job_dir}/state_changes", _CHANGES_SCHEMA)
        self._spells = KeyedTable(
            spark,
            f"{job_dir}/spells",
            _PENDING_PERIODS_SCHEMA,
            _KEY,
            day=col("resolved_at"),
        )
        self._alerts = KeyedTable(
            spark, f"{job_dir}/alerts", _PENDING_PERIODS_SCHEMA, _KEY
        )
        self._last_tick = Location(spark, f"{job_dir}/_LAST_TICK")
        self._clock = clock

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = feeds.get_state_changes(batch_df).withColumn(
            "day", to_date("changed_at")
        )
        new_changes = append_new_rows(self._changes, batch_id, changes, "update_id")
        affected_connections = materialize(
            new_changes.groupBy("connection_id").agg(F.min("changed_at").alias("since"))
        )
        since = col("since")
        min_date = get_min_date(affected_connections, col("since"))

        stored_periods = self._spells.read(
            before=batch_id,
            among=affected_connections.select("connection_id"),
            since=min_date,
        )
        recent_changes = self._changes.read(
            batch_id + 1, [day for day in self._changes.days() if day >= min_date]
        )
        changes_to_replay = skew_join(
            recent_changes, affected_connections, "connection_id", "inner"
        ).filter(col("changed_at") >= since)
        affected_periods, events = materialize_all(
            skew_join(
                stored_periods, affected_connections, "connection_id", "inner"
            ).filter(coalesce("resolved_at", since) >= since),
            feeds.deduplicate_state_changes(changes_to_replay, "state", "app_id"),
        )
        ongoing_periods = affected_periods.filter(col("pending_since") < since).select(
            *_KEY, lit(PENDING), "app_id"
        )
        self._spells.upsert(
            batch_id,
            build_pending_periods(events.union(ongoing_periods)),
            withdrawn=affected_periods,
        )

    def pass_time(self) -> None:
        """Update alerts for the periods that changed or timed out since the last tick, even if no data arrived."""
        saved_batch_id, _, saved_time = (
            self._last_tick.read_text() if self._last_tick.exists() else ""
        ).partition(" ")
        last_tick = (
            datetime.fromisoformat(saved_time)
            if saved_time
            else datetime.min + PENDING_TIMEOUT
        )
        now = max(self._clock(), last_tick)
        next_batch_id = self._spells.next_batch()

        is_past_timeout = col("pending_since") < timestamp_lit(now - PENDING_TIMEOUT)
        changed_periods = self._spells.changes(
            range(max(int(saved_batch_id or 0), 1), next_batch_id)
        ).filter(is_past_timeout)
        expiring_periods = self._spells.read(
            next_batch_id, since=last_tick.date()
        ).filter(col("pending_since") >= timestamp_lit(last_tick - PENDING_TIMEOUT))
        is_timed_out = is_past_timeout & (
            isnull("resolved_at") | (col("resolved_at") > col("timeout_at"))
        )
        candidates = (
            changed_periods.filter(~col("removed"))
            .drop("removed")
            .unionByName(expiring_periods)
        )
        alerts = materialize(candidates.filter(is_timed_out).distinct())
        if not (alerts.isEmpty() and changed_periods.isEmpty()):
            self._alerts.upsert(
                self._alerts.next_batch(), alerts, withdrawn=changed_periods
            )
        self._last_tick.write_text(f"{next_batch_id} {now.isoformat()}")

    def result(self) -> DataFrame:
        """Return all alerts that have not been retracted."""
        return self._alerts.read()

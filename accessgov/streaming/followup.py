"""Track whether an application's connections are confirmed in time after it is proposed as highly sensitive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from accessgov.functions import risk
from accessgov.functions.dates import interval_lit, time_bucket
from accessgov.functions.numbers import total
from accessgov.functions.text import normalize_code
from accessgov.operators.feeds import get_log_records
from accessgov.policy import INVENTORY_SOURCE
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import with_running_aggregates
from accessgov.scale.totals import union_all
from accessgov.sources.workspace import materialize
from accessgov.stores.tables import DailyTable, KeyedTable
from accessgov.streaming.job import (
    FeedJob,
    append_new_rows,
    get_distinct_dates,
    get_min_date,
)

FOLLOWUP_WINDOW = timedelta(days=7)

_EVENT_COLUMNS = ("update_id", "app_id", "changed_at")
_CONFIRMATIONS_SCHEMA = (
    "update_id bigint, app_id string, changed_at timestamp_ntz, day date"
)
_PROPOSALS_SCHEMA = "update_id bigint, app_id string, raised_at timestamp_ntz, followups bigint, first_followup_at timestamp_ntz"


def count_followups(
    proposals: DataFrame, confirmations: DataFrame, window: timedelta = FOLLOWUP_WINDOW
) -> DataFrame:
    """For each proposal, count its application's confirmations between ``raised_at`` and ``raised_at + window``.

    Subtracts the running count of confirmations at the window start from that at the window end, which avoids a range
    join. On equal timestamps, a start (-1) sorts before the confirmations and an end (1) after them.
    """
    raised_at = col("raised_at")
    edge = col("edge")
    confirmation_counts = (
        confirmations.groupBy("app_id", col("changed_at").alias("at"))
        .count()
        .withColumn("edge", lit(0))
    )
    bounds = create_map(lit(-1), raised_at, lit(1), raised_at + interval_lit(window))
    edges = (
        proposals.select("app_id", raised_at)
        .distinct()
        .select("*", explode(bounds).alias("edge", "at"))
    )
    timeline = with_running_aggregates(
        union_all([confirmation_counts, edges]),
        ["app_id"],
        ["at", "edge"],
        time_bucket("at"),
        before={"so_far": (F.sum, col("count"))},
        after={"next_at": (F.min, when(edge == 0, col("at")))},
    )
    join_key = struct("app_id", raised_at).alias("start")
    followups = total(edge * col("so_far"))
    followup_counts = (
        timeline.filter(edge != 0)
        .groupBy(join_key)
        .agg(
            followups.alias("followups"),
            when(followups > 0, F.min("next_at")).alias("first_followup_at"),
        )
    )
    return skew_join(
        proposals.select("*", join_key), materialize(followup_counts), "start"
    ).drop("start")


class ReclassificationFollowup(FeedJob):
    """Matches proposals to confirmations, which may arrive in either order, by recounting the affected proposals.

    Each batch reads the proposals raised from one week before its earliest confirmation onward, and the confirmations
    in the week after each affected proposal.
    """

    feeds = ("app_updates", "connection_updates")

    def __init__(self, spark: SparkSession, job_dir: str, current_apps: DataFrame):
        super().__init__(spark, job_dir)
        self._confirmations = DailyTable(
            spark, f"{job_dir}/confirmations", _CONFIRMATIONS_SCHEMA
        )
        self._proposals = KeyedTable(
            spark,
            f"{job_dir}/proposals",
            _PROPOSALS_SCHEMA,
            ["update_id"],
            day=col("raised_at"),
        )
        is_high = col("data_sensitivity").eqNullSafe("HIGH")
        self._not_high = materialize(current_apps.filter(~is_high).select("app_id"))

    def events(self, *streams: DataFrame) -> DataFrame:
        """Union high-sensitivity proposals, flagged ``is_proposal``, with connection confirmations."""
        apps, connections = streams
        proposals = apps.filter(
            (col("source_system") == INVENTORY_SOURCE)
            & (normalize_code("data_sensitivity") == "HIGH")
        )
        confirmations = (
            get_log_records(connections)
            .filter(risk.is_active())
            .select(*_EVENT_COLUMNS, lit(False))
        )
        return proposals.select(*_EVENT_COLUMNS, lit(True).alias("is_proposal")).union(
            confirmations
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_confirmations = batch_df.filter(~col("is_proposal")).select(
            *_EVENT_COLUMNS, to_date("changed_at").alias("day")
        )
        new_confirmations = append_new_rows(
            self._confirmations, batch_id, batch_confirmations, "update_id"
        )
        lookback_start = col("changed_at") - interval_lit(FOLLOWUP_WINDOW)
        time_ranges = new_confirmations.groupBy("app_id").agg(
            F.min(lookback_start).alias("earliest"), F.max("changed_at").alias("latest")
        )
        stored_proposals = self._proposals.read(
            before=batch_id, since=get_min_date(new_confirmations, lookback_start)
        )
        matched_proposals = skew_join(
            stored_proposals, time_ranges, "app_id", "inner"
        ).filter(expr("raised_at BETWEEN earliest AND latest"))

        batch_proposals = batch_df.filter("is_proposal").select(
            "update_id", "app_id", col("changed_at").alias("raised_at")
        )
        new_proposals = skew_join(
            batch_proposals, self._not_high, "app_id", "left_semi"
        )
        affected_proposals = materialize(
            new_proposals.unionByName(
                matched_proposals.select(*batch_proposals.columns)
            ).distinct()
        )
        day_offsets = [timedelta(days) for days in range(FOLLOWUP_WINDOW.days + 1)]
        days = (
            day + offset
            for day in get_distinct_dates(affected_proposals, "raised_at")
            for offset in day_offsets
        )
        confirmations = self._confirmations.read(batch_id + 1, days)
        relevant_confirmations = skew_join(
            confirmations,
            affected_proposals.select("app_id").distinct(),
            "app_id",
            "left_semi",
        )
        self._proposals.upsert(
            batch_id, count_followups(affected_proposals, relevant_confirmations)
        )

    def result(self) -> DataFrame:
        """Return all proposals with their current follow-up counts."""
        return self._proposals.read()

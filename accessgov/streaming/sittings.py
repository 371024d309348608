"""Sessionize each reviewer's access reviews to reveal bulk approvals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit

from accessgov.functions.dates import interval_lit, time_bucket, week_start
from accessgov.functions.numbers import sum_columns
from accessgov.sources.workspace import materialize
from accessgov.stores.tables import DailyTable, KeyedTable
from accessgov.streaming.job import FeedJob, append_new_rows, get_min_date

SESSION_GAP = timedelta(minutes=30)

_REVIEWS_SCHEMA = "review_id bigint, reviewer string, completed_at timestamp_ntz, outcome string, accounts int, week date"
_SESSIONS_SCHEMA = (
    "reviewer string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "reviews bigint, approved bigint, accounts bigint"
)


def to_single_review_sessions(reviews: DataFrame) -> DataFrame:
    """Convert each review that has a reviewer into its own session. Expects deduplicated reviews."""
    return reviews.dropna(subset="reviewer").select(
        "reviewer",
        col("completed_at").alias("started_at"),
        col("completed_at").alias("ended_at"),
        lit(1).alias("reviews"),
        (col("outcome") == "APPROVED").cast("int").alias("approved"),
        "accounts",
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each reviewer's sessions that overlap or are at most ``max_gap`` apart.

    Sessions that start in the same ``max_gap``-sized time bucket always merge, so they are pre-aggregated. The window
    then processes one row per bucket, regardless of how many reviews a reviewer has.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_columns("reviews", "approved", "accounts"),
    )
    buckets = sessions.groupBy(
        "reviewer", time_bucket("started_at", max_gap).alias("slot")
    ).agg(*aggregations)
    window = Window.partitionBy("reviewer").orderBy("slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "begins", col("started_at") > previous_end + interval_lit(max_gap)
    )
    return (
        flagged.withColumn("sitting", count_if("begins").over(window))
        .groupBy("reviewer", "sitting")
        .agg(*aggregations)
        .drop("sitting")
    )


class ReviewSessions(FeedJob):
    """Merges each batch's new reviews into the adjacent stored sessions. A late review may bridge two sessions.

    Reviews can arrive weeks late and the history spans years, so both tables are partitioned by week.
    """

    feeds = ("access_reviews",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._counted = DailyTable(spark, f"{job_dir}/counted", _REVIEWS_SCHEMA, "week")
        week_end = date_add(week_start("ended_at"), 6)
        self._sittings = KeyedTable(
            spark,
            f"{job_dir}/sittings",
            _SESSIONS_SCHEMA,
            ["reviewer", "started_at"],
            day=week_end,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        week = week_start("completed_at")
        reviews = batch_df.select(
            "review_id",
            "reviewer",
            "completed_at",
            "outcome",
            "accounts",
            week.alias("week"),
        )
        new_sessions = to_single_review_sessions(
            append_new_rows(self._counted, batch_id, reviews, "review_id")
        )
        max_gap = interval_lit(SESSION_GAP)
        time_ranges = new_sessions.groupBy("reviewer").agg(
            (F.min("started_at") - max_gap).alias("earliest"),
            (F.max("ended_at") + max_gap).alias("latest"),
        )
        overlaps_range = (col("ended_at") >= col("earliest")) & (
            col("started_at") <= col("latest")
        )
        min_date = get_min_date(new_sessions, col("started_at") - max_gap)
        stored_sessions = self._sittings.read(
            before=batch_id, among=new_sessions.select("reviewer"), since=min_date
        )
        affected_sessions = materialize(
            stored_sessions.join(time_ranges, "reviewer")
            .filter(overlaps_range)
            .drop("earliest", "latest")
        )
        self._sittings.upsert(
            batch_id,
            merge_sessions(new_sessions.unionByName(affected_sessions)),
            withdrawn=affected_sessions,
        )

    def result(self) -> DataFrame:
        """Return all sessions, including each reviewer's latest, which may still be open."""
        return self._sittings.read()

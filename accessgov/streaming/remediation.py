"""Generate remediation queue entries in real time.

Only violations visible in a single record are detected here. Missing connections, missing owners and reviews that
go stale over time produce no event, so they are left to the batch job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, to_date

from accessgov.operators import feeds, gaps
from accessgov.operators.cleaning import with_review_age
from accessgov.operators.gaps import GAP_KEY
from accessgov.operators.remediation import QUEUE_SCHEMA, apply_rules, is_critical
from accessgov.policy import RemediationRules
from accessgov.scale.concurrency import run_in_parallel
from accessgov.sources.workspace import materialize
from accessgov.stores.tables import KeyedTable
from accessgov.streaming.job import FeedJob

_SCHEMA = f"{QUEUE_SCHEMA}, detected_at timestamp_ntz, update_id bigint"


class RemediationStream(FeedJob):
    """Maintains one ``queue`` entry per gap, built from its earliest record, and the critical entries in ``tickets``.

    The state store tracks each gap's earliest record, so a batch writes to both tables without reading either.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        current_apps: DataFrame,
        rules: RemediationRules,
    ):
        super().__init__(spark, job_dir)
        self.queue = KeyedTable(spark, f"{job_dir}/queue", _SCHEMA, GAP_KEY)
        self.tickets = KeyedTable(spark, f"{job_dir}/ticket_feed", _SCHEMA, GAP_KEY)
        self._facts = materialize(gaps.build_app_facts(current_apps))
        self._rules = rules

    def events(self, *streams: DataFrame) -> DataFrame:
        """Emit each gap's earliest violation so far, flagging whether it ``replaces`` one from a previous batch."""
        (feed,) = streams
        records = with_review_age(feeds.get_log_records(feed), to_date("arrived_at"))
        # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
        batch_timestamp = current_timestamp()
        group_keys = ["gap_type", "app_id", "value"]
        first_violations = (
            gaps.find_connection_violations(records)
            .withColumns({"detected_at": col("arrived_at"), "batch": batch_timestamp})
            .groupBy(*group_keys)
            .agg(
                F.min(struct("detected_at", "update_id", "level", "batch")).alias(
                    "first"
                ),
                (F.min("batch") != F.max("batch")).alias("replaces"),
            )
        )
        return first_violations.filter(col("first.batch") == batch_timestamp).select(
            *group_keys, "first.*", "replaces"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_gaps = gaps.with_gap_descriptions(
            gaps.with_violation_risk(batch_df, self._facts)
        )
        entries = materialize(
            apply_rules(enriched_gaps, self._rules, to_date("detected_at"))
        )
        # An out-of-order record replaces an existing entry, which may retract that entry's ticket.
        run_in_parallel(
            self._spark,
            lambda: self.queue.upsert(batch_id, entries),
            lambda: self.tickets.upsert(
                batch_id,
                entries.filter(is_critical()),
                withdrawn=entries.filter("replaces"),
            ),
        )

    def result(self) -> DataFrame:
        """Return the remediation queue, including each entry's detection time."""
        return self.queue.read().drop("update_id")

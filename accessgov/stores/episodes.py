"""Track finding episodes, each lasting from the run that first detects a finding to the run that no longer does."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from accessgov.operators.gaps import CONNECTION_GAP_TYPES, FINDING_KEY
from accessgov.scale.key_sets import KeySet
from accessgov.sources.schemas import build_string_schema
from accessgov.stores.tables import KeyedTable

_SLA_COLUMNS = ("risk_range", "priority", "deadline")
_COLUMNS = (*FINDING_KEY, "first_seen", "resolved_on", *_SLA_COLUMNS)


class EpisodeStore:
    """Stores one row per episode. Risk, priority and deadline are fixed when the episode is opened."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_string_schema(
            _COLUMNS, first_seen="date", resolved_on="date", deadline="date"
        )
        key = [*FINDING_KEY, "first_seen"]
        self._table = KeyedTable(
            spark, f"{folder}/episodes", schema, key, day=col("resolved_on")
        )

    def follow(
        self, findings: DataFrame, run_date: date, audited_ids: DataFrame | None = None
    ) -> None:
        """Open an episode for each new finding and resolve those no longer detected. This is idempotent.

        For a partial audit, ``audited_ids`` lists the audited applications and connections by ``id`` and
        ``is_connection``. ``findings`` must then cover only those entities; all other episodes are left unchanged.
        """
        finding_key = struct(*FINDING_KEY).alias("finding")
        open_df = self._table.read(since=date.max)
        if audited_ids is not None:
            is_connection = col("gap_type").isin(*CONNECTION_GAP_TYPES)
            entity_id = when(is_connection, col("subject")).otherwise(col("app_id"))
            open_df = KeySet(audited_ids).kept_in(
                open_df.withColumns({"id": entity_id, "is_connection": is_connection})
            )
        ongoing = open_df.select(
            finding_key, struct("first_seen", *_SLA_COLUMNS).alias("ongoing")
        )
        detected = findings.select(
            finding_key,
            struct(lit(run_date).alias("first_seen"), *_SLA_COLUMNS).alias("found"),
        )
        changed = ongoing.join(detected, "finding", "full").filter(
            isnull("ongoing") | isnull("found")
        )
        resolved_on = when(isnull("found"), run_date).alias("resolved_on")
        episodes = changed.select(
            "finding.*", inline(array(coalesce("ongoing", "found"))), resolved_on
        )
        self._table.upsert(self._table.next_batch(), episodes)

    def tally(self, run_date: date) -> DataFrame:
        """Return one row of episode counts for the latest run: ``open``, and ``opened`` and ``resolved`` that day."""
        return self._table.read(since=run_date).agg(
            count_if(isnull("resolved_on")).alias("open"),
            count_if(col("first_seen") == run_date).alias("opened"),
            count_if(col("resolved_on") == run_date).alias("resolved"),
        )

    def read(self, as_of: date) -> DataFrame:
        """Return all episodes, with ``is_overdue`` flagging those still open past their deadline."""
        return self._table.read().withColumn(
            "is_overdue", isnull("resolved_on") & (col("deadline") < as_of)
        )

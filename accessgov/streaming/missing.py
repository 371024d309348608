"""Track the periods in which an application had no connection to a required product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from accessgov.functions.dates import timestamp_lit, time_bucket
from accessgov.operators import feeds, gaps
from accessgov.operators.remediation import get_remediation_rule
from accessgov.policy import MISSING_CONNECTION, REQUIRED_PRODUCTS, RemediationRules
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import build_state_periods, with_running_aggregates
from accessgov.scale.totals import union_and_sum, union_all
from accessgov.sources.workspace import materialize, materialize_all, scratch_scope
from accessgov.stores.tables import KeyedTable
from accessgov.streaming.job import FeedJob

_PAIR_SCHEMA = "pair struct<app_id string, iam_product_id string>"
_LINKS_SCHEMA = f"connection_id string, valid_from timestamp_ntz, update_id bigint, {_PAIR_SCHEMA}, valid_to timestamp_ntz"
_PERIODS_SCHEMA = f"{_PAIR_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, risk_range string, priority string"
_MISSING, _CONNECTED = "missing", "connected"


def _required_pair_struct() -> Column:
    """Return the (application, product) struct, or null if no tier requires the product."""
    is_required = col("iam_product_id").isin(*set().union(*REQUIRED_PRODUCTS.values()))
    return when(is_required, struct("app_id", "iam_product_id")).alias("pair")


def build_link_history(versions: DataFrame) -> DataFrame:
    """Keep the latest update's ``pair`` per connection and ``valid_from``, valid until the connection's next update."""
    latest = versions.groupBy("connection_id", "valid_from").agg(
        F.max(struct("update_id", "pair")).alias("last")
    )
    deduplicated = materialize(latest.select("connection_id", "valid_from", "last.*"))
    valid_to_agg = {"valid_to": (F.min, col("valid_from"))}
    return with_running_aggregates(
        deduplicated,
        ["connection_id"],
        ["valid_from"],
        time_bucket("valid_from"),
        after=valid_to_agg,
    )


def compute_pair_states(pairs: DataFrame, links: DataFrame, start: Column) -> DataFrame:
    """Compute whether each ``pair`` is missing or connected at ``start`` and after each later link change.

    ``links`` must hold the links of these pairs that end no earlier than ``start``. A null ``start`` is unbounded.
    """
    deltas = [
        pairs.select("pair", start.alias("valid_from")),
        links.select(
            "pair",
            greatest("valid_from", start).alias("valid_from"),
            lit(1).alias("step"),
        ),
        links.dropna(subset="valid_to").select(
            "pair", col("valid_to").alias("valid_from"), lit(-1).alias("step")
        ),
    ]
    net_deltas = materialize(union_and_sum(deltas, by=["pair", "valid_from"]))
    running_counts = with_running_aggregates(
        net_deltas,
        ["pair"],
        ["valid_from"],
        time_bucket("valid_from"),
        {"held": (F.sum, col("step"))},
    )
    state = when(zeroifnull("held") + col("step") == 0, _MISSING).otherwise(_CONNECTED)
    return running_counts.select("pair", "valid_from", state.alias("state"))


class MissingConnections(FeedJob):
    """Stores each connection version as a link with a validity interval, and tracks the gaps between a pair's links.

    A full recompute on startup picks up changes to the sources. Each batch recomputes only the affected pairs, from
    its earliest change onward, and does not read links or periods that ended before that date.
    """

    connection_fields = ("app_id", "iam_product_id")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        apps: DataFrame,
        current_connections: DataFrame,
        rules: RemediationRules,
    ):
        super().__init__(spark, job_dir)
        valid_to = col("valid_to")
        self._links = KeyedTable(
            spark,
            f"{job_dir}/links",
            _LINKS_SCHEMA,
            ["connection_id", "valid_from"],
            day=valid_to,
        )
        self._periods = KeyedTable(
            spark,
            f"{job_dir}/periods",
            _PERIODS_SCHEMA,
            ["pair", "valid_from"],
            day=valid_to,
        )
        tiers = gaps.requirement_tiers(gaps.build_app_facts(apps)).withColumnRenamed(
            "tier", "risk_range"
        )
        gap_columns = {
            "iam_product_id": explode("required_products"),
            "gap_type": lit(MISSING_CONNECTION),
        }
        requirements = tiers.withColumns(gap_columns)
        self._needs = materialize(
            requirements.select(
                _required_pair_struct(),
                "risk_range",
                get_remediation_rule(rules)["priority"].alias("priority"),
            )
        )

        with scratch_scope():
            log_links = current_connections.select(
                "connection_id", _required_pair_struct()
            ).dropna()
            links = materialize(
                build_link_history(
                    union_all(
                        [log_links, self._links.read().dropna(subset="valid_from")]
                    )
                )
            )
            states = compute_pair_states(
                self._needs,
                links.dropna(subset="pair"),
                lit(None).cast("timestamp_ntz"),
            )
            self._periods.align(_build_missing_periods(states, self._needs))
            self._links.align(links)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pair = when(feeds.is_upsert(), _required_pair_struct()).alias("pair")
        updates = feeds.get_valid_updates(batch_df).withColumnRenamed(
            "changed_at", "valid_from"
        )
        versions = materialize(
            updates.select("connection_id", "valid_from", "update_id", pair)
        )
        (earliest,) = versions.agg(F.min("valid_from")).first()
        if earliest is None:
            return
        start = timestamp_lit(earliest)
        batch_keys = versions.select("connection_id").distinct()

        def read_unexpired(
            table: KeyedTable, keys: DataFrame | None = None
        ) -> DataFrame:
            return table.read(among=keys, since=earliest.date()).filter(
                coalesce("valid_to", start) >= start
            )

        stored_links = materialize(read_unexpired(self._links, batch_keys))
        links, pairs = materialize_all(
            build_link_history(union_all([versions, stored_links])),
            self._needs.join(
                union_all([versions, stored_links]).select("pair").distinct(),
                "pair",
                "left_semi",
            ),
        )
        unchanged_links = skew_join(
            read_unexpired(self._links), pairs, "pair", "left_semi"
        ).join(batch_keys, "connection_id", "left_anti")
        relevant_links, affected_periods = materialize_all(
            unchanged_links.unionByName(links.dropna(subset="pair")),
            read_unexpired(self._periods, pairs.select("pair")),
        )
        ongoing_periods = affected_periods.filter(
            isnull("valid_from") | (col("valid_from") < start)
        )
        states = compute_pair_states(pairs, relevant_links, start).union(
            ongoing_periods.select("pair", "valid_from", lit(_MISSING))
        )
        # Write periods before links for idempotency: a replayed batch either recomputes the same result or is a no-op.
        self._periods.upsert(
            self._periods.next_batch(),
            _build_missing_periods(states, pairs),
            withdrawn=affected_periods,
        )
        self._links.upsert(self._links.next_batch(), links)

    def result(self) -> DataFrame:
        """Return all periods. ``missing_since`` is null if one predates the feed, ``restored_at`` if it is open."""
        periods = self._periods.read().withColumnsRenamed(
            {"valid_from": "missing_since", "valid_to": "restored_at"}
        )
        return periods.select(
            "pair.*", "missing_since", "restored_at", "risk_range", "priority"
        )


def _build_missing_periods(states: DataFrame, requirements: DataFrame) -> DataFrame:
    periods = build_state_periods(materialize(states), "pair").filter(
        col("state") == _MISSING
    )
    return skew_join(periods, requirements, "pair", "inner", costly=True)

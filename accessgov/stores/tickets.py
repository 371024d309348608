"""Persistent copy of the service desk tickets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators.tickets import plan_sync_actions, build_ticket_upserts
from accessgov.sources.schemas import TABLE_SCHEMAS
from accessgov.sources.workspace import materialize
from accessgov.stores.tables import KeyedTable


class TicketStore:
    """Stores one row per ticket, open or closed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark,
            f"{folder}/tickets",
            TABLE_SCHEMAS["remediation_tickets"],
            ["ticket_id"],
        )

    def load(self, tickets: DataFrame) -> None:
        """Upsert new and changed service desk tickets. Tickets already stored as closed are never updated."""
        if (batch := self._table.next_batch()) == 0:
            self._table.replace(batch, tickets)
        else:
            stored_df = self.read()
            updates_df = tickets.join(
                stored_df.dropna(subset="closed_at"), "ticket_id", "left_anti"
            )
            self._table.upsert(
                batch,
                updates_df.select(*stored_df.columns).exceptAll(
                    stored_df.filter("closed_at IS NULL")
                ),
            )

    def sync(self, findings: DataFrame, now: datetime) -> DataFrame:
        """Create and close tickets to match the findings, and return the action taken for each."""
        tickets = self.read()
        actions = materialize(plan_sync_actions(findings, tickets))
        self._table.upsert(
            self._table.next_batch(), build_ticket_upserts(actions, tickets, now)
        )
        return actions.drop("risk_range")

    def read(self) -> DataFrame:
        """Return the current state of all tickets."""
        return self._table.read()

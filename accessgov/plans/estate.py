"""Source tables for one data directory, and the intermediate DataFrames shared across jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators import (
    cleaning,
    departments,
    feeds,
    gaps,
    reconciliation,
    remediation,
)
from accessgov.policy import FieldRules, RemediationRules
from accessgov.sources.folder import SourceFolder
from accessgov.sources.workspace import materialize, create_scratch_folder

# Default dates: the export date, and the end date of the update feeds that follow the export.
DEFAULT_RUN_DATE = date(2026, 3, 9)
FEED_END_DATE = date(2026, 4, 6)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the named output, under ``output_dir`` or else a scratch directory."""
    return f"{output_dir or create_scratch_folder(spark)}/{name}"


class Estate:
    """Snapshot of the applications, products and connections in ``data_dir`` on the ``as_of`` date."""

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
    ):
        self._sources = SourceFolder(spark, data_dir)
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        """Return a raw source table."""
        return self._sources.table(name)

    @cached_property
    def apps(self) -> DataFrame:
        """The cleaned application inventory, including duplicates."""
        return cleaning.clean_apps(self.table("app_inventory"))

    @cached_property
    def connections(self) -> DataFrame:
        """The cleaned connection log with review ages, including duplicates."""
        return cleaning.with_review_age(
            cleaning.clean_connections(self.table("connection_log")), self.as_of
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product registry."""
        return self.table("iam_products")

    @cached_property
    def rules(self) -> RemediationRules:
        """The remediation deadline rules."""
        return self._sources.remediation_rules()

    @cached_property
    def field_rules(self) -> FieldRules:
        """The ownership rules for each field."""
        return self._sources.field_rules()

    @cached_property
    def per_app(self) -> DataFrame:
        """Connection counts and connected required products, aggregated per application."""
        return gaps.per_application(self.connections)

    @cached_property
    def by_department(self) -> DataFrame:
        """All counts, aggregated per department."""
        return departments.aggregate_by_department(self.apps, self.per_app)

    def current_apps(self, *fields: str) -> DataFrame:
        """Return one record per application. Pass ``fields`` to select only those and the id, which is cheaper."""
        return cleaning.current_apps(self.apps, *fields)

    def current_connections(self, *fields: str) -> DataFrame:
        """Return one record per connection, without review ages. Pass ``fields`` to select only those and the id."""
        return cleaning.current_connections(self.connections, *fields)

    def gaps(self, *app_fields: str) -> DataFrame:
        """Return all gaps, enriched with ``app_fields`` from each application's current record."""
        return gaps.find_gaps(
            gaps.build_app_facts(self.apps, *app_fields), self.connections
        )

    def queue(self, *app_fields: str) -> DataFrame:
        """Return the unsorted remediation queue, enriched with ``app_fields`` from each application's current record."""
        return remediation.apply_rules(self.gaps(*app_fields), self.rules, self.as_of)

    def findings(self) -> DataFrame:
        """Return all findings with the remediation rules applied."""
        raw_findings = gaps.collect_findings(
            gaps.build_app_facts(self.apps), self.connections
        )
        return remediation.apply_rules(raw_findings, self.rules, self.as_of)

    def logs_around_feed(self, until: date) -> tuple[DataFrame, DataFrame]:
        """Return the current connections before and after merging the entire connection feed.

        Review ages are computed at ``as_of`` for the first DataFrame and at ``until`` for the second.
        """
        base_log = materialize(
            self.current_connections(
                "app_id", "iam_product_id", "connection_status", "last_reviewed"
            )
        )
        merged_log = feeds.merge_feed_into_log(
            base_log, self.table("connection_updates")
        )
        return cleaning.with_review_age(base_log, self.as_of), cleaning.with_review_age(
            merged_log, until
        )

    def conflicts(self) -> DataFrame:
        """Return the field conflicts from the application and connection feeds."""
        connections = self.current_connections(
            "app_id", "connection_status", "last_reviewed", "reviewed_by"
        )
        updates = self.table("app_updates"), self.table("connection_updates")
        return reconciliation.find_all_conflicts(
            self.current_apps(), connections, *updates, self.field_rules
        )

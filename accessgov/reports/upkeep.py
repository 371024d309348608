"""The dashboard's field maintenance section, rendered as a standalone HTML page."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accessgov.reports import pages
from accessgov.sources.filesystem import Location
from accessgov.sources.tables import MAX_CONFIG_ROWS, collect_config_rows

_COLUMNS = {
    "Field": "field_name",
    "Kept by": "authoritative_source",
    "Reconfirmed after days": "schedule_days",
    "On a conflict": "conflict_resolution",
    "Who is told": "escalation",
    "Days to settle": "sla_days",
    "Due for reconfirming": "refresh_due",
    "Conflicts": "conflicts",
    "Disputed records": "disputed_records",
    "Overdue conflicts": "overdue_conflicts",
}


def publish_maintenance_report(path: str, as_of: date, summary_df: DataFrame) -> None:
    """Write the output of ``summarize_field_maintenance`` as a single HTML file, with one table per update mode."""
    cells = {heading: pages.text(column) for heading, column in _COLUMNS.items()}
    sections = []
    for (mode,) in collect_config_rows(
        summary_df.select("update_mode").distinct().orderBy("update_mode"),
        "modes of update",
    ):
        table = pages.Table(
            summary_df.filter(col("update_mode").eqNullSafe(mode)),
            ["field_name"],
            cells,
        )
        sections.append(
            pages.short_table(
                f"{(mode or 'other').capitalize()} updates", table, MAX_CONFIG_ROWS
            )
        )
    Location(summary_df.sparkSession, path).write_text(
        pages.document(f"Maintenance of the fields, {as_of}", sections)
    )

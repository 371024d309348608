"""Standardise the two hand-kept sources, and reduce them to one record per id."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from accessgov.functions.dates import ISO_FORMAT, DateFormat, parse_date
from accessgov.functions.ordering import latest_row_agg
from accessgov.functions.text import normalize_code, blank_to_null, strip
from accessgov.policy import STALE_AFTER_DAYS, UNDOCUMENTED, UNKNOWN
from accessgov.sources.schemas import APP_COLUMNS, APP_FIELDS, CONNECTION_COLUMNS

APP_DEFAULTS = {"owner": UNKNOWN, "department": UNKNOWN, "business_critical": "No"}


def _normalized_app_columns() -> dict[str, Column]:
    values = {name: blank_to_null(name) for name in ("app_id", *APP_FIELDS)}
    return values | {"data_sensitivity": normalize_code(values["data_sensitivity"])}


def clean_app_updates(raw: DataFrame) -> DataFrame:
    """Standardise proposed values as the inventory's are, but leave blanks blank: they mean "not supplied"."""
    return raw.withColumns(_normalized_app_columns())


def clean_apps(
    raw: DataFrame, date_formats: Sequence[DateFormat] = (ISO_FORMAT,)
) -> DataFrame:
    """Make blanks null, fill the defaults, standardise the sensitivity and read the date. No row is dropped."""
    values = _normalized_app_columns()
    values |= {
        name: coalesce(values[name], lit(default))
        for name, default in APP_DEFAULTS.items()
    }
    return raw.withColumns(
        values | {"last_updated": parse_date(col("last_updated"), date_formats)}
    )


def clean_connections(
    raw: DataFrame, date_formats: Sequence[DateFormat] = (ISO_FORMAT,)
) -> DataFrame:
    """Make blanks null, fill the defaults and read the date. Rows and any further columns are kept.

    A status of only white space is not a missing one: it becomes the empty text.
    """
    values = {name: blank_to_null(name) for name in CONNECTION_COLUMNS}
    return raw.withColumns(
        values
        | {
            "connection_status": coalesce(
                strip(values["connection_status"]), lit(UNDOCUMENTED)
            ),
            "last_reviewed": parse_date(col("last_reviewed"), date_formats),
            "reviewed_by": coalesce(values["reviewed_by"], lit(UNKNOWN)),
        }
    )


def with_review_age(
    connections: DataFrame, as_of: date | Column, stale_after: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Set ``days_since_review`` and ``is_stale`` for a run date. A connection without a review date is not stale."""
    age = datediff(lit(as_of), "last_reviewed")
    return connections.withColumns(
        {"days_since_review": age, "is_stale": coalesce(age > stale_after, lit(False))}
    )


def current_apps(apps: DataFrame, *fields: str, with_counts: bool = False) -> DataFrame:
    """The most recently updated row of each application: all of it, or its id and the named ``fields``.

    ``with_counts`` adds ``row_count`` and ``versions``: how many rows, and how many different ones, the id has.
    """
    return _get_latest_per_id(apps, APP_COLUMNS, "last_updated", fields, with_counts)


def current_connections(
    connections: DataFrame, *fields: str, with_counts: bool = False
) -> DataFrame:
    """The most recently reviewed row of each connection, with the same options as :func:`current_apps`."""
    return _get_latest_per_id(
        connections, CONNECTION_COLUMNS, "last_reviewed", fields, with_counts
    )


def _get_latest_per_id(
    rows: DataFrame,
    columns: Sequence[str],
    date_column: str,
    fields: Sequence[str],
    with_counts: bool,
) -> DataFrame:
    """Ties go by the other columns in order. As an aggregate, it reduces an id's rows before they are shuffled."""
    key, *values = columns
    fields = fields or values
    rows = rows.filter(col(key).isNotNull())
    counts = {}
    if with_counts:
        rows = rows.groupBy(*columns).count()
        counts = {"row_count": F.sum("count"), "versions": F.count("*")}
    winner = latest_row_agg(
        date_column, [name for name in values if name != date_column], fields
    )
    chosen = rows.groupBy(key).agg(
        winner.alias("winner"), *(count.alias(name) for name, count in counts.items())
    )
    return chosen.select(key, *(f"winner.{name}" for name in fields), *counts)

"""Column expressions for totals and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    try_divide,
)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def percent(numerator_col: str, denominator_col: str) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return try_divide(col(numerator_col) * 100.0, col(denominator_col))


def coverage_percent(active_col: str, connections_col: str) -> Column:
    """Return the percentage of active connections to one decimal place, or 0 if there are no connections.

    Ratings depend on this value, so the arithmetic must not change: the scaled double is rounded half to even.
    ``round`` and ``bround`` use the decimal representation and would differ for ratios such as 1/16 and 17/2000.
    """
    return rint(col(active_col) / greatest(connections_col, lit(1)) * 100 * 10) / 10

"""Column expressions for custom sort orders and for selecting the latest row per group."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


def sort_index(col_name: str, values: Sequence[str]) -> Column:
    """Return the 0-based index of the column's value in ``values``, or ``len(values)`` if it is not listed."""
    cases = " ".join(
        f"WHEN '{value}' THEN {index}" for index, value in enumerate(values)
    )
    return expr(f"CASE `{col_name}` {cases} ELSE {len(values)} END")


def latest_row_agg(
    date_col: str, tie_breakers: Sequence[str], output_cols: Collection[str]
) -> Column:
    """Return an aggregate that selects the first row by date descending, then tie-breakers ascending, nulls last.

    The result struct contains the date and ``output_cols``. Tie-breakers after the last output column cannot affect
    the result, so they are pruned and never read or shuffled.
    """
    sort_cols = [
        name
        for i, name in enumerate(tie_breakers)
        if set(tie_breakers[i:]) & set(output_cols)
    ]
    if not sort_cols:
        return struct(F.max(date_col).alias(date_col))
    tie_break_sql = ", ".join(f"`{name}` IS NULL, `{name}`" for name in sort_cols)
    return expr(
        f"min(struct(`{date_col}` IS NULL, -unix_date(`{date_col}`), {tie_break_sql}, `{date_col}`))"
    )

"""Combine counts from several tables with a union and an aggregation instead of a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from accessgov.functions.numbers import sum_columns


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union DataFrames, group on ``by`` and sum all other columns, treating missing values as 0.

    Without ``by``, the result has exactly one row.
    """
    unioned = union_all(dfs)
    return unioned.groupBy(*by).agg(
        *sum_columns(*(name for name in unioned.columns if name not in by))
    )

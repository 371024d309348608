"""Ordered computations over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from accessgov.functions.dates import time_bucket
from accessgov.functions.literals import typed_lit
from accessgov.sources.workspace import materialize

# An aggregate function that can merge its own partial results (``F.sum``, ``F.min`` or ``F.max``), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key that come strictly ``before`` or ``after`` each row.

    A window partitioned by key would send all of a key's rows to one task. Instead, they are split by ``bucket``,
    which must be non-decreasing along ``order_by``. The per-key window only sees one total per bucket; its result is
    prepended to each bucket as a carry-in row, and a per-bucket window computes the final values. The input is scanned
    twice, so materialize it first if it is expensive to compute.
    """
    before, after = before or {}, after or {}
    aggs = {**before, **after}

    def apply_windows(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        forward = window.orderBy("_own", *order_cols)
        backward = window.orderBy("_own", *map(desc, order_cols))
        return input_df.withColumns(
            {
                name: agg_fn(name).over(forward if name in before else backward)
                for name, (agg_fn, _) in aggs.items()
            }
        )

    bucket_keys = [*keys, "_period"]
    bucketed_df = df.withColumns(
        {
            "_own": lit(True),
            "_period": bucket,
            **{name: agg[1] for name, agg in aggs.items()},
        }
    )
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    carry_df = apply_windows(
        bucket_totals.withColumn("_own", lit(False)), keys, ["_period"]
    )
    carry_df = carry_df.dropna(how="all", subset=list(aggs))
    result_df = apply_windows(
        bucketed_df.unionByName(carry_df, allowMissingColumns=True),
        bucket_keys,
        order_by,
    )
    return result_df.filter("_own").drop("_own", "_period")


def build_state_periods(events: DataFrame, key: str) -> DataFrame:
    """Collapse each key's ``state`` events into validity periods of unchanged state (SCD Type 2).

    ``events`` has one row per key and ``valid_from``; a null timestamp sorts first. Each period keeps the columns of
    its first event and gains a 1-based ``version_no`` and ``valid_to``, which is null for the last period.
    """
    window_args = ([key], ["valid_from"], time_bucket("valid_from"))
    lagged = with_running_aggregates(
        events,
        *window_args,
        before={"previous": (F.max, struct("valid_from", "state"))}
    )
    changes = materialize(
        lagged.filter(~col("previous.state").eqNullSafe(col("state"))).drop("previous")
    )
    periods = with_running_aggregates(
        changes,
        *window_args,
        before={"version_no": (F.sum, lit(1))},
        after={"valid_to": (F.min, col("valid_from"))}
    )
    return periods.withColumn(
        "version_no", (coalesce("version_no", lit(0)) + 1).cast("int")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, step: float
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, ranking them in buckets of width ``step``.

    Spark's built-in ``median`` holds all distinct values of a group in the memory of one task.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    count_sum = (F.sum, col("count"))
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        floor(col(value_col) / step),
        {"below": count_sum},
        {"above": count_sum},
    )
    imbalance = F.abs(coalesce("below", lit(0)) - coalesce("above", lit(0)))
    return (
        ranked.filter(imbalance <= col("count"))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies this limit before the shuffle, so a group's task gets at most ``k`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1. Each task keeps its local top ``k``; the window sees ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order. Only one row per partition is collected to the driver."""
    # These IDs are consecutive within a partition, so one offset per partition converts them to row numbers.
    position_cols = {
        "_part": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = typed_lit(offsets, "array<bigint>")[col("_part")]
    return sorted_df.withColumn(output_col, col("_id") + offset).drop(*position_cols)

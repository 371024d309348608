"""Metrics computed from sketches and histograms, whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from accessgov.functions.dates import week_start
from accessgov.functions.numbers import sum_columns
from accessgov.functions.text import normalize_email, is_real_email
from accessgov.operators.mapping import RISK_COUNTS, compute_map_counts
from accessgov.operators.metrics import by_risk_class
from accessgov.policy import UNKNOWN
from accessgov.scale.totals import union_all

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_LG_CONFIG_K = 14

# With this many counters a frequency is overestimated by less than 0.04% of all rows.
_MAX_TRACKED_REVIEWERS = 10_000
_SKETCH_GROUPS = 512

AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def _hll_sketch(column: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K)


def estimate_product_reach(connections: DataFrame) -> DataFrame:
    """Return the connection count and approximate distinct application and reviewer counts per logged product id."""
    return (
        connections.dropna(subset="iam_product_id")
        .groupBy("iam_product_id")
        .agg(
            count("*").alias("connections"),
            hll_sketch_estimate(_hll_sketch(col("app_id"))).alias("approx_apps"),
            hll_sketch_estimate(_hll_sketch(nullif("reviewed_by", lit(UNKNOWN)))).alias(
                "approx_reviewers"
            ),
        )
    )


def compute_review_age_quantiles(apps: DataFrame, connections: DataFrame) -> DataFrame:
    """Compute review age quantiles per department and risk class.

    Ages are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    age_column = "days_since_review"
    counts = compute_map_counts(
        apps, connections.dropna(subset=age_column), ["department"], [age_column]
    )
    histogram = by_risk_class(
        counts.groupBy("department", age_column).agg(*sum_columns(*RISK_COUNTS)),
        "department",
        age_column,
    )
    window = Window.partitionBy("department", "risk_range")
    cumulative_share = F.sum("connections").over(window.orderBy(age_column)) / F.sum(
        "connections"
    ).over(window)
    quantiles = (
        F.min(when(col("reached") >= q, col(age_column))).alias(name)
        for name, q in AGE_QUANTILES.items()
    )
    return (
        histogram.filter(col("connections") > 0)
        .withColumn("reached", cumulative_share)
        .groupBy("department", "risk_range")
        .agg(*sum_columns("connections"), *quantiles)
    )


def find_frequent_reviewers(
    connections: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all reviewers with at least ``min_share`` of the reviewed connections, and possibly some just below it.

    A frequent-items sketch finds these heavy hitters in one pass, without keeping a count for every reviewer.
    """
    sketch = expr(f"approx_top_k_accumulate(reviewer, {_MAX_TRACKED_REVIEWERS})")
    # The sketch never undercounts and barely overcounts, so not many more than 1 / min_share reviewers can qualify.
    k = min(int(2 / min_share), _MAX_TRACKED_REVIEWERS)
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_REVIEWERS}), {k})"
    )
    return (
        connections.select(normalize_email("reviewed_by").alias("reviewer"))
        .filter(is_real_email(col("reviewer")))
        # Merge the per-partition sketches in groups first, so that no single task has to read them all.
        .withColumn("sketch_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows instead of an estimate over zero sketches.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), *sum_columns("rows"))
        .select(inline("top"), "rows")
        .toDF("reviewer", "approx_connections", "total_rows")
        .filter(col("approx_connections") / col("total_rows") >= min_share)
    )


def estimate_rolling_reviewed_apps(
    reviews: DataFrame, window_weeks: int = 26
) -> DataFrame:
    """Estimate the distinct applications reviewed in each week and over the trailing ``window_weeks`` weeks.

    One HLL sketch is built per week; the rolling estimate comes from the union of those sketches.
    """
    review_weeks = reviews.dropna(subset="app_id").select(
        "app_id", week_start("completed_at").alias("week")
    )
    step = expr("INTERVAL 7 DAYS")
    weekly_sketches = review_weeks.groupBy("week").agg(
        _hll_sketch(col("app_id")).alias("apps")
    )
    windowed_sketches = weekly_sketches.withColumn(
        "week_start",
        explode(sequence("week", date_add("week", 7 * (window_weeks - 1)), step)),
    )
    week_range = review_weeks.agg(
        sequence(F.min("week"), F.max("week"), step).alias("weeks")
    )
    calendar = week_range.select(
        explode("weeks").alias("week_start"), lit(True).alias("listed")
    )
    current_week_sketch = when(col("week") == col("week_start"), col("apps"))
    estimates = (
        union_all([windowed_sketches, calendar])
        .groupBy("week_start")
        .agg(
            bool_or("listed").alias("listed"),
            hll_sketch_estimate(hll_union_agg(current_week_sketch, True)).alias(
                "approx_apps"
            ),
            hll_sketch_estimate(hll_union_agg("apps", True)).alias(
                f"approx_apps_{window_weeks}w"
            ),
        )
    )
    return estimates.filter("listed").drop("listed")

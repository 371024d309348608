"""Detect reviewers whose behaviour deviates from their peers', as leads for a rubber-stamping audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from accessgov.functions.dates import time_bucket
from accessgov.functions.numbers import sum_columns
from accessgov.functions.text import normalize_email, is_real_email
from accessgov.operators.reviews import deduplicate_reviews
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import materialize

FIRST_OFFICE_HOUR, LAST_OFFICE_HOUR = 7, 18
MIN_REVIEWS = 10
MIN_PEERS = 20
ANOMALY_THRESHOLD = 3.0

# Each rubber-stamping signal is a rate, defined as (numerator column, denominator column).
ANOMALY_SIGNALS = {
    "pace": ("hasty", "reviews"),
    "off_hours": ("out_of_hours", "reviews"),
    "approval": ("approved", "decided"),
}


def _aggregate_reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate the ``ANOMALY_SIGNALS`` counts per reviewer. Reviews after their first in a minute are ``hasty``."""
    completed_at = col("completed_at")
    is_office_hours = hour(completed_at).between(
        FIRST_OFFICE_HOUR, LAST_OFFICE_HOUR
    ) & (weekday(completed_at) < 5)
    per_minute = (
        deduplicate_reviews(
            reviews.withColumn("reviewer", normalize_email("reviewer")),
            "reviewer",
            "completed_at",
            "outcome",
        )
        .filter(is_real_email(col("reviewer")))
        .groupBy("reviewer", time_bucket("completed_at"))
        .agg(
            count("*").alias("reviews"),
            (count("*") - 1).alias("hasty"),
            count_if(~is_office_hours).alias("out_of_hours"),
            count_if(col("outcome") == "APPROVED").alias("approved"),
            count("outcome").alias("decided"),
        )
    )
    return per_minute.groupBy("reviewer").agg(
        *sum_columns("reviews", "hasty", "out_of_hours", "approved", "decided")
    )


def _peer_baselines() -> Column:
    """Aggregate each signal's mean rate in a group and the between-reviewer variance in excess of sampling noise.

    Reviewers are weighted equally, so the busiest account does not dominate the baseline it is compared against.
    """
    baselines = []
    for signal, (numerator, denominator) in ANOMALY_SIGNALS.items():
        rate = try_divide(numerator, denominator)
        mean_rate = avg(rate)
        sampling_variance = (
            mean_rate * (1 - mean_rate) * avg(try_divide(lit(1), denominator))
        )
        excess_variance = greatest(var_pop(rate) - sampling_variance, lit(0.0))
        baselines.append(
            struct(mean_rate.alias("usual"), excess_variance.alias("spread")).alias(
                signal
            )
        )
    return struct(*baselines).alias("norms")


def _z_score(signal: str) -> Column:
    """Return the z-score of a signal's rate against the peer baseline, allowing for noise in small samples."""
    numerator, denominator = ANOMALY_SIGNALS[signal]
    mean_rate = col(f"norms.{signal}.usual")
    stddev = sqrt(
        col(f"norms.{signal}.spread")
        + try_divide(mean_rate * (1 - mean_rate), denominator)
    )
    return F.round(
        coalesce(
            try_divide(try_divide(numerator, denominator) - mean_rate, stddev), lit(0.0)
        ),
        3,
    )


def detect_unusual_reviewers(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each reviewer's signal rates and z-scores, a combined ``score`` and an ``is_unusual`` flag.

    Peers are reviewers with the same job role, or all reviewers if that group is too small. The score is the L2 norm
    of the positive z-scores. Reviewers with fewer than ``MIN_REVIEWS`` reviews are never flagged.
    """
    staff_lookup = staff.select(
        col("email").alias("reviewer"), "department", "job_role"
    )
    reviewer_stats = materialize(
        _aggregate_reviewer_stats(reviews).join(staff_lookup, "reviewer", "left")
    )
    role_baselines = reviewer_stats.groupBy("job_role").agg(
        _peer_baselines(), count("*").alias("peers")
    )
    with_baselines = skew_join(
        reviewer_stats, role_baselines.filter(col("peers") >= MIN_PEERS), "job_role"
    ).withColumns(
        {
            "peer_group": when(isnotnull("peers"), col("job_role")).otherwise(
                "everybody"
            ),
            "norms": coalesce("norms", reviewer_stats.agg(_peer_baselines()).scalar()),
        }
    )
    signal_scores = with_baselines.select(
        "reviewer",
        "department",
        "peer_group",
        "reviews",
        *(
            try_divide(*ANOMALY_SIGNALS[signal]).alias(f"{signal}_share")
            for signal in ANOMALY_SIGNALS
        ),
        *(_z_score(signal).alias(f"{signal}_z") for signal in ANOMALY_SIGNALS),
    )
    score = F.round(
        sqrt(sum(greatest(f"{signal}_z", lit(0.0)) ** 2 for signal in ANOMALY_SIGNALS)),
        3,
    )
    is_unusual = (score >= ANOMALY_THRESHOLD) & (col("reviews") >= MIN_REVIEWS)
    top_signal = greatest(
        *(
            struct(col(f"{signal}_z").alias("z"), lit(signal).alias("sign"))
            for signal in ANOMALY_SIGNALS
        )
    )
    return signal_scores.withColumns(
        {
            "score": score,
            "is_unusual": is_unusual,
            "main_sign": when(is_unusual, top_signal["sign"]),
        }
    )

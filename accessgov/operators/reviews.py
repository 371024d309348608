"""Analyze the review tool's history as audit evidence. Rows with the same ``review_id`` are duplicates and count once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from accessgov.functions import risk
from accessgov.functions.dates import (
    seconds_to_hours,
    month_start,
    seconds_between,
    time_bucket,
)
from accessgov.functions.numbers import percent, total, sum_columns
from accessgov.functions.text import normalize_email, is_real_email
from accessgov.operators.mapping import enrich_with_products
from accessgov.operators.requirements import review_cycle_days
from accessgov.policy import STALE_AFTER_DAYS, STALE_REVIEW
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import with_running_aggregates
from accessgov.scale.totals import union_all
from accessgov.sources.workspace import materialize

LOGGING_SLA = timedelta(hours=24)


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and the given columns, and drop duplicate rows."""
    return reviews.select("review_id", *columns).distinct()


def _with_department(per_app: DataFrame, current_apps: DataFrame) -> DataFrame:
    """Add each application's department. Expects input already aggregated to a few rows per application."""
    return per_app.join(current_apps.select("app_id", "department"), "app_id", "left")


def _get_latest_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return each connection's latest review, with ``completed_at``, ``review_id`` and the given columns."""
    latest_review = F.max(struct("completed_at", "review_id", *columns)).alias("review")
    per_connection = (
        reviews.dropna(subset="connection_id")
        .groupBy("connection_id")
        .agg(latest_review)
    )
    return per_connection.select("connection_id", "review.*")


def compute_logging_delays(reviews: DataFrame, current_apps: DataFrame) -> DataFrame:
    """Count the reviews logged on time, late or never, per department and month."""
    delay_seconds = seconds_between("completed_at", "recorded_at")
    sla_seconds = int(LOGGING_SLA.total_seconds())
    per_app = (
        deduplicate_reviews(reviews, "app_id", "completed_at", "recorded_at")
        .groupBy("app_id", month_start("completed_at").alias("review_month"))
        .agg(
            count("*").alias("reviews"),
            count_if(delay_seconds <= sla_seconds).alias("in_time"),
            count_if(delay_seconds > sla_seconds).alias("late"),
            count_if(delay_seconds.isNull()).alias("unrecorded"),
            F.sum(delay_seconds).alias("delay"),
            F.max(delay_seconds).alias("longest"),
        )
    )
    return (
        _with_department(per_app, current_apps)
        .groupBy("department", "review_month")
        .agg(
            *sum_columns("reviews", "in_time", "late", "unrecorded"),
            try_divide(
                seconds_to_hours(F.sum("delay")), F.sum("in_time") + F.sum("late")
            ).alias("mean_delay_hours"),
            seconds_to_hours(F.max("longest")).alias("max_delay_hours"),
        )
    )


def compute_cycle_adherence(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the days between a connection's consecutive reviews with the review cycle, aggregated per product.

    Only the first review of a day can have a nonzero interval. Each connection's reviews are therefore pre-aggregated
    to one row per day and product before the window sort, with all unknown products in a single group.
    """
    cycles = products.select("product_id", review_cycle_days().alias("cycle_days"))
    deduped = deduplicate_reviews(
        reviews.dropna(subset="connection_id"),
        "connection_id",
        "iam_product_id",
        "completed_at",
    )
    daily_reviews = (
        enrich_with_products(deduped, cycles, "cycle_days")
        .withColumn("product_id", when(isnotnull("cycle_days"), col("iam_product_id")))
        .groupBy(
            "connection_id",
            to_date("completed_at").alias("day"),
            "product_id",
            "cycle_days",
        )
        .agg(
            count("*").alias("reviews"),
            F.min(struct("completed_at", "review_id")).alias("first"),
        )
    )
    previous_day = lag("day").over(Window.partitionBy("connection_id").orderBy("first"))
    per_product = (
        daily_reviews.withColumn("pause", datediff("day", previous_day))
        .withColumn("intervals", col("reviews") - isnull("pause").cast("int"))
        .filter(col("intervals") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("intervals").alias("intervals"),
            count_if(col("pause") > col("cycle_days")).alias("late_intervals"),
            (total("pause") / F.sum("intervals")).alias("mean_days"),
            coalesce(F.max("pause"), lit(0)).alias("max_days"),
        )
    )
    return cycles.join(per_product, "product_id", "left").fillna(
        0, ["intervals", "late_intervals"]
    )


def find_evidence_mismatches(
    current_connections: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return connections whose log entry does not match their latest review, with the mismatch type."""
    review_date = to_date("completed_at")
    logged_date = col("last_reviewed")
    mismatch = (
        when((col("outcome") == "REVOKED") & risk.is_active(), "revoked_but_active")
        .when(logged_date.isNull(), "date_missing")
        .when(logged_date < review_date, "log_behind")
        .when(logged_date > review_date, "log_ahead")
    )
    return (
        current_connections.join(
            _get_latest_reviews(reviews, "outcome"), "connection_id"
        )
        .select(
            "connection_id",
            "review_id",
            review_date.alias("review_date"),
            logged_date,
            mismatch.alias("mismatch"),
        )
        .dropna(subset="mismatch")
    )


def compute_dormant_exposure(reviews: DataFrame, current_apps: DataFrame) -> DataFrame:
    """Count the dormant accounts approved unchanged by each connection's latest review, per department and sensitivity.

    Reviews that changed or revoked access are assumed to have handled their dormant accounts. Reviews with missing or
    invalid account counts are excluded from the account totals and reported as ``uncounted_connections``.
    """
    accounts = col("accounts")
    dormant_accounts = col("dormant_accounts")
    has_valid_counts = dormant_accounts.between(0, accounts).eqNullSafe(True)
    per_app = (
        _get_latest_reviews(
            reviews, "app_id", "outcome", "accounts", "dormant_accounts"
        )
        .filter(col("outcome") == "APPROVED")
        .groupBy("app_id")
        .agg(
            count("*").alias("approved_connections"),
            count_if(~has_valid_counts).alias("uncounted_connections"),
            count_if(has_valid_counts & (dormant_accounts > 0)).alias(
                "exposed_connections"
            ),
            F.sum(when(has_valid_counts, accounts)).alias("accounts"),
            F.sum(when(has_valid_counts, dormant_accounts)).alias("dormant_accounts"),
        )
    )
    return (
        per_app.join(current_apps, "app_id", "left")
        .groupBy("department", "data_sensitivity")
        .agg(*sum_columns(*per_app.drop("app_id").columns))
        .withColumn("dormant_pct", percent("dormant_accounts", "accounts"))
    )


def match_ticket_evidence(tickets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Match each closed stale-review ticket to the latest review as of its close time.

    ``is_backed`` is true if that review was completed while the ticket was open. Reviews and ticket closures are
    unioned into one timeline per connection to avoid a many-to-many join.
    """
    closed_tickets = tickets.filter(
        (col("gap_type") == STALE_REVIEW) & isnotnull("closed_at")
    ).select(
        "ticket_id",
        "opened_at",
        struct("subject", col("closed_at").alias("at")).alias("closing"),
    )
    review_events = reviews.select(
        col("connection_id").alias("subject"),
        col("completed_at").alias("at"),
        "review_id",
    )
    relevant_reviews = skew_join(
        review_events,
        closed_tickets.select("closing.subject").distinct(),
        "subject",
        "left_semi",
    )
    events = materialize(
        union_all([relevant_reviews, closed_tickets.select("closing.*")])
        .dropna(subset="subject")
        .groupBy("subject", "at")
        .agg(
            F.max("review_id").alias("review_id"),
            bool_or(isnull("review_id")).alias("closes"),
        )
    )
    review = when(
        isnotnull("review_id"), struct(col("at").alias("completed_at"), "review_id")
    )
    timeline = with_running_aggregates(
        events,
        ["subject"],
        ["at"],
        time_bucket("at"),
        before={"earlier": (F.max, review)},
    )
    evidence = timeline.filter("closes").select(
        struct("subject", "at").alias("closing"),
        coalesce(review, "earlier").alias("evidence"),
    )
    is_backed = coalesce(
        col("evidence.completed_at") >= col("opened_at"), lit(False)
    ).alias("is_backed")
    return skew_join(closed_tickets, evidence, "closing").select(
        "ticket_id",
        "closing.subject",
        "evidence.review_id",
        "evidence.completed_at",
        is_backed,
    )


def unauthorised_reviews(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Count, per reviewer, reviews that are invalid as evidence because the reviewer is not in the directory or had left."""
    day = to_date("completed_at").alias("day")
    daily_reviews = (
        deduplicate_reviews(reviews, "reviewer", "completed_at", "outcome")
        .groupBy(normalize_email("reviewer").alias("reviewer"), day)
        .agg(
            count("*").alias("reviews"),
            count_if(col("outcome") == "APPROVED").alias("approved"),
        )
        .filter(is_real_email(col("reviewer")))
    )
    reason = when(isnull("email"), "not_in_directory").when(
        col("day") > col("left_on"), "after_leaving"
    )
    return (
        daily_reviews.join(staff, col("reviewer") == col("email"), "left")
        .groupBy("reviewer", reason.alias("reason"), "left_on")
        .agg(
            *sum_columns("reviews", "approved"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .dropna(subset="reason")
    )


def compute_stale_trend(
    reviews: DataFrame,
    current_apps: DataFrame,
    first_month: date,
    last_month: date,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Compute the percentage of reviewed connections that were stale at each month end, per department.

    Only a connection's latest review in each month is kept, and it stays valid until the next such review. Identical
    validity intervals are aggregated before being exploded into months.
    """
    start_month = month_start(lit(first_month))
    end_month = month_start(lit(last_month))
    month = greatest(month_start("completed_at"), start_month)
    monthly_reviews = (
        reviews.filter(isnotnull("connection_id") & (month <= end_month))
        .groupBy("connection_id", month.alias("since"))
        .agg(F.max(struct("completed_at", "review_id", "app_id")).alias("review"))
    )
    next_review_month = lead("since").over(
        Window.partitionBy("connection_id").orderBy("since")
    )
    intervals = monthly_reviews.select(
        "review.app_id",
        "since",
        coalesce(add_months(next_review_month, -1), end_month).alias("until"),
        month_start(
            date_add(to_date("review.completed_at"), stale_after_days + 1)
        ).alias("stale_since"),
    )
    by_department = (
        _with_department(intervals.groupBy(*intervals.columns).count(), current_apps)
        .groupBy("department", "since", "until", "stale_since")
        .agg(total("count").alias("connections"))
    )
    return (
        by_department.withColumn(
            "month", explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
        )
        .withColumn(
            "stale", when(col("month") >= col("stale_since"), col("connections"))
        )
        .groupBy(last_day("month").alias("month_end"), "department")
        .agg(*sum_columns("connections", "stale"))
        .withColumn("stale_pct", percent("stale", "connections"))
    )

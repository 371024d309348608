"""Classifiers that predict data sensitivity, review revocations and ticket SLA breaches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    to_date,
    try_divide,
    when,
)

from accessgov.functions.literals import string_array_lit
from accessgov.functions.ordering import sort_index
from accessgov.functions.text import normalize_code
from accessgov.models.classifier import (
    fit_and_score,
    with_features,
    with_token_features,
)
from accessgov.operators.mapping import collect_connected_products
from accessgov.operators.reviews import deduplicate_reviews
from accessgov.operators.tickets import was_breached, with_due_date
from accessgov.policy import REQUIRED_PRODUCTS, SENSITIVITIES, RemediationRules
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import materialize

_APP_FEATURE_COLUMNS = (
    "department",
    "environment",
    "data_sensitivity",
    "business_critical",
)


def _with_app_features(df: DataFrame, current_apps: DataFrame) -> DataFrame:
    return skew_join(
        df,
        current_apps.select(
            "app_id",
            *(normalize_code(name).alias(name) for name in _APP_FEATURE_COLUMNS)
        ),
        "app_id",
    )


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def suggest_sensitivity(
    current_apps: DataFrame, connections: DataFrame, confirmed_after: date
) -> DataFrame:
    """Predict a sensitivity and confidence for each application with no valid value confirmed after the given date.

    The model trains on confirmed applications, using their name, criticality, environment and required products in use.
    """
    app_products = collect_connected_products(
        connections, sorted(set().union(*REQUIRED_PRODUCTS.values()))
    )
    products = coalesce("products", string_array_lit([]))
    name_tokens = regexp_extract_all(
        lower(coalesce("app_name", lit(""))), lit(r"\p{L}+"), 0
    )
    attribute_tokens = (
        concat_ws("=", lit(name), normalize_code(name))
        for name in ("business_critical", "environment")
    )
    tokens = concat(
        name_tokens,
        products,
        array(concat_ws("+", lit("uses"), products), *attribute_tokens),
    )
    label = sort_index("data_sensitivity", SENSITIVITIES)
    is_confirmed = (label < len(SENSITIVITIES)) & (
        col("last_updated") > lit(confirmed_after)
    )
    tokenized = materialize(
        current_apps.join(app_products, "app_id", "left").select(
            "app_id",
            "data_sensitivity",
            when(is_confirmed, label).alias("label"),
            tokens.alias("description"),
        )
    )
    dataset = with_token_features(tokenized, col("description"))
    scored = fit_and_score(
        dataset.dropna(subset="label"),
        dataset.filter(isnull("label")),
        len(SENSITIVITIES),
    )
    max_probability = array_max("probabilities")
    return scored.select(
        "app_id",
        col("data_sensitivity").alias("recorded_sensitivity"),
        string_array_lit(SENSITIVITIES)[
            array_position("probabilities", max_probability) - 1
        ].alias("suggested_sensitivity"),
        F.round(max_probability, 4).alias("confidence"),
    )


def predict_revocation(
    reviews: DataFrame, current_apps: DataFrame, scored_from: date
) -> DataFrame:
    """Predict revocation probability for reviews completed on or after ``scored_from``, training on earlier ones."""
    input_columns = (
        "iam_product_id",
        "reviewer",
        "accounts",
        "dormant_accounts",
        *_APP_FEATURE_COLUMNS,
    )
    enriched = materialize(
        deduplicate_reviews(
            _with_app_features(reviews, current_apps),
            "completed_at",
            "outcome",
            *input_columns
        )
    )
    dormant_ratio = try_divide("dormant_accounts", "accounts")
    is_valid_ratio = coalesce(dormant_ratio.between(0, 1), lit(False))
    features = _passthrough_columns(
        "iam_product_id", "reviewer", *_APP_FEATURE_COLUMNS
    ) | {
        "dormant_tenths": when(is_valid_ratio, dormant_ratio * 10),
        "counts_plausible": is_valid_ratio,
        "size": log1p(greatest("accounts", lit(0))),
    }
    dataset = with_features(enriched, features).withColumn(
        "label", col("outcome") == "REVOKED"
    )
    is_before_cutoff = to_date("completed_at") < lit(scored_from)
    scored = fit_and_score(
        dataset.filter(is_before_cutoff).dropna(subset="label"),
        dataset.filter(~is_before_cutoff),
        2,
    )
    return scored.select(
        "review_id",
        col("label").alias("was_revoked"),
        col("probabilities")[1].alias("probability"),
    )


def predict_sla_breach(
    tickets: DataFrame,
    current_apps: DataFrame,
    rules: RemediationRules,
    scored_from: date,
    as_of: date,
) -> DataFrame:
    """Predict the SLA breach probability for each ticket opened on or after ``scored_from``.

    To avoid leakage, the model trains on tickets due before that date and only uses features known at ticket opening.
    """
    enriched = materialize(
        _with_app_features(with_due_date(tickets, rules), current_apps)
    )
    opened_date = to_date("opened_at")
    due_date = col("due_date")
    cutoff = lit(scored_from)
    features = _passthrough_columns(
        "gap_type", "risk_range", "assignee", *_APP_FEATURE_COLUMNS
    ) | {
        "time_allowed": log1p(greatest(datediff(due_date, opened_date), lit(0))),
    }
    dataset = with_features(enriched, features).withColumn("label", was_breached(as_of))
    training = dataset.filter((opened_date < cutoff) & (due_date < cutoff)).dropna(
        subset="label"
    )
    scored = fit_and_score(training, dataset.filter(opened_date >= cutoff), 2)
    return scored.select(
        "ticket_id",
        due_date,
        col("label").alias("was_breached"),
        col("probabilities")[1].alias("probability"),
    )

"""Stratified sampling of connections for audit testing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from accessgov.functions import risk
from accessgov.operators.mapping import count_app_variants
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import top_k_per_group

STRATIFY_COLUMNS = ("department", "risk_range")


def draw_stratified_sample(
    apps: DataFrame, connections: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` connections per department and risk class, with weights that sum to the population totals.

    Rows are selected in order of a seeded hash, so sampling is uniform within each stratum and reproducible.
    """
    valid_connections = connections.dropna(subset="connection_id").select(
        "connection_id", "app_id", risk.connection_risk_level().alias("level")
    )
    population = (
        skew_join(
            valid_connections,
            count_app_variants(apps, ["department"]).drop("copies"),
            "app_id",
        )
        .select(
            "department",
            risk.risk_class("app_level", "level").alias("risk_range"),
            "connection_id",
        )
        .distinct()
    )
    sort_hash = xxhash64(lit(seed), *STRATIFY_COLUMNS, "connection_id")
    sample = top_k_per_group(
        population, STRATIFY_COLUMNS, [sort_hash, "connection_id"], size, "draw_no"
    )

    # Use a struct as the join key so that strata with a null department still match.
    stratum = struct(*STRATIFY_COLUMNS).alias("stratum")
    stratum_sizes = (
        population.groupBy(*STRATIFY_COLUMNS)
        .count()
        .select(stratum, col("count").alias("stratum_size"))
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        sample.select("*", stratum)
        .join(stratum_sizes, "stratum")
        .select(
            *STRATIFY_COLUMNS,
            "draw_no",
            "connection_id",
            "stratum_size",
            weight.alias("weight")
        )
    )

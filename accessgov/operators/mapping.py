"""Build the master map (one row per connection and matching inventory row) and compute counts over it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    when,
)

from accessgov.functions import risk
from accessgov.scale.joins import fits_broadcast, skew_join
from accessgov.sources.schemas import build_string_schema
from accessgov.sources.tables import MAX_CONFIG_ROWS

MAP_APP_FIELDS = (
    "app_name",
    "owner",
    "department",
    "environment",
    "data_sensitivity",
    "business_critical",
)
MAP_CONNECTION_FIELDS = (
    "app_id",
    "iam_product_id",
    "connection_status",
    "last_reviewed",
    "reviewed_by",
)
ENRICHED_COLUMNS = (
    "connection_id",
    "app_id",
    *MAP_APP_FIELDS,
    "iam_product_id",
    "product_name",
    "type",
    "connection_status",
    "last_reviewed",
    "reviewed_by",
)
MAP_COLUMNS = (*ENRICHED_COLUMNS, "days_since_review", "is_stale", "risk_range")
MAP_SCHEMA = build_string_schema(
    MAP_COLUMNS, last_reviewed="date", days_since_review="int", is_stale="boolean"
)

# Count columns of :func:`compute_map_counts`. Only ``total_connections`` excludes rows with a null connection id.
_BASE_COUNTS = (
    "map_rows",
    "total_connections",
    "active_connections",
    "undocumented",
    "stale",
)
RISK_COUNTS = ("high_risk", "medium_risk", "low_risk")
MAP_COUNTS = (*_BASE_COUNTS, *RISK_COUNTS)


def enrich_with_products(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given product columns, which are null for unknown products.

    The registry normally holds a few dozen products regardless of data volume, so it is broadcast after a size check.
    """
    registry = products.select(col("product_id").alias("iam_product_id"), *columns)
    if fits_broadcast(registry) or registry.count() <= MAX_CONFIG_ROWS:
        return df.join(broadcast(registry), "iam_product_id", "left")
    return skew_join(df, registry, "iam_product_id")


def enrich_connections(
    connections: DataFrame, apps: DataFrame, products: DataFrame, **join_options: bool
) -> DataFrame:
    """Left join the map's application and product columns. ``join_options`` are passed to ``skew_join``."""
    with_apps = skew_join(
        connections.drop("notes"),
        apps.select("app_id", *MAP_APP_FIELDS),
        "app_id",
        **join_options,
    )
    return enrich_with_products(with_apps, products, "product_name", "type")


def classify_risk(enriched: DataFrame) -> DataFrame:
    """Add ``risk_range`` to connections already enriched with their application's columns."""
    return enriched.withColumn(
        "risk_range",
        risk.risk_class(risk.app_risk_level(), risk.connection_risk_level()),
    )


def build_master_map(
    apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the three sources into one risk-classified table, keeping unmatched connections."""
    return classify_risk(
        enrich_connections(connections, apps, products, repeated_keys=True)
    ).select(*MAP_COLUMNS)


def count_connections(
    connections: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate the connection log into counts, plus any ``extra_aggs``, per ``app_id`` and the ``by`` columns."""
    return connections.groupBy("app_id", *by).agg(
        F.count("*").alias("map_rows"),
        F.count("connection_id").alias("total_connections"),
        count_if(risk.is_active()).alias("active_connections"),
        count_if(risk.is_undocumented()).alias("undocumented"),
        count_if("is_stale").alias("stale"),
        count_if(risk.has_medium_risk_flag()).alias("flagged"),
        *extra_aggs,
    )


def count_app_variants(apps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count inventory rows, as ``copies``, per ``app_id``, ``app_level`` and the ``by`` columns."""
    variants = apps.filter(col("app_id").isNotNull()).groupBy(
        "app_id", *by, risk.app_risk_level().alias("app_level")
    )
    return variants.agg(F.count("*").alias("copies"))


def weight_counts_by_copies(joined_counts: DataFrame) -> DataFrame:
    """Convert :func:`count_connections` joined to :func:`count_app_variants` into the equivalent map row counts."""
    copies = coalesce("copies", lit(1))
    level = coalesce("app_level", lit(risk.LOW))
    row_count = col("map_rows")
    high = when(level == risk.HIGH, row_count).otherwise(0)
    low = when(level == risk.LOW, row_count - col("flagged")).otherwise(0)
    counts = {name: col(name) for name in _BASE_COUNTS} | dict(
        zip(RISK_COUNTS, (high, row_count - high - low, low))
    )
    weighted = joined_counts.withColumns(
        {name: count * copies for name, count in counts.items()}
    )
    return weighted.drop("copies", "app_level", "flagged")


def compute_map_counts(
    apps: DataFrame,
    connections: DataFrame,
    by_app: Sequence[str] = (),
    by_connection: Sequence[str] = (),
) -> DataFrame:
    """Compute partial ``MAP_COUNTS`` per ``app_id`` and the given grouping columns, which must be low-cardinality.

    Both sides are pre-aggregated before the join, so the map is never built: a skewed application with a third of
    all connections enters the join as a few rows, and duplicate keys multiply counts instead of rows.
    """
    return derive_map_counts(
        apps, count_connections(connections, by_connection), by_app
    )


def derive_map_counts(
    apps: DataFrame, connection_counts: DataFrame, by_app: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as :func:`compute_map_counts` from precomputed :func:`count_connections` output."""
    return weight_counts_by_copies(
        connection_counts.join(count_app_variants(apps, by_app), "app_id", "left")
    )


def collect_connected_products(
    connections: DataFrame, product_ids: Sequence[str]
) -> DataFrame:
    """Collect the ``product_ids`` that each ``app_id`` in the log is connected to into a sorted ``products`` array.

    The array size is bounded by ``product_ids``, however many connections or mistyped ids an application has.
    """
    matched_id = when(
        col("iam_product_id").isin(list(product_ids)), col("iam_product_id")
    )
    per_app = connections.dropna(subset="app_id").groupBy("app_id")
    return per_app.agg(sort_array(collect_set(matched_id)).alias("products"))

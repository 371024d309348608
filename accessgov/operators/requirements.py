"""Validate connections against the requirements in the product registry."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from accessgov.functions import risk
from accessgov.functions.literals import (
    typed_lit,
    string_array_lit,
    lookup_string_array,
)
from accessgov.functions.numbers import percent, total
from accessgov.functions.text import strip
from accessgov.operators.gaps import Requirements, requirement_tiers
from accessgov.operators.mapping import collect_connected_products, enrich_with_products
from accessgov.policy import REQUIRED_PRODUCTS, SENSITIVITIES, STALE_AFTER_DAYS
from accessgov.scale.joins import skew_join
from accessgov.scale.totals import union_and_sum
from accessgov.sources.tables import collect_config_rows
from accessgov.sources.workspace import materialize


def _required_by_sensitivity(entries: Iterable[Row]) -> dict[str, list[str]]:
    """Map each sensitivity in the registry to the distinct IDs of its required products."""
    required: dict[str, set[str]] = {}
    for entry in entries:
        for sensitivity in entry.required_for_sensitivity or ():
            if sensitivity is not None and entry.product_id is not None:
                required.setdefault(sensitivity, set()).add(entry.product_id)
    return {sensitivity: sorted(ids) for sensitivity, ids in required.items()}


def _sorted_union(lists: Iterable[Iterable[str]]) -> list[str]:
    return sorted(set().union(*lists))


def _with_connected_products(
    current_apps: DataFrame, connections: DataFrame, product_ids: list[str]
) -> DataFrame:
    """Add a ``products`` array listing which of ``product_ids`` each application is connected to."""
    joined = current_apps.join(
        collect_connected_products(connections, product_ids), "app_id", "left"
    )
    return joined.withColumn("products", coalesce("products", string_array_lit([])))


def _build_requirements_df(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode registry entries into required (``iam_product_id``, ``data_sensitivity``) pairs."""
    sensitivity = explode("required_for_sensitivity").alias("data_sensitivity")
    requirements = entries.select(
        *extra_cols, col("product_id").alias("iam_product_id"), sensitivity
    )
    return requirements.dropna(subset=["iam_product_id", "data_sensitivity"])


def _collect_product_ids(name: str) -> Column:
    return sort_array(collect_set("iam_product_id")).alias(name)


def _join_connected_products(
    current_apps: DataFrame, connections: DataFrame, target_products: DataFrame
) -> DataFrame:
    """Like :func:`_with_connected_products`, but read the product IDs from a DataFrame of any size."""
    app_products = connections.select("app_id", "iam_product_id")
    matched = skew_join(
        app_products,
        target_products.select("iam_product_id").distinct(),
        "iam_product_id",
        "left_semi",
    )
    joined = current_apps.join(
        matched.groupBy("app_id").agg(_collect_product_ids("products")),
        "app_id",
        "left",
    )
    return joined.withColumn("products", coalesce("products", string_array_lit([])))


def _with_missing_products(df: DataFrame, requirements: DataFrame) -> DataFrame:
    """Add a ``lacking`` array of the products required for each row's sensitivity but missing from its ``products``."""
    required_products = requirements.groupBy("data_sensitivity").agg(
        _collect_product_ids("lacking")
    )
    missing_products = coalesce(
        array_except("lacking", "products"), string_array_lit([])
    )
    return skew_join(df, required_products, "data_sensitivity", costly=True).withColumn(
        "lacking", missing_products
    )


def _count_app_product_connections(
    connections: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return connections.groupBy("app_id", "iam_product_id").agg(
        count("*").alias("connections"),
        count_if(risk.is_active()).alias("active_connections"),
        *extra_aggs
    )


def review_cycle_days() -> Column:
    """Return the product's review cycle in days, defaulting to ``STALE_AFTER_DAYS``."""
    return coalesce("review_cycle_days", lit(STALE_AFTER_DAYS))


def flag_stale_by_product_cycle(
    connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Flag stale connections by their product's review cycle, alongside the flag based on the default threshold."""
    cycle_days = review_cycle_days()
    return enrich_with_products(connections, products, "review_cycle_days").select(
        "connection_id",
        "app_id",
        "iam_product_id",
        "days_since_review",
        cycle_days.alias("cycle_days"),
        coalesce(col("days_since_review") > cycle_days, lit(False)).alias(
            "stale_by_cycle"
        ),
        col("is_stale").alias("stale_by_default"),
        date_add("last_reviewed", cycle_days).alias("review_due"),
    )


def find_registry_required_gaps(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the products that the registry requires for an application's sensitivity but that are not connected."""
    requirements = _build_requirements_df(products)
    gaps = _with_missing_products(
        _join_connected_products(current_apps, connections, requirements), requirements
    ).select(
        "app_id",
        "data_sensitivity",
        "environment",
        explode("lacking").alias("iam_product_id"),
    )
    is_supported = coalesce(
        array_contains("supported_environments", strip("environment")), lit(False)
    )
    return enrich_with_products(
        gaps, products, "product_name", "supported_environments"
    ).select(
        "app_id",
        "iam_product_id",
        "data_sensitivity",
        "product_name",
        is_supported.alias("environment_supported"),
    )


def find_unsupported_environment_use(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Return connected application-product pairs where the product does not support the application's environment."""
    app_envs = current_apps.select(
        "app_id", strip("environment").alias("environment")
    ).dropna()
    product_envs = products.withColumn(
        "supported", array_compact("supported_environments")
    )
    pairs = enrich_with_products(
        _count_app_product_connections(connections), product_envs, "supported"
    ).dropna(subset="supported")
    unsupported = pairs.join(app_envs, "app_id").filter(
        ~array_contains("supported", col("environment"))
    )
    return unsupported.select(
        "app_id", "iam_product_id", "environment", "connections", "active_connections"
    )


def find_ineffective_connections(
    facts: DataFrame,
    connections: DataFrame,
    required_products: Requirements = REQUIRED_PRODUCTS,
) -> DataFrame:
    """Return required products that are connected but have no connection that is both active and recently reviewed."""
    is_effective = risk.is_active() & (col("days_since_review") >= 0) & ~col("is_stale")
    connection_counts = _count_app_product_connections(
        connections.filter(
            col("iam_product_id").isin(_sorted_union(required_products.values()))
        ),
        F.max("last_reviewed").alias("latest_review"),
        count_if(is_effective).alias("effective"),
    )
    return (
        connection_counts.filter(col("effective") == 0)
        .join(requirement_tiers(facts, required_products), "app_id")
        .filter(array_contains("required_products", col("iam_product_id")))
        .select(
            "app_id",
            "iam_product_id",
            "tier",
            "connections",
            "active_connections",
            "latest_review",
        )
    )


def find_unconnected_apps(current_apps: DataFrame, connections: DataFrame) -> DataFrame:
    """Return applications that have no rows in the connection log and therefore never appear in the map."""
    unconnected = current_apps.join(
        connections.select("app_id").distinct(), "app_id", "left_anti"
    )
    is_ownerless = risk.is_ownerless().alias("is_ownerless")
    return unconnected.select(
        "app_id", "app_name", "department", "data_sensitivity", is_ownerless
    )


def _get_provided_and_required_capabilities(
    products: DataFrame,
) -> tuple[dict[str, set[str]], dict[str, list[str]]]:
    """Return the capabilities provided by each product and those required for each sensitivity.

    A sensitivity requires every capability of its required products.
    """
    registry = collect_config_rows(products, "products")
    provided = {
        product.product_id: set(product.coverage or ()) - {None} for product in registry
    }
    required = {
        sensitivity: _sorted_union(provided[product_id] for product_id in ids)
        for sensitivity, ids in _required_by_sensitivity(registry).items()
    }
    return provided, required


def capability_gaps(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each application's required capabilities that none of its active products provides."""
    provided, required = _get_provided_and_required_capabilities(products)
    required_col = lookup_string_array("data_sensitivity", required)
    provided_col = flatten(
        transform(
            "products", lambda product_id: lookup_string_array(product_id, provided)
        )
    )
    coverage = _with_connected_products(
        current_apps, connections.filter(risk.is_active()), sorted(provided)
    ).select(
        "app_id",
        size(required_col).alias("needed_count"),
        array_except(required_col, provided_col).alias("missing_capabilities"),
    )
    return coverage.filter(size("missing_capabilities") > 0)


def compute_retirement_impact(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the impact on each product's ``active_apps`` if only that product were retired.

    ``sole_product_apps`` have no other active product. ``exposed_apps`` rely solely on this product for a required
    capability, and ``lost_capabilities`` counts those capabilities. Applications with the same sensitivity and
    products are grouped and evaluated once.
    """
    provided, required = _get_provided_and_required_capabilities(products)
    provider_map = {
        sensitivity: [
            [
                product_id
                for product_id in provided
                if capability in provided[product_id]
            ]
            for capability in capabilities
        ]
        for sensitivity, capabilities in required.items()
    }
    providers = try_element_at(
        typed_lit(provider_map, "map<string,array<array<string>>>"), "data_sensitivity"
    )
    active_providers = transform(
        providers, lambda product_ids: array_intersect(product_ids, "products")
    )
    sole_providers = flatten(
        F.filter(active_providers, lambda product_ids: size(product_ids) == 1)
    )
    lost_count = size("sole_suppliers") - size(
        array_remove("sole_suppliers", col("product_id"))
    )
    app_count = col("count")
    impact = (
        _with_connected_products(
            current_apps, connections.filter(risk.is_active()), sorted(provided)
        )
        .groupBy("data_sensitivity", "products")
        .count()
        .withColumn("sole_suppliers", sole_providers)
        .withColumn("product_id", explode("products"))
        .select(
            "product_id",
            app_count.alias("active_apps"),
            when(size("products") == 1, app_count).alias("sole_product_apps"),
            when(lost_count > 0, app_count).alias("exposed_apps"),
            (lost_count * app_count).alias("lost_capabilities"),
        )
    )
    return union_and_sum([impact, products.select("product_id")], by=["product_id"])


def compute_product_adoption(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame
) -> DataFrame:
    """Count total, connected and actively connected applications per product and sensitivity."""
    classified_apps = current_apps.filter(col("data_sensitivity").isin(*SENSITIVITIES))
    registered_products = products.select(col("product_id").alias("iam_product_id"))
    adoption_counts = (
        _count_app_product_connections(
            skew_join(connections, registered_products, "iam_product_id", "left_semi")
        )
        .join(classified_apps, "app_id")
        .groupBy(col("iam_product_id").alias("product_id"), "data_sensitivity")
        .agg(
            count("*").alias("connected_apps"),
            count_if(col("active_connections") > 0).alias("active_apps"),
        )
    )
    app_totals = classified_apps.groupBy("data_sensitivity").agg(
        count("*").alias("total_apps")
    )
    count_cols = ["total_apps", "connected_apps", "active_apps"]
    is_required = coalesce(
        array_contains("required_for_sensitivity", col("data_sensitivity")), lit(False)
    )
    return (
        products.withColumn(
            "data_sensitivity", explode(string_array_lit(SENSITIVITIES))
        )
        .join(app_totals, "data_sensitivity", "left")
        .join(adoption_counts, ["product_id", "data_sensitivity"], "left")
        .fillna(0, count_cols)
        .select(
            "product_id",
            "data_sensitivity",
            is_required.alias("is_required"),
            *count_cols
        )
        .withColumn("active_pct", percent("active_apps", "total_apps"))
    )


def compute_draft_impact(
    current_apps: DataFrame,
    connections: DataFrame,
    products: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Count the missing-connection gaps that each registry draft in ``entries`` would add and drop.

    Applications with the same sensitivity and products have the same result, so each such profile is evaluated once.
    Each draft starts from a baseline that drops every current gap, so it only needs to be joined to the profiles of
    the sensitivities it references.
    """
    entries = materialize(
        entries.select("draft_id", "product_id", "required_for_sensitivity")
    )
    current_reqs = _build_requirements_df(products)
    draft_reqs = _build_requirements_df(entries, "draft_id")
    app_products = _join_connected_products(
        current_apps, connections, current_reqs.unionByName(draft_reqs.drop("draft_id"))
    )
    profiles = materialize(
        _with_missing_products(
            app_products.groupBy("data_sensitivity", "products").count(), current_reqs
        )
    )
    app_count = col("count")
    current_gaps = size("lacking")
    draft_gaps = size(array_except("required", "products"))
    total_gaps, apps_with_gaps = profiles.agg(
        total(current_gaps * app_count), total(when(current_gaps > 0, app_count))
    ).first()

    baseline = entries.select("draft_id").distinct()
    baseline = baseline.withColumns(
        {"dropped_gaps": lit(total_gaps), "affected_apps": lit(apps_with_gaps)}
    )
    required_products = draft_reqs.groupBy("draft_id", "data_sensitivity").agg(
        _collect_product_ids("required")
    )
    retained_gaps = size(array_intersect("lacking", "required"))
    is_affected = (retained_gaps < current_gaps) | (retained_gaps < draft_gaps)
    deltas = skew_join(
        profiles, required_products, "data_sensitivity", "inner", repeated_keys=True
    ).select(
        "draft_id",
        (draft_gaps * app_count).alias("draft_gaps"),
        ((draft_gaps - retained_gaps) * app_count).alias("new_gaps"),
        (-retained_gaps * app_count).alias("dropped_gaps"),
        ((is_affected.cast("int") - (current_gaps > 0).cast("int")) * app_count).alias(
            "affected_apps"
        ),
    )
    return union_and_sum([deltas, baseline], by=["draft_id"])

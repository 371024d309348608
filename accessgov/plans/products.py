"""Jobs that check applications and connections against the product registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accessgov.operators import requirements
from accessgov.operators.gaps import build_app_facts
from accessgov.plans.estate import DEFAULT_RUN_DATE, Estate
from accessgov.sources import registry


def stale_by_product_cycle(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag stale connections using each product's review cycle instead of the global threshold.

    Each connection log row gets both staleness flags and its next review due date. Falls back to the global threshold
    if the product is unknown or has no review cycle.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return requirements.flag_stale_by_product_cycle(
        snapshot.connections, snapshot.products
    )


def registry_required_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing connections using the registry's requirement lists instead of the built-in tiers.

    Requirements depend only on data sensitivity. ``environment_supported`` indicates whether the product supports
    the application's environment.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.find_registry_required_gaps(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def unsupported_environment_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications connected to a product that does not support their environment.

    Returns one row per application and product. A product with an empty environment list supports no environments;
    a product with a null list is skipped.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.find_unsupported_environment_use(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def ineffective_required_connections(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find required products that are connected but have no connection that is both active and recently reviewed.

    The gap report treats any connection as meeting a requirement, even a pending or stale one. This returns the
    (application, product) pairs that pass only for that reason.
    """
    snapshot = Estate(spark, data_dir, as_of)
    return requirements.find_ineffective_connections(
        build_app_facts(snapshot.apps), snapshot.connections
    )


def unconnected_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications with no connections.

    They appear in neither the connection map nor the application summary, and the gap report does not check them for
    a missing owner, so the result includes ``is_ownerless``.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.find_unconnected_apps(
        snapshot.current_apps(), snapshot.connections
    )


def capability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required access-control capabilities that none of an application's active products provide.

    An application needs every capability of its required products, but any product can provide it. This distinguishes
    a real gap from a required product that has been replaced by another.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.capability_gaps(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def product_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's adoption by application sensitivity.

    Returns one row per product and sensitivity, including unused products. An application is counted once,
    regardless of how many connections it has to the product.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.compute_product_adoption(
        snapshot.current_apps(), snapshot.connections, snapshot.products
    )


def product_retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that would lose a required capability if each product were retired.

    A product with no ``exposed_apps`` can be retired without creating a capability gap. Each product is evaluated
    independently, so the counts are not additive across products.
    """
    snapshot = Estate(spark, data_dir)
    return requirements.compute_retirement_impact(
        snapshot.current_apps("data_sensitivity"),
        snapshot.connections,
        snapshot.products,
    )


def registry_draft_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-connection gaps that each registry draft would open and close if approved.

    Each draft is treated as a full replacement of the registry and compared with the current output of
    ``registry_required_gaps``. Malformed or empty drafts produce no rows.
    """
    snapshot = Estate(spark, data_dir)
    draft_entries = registry.extract_product_entries(
        registry.parse_documents(snapshot.table("registry_drafts")), "draft_id"
    )
    return requirements.compute_draft_impact(
        snapshot.current_apps(), snapshot.connections, snapshot.products, draft_entries
    )

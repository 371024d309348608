"""Build application *profiles*. A profile is the set of products that an application uses.

Many applications share a profile, so models are fitted to the distinct profiles, weighted by application count.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, size, transform

from accessgov.functions.literals import string_array_lit
from accessgov.operators.mapping import collect_connected_products
from accessgov.sources.workspace import materialize


def get_product_users(
    current_apps: DataFrame, connections: DataFrame, product_ids: Sequence[str]
) -> DataFrame:
    """Return the applications that use any of the given products, with a ``products`` array column."""
    app_products = materialize(
        current_apps.join(
            collect_connected_products(connections, product_ids), "app_id"
        )
    )
    return app_products.filter(size("products") > 0)


def build_distinct_profiles(
    app_products: DataFrame, product_ids: Sequence[str]
) -> DataFrame:
    """Return each distinct ``products`` set with its application ``count`` and a multi-hot ``features`` vector."""
    multi_hot = transform(
        string_array_lit(product_ids),
        lambda product: array_contains("products", product).cast("double"),
    )
    # Sort so that seeded algorithms see the same input order on every run.
    profile_counts = (
        app_products.groupBy("products").count().sortWithinPartitions("products")
    )
    return materialize(
        profile_counts.withColumn("features", array_to_vector(multi_hot))
    )

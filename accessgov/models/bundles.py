"""Mine frequent itemsets of products that applications commonly connect together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_join, col, lit, size, sort_array

from accessgov.functions.literals import typed_lit
from accessgov.operators.mapping import collect_connected_products
from accessgov.sources.tables import collect_config_rows
from accessgov.sources.workspace import materialize


def find_product_bundles(
    connections: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return every set of two or more product ids with at least ``min_support`` among connected applications.

    ``lift`` is the ratio of a set's observed support to its expected support if its products were independent.
    """
    app_products = connections.select("app_id", "iam_product_id").dropna()
    total_apps = max(app_products.select("app_id").distinct().count(), 1)
    min_apps = math.ceil(total_apps * min_support)

    # A product's row count is an upper bound on its application count. Pruning on it bounds the basket size.
    candidates = (
        app_products.groupBy("iam_product_id").count().filter(col("count") >= min_apps)
    )
    product_ids = sorted(
        row.iam_product_id
        for row in collect_config_rows(candidates, "common product ids")
    )
    baskets = materialize(
        collect_connected_products(app_products, product_ids).select("products")
    )

    # Subtract 0.5 so that floating-point error cannot shift the minimum count.
    fp_growth = FPGrowth(itemsCol="products", minSupport=(min_apps - 0.5) / total_apps)
    itemsets = materialize(fp_growth.fit(baskets).freqItemsets)
    singletons = collect_config_rows(
        itemsets.filter(size("items") == 1), "common product ids"
    )
    support_by_product = {
        product: app_count / total_apps for (product,), app_count in singletons
    }

    items = sort_array("items")
    support = col("freq") / total_apps
    support_map = typed_lit(support_by_product, "map<string,double>")
    expected_support = aggregate(
        items, lit(1.0), lambda acc, product: acc * support_map[product]
    )
    return itemsets.filter(size("items") >= 2).select(
        array_join(items, ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("freq").alias("apps"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )

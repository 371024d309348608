"""Recommend additional products for each application using collaborative filtering."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    map_from_entries,
    posexplode,
    reverse,
    sort_array,
    struct,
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
from accessgov.functions.numbers import array_sum
from accessgov.functions.text import strip
from accessgov.models.profiles import build_distinct_profiles
from accessgov.operators.mapping import collect_connected_products
from accessgov.policy import REQUIRED_PRODUCTS
from accessgov.scale.joins import skew_join
from accessgov.sources.tables import collect_config_rows
from accessgov.sources.workspace import materialize

# Applications with the same values in these columns form a peer group.
_PEER_GROUP_KEYS = ("data_sensitivity", "environment")

# Keeps the regression of one product on the others stable when few applications use it.
_L2_PENALTY = 20.0


def _fit_affinity_matrix(profiles: DataFrame, product_ids: Sequence[str]) -> np.ndarray:
    """Fit the item-item affinity matrix, where entry (i, j) is the weight of product i in predicting product j.

    This is the closed-form ridge regression of each product on all others (Steck, "Embarrassingly shallow
    autoencoders for sparse data", 2019). Spark aggregates the co-occurrence matrix, which has one row and one
    column per registered product.
    """
    cooccurrence_sum = Summarizer.sum(col("features"), col("count"))
    by_product = (
        profiles.withColumn("product", explode("products"))
        .groupBy("product")
        .agg(cooccurrence_sum)
    )
    gram = _L2_PENALTY * np.eye(len(product_ids))
    for product, cooccurrences in collect_config_rows(by_product, "products"):
        gram[product_ids.index(product)] += cooccurrences.toArray()
    inverse = np.linalg.inv(gram)
    return np.eye(len(product_ids)) - inverse / np.diag(inverse)


def _compute_peer_shares(segments: DataFrame) -> DataFrame:
    """Return a ``shares`` map per ``peers`` group, giving the fraction of its applications that use each product."""
    group_sizes = segments.groupBy("peers").agg(F.sum("count").alias("size"))
    by_product = segments.withColumn("product", explode("products")).groupBy(
        "peers", "product"
    )
    usage_counts = by_product.agg(F.sum("count").alias("uses"))
    shares = map_from_entries(
        collect_list(struct("product", col("uses") / col("size")))
    )
    return (
        usage_counts.join(group_sizes, "peers")
        .groupBy("peers")
        .agg(shares.alias("shares"))
    )


def _score_candidates(affinities: np.ndarray, product_ids: Sequence[str]) -> Column:
    """Score candidates by affinity with a row's ``products``, falling back to peer ``shares``. Sort weakest first."""
    candidates = typed_lit(
        [
            {"id": product, "pull": dict(zip(product_ids, weights))}
            for product, weights in zip(product_ids, affinities.T)
        ],
        "array<struct<id:string,pull:map<string,double>>>",
    )

    def score_candidate(candidate: Column) -> Column:
        weights = transform(
            "products", lambda product_id: candidate["pull"][product_id]
        )
        max_weight_position = array_position(weights, array_max(weights)).cast("int")
        affinity = F.round(array_sum(weights), 6)
        return struct(
            (affinity > 0).alias("by_own_products"),
            when(affinity > 0, affinity)
            .otherwise(try_element_at("shares", candidate["id"]))
            .alias("score"),
            candidate["id"].alias("product_id"),
            when(affinity > 0, element_at("products", max_weight_position)).alias(
                "because_of"
            ),
        )

    return sort_array(
        F.filter(
            transform(candidates, score_candidate),
            lambda scored: scored["score"].isNotNull(),
        )
    )


def _is_excluded(product_id: Column, registry: Sequence[Row]) -> Column:
    """Check whether the product is already used, required, or unsupported in the application's environment."""
    required_for = {
        product.product_id: product.required_for_sensitivity or []
        for product in registry
    }
    supported_environments = {
        product.product_id: set(product.supported_environments) - {None}
        for product in registry
        if product.supported_environments is not None
    }
    return (
        array_contains("products", product_id)
        | array_contains(lookup_string_array("tier", REQUIRED_PRODUCTS), product_id)
        | array_contains(
            lookup_string_array(product_id, required_for), col("data_sensitivity")
        )
        | ~array_contains(
            lookup_string_array(product_id, supported_environments), col("environment")
        )
    ).eqNullSafe(True)


def recommend_products(
    current_apps: DataFrame, connections: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend up to ``k`` products per application, each with the existing product that contributes most to it.

    ``score`` estimates the share of similar applications that use the product. If an application has no products, or
    they yield too few candidates, its peer group's most popular products fill the list, with a null ``because_of``.
    Applications with identical scoring inputs form one segment (the ``case`` column), which is scored once.
    """
    registry = collect_config_rows(products, "products")
    product_ids = sorted(product.product_id for product in registry)
    apps = current_apps.select(
        "app_id",
        "data_sensitivity",
        strip("environment").alias("environment"),
        risk.risk_level_name(risk.tier_level()).alias("tier"),
    )
    joined = apps.join(
        collect_connected_products(connections, product_ids), "app_id", "left"
    )
    app_products = materialize(
        joined.withColumn("products", coalesce("products", string_array_lit([])))
    )
    candidates = _score_candidates(
        _fit_affinity_matrix(
            build_distinct_profiles(app_products, product_ids), product_ids
        ),
        product_ids,
    )
    eligible_candidates = reverse(
        F.filter(
            candidates,
            lambda candidate: ~_is_excluded(candidate["product_id"], registry),
        )
    )

    segment_columns = app_products.drop("app_id").columns
    segment_key = struct(*segment_columns).alias("case")
    segments = materialize(
        app_products.groupBy(*segment_columns)
        .count()
        .withColumn("peers", struct(*_PEER_GROUP_KEYS))
    )
    with_peer_shares = skew_join(
        segments, materialize(_compute_peer_shares(segments)), "peers"
    )
    top_candidates = materialize(
        with_peer_shares.select(
            segment_key, F.slice(eligible_candidates, 1, k).alias("offers")
        )
    )
    return (
        skew_join(app_products.select("app_id", segment_key), top_candidates, "case")
        .select("app_id", posexplode("offers").alias("place", "offer"))
        .withColumn("product_rank", col("place") + 1)
        .select(
            "app_id",
            "product_rank",
            "offer.product_id",
            "offer.score",
            "offer.because_of",
        )
    )

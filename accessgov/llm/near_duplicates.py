"""Near-duplicate detection and removal using BagMinHash LSH banding with exact multiset overlap verification.

Two texts are linked by an edge if their signatures match on a band, which puts them in the same bucket, and the
weighted Jaccard similarity of their shingle bags meets the threshold. A cluster is a connected component of this graph.
Bucket sizes are not capped, but the pairs within a bucket are never materialized:

1. Deduplicate identical texts, however many copies there are.
2. Compare each text with the pivot (best-connected text) of each of its buckets. This resolves nearly all duplicates.
3. Buckets that still span several components mostly contain texts that only share boilerplate. Count their shingles
   and prune each text that shares too few of them with other components to form another edge.
4. Compare the rest of each bucket exhaustively, in bounded-size tiles that return only edges that merge components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from accessgov.llm.bag_minhash import (
    compute_band_keys,
    count_shingles,
    compute_signatures,
)
from accessgov.llm.columns import pack_row, unpack_row, sanitize_text
from accessgov.llm.tasks import apply_arrow_udf, to_struct_array
from accessgov.scale.components import connected_components
from accessgov.scale.joins import find_hot_keys, skew_join, with_totals
from accessgov.sources.workspace import materialize, materialize_result

# Approximate number of shingles on each side of a tile. A fixed overhead per text also bounds the number of texts.
TILE_LOAD = 200_000
BASE_LOAD_PER_TEXT = 1_000
# Hot key threshold: a bucket or cluster with more texts than this is never collected in a single task.
CROWD = 200

# Adds the per-bucket aggregates given in ``totals`` to bucket membership rows.
_AggregateFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate (a pair sharing no bucket) is 1 in 20,000 at the threshold of 0.8,
    and 1 in two million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``weight`` (total shingle count) and LSH ``buckets``."""
        bags = count_shingles(texts, self.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, self.bands * self.band_size), self.bands
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * self.bands, band_keys.ravel()
        )
        return to_struct_array(weight=bags.row_sums(bags.values), buckets=buckets)

    def bags(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of (``shingle``, ``occurrences``) structs for each text."""
        bags = count_shingles(texts, self.shingle_words)
        return bags.lists(
            to_struct_array(shingle=bags.columns, occurrences=bags.values)
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Compare each ``probe`` with all texts in the tile and return the edges that merge components."""
        bags = count_shingles(tile["text"].combine_chunks(), self.shingle_words)
        weights = bags.row_sums(bags.values)
        shingles = pa.array(bags.columns).dictionary_encode()
        shingle_ids = shingles.indices.to_numpy()
        probe_counts = np.zeros(len(shingles.dictionary), np.int64)
        components = tile["component"].combine_chunks().dictionary_encode()
        labels, edges = components.indices.to_numpy().copy(), []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            is_unlinked = labels != labels[probe]
            if not is_unlinked.any():
                break
            probe_slice = slice(bags.offsets[probe], bags.offsets[probe + 1])
            probe_counts[shingle_ids[probe_slice]] = bags.values[probe_slice]
            overlap = bags.row_sums(
                np.minimum(probe_counts.take(shingle_ids), bags.values)
            )
            probe_counts[shingle_ids[probe_slice]] = 0
            matches = np.unique(
                labels[
                    is_unlinked
                    & (overlap / (weights + weights[probe] - overlap) >= self.threshold)
                ]
            )
            edges += [(labels[probe], label) for label in matches]
            labels[np.isin(labels, matches)] = labels[probe]
        return pa.table(
            [
                components.dictionary.take(nodes)
                for nodes in np.array(edges, np.int32).reshape(-1, 2).T
            ],
            ["a", "b"],
        )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id``, ``class_size`` and ``duplicate`` flag.

    The ``class_id`` is the smallest id in the cluster (nulls last). Members whose id or text differs from that
    document's are duplicates. Full texts are compared, ignoring case and the whitespace between words. Null, empty and
    blank texts form a single cluster. Repeated input rows produce identical output rows. Other columns are ignored,
    and empty input gives an empty result.
    """
    digests = docs.select("doc_id", _text_digest().alias("digest"))
    is_duplicate = isnotnull("kept") & ~(
        col("kept") & col("doc_id").eqNullSafe(col("class_id"))
    )
    return skew_join(
        digests, _cluster_texts(docs, config), "digest", costly=True
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        is_duplicate.alias("duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of :func:`find_duplicate_clusters`, with all its columns.

    Ties on id are broken by text digest; if the digests also tie, an arbitrary one of those rows is kept.
    """
    duplicates = _cluster_texts(docs, config).filter(~col("kept"))
    packed = pack_row(
        docs, digest=_text_digest(), place=_doc_id_sort_key(col("doc_id"))
    )
    deduplicated = packed.groupBy("digest").agg(min_by("row", "place").alias("row"))
    return unpack_row(deduplicated.join(duplicates, "digest", "left_anti"))


def _text_digest() -> Column:
    """Return a 128-bit hash of the sanitized text."""
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32))


def _doc_id_sort_key(doc_id: Column) -> Column:
    return struct(doc_id.isNull().alias("unknown"), doc_id.alias("doc_id"))


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``class_id``, ``class_size`` and the ``kept`` flag for each text ``digest`` in a non-singleton cluster."""

    def build_clusters() -> DataFrame:
        texts = docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            sanitize_text("text").alias("text"),
        )
        sketch = apply_arrow_udf(
            config.sketches, col("text"), "struct<weight bigint, buckets array<bigint>>"
        )
        distinct_texts = materialize(
            texts.withColumn("sketch", sketch)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("sketch").alias("sketch"),
            )
        )
        components = _find_connected_components(
            distinct_texts.select("digest", "sketch.*"), texts, config
        )
        labeled = distinct_texts.drop("sketch").join(components, "digest", "left")
        non_singletons = labeled.filter(
            col("component").isNotNull() | (col("copies") > 1)
        )
        members = materialize(
            non_singletons.withColumn("component", coalesce("component", "digest"))
        )
        representative = F.min(
            _doc_id_sort_key(col("doc_id")).withField("digest", col("digest"))
        )
        aggs = {"first": representative, "class_size": F.sum("copies")}
        return with_totals(
            members, "component", find_hot_keys(members, "component", CROWD), aggs
        ).select(
            "digest",
            col("first.doc_id").alias("class_id"),
            "class_size",
            (col("digest") == col("first.digest")).alias("kept"),
        )

    return materialize_result(docs.sparkSession, build_clusters)


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``digest`` and ``component`` of every text that has at least one edge."""
    memberships = sketches.select(
        "digest", "weight", explode("buckets").alias("bucket")
    )
    with_bucket_aggs = partial(
        with_totals,
        key="bucket",
        hot=find_hot_keys(memberships, "bucket", CROWD),
        costly=True,
    )
    collisions = with_bucket_aggs(
        memberships, totals={"load": F.sum(_text_load())}, costly=False
    ).filter(col("load") > _text_load())
    with_reach = collisions.withColumn(
        "reach", F.sum("load").over(Window.partitionBy("digest"))
    ).drop("load")
    members = materialize(
        with_bucket_aggs(
            with_reach, totals={"pivot": F.max(struct("reach", "digest", "weight"))}
        )
    )
    distinct_texts = texts.groupBy("digest").agg(first("text").alias("text"))
    texts = materialize(
        distinct_texts.join(members.select("digest").distinct(), "digest", "left_semi")
    )

    non_pivots = members.filter(col("digest") != col("pivot.digest"))
    components = connected_components(
        _links(_build_pivot_tiles(non_pivots, config), texts, config)
    )
    labeled = non_pivots.drop("pivot").join(
        components.toDF("digest", "component"), "digest", "left"
    )
    labeled = labeled.withColumn("component", coalesce("component", "digest"))
    candidates = _prune_bucket_members(labeled, texts, config, with_bucket_aggs)
    if not candidates.isEmpty():
        components = _merged(
            components,
            _links(
                _build_exhaustive_tiles(candidates, with_bucket_aggs), texts, config
            ),
        )
    return components.toDF("digest", "component")


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components along new edges, whose endpoints are existing components or previously isolated texts."""
    if edges.isEmpty():
        return components
    new_components = connected_components(edges)
    relabeled = skew_join(
        components.filter("node != component"),
        new_components.toDF("component", "joint"),
        "component",
    )
    unchanged_roots = components.filter("node = component").join(
        new_components, "node", "left_anti"
    )
    return (
        relabeled.select("node", coalesce("joint", "component"))
        .union(unchanged_roots)
        .union(new_components)
    )


def _text_load() -> Column:
    return col("weight") + BASE_LOAD_PER_TEXT


def _min_max_aggs(value: Column) -> dict[str, Column]:
    """Return min and max aggregates, which differ when a group has more than one distinct value."""
    return {"least": F.min(value), "greatest": F.max(value)}


def _links(tiles: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the edges found within tiles, given rows of ``tile``, ``digest``, ``component`` and ``probe``."""
    tile_members = tiles.groupBy("tile", "digest", "component").agg(
        F.max("probe").alias("probe")
    )
    # Tile sizes are skewed. Unlike hash partitioning, range partitioning gives each task a similar number of texts.
    by_tile = (
        tile_members.join(texts, "digest")
        .drop("digest")
        .repartitionByRange("tile")
        .groupBy("tile")
    )
    # Materialize because a retried task may see its texts in a different order and connect them with different edges.
    return materialize(
        by_tile.applyInArrow(lambda tile: config.links(tile), "a binary, b binary")
    )


def _piece(load: Column) -> Column:
    """Return the index of the split that a text hashes to when ``load`` is divided into tile-sized splits."""
    return pmod(xxhash64("digest"), ceil(load / TILE_LOAD))


def _tile_indices(load: Column) -> Column:
    return sequence(lit(0), ceil(load / TILE_LOAD) - 1)


def _build_pivot_tiles(non_pivots: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles in which a single pivot probes the other members of its buckets that pass the length filter."""
    weight_cols = ("weight", "pivot.weight")
    candidates = non_pivots.filter(
        least(*weight_cols) / greatest(*weight_cols) >= config.threshold
    )
    tiles = candidates.select(
        xxhash64("pivot.digest", _piece(col("pivot.reach"))).alias("tile"),
        posexplode(array("digest", "pivot.digest")).alias("probe", "digest"),
    )
    return tiles.withColumns({"probe": col("probe") == 1, "component": col("digest")})


def _prune_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    with_bucket_aggs: _AggregateFn,
) -> DataFrame:
    """Keep the members that could still match another component in their bucket. The bounds never prune a true edge."""
    component_hash = xxhash64("component")
    multi_component = with_bucket_aggs(
        members, totals=_min_max_aggs(component_hash)
    ).filter("least < greatest")
    unresolved = materialize(
        multi_component.select(*members.columns, xxhash64("digest").alias("owner"))
    )
    if unresolved.isEmpty():
        return unresolved

    text_keys = unresolved.groupBy("digest").agg(
        F.min("owner").alias("owner"), F.min(component_hash).alias("side")
    )
    bag = apply_arrow_udf(
        config.bags, col("text"), "array<struct<shingle bigint, occurrences bigint>>"
    )
    shingles = materialize(
        text_keys.join(texts, "digest")
        .withColumn("bag", bag)
        .select("owner", "side", inline("bag"))
    )
    shingle_stats = with_totals(
        shingles,
        "shingle",
        find_hot_keys(shingles, "shingle"),
        _min_max_aggs(col("side")),
    )
    shared_counts = (
        shingle_stats.filter("least < greatest")
        .groupBy("owner")
        .agg(F.sum("occurrences").alias("shared"))
    )
    shared = col("shared")
    unshared = col("weight") - col("shared")
    candidates = unresolved.join(shared_counts, "owner").filter(
        shared / col("weight") >= config.threshold
    )

    # Any match adds its own unshared shingles to the union, and its weight is at least the bucket's minimum.
    with_bounds = with_bucket_aggs(
        candidates,
        totals={"lightest": F.min("weight"), "least_private": F.min(unshared)},
    )
    min_union_size = unshared + greatest("lightest", shared + col("least_private"))
    return materialize(
        with_bounds.filter(shared / min_union_size >= config.threshold).select(
            *members.columns
        )
    )


def _build_exhaustive_tiles(
    members: DataFrame, with_bucket_aggs: _AggregateFn
) -> DataFrame:
    """Build tiles in which each text outside the component of its bucket's best-connected text probes the bucket."""
    with_centre = with_bucket_aggs(
        members,
        totals={
            "centre": F.max(struct("reach", "component")),
            "whole": F.sum(_text_load()),
        },
    )
    is_outside = col("component") != col("centre.component")
    bucket_load = col("whole")
    probe_load = col("outside")
    unresolved = with_bucket_aggs(
        with_centre, totals={"outside": F.sum(when(is_outside, _text_load()))}
    ).filter(probe_load > 0)
    probe_flags = when(is_outside, lit([True, False])).otherwise(lit([False]))
    is_probe = col("probe")
    return (
        unresolved.withColumn("probe", explode(probe_flags))
        .withColumn(
            "row",
            explode(
                when(is_probe, array(_piece(probe_load))).otherwise(
                    _tile_indices(probe_load)
                )
            ),
        )
        .withColumn(
            "column",
            explode(
                when(is_probe, _tile_indices(bucket_load)).otherwise(
                    array(_piece(bucket_load))
                )
            ),
        )
        .withColumn("tile", xxhash64("bucket", "row", "column"))
    )

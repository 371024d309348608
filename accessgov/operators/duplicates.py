"""Detect duplicate application registrations by fuzzy name matching.

Two names are within edit distance 1 if and only if they share a *pattern*: the name with one wildcard that either
replaces a character or is inserted between two. Using patterns as blocking keys therefore finds all matches without
pairwise comparison. Each row is a *span*, representing the patterns of one name that have length ``size`` and their
wildcard at a position from ``start`` (inclusive) to ``stop`` (exclusive).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    left,
    lit,
    lower,
    regexp_replace,
    right,
    sequence,
    struct,
    xxhash64,
)

from accessgov.scale.components import connected_components
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import materialize

MIN_FUZZY_NAME_LENGTH = 8

# Spans are repeatedly split into this many parts until all are narrow enough to search position by position.
_NUM_SPAN_SPLITS = 4
_MAX_SEARCH_SPAN_WIDTH = 256


def _span_blocking_keys() -> list[Column]:
    """Return the blocking keys shared by all patterns in a span: department, length, prefix and suffix."""
    prefix = left("plain", "start")
    suffix = right("plain", col("size") - col("stop"))
    return [col("department"), col("size"), prefix, suffix]


def _split_spans(spans: DataFrame, width: Column) -> DataFrame:
    start, stop = col("start"), col("stop")
    return (
        spans.withColumn("width", width)
        .withColumn("start", explode(sequence(start, stop - 1, "width")))
        .withColumn("stop", least(start + col("width"), stop))
        .drop("width")
    )


def _narrow_candidate_spans(spans: DataFrame) -> DataFrame:
    """Split the spans and keep the subspans that share a blocking key. Only these can contain a shared pattern."""
    width = ceil((col("stop") - col("start")) / _NUM_SPAN_SPLITS).cast("int")
    subspans = _split_spans(spans, width).withColumn(
        "outside", xxhash64(*_span_blocking_keys())
    )
    shared_keys = materialize(
        subspans.groupBy("outside").count().filter(col("count") > 1).select("outside")
    )
    return materialize(
        skew_join(subspans, shared_keys, "outside", "left_semi").drop("outside")
    )


def _build_similar_name_edges(names: DataFrame) -> DataFrame:
    """Build edges from each name's ``first_app`` to the minimum ``first_app`` of each of its patterns.

    A pattern matches at most 37 distinct names: one per letter and digit, and one without the character.
    """
    length = F.length("plain")
    with_pattern_size = names.withColumn("size", explode(array(length, length + 1)))
    spans = _narrow_candidate_spans(
        with_pattern_size.withColumns({"start": lit(0), "stop": col("size")})
    )
    while not spans.filter(
        col("stop") - col("start") > _MAX_SEARCH_SPAN_WIDTH
    ).isEmpty():
        spans = _narrow_candidate_spans(spans)
    min_app_id = F.min("first_app").over(Window.partitionBy(*_span_blocking_keys()))
    edges = _split_spans(spans, lit(1)).select(
        col("first_app").alias("a"), min_app_id.alias("b")
    )
    return edges.filter(col("a") != col("b"))


def find_duplicate_groups(current_apps: DataFrame) -> DataFrame:
    """Group applications in a department whose normalized names are transitively linked by single edits.

    Names are reduced to lowercase letters and digits. Exact matches are merged first and represented by ``first_app``.
    """
    normalized_name = lower(regexp_replace("app_name", "[^A-Za-z0-9]+", ""))
    eligible_apps = current_apps.filter(
        F.length(normalized_name) >= MIN_FUZZY_NAME_LENGTH
    )
    name_key = struct("department", normalized_name.alias("plain"))
    keyed_apps = materialize(
        eligible_apps.select("app_id", "app_name", name_key.alias("name"))
    )
    distinct_names = materialize(
        keyed_apps.groupBy("name").agg(
            F.min("app_id").alias("first_app"), count("*").alias("apps")
        )
    )

    components = connected_components(
        _build_similar_name_edges(distinct_names.select("name.*", "first_app"))
    ).toDF("first_app", "chain")
    duplicate_names = materialize(
        distinct_names.join(components, "first_app", "left")
        .filter(isnotnull("chain") | (col("apps") > 1))
        .withColumn("chain", coalesce("chain", "first_app"))
    )
    groups = duplicate_names.groupBy("chain").agg(
        F.min("first_app").alias("group_id"), F.sum("apps").alias("group_size")
    )
    groups_by_name = materialize(
        skew_join(duplicate_names.select("name", "chain"), groups, "chain", "inner")
    )
    return skew_join(keyed_apps, groups_by_name, "name", "inner").select(
        "app_id", "app_name", "group_id", "group_size"
    )

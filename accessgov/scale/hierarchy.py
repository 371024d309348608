"""Hierarchy traversal by pointer jumping: each iteration doubles the distance, so it takes O(log depth) iterations.

Every node has at most one parent. A null or unknown parent terminates a path, and paths may lead into cycles.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from accessgov.functions.numbers import sum_columns
from accessgov.scale.components import connected_components
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import RollingCheckpoint, materialize


def find_first_external_ancestor(edges: DataFrame) -> DataFrame:
    """Return each node's first ``ancestor`` that is not a node of ``edges``, and the number of ``hops`` to it.

    ``edges`` has the columns ``node`` and ``parent``. The ancestor is null if the path ends in a null parent.
    Nodes whose path leads into a cycle within ``edges`` are omitted.
    """
    state = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("done"),
    )
    pending_count = None
    checkpoint = RollingCheckpoint(edges.sparkSession)
    while pending_count != 0:
        state = checkpoint.advance(partial(_double_ancestor_hops, state))
        previous_count = pending_count
        pending_count = state.filter(~col("done")).count()
        # Each iteration resolves at least one node of every acyclic path, so no progress means only cyclic ones remain.
        if pending_count == previous_count:
            break
    return state.filter("done").drop("done")


def _double_ancestor_hops(state: DataFrame) -> DataFrame:
    ancestor_state = state.toDF("ancestor", "next_ancestor", "next_hops", "next_done")
    is_internal = col("next_hops").isNotNull()
    advanced_df = skew_join(
        state.filter(~col("done")), ancestor_state, "ancestor"
    ).select(
        "node",
        when(is_internal, col("next_ancestor"))
        .otherwise(col("ancestor"))
        .alias("ancestor"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        (~is_internal | col("next_done")).alias("done"),
    )
    return state.filter("done").unionByName(advanced_df)


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all its descendants, following the ``parent`` column.

    After iteration k, a node holds the totals of the nodes fewer than 2^k levels below it and points 2^k levels up.
    Ancestor-descendant pairs (the transitive closure) are never enumerated.
    """
    state = initial_state = materialize(nodes.select("node", "parent", *measures))
    referenced_count = None
    checkpoint = RollingCheckpoint(nodes.sparkSession)
    while referenced_count != 0:
        state = checkpoint.advance(partial(_double_subtree_depth, state, measures))
        previous_count = referenced_count
        referenced_count = state.filter("pointed_at").count()
        # If doubling the distance leaves the number of referenced nodes unchanged, those nodes are cycle members.
        if referenced_count == previous_count:
            acyclic_totals = state.filter(~col("pointed_at")).select("node", *measures)
            return acyclic_totals.unionByName(
                _compute_cycle_totals(initial_state, state, measures)
            )
    return state.select("node", *measures)


def _double_subtree_depth(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    child_totals = state.groupBy(col("parent").alias("node")).agg(
        struct(*sum_columns(*measures)).alias("below")
    )
    grandparents = state.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    return (
        skew_join(state, grandparents, "parent")
        .join(child_totals, "node", "left")
        .select(
            "node",
            col("grandparent").alias("parent"),
            *(
                (col(name) + coalesce(f"below.{name}", lit(0))).alias(name)
                for name in measures
            ),
            col("below").isNotNull().alias("pointed_at"),
        )
    )


def _compute_cycle_totals(
    initial_state: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals for cycle members, whose descendants are exactly the nodes whose path leads into their cycle."""
    members = initial_state.join(state.filter("pointed_at"), "node", "left_semi")
    cycles = connected_components(
        members.select(col("node").alias("a"), col("parent").alias("b"))
    )
    node_measures = initial_state.drop("parent").join(
        state.select("node", "parent"), "node"
    )
    by_cycle = skew_join(
        node_measures, cycles.toDF("parent", "component"), "parent", "inner"
    ).groupBy("component")
    return skew_join(
        cycles, materialize(by_cycle.agg(*sum_columns(*measures))), "component"
    ).select("node", *measures)

"""Connected components by randomised contraction.

In each iteration, every node is merged into the neighbour with the minimum hash, and the graph of these leaders is
the input to the next iteration. This removes a constant fraction of the nodes regardless of graph shape, so the number
of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

Before any shuffle, each task computes the local components of its own edges. This further reduces the work, and
collapses a node with millions of edges to one row per task.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    row_number,
    xxhash64,
)

from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import materialize, materialize_result

# Bounds task memory; larger partitions are processed in multiple chunks.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (a representative node), given edges with endpoints ``a`` and ``b``."""
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    leaders_by_iteration = []
    for seed in count():
        rank_window = Window.partitionBy("node").orderBy("rank", "root")
        candidates = materialize(
            _find_local_roots(edges, seed).select(
                "node",
                "root",
                first("root").over(rank_window).alias("leader"),
                (row_number().over(rank_window) == 1).alias("chosen"),
            )
        )
        leaders = candidates.filter("chosen").select("node", "leader")
        leaders_by_iteration.append(leaders)
        row_count, unmerged_count = candidates.agg(
            F.count("*"), count_if(col("root") != col("leader"))
        ).first()
        if not unmerged_count:
            break
        root_leader_pairs = candidates.select(
            "root", col("leader").alias("a")
        ).distinct()
        contracted = (
            skew_join(root_leader_pairs, leaders.toDF("root", "b"), "root", "inner")
            .select("a", "b")
            .distinct()
        )
        # Full chunks contract the most, so use only as many partitions as the shrinking graph needs.
        edges = contracted.filter(col("a") != col("b")).repartition(
            math.ceil(row_count / EDGES_PER_CHUNK), "a", "b"
        )

    labels = leaders_by_iteration.pop()
    for leaders in reversed(leaders_by_iteration):
        joined = skew_join(leaders, labels.toDF("leader", "final"), "leader")
        labels = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in each chunk of edges to the minimum-``rank`` ``root`` reachable within that chunk."""
    chunk_size = EDGES_PER_CHUNK

    # These functions are nested so they are pickled by value and executors do not need this package installed.
    def union_find(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        parent = np.arange(len(ranks))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[a] != parent[b]
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield union_find(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield union_find(pa.Table.from_batches(buffer))

    ranked_edges = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    # Sort so that chunk boundaries are deterministic when a task is retried after executor loss.
    sorted_edges = ranked_edges.sortWithinPartitions("a_rank", "b_rank")
    node_type = edges.schema["a"].dataType.simpleString()
    return sorted_edges.mapInArrow(
        process_partition, f"node {node_type}, root {node_type}, rank bigint"
    )

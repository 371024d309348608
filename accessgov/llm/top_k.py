"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into m slices, so a score is the sum of m partial scores. For each query, every slice of every
candidate shard has a local list of partial scores. One task computes each list and emits only a small part of it
(Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004):

1. Each list emits its top k entries. The k-th best total among these candidates is the cutoff, a lower bound on the
   true k-th best score. Partial scores may be negative, so totals are computed exactly rather than bounded.
2. The cutoff is sent to each list, which emits all entries scoring at least 1/m of it. Any candidate that reaches the
   cutoff must be emitted by at least one list.
3. Candidates are pruned if they cannot reach the cutoff even with just under 1/m of it for each missing partial score.
   The missing partial scores of the remaining candidates are computed, and the top k are returned.

Scoring runs in tiles of one query block by one candidate shard, so task memory is independent of either table's size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from accessgov.errors import SourceError
from accessgov.scale.sequences import top_k_per_group
from accessgov.sources.workspace import materialize, materialize_all

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_SHARD = 2048

_PAIR_BATCH_SIZE = 1 << 14
_INT64_MIN = np.iinfo(np.int64).min
_TILE_KEYS = ["block", "shard"]
_ENTRIES_SCHEMA = (
    "block bigint, shard bigint, slice int, cells array<int>, scores array<bigint>"
)
_TOTALS_SCHEMA = (
    "block bigint, query bigint, query_id bigint, vec_id bigint, score bigint"
)


def quantise(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    vector = col(embedding) if isinstance(embedding, str) else embedding
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, num_slices: int = 2
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the query's own
    id are excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Identical rows
    are deduplicated, while different vectors with the same id are scored separately. Shorter vectors, including empty
    ones, are zero-padded. If either input is empty, so is the result. Raises ``SourceError`` if the vectors are large
    enough for a score to overflow 64 bits.

    Increasing ``num_slices`` makes each local list cheaper but weakens the threshold, so more entries are emitted.
    """
    # Among identical vectors only the k smallest ids can rank. Keep one extra in case one is the query's own id.
    pruned_candidates = top_k_per_group(
        _filter_valid_vectors(candidates), ["vector"], ["vec_id"], k + 1, "place"
    ).drop("place")
    queries, candidates = materialize_all(
        _filter_valid_vectors(queries), pruned_candidates
    )
    query_stats = _Extent.of(queries)
    candidate_stats = _Extent.of(candidates)
    dimensions = max(query_stats.dimensions, candidate_stats.dimensions, 1)
    max_score = query_stats.magnitude * candidate_stats.magnitude * dimensions
    if max_score >= 2**62:
        raise SourceError("the vectors are too large for scores of 64 bits")

    search = _TileSearch(
        k,
        num_slices,
        math.ceil(dimensions / num_slices),
        np.float64 if max_score < 2**53 else np.int64,
    )
    block_count = max(1, math.ceil(query_stats.rows / QUERIES_PER_BLOCK))
    shard_count = max(1, math.ceil(candidate_stats.rows / CANDIDATES_PER_SHARD))
    blocks, shards = materialize_all(
        _partition_vectors(queries, "block", block_count, "queries"),
        _partition_vectors(candidates, "shard", shard_count, "candidates"),
    )
    candidate_tiles = _replicate_rows(shards, "block", block_count)

    def rank_candidates(
        query_blocks: DataFrame,
        select_entries: Callable[[pa.StructScalar], pa.RecordBatch],
    ) -> DataFrame:
        query_tiles = _replicate_rows(query_blocks, "shard", shard_count)
        sides = (
            search.sliced(query_tiles, "queries"),
            search.sliced(candidate_tiles, "candidates"),
        )
        entries = _map_tiles(
            sides[0].join(sides[1].hint("merge"), [*_TILE_KEYS, "slice"]),
            select_entries,
            _ENTRIES_SCHEMA,
        )
        tile_entries = entries.groupBy(*_TILE_KEYS).agg(
            collect_list(struct("slice", "cells", "scores")).alias("lists")
        )
        tiles = tile_entries.join(query_tiles.hint("merge"), _TILE_KEYS).join(
            candidate_tiles.hint("merge"), _TILE_KEYS
        )
        total_scores = _map_tiles(tiles, search.resolve, _TOTALS_SCHEMA)
        return top_k_per_group(
            total_scores, ["block", "query"], [desc("score"), "vec_id"], k, "rank"
        )

    null_cutoffs = lit(None).cast("array<struct<query bigint, score bigint>>")
    initial_top_k = rank_candidates(
        blocks.withColumn("cutoffs", null_cutoffs), search.first_entries
    )
    cutoffs = (
        initial_top_k.filter(col("rank") == k)
        .groupBy("block")
        .agg(collect_list(struct("query", "score")))
    )
    with_cutoffs = materialize(
        blocks.join(cutoffs.toDF("block", "cutoffs"), "block", "left")
    )
    return rank_candidates(with_cutoffs, search.sufficient_entries).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _Extent:
    """Vector statistics: row count, maximum number of dimensions and maximum absolute component value."""

    rows: int
    dimensions: int
    magnitude: float

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Extent":
        magnitudes = transform("vector", lambda x: F.abs(x.cast("double")))
        stats = vectors.agg(
            count("*"), F.max(size("vector")), F.max(array_max(magnitudes))
        ).first()
        return cls(*(value or 0 for value in stats))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", isnotnull)
    ).distinct()


def _partition_vectors(
    vectors: DataFrame, partition_col: str, num_partitions: int, name: str
) -> DataFrame:
    """Hash-partition the vectors into one row per partition, collecting them in the array column ``name``."""
    grouped = vectors.groupBy(
        pmod(xxhash64("vec_id", "vector"), lit(num_partitions)).alias(partition_col)
    )
    return grouped.agg(collect_list(struct("vec_id", "vector")).alias(name))


def _replicate_rows(rows: DataFrame, index_col: str, num_replicas: int) -> DataFrame:
    return rows.withColumn(
        index_col, explode(sequence(lit(0).cast("bigint"), lit(num_replicas - 1)))
    )


def _map_tiles(
    tiles: DataFrame, step: Callable[[pa.StructScalar], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(step, batch.to_struct_array())

    return tiles.mapInArrow(process_batches, schema)


def _to_padded_matrix(
    vectors: pa.ListScalar, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of a block or shard and its vectors as a zero-padded matrix."""
    ids, components = vectors.values.flatten()
    matrix = np.zeros((len(ids), dimensions), np.int64)
    matrix[np.arange(dimensions) < components.value_lengths().to_numpy()[:, None]] = (
        components.flatten().to_numpy()
    )
    return ids.to_numpy(), matrix


@dataclass(frozen=True)
class _TileSearch:
    """Per-tile search steps. A cell is a flat score matrix index: query index * shard size + candidate index."""

    k: int
    slices: int
    slice_width: int
    exact_type: type

    def sliced(self, tiles: DataFrame, name: str) -> DataFrame:
        """Replicate each row per ``slice``, keeping only that slice of the vectors in the array column ``name``."""
        start = (col("slice") * self.slice_width + 1).cast("int")
        sliced_vectors = transform(
            name,
            lambda row: row.withField(
                "vector", F.slice(row["vector"], start, self.slice_width)
            ),
        )
        return _replicate_rows(tiles, "slice", self.slices).withColumn(
            name, sliced_vectors
        )

    def first_entries(self, tile: pa.StructScalar) -> pa.RecordBatch:
        """Phase 1: return the top ``k`` entries of each local list."""
        scores = self._local_lists(tile)
        limit = min(self.k, scores.shape[1])
        mask = np.zeros(scores.shape, bool)
        np.put_along_axis(
            mask, np.argpartition(scores, -limit, axis=1)[:, -limit:], True, axis=1
        )
        return self._entries(tile, scores, mask)

    def sufficient_entries(self, tile: pa.StructScalar) -> pa.RecordBatch:
        """Phase 2: return the entries of each local list that meet the query's uniform threshold."""
        scores = self._local_lists(tile)
        return self._entries(
            tile, scores, scores >= self._cutoffs(tile)[:, None] // self.slices
        )

    def resolve(self, tile: pa.StructScalar) -> pa.RecordBatch:
        """Return exact total scores for each query's top ``k`` among the candidates emitted by any local list."""
        query_ids, queries = _to_padded_matrix(
            tile["queries"], self.slices * self.slice_width
        )
        candidate_ids, candidates = _to_padded_matrix(
            tile["candidates"], self.slices * self.slice_width
        )
        slice_ids, emitted_cells, emitted_scores = tile["lists"].values.flatten()
        cells, cell_idx = np.unique(
            emitted_cells.flatten().to_numpy(), return_inverse=True
        )
        query_idx, candidate_idx = np.divmod(cells.astype(np.int64), len(candidate_ids))
        slice_idx = np.repeat(
            slice_ids.to_numpy(), emitted_cells.value_lengths().to_numpy()
        )
        partials = np.zeros((self.slices, len(cells)), np.int64)
        is_missing = np.ones((self.slices, len(cells)), bool)
        partials[slice_idx, cell_idx], is_missing[slice_idx, cell_idx] = (
            emitted_scores.flatten().to_numpy(),
            False,
        )

        cutoffs = self._cutoffs(tile)[query_idx]
        keep_mask = partials.sum(axis=0) >= cutoffs - is_missing.sum(axis=0) * (
            cutoffs // self.slices - 1
        )
        keep_mask |= cutoffs == _INT64_MIN
        for slice_id in range(self.slices):
            dims = slice(slice_id * self.slice_width, (slice_id + 1) * self.slice_width)
            missing_idx = np.flatnonzero(keep_mask & is_missing[slice_id])
            for pairs in np.array_split(
                missing_idx, len(missing_idx) // _PAIR_BATCH_SIZE + 1
            ):
                partials[slice_id, pairs] = (
                    queries[query_idx[pairs], dims]
                    * candidates[candidate_idx[pairs], dims]
                ).sum(axis=1)

        query_idx = query_idx[keep_mask]
        vec_ids = candidate_ids[candidate_idx[keep_mask]]
        scores = partials.sum(axis=0)[keep_mask]
        order = np.lexsort((vec_ids, -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self.k
        ]
        key_cols = {
            "block": np.full(len(top_idx), tile["block"].as_py()),
            "query": query_idx[top_idx],
        }
        result_cols = {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": vec_ids[top_idx],
            "score": scores[top_idx],
        }
        return pa.record_batch(key_cols | result_cols)

    def _local_lists(self, tile: pa.StructScalar) -> np.ndarray:
        """Return one row of partial scores per query, with self-matches masked as ``_INT64_MIN``."""
        query_ids, queries = _to_padded_matrix(tile["queries"], self.slice_width)
        candidate_ids, candidates = _to_padded_matrix(
            tile["candidates"], self.slice_width
        )
        scores = (
            queries.astype(self.exact_type) @ candidates.astype(self.exact_type).T
        ).astype(np.int64)
        scores[query_ids[:, None] == candidate_ids] = _INT64_MIN
        return scores

    @staticmethod
    def _cutoffs(tile: pa.StructScalar) -> np.ndarray:
        """Return each query's cutoff, or ``_INT64_MIN`` before phase 2 or if it has fewer than k candidates."""
        cutoffs = np.full(len(tile["queries"]), _INT64_MIN)
        if tile["cutoffs"].is_valid:
            query_idx, scores = tile["cutoffs"].values.flatten()
            cutoffs[query_idx.to_numpy()] = scores.to_numpy()
        return cutoffs

    @staticmethod
    def _entries(
        tile: pa.StructScalar, scores: np.ndarray, mask: np.ndarray
    ) -> pa.RecordBatch:
        cells = np.flatnonzero(mask & (scores != _INT64_MIN)).astype(np.int32)
        return pa.record_batch(
            {
                **{key: [tile[key].as_py()] for key in _TILE_KEYS},
                "slice": pa.array([tile["slice"].as_py()], pa.int32()),
                "cells": pa.ListArray.from_arrays([0, len(cells)], cells),
                "scores": pa.ListArray.from_arrays(
                    [0, len(cells)], scores.ravel()[cells]
                ),
            }
        )

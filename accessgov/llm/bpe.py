"""Byte-level byte-pair encoding (BPE) and decoding with a given merge rank table.

Text is pre-tokenised into pieces with a regex. The distinct pieces in a chunk of texts are bucketed by length into
padded matrices with one token per byte. Each pass merges the leftmost lowest-ranked pair in every row, shifts the
remaining tokens left, and drops rows with no merges left. Pairs are looked up in an array-backed hash table.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, size

from accessgov.llm.arrays import lengths_to_offsets, splitmix64, concat_ranges
from accessgov.llm.columns import (
    pack_row,
    unpack_row,
    sanitize_text,
    with_struct_fields,
)
from accessgov.llm.tasks import apply_arrow_udf, broadcast_model, to_struct_array

# Pre-tokenisation regex for the 50k rank files: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width, so the rare pieces longer than the widest matrix use a heap instead.
MATRIX_WIDTHS = (6, 9, 12, 16, 32, 128, 1024)

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A linear-probing hash table from token pairs to merged tokens, with vectorised lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._last_slot = (1 << (4 * len(merged) + 1).bit_length()) - 1
        self._keys = np.full(self._last_slot + 1, -1, np.int64)
        self._merged = np.full(self._last_slot + 1, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._last_slot

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token ID, which is also its rank, or ``_NO_MERGE`` if it cannot be merged."""
        keys, slots = self._hashed(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) & self._last_slot
        return self._merged[slots]

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, splitmix64(keys.view(np.uint64)).view(np.int64) & self._last_slot


class Tokenizer:
    """A byte-level BPE tokenizer with a pre-tokenisation regex and a vocabulary whose token IDs are merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local file with one base64-encoded token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        pieces_by_text = [self._pattern.findall(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(pieces_by_text)), pa.binary()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[piece_indices])[
            lengths_to_offsets([len(p) for p in pieces_by_text])
        ]
        all_ids = ids[concat_ranges(starts[piece_indices], counts[piece_indices])]
        return pa.ListArray.from_arrays(text_offsets.astype(np.int32), all_ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if the list is null or contains a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets,
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")

    def _encode_pieces(
        self, pieces: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, plus each piece's start offset and token count."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        counts = np.ones(len(pieces), np.int64)
        piece_bytes = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces), b""
        )[0].as_py()
        ids = self._byte_ids[np.frombuffer(piece_bytes, np.uint8)]

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        for prev_width, width in pairwise((0, *MATRIX_WIDTHS)):
            rows = np.flatnonzero(
                ~in_vocab & (lengths > prev_width) & (lengths <= width)
            )
            matrix = np.full((len(rows), width + 1), _NO_MERGE, np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = ids[
                concat_ranges(starts[rows], lengths[rows])
            ]
            merged = self._merge_matrix(matrix)
            counts[rows] = (merged != _NO_MERGE).sum(axis=1)
            ids[concat_ranges(starts[rows], counts[rows])] = merged[merged != _NO_MERGE]

        for row in np.flatnonzero(~in_vocab & (lengths > MATRIX_WIDTHS[-1])):
            merged = self._merge_from_heap(pieces[row].as_py())
            counts[row] = len(merged)
            ids[starts[row] : starts[row] + len(merged)] = merged
        return ids, starts, counts

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row until none remain. Invariant: the last column contains only padding."""
        result = np.full_like(ids, _NO_MERGE)
        ranks = np.full_like(ids, _NO_MERGE)
        has_next = ids[:, 1:] != _NO_MERGE
        ranks[:, :-1][has_next] = self._pairs.merged(
            ids[:, :-1][has_next], ids[:, 1:][has_next]
        )
        rows = np.arange(len(ids))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(rows)), merge_pos]
            active = token != _NO_MERGE
            result[rows[~active], : ids.shape[1]] = ids[~active]
            rows, ids, ranks, merge_pos, token = (
                array[active] for array in (rows, ids, ranks, merge_pos, token)
            )

            prefix_mask = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
            ids, ranks = (
                np.where(prefix_mask, array[:, :-1], array[:, 1:])
                for array in (ids, ranks)
            )
            row_idx = np.arange(len(rows))
            ids[row_idx, merge_pos] = token
            ranks[row_idx, merge_pos] = self._pairs.merged(
                token, ids[row_idx, merge_pos + 1]
            )
            ranks[row_idx, merge_pos - 1] = self._pairs.merged(
                ids[row_idx, merge_pos - 1], token
            )
        return result

    def _merge_from_heap(self, piece: bytes) -> list[int]:
        """Encode one very long piece using a min-heap, with the same merge order as :meth:`_merge_matrix`."""
        start_to_end = {start: start + 1 for start in range(len(piece))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        candidates = []

        def push_candidate(middle: int) -> None:
            if middle in end_to_start and middle in start_to_end:
                start = end_to_start[middle]
                end = start_to_end[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, middle, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if end_to_start.get(middle) == start and start_to_end.get(middle) == end:
                del end_to_start[middle], start_to_end[middle]
                start_to_end[start], end_to_start[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in start_to_end.items()]


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenise the full ``text`` column into ``token_ids``. Adds no special tokens and requires no shuffle.

    Null or empty text yields an empty array. Among pairs of equal rank, the leftmost merges first. All rows, including
    duplicates, and all columns are preserved, except that an existing ``token_ids`` column is replaced. Empty input
    yields empty output.
    """
    tokenizer_bc = broadcast_model(docs_df.sparkSession, tokenizer)
    token_ids = apply_arrow_udf(
        lambda texts: tokenizer_bc.value.encode(texts),
        sanitize_text("text"),
        "array<int>",
    )
    return docs_df.withColumn("token_ids", token_ids)


def decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``token_ids``; null if any ID is null or unknown."""
    tokenizer_bc = broadcast_model(docs_df.sparkSession, tokenizer)
    return docs_df.withColumn(
        "decoded",
        apply_arrow_udf(
            lambda ids: tokenizer_bc.value.decode(ids), col("token_ids"), "binary"
        ),
    )


def encode_and_verify(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like :func:`encode`, but also add ``n_tokens`` and two SHA-256 checksums for auditing the result.

    ``ids_sha256`` is the hash of the space-separated decimal token IDs. ``decoded_sha256`` is the hash of the decoded
    bytes, and equals the hash of the input text if the round trip is lossless.
    """
    tokenizer_bc = broadcast_model(docs_df.sparkSession, tokenizer)

    # Encode and decode in one UDF, since each Python step in a task needs its own worker process and buffers.
    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer_bc.value.decode(ids))

    round_trip = apply_arrow_udf(
        encode_and_decode,
        sanitize_text("row.text"),
        "struct<token_ids array<int>, decoded binary>",
    )
    audit_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return unpack_row(
        with_struct_fields(pack_row(docs_df), round_trip).withColumns(audit_cols),
        "token_ids",
        *audit_cols,
    )

"""Word shingle bags and MinHash signatures whose collision probability equals the weighted Jaccard similarity.

Implements BagMinHash (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018). A shingle's weight, its
occurrence count, is discretised into unit-width levels. Each (shingle, level) pair has its own Poisson process, whose
points are assigned to random signature components; each component keeps the minimum arrival time over the levels
covered by the bag's weights. The processes form a hierarchy: one process represents a range of levels, and is split
in half only while its first point is early enough to affect the signature. Most shingles therefore cost one hash,
and a shingle that occurs a million times costs little more than one that occurs once.

All random numbers are derived by hashing the shingle and its levels, so the points are consistent across bags.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from accessgov.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
)

# Leaves 16 bits of a 64-bit sort key for the text's row index within its chunk.
SHINGLE_BITS = 48

# Approximate number of points to sample per iteration, even when few processes are still active.
_POINTS_PER_STEP = 1 << 15


def count_shingles(texts: pa.Array, shingle_size: int) -> SparseRows:
    """Return the hashes and counts of each text's shingles of ``shingle_size`` words.

    Texts are lowercased and split on whitespace. A text with fewer words, even an empty one, yields one shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    lengths = words.value_lengths().to_numpy()
    encoded_words = words.flatten().dictionary_encode()
    vocab = encoded_words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    padded_lengths = np.maximum(lengths, shingle_size)
    offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], lengths)] = word_hashes[
        encoded_words.indices.to_numpy()
    ]
    ngram_hashes = padded_hashes
    for i in range(1, shingle_size):
        ngram_hashes = splitmix64(ngram_hashes[:-1]) ^ padded_hashes[i:]

    counts = padded_lengths - shingle_size + 1
    shingles = ngram_hashes[concat_ranges(offsets[:-1], counts)] >> (64 - SHINGLE_BITS)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << SHINGLE_BITS, counts
    )
    return SparseRows.counting(row_prefixes | shingles, len(texts), 1 << SHINGLE_BITS)


def compute_signatures(bags: SparseRows, signature_size: int) -> np.ndarray:
    """Compute one signature per bag, holding the minimum arrival time for each component. Bags must be non-empty.

    Points are sampled up to a time horizon by which most bags have a point in every component. The remaining bags
    are retried with the horizon doubled. The result does not depend on the horizon.
    """
    signatures = np.empty((len(bags), signature_size))
    pending = np.arange(len(bags))
    target_points = signature_size * (np.log(signature_size) + 2.5)
    while len(pending):
        horizons = target_points / bags.row_sums(bags.values)
        min_times = _min_arrival_times(
            _split_to_leaves(_init_top_level_processes(bags, horizons), horizons),
            horizons,
            signature_size,
        )
        signatures[pending] = min_times
        incomplete = np.flatnonzero(np.isinf(min_times).any(axis=1))
        pending = pending[incomplete]
        bags = bags.take(incomplete)
        target_points = 2 * target_points
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Keys are seeded with the band index to keep different bands distinct."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for i in range(bands.shape[2]):
        keys = splitmix64(keys) ^ bands[:, :, i]
    return splitmix64(keys).view(np.int64)


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering one shingle's weight levels in ``(low, low + width]``."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    first_point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))

    def relevant(self, horizons: np.ndarray) -> "_Processes":
        return self.where(
            (self.low < self.weight) & (self.first_point <= horizons[self.bag])
        )


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _exponential_variates(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponential variates with rate 1."""
    return -np.log(((random_bits >> 11).view(np.int64) + 1) / 2.0**53)


def _init_top_level_processes(bags: SparseRows, horizons: np.ndarray) -> _Processes:
    """Create the relevant top-level processes, for the level ranges 1, 2, 3-4, 5-8 and so on."""
    bag, weight, shingle = bags.row_numbers, bags.values, bags.columns.view(np.uint64)
    parts, low = [], 0
    while len(bag):
        width, seed = max(low, 1), splitmix64(
            shingle ^ np.uint64(len(parts) << SHINGLE_BITS)
        )
        ranges = (np.broadcast_to(value, bag.shape) for value in (low, width))
        parts.append(
            _Processes(
                bag, weight, *ranges, seed, _exponential_variates(seed) / width
            ).relevant(horizons)
        )
        low += width
        remaining = np.flatnonzero(weight > low)
        bag, weight, shingle = bag[remaining], weight[remaining], shingle[remaining]
    return _concat_processes(parts)


def _split_to_leaves(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes down to single levels. One child inherits the parent's first point; the other's is delayed."""
    leaves = [processes.where(processes.width == 1)]
    while len((parents := processes.where(processes.width > 1)).bag):
        children, width = [], parents.width // 2
        for side in (0, 1):
            seed = splitmix64(~parents.seed - np.uint64(side))
            delay = np.where(
                parents.seed & 1 == side, 0, _exponential_variates(seed) / width
            )
            child_fields = (
                parents.low + side * width,
                width,
                seed,
                parents.first_point + delay,
            )
            children.append(
                _Processes(parents.bag, parents.weight, *child_fields).relevant(
                    horizons
                )
            )
        processes = _concat_processes(children)
        leaves.append(processes.where(processes.width == 1))
    return _concat_processes(leaves)


def _min_arrival_times(
    leaves: _Processes, horizons: np.ndarray, signature_size: int
) -> np.ndarray:
    """Simulate each leaf process up to its bag's horizon and return the minimum arrival time per component."""
    min_times = np.full(len(horizons) * signature_size, np.inf)
    bag = leaves.bag
    seed = leaves.seed
    next_point = leaves.first_point
    num_drawn = 0
    while len(bag):
        steps = min(max(1, _POINTS_PER_STEP // len(bag)), 2 * num_drawn + 1)
        # The low bits of a draw select the component, and the high bits give the next inter-arrival time.
        draws = splitmix64(
            seed + np.arange(num_drawn, num_drawn + steps, dtype=np.uint64)[:, None]
        )
        times = np.vstack([next_point, _exponential_variates(draws)])
        for step in range(steps):
            times[step + 1] += times[step]
        in_horizon = times <= horizons[bag]
        components = ((draws & 0xFFFFFF) * signature_size >> 24).view(np.int64)
        np.minimum.at(
            min_times,
            (bag * signature_size + components)[in_horizon[:-1]],
            times[:-1][in_horizon[:-1]],
        )
        active = np.flatnonzero(in_horizon[-1])
        bag = bag[active]
        seed = seed[active]
        next_point = times[-1, active]
        num_drawn = num_drawn + steps
    return min_times.reshape(-1, signature_size)

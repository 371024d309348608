"""Document fingerprints based on FracMinHash sketches, implemented with built-in Spark functions.

A sketch contains every word-shingle hash of a text that falls in the lowest fixed fraction of the hash range (Irber
et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Sketch size therefore grows with
the text, and all sketches sample the same shingles. Unlike fixed-size sketches, this can detect that a paragraph is
contained in a book. It also makes the sketch of several texts the union of their individual sketches.

A short text may have no hash below the threshold. Its sketch then falls back to its minimum hash, so that short texts
remain distinguishable. Merging preserves this rule.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from accessgov.llm.columns import sanitize_text

_HASH_BITS = 63


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches that keep the lowest ``fraction`` of hashes of ``shingle_words``-word shingles."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Return the sketch of the full text, regardless of length, as a sorted array of distinct hashes.

        The text is lowercased and split on whitespace. A text with too few words forms a single shingle, and null
        is treated as an empty string.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.shingle_words)), 64 - _HASH_BITS
                )

            last_start = greatest(size(words) - (self.shingle_words - 1), lit(1))
            return transform(sequence(lit(1), last_start), hash_shingle_at)

        words = regexp_extract_all(lower(sanitize_text(text)), lit(r"\S+"), 0)
        return self._retained(_evaluate_once(words, hash_shingles))

    def merge(self, *sketches: Column | str) -> Column:
        """Merge sketches into one that represents the union of their shingles."""
        return self._retained(concat(*sketches))

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the query's shingles found in the reference, which may be arbitrarily larger.

        Return null (insufficient evidence) if the query has no hash below the threshold and the sketches are disjoint.
        """
        overlap = size(array_intersect(query, reference))
        return when(
            (overlap > 0) | (array_min(query) <= self._greatest_hash),
            overlap / size(query),
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles that a sketch represents."""
        return (
            size(F.filter(sketch, lambda value: value <= self._greatest_hash))
            / self.fraction
        )

    @property
    def _greatest_hash(self) -> int:
        return int(self.fraction * 2**_HASH_BITS) - 1

    def _retained(self, hashes: Column) -> Column:
        def apply_threshold(values: Column) -> Column:
            below_threshold = F.filter(
                values, lambda value: value <= self._greatest_hash
            )
            return sort_array(array_union(below_threshold, array(array_min(values))))

        return _evaluate_once(hashes, apply_threshold)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def serialize_sketch(sketch: Column | str) -> Column:
    """Serialize a sketch as a string of dot-separated hexadecimal hashes."""
    return concat_ws(".", transform(sketch, lambda value: F.hex(value)))


def deserialize_sketch(fingerprint: Column | str) -> Column:
    """Parse a string produced by :func:`serialize_sketch` back into a sketch."""
    return transform(
        split(fingerprint, r"\."), lambda hex_str: conv(hex_str, 16, 10).cast("bigint")
    )


def with_fingerprints(docs_df: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add the ``sketch`` of each ``text`` and its serialized form, ``fingerprint``, without a shuffle.

    Identical texts get identical fingerprints; null, empty and blank texts all share one. All rows are preserved,
    including duplicates, as are all columns except an existing ``sketch`` or ``fingerprint``, which is replaced.
    Empty input produces empty output.
    """
    return docs_df.withColumn("sketch", sketcher.sketch("text")).withColumn(
        "fingerprint", serialize_sketch("sketch")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element of a nested array function."""
    return transform(array(value), func)[0]

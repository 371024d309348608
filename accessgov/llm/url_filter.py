"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's score is its mean
per-character log-likelihood ratio (rejected over accepted), calibrated into a probability on held-out URLs.
The most frequent n-grams are broadcast. The rest are stored in a table and joined to the URLs that contain them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from accessgov.llm.arrays import to_code_points, lengths_to_offsets, splitmix64
from accessgov.llm.calibration import PlattScale
from accessgov.llm.columns import (
    pack_row,
    unpack_row,
    sanitize_text,
    with_struct_fields,
)
from accessgov.llm.tasks import (
    CHUNK_SIZE,
    ROW_OVERHEAD,
    chunks,
    apply_arrow_udf,
    broadcast_model,
    to_struct_array,
)
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import (
    materialize,
    materialize_result,
    save,
    create_scratch_folder,
    scratch_scope,
)

ALLOW, BLOCK = "allow", "block"

# Absolute discount subtracted from every count and redistributed to lower-order contexts.
DISCOUNT = 0.75
# Labelled URLs are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sentinels outside the Unicode range delimit each URL. Unseen characters get the probability of a random byte.
_START, _END = 0x110000, 0x110001
_UNSEEN_PROBABILITY = 1 / 256
_EMPTY_CONTEXT = 0

_CLASSES = ("accepted", "rejected")
# Per class: the n-gram's count, and the sum of the discounted counts of the n-grams that extend it.
_COUNT_COLUMNS = (*_CLASSES, *(f"{name}_continued" for name in _CLASSES))
_SCORES_SCHEMA = "struct<log_ratio double, block_probability double>"


class Rule(NamedTuple):
    """Allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path as one text, such as ``example.org/es/``."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and that rule's ``verdict``.

    Host and path are empty if the URL is null or has no ``://``. Rule and verdict are null if no rule matches.
    Among rules of equal length, block rules take precedence.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return with_struct_fields(
        parsed,
        coalesce(*rule_matches, lit(None).cast("struct<rule string, verdict string>")),
    )


def _hash_ngrams(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Return the padded URLs' offsets and, per context length, the positions, context hashes and n-gram hashes."""
    code_points, lengths = to_code_points(
        [f" {url.lower()} " for url in urls.to_pylist()]
    )
    symbols = code_points.astype(np.uint64)
    offsets = lengths_to_offsets(lengths)
    symbols[offsets[:-1]], symbols[offsets[1:] - 1] = _START, _END
    positions = np.arange(len(symbols))
    contexts = np.full(len(symbols), _EMPTY_CONTEXT, np.uint64)
    by_order = []
    for _ in range(order + 1):
        ngrams = splitmix64(contexts ^ symbols[positions])
        by_order.append((positions, contexts.view(np.int64), ngrams.view(np.int64)))
        has_next = symbols[positions] != _END
        positions = positions[has_next] + 1
        contexts = ngrams[has_next]
    return offsets, by_order


@dataclass(frozen=True)
class GramCounts:
    """Lookup table of sorted n-gram hashes and their counts. A trailing row of zeros represents missing n-grams."""

    grams: np.ndarray
    figures: np.ndarray

    @classmethod
    def from_table(cls, counts: pa.Table) -> "GramCounts":
        """Build the lookup from an Arrow table with one row per ``gram``."""
        counts = counts.sort_by("gram")
        count_matrix = np.column_stack(
            [np.append(counts[name].to_numpy(), 0.0) for name in _COUNT_COLUMNS]
        )
        return cls(counts["gram"].to_numpy(), count_matrix)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each n-gram hash, or -1 if it is missing."""
        if not len(self.grams):
            return np.full(len(hashes), -1)
        rows = np.minimum(np.searchsorted(self.grams, hashes), len(self.grams) - 1)
        return np.where(self.grams[rows] == hashes, rows, -1)


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, smoothed with interpolated absolute discounting.

    A character's probability is its n-gram's discounted count divided by the context count, plus the remaining
    probability mass times its probability under the next shorter context. The ``frequent`` n-grams are held in
    memory, and any others in the ``rare`` DataFrame.
    """

    order: int
    frequent: GramCounts
    rare: DataFrame | None = None
    scale: PlattScale | None = None

    def log_ratios(
        self, urls: pa.Array, rare_counts: GramCounts | None = None
    ) -> np.ndarray:
        """Return each URL's log-likelihood ratio (rejected over accepted), averaged over its characters and end symbol.

        A model with ``rare`` n-grams requires ``rare_counts`` for these URLs, which :func:`score_urls` supplies.
        """
        if self.rare is not None and rare_counts is None:
            raise ValueError("part of this model is in a table; use score_urls")
        tables = (
            [self.frequent] if rare_counts is None else [self.frequent, rare_counts]
        )

        def lookup_counts(hashes: np.ndarray) -> list[np.ndarray]:
            return np.hsplit(
                sum(table.figures[table.rows(hashes)] for table in tables), 2
            )

        offsets, by_order = _hash_ngrams(urls, self.order)
        probs = np.full((offsets[-1], 2), _UNSEEN_PROBABILITY)
        for positions, contexts, ngrams in by_order:
            (counts, _), (total, discounted_total) = lookup_counts(
                ngrams
            ), lookup_counts(contexts)
            total = np.maximum(total, 1)
            probs[positions] = (
                np.maximum(counts - DISCOUNT, 0)
                + (total - discounted_total) * probs[positions]
            ) / total
        char_log_ratios = np.log(probs[:, 1] / probs[:, 0])
        char_log_ratios[offsets[:-1]] = 0
        return np.add.reduceat(char_log_ratios, offsets[:-1]) / (np.diff(offsets) - 1)

    def score(
        self, urls: pa.Array, rare_counts: GramCounts | None = None
    ) -> pa.StructArray:
        """Return each URL's ``log_ratio`` and ``block_probability``. The probability is 0 for an uncalibrated model."""
        ratios = self.log_ratios(urls, rare_counts)
        probabilities = self.scale(ratios) if self.scale else np.zeros(len(urls))
        return to_struct_array(log_ratio=ratios, block_probability=probabilities)

    def lacking(self, urls: pa.Array) -> np.ndarray:
        """Return the URLs' distinct n-gram hashes that are missing from ``frequent``."""
        ngrams = np.unique(
            np.concatenate(
                [ngrams for _, _, ngrams in _hash_ngrams(urls, self.order)[1]]
            )
        )
        return ngrams[self.frequent.rows(ngrams) < 0]


def _with_continuation_counts(counts: DataFrame) -> DataFrame:
    """Aggregate ``_COUNT_COLUMNS`` for each ``gram`` and for the empty context, which occurs once per character."""
    is_unigram = (col("context") == _EMPTY_CONTEXT).cast("int")
    ngram_values = [*map(col, _CLASSES), lit(0), lit(0)]
    context_values = [col(name) * is_unigram for name in _CLASSES]
    context_values += [greatest(col(name) - DISCOUNT, lit(0.0)) for name in _CLASSES]
    contributions = [
        struct(
            col(key).alias("gram"),
            *(
                value.cast("double").alias(name)
                for name, value in zip(_COUNT_COLUMNS, values)
            ),
        )
        for key, values in (("gram", ngram_values), ("context", context_values))
    ]
    by_ngram = counts.select(inline(array(*contributions))).groupBy("gram")
    return by_ngram.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def fit_url_model(
    examples: DataFrame, order: int = 6, max_grams: int = 1_000_000
) -> UrlModel:
    """Fit a model on labelled examples (``url``, ``rejected``), ignoring those with a null label.

    Contexts are up to ``order`` characters long, and n-grams that occur only once are pruned. The ``max_grams`` most
    frequent n-grams are broadcast and the rest are saved to a scratch table, so that limit affects performance but
    not scores. Unless the holdout set contains both classes, the model cannot be calibrated and blocks nothing.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_rejected = batch["rejected"].to_numpy(zero_copy_only=False)
            for rejected in (False, True):
                for urls in chunks(batch["url"].filter(is_rejected == rejected)):
                    for _, contexts, ngrams in _hash_ngrams(urls, order)[1]:
                        unique_ngrams, first_index, freq = np.unique(
                            ngrams, return_index=True, return_counts=True
                        )
                        keys = {"gram": unique_ngrams, "context": contexts[first_index]}
                        yield pa.record_batch(
                            keys
                            | {
                                "accepted": freq * (not rejected),
                                "rejected": freq * rejected,
                            }
                        )

    model_dir = create_scratch_folder(examples.sparkSession)
    with scratch_scope():
        labelled = materialize(
            examples.select(sanitize_text("url").alias("url"), "rejected").dropna()
        )
        is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
        counts = (
            labelled.filter(~is_holdout)
            .mapInArrow(
                count_ngrams,
                "gram bigint, context bigint, accepted bigint, rejected bigint",
            )
            .groupBy("gram", "context")
            .agg(
                F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
            )
        )
        total_count = col("accepted") + col("rejected")
        frequent = all_ngrams = materialize(
            _with_continuation_counts(counts.filter(total_count > 1))
        )
        rare = None
        if all_ngrams.count() > max_grams:
            frequent = materialize(
                all_ngrams.orderBy(total_count.desc(), "gram").limit(max_grams)
            )
            rare = save(
                all_ngrams.join(frequent, "gram", "left_anti"), f"{model_dir}/rare"
            )
        model = UrlModel(order, GramCounts.from_table(frequent.toArrow()), rare)
        score_histogram = (
            score_urls(labelled.filter(is_holdout), model)
            .groupBy(F.round("log_ratio", 3).alias("ratio"))
            .agg(count_if("rejected"), count_if(~col("rejected")))
            .toArrow()
            .sort_by("ratio")
        )
    return replace(
        model,
        scale=PlattScale.fit(
            *(column.to_numpy() for column in score_histogram.columns)
        ),
    )


def _score_urls_by_join(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Compute ``scores`` per distinct ``url`` by hashing URLs into chunks and joining each to its rare n-grams."""
    model_bc = broadcast_model(urls.sparkSession, replace(model, rare=None))

    def find_missing_ngrams(key: tuple, chunk: pa.Table) -> pa.Table:
        ngrams = model_bc.value.lacking(chunk["url"].combine_chunks())
        return pa.table(
            {"wanted_by": np.full(len(ngrams), key[0].as_py()), "gram": ngrams}
        )

    def score_chunk(chunk: pa.Table, rare_counts: pa.Table) -> pa.Table:
        chunk_urls = chunk["url"].combine_chunks()
        return pa.table(
            {
                "url": chunk_urls,
                "scores": model_bc.value.score(
                    chunk_urls, GramCounts.from_table(rare_counts)
                ),
            }
        )

    distinct_urls = materialize(urls.distinct())
    total_bytes = (
        distinct_urls.agg(F.sum(octet_length("url") + ROW_OVERHEAD)).first()[0] or 0
    )
    chunk_id = pmod(xxhash64(lit("chunk"), "url"), lit(total_bytes // CHUNK_SIZE + 1))
    by_chunk = distinct_urls.withColumn("chunk", chunk_id).groupBy("chunk")
    rare_counts = by_chunk.applyInArrow(
        find_missing_ngrams, "wanted_by bigint, gram bigint"
    ).join(model.rare, "gram")
    return by_chunk.cogroup(rare_counts.groupBy("wanted_by")).applyInArrow(
        score_chunk, f"url string, scores {_SCORES_SCHEMA}"
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the model's ``log_ratio`` and ``block_probability``, computed over each full ``url``.

    A shuffle is required only if the model is too large to broadcast in full.
    """
    spark = pages.sparkSession
    url = sanitize_text("url")
    if model.rare is None:
        model_bc = broadcast_model(spark, model)
        return with_struct_fields(
            pages,
            apply_arrow_udf(
                lambda urls: model_bc.value.score(urls), url, _SCORES_SCHEMA
            ),
        )
    scores = materialize_result(
        spark, lambda: _score_urls_by_join(pages.select(url.alias("url")), model)
    )
    scored = skew_join(pack_row(pages, url=url), scores, "url")
    return unpack_row(
        scored.select("row", "scores.*"), "log_ratio", "block_probability"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each ``url`` the ``verdict`` of its matching rule, falling back to the model's prediction.

    If no ``model`` is given, one is fitted on the URLs that match a rule. The columns added by :func:`apply_rules`
    and :func:`score_urls` overwrite any with the same names; other columns are preserved. Null URLs are treated as
    empty, and long URLs are not truncated. The model blocks only probabilities strictly above ``threshold``.
    Duplicate rows get the same verdict, and empty input produces empty output.
    """
    with_rules = apply_rules(pages, rules)
    model = model or fit_url_model(
        with_rules.select("url", (col("verdict") == BLOCK).alias("rejected"))
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return score_urls(with_rules, model).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )

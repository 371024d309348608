"""Document language identification using logistic regression on character n-gram TF-IDF features."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_extract,
    substr,
    xxhash64,
)

from accessgov.errors import SourceError
from accessgov.functions.literals import typed_lit
from accessgov.llm.arrays import SPACE, SparseRows, to_code_points, normalize_letters
from accessgov.llm.calibration import fit_temperature, softmax
from accessgov.llm.columns import (
    pack_row,
    uniform_hash,
    unpack_row,
    sanitize_text,
    with_struct_fields,
)
from accessgov.llm.ftrl import FtrlConfig, logits
from accessgov.llm.rarity import compute_idf
from accessgov.llm.tasks import apply_arrow_udf, broadcast_model, to_struct_array
from accessgov.sources.workspace import cached, materialize, scratch_scope

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits. The remaining bits of a 32-bit sort key hold the text's index in its chunk.
FEATURE_BITS = 16
MAX_LANGUAGES = 256

# Each sampled text is augmented with one excerpt of each length. Trained on full texts alone, the model would rely on
# so few n-grams that short texts would often contain none, and would be too confident to calibrate.
EXCERPT_LENGTHS = (16, 24, 40, 80)
TEXTS_PER_PARTITION = 1_500
CALIBRATION_FRACTION = 0.15

# Fibonacci hashing multiplier: the odd number nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def count_grams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each text's lowercased words, with each word padded by spaces."""
    code_points, lengths = to_code_points([f" {text} " for text in texts.to_pylist()])
    symbols = normalize_letters(code_points)
    in_word = symbols != SPACE
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    hashes, keys = symbols * _HASH_MULTIPLIER, []
    for ngram_length in range(1, MAX_NGRAM_LENGTH + 1):
        in_word_masks = [
            in_word[offset : len(hashes) + offset] for offset in range(ngram_length)
        ]
        is_valid = (
            np.logical_and.reduce(in_word_masks[1:-1])
            if ngram_length > 2
            else in_word_masks[0] | in_word_masks[-1]
        )
        keys.append(
            (hashes >> (32 - FEATURE_BITS) | row_bits[: len(hashes)]).compress(is_valid)
        )
        hashes = (hashes[:-1] ^ symbols[ngram_length:]) * _HASH_MULTIPLIER
    return SparseRows.counting(np.concatenate(keys), len(texts), 1 << FEATURE_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with alphabetically sorted languages, a sparse weight row for each, and a calibration temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of uncalibrated logits per text."""
        return logits(count_grams(texts).tf_idf(self.idf), self.weights).astype(
            np.float64
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text as ``lang_pred`` and its probability as ``score``."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = softmax(self.logits(texts) / self.temperature)[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letters] = probs.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 3_000,
    config: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    IDF is computed over all labelled documents. The weights and the temperature are fitted on disjoint splits of a
    hash-based sample, capped at roughly ``texts_per_language`` distinct texts per language.
    """
    examples_df = labelled_df.filter(col("lang").isNotNull()).select(
        sanitize_text("text").alias("text"), "lang"
    )
    lang_counts = dict(
        sorted(examples_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise SourceError(f"there are more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageModel((), np.empty(0), np.empty(0))
    idf = compute_idf(examples_df, count_grams, 1 << FEATURE_BITS).astype(np.float32)

    label = typed_lit(
        {lang: index for index, lang in enumerate(lang_counts)}, "map<string,int>"
    )[col("lang")]
    sample_rate = typed_lit(
        [texts_per_language / count for count in lang_counts.values()], "array<double>"
    )[label]
    sample_size = sum(min(count, texts_per_language) for count in lang_counts.values())
    with scratch_scope():
        sample_df = materialize(
            examples_df.filter(uniform_hash("text") < sample_rate)
            .select("text", label.alias("label"))
            .distinct()
        )
        # Skip the holdout for small samples: training needs every text, and there are too few to fit a temperature.
        is_holdout = uniform_hash(lit("calibration"), "text") < (
            CALIBRATION_FRACTION if sample_size >= 100 else 0
        )
        train_df = _augment_with_excerpts(sample_df.filter(~is_holdout))
        holdout_df = _augment_with_excerpts(sample_df.filter(is_holdout))
        with cached(
            _build_tfidf_vectors(
                train_df, idf, math.ceil(sample_size / TEXTS_PER_PARTITION)
            )
        ) as vectors_df:
            model = LanguageModel(
                tuple(lang_counts),
                idf,
                config.train(vectors_df, len(lang_counts), len(idf)),
            )
        return replace(model, temperature=_calibrate_temperature(holdout_df, model))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score`` for each full ``text``, without a shuffle.

    Term frequencies are raw counts, so the parts of a mixed-language text are weighted by length. A text that is null
    or has no letters gets ``und`` with score 0, as does every text if the model has no languages. Ties are broken
    alphabetically. All rows are preserved, including duplicates, and other columns pass through without affecting
    the result. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs_df.sparkSession, model)
    return_type = "struct<lang_pred string, score double>"
    return with_struct_fields(
        docs_df,
        apply_arrow_udf(
            lambda texts: model_bc.value.predict(texts),
            sanitize_text("text"),
            return_type,
        ),
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents, unchanged, predicted to be in one of ``languages`` with probability at least ``min_score``.

    By default all of the model's languages are allowed, so only texts with no letters or a low score are dropped.
    A model with no languages cannot score texts, so by default it keeps every text that contains a letter.
    """
    if not model.languages and languages is None:
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(pack_row(docs_df, text=col("text")), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    return unpack_row(predictions_df.filter(is_allowed & (col("score") >= min_score)))


def _augment_with_excerpts(sample_df: DataFrame) -> DataFrame:
    """Return the labelled texts plus excerpts taken at pseudo-random offsets and trimmed to word boundaries."""
    excerpts = []
    for length in map(lit, EXCERPT_LENGTHS):
        start = (uniform_hash(length, "text") * F.length("text")).cast("int") + 1
        excerpts.append(
            regexp_extract(substr("text", start, length), r"(?s)\s(.*)\s", 1)
        )
    return sample_df.select(
        "label", explode(array("text", *excerpts)).alias("text")
    ).filter(col("text") != "")


def _build_tfidf_vectors(
    passages_df: DataFrame, idf: np.ndarray, num_partitions: int
) -> DataFrame:
    """Convert passages to labelled TF-IDF vectors in a deterministic pseudo-random order."""

    def vectorise(texts: pa.Array) -> pa.StructArray:
        vectors = count_grams(texts).tf_idf(idf)
        columns = vectors.columns.astype(np.int32)
        return to_struct_array(
            columns=vectors.lists(columns), values=vectors.lists(vectors.values)
        )

    shuffled_df = passages_df.repartition(num_partitions, "text").sortWithinPartitions(
        xxhash64("text"), "label"
    )
    vector_col = apply_arrow_udf(
        vectorise, col("text"), "struct<columns array<int>, values array<float>>"
    )
    return with_struct_fields(shuffled_df, vector_col).drop("text")


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    model_bc = broadcast_model(holdout_df.sparkSession, model)
    logits_col = apply_arrow_udf(
        lambda texts: pa.array(list(model_bc.value.logits(texts))),
        col("text"),
        "array<double>",
    )
    logits_table = holdout_df.select(
        xxhash64("text", "label").alias("key"), "label", logits_col.alias("logits")
    ).toArrow()
    logits_table = logits_table.sort_by("key")
    logits_matrix = (
        pc.list_flatten(logits_table["logits"])
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    return fit_temperature(logits_matrix, logits_table["label"].to_numpy())

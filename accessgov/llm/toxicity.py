"""Scoring documents for toxicity by the votes of their nearest labelled examples.

Likeness is the exact cosine of TF-IDF vectors, found with a block-max inverted index. The vectors range over the
words that go with the toxic label more often than chance allows. Over all words, the nearest examples would share
a document's topic or language, and the few words that make it toxic would count for next to nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from accessgov.llm.arrays import (
    SparseRows,
    to_code_points,
    normalize_letters,
    lengths_to_offsets,
)
from accessgov.llm.block_max import BlockMaxIndex
from accessgov.llm.calibration import PlattScale
from accessgov.llm.columns import (
    pack_row,
    unpack_row,
    sanitize_text,
    with_struct_fields,
)
from accessgov.llm.rarity import compute_idf
from accessgov.llm.tasks import apply_arrow_udf, broadcast_model, to_struct_array
from accessgov.sources.workspace import materialize, scratch_scope

NUM_NEIGHBOURS = 25
NUM_EVIDENCE_NEIGHBOURS = 3
# Each vote weighs its cosine, which is one less its distance. This much weight always votes for clean, so that a
# few distant neighbours decide little.
ABSTAINING_WEIGHT = 3.0

# A word is used if its G statistic passes the 0.1% level of chi-squared. While that gives fewer than FEW_WORDS,
# as it does with few labels, the best of those that pass the 1% level are used as well.
STRONG_EVIDENCE, SOME_EVIDENCE = 10.83, 6.63
FEW_WORDS = 200
# It must also be this many times as common among toxic examples as among clean ones. With many labels, the slightest
# lean of an everyday word is significant, and such words would make every document a neighbour of every example.
MIN_LIFT = 5

NUM_FOLDS = 5

_SCORE_SCHEMA = "struct<score double, evidence array<struct<example_id bigint, similarity double, toxic boolean>>>"


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of letters of each text, in lower case."""
    characters, lengths = to_code_points(texts.to_pylist())
    spaced = normalize_letters(characters).tobytes().decode("utf-32-le")
    offsets = lengths_to_offsets(lengths).tolist()
    lettered = [
        spaced[start:end].strip() or None for start, end in zip(offsets, offsets[1:])
    ]
    return pc.ascii_split_whitespace(pa.array(lettered, pa.string())).fill_null([])


def count_words(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """How often each text has each word of the vocabulary."""
    words = split_words(texts)
    columns = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
    known = np.flatnonzero(columns >= 0)
    width = max(len(vocabulary), 1)
    rows = (
        np.searchsorted(
            lengths_to_offsets(words.value_lengths().to_numpy()), known, side="right"
        )
        - 1
    )
    return SparseRows.counting(rows * width + columns[known], len(texts), width)


class ExampleIndex:
    """Labelled examples as an index over the ``telling`` ones among the words whose counts are given."""

    def __init__(
        self,
        counts: SparseRows,
        toxic: np.ndarray,
        telling: np.ndarray,
        idf: np.ndarray,
    ):
        self.toxic = toxic
        self._telling = telling
        self._idf = idf
        self._index = BlockMaxIndex(self.vectors(counts), len(idf))

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Word counts as TF-IDF vectors over the telling words. A word's frequency is one plus its log count."""
        kept = self._telling[counts.columns]
        frequencies = 1 + np.log(counts.values[kept])
        return SparseRows(
            lengths_to_offsets(kept)[counts.offsets], counts.columns[kept], frequencies
        ).tf_idf(self._idf)

    def nearest(self, counts: SparseRows) -> SparseRows:
        """For each document, its nearest examples and their cosines, nearest first."""
        vectors = self.vectors(counts)
        found = [(np.empty(0, np.int64), np.empty(0))] * len(vectors)
        for row in np.flatnonzero(vectors.lengths):
            found[row] = self._index.nearest(*vectors[row], NUM_NEIGHBOURS)
        return SparseRows(
            lengths_to_offsets([len(rows) for rows, _ in found]),
            *map(np.concatenate, zip(*found)),
        )

    def votes(self, nearest: SparseRows) -> np.ndarray:
        """The share of the weight of each document's neighbours that is for toxic."""
        in_favour = nearest.row_sums(nearest.values * self.toxic[nearest.columns])
        return in_favour / (nearest.row_sums(nearest.values) + ABSTAINING_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """The words that are counted, the indexed examples with their ids, and the calibration of their votes."""

    vocabulary: pa.Array
    examples: ExampleIndex
    example_ids: np.ndarray
    scale: PlattScale | None

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Each text's ``score`` and ``evidence``. Votes that could not be calibrated stand as they are."""
        nearest = self.examples.nearest(count_words(texts, self.vocabulary))
        votes = self.examples.votes(nearest)
        shown = (
            np.arange(len(nearest.columns)) - nearest.offsets[nearest.row_numbers]
            < NUM_EVIDENCE_NEIGHBOURS
        )
        rows = nearest.columns[shown]
        cited = to_struct_array(
            example_id=self.example_ids[rows],
            similarity=nearest.values[shown],
            toxic=self.examples.toxic[rows],
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(shown)[nearest.offsets].astype(np.int32), cited
        )
        return to_struct_array(
            score=self.scale(votes) if self.scale else votes, evidence=evidence
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_words: int = 20_000,
    calibration_examples: int = 4_000,
) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and the ``labels`` (``doc_id``, ``toxic``) of some of them.

    The examples are a sample, drawn by hash, of at most ``max_examples`` labelled documents, and at most
    ``max_words`` words are chosen from them; these bound the model. The rarity of the words is counted over all
    documents. The votes are calibrated on up to ``calibration_examples``, each judged by words and examples from the
    other folds. Labels with a null are ignored. A text that is labelled several times is one example, and is toxic
    if any label says so.
    """
    with scratch_scope():
        sample = _sample_examples(docs, labels, max_examples)
        vocabulary, telling = _select_vocabulary(sample, max_words)
        ids, folds, toxic, counts = _counted(sample, vocabulary)
    idf = compute_idf(
        docs, lambda texts: count_words(texts, vocabulary), len(vocabulary)
    )

    votes = np.full(len(ids), np.nan)
    for fold in range(NUM_FOLDS):
        known = np.flatnonzero(folds != fold)
        unseen = np.flatnonzero(folds == fold)[
            : calibration_examples - np.isfinite(votes).sum()
        ]
        if len(unseen):
            others = ExampleIndex(counts.take(known), toxic[known], telling[fold], idf)
            votes[unseen] = others.votes(others.nearest(counts.take(unseen)))
    judged = np.isfinite(votes)
    scale = PlattScale.fit(votes[judged], toxic[judged] * 1, ~toxic[judged] * 1)
    return ToxicityModel(
        vocabulary, ExampleIndex(counts, toxic, telling[NUM_FOLDS], idf), ids, scale
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the probability ``score`` that each whole ``text`` is toxic, and as ``evidence`` its nearest examples.

    Nothing is shuffled. A null or empty text, like any other without a telling word, has no evidence and the least
    score; without toxic examples that is 0. Of equally near examples, those with smaller ids count. All rows are kept,
    repeated ones too, and all other columns, of which none affects the result. An empty table stays empty.
    """
    shared = broadcast_model(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            lambda texts: shared.value.score(texts),
            sanitize_text("text"),
            _SCORE_SCHEMA,
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, from_score: float = 0.5
) -> DataFrame:
    """The documents, unchanged, whose score is below ``from_score``."""
    return unpack_row(
        score_toxicity(pack_row(docs, text=col("text")), model).filter(
            col("score") < from_score
        )
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """The distinct texts of the sampled documents, each with its ``doc_id``, ``toxic`` label and ``fold``."""
    known = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    verdicts = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    present = verdicts.join(docs.select("doc_id").distinct(), "doc_id")
    chosen = materialize(
        present.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(chosen), "doc_id"
    )
    distinct = texts.groupBy("text").agg(
        F.min("doc_id").cast("bigint").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return materialize(
        distinct.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
    )


def _g_statistic(toxic, clean, all_toxic, all_clean, log: Callable):
    """The evidence that a word in so many toxic and clean examples goes with toxic; negative if it lacks lift.

    The counts are all columns or all arrays, and ``log`` is the logarithm for them.
    """
    cells = (toxic, clean, all_toxic - toxic, all_clean - clean, all_toxic + all_clean)
    margins = (
        toxic + clean,
        all_toxic + all_clean - toxic - clean,
        all_toxic,
        all_clean,
    )
    gain, loss = (
        sum(count * log(count + 1e-9) for count in counts)
        for counts in (cells, margins)
    )
    excess = toxic * all_clean - MIN_LIFT * clean * all_toxic
    return 2 * (gain - loss) * excess / (excess**2 + 1e-9) ** 0.5


def _select_vocabulary(
    sample: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """The vocabulary, and which of its words are telling when each fold, and last of all no fold, is left out."""

    def by_fold(label: Column) -> Column:
        return array(
            *(count_if(label & (col("fold") != fold)) for fold in range(NUM_FOLDS + 1))
        )

    tallies = (
        by_fold(col("toxic")).alias("toxic"),
        by_fold(~col("toxic")).alias("clean"),
    )
    totals = sample.agg(*tallies).first()
    worded = sample.select(
        "toxic",
        "fold",
        apply_arrow_udf(split_words, col("text"), "array<string>").alias("words"),
    )
    counts = (
        worded.withColumn("word", explode(array_distinct("words")))
        .groupBy("word")
        .agg(*tallies)
    )
    overall = (
        col("toxic")[NUM_FOLDS],
        col("clean")[NUM_FOLDS],
        *(lit(total[NUM_FOLDS]) for total in totals),
    )
    ranked = counts.filter(overall[0] > 0).withColumn(
        "evidence", _g_statistic(*overall, F.log)
    )
    best = ranked.orderBy(desc("evidence"), "word").limit(max_words).toArrow()

    found = (
        pc.list_flatten(best[name]).to_numpy().reshape(-1, NUM_FOLDS + 1)
        for name in ("toxic", "clean")
    )
    evidence = _g_statistic(
        *found, *(np.array(total, float) for total in totals), np.log
    ).T
    place = np.argsort(np.argsort(-evidence, kind="stable"))
    telling = evidence >= np.where(place < FEW_WORDS, SOME_EVIDENCE, STRONG_EVIDENCE)
    used = telling.any(axis=0)
    return best["word"].combine_chunks().filter(used), telling[:, used]


def _counted(
    sample: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, SparseRows]:
    """The ids, folds, labels and word counts of the examples, one for each id and in the order of the ids."""

    def count(texts: pa.Array) -> pa.StructArray:
        counts = count_words(texts, vocabulary)
        return to_struct_array(
            columns=counts.lists(counts.columns), values=counts.lists(counts.values)
        )

    counted = with_struct_fields(
        sample,
        apply_arrow_udf(
            count, col("text"), "struct<columns array<bigint>, values array<bigint>>"
        ),
    )
    one_each = counted.groupBy("doc_id").agg(
        F.max(struct("columns", "values", "fold", "toxic")).alias("example")
    )
    table = one_each.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    ids, folds, toxic = (table[name].to_numpy() for name in ("doc_id", "fold", "toxic"))
    return (
        ids,
        folds,
        toxic,
        SparseRows.from_lists(
            table["columns"].combine_chunks(), table["values"].combine_chunks()
        ),
    )

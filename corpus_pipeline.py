"""Turn raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including extra
columns. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from accessgov.llm import jobs
from accessgov.llm.bpe import encode_and_verify
from accessgov.llm.language import fit_language_model, filter_by_language
from accessgov.llm.mixing import compute_doc_stats, apply_mix
from accessgov.llm.near_duplicates import drop_near_duplicates
from accessgov.llm.toxicity import drop_toxic, fit_toxicity_model
from accessgov.sources.workspace import RollingCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on ``labels`` in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Without labels, all documents are kept.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match one of the languages learned from the ``lang`` column with probability above 0.5.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are classified like any other, and
    duplicate rows are kept or dropped together. If no document has a ``lang``, all texts containing a letter are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the smallest id (nulls last) per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, has its target share of the word count.

    Copies keep their id. Null and empty texts count as zero words, and duplicate rows are sampled identically.
    """
    return apply_mix(docs, jobs.plan_default_mix(compute_doc_stats(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, token count and digests. A null text yields no tokens."""
    return encode_and_verify(docs, jobs.load_default_tokenizer()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping each output as Parquet until the next stage completes."""
    docs = jobs.read(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(partial(stage, spark, docs, sf_dir))
    return docs

"""Predefined jobs, each of which applies one operator with production settings to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    try_element_at,
    when,
)

from accessgov.errors import SourceError
from accessgov.llm import bpe, mixing, warc
from accessgov.llm.fingerprints import with_fingerprints
from accessgov.llm.language import fit_language_model, identify_languages
from accessgov.llm.near_duplicates import find_duplicate_clusters
from accessgov.llm.sharding import write_shards
from accessgov.llm.top_k import quantise, top_k_by_inner_product
from accessgov.llm.toxicity import fit_toxicity_model, score_toxicity
from accessgov.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from accessgov.sources.tables import table_path
from accessgov.sources.workspace import materialize, create_scratch_folder

# Allow and block rules that define the crawl policy.
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Flag rows in the 20% holdout split, which is excluded from training. Rows with a null ID are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True)).alias(
        "held_out"
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise SourceError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return bpe.Tokenizer.from_file(os.path.join(vocab_dir, RANK_FILE))


def plan_default_mix(stats_df: DataFrame) -> DataFrame:
    """Plan a mix that preserves the corpus size, weights sources by ``SOURCE_WEIGHTS`` and caps upsampling at 3x."""
    return mixing.plan_mix(
        stats_df, mixing.assign_cyclic_weights(stats_df, SOURCE_WEIGHTS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl policy or, if no rule matches, by similarity to the URLs that do match."""
    classified_df = classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k_by_inner_product(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and list the records.

    For a revisit record, ``refers_to`` is the page whose response record contains the payload.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/archives"
    warc.write_archives(read(spark, data_dir, "pages"), path)
    page_id = try_element_at("headers", lit("page-id")).cast("bigint")
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "sha1": sha1("payload"),
        "held_by": page_id,
    }
    records_df = warc.read_archives(spark, path).withColumns(
        {"page_id": page_id, **payload_cols}
    )
    return warc.resolve_revisits(
        materialize(records_df.drop("headers", "payload")), list(payload_cols)
    ).select(
        "page_id",
        "payload_bytes",
        warc.hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("held_by")).alias("refers_to"),
        "problem",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    verified_df = bpe.encode_and_verify(docs_df, load_default_tokenizer(tokenizer_dir))
    return verified_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model fitted on the training split."""
    docs_df = read(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"),
        fit_language_model(docs_df.filter(~held_out())),
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for estimating similarity and containment."""
    return with_fingerprints(read(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and list each document's shard and size."""
    path = f"{output_dir or create_scratch_folder(spark)}/shards"
    return write_shards(read(spark, data_dir, "documents"), path).select(
        "doc_id", "shard", "depth", "bytes"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens each document contributes to the mix, along with its source's size and target."""
    stats_df = mixing.compute_doc_stats(read(spark, data_dir, "documents"))
    sampled_tokens = (col("size") * col("copies")).alias("taken")
    copies_df = mixing.with_copies(stats_df, plan_default_mix(stats_df))
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_tokens, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, using a model fitted on the training split."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(
            docs_df, read(spark, data_dir, "labels").filter(~held_out())
        ),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out(), "score", predicted, "evidence")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, grouping texts that share 80% of their five-word shingles."""
    return find_duplicate_clusters(read(spark, data_dir, "documents"))


JOBS = (
    url_verdicts,
    nearest_vectors,
    archived_pages,
    token_digests,
    document_languages,
    document_fingerprints,
    document_shards,
    source_mix,
    toxicity_scores,
    near_duplicate_classes,
)

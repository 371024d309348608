"""Helpers for building small synthetic corpora and querying the corpus tables with SQL."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENTS_SCHEMA = SCHEMAS["documents"]

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_result_0",
    "score",
    "digest",
    "weight",
    "bucket",
    "size",
    "copies",
    "rate",
    "seed",
    "label",
    "toxic",
    "prefix",
    "address",
    "place",
    "count",
    "payload",
    "a.b",
    "two words",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random synthetic words in which word sequences are unlikely to repeat."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(("ka", "lo", "mi", "ne", "su", "ta", "ri", "po"), k=3))
        for _ in range(num_words)
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_document_texts(data_dir: str) -> dict[int, str]:
    """Return the text of every document in ``data_dir``, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

"""Corpus-wide inverse document frequency (IDF) computation."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgov.llm.arrays import SparseRows
from accessgov.llm.columns import sanitize_text
from accessgov.llm.tasks import chunks


def compute_idf(
    docs: DataFrame, count_features: Callable[[pa.Array], SparseRows], num_features: int
) -> np.ndarray:
    """Compute the smoothed IDF of each of ``num_features`` features over the ``text`` of all documents.

    Each task keeps one counter per feature, so ``num_features`` bounds the rows a task emits and the driver collects.
    """

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra counter at the end holds the total number of documents.
        doc_counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                doc_counts += np.bincount(
                    count_features(texts).columns, minlength=num_features + 1
                )
            doc_counts[num_features] += len(batch)
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": doc_counts[nonzero_indices]}
        )

    partial_counts = docs.select(sanitize_text("text")).mapInArrow(
        count_doc_freqs, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(num_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log((1 + doc_freqs[num_features]) / (1 + doc_freqs[:num_features]))

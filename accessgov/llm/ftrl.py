"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader with elastic-net penalties.

The update rule is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). In each
epoch, every partition starts from the same optimizer state and processes its rows in mini-batches; the state deltas
are then averaged. Only this state, whose size is fixed by the number of features and classes, is collected to the
driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from accessgov.llm.arrays import SparseRows
from accessgov.llm.calibration import softmax
from accessgov.llm.tasks import broadcast_model


def logits(vectors: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute one row of logits per vector, given one row of weights per class."""
    return np.column_stack(
        [vectors.row_sums(vectors.values * w.take(vectors.columns)) for w in weights]
    )


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. ``l1`` induces sparsity by keeping weakly supported weights at exactly zero."""

    learning_rate: float = 2.0
    smoothing: float = 0.3
    l1: float = 0.1
    l2: float = 0.02
    epochs: int = 3
    batch_rows: int = 50

    def train(
        self, examples_df: DataFrame, num_classes: int, num_features: int
    ) -> np.ndarray:
        """Fit a ``(num_classes, num_features)`` weight matrix to examples with ``label``, ``columns`` and ``values``.

        The examples are scanned once per epoch, using their existing order and partitioning.
        """
        state = np.zeros((2, num_classes, num_features), np.float32)
        for _ in range(self.epochs):
            indices, *deltas = (
                column.to_numpy()
                for column in self._mean_changes(examples_df, state).columns
            )
            state.reshape(2, -1)[:, indices] += np.array(deltas, np.float32)
        return self._leader(*state)

    def _mean_changes(self, examples_df: DataFrame, state: np.ndarray) -> pa.Table:
        """Run one epoch and return each weight's state delta, averaged over the partitions that saw its feature."""
        state_bc = broadcast_model(examples_df.sparkSession, state)

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_state = state_bc.value.copy()
            for batch in batches:
                for start in range(0, len(batch), self.batch_rows):
                    labels, columns, values = batch.slice(
                        start, self.batch_rows
                    ).columns
                    self._learn(
                        *local_state,
                        SparseRows.from_lists(columns, values),
                        labels.to_numpy()
                    )
            local_state -= state_bc.value
            z_delta, n_delta = local_state.reshape(2, -1)
            indices = np.flatnonzero(z_delta)
            yield pa.record_batch(
                {"cell": indices, "pull": z_delta[indices], "square": n_delta[indices]}
            )

        deltas_df = examples_df.select("label", "columns", "values").mapInArrow(
            train_partition, "cell bigint, pull float, square float"
        )
        mean_deltas = (
            deltas_df.groupBy("cell").agg(avg("pull"), avg("square")).toArrow()
        )
        state_bc.destroy()
        return mean_deltas

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve in closed form for the weights that minimise the cumulative linearised loss plus the penalties."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / (
            (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        )

    def _learn(
        self, z: np.ndarray, n: np.ndarray, vectors: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the FTRL accumulators in place with one mini-batch.

        As in the paper, ``z`` sums the gradients minus their proximal terms, and ``n`` sums the squared gradients.
        """
        active_features, local_indices = np.unique(vectors.columns, return_inverse=True)
        n_old = n[:, active_features]
        weights = self._leader(z[:, active_features], n_old)
        errors = softmax(
            logits(SparseRows(vectors.offsets, local_indices, vectors.values), weights)
        )
        errors[np.arange(len(labels)), labels] -= 1
        entry_grads = np.repeat(errors.T, vectors.lengths, axis=1) * vectors.values
        gradient = np.array(
            [
                np.bincount(local_indices, grads, len(active_features))
                for grads in entry_grads
            ]
        )
        n[:, active_features] = n_new = n_old + gradient**2
        z[:, active_features] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.learning_rate * weights
        )

"""Helpers for running NumPy and Arrow code inside Spark tasks on bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target chunk size, in text bytes or list elements. A fixed overhead is added for each row,
# which also bounds the number of rows per chunk.
CHUNK_SIZE = 1 << 20
ROW_OVERHEAD = 128


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where that value's classes cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model once to every executor. Tasks access it through ``value``."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array into consecutive slices of about ``CHUNK_SIZE``. A single value is never split."""
    lengths = (
        pc.list_value_length(values)
        if hasattr(values, "offsets")
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + ROW_OVERHEAD, dtype=np.int64)
        // CHUNK_SIZE
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to ``column`` in chunks as an Arrow UDF. No other column leaves the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch))

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from re-evaluating it in filters.
    return arrow_udf(map_chunks, return_type).asNondeterministic()(column)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Parallel record splitting for CSV files with multiline values.

Spark splits a text file into blocks at arbitrary line boundaries, so a task cannot tell whether its block starts inside
a quoted value. Each line is therefore parsed speculatively for both cases: whether it ``opens`` a quote if none was
open, and whether an open quote ``stays_open``. Propagating these two flags through each block, and then across the
blocks of each file, identifies the lines that form one record. Only those are grouped; any other line is already a record.

A stray opening quote would consume the records after it. It is detected because it either never closes, or is closed
by the opening quote of a later value, which is not followed by a comma or the end of the line.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    instr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    sort_array,
    struct,
    when,
)

from accessgov.errors import SourceError
from accessgov.sources.workspace import HIGH_COMPRESSION_CODEC, materialize

# Zero or more complete fields, then one with an unclosed quote. A quote inside a field, as in 5" disk, is a literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ENDS_WITHIN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
# Zero or more complete fields, then an unquoted CR that is not part of a CRLF.
_FIELD_WITHOUT_CR = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'
_HAS_BARE_CR = rf"\A(?:{_FIELD_WITHOUT_CR},)*+{_FIELD_WITHOUT_CR}\r++(?!\z)"
# The remainder of a quoted value, followed by anything other than the end of the field.
_CLOSES_WITHIN_FIELD = rf'\A{_QUOTED_TEXT}"(?!,|\r*\z)'

_BLOCK_KEY = ["file", "block"]
_PARSER_STATE_TYPE = (
    "struct<was_open boolean, ends_open boolean, record bigint, fault int>"
)

# Parse errors are encoded as integers, which Spark can aggregate without sorting.
_BARE_CR, _STRAY_QUOTE = 1, 2
_PARSE_ERROR_MESSAGES = {
    _BARE_CR: "has a line that ends in CR alone",
    _STRAY_QUOTE: "has a stray quote that runs over the end of its line",
}


def has_unclosed_quote(line: Column) -> Column:
    """Whether a line that begins a record ends within a quoted value."""
    return line.contains('"') & line.rlike(_ENDS_WITHIN_QUOTES)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    text = col("value")
    quote_prefixed = concat(lit('"'), text)

    def detect_bare_cr(line: Column) -> Column:
        has_inner_cr = text.contains("\r") & (instr(text, "\r") < length(text))
        return when(has_inner_cr & line.rlike(_HAS_BARE_CR), _BARE_CR)

    has_stray_quote = text.contains('"') & text.rlike(_CLOSES_WITHIN_FIELD)
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        (~text.rlike(r"[^\x00-\x20]")).alias("is_empty"),
        has_unclosed_quote(text).alias("opens"),
        (~text.contains('"') | has_unclosed_quote(quote_prefixed)).alias("stays_open"),
        detect_bare_cr(text).alias("fault_if_closed"),
        when(has_stray_quote, _STRAY_QUOTE)
        .otherwise(detect_bare_cr(quote_prefixed))
        .alias("fault_if_open"),
    )


def _with_speculative_states(lines: DataFrame) -> DataFrame:
    """Add each line's parser state for both possible block start states, ``if_closed`` and ``if_open``.

    A state holds whether the line starts (``was_open``) and ends (``ends_open``) inside quotes, the line in the block
    where its multiline ``record`` began, and any error code (``fault``). A line whose two flags are equal resets the
    state regardless of earlier lines; any other line preserves or toggles it. The task that scans a block sees its
    lines in order, so no shuffle is needed.
    """
    passthrough_cols = [*_BLOCK_KEY, "line", "text", "is_empty"]

    # These functions are nested so that they are serialized with the task and executors don't need the package.
    def split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_block_end = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BLOCK_KEY
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.asarray(is_block_end)) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def propagate_state(
        chunk: pa.RecordBatch, starts_open: bool, record_start: int
    ) -> tuple[pa.StructArray, tuple[bool, int]]:
        opens, stays_open, line = (
            np.asarray(chunk[name]) for name in ("opens", "stays_open", "line")
        )
        toggles = np.cumsum(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(chunk)), -1)
        )
        ends_open = (
            np.where(
                last_reset < 0, starts_open, opens[last_reset] + toggles[last_reset]
            )
            + toggles
        ) % 2 == 1
        was_open = np.append(starts_open, ends_open[:-1])
        record = np.maximum.accumulate(np.where(was_open, record_start, line))
        state = {
            "was_open": was_open,
            "ends_open": ends_open,
            "record": pa.array(record, mask=(record < 0) | ~(was_open | ends_open)),
            "fault": pc.if_else(
                was_open, chunk["fault_if_open"], chunk["fault_if_closed"]
            ),
        }
        return pa.StructArray.from_arrays(list(state.values()), list(state)), (
            ends_open[-1],
            record[-1],
        )

    def compute_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            split_by_block(batches),
            key=lambda chunk: [chunk[name][0].as_py() for name in _BLOCK_KEY],
        ):
            carry_state = {"if_closed": (False, -1), "if_open": (True, -1)}
            for chunk in chunks:
                columns = {name: chunk[name] for name in passthrough_cols}
                for case in carry_state:
                    columns[case], carry_state[case] = propagate_state(
                        chunk, *carry_state[case]
                    )
                yield pa.record_batch(columns)

    return lines.mapInArrow(
        compute_states,
        f"{lines.select(passthrough_cols).schema.toDDL()}, if_closed {_PARSER_STATE_TYPE}, if_open {_PARSER_STATE_TYPE}",
    )


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Resolve whether each block ``starts_open``, the first line of its ``open_record``, and its file's ``header`` line.

    This collects one row per block to the driver, as many as Spark itself lists to plan the scan. A malformed file
    raises ``SourceError``.
    """

    def aggregate_end_state(case: str) -> Column:
        return struct(
            max_by(f"{case}.ends_open", "line"),
            F.max(f"{case}.record"),
            F.max(f"{case}.fault"),
        )

    first_non_empty = F.min(when(~col("is_empty"), col("line")))
    blocks = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            first_non_empty,
            aggregate_end_state("if_closed"),
            aggregate_end_state("if_open"),
        )
        .collect()
    )
    start_states = []
    for file, file_blocks in groupby(sorted(blocks), key=lambda row: row.file):
        is_open, record, header = False, -1, -1
        for _, block, first_line, *end_states in file_blocks:
            header = first_line if header < 0 and first_line is not None else header
            start_states.append((file, block, is_open, record, header))
            is_open, record_start, error_code = end_states[is_open]
            if error_code:
                raise SourceError(f"{file} {_PARSE_ERROR_MESSAGES[error_code]}")
            record = record if record_start is None else record_start
        if is_open:
            raise SourceError(f"{file} ends within a quoted value")
    column_names = [*_BLOCK_KEY, "starts_open", "open_record", "header"]
    return lines.sparkSession.createDataFrame(
        pa.table(dict(zip(column_names, zip(*start_states))))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw ``text`` and an ``is_header`` flag for every CSV record. Lines may end in LF or CRLF.

    Only the lines of multiline records are shuffled.
    """
    # Materialize, because a second scan could split the files differently after executors are added or removed.
    lines = materialize(
        _with_speculative_states(_read_lines(spark, path)), HIGH_COMPRESSION_CODEC
    )
    state = when(col("starts_open"), col("if_open")).otherwise(col("if_closed"))
    resolved_lines = lines.join(
        broadcast(_resolve_block_start_states(lines)), _BLOCK_KEY
    )
    is_multiline = state["was_open"] | state["ends_open"]

    fragments = resolved_lines.filter(is_multiline).withColumn(
        "record", coalesce(state["record"], "open_record")
    )
    record_text = array_join(
        sort_array(collect_list(struct("block", "line", "text")))["text"], "\n"
    )
    single_line_records = resolved_lines.filter(
        ~is_multiline & ~col("is_empty")
    ).select("line", "header", "text")
    records = single_line_records.union(
        fragments.groupBy("record", "header").agg(record_text)
    )
    return records.select(
        rtrim("text", lit("\r")).alias("text"), expr("line = header").alias("is_header")
    )

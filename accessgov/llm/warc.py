"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

All I/O goes through Spark's built-in readers and writers, so archives can be stored on any file system that Spark
supports, and a failed task leaves no partial file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    first,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    max_by,
    md5,
    min_by,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    substring,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from accessgov.llm.columns import pack_row, unpack_row, sanitize_text
from accessgov.llm.tasks import CHUNK_SIZE, ROW_OVERHEAD, apply_arrow_udf
from accessgov.llm.warc_format import (
    BLANK_LINE,
    MAGIC,
    encode_chunked,
    extract_http_payload,
    record,
    parse_records,
)
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    scratch_scope,
)

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10

# The WARC profile URI for identical-payload revisits, and the base32 alphabets of Spark's conv() and RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RAW_RECORD_SCHEMA = (
    "archive string, headers map<string, string>, block binary, problem string"
)
_RAW_RECORD_ARROW_TYPES = {
    "archive": pa.string(),
    "headers": pa.map_(pa.string(), pa.string()),
    "block": pa.binary(),
    "problem": pa.string(),
}


def hex_to_base32(sha1_hex: Column | str) -> Column:
    """Convert a hex SHA-1 to the uppercase base32 used in WARC digests. Every 10 hex digits map to 8 base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as WARC records to a new directory, one gzip archive per task.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id is written
    as a response, and the others as revisit records that reference it and have no payload. Ties go to the smaller
    URL, and null ids sort last. Payloads use chunked transfer encoding, and a response larger than ``segment_bytes``
    is split into continuation records.

    Null HTML is written as empty and a null URL as ``about:blank``. Spaces and control characters in URLs are
    percent-encoded. Duplicate rows are each written, as identical records. Other columns are ignored. Empty input
    produces an empty archive. Pages are shuffled only if the table of duplicate payloads is too large to broadcast.
    """
    url = coalesce(make_valid_utf8("url"), lit("about:blank"))
    payloads = pages.select(
        "page_id",
        url.alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumn("sha1", sha1("payload"))
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    builder = _RecordBuilder(date, segment_bytes, chunk_bytes)

    with scratch_scope(), eager_shuffle_cleanup(pages.sparkSession):
        sort_key = struct(col("page_id").isNull().alias("unknown"), "page_id", "url")
        duplicates = materialize(
            hashed.filter(length("payload") >= revisit_from_bytes)
            .groupBy("sha1")
            .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        original = when(~col("original").eqNullSafe(sort_key), col("original")).alias(
            "original"
        )
        digest = hex_to_base32("sha1").alias("digest")
        captures = skew_join(hashed, duplicates, "sha1").select(
            *payloads.columns, digest, original
        )
        records = captures.mapInArrow(builder.records, "record binary").select(
            col("record").cast("string")
        )
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(path, compression="gzip", lineSep=BLANK_LINE.decode())


@dataclass(frozen=True)
class _RecordBuilder:
    """Serializes pages as WARC records."""

    date: str
    segment_bytes: int
    chunk_bytes: int

    def records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pages in pa.Table.from_batches([batch]).to_batches(256):
                serialized = [
                    rec
                    for page in pages.to_pylist()
                    for rec in self._page_records(**page)
                ]
                yield pa.record_batch({"record": pa.array(serialized, pa.binary())})

    def _page_records(
        self,
        page_id: int | None,
        url: str,
        payload: bytes,
        digest: str,
        original: dict | None,
    ) -> Iterator[bytes]:
        record_id = _make_record_id(page_id, url, digest)
        common_headers = {
            "WARC-Date": self.date,
            "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda m: quote(m[0]), url),
        }
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            **common_headers,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        if original:
            response_id = _make_record_id(original["page_id"], original["url"], digest)
            revisit_headers = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": response_id,
            }
            yield record(headers | revisit_headers, _HTTP_HEAD + b"\r\n")
            return

        block = (
            _HTTP_HEAD
            + b"Transfer-Encoding: chunked"
            + BLANK_LINE
            + encode_chunked(payload, self.chunk_bytes)
        )
        offsets = range(0, len(block), self.segment_bytes)
        yield record(
            headers | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None},
            block[: self.segment_bytes],
        )
        for segment_number, start in enumerate(offsets[1:], 2):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
            yield record(
                continuation_headers, block[start : start + self.segment_bytes]
            )


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC file or directory at ``path``, returning one row per logical record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``headers`` (keyed by
    lowercase name), ``segments`` (the segment count), ``payload`` and ``problem``. The payload of an HTTP message is
    its body, with chunked transfer encoding decoded; the payload of a revisit is null. Corrupt records are kept, with
    the error in ``problem`` and a null payload.

    The archives are scanned twice so that only segmented records are shuffled.
    """
    unsegmented = _read_raw_records(spark, path, segments=False).withColumn(
        "segments", lit(1)
    )
    records = unsegmented.unionByName(
        reassemble_segments(_read_raw_records(spark, path, segments=True))
    )
    record_type = _get_header("warc-type")
    has_payload = col("problem").isNull() & ~record_type.eqNullSafe("revisit")
    is_http = coalesce(
        lower(_get_header("content-type")).startswith("application/http"), lit(False)
    )
    # Route the block to only one of the two columns, so the JVM does not buffer a copy while the UDF decodes it.
    block = when(has_payload, col("block"))
    routed = records.withColumns(
        {"message": when(is_http, block), "block": when(~is_http, block)}
    )
    decoded = routed.withColumn(
        "payload",
        coalesce(apply_arrow_udf(_extract_payloads, col("message"), "binary"), "block"),
    )
    framing_error = when(has_payload & col("payload").isNull(), "broken HTTP framing")
    return decoded.select(
        "archive",
        _get_header("warc-record-id").alias("record_id"),
        record_type.alias("record_type"),
        _get_header("warc-target-uri").alias("url"),
        _get_header("warc-refers-to").alias("refers_to"),
        "headers",
        "segments",
        "payload",
        coalesce("problem", framing_error).alias("problem"),
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into logical records, regardless of their source archive or input order.

    Segments are grouped by the first segment's record id and sorted by segment number. They must be numbered
    consecutively from 1, and their lengths must sum to the total declared by the last segment. Segments are
    deduplicated before grouping; the record is then emitted once per stored copy of its first segment.
    """
    deduped = segments.groupBy(
        coalesce(
            _get_header("warc-segment-origin-id"),
            _get_header("warc-record-id"),
            md5("block"),
        ).alias("origin"),
        _get_header("warc-segment-number").try_cast("int").alias("number"),
        xxhash64("block"),
    ).agg(
        F.min("archive").alias("archive"),
        min_by("headers", "archive").alias("headers"),
        first("block").alias("block"),
        F.max("problem").alias("problem"),
        count("*").alias("copies"),
    )
    sort_key = struct("number", "archive")
    grouped = deduped.groupBy("origin").agg(
        min_by(struct("archive", "headers", "copies"), sort_key).alias("first"),
        sort_array(collect_list(struct("number", "block"))).alias("parts"),
        F.sum(length("block")).alias("length"),
        max_by(
            _get_header("warc-segment-total-length").try_cast("bigint"), sort_key
        ).alias("stated_length"),
        F.max("problem").alias("problem"),
    )
    numbers = col("parts.number")
    segment_error = (
        when(size(array_distinct(numbers)) < size(numbers), "conflicting segments")
        .when(
            (numbers != sequence(lit(1), size(numbers)))
            | col("stated_length").isNull(),
            "missing segment",
        )
        .when(col("length") != col("stated_length"), "wrong total length")
    )
    reassembled = grouped.select(
        "first.*",
        # Casting between binary and string reinterprets the bytes without changing them.
        concat_ws("", col("parts.block").cast("array<string>"))
        .cast("binary")
        .alias("block"),
        coalesce("problem", segment_error).alias("problem"),
        size("parts").alias("segments"),
    )
    return reassembled.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the record it references, or with nulls if that record is missing.

    ``records`` is scanned twice. To avoid shuffling payloads, compute derived columns first and pass those instead.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.filter(~is_revisit).groupBy("record_id").agg(F.max(struct(*columns)))
    )
    revisits = pack_row(records.filter(is_revisit), target=col("refers_to"))
    resolved = skew_join(
        revisits, originals.toDF("target", "original"), "target"
    ).select("row", "original.*")
    return records.filter(~is_revisit).unionByName(unpack_row(resolved, *columns))


def _get_header(name: str) -> Column:
    return try_element_at("headers", lit(name))


def _extract_payloads(messages: pa.Array) -> pa.Array:
    return pa.array(
        [message and extract_http_payload(message) for message in messages.to_pylist()],
        pa.binary(),
    )


def _read_raw_records(spark: SparkSession, path: str, segments: bool) -> DataFrame:
    """Read physical records: only segments if ``segments`` is true, otherwise only unsegmented records.

    Each archive is read sequentially by one task, since that is the only way to distinguish a record from a payload
    that looks like one. A ``.gz`` archive of any size is streamed; other archives are loaded fully into memory.
    """

    def iter_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            for archive, content in zip(*batch.columns):
                archive_path = archive.as_py()
                yield from (
                    (archive_path, fragment)
                    for fragment in content.as_py().split(MAGIC)
                )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), _RAW_RECORD_ARROW_TYPES.values())),
            list(_RAW_RECORD_ARROW_TYPES),
        )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive, fragments in groupby(iter_fragments(batches), itemgetter(0)):
            for headers, block, error in parse_records(map(itemgetter(1), fragments)):
                if ("warc-segment-number" in headers) == segments:
                    rows.append((archive, headers, block, error))
                    buffered_bytes += len(block) + ROW_OVERHEAD
                if buffered_bytes >= CHUNK_SIZE:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    file_path = col("_metadata.file_path")
    is_gzip = col("_metadata.file_name").endswith(".gz")
    compressed = (
        spark.read.text(path, lineSep=MAGIC.decode())
        .filter(is_gzip)
        .select(file_path, col("value").cast("binary"))
    )
    uncompressed = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzip)
        .select(file_path, "content")
    )
    return compressed.union(uncompressed).mapInArrow(
        parse_partition, _RAW_RECORD_SCHEMA
    )

"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

# Every record starts with MAGIC and a minor version digit. A blank line ends its headers, and two CRLFs end its block.
MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_VERSION_SUFFIX = re.compile(rb"\d\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record without its trailing CRLFs. Headers whose value is None are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(headers, block, error)`` for each record in one archive, with header names lowercased.

    ``fragments`` are the archive's bytes split on ``MAGIC``. Only Content-Length determines where a record ends, so
    fragments that were split inside a record are rejoined. Parsing continues after bytes that are not a record.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        if not _VERSION_SUFFIX.match(fragment):
            if fragment.strip():
                yield {}, fragment, "not a record"
            continue
        while (
            BLANK_LINE not in fragment
            and (next_fragment := next(fragments, None)) is not None
        ):
            fragment += MAGIC + next_fragment
        head, _, body = fragment.partition(BLANK_LINE)
        lines = (
            line.partition(":")
            for line in _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
                "\r\n"
            )[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
        if not headers.get("content-length", "").isdecimal():
            yield headers, body, "no content length"
            continue
        length = int(headers["content-length"])
        parts = [body]
        bytes_read = len(body)
        while (
            bytes_read < length and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            bytes_read += len(MAGIC) + len(next_fragment)
        body = MAGIC.join(parts)
        yield headers, body[:length], (
            "wrong content length"
            if bytes_read < length or body[length:].strip()
            else None
        )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%X\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body without chunk sizes, extensions or trailers, or None if the framing is invalid."""
    head, separator, body = message.partition(BLANK_LINE)
    if not separator:
        return None
    if not _IS_CHUNKED.search(head):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return None

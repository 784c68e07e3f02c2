"""Check WARC files of unknown origin, held as rows, for broken records and wrong digests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

NEEDED = ("warc-record-id", "warc-type", "warc-date")
SHA1 = re.compile(r"sha1:([a-z2-7]{32})", re.I)
PROBLEMS = "archive_id bigint, record_no int, record_id string, record_type string, problem string"


def plain_content(content: bytes) -> tuple[bytes, bool]:
    """The file's records, and whether all of it could be read. Damaged gzip members and all after them are left out."""
    if not content.startswith(b"\x1f\x8b"):
        return content, True
    members, at = [], 0
    while at < len(content):
        member, data = zlib.decompressobj(wbits=31), []
        while at < len(content) and not member.eof:
            piece = content[at : at + (1 << 16)]
            try:
                data.append(member.decompress(piece))
            except zlib.error:
                return b"".join(members), False
            at += len(piece) - len(member.unused_data)
        if not member.eof:
            return b"".join(members), False
        members += data
    return b"".join(members), True


def record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers by small name, block and end of the record that begins at ``at``; None if it can't be read."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    first, *rest = data[at:end].split(b"\r\n")
    if not first.startswith(b"WARC/"):
        return None
    headers: dict[str, str] = {}
    for line in rest:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            return None
        headers.setdefault(name.strip().lower(), value.strip())
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    start, stop = end + 4, end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    return headers, data[start:stop], stop + 4


def differs(digest: str | None, data: bytes) -> bool:
    """Whether a SHA-1 in Base32 is not that of ``data``; digests of other kinds are not judged."""
    given = SHA1.fullmatch(digest or "")
    return bool(given) and given[1].upper() != base64.b32encode(hashlib.sha1(data).digest()).decode()


def problem_of(headers: dict[str, str], block: bytes) -> str | None:
    if not all(headers.get(name) for name in NEEDED):
        return "missing_header"
    if differs(headers.get("warc-block-digest"), block):
        return "block_digest"
    if headers["warc-type"] == "response":
        _, blank, payload = block.partition(b"\r\n\r\n")
        if blank and differs(headers.get("warc-payload-digest"), payload):
            return "payload_digest"
    return None


def judged_records(content: bytes | None) -> Iterator[tuple[str | None, str | None, str | None]]:
    """Id, type and problem of every record; a last 'broken' one stands for all that can't be read."""
    data, whole = plain_content(content or b"")
    at = 0
    while at < len(data):
        record = record_at(data, at)
        if record is None:
            whole = False
            break
        headers, block, at = record
        yield headers.get("warc-record-id") or None, headers.get("warc-type") or None, problem_of(headers, block)
    if not whole or not data:
        yield None, None, "broken"


def check_archives(archives: DataFrame) -> DataFrame:
    """One row for every record of the WARC files in ``content``, numbered from 1 in each ``archive_id``, with its first problem.

    Problems are 'broken' (the rest of the file can't be read), 'missing_header' (id, type or date), 'block_digest' and
    'payload_digest'; null if there is none. Files may be plain or gzip members. A null or empty file is broken. Files are
    worked on one at a time, and each is held whole.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows = [(archive.as_py(), n, *record) for n, record in enumerate(judged_records(content.as_py()), 1)]
                kinds = [pa.int64(), pa.int32(), *[pa.string()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["archive_id", "record_no", "record_id", "record_type", "problem"])

    return archives.select("archive_id", "content").mapInArrow(check, PROBLEMS)

"""WARC archives as a Spark data source, with one gzip member for each record.

Each member carries its own length in the ``sl`` extra field, so that a reader can decode a record's
headers, test them and pass over the payload without inflating it.
"""

from __future__ import annotations

import datetime
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Column and WARC header of each text field.
FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
HEAD = 1 << 16


def record_bytes(fields: dict[str, str | None], payload: bytes | None) -> bytes:
    """One compressed record. A null payload leaves only the HTTP headers in the block (a revisit)."""
    block = HTTP + (payload or b"")
    lines = ["WARC/1.1"]
    for column, header in FIELDS.items():
        if (value := fields.get(column)) is not None:
            value = value.replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{header}: " + (f"<{value}>" if column in ("record_id", "refers_to") else value))
    if fields.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {REVISIT}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    raw = "\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(raw) + deflate.flush()
    size = 10 + 2 + 12 + len(body) + 8
    start = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(raw) & 0xFFFFFFFF)
    return start + body + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values; angle brackets around ids are taken off."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip().removeprefix("<").removesuffix(">") for k, v in pairs}


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of each record whose headers pass ``wanted``.

    ``file`` is a seekable binary file of gzip members, or of plain records. Members without their own
    length are inflated to their end, in either case; a cut-off last record raises ``EOFError``.
    """
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        first = file.read(min(HEAD, end - at))
        if first[:2] == b"\x1f\x8b":
            known = first[3] == 4 and first[12:14] == b"sl"
            inflate = zlib.decompressobj(31)
            raw = inflate.decompress(first, HEAD)
            while b"\r\n\r\n" not in raw and not inflate.eof:
                more = inflate.unconsumed_tail or file.read(HEAD)
                if not more:
                    raise EOFError("the archive ends within a record's headers")
                raw += inflate.decompress(more, HEAD)
            head = parse_headers(raw[: raw.find(b"\r\n\r\n")])
            take = wanted(head)
            if known and not (take and with_payload):
                at += struct.unpack("<I", first[16:20])[0]
            else:
                parts = [raw]
                while not inflate.eof:
                    more = inflate.unconsumed_tail or file.read(HEAD * 16)
                    if not more:
                        raise EOFError("the archive ends within a record")
                    parts.append(inflate.decompress(more, HEAD * 16))
                raw = b"".join(parts)
                at = file.tell() - len(inflate.unused_data)
        else:
            while b"\r\n\r\n" not in first and (more := file.read(HEAD)):
                first += more
            start = first.find(b"\r\n\r\n") + 4
            head = parse_headers(first[: start - 4])
            length = start + int(head["content-length"])
            take = wanted(head)
            if take and with_payload:
                file.seek(at)
                raw = file.read(length)
                if len(raw) < length:
                    raise EOFError("the archive ends within a record")
            at += length + 4
        if take:
            payload = None
            if with_payload:
                start = raw.find(b"\r\n\r\n") + 4
                block = raw[start : start + int(head.get("content-length", 0))]
                if "http" in head.get("content-type", ""):
                    block = block[block.find(b"\r\n\r\n") + 4 :]
                payload = None if head.get("warc-type") == "revisit" else block
            yield head, payload


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcReader(DataSourceReader):
    """One task for each archive file; equality tests on header columns are answered from the headers."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.tests = path, schema.names, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                values = f.value if isinstance(f, In) else [f.value]
                self.tests.append((FIELDS[f.attribute[0]].lower(), frozenset(values)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        files = [f.path for f in fs.get_file_info(pafs.FileSelector(root)) if f.is_file]
        lists = [f for f in files if f.endswith(".files.json")]
        if lists:  # only what a finished write lists; leftovers of failed attempts are passed over
            names = [n for f in lists for n in json.loads(fs.open_input_file(f).read())]
            return [Archive(f"{root}/{n}") for n in names]
        return [Archive(f) for f in sorted(files) if f.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive | None):
        if partition is None:  # a folder without archives
            return
        fs, _ = pafs.FileSystem.from_uri(self.path)
        wanted = lambda head: all(head.get(name) in values for name, values in self.tests)
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.string()) for c in self.columns])
        rows, size = [], 0
        with fs.open_input_file(partition.path) as file:
            for head, payload in read_records(file, wanted, "payload" in self.columns):
                row = {c: head.get(h.lower()) for c, h in FIELDS.items()} | {"payload": payload}
                rows.append({c: row[c] for c in self.columns})
                size += len(payload or b"") + 500
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """One archive for each task that has rows; a list of the files is written last and makes them visible."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> Written:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                out = out or io.BufferedWriter(fs.open_output_stream(f"{root}/{name}", compression=None), 1 << 20)
                out.write(record_bytes({"date": now} | {k: v for k, v in row.items() if v is not None}, row.get("payload")))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/{uuid.uuid4().hex}.files.json") as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode('append')")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Records of all archives in the folder ``path``; without ``payload`` among ``columns`` none is decoded."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    kinds = dict(x.split() for x in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {kinds[c]}" for c in columns or kinds)).load(path)


def write_pages(pages: DataFrame, path: str, smallest: int = 100) -> None:
    """Archive ``page_id``, ``url`` and ``html`` as one record each in the folder ``path``.

    Of pages with equal html of at least ``smallest`` bytes, the one with the smallest page_id is a
    response and the others are revisits that refer to it. Null html counts as empty; a page without an
    address has no target; pages without an id are responses of their own. Other columns are left out.
    """
    records = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = (
        records.where(F.octet_length("payload") >= smallest).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    )
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = records.join(first, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn("page_id").alias("record_id"), F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, urn("first_id")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of each record.

    Size and digest are measured on the payload read back; a revisit has those of the response it refers to.
    """
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    responses = read_archives(spark, path).where("record_type = 'response'").select(
        number("record_id").alias("page_id"), F.col("target_uri").alias("url"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    revisits = read_archives(spark, path, list(FIELDS)).where("record_type = 'revisit'").select(
        number("record_id").alias("page_id"), F.col("target_uri").alias("url"), number("refers_to").alias("refers_to")
    )
    known = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    return responses.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to")).unionByName(
        revisits.join(known, "refers_to", "left").withColumn("record_type", F.lit("revisit"))
    )

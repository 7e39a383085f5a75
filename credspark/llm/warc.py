"""WARC archives as a Spark data source.

After ``register(spark)``, ``spark.read.format("warc").load(folder)`` gives a row for each record, and
``df.write.format("warc").mode("append").save(folder)`` writes records. Each record is a gzip
member of its own whose header names its length, so a reader can parse a record's first bytes and
step over a payload that nobody asked for without inflating it. Archives by other writers, with or
without compression, are read too.

Filters on ``type``, ``record_id``, ``target_uri``, ``refers_to`` and ``payload_digest`` (equality
and ``isin``) are checked on the parsed headers. The option ``payload=false`` leaves every payload out.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, WriterCommitMessage)

from credspark.llm.storage import open_folder

SCHEMA = ("type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: Columns taken from a record's header, which a reader can check before its payload.
HEADERS = {"type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
LISTED = "_archives.json"
HEAD_BYTES = 1 << 16


def _headers(data: bytes) -> dict[str, str]:
    """The named fields below the first line of a header block."""
    found = {}
    for line in data.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def encode_record(row: dict, date: str) -> bytes:
    """A record as one gzip member. A revisit carries the response's HTTP header alone."""
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    lines = ["WARC/1.1", f"WARC-Type: {row['type']}", f"WARC-Date: {row['date'] or date}",
             f"WARC-Record-ID: {row['record_id']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    for name, field in (("WARC-Target-URI", "target_uri"), ("WARC-Refers-To", "refers_to"),
                        ("WARC-Payload-Digest", "payload_digest")):
        if row[field] is not None:
            lines.append(f"{name}: {' '.join(row[field].split())}")
    if row["type"] == "revisit":
        lines.append("WARC-Profile: "
                     "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    data = "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    # An extra field "SL" holds the lengths of the whole member and of its content.
    extra = b"SL" + struct.pack("<HQQ", 16, 32 + len(packed) + 8, len(data))
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra
            + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class _Plain:
    """The content of a record in a file without compression."""

    def __init__(self, file: io.BufferedReader) -> None:
        self.file, self.start, self.content_end = file, file.tell(), None

    def read(self, n: int) -> bytes:
        return self.file.read(n)

    def finish(self, content_length: int, header_length: int) -> None:
        self.file.seek(self.start + header_length + content_length + 4)


class _Member:
    """The content of one gzip member, inflated as far as it is read."""

    def __init__(self, file: io.BufferedReader) -> None:
        self.file, self.start, self.length = file, file.tell(), None
        head = file.read(32)
        if head[3:4] == b"\x04" and head[12:14] == b"SL" and head[14:16] == b"\x10\x00":
            self.length = struct.unpack("<Q", head[16:24])[0]
        file.seek(self.start)
        self.unpack = zlib.decompressobj(31)

    def read(self, n: int) -> bytes:
        found = b""
        while len(found) < n and not self.unpack.eof:
            data = self.unpack.unconsumed_tail or self.file.read(HEAD_BYTES)
            if not data:
                break
            found += self.unpack.decompress(data, n - len(found))
        return found

    def finish(self, content_length: int, header_length: int) -> None:
        if self.length is None:
            while not self.unpack.eof and self.read(1 << 20):
                pass
            self.length = self.file.tell() - len(self.unpack.unused_data) - self.start
        self.file.seek(self.start + self.length)


def read_records(file: io.BufferedReader, wanted, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive whose header fields pass ``wanted``."""
    while first := file.peek(1)[:1]:
        if first in b"\r\n":
            file.read(1)
            continue
        record = _Member(file) if first == b"\x1f" else _Plain(file)
        data = record.read(4096)
        while b"\r\n\r\n" not in data and (more := record.read(HEAD_BYTES)):
            data += more
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _headers(head)
        length = int(fields.get("content-length", 0))
        row = {name: fields.get(field) for name, field in HEADERS.items()}
        if wanted(row):
            http = fields.get("content-type", "").startswith("application/http")
            if payloads or http and b"\r\n\r\n" not in rest:
                rest += record.read(max(0, length - len(rest)))
            rest, row["payload_length"] = rest[:length], length
            if http:
                header, _, rest = rest.partition(b"\r\n\r\n")
                size = _headers(header).get("content-length", "")
                row["payload_length"] = int(size) if size.isdigit() else length - len(header) - 4
            row["payload"] = rest if payloads and row["type"] != "revisit" else None
            yield row
        record.finish(length, len(head) + 4)


class Archives(InputPartition):
    """Files that one task reads."""

    def __init__(self, names: list[str]) -> None:
        super().__init__(names)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() != "false"
        self.size = int(options.get("partition_bytes", 64 << 20))
        self.allowed: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in HEADERS:
                values = f.value if isinstance(f, In) else [f.value]
                self.allowed.append((name, frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        where, folder = open_folder(self.path)
        found = where.get_file_info(fs.FileSelector(folder, recursive=True))
        lists = [f.path for f in found if f.base_name.endswith(LISTED)]
        listed = set()
        for name in lists:
            with where.open_input_stream(name) as data:
                listed.update(json.loads(data.read()))
        files = [f for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))
                 and (not lists or f.base_name in listed)]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + f.size > self.size:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [Archives(g) for g in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        where, _ = open_folder(self.path)
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(),
                                            "binary": pa.binary()}[c.split()[1]])
                            for c in SCHEMA.split(", ")])
        rows, size = [], 0
        for name in partition.value:
            with where.open_input_file(name) as raw:
                file = io.BufferedReader(raw, 1 << 20)
                for row in read_records(file, self._wanted, self.payloads):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.allowed)


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of bounded size. Only files of tasks that ended well are listed."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.size = int(options.get("file_bytes", 256 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        where, folder = open_folder(self.path)
        where.create_dir(folder, recursive=True)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out, size = [], None, 0
        for batch in iterator:
            for at in range(0, batch.num_rows, 200):
                for row in batch.slice(at, 200).to_pylist():
                    if out is None:
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out, size = where.open_output_stream(f"{folder}/{names[-1]}",
                                                             compression=None), 0
                    data = encode_record(row, date)
                    out.write(data)
                    size += len(data)
                    if size >= self.size:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages) -> None:
        where, folder = open_folder(self.path)
        where.create_dir(folder, recursive=True)
        names = [n for m in messages if m for n in m.names]
        with where.open_output_stream(f"{folder}/{uuid.uuid4().hex}{LISTED}") as out:
            out.write(json.dumps(names).encode())


class Written(WriterCommitMessage, NamedTuple("Written", [("names", list)])):
    """The files that a task wrote."""


class WarcSource(DataSource):
    """See the module's description."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and switch filter pushdown on for it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Write ``page_id, url, html`` as records, payloads in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id is a
    response and the others are revisits that refer to it. All smaller ones are responses.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", html.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    shared = (hashed.where(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))

    def name(page_id):
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    register(pages.sparkSession)
    (hashed.join(shared, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("type"),
        F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.when(again, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages back: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``. Lengths and digests of responses are those of the payload read."""
    register(spark)
    records = spark.read.format("warc").load(path)

    def number(name: str):
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    revisit = F.col("type") == "revisit"
    return records.select(
        number("record_id").alias("page_id"), F.col("target_uri").alias("url"),
        F.when(revisit, F.col("payload_length")).otherwise(F.length("payload"))
        .cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "payload")

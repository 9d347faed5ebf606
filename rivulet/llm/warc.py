"""WARC archives as a Spark data source, and archiving web pages without storing copies twice.

``spark.read.format("warc").load(folder)`` plans one partition a file. Conditions on the record's
type, address or ids are pushed down: records are parsed header first, and the payload of a record
that no one wants is skipped, not decoded. With the option ``payload=false`` all payloads are
skipped. ``df.write.format("warc").mode("append").save(folder)`` writes one archive a task; only
archives of tasks that were committed are read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from rivulet.llm.tables import table
from rivulet.session import shared_root

COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", payload_bytes long, payload binary"
BATCH_BYTES = 8 << 20
MANIFEST = "_archives-"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that every executor can reach."""
    uri = re.sub("^s3[an]:", "s3:", uri)
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def header_value(value: str) -> str:
    """Control characters and blanks in a header value would end or split it."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(row: dict, date: str) -> tuple[bytes, bytes]:
    """One record up to its payload, and the payload. A revisit keeps the HTTP header only."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes'] or 0}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    lines += [f"{name}: {header_value(row[c])}" for c, name in COLUMNS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http, payload


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, compress: bool):
        self.folder, self.compress = folder, compress

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, base = open_folder(self.folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc" + ".gz" * self.compress
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    head, payload = record(batch.slice(k, 1).to_pylist()[0], date)
                    data = head + payload + b"\r\n\r\n"
                    out.write(gzip.compress(data, 6) if self.compress else data)
        return Written(name)

    def commit(self, messages: list[Written]) -> None:
        store, base = open_folder(self.folder)
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[Written]) -> None:
        """Archives without a manifest entry are never read."""


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload = folder, payload
        self.wanted: list[tuple[str, frozenset[str]]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in COLUMNS:
                values = f.value if isinstance(f, In) else [f.value]
                self.wanted.append((COLUMNS[f.attribute[0]], frozenset(v for v in values if v is not None)))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        """Archives that a manifest names; in a folder without one (from another tool), all."""
        store, base = open_folder(self.folder)
        files = [f.path for f in store.get_file_info(fs.FileSelector(base)) if f.is_file]
        manifests = [f for f in files if f.rsplit("/", 1)[-1].startswith(MANIFEST)]
        if manifests:
            files = [f"{base}/{name}" for m in manifests for name in json.loads(store.open_input_stream(m).read())]
        return [Archive(f) for f in sorted(files) if f.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, _ = open_folder(self.folder)
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            source = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file
            for row in self.records(source):
                rows.append(row)
                size += len(row[-1] or b"") + 500
                if size >= BATCH_BYTES:
                    yield self.batch(rows)
                    rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def records(self, source) -> Iterator[tuple]:
        ahead = b""
        while True:
            while b"\r\n\r\n" not in ahead.lstrip(b"\r\n"):
                more = source.read(1 << 14)
                if not more:
                    return
                ahead += more
            head, _, ahead = ahead.lstrip(b"\r\n").partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
            length = int(fields["content-length"])
            wanted = all(fields.get(name.lower()) in values for name, values in self.wanted)
            if wanted:
                # Only HTTP records have a header of their own in front of the payload.
                is_http = fields.get("content-type", "").lower().startswith("application/http")
                need = length if self.payload else 0
                while len(ahead) < need or (is_http and len(ahead) < length and b"\r\n\r\n" not in ahead):
                    more = source.read(max(need - len(ahead), min(length - len(ahead), max(len(ahead), 1 << 12))))
                    if not more:
                        break
                    ahead += more
                block = ahead[:length]
                end = block.find(b"\r\n\r\n")
                start = 0 if not is_http else end + 4 if end >= 0 else length
                payload, size = None, length - start
                if fields.get("warc-type") == "revisit":
                    full = re.search(rb"(?i)^content-length: *(\d+)", block[:start], re.M)
                    size = int(full[1]) if full else size
                elif self.payload:
                    payload = block[start:]
                    size = len(payload)
                yield (*(fields.get(name.lower()) for name in COLUMNS.values()), size, payload)
            if length > len(ahead):
                source.seek(length - len(ahead), 1)
                ahead = b""
            else:
                ahead = ahead[length:]

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * len(COLUMNS) + [pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, [*COLUMNS, "payload_bytes", "payload"])


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip")


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32(hexadecimal):
    """Upper-case base32 of 40 hexadecimal digits, five of them (20 bits) at a time."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> DataFrame:
    """WARC records of web pages, in the data source's columns.

    Of pages with the same payload, the one with the smallest id is a ``response``; the others are
    ``revisit`` records that refer to it and carry no payload. A null page has an empty payload. A
    page without an id is always a response, and its record has no id. Of pages that repeat an id, each
    different payload is stored; a revisit that refers to such an id means the payload with its digest.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(uri_col).cast("string").alias("target_uri"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    keys = rows.where("id is not null").select("id", "sha")
    firsts = keys.groupBy("sha").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = keys.join(firsts, "sha").where("id > first").select("id", "sha", "first").distinct()
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return rows.join(revisits, ["id", "sha"], "left").select(
        name("id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        name("first").alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha"))).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )


def stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """The page records in a folder of archives.

    Length and digest of a response are those of the payload as it is stored; a revisit has no
    payload, so its header gives them.
    """
    records = spark.read.format("warc").load(path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1)
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").cast("long").alias("page_id"),
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32(F.sha1("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to").cast("long")).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives in the shared folder and list what these hold."""
    register(spark)
    path = f"{shared_root(spark)}/llm/warc-{uuid.uuid4().hex}"
    page_records(table(spark, folder, "pages")).write.format("warc").option("compression", "gzip").mode("append").save(path)
    return stored_pages(spark, path)

"""WARC archives as a Spark data source, and page archives without repeated payloads.

The source writes one archive file per task and reads archives by file.  Reading
looks at a record's headers first: filters on record type and other header
columns are applied there, and the block of an unwanted record is skipped over
without being read, as is every block if no payload column is asked for.  In
compressed archives such blocks are unpacked piece by piece and never kept.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, IsNull, WriterCommitMessage)

from tessera.session import checkpoint_dir

FORMAT = "warc"

#: Column, and the WARC header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"

#: HTTP header with the size of a payload before its encoding.
FULL_LENGTH = "X-Full-Content-Length"

#: Most bytes that the HTTP headers of a record may take.
HTTP_HEAD_LIMIT = 1 << 16


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record_bytes(row: dict, date: str, whole: bool = False) -> bytes:
    """One record; a revisit keeps the HTTP headers and leaves out the payload.

    Payloads are stored in gzip encoding where that is shorter.  The record's own
    headers stay plain, so that a reader can tell what it wants, and where the
    next record starts, without decoding anything.  With ``whole`` the record is
    one gzip member instead, as in ``.warc.gz`` archives.
    """
    payload = bytes(row["payload"] or b"")
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    packed = gzip.compress(payload, 4, mtime=0) if row["record_type"] != "revisit" and not whole else b""
    coded = 0 < len(packed) < len(payload)
    body = packed if coded else payload if row["record_type"] != "revisit" else b""
    encoding = f"Content-Encoding: gzip\r\n{FULL_LENGTH}: {size}\r\n" if coded else ""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{encoding}"
            f"Content-Length: {len(body) if coded else size}\r\n\r\n")
    block = head.encode() + body
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{header}: {row[column].translate({10: '%0A', 13: '%0D'})}")
    record = "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"
    return gzip.compress(record, 4, mtime=0) if whole else record


def read_headers(file: io.BufferedIOBase) -> dict[str, str] | None:
    """Headers of the next record in lower case, or None at the end of the archive."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers: dict[str, str] = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _accepts(tests: list[Filter], row: dict[str, str | None]) -> bool:
    for test in tests:
        value = row[test.attribute[0]]
        if isinstance(test, IsNull):
            fits = value is None
        elif isinstance(test, IsNotNull):
            fits = value is not None
        else:
            fits = value in test.value if isinstance(test, In) else value == test.value
        if not fits:
            return False
    return True


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep tests of header columns to ourselves and leave the others to Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNull, IsNotNull)) and test.attribute[0] in HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=False))
        return [ArchiveFile(info.path) for info in sorted(found, key=lambda info: -(info.size or 0))
                if info.is_file and info.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        store, _ = _store(self.path)
        wants_payload = "payload" in self.columns
        wants_block = wants_payload or "payload_bytes" in self.columns
        with store.open_input_file(partition.path) as raw, io.BufferedReader(raw, 1 << 20) as plain:
            file = gzip.GzipFile(fileobj=plain) if partition.path.endswith(".gz") else plain
            while (headers := read_headers(file)) is not None:
                row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
                end = file.tell() + int(headers["content-length"])
                if wants_block and _accepts(self.tests, row):
                    http = headers.get("content-type", "").lower().startswith("application/http")
                    row["payload_bytes"], coded = self._http_head(file, end) if http else (end - file.tell(), False)
                    if wants_payload and row["record_type"] != "revisit":
                        body = file.read(end - file.tell())
                        row["payload"] = gzip.decompress(body) if coded else body
                    yield tuple(row.get(column) for column in self.columns)
                elif not wants_block and _accepts(self.tests, row):
                    yield tuple(row[column] for column in self.columns)
                file.seek(end)

    @staticmethod
    def _http_head(file: io.BufferedIOBase, end: int) -> tuple[int | None, bool]:
        """Read up to the payload; its full size by the HTTP headers, and whether it is in gzip encoding.

        The size is null for an encoded payload that doesn't name it.
        """
        headers: dict[bytes, bytes] = {}
        start = file.tell()
        while file.tell() < end and (line := file.readline(min(end - file.tell(), HTTP_HEAD_LIMIT))) not in (b"\r\n", b"\n"):
            if not line:
                raise ValueError("the archive ends within a record")
            if file.tell() - start > HTTP_HEAD_LIMIT:
                raise ValueError(f"HTTP headers of more than {HTTP_HEAD_LIMIT} bytes")
            name, _, value = line.partition(b":")
            headers[name.strip().lower()] = value.strip()
        coded = headers.get(b"content-encoding", b"").lower() == b"gzip"
        size = headers.get(FULL_LENGTH.lower().encode() if coded else b"content-length")
        return int(size) if size else None if coded else end - file.tell(), coded


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceWriter):
    """Writes each task's archive under a name of its own; a commit gives it its final ending."""

    def __init__(self, path: str, compressed: bool):
        self.path, self.compressed = path, compressed
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, root = _store(path)
        store.create_dir(root, recursive=True)

    def write(self, iterator: Iterator) -> Written:
        store, root = _store(self.path)
        name = None
        file = None
        for row in iterator:
            if file is None:
                name = f"part-{uuid.uuid4().hex}"
                file = store.open_output_stream(f"{root}/{name}.partial", buffer_size=1 << 20)
            file.write(record_bytes(row.asDict(), self.date, self.compressed))
        if file is not None:
            file.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        for message in messages:
            if message is not None and message.name:
                store.move(f"{root}/{message.name}.partial", f"{root}/{message.name}.warc{'.gz' * self.compressed}")

    def abort(self, messages: list[Written | None]) -> None:
        """Leave partial files where they are: readers don't see them."""


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Folders are local or shared paths, or addresses that pyarrow's file systems
    can open.  They may hold plain archives (``.warc``) and compressed ones
    (``.warc.gz``); option ``compression`` set to ``gzip`` writes the latter.
    Asking for fewer columns with ``.schema(...)`` saves reading the blocks.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "none").lower()
        if compression not in ("none", "gzip"):
            raise ValueError(f"archives can't be written with compression {compression!r}")
        return WarcWriter(self.options["path"], compression == "gzip")


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let its readers see filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """WARC records for crawled pages, with repeated payloads reduced to revisits.

    ``pages`` has page_id, url and html.  Null html is an empty payload.  Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes that with
    the largest id is the response and the others refer to it; rows that repeat
    its id are responses too.  Payloads of pages without an id are responses,
    unless a page with an id holds the same.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    sized = pages.select("page_id", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("size"))
    repeated = (sized.where(F.col("size") >= min_revisit_bytes).groupBy("payload_digest")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "kept"))
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return rows.join(repeated, "payload_digest", "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.concat(F.lit("sha1:"), F.col("payload_digest")).alias("payload_digest"),
        F.when(revisit, urn(F.col("kept"))).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` say of every page.

    Responses are read whole and their size and digest computed anew; of
    revisits only the headers are read.
    """
    register(spark)
    number = lambda urn: F.regexp_extract(urn, "([0-9-]+)>$", 1).try_cast("long")
    responses = spark.read.format(FORMAT).load(folder).where("record_type = 'response'")
    revisits = (spark.read.format(FORMAT).schema(SCHEMA.replace(", payload binary", "")).load(folder)
                .where("record_type = 'revisit'"))
    return responses.select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"),
    ).unionByName(revisits.select(
        number("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to")))


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives into the shared folder and read them back."""
    register(spark)
    target = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    page_records(spark.read.parquet(f"{folder}/pages.parquet")).write.format(FORMAT).mode("append").save(target)
    return archived_pages(spark, target)

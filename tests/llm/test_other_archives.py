"""Archives from elsewhere. The records are made up for the tests."""

from __future__ import annotations

import tracemalloc

import pytest

from tessera.llm import warc


def test_only_http_records_have_http_headers(tmp_path):
    block = b"First: paragraph\n\nSecond paragraph"
    head = f"WARC/1.1\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: {len(block)}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(head.encode() + block + b"\r\n\r\n")
    reader = warc.WarcReader(str(tmp_path), ["payload_bytes", "payload"])
    assert [row for part in reader.partitions() for row in reader.read(part)] == [(len(block), block)]


def test_compressed_and_plain_archives_in_one_folder(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i % 40} " * 300) for i in range(100)], "page_id long, url string, html string")
    for part, compression in ((pages.where("page_id < 50"), "none"), (pages.where("page_id >= 50"), "GZIP")):
        warc.page_records(part).repartition(2).write.format("warc").option("compression", compression).mode("append").save(str(tmp_path))
    assert sorted("".join(path.suffixes) for path in tmp_path.iterdir()) == [".warc", ".warc", ".warc.gz", ".warc.gz"]
    found = spark.read.format("warc").load(str(tmp_path))
    assert {(row.record_id, bytes(row.payload).decode()) for row in found.where("record_type = 'response'").collect()} == {
        (f"<urn:page:{i}>", f"page {i % 40} " * 300) for i in range(100) if i % 50 >= 10}  # each part's first ten come again later
    assert found.where("record_type = 'revisit'").count() == 10 + 10


def test_unwanted_payloads_of_compressed_archives_are_not_kept(tmp_path):
    row = {"target_uri": None, "payload_digest": None, "refers_to": None, "payload_bytes": None}
    records = [{**row, "record_id": str(i), "record_type": kind, "payload": b"p" * size}
               for i, (kind, size) in enumerate([("metadata", 60_000_000), ("response", 3), ("metadata", 60_000_000)])]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(warc.record_bytes(record, "2020-01-01T00:00:00Z", whole=True) for record in records))
    reader = warc.WarcReader(str(tmp_path), ["record_id", "payload"])
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "response")]))
    tracemalloc.start()
    assert list(reader.read(reader.partitions()[0])) == [("1", b"ppp")]
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


def test_broken_records_raise(tmp_path):
    for name, head, length in (("long", b"X: " + b"y" * 70_000 + b"\r\n\r\n", 70_010), ("cut", b"X: y\r\n", 900)):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "a.warc").write_bytes(b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % length + head + b"text")
        reader = warc.WarcReader(str(folder), ["payload"])
        with pytest.raises(ValueError, match="HTTP headers|ends within"):
            list(reader.read(reader.partitions()[0]))

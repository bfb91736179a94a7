"""Round trips through archives, and what a filtered read leaves out."""

from __future__ import annotations

import hashlib
import io
from collections import defaultdict

from tessera.llm import warc


def expected(pages):
    groups = defaultdict(list)
    for page, _, html in pages:
        groups[(html or "").encode()].append(page)
    out = []
    for payload, ids in groups.items():
        kept = max((i for i in ids if i is not None), default=None)
        for page in ids:
            revisit = len(payload) >= 1000 and kept is not None and page != kept
            out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    return sorted(out, key=str)


def test_pages_come_back(spark, small):
    pages = [tuple(row) for row in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, warc.run_page_archive(spark, small).collect()), key=str) == expected(pages)


def test_odd_pages(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, "http://a/\r\nWARC-Type: x", long), (2, None, long), (9, "u", long), (9, "u", long), (None, "u", long), (3, "u", None),
             (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (-7, "u", "x" * 999), (-8, "u", "x" * 999), (None, None, "y" * 2000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.register(spark)
    for name, rows in (("some", frame), ("none", frame.limit(0))):
        warc.page_records(rows).write.format("warc").mode("append").save(str(tmp_path / name))
        found = sorted(map(tuple, warc.archived_pages(spark, str(tmp_path / name)).collect()), key=str)
        assert found == (expected(pages) if name == "some" else [])
    whole = spark.read.format("warc").load(str(tmp_path / "some"))
    assert {bytes(row.payload).decode() for row in whole.where("record_id = '<urn:page:9>'").collect()} == {long}


def test_filters_reach_the_reader_and_blocks_are_skipped(tmp_path):
    rows = [{"record_id": f"<urn:page:{i}>", "record_type": kind, "target_uri": None, "payload_digest": None, "refers_to": None,
             "payload_bytes": None, "payload": b"p" * 5_000_000} for i, kind in enumerate(["response", "metadata", "response"])]
    (tmp_path / "a.warc").write_bytes(b"".join(warc.record_bytes(row, "2020-01-01T00:00:00Z") for row in rows))
    reader = warc.WarcReader(str(tmp_path), ["record_id", "payload_bytes"])
    tests = [warc.EqualTo(("record_type",), "response"), warc.EqualTo(("payload_bytes",), 3)]
    assert list(reader.pushFilters(tests)) == tests[1:]
    assert list(reader.read(reader.partitions()[0])) == [("<urn:page:0>", 5_000_000), ("<urn:page:2>", 5_000_000)]
    assert warc.read_headers(io.BytesIO(b"")) is None

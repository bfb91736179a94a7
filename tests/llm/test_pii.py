"""Base formats against their plain patterns, and what the votes add. All personal data here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tessera.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = [int(c) for c in value if c.isascii() and c.isdigit()]
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def brute(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if fits(kind, m[0])]
    return [span for *_, span in sorted(found)]


def base(row):
    return [f"{s.kind}:{s.at}:{s.end}" for s in row.spans if s.strict]


def test_base_formats(spark):
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "-", "_", "%", "mail.example.com", "4111111111111111", "4111 1111 1111 1111", "1", "22", "255", "256", "0", "000",
             " ", " ", "+", "+1 (", ")", "555-0100", "é", "😀", "\n", "12.34.56.78", "5500-0000-0000-0004"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(4_000)]
    for row in pii.find_personal_data(spark.createDataFrame(rows, "i long, text string").withColumn("copy", pii.F.col("text"))).collect():
        assert base(row) == brute(row.copy), row.copy


def test_documents(spark, small):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in pii.run_personal_data(spark, small).collect():
        spans = brute(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_votes_add_spans(spark):
    texts = ["write an e-mail to jane at example dot com today", "phone (212) 555-0142 please", "order 100 555 0142 of the invoice",
             "cards 4111111111111111 5500000000000004", *[f"my phone is +1 212 555-01{i:02}" for i in range(60)],
             *[f"card 4111-1111-1111-1111 for payment {i}" for i in range(40)], *[f"serial {i:03} 555 0199 of the order" for i in range(40)]]
    rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect()
    found = {row.i: [texts[row.i][s.at:s.end] for s in row.spans] for row in rows}
    assert found[0] == ["jane at example dot com"] and found[1] == ["(212) 555-0142"] and found[2] == []
    assert found[3] == ["4111111111111111", "5500000000000004"]
    assert not any(found[i] for i in range(104, 144))


def test_reliabilities():
    patterns = {(1, 1, 1, 1): 80, (1, 1, 1, 0): 100, (0, -1, -1, 0): 90, (0, -1, -1, -1): 60, (0, 1, 1, 0): 5}
    belief = pii.estimate_reliabilities(patterns)
    assert min(belief[1, 1, 1, 1], belief[0, 1, 1, 0]) > 0.5 > belief[0, -1, -1, 0]


def test_odd_rows(odd_docs, no_docs):
    found = pii.find_personal_data(odd_docs)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "Score", "spans"]
    rows = found.collect()
    assert len(rows) == odd_docs.count() and not any(row.spans for row in rows)
    assert pii.find_personal_data(no_docs).count() == 0


def test_long_lists_of_matches(spark):
    """A log with tens of thousands of addresses, some spelled out, takes no time that grows with their square."""
    log = "".join(f"user{i}@mail.example.com, " if i % 4 else f"user{i} at example dot com, " for i in range(60_000))
    began = time.monotonic()
    row, = pii.find_personal_data(spark.createDataFrame([(1, log)], "i long, text string").repartition(1)).collect()
    assert time.monotonic() - began < 60
    assert base(row) == brute(log) and len(row.spans) == 60_000


def test_overlaps(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        spans = [[(at, at + rng.randint(1, 9)) for at in rng.choices(range(60), k=rng.randint(0, 6))] for _ in range(2)]
        rows.append(tuple(spans))
    kind = "array<struct<at:int,end:int>>"
    frame = spark.createDataFrame(rows, f"a {kind}, b {kind}").withColumn("free", pii.apart_from(pii.F.col("a"), pii.F.col("b")))
    for row in frame.collect():
        assert row.free == [s for s in row.a if not any(o.at < s.end and s.at < o.end for o in row.b)]


def test_clashing_columns(spark):
    for name in ("candidates", "Candidates", "Spans", "value", "at"):
        row, = pii.find_personal_data(spark.createDataFrame([("7", "a@b.com")], f"`{name}` string, text string")).collect()
        assert base(row) == ["email:0:7"] and (name == "Spans" or row[name] == "7")

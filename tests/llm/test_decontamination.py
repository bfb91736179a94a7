"""Shared windows against a search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import decontamination as D


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, size=13):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        width = min(size, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1 if width else 0):
            if tuple(words[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [200_000, 40])
def test_random_passages(spark, monkeypatch, block_words):
    monkeypatch.setattr(D, "BLOCK_WORDS", block_words)
    rng = random.Random(11)
    draw = lambda n, of="abc": " ".join(rng.choice(of) for _ in range(n))
    items = [(i, draw(rng.choice([0, 1, 4, 9, 12, 13, 14, 30]), "abcdefgh")) for i in range(40)] + [(40, None), (3, "a b c d"), (41, "a b c d")]
    docs = []
    for i in range(150):
        parts = [draw(rng.randint(0, 9), "abcdefghij")]
        for _ in range(rng.randint(0, 4)):
            own = words_of(rng.choice(items)[1])
            at = rng.randint(0, len(own))
            parts += [", ".join(own[at:at + rng.randint(1, 20)]).title(), draw(rng.randint(0, 5), "abcdxyz")]
        docs.append((i, " - ".join(parts)))
    found = D.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        assert (row.n_words, row.n_hit, row["items"]) == brute(row.text, items), row.text
        assert len(words_of(row.clean_text)) == row.n_words - row.n_hit
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)


def test_documents(spark, small):
    items = [tuple(row) for row in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = D.run_benchmark_contamination(spark, small).collect()
    assert len(found) == len(texts) and any(row.contaminated for row in found)
    for row in found:
        n_words, n_hit, own = brute(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, len(own))


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "word word word"), (None, "x"), (2, None), (3, "")], "item_id long, text string")
    found = {row.doc_id: row for row in D.find_contamination(odd_docs, items).collect()}
    assert found[0].n_words == 0 and found[0].clean_text is None and not found[0].contaminated
    assert found[6].n_hit == 30_000 and found[6].clean_text.strip() == "" and found[6]["items"] == ["1"]
    assert D.find_contamination(odd_docs, items.limit(0)).where("contaminated").count() == 0
    assert D.find_contamination(no_docs, items).count() == 0

"""Repeated passages against a direct search of every string."""

from __future__ import annotations

import random

import pytest

from tessera.llm import repeated_passages


def brute(rows, length=100):
    """Removed runs and kept bytes of (id, text) rows in order."""
    seen, out = set(), []
    for _, text in rows:
        text, gone = (text or "").encode(), set()
        for start in range(len(text) - length + 1):
            if text[start:start + length] in seen:
                gone.update(range(start, start + length))
            seen.add(text[start:start + length])
        runs = [(i, next(j for j in range(i, len(text) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        out.append((runs, bytes(x for i, x in enumerate(text) if i not in gone)))
    return out


def found(docs, **options):
    return {row.doc_id: ([(x.start, x.stop) for x in row.removed], bytes(row.kept))
            for row in repeated_passages.remove_repeats(docs, **options).collect()}


def made_up_texts(seed):
    """Random texts that share passages of many lengths, with edits, runs of one letter and short periods."""
    rng = random.Random(seed)
    def prose(n):
        return "".join(rng.choice("abcdefgh éж\n") for _ in range(n))

    passages = [prose(rng.randint(60, 400)) for _ in range(12)] + ["-" * 260, "ab" * 150]
    texts = [None, "", "short", prose(99)]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            a, b = sorted((rng.randint(0, len(passage)), rng.randint(0, len(passage))))
            parts += [prose(rng.randint(0, 80)), passage if rng.random() < 0.5 else passage[a:b]]
        texts.append("".join(parts))
    return texts + texts[20:40]


@pytest.mark.parametrize("block_bits", [18, 9])
def test_all_repeats_are_found(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repeated_passages, "BLOCK_BITS", block_bits)
    rows = list(enumerate(made_up_texts(block_bits)))
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    assert found(docs) == {i: result for (i, _), result in zip(rows, brute(rows))}


def test_other_lengths(spark):
    rows = list(enumerate(made_up_texts(7)[:60]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (33, 150):
        assert found(docs, length=length) == {i: result for (i, _), result in zip(rows, brute(rows, length))}


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = sorted(map(tuple, docs.select("doc_id", "text").collect()))
    assert found(docs) == {i: result for (i, _), result in zip(rows, brute(rows))}
    assert repeated_passages.run_repeated_passages(spark, small).where("n_removed > n_bytes or n_spans is null").count() == 0


def test_odd_rows(spark, odd_docs, no_docs):
    rows = repeated_passages.remove_repeats(odd_docs.withColumnRenamed("Score", "Removed")).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row.doc_id: row for row in rows}
    assert bytes(by_id[0].kept) == bytes(by_id[1].kept) == b"" and bytes(by_id[None].kept) == b"one"
    assert [tuple(x) for x in by_id[7].removed] == [(1, 50_000)] and bytes(by_id[7].kept) == b"x"
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_rows_with_one_id(spark):
    text = "".join(random.Random(4).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "#" + text), (None, text)], "doc_id long, text string")
    rows = repeated_passages.remove_repeats(docs).collect()
    kept = sorted((row.doc_id is None, len(row.kept)) for row in rows)
    assert kept in ([(False, 0), (False, 0), (False, 301), (True, 0)], [(False, 1), (False, 300), (False, 300), (True, 0)])

"""Ranked search against a score for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tessera.llm import ranked_search


def words(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, queries, k=50):
    counts = [(i, Counter(words(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def found(docs, queries, **options):
    return sorted(map(tuple, ranked_search.best_matches(docs, queries, **options).collect()), key=repr)


def test_documents(spark, small):
    docs, queries = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = brute(docs.select("doc_id", "text").collect(), queries.select("item_id", "text").collect())
    assert sorted(map(tuple, ranked_search.run_ranked_search(spark, small).collect()), key=repr) == expected


def test_pruning_and_ties(spark, monkeypatch):
    """Made-up texts with many copies; small buckets and several blocks of queries."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(200)], k=rng.randint(1, 60))) for _ in range(400)] * 2
    docs, queries = list(enumerate(texts)), list(enumerate(texts[:20]))
    expected = brute(docs, queries, 7)
    for name, value in (("LONGEST", 64), ("BLOCK_TERMS", 100)):
        monkeypatch.setattr(ranked_search, name, value)
    schema = "id long, body string"
    assert found(spark.createDataFrame(docs, schema).repartition(3), spark.createDataFrame(queries, schema), k=7, doc_id="id", text="body",
                 query_id="id", query_text="body") == expected


def test_hopeless_documents_are_not_scored():
    queries = ranked_search.Queries(["rare common"])
    queries.weigh({0: 1, 1: 900}, 1000)
    best = ranked_search.Best(queries, 1, np.zeros(1, np.int64))
    rare, common = (queries.number[x] for x in (b"rare", b"common"))
    best.read(np.array([5]), np.array([1000.0]), np.array([1]), np.array([rare]), np.array([1000]))
    best.read(np.arange(10, 20), np.full(10, 900.0), np.arange(1, 11), np.full(10, common), np.full(10, 900))
    assert best.scored == 1 and best.found[0][1].tolist() == [5]


def test_odd_rows(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "One word"), (1, "One word"), (2, None), (3, ""), (None, "漢字 x")], "item_id long, text string")
    docs = odd_docs.withColumnRenamed("Score", "Size")
    assert found(docs, queries) == brute(docs.select("doc_id", "text").collect(), queries.collect())
    assert found(no_docs, queries) == found(docs, queries.where("false")) == []

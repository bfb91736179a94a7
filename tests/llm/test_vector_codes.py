"""Vector codes against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tessera.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, Code string"


def brute(rows, parts=8, entries=16, rounds=6):
    """vec_id to (code, error), and the codebooks, of rows with whole vectors and distinct ids."""
    points = {i: [math.floor(4096 * x) for x in vector] for i, vector in sorted(rows)}
    size = len(next(iter(points.values()))) // parts
    cut = {i: [p[part * size:(part + 1) * size] for part in range(parts)] for i, p in points.items()}
    books = [[list(cut[i][part]) for i in list(cut)[:entries]] for part in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(p, entry)), e) for e, entry in enumerate(books[part]))

    for _ in range(rounds):
        groups = {}
        for p in cut.values():
            for part in range(parts):
                groups.setdefault((part, nearest(part, p[part])[1]), []).append(p[part])
        for (part, e), members in groups.items():
            books[part][e] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [nearest(part, p[part]) for part in range(parts)] for i, p in cut.items()}
    return {i: (bytes(e for _, e in x), sum(d for d, _ in x)) for i, x in found.items()}, books


def test_documented_tables(spark, small):
    rows = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected, books = brute(rows)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = vector_codes.run_vector_codes(spark, small).collect()
    assert {row.vec_id: (bytes.fromhex(row.code), row.error) for row in found} == expected
    assert {row.codebooks_sha256 for row in found} == {digest}
    assert sum(row.error for row in found) == sum({row.label_error for row in found})


def test_only_entries_that_may_be_nearest_are_compared():
    rng = np.random.default_rng(1)
    points = rng.normal(0, 500, (5000, 4)).astype(np.int64)
    find = vector_codes.NearestEntry(points[:16].tolist(), cell=256)
    for _ in range(2):
        index, distance = find(points)
        every = ((points[:, None] - points[:16]) ** 2).sum(axis=2)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert find.evaluated < 0.8 * 2 * every.size


def test_ties_and_odd_rows(spark):
    rng = random.Random(2)
    vectors = [[rng.choice([-0.25, 0.0, 0.25, 0.5]) for _ in range(16)] for _ in range(60)]
    whole = [(i, vectors[i % 40]) for i in range(60)]
    odd = [(100, None), (101, []), (102, [None] * 16), (103, [float("nan")] * 16), (104, [float("inf")] + [0.0] * 15)]
    rows = [(i, vector, None if i % 3 else 1, "x") for i, vector in [*whole, *odd]]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(4))
    expected, expected_books = brute(whole)
    assert books == expected_books
    assert {row.vec_id: (bytes(row.code), row.error) for row in coded.collect()} == expected


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([(None, [0.5] * 8, 1, None), (4, [0.1] * 8, None, None), (4, [0.1] * 8, None, None)], VECTORS)
    coded, books = vector_codes.compress_vectors(two)
    assert [len(part) for part in books] == [3] * 8
    assert sorted((row.vec_id or 0, row.error) for row in coded.collect()) == [(0, 0), (4, 0), (4, 0)]
    coded, books = vector_codes.compress_vectors(two.where("false"))
    assert coded.count() == 0 and books == []

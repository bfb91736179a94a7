"""Generic operators checked against brute-force Python on small built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import relational as R


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(4)


def test_with_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = _df(spark, rows, "id long, v int")
    got = {r["id"]: r["rank"] for r in R.with_global_rank(df, [F.desc("v"), "id"]).collect()}
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expect)}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_global_rank_keeps_every_row_of_a_large_table(spark, reuse):
    rows = spark.range(1_200_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.hex("id"), 12).alias("payload"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    try:
        ranked = R.with_global_rank(rows, ["key", "id"])
        found = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        spread = R._placed(rows, [F.col("key")]).select("_part").distinct().count()
        totals = R.running_totals_global(rows.withColumn("one", F.lit(1)), ["key", "id"], ["one"])
        sums = totals.agg(F.count("*"), F.count_distinct("cum_one"), F.max("cum_one")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    assert tuple(found) == (1_200_000, 1_200_000, 1, 1_200_000) and spread > 1
    assert tuple(sums) == (1_200_000,) * 3


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One group holds most rows, as a hot key would.
    rows = [("hot", rnd.random() * 100) for _ in range(3000)] + [("a", float(x)) for x in (5, 1, 3)] \
        + [("b", 2.0), ("b", None)]
    df = _df(spark, rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in R.exact_quantiles(df, ["g"], "v", probs, [f"p{i}" for i in range(5)]).collect()}
    for g in ("hot", "a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert math.isclose(got[g][f"p{i}"], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_hash_rank_within_is_a_permutation_per_group(spark):
    rows = [(i, i % 3) for i in range(1000)]
    df = _df(spark, rows, "id long, g int")
    out = R.hash_rank_within(df, ["g"], ["id"], seed=42, buckets=16).collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append(r["hash_rank"])
    for g, ranks in by.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    again = {r["id"]: r["hash_rank"] for r in R.hash_rank_within(df.repartition(7), ["g"], ["id"], 42, 16).collect()}
    assert again == {r["id"]: r["hash_rank"] for r in out}


def test_running_totals_global(spark):
    rows = [(float(i % 17), i % 2, 1 - i % 2) for i in range(300)]
    df = _df(spark, rows, "t double, pos int, neg int").groupBy("t").agg(F.sum("pos").alias("pos"),
                                                                          F.sum("neg").alias("neg"))
    got = {r["t"]: (r["cum_pos"], r["cum_neg"]) for r in
           R.running_totals_global(df, [F.desc("t")], ["pos", "neg"]).collect()}
    agg = {}
    for t, p, n in rows:
        a = agg.setdefault(t, [0, 0])
        a[0] += p
        a[1] += n
    cp = cn = 0
    for t in sorted(agg, reverse=True):
        cp += agg[t][0]
        cn += agg[t][1]
        assert got[t] == (cp, cn)


def test_join_any_key_counts_a_double_match_once(spark):
    left = spark.createDataFrame([(1, "x", 10), (2, "y", 20), (3, "z", 30)], "lid int, name string, k int")
    right = spark.createDataFrame([(100, "x", 10), (101, "q", 20), (102, "y", 99)], "rid int, rname string, rk int")
    out = R.join_any_key(left, right, [("name", "rname"), ("k", "rk")], "lid", "rid").collect()
    pairs = sorted((r["lid"], r["rid"]) for r in out)
    assert pairs == [(1, 100), (2, 101), (2, 102), (3, None)]


def test_sample_n_is_exact_and_stable(spark):
    df = _df(spark, [(i, i * 2) for i in range(200)], "a long, b long")
    s1 = sorted(R.sample_n(df, 25, 42).collect())
    s2 = sorted(R.sample_n(df.repartition(9), 25, 42).collect())
    s3 = sorted(R.sample_n(df, 25, 7).collect())
    assert len(s1) == 25 and s1 == s2 and s1 != s3
    assert R.sample_n(df, 500, 42).count() == 200


def test_paginate_totals_and_empty_pages(spark):
    df = _df(spark, [(i,) for i in range(23)], "id int")
    page = R.paginate(df, [F.desc("id")], 3, 10).collect()
    assert [r["id"] for r in page] == [2, 1, 0]
    assert {(r["total"], r["pages"]) for r in page} == {(23, 3)}
    empty = R.paginate(df.where("id < 0"), ["id"], 1, 10)
    assert empty.count() == 0

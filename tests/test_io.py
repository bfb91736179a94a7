"""Sources and sinks: round trips in fresh folders, JDBC through embedded Derby."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.udfs import map_batches, register_udf
from tessera.sources import io

ROWS = [(1, "a", 1.5), (2, None, 2.0), (3, "ç", None)]
SCHEMA = "id int, name string, v double"


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_and_read_back(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = io.write_table(df, str(tmp_path / fmt), fmt)
    if fmt == "csv":
        back = io.read_csv(spark, path, schema=df.schema)
    elif fmt == "json":
        back = io.read_json(spark, path, schema=df.schema)
    else:
        back = io.read_parquet(spark, path)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_unknown_format_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        io.write_table(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "x"), "orc")


def test_write_text_skips_nulls(spark, tmp_path):
    io.write_text(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "t"), "---")
    lines = sorted(r.value for r in io.read_text(spark, str(tmp_path / "t")).collect())
    assert lines == ["1---a---1.5", "2---2.0", "3---ç"]


def test_read_delimited_latin1(spark, tmp_path):
    path = tmp_path / "movies.dat"
    # Made-up catalogue lines for the test, including a short line that must be dropped.
    path.write_bytes("1::Café (1995)::Comedy\n2::Short\n\n3::Zoë (2001)::Drama|Romance\n".encode("iso-8859-1"))
    df = io.read_delimited(spark, str(path), "movie_id long, title string, genres string", required=["genres"])
    assert sorted((r.movie_id, r.title) for r in df.collect()) == [(1, "Café (1995)"), (3, "Zoë (2001)")]


def test_csv_header_bom_and_spaces(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text("﻿ id , name \n1,x\n", encoding="utf-8")
    assert io.read_csv(spark, str(path)).columns == ["id", "name"]


def test_jdbc_round_trip_embedded_derby(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    df = spark.createDataFrame([(1, "abcdef"), (2, "xy")], "id int, name string")
    io.write_jdbc(df, url, "t1", widths={"name": 3})
    back = io.read_jdbc(spark, url, table="t1")
    assert sorted((r[0], r[1]) for r in back.collect()) == [(1, "abc"), (2, "xy")]
    io.write_jdbc(df.limit(1), url, "t1")
    assert io.read_jdbc(spark, url, query="SELECT * FROM t1").count() == 1
    with pytest.raises(ValueError):
        io.read_jdbc(spark, url, query="  ")


def test_write_routed_buckets(spark, tmp_path):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id long, movie_id long")
    out = str(tmp_path / "r")
    io.write_routed(df, "movie_id", {1: 0}, F.lit(1) + F.pmod(F.col("movie_id"), F.lit(7)), out, 8, 2)
    back = spark.read.parquet(out)
    assert back.count() == 100
    assert back.where("movie_id = 1").select("bucket").distinct().collect()[0][0] == 0
    for d in os.listdir(out):
        if d.startswith("bucket="):
            assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) == 2


def test_publish_counts_and_skips_missing(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts = io.publish({"a": df, "b": df.limit(0)}, path=str(tmp_path / "p"), names=["a", "b", "missing"])
    assert counts == {"a": 3, "b": 0}


def test_scalar_udf_from_sql_and_batches(spark):
    register_udf(spark, "plus_one", lambda s: s + 1, "long")
    assert spark.sql("SELECT plus_one(41) AS x").first().x == 42

    def double(batches):
        for b in batches:
            yield pd.DataFrame({"id": b["id"] * 2})

    df = spark.range(5)
    assert sorted(r.id for r in map_batches(df, double, "id long").collect()) == [0, 2, 4, 6, 8]

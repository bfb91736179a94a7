"""Searching texts by an index of their pieces."""

from __future__ import annotations

import random

import pytest

from oracle import normalise
from tessera.operators.text_index import containing, text_index
from tessera.plans import learning as L
from tessera.plans import ratings as R
from tessera.sources import io
from tessera.sources.tables import load


def test_index_finds_what_a_scan_finds(spark):
    pick = random.Random(3)
    word = lambda most: "".join(pick.choice("abA \n中😀") for _ in range(pick.randint(0, most)))
    rows = [(i, word(30) if i % 7 else None, word(5)) for i in range(300)] + [(900, "a" * 200_000 + "b", "")] * 2
    index = text_index(spark.createDataFrame(rows, "id long, title string, note string"), "id", ["title", "note"]).cache()
    for wanted in ("a", "b\n", "ab", "aaa", "abab", "中😀a", "aa aa", "😀", "A中", "a" * 50 + "b", "zzz", *(word(6) or "b" for _ in range(8))):
        found = sorted(row["key"] for row in containing(index, wanted).collect())
        assert found == sorted({i for i, *texts in rows if any(wanted.lower() in (text or "").lower() for text in texts)}), wanted
    with pytest.raises(ValueError):
        containing(index, "")


def test_building_an_index_moves_no_pieces(spark):
    texts = spark.createDataFrame([(1, "some title")], "id long, title string")
    plan = text_index(texts, "id", ["title"])._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Exchange" not in plan


def test_search_reads_only_the_wanted_lists(spark, small):
    index = io.replace_table(L.record_index(load(spark, small, "study_records")), "record-index-test")
    plan = containing(index, "writing")._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert all(f"EqualTo(piece,{piece})" in pushed for piece in ("wri", "tin", "ing"))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_indexed_searches_equal_scans(spark, request, folder):
    base = request.getfixturevalue(folder)
    study, movies = load(spark, base, "study_records"), load(spark, base, "movies")
    index, titles = L.record_index(study).cache(), text_index(movies, "movie_id", ["title"]).cache()
    for keyword, page in (("Writing", 1), ("ea", 3), ("no such text", 1)):
        assert normalise(L.search_indexed_records(study, index, keyword, page).collect()) == normalise(L.search_records(study, keyword, page).collect())
    catalogue = R.rated_catalogue(R.valid_ratings(load(spark, base, "ratings")), movies).cache()
    for q in ("night", "e", " "):
        assert normalise(R.search_movies(catalogue, q, None, titles=titles).collect()) == normalise(R.search_movies(catalogue, q, None).collect())


def test_derived_table_follows_its_files(spark, tmp_path):
    source, made = str(tmp_path / "numbers"), []
    for rows in (3, 3, 5):
        if rows != 3 or not made:
            spark.range(rows).write.mode("overwrite").parquet(source)
        table = io.derived_table(spark, "derived-test", [source], lambda: made.append(rows) or spark.read.parquet(source))
        assert table.count() == rows
    assert made == [3, 5]

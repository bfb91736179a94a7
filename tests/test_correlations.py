"""Correlations of columns with gaps."""

from __future__ import annotations

import statistics

import pytest

from tessera.plans import credit


def test_each_pair_leaves_out_its_own_nulls(spark):
    rows = [(1.0, 2.0, None, 5.0), (2.0, 4.0, 1.0, 5.0), (3.0, 7.0, 3.0, 5.0), (4.0, None, 2.0, 5.0), (5.0, 1.0, 9.0, None)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(row.col_a, row.col_b): row["corr"] for row in credit.correlations(table, "abcd").collect()}
    for i, j in ((0, 1), (0, 2), (1, 2)):
        x, y = zip(*[(row[i], row[j]) for row in rows if None not in (row[i], row[j])])
        assert found["abcd"[i], "abcd"[j]] == found["abcd"[j], "abcd"[i]] == pytest.approx(statistics.correlation(x, y))
    assert found["a", "a"] == 1.0 and found["d", "d"] is found["a", "d"] is None

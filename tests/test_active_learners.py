"""Answers from daily summaries against exact ones."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest

from tessera.plans import active_learners as A


def check(row, rows):
    """``rows`` holds (day, creator, duration) of every record."""
    for days in (1, 7, 30):
        exact = len({who for day, who, _ in rows if 0 <= (row.day - day).days < days and who is not None})
        assert abs(row[f"learners_{days}"] - exact) <= max(1, 0.05 * exact)
    month = [(who, minutes) for day, who, minutes in rows if 0 <= (row.day - day).days < 30]
    assert row.records_30 == len(month)
    minutes = sorted(m for _, m in month if m is not None)
    if not minutes:
        assert row.median_30 is None
        return
    low, high = bisect_left(minutes, row.median_30), bisect_right(minutes, row.median_30)
    off = max(1, 0.02 * len(minutes))
    assert low < high and low - off <= len(minutes) / 2 <= high + off


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    study = spark.read.parquet(f"{base}/study_records.parquet").where("create_time is not null").dropDuplicates(["id"])
    rows = [tuple(row) for row in study.selectExpr("to_date(create_time)", "creator", "duration").collect()]
    found = A.run_active_learner_trend(spark, base).collect()
    assert sorted(row.day for row in found) == sorted({day for day, *_ in rows})
    for row in found:
        check(row, rows)


def test_many_learners_and_odd_values(spark):
    rng = random.Random(4)
    start = dt.date(2024, 2, 20)
    rows = [(start + dt.timedelta(int(rng.triangular(0, 40, 3))), f"u{rng.randrange(30_000)}", rng.randrange(100_000)) for _ in range(60_000)]
    rows += [(dt.date(2020, 1, 1), who, None) for who in ("", None, "a", "A", "a ")]
    frame = spark.createDataFrame([(i, who, dt.datetime(day.year, day.month, day.day, 23, 59), minutes) for i, (day, who, minutes) in enumerate(rows)],
                                  "id long, creator string, create_time timestamp, duration int")
    summaries = A.daily_summaries(frame.union(frame)).cache()
    found = A.active_learner_trend(summaries).collect()
    assert len(found) == len({day for day, *_ in rows})
    for row in found:
        check(row, rows)
    odd, = A.active_in_range(summaries, "2019-01-01", "2020-12-31").collect()
    assert tuple(odd) == (4, 5, None)
    assert tuple(A.active_in_range(summaries, "2000-01-01", "2000-12-31").first()) == (0, 0, None)
    summaries.unpersist()

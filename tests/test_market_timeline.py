"""The replayed dashboard equals the overview asked for at each of its minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tessera.plans import market as K
from tessera.sources.tables import load


def test_minutes_equal_the_overview(spark, odd):
    ticks = load(spark, odd, "market_ticks").cache()
    rows = {row.as_of: row for row in K.market_timeline(ticks).collect()}
    times = sorted(rows)
    assert all(t.second == t.microsecond == 0 for t in times) and len(times) == len(set(times))
    breaks = [t for t in times if t + timedelta(minutes=1) not in rows]
    for moment in [times[0], times[len(times) // 2], breaks[0], breaks[0] - timedelta(minutes=1)]:
        assert K.market_overview(ticks, f"{moment:%Y-%m-%d %H:%M:%S}").first() == rows[moment]
    after = K.market_overview(ticks, f"{breaks[0] + timedelta(minutes=1):%Y-%m-%d %H:%M:%S}").first()
    assert after[1:] == (None,) * 4

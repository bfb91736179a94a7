"""The quote stream against the same table from a batch query, with late ticks and a restart."""

from __future__ import annotations

from oracle import assert_same
from pyspark.sql import functions as F

from tessera.sources.tables import load
from tessera.streaming import jobs

TICK = "snapshot_ts timestamp, kind string, code string, name string, price double, prev_close double, change_pct double, volume double, amount double"


def arrive(spark, source, *ticks):
    """Write (second, kind, code, price) ticks, made up for the test, as one arriving file."""
    rows = spark.createDataFrame(ticks, "second int, kind string, code string, price double")
    empty = [F.lit(None).cast("double").alias(name) for name in ("prev_close", "change_pct", "volume", "amount")]
    rows.select(F.timestamp_seconds("second").alias("snapshot_ts"), "kind", "code", F.lit("n").alias("name"), "price", *empty).coalesce(1).write.mode("append").parquet(source)


def test_late_ticks_expiry_and_restart(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))

    def table():
        jobs.latest_quotes(spark, source, sink, checkpoint).awaitTermination()
        return {(r.code, r.snapshot_ts.timestamp(), r.price) for r in jobs.read_latest_quotes(spark, sink).collect()}

    arrive(spark, source, (1000, "stock", "a", 5.0), (1000, "stock", "a", None), (1000, "index", "i", 7.0), (990, "stock", "late", 1.0))
    assert {code for code, _, _ in table()} == {"a", "i", "late"}
    arrive(spark, source, (1070, "stock", "b", 2.0), (940, "stock", "a", 9.0))
    found = table()  # a new run that goes on from the checkpoint
    assert {(code, price) for code, _, price in found} == {("a", 5.0), ("b", 2.0), ("late", 1.0)}
    arrive(spark, source, (2000, "stock", "b", 3.0))
    table()
    arrive(spark, source, (2001, "stock", "b", 4.0), (1990, "stock", "a", 6.0))
    assert {(code, price) for code, _, price in table()} == {("a", 6.0), ("b", 4.0)}


def test_stream_equals_batch(spark, odd, tmp_path):
    ticks = load(spark, odd, "market_ticks")
    source = str(tmp_path / "source")
    ticks.repartition(3, "code").write.parquet(source)
    jobs.latest_quotes(spark, source, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
    assert_same(jobs.read_latest_quotes(spark, str(tmp_path / "sink")), odd, jobs.LATEST_QUOTES_SQL)

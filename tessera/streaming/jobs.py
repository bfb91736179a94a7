"""Structured Streaming jobs.

All jobs read a folder of Parquet files as a file stream with a declared
schema, keep their progress and operator state in a checkpoint folder, and
write to append-only or idempotent sinks, so a restarted query neither
loses nor repeats output.

* ``activity_window_counts``: study records counted per one-minute
  event-time window with a one-minute watermark; each window is written once,
  when the watermark closes it.
* ``market_monitor``: quote ticks de-duplicated within the watermark, then
  counted per snapshot (advancing, declining, unchanged stocks and index
  alerts); each closed snapshot gets its breadth alert in ``foreachBatch``
  and the batch is written under its batch id, so a replayed batch overwrites
  its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tessera.plans.market import WATCHLIST
from tessera.sources.tables import SCHEMAS


def read_events(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None, **options: str) -> DataFrame:
    """A file stream with a declared schema (``rate`` needs no path or schema)."""
    if fmt == "rate":
        return spark.readStream.format("rate").options(**options).load()
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**options).load(source)


def windowed_counts(events: DataFrame, ts: str, window: str = "1 minute", watermark: str = "1 minute"
                    ) -> DataFrame:
    """Tumbling event-time counts; windows closed by the watermark are final."""
    return (events.where(F.col(ts).isNotNull()).withWatermark(ts, watermark)
            .groupBy(F.window(ts, window).alias("w")).agg(F.count(F.lit(1)).alias("event_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_count"))


def activity_window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True,
                           trigger: str = "30 seconds"):
    """Count study records per closed minute window into an append-only Parquet sink."""
    events = read_events(spark, source, SCHEMAS["study_records"], files_per_batch=files_per_batch)
    counts = windowed_counts(events, "create_time")
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def snapshot_counts(ticks: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Per snapshot: stock breadth counts and the number of index alerts, from de-duplicated ticks."""
    dedup = ticks.withWatermark("snapshot_ts", watermark).dropDuplicates(ticks.columns)
    ok = (F.col("price") > 0) & (F.col("prev_close") > 0)
    stock = F.col("kind") == "stock"
    no_base = F.col("prev_close").isNull() | (F.col("prev_close") == 0)
    change = F.round(F.col("price") - F.col("prev_close"), 2)
    change_pct = F.when(no_base, F.lit(0.0)).otherwise(F.round(change / F.col("prev_close") * 100, 2))
    index_alert = F.col("code").isin(*WATCHLIST) & (F.abs(change_pct) >= 2.0)
    return dedup.groupBy("snapshot_ts").agg(
        F.count_if(stock).alias("total"),
        F.count_if(stock & ok & (F.col("price") > F.col("prev_close"))).alias("advancing"),
        F.count_if(stock & ok & (F.col("price") < F.col("prev_close"))).alias("declining"),
        F.count_if(index_alert).alias("index_alerts"))


def finish_snapshots(counts: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Add the unchanged count and the breadth alert (0 or 1) to closed snapshot counts."""
    up = F.col("advancing") / F.col("total")
    down = F.col("declining") / F.col("total")
    breadth_alert = F.when((F.col("total") > 0) & ((up > threshold) | (down > threshold)), 1).otherwise(0)
    return counts.where(F.col("total") > 0).select(
        "snapshot_ts", "advancing", "declining",
        (F.col("total") - F.col("advancing") - F.col("declining")).alias("unchanged"),
        (F.col("index_alerts") + breadth_alert).cast("bigint").alias("alerts"))


def market_monitor(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1,
                   available_now: bool = True, trigger: str = "30 seconds"):
    """Monitor a tick stream; each micro-batch is written under its own batch id."""
    ticks = read_events(spark, source, SCHEMAS["market_ticks"], files_per_batch=files_per_batch)
    counts = snapshot_counts(ticks)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        finish_snapshots(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_monitor_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("snapshot_ts", "advancing", "declining", "unchanged", "alerts")


# ---------------------------------------------------------------- latest quotes

#: Seconds that a quote counts as current.
QUOTE_LIFE = {"index": 60, "sector": 90}
OTHER_LIFE = 150
#: ``micros`` is the time of the snapshot.
QUOTE = "micros long, price double, prev_close double, change_pct double, name string"


def quote_life(kind: str) -> int:
    return QUOTE_LIFE.get(kind, OTHER_LIFE)


def quote_order(quote) -> tuple:
    """Later quotes win; among those of one time the larger values, with nulls lowest."""
    return tuple((value is not None, value) for value in quote)


class LatestQuote(StatefulProcessor):
    """Keeps one symbol's latest quote until event time has passed the end of its life."""

    def init(self, handle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", QUOTE)

    def handleInputRows(self, key, rows, timerValues):
        known = tuple(self.latest.get()) if self.latest.exists() else None
        best = max([*([known] if known else []), *((r.micros, r.price, r.prev_close, r.change_pct, r.name) for r in rows)], key=quote_order)
        if best != known:
            self.latest.update(best)
            self.handle.registerTimer(best[0] // 1000 + quote_life(key[0]) * 1000)
            yield Row(kind=key[0], code=key[1], micros=best[0], price=best[1], prev_close=best[2], change_pct=best[3], name=best[4])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        ends = self.latest.exists() and self.latest.get()[0] // 1000 + quote_life(key[0]) * 1000
        if ends and ends <= expiredTimerInfo.getExpiryTimeInMs():  # else a newer quote has taken its place
            self.latest.clear()
        return iter(())

    def close(self) -> None:
        pass


def current_quotes(quotes: DataFrame) -> DataFrame:
    """The latest quote of every symbol, without those whose life ended before the newest quote of all."""
    values = F.struct("snapshot_ts", "price", "prev_close", "change_pct", "name")
    latest = quotes.groupBy("kind", "code").agg(F.max(values).alias("quote")).select("kind", "code", "quote.*")
    now = quotes.agg(F.max("snapshot_ts").alias("_now"))
    life = F.lit(OTHER_LIFE)
    for kind, seconds in QUOTE_LIFE.items():
        life = F.when(F.col("kind") == kind, seconds).otherwise(life)
    return latest.join(F.broadcast(now), F.col("snapshot_ts") >= F.col("_now") - F.make_interval(secs=life)).select(
        "kind", "code", "snapshot_ts", "name", "price", "prev_close", "change_pct")


def latest_quotes(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1,
                  available_now: bool = True, trigger: str = "30 seconds"):
    """Keep a table of current quotes from a tick stream; ``read_latest_quotes`` reads it.

    The watermark lags behind by the longest life of a quote, so a late tick is
    only ignored once it couldn't be current.  Every micro-batch writes the whole
    table, one row a symbol, under its batch id, from the table of the batch
    before and the changed quotes; a replayed batch writes the same again.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    ticks = read_events(spark, source, SCHEMAS["market_ticks"], files_per_batch=files_per_batch)
    changes = (ticks.where("snapshot_ts is not null").withWatermark("snapshot_ts", f"{max(OTHER_LIFE, *QUOTE_LIFE.values())} seconds")
               .withColumn("micros", F.unix_micros("snapshot_ts"))
               .groupBy("kind", "code").transformWithState(LatestQuote(), f"kind string, code string, {QUOTE}", "Update", "EventTime")
               .withColumn("snapshot_ts", F.timestamp_micros("micros")).drop("micros"))

    def write_table(changed: DataFrame, batch_id: int) -> None:
        if batch_id:
            changed = changed.unionByName(changed.sparkSession.read.parquet(f"{sink}/batch-{batch_id - 1}"))
        current_quotes(changed).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id}")
        changed.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(f"{sink}/batches")

    writer = changes.writeStream.outputMode("update").foreachBatch(write_table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_latest_quotes(spark: SparkSession, sink: str) -> DataFrame:
    """The table of current quotes as of the last finished micro-batch."""
    newest = spark.read.parquet(f"{sink}/batches").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{sink}/batch-{newest}")


LATEST_QUOTES_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY snapshot_ts DESC, price DESC NULLS LAST, prev_close DESC NULLS LAST,
             change_pct DESC NULLS LAST, name DESC NULLS LAST) AS r FROM market_ticks)
SELECT kind, code, snapshot_ts, name, price, prev_close, change_pct FROM t
WHERE r = 1 AND snapshot_ts >= (SELECT max(snapshot_ts) FROM market_ticks)
  - to_seconds(CASE kind WHEN 'index' THEN 60 WHEN 'sector' THEN 90 ELSE 150 END)
"""

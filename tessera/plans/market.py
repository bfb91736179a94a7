"""Market-monitor analytics over polled quote snapshots.

Input: ``market_ticks(snapshot_ts, kind, code, name, price, prev_close,
change_pct, volume, amount)`` with kinds ``stock``, ``index`` and ``sector``.
Every operator is keyed by ``snapshot_ts`` so it runs over a whole history,
not just the latest poll.  Exact repeated ticks count once; late ticks count
by their own ``snapshot_ts``.

Per-snapshot work groups by ``snapshot_ts`` (thousands of distinct values a
day), so it spreads over many tasks; time-window reads (``market_overview``)
filter ``snapshot_ts`` first, which reaches the Parquet scan as a pushed
range predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import pct
from tessera.sources.io import replace_table
from tessera.sources.tables import load

# Tracked indices of the overview page.
WATCHLIST = ("idx0001", "idx0002", "idx0003", "idx0004", "idx0005", "idx0006", "idx0007", "idx0008")
LEVEL_ORDER = ("alert", "warning", "info")
OVERVIEW_AS_OF = "2026-03-02 09:45:30"
# Freshness limits in seconds for each part of the overview.
OVERVIEW_TTL = {"indices": 60, "sectors": 90, "breadth": 150, "alerts": 90}

TICKS_SQL = "SELECT DISTINCT * FROM market_ticks"


def ticks(raw: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Distinct ticks, optionally of some kinds (the kind filter runs before the de-duplication)."""
    df = raw if kinds is None else raw.where(F.col("kind").isin(*kinds))
    return df.distinct()


def readable(c: str = "price") -> Column:
    return F.col(c).isNotNull() & (F.col(c) > 0)


# ---------------------------------------------------------------- daily bars

def daily_bars(raw: DataFrame, kinds: Sequence[str] = ("stock", "index")) -> DataFrame:
    """Daily OHLC and volume per code from minute snapshots (readable prices only).

    Repeated ticks change none of these, so they need not be removed first.
    """
    t = raw.where(F.col("kind").isin(*kinds))
    ts_ok = F.when(readable(), F.col("snapshot_ts"))
    return (t.groupBy("code", F.to_date("snapshot_ts").alias("date")).agg(
        F.max_by("name", "snapshot_ts").alias("name"),
        F.min_by("price", ts_ok).alias("open"),
        F.max(F.when(readable(), F.col("price"))).alias("high"),
        F.min(F.when(readable(), F.col("price"))).alias("low"),
        F.max_by("price", ts_ok).alias("close"),
        F.max("volume").alias("volume"),
        F.count_if(readable()).alias("_n"))
        .where(F.col("_n") > 0).drop("_n"))


DAILY_BARS_SQL = f"""
SELECT code, CAST(snapshot_ts AS DATE) AS date, arg_max(name, snapshot_ts) AS name,
  arg_min(price, snapshot_ts) FILTER (WHERE price > 0) AS open, max(price) FILTER (WHERE price > 0) AS high,
  min(price) FILTER (WHERE price > 0) AS low, arg_max(price, snapshot_ts) FILTER (WHERE price > 0) AS close,
  max(volume) AS volume
FROM ({TICKS_SQL}) WHERE kind IN ('stock', 'index') GROUP BY code, CAST(snapshot_ts AS DATE)
HAVING count(*) FILTER (WHERE price > 0) > 0
"""


def recent_history(raw: DataFrame, days: int = 30) -> DataFrame:
    """The last ``days`` daily bars per code with the intraday percent move."""
    bars = daily_bars(raw)
    w = Window.partitionBy("code").orderBy(F.desc("date"))
    last = bars.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
    move = F.when(F.col("open") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("close") - F.col("open")) / F.col("open") * 100, 2))
    return last.select("code", "date", "open", "high", "low", "close", "volume", move.alias("change_pct"))


RECENT_HISTORY_SQL = f"""
SELECT code, date, open, high, low, close, volume,
  CASE WHEN open = 0 THEN 0.0 ELSE round((close - open) / open * 100, 2) END AS change_pct
FROM ({DAILY_BARS_SQL}) QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC) <= 30
"""


def rebased_returns(raw: DataFrame) -> DataFrame:
    """Index closes as percent change since the earliest date among all index bars."""
    bars = daily_bars(raw, ("index",))
    base_date = bars.agg(F.min("date").alias("_base_date"))
    base = (bars.join(F.broadcast(base_date), bars.date == base_date._base_date)
            .where(F.col("close") > 0).select("code", F.col("close").alias("_base_close")))
    out = bars.join(base, "code", "left")
    return out.select("code", "date", "close",
                      F.round((F.col("close") / F.col("_base_close") - 1) * 100, 2).alias("rebased_pct"))


REBASED_RETURNS_SQL = f"""
WITH i AS (SELECT * FROM ({DAILY_BARS_SQL.replace("kind IN ('stock', 'index')", "kind = 'index'")})),
base AS (SELECT code, close AS bc FROM i WHERE date = (SELECT min(date) FROM i) AND close > 0)
SELECT i.code, i.date, i.close, round((i.close / base.bc - 1) * 100, 2) AS rebased_pct
FROM i LEFT JOIN base ON base.code = i.code
"""


# ---------------------------------------------------------------- snapshot measures

def quote_changes(raw: DataFrame, watchlist: Sequence[str] = WATCHLIST) -> DataFrame:
    """Change and percent change against the previous close for tracked codes."""
    t = ticks(raw.where(F.col("code").isin(*watchlist)))
    no_base = F.col("prev_close").isNull() | (F.col("prev_close") == 0)
    change = F.round(F.col("price") - F.col("prev_close"), 2)
    return (t.select("snapshot_ts", "code", "name", "price", "prev_close",
                     F.when(no_base, F.lit(0.0)).otherwise(change).alias("change"))
            .withColumn("change_pct", F.when(no_base, F.lit(0.0)).otherwise(
                F.round(F.col("change") / F.col("prev_close") * 100, 2))))


QUOTE_CHANGES_SQL = f"""
SELECT snapshot_ts, code, name, price, prev_close,
  CASE WHEN prev_close IS NULL OR prev_close = 0 THEN 0.0 ELSE round(price - prev_close, 2) END AS change,
  CASE WHEN prev_close IS NULL OR prev_close = 0 THEN 0.0
       ELSE round(round(price - prev_close, 2) / prev_close * 100, 2) END AS change_pct
FROM ({TICKS_SQL}) WHERE code IN ('idx0001', 'idx0002', 'idx0003', 'idx0004', 'idx0005', 'idx0006', 'idx0007', 'idx0008')
"""


def market_breadth(raw: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged stock counts and shares per snapshot."""
    t = ticks(raw, ("stock",))
    ok = readable("price") & readable("prev_close")
    agg = t.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok & (F.col("price") > F.col("prev_close"))).alias("advancing"),
        F.count_if(ok & (F.col("price") < F.col("prev_close"))).alias("declining"))
    agg = agg.withColumn("unchanged", F.col("total") - F.col("advancing") - F.col("declining"))
    return agg.select(
        "snapshot_ts", "total", "advancing", "declining", "unchanged",
        pct("advancing", "total", 2).alias("advancing_pct"),
        pct("declining", "total", 2).alias("declining_pct"),
        pct("unchanged", "total", 2).alias("unchanged_pct"),
        F.when(F.col("declining") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("advancing") / F.col("declining"), 2)).alias("ad_ratio"))


MARKET_BREADTH_SQL = f"""
WITH a AS (SELECT snapshot_ts, count(*) AS total,
             count_if(price > 0 AND prev_close > 0 AND price > prev_close) AS advancing,
             count_if(price > 0 AND prev_close > 0 AND price < prev_close) AS declining
           FROM ({TICKS_SQL}) WHERE kind = 'stock' GROUP BY snapshot_ts)
SELECT snapshot_ts, total::BIGINT AS total, advancing::BIGINT AS advancing, declining::BIGINT AS declining,
  (total - advancing - declining)::BIGINT AS unchanged,
  round(advancing * 100.0::DOUBLE / total, 2) AS advancing_pct, round(declining * 100.0::DOUBLE / total, 2) AS declining_pct,
  round((total - advancing - declining) * 100.0::DOUBLE / total, 2) AS unchanged_pct,
  CASE WHEN declining = 0 THEN 0.0 ELSE round(advancing::DOUBLE / declining, 2) END AS ad_ratio
FROM a
"""


def sector_movers(raw: DataFrame, n: int = 20) -> DataFrame:
    """Per snapshot: the n best and the n worst sectors by percent change."""
    t = ticks(raw, ("sector",)).where(F.col("change_pct").isNotNull())
    top = t.withColumn("rank", F.row_number().over(Window.partitionBy("snapshot_ts").orderBy(
        F.desc("change_pct"), F.asc("code")))).where(F.col("rank") <= n).withColumn("side", F.lit("top"))
    bottom = t.withColumn("rank", F.row_number().over(Window.partitionBy("snapshot_ts").orderBy(
        F.asc("change_pct"), F.asc("code")))).where(F.col("rank") <= n).withColumn("side", F.lit("bottom"))
    cols = ["snapshot_ts", "side", "rank", "code", "name", "change_pct"]
    return top.select(*cols).unionByName(bottom.select(*cols))


SECTOR_MOVERS_SQL = f"""
WITH t AS (SELECT * FROM ({TICKS_SQL}) WHERE kind = 'sector' AND change_pct IS NOT NULL)
SELECT snapshot_ts, 'top' AS side, rank::INTEGER AS rank, code, name, change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY change_pct DESC, code) AS rank FROM t) WHERE rank <= 20
UNION ALL
SELECT snapshot_ts, 'bottom', rank::INTEGER, code, name, change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY change_pct, code) AS rank FROM t) WHERE rank <= 20
"""


# ---------------------------------------------------------------- alerts

def index_alerts(changes: DataFrame, warn: float = 2.0, alert: float = 4.0) -> DataFrame:
    """Warnings (|move| >= warn) and alerts (|move| >= alert) for index moves."""
    a = F.abs(F.col("change_pct"))
    is_alert = a >= alert
    return changes.where(a >= warn).select(
        F.col("snapshot_ts").alias("timestamp"), "code", F.lit("index").alias("type"),
        F.when(is_alert, F.lit("alert")).otherwise(F.lit("warning")).alias("level"),
        F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        F.concat(F.col("name"), F.when(F.col("change_pct") > 0, F.lit(" rose ")).otherwise(F.lit(" fell ")),
                 F.format_string("%.2f", a), F.lit("%")).alias("message"),
        F.col("change_pct").alias("value"),
        F.when(is_alert, F.lit(float(alert))).otherwise(F.lit(float(warn))).alias("threshold"))


INDEX_ALERTS_SQL = f"""
SELECT snapshot_ts AS timestamp, code, 'index' AS type,
  CASE WHEN abs(change_pct) >= 4.0 THEN 'alert' ELSE 'warning' END AS level,
  CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
  name || CASE WHEN change_pct > 0 THEN ' rose ' ELSE ' fell ' END || printf('%.2f', abs(change_pct)) || '%' AS message,
  change_pct AS value, CASE WHEN abs(change_pct) >= 4.0 THEN 4.0 ELSE 2.0 END::DOUBLE AS threshold
FROM ({QUOTE_CHANGES_SQL}) WHERE abs(change_pct) >= 2.0
"""


def breadth_alerts(breadth: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Snapshots where more than ``threshold`` of stocks move one way."""
    b = breadth.where(F.col("total") > 0)
    up = F.col("advancing") / F.col("total")
    down = F.col("declining") / F.col("total")
    share = F.when(up > threshold, up).otherwise(down)
    cols = b.where((up > threshold) | (down > threshold)).select(
        F.col("snapshot_ts").alias("timestamp"), F.lit("breadth").alias("type"),
        F.when(up > threshold, F.lit("warning")).otherwise(F.lit("alert")).alias("level"),
        F.when(up > threshold, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        F.lit(None).cast("string").alias("code"), share.alias("_share"))
    return cols.select(
        "timestamp", "type", "level", "direction", "code",
        F.concat(F.lit("breadth "), F.col("direction"), F.lit(" "),
                 F.format_string("%.1f", F.round(F.col("_share") * 100, 1)), F.lit("%")).alias("message"),
        F.round("_share", 4).alias("value"), F.lit(float(threshold)).alias("threshold"))


BREADTH_ALERTS_SQL = f"""
WITH b AS (SELECT snapshot_ts, advancing::DOUBLE / total AS up, declining::DOUBLE / total AS down
           FROM ({MARKET_BREADTH_SQL}) WHERE total > 0),
s AS (SELECT snapshot_ts, CASE WHEN up > 0.85 THEN 'warning' ELSE 'alert' END AS level,
        CASE WHEN up > 0.85 THEN 'up' ELSE 'down' END AS direction, CASE WHEN up > 0.85 THEN up ELSE down END AS share
      FROM b WHERE up > 0.85 OR down > 0.85)
SELECT snapshot_ts AS timestamp, 'breadth' AS type, level, direction, NULL::VARCHAR AS code,
  'breadth ' || direction || ' ' || printf('%.1f', round(share * 100, 1)) || '%' AS message,
  round(share, 4) AS value, 0.85::DOUBLE AS threshold
FROM s
"""


def alert_feed(index_rows: DataFrame, breadth_rows: DataFrame) -> DataFrame:
    """Index and breadth alerts together, numbered per timestamp by severity."""
    cols = ["timestamp", "type", "level", "code", "message", "value", "threshold"]
    both = index_rows.select(*cols).unionByName(breadth_rows.select(*cols))
    sev = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("level"))
    w = Window.partitionBy("timestamp").orderBy(sev, F.asc("type"), F.asc_nulls_last("code"))
    return (both.withColumn("seq", F.row_number().over(w))
            .withColumn("level_count", F.count(F.lit(1)).over(Window.partitionBy("timestamp", "level")))
            .select("timestamp", "seq", "type", "level", "code", "message", "value", "threshold",
                    "level_count"))


ALERT_FEED_SQL = f"""
WITH u AS (SELECT timestamp, type, level, code, message, value, threshold FROM ({INDEX_ALERTS_SQL})
           UNION ALL SELECT timestamp, type, level, code, message, value, threshold FROM ({BREADTH_ALERTS_SQL}))
SELECT timestamp, row_number() OVER (PARTITION BY timestamp ORDER BY
    CASE level WHEN 'alert' THEN 1 WHEN 'warning' THEN 2 WHEN 'info' THEN 3 END, type, code NULLS LAST)::INTEGER AS seq,
  type, level, code, message, value, threshold,
  count(*) OVER (PARTITION BY timestamp, level)::BIGINT AS level_count
FROM u
"""


def all_alerts(raw: DataFrame) -> DataFrame:
    return alert_feed(index_alerts(quote_changes(raw)), breadth_alerts(market_breadth(raw)))


# ---------------------------------------------------------------- overview

def _latest_in(df: DataFrame, ts_col: str, as_of: Column, ttl: int) -> DataFrame:
    """Rows at the latest ``ts_col`` within [as_of - ttl, as_of]."""
    fresh = df.where((F.col(ts_col) >= as_of - F.make_interval(secs=F.lit(ttl)))
                     & (F.col(ts_col) <= as_of))
    latest = fresh.agg(F.max(ts_col).alias("_latest"))
    return fresh.join(F.broadcast(latest), F.col(ts_col) == F.col("_latest")).drop("_latest")


def market_overview(raw: DataFrame, as_of: str = OVERVIEW_AS_OF,
                    ttl: dict[str, int] | None = None) -> DataFrame:
    """One nested row: freshest indices, sectors, breadth and alerts within their TTLs.

    The widest TTL bounds a time filter applied to the scan first, so only a
    few minutes of ticks are read however long the history is.
    """
    ttl = {**OVERVIEW_TTL, **(ttl or {})}
    spark = raw.sparkSession
    at = F.to_timestamp(F.lit(as_of))
    widest = max(ttl.values())
    window = raw.where((F.col("snapshot_ts") >= at - F.make_interval(secs=F.lit(widest)))
                       & (F.col("snapshot_ts") <= at))

    idx = _latest_in(quote_changes(window), "snapshot_ts", at, ttl["indices"]).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(
            "code", "name", "price", "change", "change_pct"))), lambda s: s).alias("indices"))
    sec = _latest_in(ticks(window, ("sector",)), "snapshot_ts", at, ttl["sectors"]).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(
            F.col("change_pct").isNull().alias("k0"), (-F.col("change_pct")).alias("k1"),
            F.col("code").alias("k2"),
            F.struct("code", "name", "change_pct").alias("v")))), lambda s: s["v"]).alias("sectors"))
    br = _latest_in(market_breadth(window), "snapshot_ts", at, ttl["breadth"]).agg(
        F.first(F.struct("snapshot_ts", "advancing", "declining", "unchanged", "ad_ratio")).alias("breadth"))
    al = _latest_in(all_alerts(window), "timestamp", at, ttl["alerts"]).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(
            F.col("seq").alias("k"), F.struct("level", "type", "message", "value").alias("v")))),
            lambda s: s["v"]).alias("alerts"))
    one = spark.range(1).select(at.alias("as_of"))
    out = one
    for part in (idx, sec, br, al):
        out = out.join(part, how="inner", on=F.lit(True))
    empty = lambda c: F.when(F.size(F.col(c)) > 0, F.col(c))
    return out.select("as_of", empty("indices").alias("indices"), empty("sectors").alias("sectors"),
                      "breadth", empty("alerts").alias("alerts"))


MARKET_OVERVIEW_SQL = f"""
WITH q AS ({QUOTE_CHANGES_SQL}), b AS ({MARKET_BREADTH_SQL}), a AS ({ALERT_FEED_SQL}),
s AS (SELECT * FROM ({TICKS_SQL}) WHERE kind = 'sector'),
w AS (SELECT TIMESTAMP '{OVERVIEW_AS_OF}' AS at_ts),
qi AS (SELECT max(snapshot_ts) AS t FROM q, w WHERE snapshot_ts BETWEEN at_ts - INTERVAL 60 SECOND AND at_ts),
si AS (SELECT max(snapshot_ts) AS t FROM s, w WHERE snapshot_ts BETWEEN at_ts - INTERVAL 90 SECOND AND at_ts),
bi AS (SELECT max(snapshot_ts) AS t FROM b, w WHERE snapshot_ts BETWEEN at_ts - INTERVAL 150 SECOND AND at_ts),
ai AS (SELECT max(timestamp) AS t FROM a, w WHERE timestamp BETWEEN at_ts - INTERVAL 90 SECOND AND at_ts)
SELECT (SELECT at_ts FROM w) AS as_of,
  (SELECT list({{'code': code, 'name': name, 'price': price, 'change': change, 'change_pct': change_pct}} ORDER BY code)
   FROM q WHERE snapshot_ts = (SELECT t FROM qi)) AS indices,
  (SELECT list({{'code': code, 'name': name, 'change_pct': change_pct}} ORDER BY change_pct DESC NULLS LAST, code)
   FROM s WHERE snapshot_ts = (SELECT t FROM si)) AS sectors,
  (SELECT {{'snapshot_ts': snapshot_ts, 'advancing': advancing, 'declining': declining, 'unchanged': unchanged,
            'ad_ratio': ad_ratio}} FROM b WHERE snapshot_ts = (SELECT t FROM bi)) AS breadth,
  (SELECT list({{'level': level, 'type': type, 'message': message, 'value': value}} ORDER BY seq)
   FROM a WHERE timestamp = (SELECT t FROM ai)) AS alerts
"""


# ---------------------------------------------------------------- timeline

def market_timeline(raw: DataFrame, ttl: dict[str, int] | None = None) -> DataFrame:
    """What ``market_overview`` shows at every full minute, for minutes with anything to show.

    Each part is built once per snapshot.  A snapshot then goes to the few minutes
    that its time to live reaches, and every minute takes the latest one, so the
    history is read once however many moments are asked for.
    """
    ttl = {**OVERVIEW_TTL, **(ttl or {})}

    def listed(rows: DataFrame, at: str, order: list[Column], *fields: str) -> DataFrame:
        entry = F.struct(*[column.alias(f"k{i}") for i, column in enumerate(order)], F.struct(*fields).alias("v"))
        return rows.groupBy(F.col(at).alias("at")).agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias("value"))

    change = F.col("change_pct")
    parts = {
        "indices": listed(quote_changes(raw), "snapshot_ts", [], "code", "name", "price", "change", "change_pct"),
        "sectors": listed(ticks(raw, ("sector",)), "snapshot_ts", [change.isNull(), -change, F.col("code")], "code", "name", "change_pct"),
        "breadth": market_breadth(raw).select(F.col("snapshot_ts").alias("at"),
                                              F.struct("snapshot_ts", "advancing", "declining", "unchanged", "ad_ratio").alias("value")),
        "alerts": listed(all_alerts(raw), "timestamp", [F.col("seq")], "level", "type", "message", "value"),
    }
    out = None
    for name, rows in parts.items():
        first = F.timestamp_seconds(F.ceil(F.unix_micros("at") / F.lit(60_000_000)) * 60)
        last = F.col("at") + F.make_interval(secs=F.lit(ttl[name]))
        shown = rows.where(first <= last).select("at", "value", F.explode(F.sequence(first, last, F.expr("interval 1 minute"))).alias("as_of"))
        latest = shown.groupBy("as_of").agg(F.max_by("value", "at").alias(name))
        out = latest if out is None else out.join(latest, "as_of", "full")
    return out.select("as_of", *parts)


# ---------------------------------------------------------------- feed lines

def quotes_from_feed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse stored quote-feed lines ``<prefix>_<code>="f0,f1,f2,f3,..."`` into rows.

    Field 0 is the name, field 2 the previous close and field 3 the price
    (zero-based).  Lines with an empty payload or fewer than four fields are
    skipped; unreadable numbers become NULL.  Each line yields zero or one
    rows from a generator, so the skip rule is applied to the parsed line
    and the patterns run once per line (a filter over parsed columns would
    be pushed below the parse and repeat it).
    """
    m = F.regexp_extract(F.col(line_col), r'^\s*[^=]*?_?([A-Za-z0-9.]+)\s*=\s*"([^"]*)"', 1)
    payload = F.regexp_extract(F.col(line_col), r'="([^"]*)"', 1)
    parsed = F.transform(F.array(F.struct(m.alias("code"), payload.alias("_p"))),
                         lambda q: q.withField("_f", F.split(q["_p"], ",")))
    valid = F.filter(parsed, lambda q: (q["_p"] != "") & (F.size(q["_f"]) >= 4))
    rows = F.transform(valid, lambda q: F.struct(
        q["code"].alias("code"), q["_f"][0].alias("name"), q["_f"][2].try_cast("double").alias("prev_close"),
        q["_f"][3].try_cast("double").alias("price")))
    return lines.select(*[c for c in lines.columns if c != line_col], F.inline(rows))


# ---------------------------------------------------------------- jobs on a table folder

def _ticks(spark, base):
    return load(spark, base, "market_ticks")


def run_daily_bars(spark, base):
    return daily_bars(_ticks(spark, base))


def run_quote_changes(spark, base):
    return quote_changes(_ticks(spark, base))


def run_recent_history(spark, base):
    return recent_history(_ticks(spark, base))


def run_rebased_returns(spark, base):
    return rebased_returns(_ticks(spark, base))


def run_market_breadth(spark, base):
    return market_breadth(_ticks(spark, base))


def run_sector_movers(spark, base):
    return sector_movers(_ticks(spark, base))


def run_index_alerts(spark, base):
    return index_alerts(quote_changes(_ticks(spark, base)))


def run_breadth_alerts(spark, base):
    return breadth_alerts(market_breadth(_ticks(spark, base)))


def run_alert_feed(spark, base):
    return all_alerts(_ticks(spark, base))


def run_market_timeline(spark, base):
    return replace_table(market_timeline(load(spark, base, "market_ticks")), "market_timeline")


def run_market_overview(spark, base):
    return market_overview(_ticks(spark, base))


def run_quotes_from_feed(spark, base):
    return quotes_from_feed(load(spark, base, "quote_feed"))

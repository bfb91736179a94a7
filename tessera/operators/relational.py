"""Relational building blocks used across the jobs.

Everything here is a composition of DataFrame operators.  Rankings end with a
unique key so results do not depend on partitioning, and no operator routes a
whole table through one task: per-group top-k uses a window that Spark plans
with a partial ``WindowGroupLimit`` before the shuffle, global rankings are
computed per range of the order plus offsets, and scalar totals are attached
from a one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import col_of
from tessera.session import cut_lineage


def order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [col_of(c) for c in order]


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which should end in a unique key)."""
    w = Window.partitionBy(*keys).orderBy(*order_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merge
    (``TakeOrderedAndProject``), so only k rows per partition move.
    The rank is then attached on the at most k surviving rows; with
    ``k=None`` every row is ranked by ``with_global_rank``.
    """
    if k is None:
        return with_global_rank(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    w = Window.orderBy(*order_cols(order))
    return df.orderBy(*order_cols(order)).limit(k).withColumn(rank_col, F.row_number().over(w))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row.

    The right side is a global aggregate, so it has exactly one row; it is
    broadcast and the join adds no shuffle of ``df``.
    """
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))


def paginate(df: DataFrame, order: Sequence[str | Column], page: int, size: int) -> DataFrame:
    """One-based page of a total order, with ``total`` matches and ``pages``.

    ``pages`` is ceil(total / size), and 1 when there are no matches.
    """
    page = max(int(page), 1)
    totals = df.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "pages", F.greatest(F.ceil(F.col("total") / F.lit(size)), F.lit(1)).cast("int"))
    rows = df.orderBy(*order_cols(order)).offset((page - 1) * size).limit(size)
    return attach_scalars(rows, totals)


def join_any_key(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                 left_id: str, right_id: str) -> DataFrame:
    """Left join on ``l.a = r.a OR l.b = r.b`` without a nested-loop join.

    Each key pair becomes its own equi-join; the union is de-duplicated on
    (left id, right id) so a pair matching on both keys appears once.  Left
    rows without any match come back with NULL right columns.
    """
    parts = []
    for lk, rk in pairs:
        parts.append(left.join(right, left[lk] == right[rk], "inner"))
    matched = parts[0]
    for p in parts[1:]:
        matched = matched.unionByName(p)
    matched = matched.dropDuplicates([left_id, right_id])
    unmatched = left.join(matched.select(left_id).distinct(), left_id, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def sample_n(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of their values.

    The choice depends only on the rows and the seed, never on partitioning;
    the plan is a per-partition top-n merge, so only n rows per task move.
    """
    cols = list(cols or df.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (df.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h"))


def hash_rank_within(df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], seed: int,
                     buckets: int = 4096) -> DataFrame:
    """Exact 1-based rank of each row within its group by a seeded hash.

    Rows are placed in ``buckets`` hash ranges; a window ranks rows only inside
    (group, bucket), and a table of per-bucket counts supplies each bucket's
    offset, so no group is ranked in a single task.  The offsets table has up
    to groups x buckets rows, so the join strategy is left to the planner
    (adaptive execution broadcasts it when its measured size is small).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    b = F.pmod(F.floor((h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64 / buckets)),
               F.lit(buckets)).cast("int")
    hashed = df.withColumn("_h", h).withColumn("_b", b)
    counts = hashed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_n")
    w = Window.partitionBy(*keys, "_b").orderBy("_h", *id_cols)
    ranked = hashed.withColumn("_pos", F.row_number().over(w))
    return (ranked.join(offsets, [*keys, "_b"])
            .withColumn("hash_rank", F.col("_off") + F.col("_pos"))
            .drop("_h", "_b", "_pos", "_off"))


def word_count(df: DataFrame, column: str, sep: str = " ", out: str = "word") -> DataFrame:
    """Token frequencies: split on a literal separator, drop empty tokens."""
    import re
    tokens = df.select(F.explode(F.split(F.col(column), re.escape(sep))).alias(out))
    return tokens.where(F.col(out) != "").groupBy(out).agg(F.count(F.lit(1)).alias("cnt"))


def _placed(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """``df`` spread over tasks in order, with each row's task ``_part`` and position ``_pos`` in it.

    The rows are written to the checkpoint folder together with their places.
    Everything derived from the result then sees the same places; planned anew,
    another branch could spread the rows differently.
    """
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    placed = cut_lineage(ordered.withColumn("_place", F.monotonically_increasing_id()))  # task number above 33 bits of position
    return placed.withColumn("_part", F.shiftright("_place", 33)).withColumn(
        "_pos", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).drop("_place")


def with_global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank",
                     ) -> DataFrame:
    """Number all rows by a total order, from 1, without a single-partition window.

    A row's rank is its position in its task plus the row counts of earlier
    tasks, a table of one row per task.
    """
    placed = _placed(df, order_cols(order))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_off") + F.col("_pos") + 1).drop("_part", "_pos", "_off"))


def running_totals_global(df: DataFrame, order: Sequence[str | Column], values: Sequence[str],
                          prefix: str = "cum_") -> DataFrame:
    """Cumulative sums of ``values`` along a total order, across all rows.

    Sums run inside each task's range of the order; the totals of earlier tasks,
    one row per task, are added.
    """
    placed = _placed(df, order_cols(order))
    so_far = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    sums = placed.select("*", *[F.sum(v).over(so_far).alias(f"_l_{v}") for v in values])
    return sums.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{prefix}{v}") for v in values])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position p*(n-1).

    Rows are first reduced to one per group and distinct value, so a value that
    most rows share costs no more than any other.  Running counts along (group,
    value) then say which value holds each wanted position; no group's values are
    ever gathered in one place.  NULL values are ignored.  Returns keys, ``n``
    and one column per prob.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = list(keys)
    counted = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    running = cut_lineage(running_totals_global(counted, [*keys, "_v"], ["_c"], "_to"))
    groups = running.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.sum("_c").alias("n"), F.min(F.col("_to_c") - F.col("_c")).alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    last = F.col("_to_c") - F.col("_start") - 1  # positions count from 0
    pos = lambda p: F.lit(float(p)) * (F.col("n") - 1)
    at = lambda position: F.max(F.when((position <= last) & (position > last - F.col("_c")), F.col("_v")))
    found = running.join(groups, same or F.lit(True)).groupBy(*keys, "n").agg(*[c for i, p in enumerate(probs) for c in (
        at(F.floor(pos(p))).alias(f"_lo{i}"), at(F.ceil(pos(p))).alias(f"_hi{i}"))])
    frac = lambda p: pos(p) - F.floor(pos(p))
    return found.select(*keys, "n", *[
        (F.col(f"_lo{i}") + frac(p) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
        for i, (p, nm) in enumerate(zip(probs, names))])

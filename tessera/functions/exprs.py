"""Column-expression helpers shared by the jobs.

All helpers return Columns, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Decimal half-up rounding (away from zero), as Spark's ``round`` does."""
    return F.round(col_of(c), digits)


def pct(part: str | Column, whole: str | Column, digits: int | None = None) -> Column:
    """``part * 100 / whole`` as a double; NULL when ``whole`` is 0."""
    value = F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))
    return value if digits is None else round_half_up(value, digits)


def is_blank(c: str | Column, *unknown: str) -> Column:
    """True when the value is NULL, empty after trimming, or a listed unknown label."""
    c = col_of(c)
    cond = c.isNull() | (F.trim(c) == "")
    for label in unknown:
        cond = cond | (c == label)
    return cond


def blank_to(c: str | Column, value: str) -> Column:
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit(value)).otherwise(c)


def first_match(c: str | Column, rules: Sequence[tuple[Sequence[str], str]],
                default: str | None = "", mode: str = "contains") -> Column:
    """Label of the first rule with a hit; rules are ``(patterns, label)`` pairs.

    ``mode`` is ``contains`` (substring test) or ``rlike`` (regular expression).
    A NULL input gives ``default``.
    """
    c = col_of(c)
    expr = None
    for patterns, label in rules:
        cond = None
        for p in patterns:
            hit = c.contains(p) if mode == "contains" else c.rlike(p)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    out = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return F.when(c.isNull(), F.lit(default)).otherwise(out)


def split_distinct(c: str | Column, sep_regex: str) -> Column:
    """Split text, trim parts, drop blanks and repeats keeping first-seen order."""
    parts = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), sep_regex), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))

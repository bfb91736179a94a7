"""An index that finds the rows whose texts contain a string, without reading the texts.

The index has one row for each character of the texts: the piece of up to three
characters that starts there, and its place.  It is sorted by piece, so a search
reads only the lists of a few pieces.  A text contains a string just if it holds the
string's pieces at the right distances, so no text needs a second look.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 3


def text_index(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The pieces of all texts in ``columns``, in lower case, sorted for :func:`containing`.

    Null and empty texts have none.  Pieces are sorted where their texts are, without
    moving them: every file has a part of each list, and readers skip the rest of it.
    """
    texts = rows.select(F.col(key).alias("key"), F.explode(F.array(*[F.lower(c) for c in columns])).alias("text")).where("text <> ''")
    # The hash tells the texts of a row, and of rows that share their key, apart.
    pieces = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{1,{PIECE_CHARS}}}))."), F.lit(1))
    return (texts.select("key", F.xxhash64("text").alias("text"), F.posexplode(pieces).alias("place", "piece"))
            .sortWithinPartitions("piece", "key"))


def containing(index: DataFrame, wanted: str) -> DataFrame:
    """The distinct ``key`` of all rows with a text that contains ``wanted``, whatever the case.

    ``wanted`` mustn't be empty.  Strings shorter than a piece are looked up as the
    beginnings of pieces.
    """
    low = wanted.lower()
    if not low:
        raise ValueError("the string to look for is empty")
    if len(low) < PIECE_CHARS:
        return index.where(F.col("piece").startswith(low)).select("key").distinct()
    # Pieces side by side, and the last one, cover the whole string.
    last = len(low) - PIECE_CHARS
    starts = sorted({*range(0, last, PIECE_CHARS), last})
    spots: dict[str, list[int]] = {}
    for start in starts:
        spots.setdefault(low[start:start + PIECE_CHARS], []).append(start)
    lists = index.where(reduce(or_, [F.col("piece") == piece for piece in spots]))
    offsets = F.create_map(*[part for piece, at in spots.items() for part in (F.lit(piece), F.array(*map(F.lit, at)))])
    begun = lists.select("key", "text", "place", F.explode(offsets[F.col("piece")]).alias("offset"))
    return (begun.groupBy("key", "text", (F.col("place") - F.col("offset")).alias("start")).agg(F.collect_set("offset").alias("held"))
            .where(F.size("held") == len(starts)).select("key").distinct())

"""Line-first cleaning: drop bad lines, then documents that lost too much.

All rules are SQL expressions.  Each line is judged by its punctuation, by how
much it looks like navigation, and by boilerplate phrases; failing lines go, and
a document that keeps too small a share of its characters is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: All but the marks that rarely stand in text: those of markup, code and drawings.  Quotes, dashes and full stops of any script are ordinary.
MARKS = r"[^#*$%&|<>{}\[\]=~^_+/@\\\\\u2190-\u2BFF]+"

#: Phrases of pages around a text, rather than of the text.
BOILERPLATE = ("all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "accept cookies", "subscribe to our", "sign up for", "click here", "read more", "share this", "lorem ipsum",
               "javascript is disabled", "enable javascript", "powered by")


def _settled(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``docs`` with columns that come out of a generator.

    A later filter on them then stays above the generator; pushed below, it would
    repeat the work on every word of every text.
    """
    rest = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in columns and not name.startswith("__")]
    return docs.select(*rest, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the words and repetition counts of every whole text.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one) and n_repeat_words (words inside runs of three words
    that occur twice or more).  Null texts count as empty.

    Repeated runs are found by sorting the hashes of a text's runs, so the work
    per text stays close to its length.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("__words", F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
    counted = counted.withColumn("__runs", F.expr(
        "transform(slice(__words, 1, greatest(size(__words) - 2, 0)),"
        " (word, at) -> struct(xxhash64(word, get(__words, at + 1), get(__words, at + 2)) as hash, at as at))"))
    counted = counted.withColumn("__sorted", F.sort_array("__runs"))
    counted = counted.withColumn("__places", F.expr(
        "sort_array(transform(filter(__sorted, (run, i) -> run.hash = get(__sorted, i - 1).hash or run.hash = get(__sorted, i + 1).hash),"
        " run -> run.at))"))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    counted = counted.withColumn("__lines", lines)
    return _settled(counted, {
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.expr("aggregate(transform(__places, (place, i) -> least(3, get(__places, i + 1) - place)), 0L, (sum, n) -> sum + n)"),
    })


def good_line(line: Column) -> Column:
    """Whether a line reads like text.

    Boilerplate phrases fail a line of which they make up a tenth or more.  Long
    lines, such as whole articles without line breaks, may mention them.
    """
    solid = F.greatest(F.length(F.regexp_replace(line, r"\s+", "")), F.lit(1))
    symbols = F.length(F.regexp_replace(line, MARKS, ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    separators = F.length(F.regexp_replace(line, r"[^|•»›]+", ""))
    phrases = F.length(F.array_join(F.regexp_extract_all(F.lower(line), F.lit("|".join(BOILERPLATE)), F.lit(0)), ""))
    return (symbols * 10 <= solid) & ((capitals * 2 <= solid) | (solid < 20)) & (separators < 3) & (phrases * 10 < solid)


def clean_lines(docs: DataFrame, most_lost: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text``, the good lines only, and ``lost``, the share of characters in others.

    ``accepted`` is false where more than ``most_lost`` of the text is lost.  Null
    and empty texts lose nothing.  Other columns pass through; columns already
    named like the new ones are replaced.
    """
    lines = F.filter(F.split(F.col(text), "\n", -1), good_line)
    cleaned = docs.withColumn("__text", F.array_join(lines, "\n"))
    lost = F.when(F.length(text) > 0, 1 - F.length("__text") / F.length(text)).otherwise(0.0)
    return _settled(cleaned, {"clean_text": F.col("__text"), "lost": lost, "accepted": lost <= most_lost})


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return word_counts(clean_lines(docs)).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("accepted")).alias("kept"))

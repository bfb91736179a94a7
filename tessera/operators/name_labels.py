"""Labels of names, learned from names whose label is known.

Each name is reduced to its pairs of neighbouring characters and the name as a
whole.  A term votes for a label as strongly as that label is over-represented
among the known names with the term; the label with the most votes wins if it
clearly beats what chance would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_terms(name: Column) -> Column:
    """Distinct character pairs of a name, and the whole name."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))), lambda i: F.substr(name, i, F.lit(2)))
    return F.array_distinct(F.array_append(pairs, F.concat(F.lit("="), name)))


def infer_labels(names: DataFrame, known: DataFrame, smoothing: float = 3.0, least_votes: float = 0.5) -> DataFrame:
    """The likeliest ``label`` of each distinct ``name``, where one stands out.

    ``names`` has a column name; ``known`` has name and label, and a name listed
    with several labels teaches all of them.  A term's vote is the logarithm of
    how much more often its names have the label than all names do, drawn
    towards none by ``smoothing`` made-up names.  Ties go to the label that sorts
    first.  Work is by term: counts are summed before they meet the names.
    """
    known = known.where("name is not null and name != '' and label is not null and label != ''").select("name", "label").distinct()
    share = known.groupBy("label").agg(F.count("*").alias("n")).join(F.broadcast(known.agg(F.count("*").alias("total")))).select(
        "label", (F.col("n") / F.col("total")).alias("prior"))
    terms = known.select("label", F.explode(name_terms(F.col("name"))).alias("term")).groupBy("term", "label").agg(F.count("*").alias("n"))
    sizes = terms.groupBy("term").agg(F.sum("n").alias("size"))
    votes = terms.join(sizes, "term").join(share, "label").select(
        "term", "label", F.log((F.col("n") + smoothing * F.col("prior")) / (F.col("size") + smoothing) / F.col("prior")).alias("vote")).where("vote > 0")
    asked = names.where("name is not null and name != ''").select("name").distinct()
    scores = (asked.select("name", F.explode(name_terms(F.col("name"))).alias("term")).join(votes, "term")
              .groupBy("name", "label").agg(F.sum("vote").alias("votes")))
    best = scores.where(F.col("votes") >= least_votes).groupBy("name").agg(F.min(F.struct(-F.col("votes"), "label")).alias("best"))
    return best.select("name", F.col("best.label").alias("label"))

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _among_smaller(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    handed = (links.join(least, "high").where("low > least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return handed.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter, and links with a null end are ignored.  Returns
    ``node`` and ``root`` for every node with a link to another one.

    The two steps alternate until the links form stars around their smallest
    nodes, which takes a number of rounds logarithmic in the component size.  A
    round moves links only between neighbours by aggregates and joins, and its
    result is written to the checkpoint folder.
    """
    one, other = (F.col(f"`{name}`") for name in links.columns)
    links = cut_lineage(links.where(one != other).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    summary = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"),
                          F.expr("sum(cast(xxhash64(low, high) as decimal(38, 0)))")).first()
        if state == summary or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        summary = state
        links = cut_lineage(_among_smaller(_towards_smaller(links)))

"""Active learners and study time over any range of days, from one small summary per day.

A summary holds mergeable sketches, so its size doesn't grow with the learners
of its day, and a range of days is answered by merging the summaries in it.  Days
can be summarised again on their own when late records arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.learning import study_rows
from tessera.sources import io
from tessera.sources.tables import load

#: Sketch sizes: about 0.8% standard error for counts of learners, and 0.4% of the rank for quantiles.
LEARNER_BITS = 14
DURATION_K = 800


def daily_summaries(study: DataFrame) -> DataFrame:
    """One row per UTC day with records: day, records, durations, and sketches of learners and durations."""
    durations = F.count("duration")
    return (study_rows(study).where(F.col("create_time").isNotNull()).groupBy(F.to_date("create_time").alias("day")).agg(
        F.count("*").alias("records"), durations.alias("durations"),
        # Sketches leave out empty texts, hence the prefix.
        F.hll_sketch_agg(F.concat(F.lit("="), F.col("creator")), F.lit(LEARNER_BITS)).alias("learner_sketch"),
        F.kll_sketch_agg_bigint(F.col("duration").cast("long"), F.lit(DURATION_K)).alias("duration_sketch")))


def median_duration() -> Column:
    """The median over merged summaries; null if they hold no duration."""
    some = F.when(F.col("durations") > 0, F.col("duration_sketch"))
    return F.when(F.sum("durations") > 0, F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint(some), F.lit(0.5))).cast("double")


def active_in_range(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Learners, records and median duration from day ``first`` to day ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("learner_sketch")), F.lit(0)).alias("learners"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"), median_duration().alias("median_duration"))


def active_learner_trend(summaries: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each day with records, the active learners of the last days, and records and median duration of the longest span.

    Every summary goes to the days whose spans hold it, so each day merges at
    most as many summaries as its longest span has days.
    """
    longest = max(spans)
    dealt = summaries.withColumn("end", F.explode(F.sequence(F.col("day"), F.date_add("day", longest - 1))))
    dealt = dealt.join(summaries.select(F.col("day").alias("end")), "end", "left_semi")
    age = F.datediff("end", "day")
    return dealt.groupBy(F.col("end").alias("day")).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(age < span, F.col("learner_sketch")))).alias(f"learners_{span}") for span in spans],
        F.sum("records").alias(f"records_{longest}"), median_duration().alias(f"median_{longest}"))


def run_active_learner_trend(spark: SparkSession, base: str) -> DataFrame:
    """Store the daily summaries, then answer every day's ranges from them."""
    return active_learner_trend(io.replace_table(daily_summaries(load(spark, base, "study_records")), "daily_learner_summaries"))

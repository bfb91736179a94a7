"""Learner documents for the web API and the weekly retention table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.learning import learner_studies, study_rows
from tessera.session import output_dir
from tessera.sources.tables import load

#: Weeks after the first that the retention table follows.
LATER_WEEKS = 13

DOCUMENT = ("id long, username string, real_name string, user_type string, "
            "records array<struct<id: long, title: string, subject_id: long, subject_name: string, create_time: string, duration: int>>, "
            "ratings array<struct<subject_id: long, rating: double>>")


def learner_documents(learners: DataFrame, study: DataFrame, ratings: DataFrame) -> DataFrame:
    """One JSON text ``value`` per learner, with the learner's study records and ratings.

    Only rows that belong to a learner are gathered.  Missing values are written
    as null.
    """
    owned = study_rows(study).join(learners.select(F.col("username").alias("creator")), "creator", "left_semi")
    record = F.struct("id", "title", "subject_id", "subject_name",
                      F.date_format("create_time", "yyyy-MM-dd HH:mm:ss").alias("create_time"), "duration")
    records = owned.groupBy(F.col("creator").alias("username")).agg(F.sort_array(F.collect_list(record)).alias("records"))
    known = ratings.join(learners.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    rated = known.groupBy(F.col("user_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("subject_id", "rating"))).alias("ratings"))
    lists = [F.coalesce(name, F.array()).alias(name) for name in ("records", "ratings")]
    whole = learners.join(records, "username", "left").join(rated, "id", "left")
    return whole.select(F.to_json(F.struct("id", "username", "real_name", "user_type", *lists), {"ignoreNullFields": "false"}).alias("value"))


def export_learner_documents(learners: DataFrame, study: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Write the documents as JSON lines to ``path`` and read them back.

    Returns id, the numbers of records and ratings, and the document; fails if
    the files hold fewer or more records or ratings than the tables.
    """
    learner_documents(learners, study, ratings).write.text(path)
    parsed = F.from_json("value", DOCUMENT)
    written = learners.sparkSession.read.text(path).select(parsed.alias("d"), F.col("value").alias("doc")).select(
        "d.id", F.size("d.records").cast("long").alias("records"), F.size("d.ratings").cast("long").alias("ratings"), "doc")
    found = written.agg(F.count("id"), F.coalesce(F.sum("records"), F.lit(0)), F.coalesce(F.sum("ratings"), F.lit(0))).first()
    expected = (learners.count(), learner_studies(learners, study).count(),
                ratings.join(learners.select(F.col("id").alias("user_id")), "user_id").count())
    if tuple(found) != expected:
        raise ValueError(f"documents hold {tuple(found)} learners, records and ratings; the tables hold {expected}")
    return written


def learner_retention(study: DataFrame, later: int = LATER_WEEKS) -> DataFrame:
    """Learners by the week in which they began, and how many of them studied in each later week.

    A learner's weeks are a small set that is combined before the shuffle, so
    the work doesn't depend on how many records one learner has.
    """
    known = study.where(F.col("create_time").isNotNull() & F.col("creator").isNotNull())
    weeks = known.groupBy("creator").agg(F.collect_set(F.to_date(F.date_trunc("week", "create_time"))).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int")
    table = active.withColumn("after", after).groupBy("cohort_week").pivot("after", list(range(later + 1))).count()
    return table.select("cohort_week", F.col("0").alias("learners"),
                        *[F.coalesce(str(i), F.lit(0)).cast("long").alias(f"week_{i}") for i in range(later + 1)])


LEARNER_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT creator, date_trunc('week', create_time)::DATE AS week FROM study_records
           WHERE create_time IS NOT NULL AND creator IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY creator) AS cohort_week FROM w)
SELECT cohort_week, count(DISTINCT creator) AS learners,
  {", ".join(f"count_if(week - cohort_week = {7 * i})::BIGINT AS week_{i}" for i in range(LATER_WEEKS + 1))}
FROM c GROUP BY cohort_week
"""


def run_learner_documents(spark: SparkSession, base: str) -> DataFrame:
    tables = [load(spark, base, name) for name in ("learners", "study_records", "subject_ratings")]
    return export_learner_documents(*tables, output_dir(spark, "learner_documents"))


def run_learner_retention(spark: SparkSession, base: str) -> DataFrame:
    return learner_retention(load(spark, base, "study_records"))

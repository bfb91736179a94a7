"""Learning-platform analytics.

Inputs: ``learners(id, username, real_name, user_type)``, ``subjects(id, name,
creator, status)`` (a small fixed catalogue), ``study_records`` (one row per
study session; rows that share an ``id`` are copies) and
``subject_ratings(user_id, subject_id, rating)``.

Conventions: a study row belongs to the learner whose ``username`` equals its
``creator``; study rows count once per ``id``; subject ratings count when the
rating is present and the subject is catalogued.  Per-subject measures are
aggregated on their own table before they are combined, so joining two
measures never multiplies either one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import pct
from tessera.operators.relational import attach_scalars, paginate, top_k, with_global_rank
from tessera.operators.text_index import containing, text_index
from tessera.session import cut_lineage
from tessera.sources import io
from tessera.sources.tables import load, table_path

AVAILABLE_STATUSES = ("active", "enabled", "published", "normal")
# Study-title dictionary; multi-word terms are kept whole by longest match.
TITLE_TERMS = ("Listening", "Reading", "Writing", "Writing Task 1", "Writing Task 2", "Speaking",
               "Vocabulary", "Grammar", "Pronunciation", "Mock Test")
AS_OF = "2026-04-01 00:00:00"

STUDY_SQL = "SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"
SUBJECT_RATINGS_SQL = ("SELECT * FROM subject_ratings WHERE rating IS NOT NULL "
                       "AND subject_id IN (SELECT id FROM subjects)")


# ---------------------------------------------------------------- inputs

def catalogue_rank(per_subject: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number per-subject rows in one ordered window.

    The input has at most one row per catalogued subject (a small fixed
    catalogue), so a single window partition is cheap and avoids the
    sampling pass of a range-partitioned rank.
    """
    return per_subject.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def study_rows(study: DataFrame) -> DataFrame:
    """One row per study id."""
    return study.dropDuplicates(["id"])


def known_ratings(ratings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subject ratings with a rating, for catalogued subjects (every such row counts)."""
    return ratings.where(F.col("rating").isNotNull()) \
        .join(subjects.select(F.col("id").alias("subject_id")), "subject_id", "left_semi")


def learner_studies(learners: DataFrame, study: DataFrame) -> DataFrame:
    """Study rows with the owning learner's id as ``user_id``."""
    owners = learners.select(F.col("id").alias("user_id"), F.col("username").alias("creator"))
    return study_rows(study).join(owners, "creator")


# ---------------------------------------------------------------- overview

def platform_overview(learners, subjects, study, ratings) -> DataFrame:
    """Learner, subject, study and rating counts, with studies per learner."""
    u = learners.agg(F.count(F.lit(1)).alias("users"))
    s = subjects.agg(F.count(F.lit(1)).alias("subjects"))
    st = study.agg(F.count_distinct("id").alias("studies"))
    r = ratings.agg(F.count(F.lit(1)).alias("ratings"))
    one = attach_scalars(attach_scalars(attach_scalars(u, s), st), r)
    return one.withColumn("studies_per_user", F.coalesce(
        F.round(F.try_divide(F.col("studies").cast("double"), F.col("users").cast("double")), 1),
        F.lit(0.0)))


PLATFORM_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM learners)::BIGINT AS users, (SELECT count(*) FROM subjects)::BIGINT AS subjects,
  (SELECT count(DISTINCT id) FROM study_records)::BIGINT AS studies,
  (SELECT count(*) FROM subject_ratings)::BIGINT AS ratings,
  coalesce(round((SELECT count(DISTINCT id) FROM study_records)::DOUBLE / nullif((SELECT count(*) FROM learners), 0), 1), 0.0) AS studies_per_user
"""


def status_breakdown(learners: DataFrame, subjects: DataFrame,
                     available: Sequence[str] = AVAILABLE_STATUSES) -> DataFrame:
    """Learners by type, subjects by status, and available/disabled subject totals."""
    users = learners.groupBy(F.coalesce("user_type", F.lit("unset")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("user_type").alias("kind"), "label", "cnt")
    subs = subjects.groupBy(F.coalesce("status", F.lit("unset")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("subject_status").alias("kind"), "label", "cnt")
    totals = subjects.agg(F.count_if(F.col("status").isin(*available)).alias("available"),
                          F.count_if(F.col("status") == "disabled").alias("disabled"))
    totals = totals.select(F.lit("total").alias("kind"), F.explode(F.array(
        F.struct(F.lit("available").alias("label"), F.col("available").alias("cnt")),
        F.struct(F.lit("disabled").alias("label"), F.col("disabled").alias("cnt")))).alias("t")) \
        .select("kind", "t.label", "t.cnt")
    return users.unionByName(subs).unionByName(totals)


STATUS_BREAKDOWN_SQL = """
SELECT 'user_type' AS kind, coalesce(user_type, 'unset') AS label, count(*)::BIGINT AS cnt FROM learners GROUP BY 2
UNION ALL SELECT 'subject_status', coalesce(status, 'unset'), count(*)::BIGINT FROM subjects GROUP BY 2
UNION ALL SELECT 'total', 'available', count_if(status IN ('active', 'enabled', 'published', 'normal'))::BIGINT FROM subjects
UNION ALL SELECT 'total', 'disabled', count_if(status = 'disabled')::BIGINT FROM subjects
"""


# ---------------------------------------------------------------- per-subject measures

def subject_matches(subjects: DataFrame, study: DataFrame, match: str = "id_or_name") -> DataFrame:
    """(subject_id, study id, creator) for every record matching a subject.

    ``id_or_name`` matches on ``subject_id = id`` or ``subject_name = name``;
    the OR join is rewritten as two equi-joins whose union is de-duplicated,
    so a record matching one subject both ways counts once.
    """
    rows = study_rows(study).select(F.col("id").alias("study_id"), "subject_id", "subject_name",
                                    "creator")
    subs = subjects.select(F.col("id").alias("sid"), F.col("name").alias("sname"))
    by_id = rows.join(subs, rows.subject_id == subs.sid).select(
        F.col("sid").alias("subject_id"), "study_id", "creator")
    if match == "id":
        return by_id
    if match != "id_or_name":
        raise ValueError("match must be 'id' or 'id_or_name'")
    by_name = rows.join(subs, rows.subject_name == subs.sname).select(
        F.col("sid").alias("subject_id"), "study_id", "creator")
    return by_id.unionByName(by_name).dropDuplicates(["subject_id", "study_id"])


def subject_activity(subjects: DataFrame, study: DataFrame, match: str = "id_or_name") -> DataFrame:
    """Study count and distinct learners per subject, unmatched subjects with zeros."""
    per = subject_matches(subjects, study, match).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("study_count"), F.count_distinct("creator").alias("learner_count"))
    return (subjects.select(F.col("id").alias("subject_id"), "name").join(per, "subject_id", "left")
            .fillna({"study_count": 0, "learner_count": 0}))


_MATCHES_SQL = f"""
SELECT DISTINCT s.id AS subject_id, r.id AS study_id, r.creator
FROM ({STUDY_SQL}) r JOIN subjects s ON r.subject_id = s.id OR r.subject_name = s.name
"""

SUBJECT_ACTIVITY_SQL = f"""
SELECT s.id AS subject_id, s.name, count(m.study_id)::BIGINT AS study_count,
  count(DISTINCT m.creator)::BIGINT AS learner_count
FROM subjects s LEFT JOIN ({_MATCHES_SQL}) m ON m.subject_id = s.id GROUP BY s.id, s.name
"""


def top_learners(learners: DataFrame, study: DataFrame, by: str = "duration", k: int = 10) -> DataFrame:
    """Learners with the most study time (or studies), with hours and minutes."""
    per = learner_studies(learners, study).groupBy("user_id").agg(
        F.sum(F.coalesce("duration", F.lit(0))).alias("total_minutes"),
        F.count(F.lit(1)).alias("study_count"))
    name = F.trim("real_name")
    base = (learners.select(F.col("id"), F.when(name.isNull() | (name == ""), F.col("username"))
                            .otherwise(name).alias("display_name"))
            .join(per.withColumnRenamed("user_id", "id"), "id", "left")
            .fillna({"total_minutes": 0, "study_count": 0}))
    if by == "duration":
        order = [F.desc("total_minutes"), F.desc("study_count"), F.asc("id")]
    elif by == "count":
        order = [F.desc("study_count"), F.desc("total_minutes"), F.asc("id")]
    else:
        raise ValueError("by must be 'duration' or 'count'")
    return top_k(base, order, k).select(
        "rank", "id", "display_name", F.col("total_minutes").cast("bigint").alias("total_minutes"),
        "study_count", F.floor(F.col("total_minutes") / 60).cast("bigint").alias("hours"),
        F.pmod(F.col("total_minutes"), F.lit(60)).cast("int").alias("minutes"))


TOP_LEARNERS_SQL = f"""
WITH p AS (SELECT l.id, CASE WHEN trim(l.real_name) IS NULL OR trim(l.real_name) = '' THEN l.username
                         ELSE trim(l.real_name) END AS display_name,
             coalesce(sum(coalesce(r.duration, 0)), 0)::BIGINT AS total_minutes, count(r.id)::BIGINT AS study_count
           FROM learners l LEFT JOIN ({STUDY_SQL}) r ON r.creator = l.username
           GROUP BY l.id, l.real_name, l.username)
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, study_count DESC, id) AS INTEGER) AS rank,
  id, display_name, total_minutes, study_count, (total_minutes // 60)::BIGINT AS hours,
  (total_minutes % 60)::INTEGER AS minutes
FROM p ORDER BY rank LIMIT 10
"""


def subject_heat(subjects: DataFrame, study: DataFrame, k: int = 10) -> DataFrame:
    """Subjects by heat = distinct learners * 100 + downloads."""
    per = study_rows(study).groupBy("subject_id").agg(
        F.count_distinct("creator").alias("learners"),
        F.sum(F.coalesce("download_count", F.lit(0))).cast("bigint").alias("downloads"))
    base = (subjects.select(F.col("id").alias("subject_id"), "name").join(per, "subject_id", "left")
            .fillna({"learners": 0, "downloads": 0})
            .withColumn("heat", F.col("learners") * 100 + F.col("downloads")))
    return top_k(base, [F.desc("heat"), F.asc("subject_id")], k) \
        .select("rank", "subject_id", "name", "learners", "downloads", "heat")


SUBJECT_HEAT_SQL = f"""
WITH p AS (SELECT s.id AS subject_id, s.name, count(DISTINCT r.creator)::BIGINT AS learners,
             coalesce(sum(coalesce(r.download_count, 0)), 0)::BIGINT AS downloads
           FROM subjects s LEFT JOIN ({STUDY_SQL}) r ON r.subject_id = s.id GROUP BY s.id, s.name)
SELECT CAST(row_number() OVER (ORDER BY learners * 100 + downloads DESC, subject_id) AS INTEGER) AS rank,
  subject_id, name, learners, downloads, (learners * 100 + downloads)::BIGINT AS heat
FROM p ORDER BY rank LIMIT 10
"""


def subject_rating_ranking(ratings: DataFrame, subjects: DataFrame, min_mean: float | None = None,
                           k: int | None = None) -> DataFrame:
    """Subjects by rounded mean rating then raters; ``min_mean`` keeps the default list."""
    per = known_ratings(ratings, subjects).groupBy("subject_id").agg(
        F.count_distinct("user_id").alias("raters"), F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("_mean"))
    if min_mean is not None:
        per = per.where(F.col("_mean") >= min_mean)
    per = per.withColumn("avg_rating", F.round("_mean", 1)) \
        .join(subjects.select(F.col("id").alias("subject_id"), "name"), "subject_id")
    order = [F.desc("avg_rating"), F.desc("raters"), F.asc("subject_id")]
    ranked = catalogue_rank(per, order)
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("rank", "subject_id", "name", "raters", "rating_count", "avg_rating")


SUBJECT_RATING_RANKING_SQL = f"""
WITH p AS (SELECT r.subject_id, s.name, count(DISTINCT r.user_id)::BIGINT AS raters,
             count(*)::BIGINT AS rating_count, round(avg(r.rating), 1) AS avg_rating
           FROM ({SUBJECT_RATINGS_SQL}) r JOIN subjects s ON r.subject_id = s.id GROUP BY r.subject_id, s.name)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, raters DESC, subject_id) AS INTEGER) AS rank,
  subject_id, name, raters, rating_count, avg_rating FROM p
"""


def weighted_recommendations(ratings: DataFrame, subjects: DataFrame, k: int = 10) -> DataFrame:
    """Subjects by rating count times mean rating (the rating sum)."""
    per = known_ratings(ratings, subjects).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("_avg"),
        F.sum("rating").alias("_score"))
    per = per.join(subjects.select(F.col("id").alias("subject_id"), "name"), "subject_id")
    return top_k(per, [F.desc("_score"), F.asc("subject_id")], k).select(
        "rank", "subject_id", "name", "rating_count", F.round("_avg", 2).alias("avg_rating"),
        F.round("_score", 2).alias("score"))


WEIGHTED_RECOMMENDATIONS_SQL = f"""
WITH p AS (SELECT r.subject_id, s.name, count(*)::BIGINT AS rating_count, avg(r.rating) AS a, sum(r.rating) AS sc
           FROM ({SUBJECT_RATINGS_SQL}) r JOIN subjects s ON r.subject_id = s.id GROUP BY r.subject_id, s.name)
SELECT CAST(row_number() OVER (ORDER BY sc DESC, subject_id) AS INTEGER) AS rank, subject_id, name,
  rating_count, round(a, 2) AS avg_rating, round(sc, 2) AS score FROM p ORDER BY rank LIMIT 10
"""


def _rating_measures(ratings: DataFrame, subjects: DataFrame, digits: int) -> DataFrame:
    return known_ratings(ratings, subjects).groupBy("subject_id").agg(
        F.round(F.avg("rating"), digits).alias("avg_rating"), F.sum("rating").alias("total_rating"))


def subject_scorecard(subjects: DataFrame, study: DataFrame, ratings: DataFrame, k: int = 15) -> DataFrame:
    """Distinct learners, mean and total rating per subject; each measure aggregated alone."""
    learners = study_rows(study).groupBy("subject_id").agg(F.count_distinct("creator").alias("learners"))
    base = (subjects.select(F.col("id").alias("subject_id"), "name")
            .join(learners, "subject_id", "left")
            .join(_rating_measures(ratings, subjects, 2), "subject_id", "left")
            .fillna({"learners": 0, "avg_rating": 0.0, "total_rating": 0.0}))
    return top_k(base, [F.desc("learners"), F.desc("avg_rating"), F.asc("subject_id")], k) \
        .select("rank", "subject_id", "name", "learners", "avg_rating", "total_rating")


SUBJECT_SCORECARD_SQL = f"""
WITH l AS (SELECT subject_id, count(DISTINCT creator) AS learners FROM ({STUDY_SQL}) GROUP BY subject_id),
r AS (SELECT subject_id, round(avg(rating), 2) AS avg_rating, sum(rating) AS total_rating
      FROM ({SUBJECT_RATINGS_SQL}) GROUP BY subject_id),
p AS (SELECT s.id AS subject_id, s.name, coalesce(l.learners, 0)::BIGINT AS learners,
        coalesce(r.avg_rating, 0.0) AS avg_rating, coalesce(r.total_rating, 0.0) AS total_rating
      FROM subjects s LEFT JOIN l ON l.subject_id = s.id LEFT JOIN r ON r.subject_id = s.id)
SELECT CAST(row_number() OVER (ORDER BY learners DESC, avg_rating DESC, subject_id) AS INTEGER) AS rank,
  subject_id, name, learners, avg_rating, total_rating FROM p ORDER BY rank LIMIT 15
"""


def popular_subjects(subjects: DataFrame, study: DataFrame, ratings: DataFrame,
                     default_rating: float = 4.5, k: int = 8) -> DataFrame:
    """Most-studied subjects (id or name match) with mean and total rating."""
    counts = subject_activity(subjects, study, "id_or_name").select("subject_id", "name", "study_count")
    base = (counts.join(_rating_measures(ratings, subjects, 1), "subject_id", "left")
            .fillna({"avg_rating": float(default_rating), "total_rating": 0.0}))
    return top_k(base, [F.desc("study_count"), F.desc("avg_rating"), F.asc("subject_id")], k) \
        .select("rank", "subject_id", "name", "study_count", "avg_rating", "total_rating")


POPULAR_SUBJECTS_SQL = f"""
WITH a AS ({SUBJECT_ACTIVITY_SQL}),
r AS (SELECT subject_id, round(avg(rating), 1) AS avg_rating, sum(rating) AS total_rating
      FROM ({SUBJECT_RATINGS_SQL}) GROUP BY subject_id),
p AS (SELECT a.subject_id, a.name, a.study_count, coalesce(r.avg_rating, 4.5) AS avg_rating,
        coalesce(r.total_rating, 0.0) AS total_rating FROM a LEFT JOIN r ON r.subject_id = a.subject_id)
SELECT CAST(row_number() OVER (ORDER BY study_count DESC, avg_rating DESC, subject_id) AS INTEGER) AS rank,
  subject_id, name, study_count, avg_rating, total_rating FROM p ORDER BY rank LIMIT 8
"""


# ---------------------------------------------------------------- recommendations

def learner_recommendations(learners: DataFrame, study: DataFrame, ratings: DataFrame,
                            subjects: DataFrame, k: int = 5) -> DataFrame:
    """Up to k recommendations for every learner, all learners in one job.

    Personal picks are well-rated (>= 4) subjects the learner has not studied,
    in one global candidate order.  Instead of pairing every learner with every
    candidate, each learner only expands the first ``k + s`` candidate
    positions, where ``s`` is how many candidates the learner studied; at
    least k unstudied ones are among them.  Short lists are topped up from the
    default list the same way, expanding ``k - p + b`` positions where ``b``
    counts default entries sharing a name with the learner's picks.  The
    candidate and default lists, the studied pairs and the personal picks
    each feed several branches, so each is checkpointed once.
    """
    rated = known_ratings(ratings, subjects)
    cand = (rated.where(F.col("rating") >= 4).groupBy("subject_id")
            .agg(F.round(F.avg("rating"), 1).alias("score"), F.count(F.lit(1)).alias("support"))
            .join(subjects.select(F.col("id").alias("subject_id"), "name"), "subject_id"))
    cand = cut_lineage(catalogue_rank(cand, [F.desc("score"), F.desc("support"), F.asc("subject_id")], "pos"))
    n_cand = cand.agg(F.count(F.lit(1)).alias("n_cand"))
    users = learners.select(F.col("id").alias("user_id"), F.col("username").alias("creator"))
    studied = cut_lineage(study_rows(study).where(F.col("subject_id").isNotNull())
                          .select("creator", "subject_id").distinct().join(users, "creator")
                          .select("user_id", "subject_id"))
    s_count = studied.join(cand.select("subject_id"), "subject_id").groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("s"))
    need = attach_scalars(users.select("user_id").join(s_count, "user_id", "left").fillna({"s": 0}), n_cand)
    slots = need.select("user_id", F.explode(F.sequence(
        F.lit(1), F.least(F.col("n_cand"), F.col("s") + F.lit(k)).cast("int"))).alias("pos")) \
        .where(F.col("pos") >= 1)
    personal = (slots.join(cand, "pos").join(studied, ["user_id", "subject_id"], "left_anti"))
    personal = personal.withColumn("rank", F.row_number().over(
        Window.partitionBy("user_id").orderBy("pos"))).where(F.col("rank") <= k)
    personal = cut_lineage(personal.select("user_id", "rank", "subject_id", "name", "score",
                                           F.lit("personal").alias("source")))

    ranking = subject_rating_ranking(ratings, subjects, min_mean=4.0).select("rank", "subject_id", "name", F.col("avg_rating").alias("score"))
    first = ranking.groupBy("name").agg(F.min("rank").alias("rank"))  # of subjects that share a name, the best
    defaults = cut_lineage(catalogue_rank(ranking.join(first, ["name", "rank"], "left_semi"), [F.asc("rank")], "dpos").drop("rank"))
    name_counts = defaults.groupBy("name").agg(F.count(F.lit(1)).alias("b"))
    n_def = defaults.agg(F.count(F.lit(1)).alias("n_def"))
    p_stats = personal.groupBy("user_id").agg(F.count(F.lit(1)).alias("p"))
    blocked = personal.select("user_id", "name").join(name_counts, "name").groupBy("user_id") \
        .agg(F.sum("b").alias("b"))
    short = (users.select("user_id").join(p_stats, "user_id", "left").fillna({"p": 0})
             .where(F.col("p") < k).join(blocked, "user_id", "left").fillna({"b": 0}))
    short = attach_scalars(short, n_def)
    dslots = short.select("user_id", "p", F.explode(F.sequence(
        F.lit(1), F.least(F.col("n_def"), F.lit(k) - F.col("p") + F.col("b")).cast("int"))).alias("dpos")) \
        .where(F.col("dpos") >= 1)
    fill = (dslots.join(defaults, "dpos")
            .join(personal.select("user_id", "name"), ["user_id", "name"], "left_anti"))
    fill = fill.withColumn("rank", F.col("p") + F.row_number().over(
        Window.partitionBy("user_id").orderBy("dpos"))).where(F.col("rank") <= k)
    fill = fill.select("user_id", F.col("rank").cast("int").alias("rank"), "subject_id", "name", "score",
                       F.lit("default").alias("source"))
    return personal.select("user_id", F.col("rank").cast("int").alias("rank"), "subject_id", "name",
                           "score", "source").unionByName(fill)


LEARNER_RECOMMENDATIONS_SQL = f"""
WITH r AS ({SUBJECT_RATINGS_SQL}),
cand AS (SELECT r.subject_id, s.name, round(avg(r.rating), 1) AS score, count(*) AS support
         FROM r JOIN subjects s ON s.id = r.subject_id WHERE r.rating >= 4 GROUP BY r.subject_id, s.name),
studied AS (SELECT DISTINCT l.id AS user_id, s.subject_id FROM ({STUDY_SQL}) s
            JOIN learners l ON s.creator = l.username WHERE s.subject_id IS NOT NULL),
pers AS (SELECT * FROM (
           SELECT l.id AS user_id, c.subject_id, c.name, c.score,
             row_number() OVER (PARTITION BY l.id ORDER BY c.score DESC, c.support DESC, c.subject_id) AS rk
           FROM learners l CROSS JOIN cand c
           WHERE NOT EXISTS (SELECT 1 FROM studied t WHERE t.user_id = l.id AND t.subject_id = c.subject_id))
         WHERE rk <= 5),
defs AS (SELECT row_number() OVER (ORDER BY round(avg(r.rating), 1) DESC, count(DISTINCT r.user_id) DESC, r.subject_id) AS dpos,
           r.subject_id, s.name, round(avg(r.rating), 1) AS score
         FROM r JOIN subjects s ON s.id = r.subject_id GROUP BY r.subject_id, s.name HAVING avg(r.rating) >= 4.0
         QUALIFY row_number() OVER (PARTITION BY s.name ORDER BY round(avg(r.rating), 1) DESC, count(DISTINCT r.user_id) DESC, r.subject_id) = 1),
pc AS (SELECT l.id AS user_id, count(p.subject_id) AS p FROM learners l LEFT JOIN pers p ON p.user_id = l.id GROUP BY l.id),
fill AS (SELECT * FROM (
           SELECT pc.user_id, d.subject_id, d.name, d.score,
             pc.p + row_number() OVER (PARTITION BY pc.user_id ORDER BY d.dpos) AS rk
           FROM pc CROSS JOIN defs d
           WHERE pc.p < 5 AND NOT EXISTS (SELECT 1 FROM pers x WHERE x.user_id = pc.user_id AND x.name = d.name))
         WHERE rk <= 5)
SELECT user_id, rk::INTEGER AS rank, subject_id, name, score, 'personal' AS source FROM pers
UNION ALL SELECT user_id, rk::INTEGER, subject_id, name, score, 'default' FROM fill
"""


# ---------------------------------------------------------------- search

def search_records(study: DataFrame, keyword: str = "writing", page: int = 1, size: int = 10) -> DataFrame:
    """Keyword search over title, subject name and summary, newest id first, paged."""
    rows = study_rows(study)
    if keyword and keyword.strip():
        kw = keyword.lower()
        cond = (F.coalesce(F.lower("title").contains(kw), F.lit(False))
                | F.coalesce(F.lower("subject_name").contains(kw), F.lit(False))
                | F.coalesce(F.lower("summary").contains(kw), F.lit(False)))
        rows = rows.where(cond)
    return paginate(rows, [F.desc("id")], page, size) \
        .select("id", "title", "subject_name", "creator", "create_time", "total")


def record_index(study: DataFrame) -> DataFrame:
    """Index of all texts that :func:`search_records` looks at."""
    return text_index(study_rows(study), "id", ("title", "subject_name", "summary"))


def search_indexed_records(study: DataFrame, index: DataFrame, keyword: str, page: int = 1, size: int = 10) -> DataFrame:
    """The result of :func:`search_records` for a keyword that isn't blank, from its :func:`record_index`.

    Only the page's own records are read from ``study``, by their ids.
    """
    found = paginate(containing(index, keyword).withColumnRenamed("key", "id"), [F.desc("id")], page, size).collect()
    total = found[0]["total"] if found else 0
    return (study_rows(study.where(F.col("id").isin([row["id"] for row in found])))
            .select("id", "title", "subject_name", "creator", "create_time", F.lit(total).cast("long").alias("total")).orderBy(F.desc("id")))


SEARCH_RECORDS_SQL = f"""
WITH m AS (SELECT * FROM ({STUDY_SQL}) WHERE contains(lower(title), 'writing')
           OR contains(lower(subject_name), 'writing') OR contains(lower(summary), 'writing'))
SELECT id, title, subject_name, creator, create_time, (SELECT count(*) FROM m)::BIGINT AS total
FROM m ORDER BY id DESC LIMIT 10
"""


# ---------------------------------------------------------------- learner features

def _day(c: str = "create_time") -> Column:
    return F.to_date(F.col(c))


def longest_daily_streak(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Longest run of consecutive dates per key (gaps-and-islands on distinct days)."""
    days = rows.where(F.col("create_time").isNotNull()).select(key, _day().alias("d")).distinct()
    w = Window.partitionBy(key).orderBy("d")
    islands = days.withColumn("grp", F.date_sub(F.col("d"), F.row_number().over(w)))
    runs = islands.groupBy(key, "grp").agg(F.count(F.lit(1)).alias("len"))
    return runs.groupBy(key).agg(F.max("len").alias("max_consecutive_days"))


def behavior_features(learners: DataFrame, study: DataFrame, ratings: DataFrame,
                      as_of: str = AS_OF) -> DataFrame:
    """Per student: volume, hours, mean duration, days, recent reviews, subjects, score, streak."""
    students = learners.where(F.col("user_type") == "student").select(F.col("id").alias("user_id"))
    rows = learner_studies(learners, study).join(students, "user_id", "left_semi")
    asof = F.to_timestamp(F.lit(as_of))
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_study_count"),
        F.sum("duration").alias("_dur"), F.avg("duration").alias("_avgdur"),
        F.count_distinct(_day()).alias("study_days"),
        F.count_if((F.col("create_time") >= asof - F.expr("INTERVAL 7 DAYS"))
                   & (F.col("create_time") < asof)).alias("review_count"),
        F.count_distinct("subject_id").alias("subject_count"))
    score = ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(F.avg("rating").alias("_score"))
    out = (students.join(agg, "user_id", "left").join(longest_daily_streak(rows), "user_id", "left")
           .join(score, "user_id", "left"))
    return out.select(
        "user_id",
        F.coalesce("total_study_count", F.lit(0)).cast("int").alias("total_study_count"),
        F.round(F.coalesce(F.col("_dur"), F.lit(0)) / F.lit(60.0), 2).alias("total_study_hours"),
        F.round(F.coalesce("_avgdur", F.lit(0.0)), 2).alias("avg_study_duration"),
        F.coalesce("study_days", F.lit(0)).cast("int").alias("study_days"),
        F.coalesce("review_count", F.lit(0)).cast("int").alias("review_count"),
        F.coalesce("subject_count", F.lit(0)).cast("int").alias("subject_count"),
        F.coalesce("max_consecutive_days", F.lit(0)).cast("int").alias("max_consecutive_days"),
        F.round(F.coalesce("_score", F.lit(0.0)), 2).alias("avg_score"))


BEHAVIOR_FEATURES_SQL = f"""
WITH st AS (SELECT l.id AS user_id FROM learners l WHERE l.user_type = 'student'),
r AS (SELECT l.id AS user_id, s.* FROM ({STUDY_SQL}) s JOIN learners l ON s.creator = l.username
      WHERE l.user_type = 'student'),
a AS (SELECT user_id, count(*) AS c, sum(duration) AS dur, avg(duration) AS ad,
        count(DISTINCT CAST(create_time AS DATE)) AS days,
        count_if(create_time >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND create_time < TIMESTAMP '{AS_OF}') AS rc,
        count(DISTINCT subject_id) AS sc FROM r GROUP BY user_id),
d AS (SELECT DISTINCT user_id, CAST(create_time AS DATE) AS d FROM r WHERE create_time IS NOT NULL),
g AS (SELECT user_id, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM d),
k AS (SELECT user_id, max(n) AS streak FROM (SELECT user_id, grp, count(*) AS n FROM g GROUP BY 1, 2) GROUP BY 1),
sc AS (SELECT user_id, avg(rating) AS score FROM subject_ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT st.user_id, coalesce(a.c, 0)::INTEGER AS total_study_count,
  round(coalesce(a.dur, 0) / 60.0, 2)::DOUBLE AS total_study_hours, round(coalesce(a.ad, 0.0), 2)::DOUBLE AS avg_study_duration,
  coalesce(a.days, 0)::INTEGER AS study_days, coalesce(a.rc, 0)::INTEGER AS review_count,
  coalesce(a.sc, 0)::INTEGER AS subject_count, coalesce(k.streak, 0)::INTEGER AS max_consecutive_days,
  round(coalesce(sc.score, 0.0), 2)::DOUBLE AS avg_score
FROM st LEFT JOIN a ON a.user_id = st.user_id LEFT JOIN k ON k.user_id = st.user_id
LEFT JOIN sc ON sc.user_id = st.user_id
"""


def recency_features(learners: DataFrame, study: DataFrame, ratings: DataFrame,
                     as_of: str = AS_OF) -> DataFrame:
    """Per learner: volume, subjects, last-30-day records, activity ratio, minutes, last date, rating."""
    users = learners.select(F.col("id").alias("user_id"))
    rows = learner_studies(learners, study)
    asof = F.to_timestamp(F.lit(as_of))
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_distinct("subject_id").alias("subj"),
        F.count_if((F.col("create_time") >= asof - F.expr("INTERVAL 30 DAYS"))
                   & (F.col("create_time") < asof)).alias("recent"),
        F.sum(F.coalesce("duration", F.lit(0))).alias("dur"), F.max(_day()).alias("last_study_date"))
    score = ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(F.avg("rating").alias("_r"))
    out = users.join(agg, "user_id", "left").join(score, "user_id", "left")
    c = F.coalesce("c", F.lit(0))
    subj = F.coalesce("subj", F.lit(0))
    recent = F.coalesce("recent", F.lit(0))
    return out.select(
        "user_id", c.cast("int").alias("total_study_count"), subj.cast("int").alias("total_subjects"),
        F.when(subj > 0, F.round(c / subj, 2)).otherwise(F.lit(0.0)).alias("avg_study_per_subject"),
        recent.cast("int").alias("recent_activity_days"),
        F.round(F.least(recent / F.lit(30.0), F.lit(1.0)), 4).alias("activity_ratio"),
        F.coalesce("dur", F.lit(0)).cast("bigint").alias("total_duration"),
        F.round("_r", 2).alias("avg_rating"), "last_study_date")


RECENCY_FEATURES_SQL = f"""
WITH r AS (SELECT l.id AS user_id, s.* FROM ({STUDY_SQL}) s JOIN learners l ON s.creator = l.username),
a AS (SELECT user_id, count(*) AS c, count(DISTINCT subject_id) AS subj,
        count_if(create_time >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY AND create_time < TIMESTAMP '{AS_OF}') AS recent,
        sum(coalesce(duration, 0)) AS dur, max(CAST(create_time AS DATE)) AS last_study_date FROM r GROUP BY 1),
sc AS (SELECT user_id, avg(rating) AS r FROM subject_ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT l.id AS user_id, coalesce(a.c, 0)::INTEGER AS total_study_count, coalesce(a.subj, 0)::INTEGER AS total_subjects,
  CASE WHEN coalesce(a.subj, 0) > 0 THEN round(a.c / a.subj, 2) ELSE 0.0 END::DOUBLE AS avg_study_per_subject,
  coalesce(a.recent, 0)::INTEGER AS recent_activity_days,
  round(least(coalesce(a.recent, 0) / 30.0, 1.0), 4)::DOUBLE AS activity_ratio,
  coalesce(a.dur, 0)::BIGINT AS total_duration, round(sc.r, 2)::DOUBLE AS avg_rating, a.last_study_date
FROM learners l LEFT JOIN a ON a.user_id = l.id LEFT JOIN sc ON sc.user_id = l.id
"""


# ---------------------------------------------------------------- segments

def segment_by_activity(features: DataFrame) -> DataFrame:
    """Rule-based segments on behaviour features: active, regular, quiet, new."""
    seg = (F.when(F.col("study_days") > 15, "active").when(F.col("study_days") > 5, "regular")
           .when(F.col("total_study_count") > 0, "quiet").otherwise("new"))
    return features.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("size"), F.round(F.avg("total_study_count"), 1).alias("avg_studies"),
        F.round(F.avg("subject_count"), 1).alias("avg_subjects"),
        F.round(F.avg("study_days"), 1).alias("avg_days"),
        F.round(F.sum(F.col("total_study_hours").cast("decimal(18,2)")), 1).cast("double").alias("total_hours"))


SEGMENT_BY_ACTIVITY_SQL = f"""
SELECT CASE WHEN study_days > 15 THEN 'active' WHEN study_days > 5 THEN 'regular'
            WHEN total_study_count > 0 THEN 'quiet' ELSE 'new' END AS segment,
  count(*)::BIGINT AS size, round(avg(total_study_count), 1) AS avg_studies, round(avg(subject_count), 1) AS avg_subjects,
  round(avg(study_days), 1) AS avg_days, round(sum(total_study_hours::DECIMAL(18,2)), 1)::DOUBLE AS total_hours
FROM ({BEHAVIOR_FEATURES_SQL}) GROUP BY 1
"""


def segment_by_rating(ratings: DataFrame) -> DataFrame:
    """Users by mean subject rating: high (>= 4), medium (>= 3), low."""
    per = ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(F.avg("rating").alias("m"))
    seg = F.when(F.col("m") >= 4, "high").when(F.col("m") >= 3, "medium").otherwise("low")
    return per.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("size"),
                                                 F.round(F.avg("m"), 2).alias("avg_mean"))


SEGMENT_BY_RATING_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM subject_ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT CASE WHEN m >= 4 THEN 'high' WHEN m >= 3 THEN 'medium' ELSE 'low' END AS segment,
  count(*)::BIGINT AS size, round(avg(m), 2) AS avg_mean FROM u GROUP BY 1
"""

VOLUME_SEGMENTS = (("heavy", 20), ("regular", 5), ("light", 1), ("inactive", 0))


def segment_by_volume(learners: DataFrame, study: DataFrame) -> DataFrame:
    """Learners by study count, all four segments always reported."""
    spark = learners.sparkSession
    per = learner_studies(learners, study).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    counts = learners.select(F.col("id").alias("user_id")).join(per, "user_id", "left").fillna({"c": 0})
    seg = (F.when(F.col("c") >= 20, "heavy").when(F.col("c") >= 5, "regular")
           .when(F.col("c") >= 1, "light").otherwise("inactive"))
    agg = counts.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("size"),
                                                   F.round(F.avg("c"), 1).alias("avg_count"))
    names = spark.createDataFrame([(n,) for n, _ in VOLUME_SEGMENTS], "segment string")
    return (names.join(agg, "segment", "left")
            .select("segment", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce("avg_count", F.lit(0.0)).alias("avg_count")))


SEGMENT_BY_VOLUME_SQL = f"""
WITH c AS (SELECT l.id, count(s.id) AS c FROM learners l LEFT JOIN ({STUDY_SQL}) s ON s.creator = l.username GROUP BY l.id),
g AS (SELECT CASE WHEN c >= 20 THEN 'heavy' WHEN c >= 5 THEN 'regular' WHEN c >= 1 THEN 'light' ELSE 'inactive' END AS segment,
        count(*) AS size, round(avg(c), 1) AS avg_count FROM c GROUP BY 1),
n AS (SELECT unnest(['heavy', 'regular', 'light', 'inactive']) AS segment)
SELECT n.segment, coalesce(g.size, 0)::BIGINT AS size, coalesce(g.avg_count, 0.0)::DOUBLE AS avg_count
FROM n LEFT JOIN g ON g.segment = n.segment
"""


def rating_bands(ratings: DataFrame, cuts: Sequence[float] = (2.5, 3.5, 4.5)) -> DataFrame:
    """Count ratings per left-closed band of the scale; every band present."""
    spark = ratings.sparkSession
    fmt = lambda v: f"{v:g}"
    bands = [(f"lt_{fmt(cuts[0])}", None)]
    bands += [(f"{fmt(a)}_{fmt(b)}", float(a)) for a, b in zip(cuts, cuts[1:])]
    bands += [(f"ge_{fmt(cuts[-1])}", float(cuts[-1]))]
    expr = F.when(F.col("rating") < cuts[0], F.lit(bands[0][0]))
    for (label, lower), upper in zip(bands[1:-1], cuts[1:]):
        expr = expr.when(F.col("rating") < upper, F.lit(label))
    expr = expr.otherwise(F.lit(bands[-1][0]))
    counts = ratings.where(F.col("rating").isNotNull()).groupBy(expr.alias("band")).agg(
        F.count(F.lit(1)).alias("cnt"))
    names = spark.createDataFrame(bands, "band string, lower double")
    return names.join(counts, "band", "left").select("band", "lower",
                                                     F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))


RATING_BANDS_SQL = """
WITH c AS (SELECT CASE WHEN rating < 2.5 THEN 'lt_2.5' WHEN rating < 3.5 THEN '2.5_3.5'
                       WHEN rating < 4.5 THEN '3.5_4.5' ELSE 'ge_4.5' END AS band, count(*) AS cnt
           FROM subject_ratings WHERE rating IS NOT NULL GROUP BY 1),
n AS (SELECT * FROM (VALUES ('lt_2.5', NULL::DOUBLE), ('2.5_3.5', 2.5), ('3.5_4.5', 3.5), ('ge_4.5', 4.5)) t(band, lower))
SELECT n.band, n.lower, coalesce(c.cnt, 0)::BIGINT AS cnt FROM n LEFT JOIN c ON c.band = n.band
"""


def daily_trend(study: DataFrame) -> DataFrame:
    """Study records per UTC calendar day; NULL times left out, gaps not filled."""
    return study_rows(study).where(F.col("create_time").isNotNull()) \
        .groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("cnt"))


DAILY_TREND_SQL = f"""
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS cnt FROM ({STUDY_SQL})
WHERE create_time IS NOT NULL GROUP BY 1
"""


def duration_stats(study: DataFrame) -> DataFrame:
    """Record count, total and mean duration (0 when there are none)."""
    return study_rows(study).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.coalesce(F.round(F.avg("duration"), 2), F.lit(0.0)).alias("avg_minutes"))


DURATION_STATS_SQL = f"""
SELECT count(*)::BIGINT AS records, coalesce(sum(duration), 0)::BIGINT AS total_minutes,
  coalesce(round(avg(duration), 2), 0.0)::DOUBLE AS avg_minutes FROM ({STUDY_SQL})
"""

QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.9)


def duration_quantiles(study: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per subject: n and duration quantiles (exact interpolated, or approximate).

    The approximate form keeps a bounded sketch per group (rank error
    1/accuracy), for groups too large for an exact percentile.
    """
    rows = study_rows(study).where(F.col("subject_id").isNotNull() & F.col("duration").isNotNull())
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    q = (F.percentile_approx(F.col("duration").cast("double"), probs, accuracy) if approx
         else F.percentile(F.col("duration").cast("double"), probs))
    agg = rows.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = ["p25", "p50", "p75", "p90"]
    return agg.select("subject_id", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


DURATION_QUANTILES_SQL = f"""
SELECT subject_id, count(*)::BIGINT AS n, quantile_cont(duration, 0.25) AS p25, quantile_cont(duration, 0.5) AS p50,
  quantile_cont(duration, 0.75) AS p75, quantile_cont(duration, 0.9) AS p90
FROM ({STUDY_SQL}) WHERE subject_id IS NOT NULL AND duration IS NOT NULL GROUP BY subject_id
"""


def learner_term_counts(study: DataFrame, terms: Sequence[str] = TITLE_TERMS) -> DataFrame:
    """Dictionary terms per creator, scanning titles left to right with longest match."""
    pattern = "(" + "|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True)) + ")"
    found = study_rows(study).select("creator", F.explode(
        F.regexp_extract_all(F.col("title"), F.lit(pattern), 1)).alias("term"))
    return found.groupBy("creator", "term").agg(F.count(F.lit(1)).alias("cnt"))


LEARNER_TERM_COUNTS_SQL = f"""
SELECT creator, term, count(*)::BIGINT AS cnt FROM (
  SELECT creator, unnest(regexp_extract_all(title,
    '(Writing Task 1|Writing Task 2|Pronunciation|Vocabulary|Listening|Mock Test|Speaking|Reading|Writing|Grammar)', 1)) AS term
  FROM ({STUDY_SQL})) GROUP BY creator, term
"""


# ---------------------------------------------------------------- learned models

BEHAVIOR_COLS = ("total_study_count", "total_study_hours", "avg_study_duration", "study_days",
                 "review_count", "subject_count", "max_consecutive_days", "avg_score")


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = attach_scalars(df, stats)
    for c in cols:
        out = out.withColumn(c, F.when(F.col(f"_s_{c}") > 0,
                                       (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def learner_kmeans_segments(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 1000) -> DataFrame:
    """k-means segments of students on standardized behaviour features.

    Lloyd iterations run to a fixed point (tolerance 0), so every centre is
    the mean of its members and each row's distance is to its nearest centre.
    Centres that still move after ``max_iter`` iterations are an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    z = standardize(features.select("user_id", *[F.col(c).cast("double") for c in BEHAVIOR_COLS]),
                    BEHAVIOR_COLS)
    vec = VectorAssembler(inputCols=list(BEHAVIOR_COLS), outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, tol=0.0, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    if model.summary.numIter >= max_iter:
        raise ValueError(f"the centres still move after {max_iter} iterations")
    centres = model.clusterCenters()
    scored = model.transform(vec)
    dist = None
    for i, centre in enumerate(centres):
        d = F.sqrt(sum((F.col(c) - F.lit(float(centre[j]))) ** 2 for j, c in enumerate(BEHAVIOR_COLS)))
        dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
    return scored.select("user_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


def _with_int_id(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``name``, an int for each value of ``key`` in the same order.

    Ids that fit an int stand for themselves; if any doesn't, all are numbered.
    """
    ends = rows.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    if ends["low"] is None or -2 ** 31 <= ends["low"] and ends["high"] < 2 ** 31:
        return rows.withColumn(name, F.col(key).cast("int"))
    numbered = with_global_rank(rows.select(key).distinct(), [key], name)
    return rows.join(numbered.withColumn(name, F.col(name).cast("int")), key)


def subject_factor_recommendations(ratings: DataFrame, subjects: DataFrame, k: int = 5, rank: int = 10,
                                   reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Top k unrated subjects per user from an alternating-least-squares factor model.

    Repeated (user, subject) pairs are averaged.  Each user's top list is
    retrieved deep enough that k unrated subjects remain after removing rated
    ones.  Users who rated similar numbers of subjects, up to the same power of
    two, share a depth, so a very active user doesn't lengthen everyone's list.
    The factor model takes only ints as ids, so larger ids are numbered for it.
    """
    from pyspark.ml.recommendation import ALS
    pairs = known_ratings(ratings, subjects).groupBy("user_id", "subject_id").agg(
        F.avg("rating").alias("rating"))
    named = _with_int_id(_with_int_id(pairs, "user_id", "user"), "subject_id", "item")
    pairs = named.select("user", "item", "rating")
    model = ALS(rank=rank, regParam=reg, seed=seed, userCol="user", itemCol="item", ratingCol="rating",
                coldStartStrategy="drop", nonnegative=False).fit(pairs)
    depths = cut_lineage(pairs.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("power")))
    powers = sorted(row["power"] for row in depths.select("power").distinct().collect())
    recs = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(depths.where(F.col("power") == power), 2 ** power + k) for power in powers])
    flat = recs.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("predicted"))
    unrated = flat.join(pairs.select("user", "item"), ["user", "item"], "left_anti")
    w = Window.partitionBy("user").orderBy(F.desc("predicted"), F.asc("item"))
    best = unrated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (best.join(named.select("user", "user_id").distinct(), "user").join(named.select("item", "subject_id").distinct(), "item")
            .select("user_id", "rank", "subject_id", "predicted"))


# ---------------------------------------------------------------- jobs on a table folder

def _t(spark, base, *names):
    return [load(spark, base, n) for n in names]


def run_platform_overview(spark, base):
    return platform_overview(*_t(spark, base, "learners", "subjects", "study_records", "subject_ratings"))


def run_status_breakdown(spark, base):
    return status_breakdown(*_t(spark, base, "learners", "subjects"))


def run_subject_activity(spark, base):
    return subject_activity(*_t(spark, base, "subjects", "study_records"))


def run_top_learners(spark, base):
    return top_learners(*_t(spark, base, "learners", "study_records"))


def run_subject_heat(spark, base):
    return subject_heat(*_t(spark, base, "subjects", "study_records"))


def run_subject_rating_ranking(spark, base):
    return subject_rating_ranking(*_t(spark, base, "subject_ratings", "subjects"))


def run_weighted_recommendations(spark, base):
    return weighted_recommendations(*_t(spark, base, "subject_ratings", "subjects"))


def run_subject_scorecard(spark, base):
    return subject_scorecard(*_t(spark, base, "subjects", "study_records", "subject_ratings"))


def run_popular_subjects(spark, base):
    return popular_subjects(*_t(spark, base, "subjects", "study_records", "subject_ratings"))


def run_learner_recommendations(spark, base):
    result = learner_recommendations(*_t(spark, base, "learners", "study_records", "subject_ratings",
                                         "subjects"))
    return io.replace_table(result, "learner_recommendations")


def run_search_records(spark, base):
    study = load(spark, base, "study_records")
    index = io.derived_table(spark, "record_index", [table_path(base, "study_records")], lambda: record_index(study))
    return search_indexed_records(study, index, "writing")


def run_behavior_features(spark, base):
    result = behavior_features(*_t(spark, base, "learners", "study_records", "subject_ratings"))
    return io.replace_table(result, "behavior_features")


def run_recency_features(spark, base):
    return recency_features(*_t(spark, base, "learners", "study_records", "subject_ratings"))


def run_segment_by_activity(spark, base):
    return segment_by_activity(behavior_features(*_t(spark, base, "learners", "study_records",
                                                     "subject_ratings")))


def run_segment_by_rating(spark, base):
    return segment_by_rating(load(spark, base, "subject_ratings"))


def run_segment_by_volume(spark, base):
    return segment_by_volume(*_t(spark, base, "learners", "study_records"))


def run_rating_bands(spark, base):
    return rating_bands(load(spark, base, "subject_ratings"))


def run_daily_trend(spark, base):
    return daily_trend(load(spark, base, "study_records"))


def run_duration_stats(spark, base):
    return duration_stats(load(spark, base, "study_records"))


def run_duration_quantiles(spark, base):
    return duration_quantiles(load(spark, base, "study_records"))


def run_duration_quantiles_approx(spark, base):
    return duration_quantiles(load(spark, base, "study_records"), approx=True)


def run_learner_term_counts(spark, base):
    return learner_term_counts(load(spark, base, "study_records"))


def run_learner_kmeans_segments(spark, base):
    return learner_kmeans_segments(behavior_features(*_t(spark, base, "learners", "study_records",
                                                         "subject_ratings")))


def run_subject_factor_recommendations(spark, base):
    return subject_factor_recommendations(*_t(spark, base, "subject_ratings", "subjects"))

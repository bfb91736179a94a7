"""Movie-ratings analytics.

Inputs are ``ratings(user_id, movie_id, rating, ts)``, ``movies(movie_id,
title, genres_raw)`` and ``viewers(user_id, gender, age, occupation,
zip_code)``.  Every analysis works on *valid* ratings: rows with movie, rating
and time present and a whole-star rating 1-5, exact repeats counted once.

Scale notes.  Ratings are the only large table and are skewed (one movie and
some heavy users hold a large share).  Jobs therefore aggregate ratings to the
grain they need (per movie, per user and rating, per occupation and movie)
*before* joining dimensions or exploding genres, so the joins and explodes
see compact, pre-combined rows and hot keys are absorbed by map-side partial
aggregation.  Standard deviations are derived from exact integer-valued sums,
so results do not depend on how rows are partitioned.

Each query constant ending in ``_SQL`` states the same result in DuckDB SQL
over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import pct, split_distinct
from tessera.operators.relational import (attach_scalars, paginate, sample_n, top_k,
                                          top_n_per_group, word_count)
from tessera.operators.text_index import containing, text_index
from tessera.session import checkpoint_dir, database_url, output_dir
from tessera.sources import io
from tessera.sources.tables import load, table_path

STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
RATING_COLS = ["user_id", "movie_id", "rating", "ts"]

# Readable labels for the viewer age-band codes.
AGE_LABELS = {1: "Under 18", 18: "18-24", 25: "25-34", 35: "35-44", 45: "45-49",
              50: "50-55", 56: "56+"}
# Readable labels for occupation codes 0-20, in code order.
OCCUPATION_LABELS = [
    "other", "academic/educator", "artist", "clerical/admin", "college/grad student",
    "customer service", "doctor/health care", "executive/managerial", "farmer", "homemaker",
    "K-12 student", "lawyer", "programmer", "retired", "sales/marketing", "scientist",
    "self-employed", "technician/engineer", "tradesman/craftsman", "unemployed", "writer",
]
# Activity tier labels by rating count (>= 500, 100-499, < 100).
TIER_HIGH, TIER_MID, TIER_LOW = "高活跃 (>=500)", "中活跃 (100-499)", "低活跃 (<100)"

VALID_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND rating IN (1, 2, 3, 4, 5)
"""

MOVIE_GENRES_SQL = """
SELECT DISTINCT movie_id, trim(g) AS genre
FROM (SELECT movie_id, unnest(string_split(genres_raw, '|')) AS g FROM movies
      WHERE genres_raw IS NOT NULL)
WHERE trim(g) <> ''
"""


# ---------------------------------------------------------------- loading

def is_valid_rating() -> Column:
    return (F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
            & F.col("ts").isNotNull() & F.col("rating").isin(*STARS))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings, exact repeated rows counted once."""
    return ratings.select(*RATING_COLS).where(is_valid_rating()).distinct()


def rejection_reason() -> Column:
    null_field = F.col("movie_id").isNull() | F.col("rating").isNull() | F.col("ts").isNull()
    return (F.when(null_field, F.lit("null_field"))
            .when(~F.col("rating").isin(*STARS), F.lit("rating_out_of_range")))


def load_validate(ratings: DataFrame, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Split raw ratings into a valid table and a quarantine with reasons.

    Writes ``<out>/valid`` and ``<out>/quarantine`` as Parquet (overwriting, so
    a rerun gives the same tables) and returns the valid table read back,
    with counts of input, kept, rejected and repeated rows.
    """
    tagged = ratings.select(*RATING_COLS).withColumn("reason", rejection_reason())
    quarantine = tagged.where(F.col("reason").isNotNull())
    kept = tagged.where(F.col("reason").isNull()).drop("reason").distinct() \
        .withColumn("rated_at", F.timestamp_seconds("ts"))
    io.write_table(quarantine, f"{out_path}/quarantine")
    io.write_table(kept, f"{out_path}/valid")
    spark = ratings.sparkSession
    valid = spark.read.parquet(f"{out_path}/valid")
    stats = ratings.agg(F.count(F.lit(1)).alias("input"),
                        F.count_if(rejection_reason().isNotNull()).alias("rejected")).first()
    kept_n = valid.count()
    counts = {"input": stats["input"], "kept": kept_n, "rejected": stats["rejected"],
              "repeated": stats["input"] - stats["rejected"] - kept_n}
    return valid.select(*RATING_COLS, "rated_at"), counts


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rejected raw ratings with the reason ('null_field' wins over 'rating_out_of_range')."""
    return ratings.select(*RATING_COLS, rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


RATING_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, ts,
  CASE WHEN movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'null_field' ELSE 'rating_out_of_range' END AS reason
FROM ratings WHERE movie_id IS NULL OR rating IS NULL OR ts IS NULL OR rating NOT IN (1, 2, 3, 4, 5)
"""


# ---------------------------------------------------------------- movie helpers

def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): distinct non-blank trimmed genre names of each movie."""
    return (movies.select("movie_id", F.explode(split_distinct("genres_raw", r"\|")).alias("genre")))


def prepare_movies(movies: DataFrame) -> DataFrame:
    """Release year from a trailing ``(yyyy)`` and the ordered distinct genre list."""
    trimmed = F.regexp_replace("title", r"\s+$", "")
    year = F.nullif(F.regexp_extract(trimmed, r"\((\d{4})\)$", 1), F.lit("")).try_cast("int")
    return movies.select("movie_id", "title", year.alias("year"),
                         split_distinct("genres_raw", r"\|").alias("genres"))


PREPARE_MOVIES_SQL = """
WITH s AS (SELECT movie_id, title, list_filter(list_transform(string_split(coalesce(genres_raw, ''), '|'),
             lambda x: trim(x)), lambda x: x <> '') AS parts FROM movies)
SELECT movie_id, title,
  TRY_CAST(NULLIF(regexp_extract(regexp_replace(title, '\\s+$', ''), '\\((\\d{4})\\)$', 1), '') AS INTEGER) AS year,
  list_filter(parts, lambda x, i: list_position(parts, x) = i) AS genres
FROM s
"""


def _label_map(mapping: dict[int, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def label_viewers(viewers: DataFrame) -> DataFrame:
    """Viewer rows plus readable age and occupation labels; unknown codes keep their number."""
    ages = _label_map(AGE_LABELS)
    occs = _label_map(dict(enumerate(OCCUPATION_LABELS)))
    return viewers.select(
        "user_id", "gender", "age", "occupation", "zip_code",
        F.coalesce(F.try_element_at(ages, F.col("age")), F.col("age").cast("string")).alias("age_label"),
        F.coalesce(F.try_element_at(occs, F.col("occupation")),
                   F.col("occupation").cast("string")).alias("occupation_label"))


LABEL_VIEWERS_SQL = """
SELECT user_id, gender, age, occupation, zip_code,
  CASE age WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
           WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' ELSE CAST(age AS VARCHAR) END AS age_label,
  CASE WHEN occupation BETWEEN 0 AND 20 THEN ['other', 'academic/educator', 'artist', 'clerical/admin',
       'college/grad student', 'customer service', 'doctor/health care', 'executive/managerial', 'farmer',
       'homemaker', 'K-12 student', 'lawyer', 'programmer', 'retired', 'sales/marketing', 'scientist',
       'self-employed', 'technician/engineer', 'tradesman/craftsman', 'unemployed', 'writer'][occupation + 1]
       ELSE CAST(occupation AS VARCHAR) END AS occupation_label
FROM viewers
"""


# ---------------------------------------------------------------- moments

def rating_moments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: n, sum, sum of squares and count of high (>= 4) ratings.

    Whole-star sums are exact in double precision, so these partial sums can
    be combined in any order (and across pre-aggregated grains) exactly.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s1"),
        F.sum(F.col("rating") * F.col("rating")).alias("s2"),
        F.count_if(F.col("rating") >= 4).alias("n_high"))


def combine_moments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum pre-aggregated moments up to ``keys``."""
    return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"),
                                 F.sum("s2").alias("s2"), F.sum("n_high").alias("n_high"))


def mean_of(n: str = "n", s1: str = "s1") -> Column:
    return F.col(s1) / F.col(n)


def sample_std_of(n: str = "n", s1: str = "s1", s2: str = "s2") -> Column:
    """Sample standard deviation from moments; NULL for a single value.

    ``n*s2 - s1^2`` is evaluated in decimal arithmetic, which is exact for the
    integer-valued sums and avoids cancellation.
    """
    dn = F.col(n).cast("decimal(38,0)")
    num = dn * F.col(s2).cast("decimal(38,2)") - F.col(s1).cast("decimal(38,2)") * F.col(s1).cast("decimal(38,2)")
    var = num.cast("double") / (F.col(n).cast("double") * (F.col(n) - 1).cast("double"))
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


# ---------------------------------------------------------------- analyses

def dataset_summary(valid: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Distinct movies in the catalogue, distinct viewers and valid ratings, as one row."""
    m = movies.agg(F.count_distinct("movie_id").alias("total_movies"))
    u = viewers.agg(F.count_distinct("user_id").alias("total_users"))
    r = valid.agg(F.count(F.lit(1)).alias("total_ratings"))
    return attach_scalars(attach_scalars(m, u), r)


DATASET_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT movie_id) FROM movies)::BIGINT AS total_movies,
       (SELECT count(DISTINCT user_id) FROM viewers)::BIGINT AS total_users,
       (SELECT count(*) FROM ({VALID_RATINGS_SQL}))::BIGINT AS total_ratings
"""


def movie_stats(valid: DataFrame, movies: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Per catalogued movie with >= ``min_ratings`` valid ratings: mean, count, std, % high."""
    m = rating_moments(valid, ["movie_id"]).where(F.col("n") >= min_ratings)
    return (m.join(movies.select("movie_id", "title", F.col("genres_raw").alias("genres")),
                   "movie_id")
            .select("movie_id", "title", "genres",
                    F.round(mean_of(), 3).alias("avg_rating"),
                    F.col("n").alias("cnt_rating"),
                    F.round(sample_std_of(), 3).alias("std_rating"),
                    pct("n_high", "n", 1).alias("pct_high_rating")))


MOVIE_STATS_SQL = f"""
SELECT r.movie_id, m.title, m.genres_raw AS genres,
  round(avg(rating), 3) AS avg_rating, count(*)::BIGINT AS cnt_rating,
  round(stddev_samp(rating), 3) AS std_rating,
  round(count_if(rating >= 4) * 100.0::DOUBLE / count(*), 1) AS pct_high_rating
FROM ({VALID_RATINGS_SQL}) r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.movie_id, m.title, m.genres_raw HAVING count(*) >= 50
"""


def top_movies(stats: DataFrame, min_ratings: int = 2000, k: int = 10) -> DataFrame:
    """Best rounded mean among movies with >= ``min_ratings`` ratings."""
    cols = ["movie_id", "title", "genres", "avg_rating", "cnt_rating", "std_rating",
            "pct_high_rating"]
    ranked = top_k(stats.where(F.col("cnt_rating") >= min_ratings),
                   [F.desc("avg_rating"), F.desc("cnt_rating"), F.asc("movie_id")], k)
    return ranked.select("rank", *cols)


TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, cnt_rating DESC, movie_id) AS INTEGER) AS rank, *
FROM ({MOVIE_STATS_SQL}) WHERE cnt_rating >= 2000
ORDER BY rank LIMIT 10
"""


def rating_distribution(valid: DataFrame) -> DataFrame:
    """Count and percent of valid ratings per star 1-5, every star present."""
    spark = valid.sparkSession
    counts = valid.groupBy(F.col("rating").cast("int").alias("rating")).agg(
        F.count(F.lit(1)).alias("cnt"))
    stars = spark.range(1, 6).select(F.col("id").cast("int").alias("rating"))
    full = stars.join(F.broadcast(counts), "rating", "left").fillna({"cnt": 0})
    total = valid.agg(F.count(F.lit(1)).alias("_total"))
    return (attach_scalars(full, total)
            .select("rating", "cnt", F.coalesce(pct("cnt", "_total", 1), F.lit(0.0)).alias("pct")))


RATING_DISTRIBUTION_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), s AS (SELECT range::INTEGER AS rating FROM range(1, 6))
SELECT s.rating, count(v.rating)::BIGINT AS cnt,
  coalesce(round(count(v.rating) * 100.0::DOUBLE / nullif((SELECT count(*) FROM v), 0), 1), 0.0) AS pct
FROM s LEFT JOIN v ON v.rating = s.rating GROUP BY s.rating
"""


def genre_stats(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: count, mean, sample std and % high; a rating counts in each genre of its movie.

    Ratings are first reduced to per-movie moments, then joined to the
    (movie, genre) pairs and summed per genre.
    """
    per_movie = rating_moments(valid, ["movie_id"])
    g = combine_moments(per_movie.join(movie_genres(movies), "movie_id"), ["genre"])
    return g.select("genre", F.col("n").alias("cnt"), F.round(mean_of(), 3).alias("avg_rating"),
                    F.round(sample_std_of(), 3).alias("std_rating"),
                    pct("n_high", "n", 1).alias("pct_high"))


GENRE_STATS_SQL = f"""
SELECT g.genre, count(*)::BIGINT AS cnt, round(avg(rating), 3) AS avg_rating,
  round(stddev_samp(rating), 3) AS std_rating,
  round(count_if(rating >= 4) * 100.0::DOUBLE / count(*), 1) AS pct_high
FROM ({VALID_RATINGS_SQL}) r JOIN ({MOVIE_GENRES_SQL}) g ON r.movie_id = g.movie_id
GROUP BY g.genre
"""


def gender_stats(valid: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per gender: distinct raters, ratings, mean and exact interpolated median.

    Ratings are reduced to (user, rating) counts before the join, so the join
    and the median see at most five rows per viewer; the median is taken
    from the weighted star values.
    """
    per_user = valid.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("w"))
    joined = per_user.join(viewers.select("user_id", "gender").where(F.col("gender").isNotNull()),
                           "user_id")
    return joined.groupBy("gender").agg(
        F.count_distinct("user_id").alias("user_cnt"),
        F.sum("w").alias("rating_cnt"),
        F.round(F.sum(F.col("rating") * F.col("w")) / F.sum("w"), 3).alias("avg_rating"),
        F.round(F.percentile(F.col("rating"), F.lit(0.5), F.col("w")), 2).alias("median_rating"))


GENDER_STATS_SQL = f"""
SELECT v.gender, count(DISTINCT r.user_id)::BIGINT AS user_cnt, count(*)::BIGINT AS rating_cnt,
  round(avg(r.rating), 3) AS avg_rating, round(quantile_cont(r.rating, 0.5), 2) AS median_rating
FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id
WHERE v.gender IS NOT NULL GROUP BY v.gender
"""


def age_stats(valid: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per age code: distinct raters, ratings and mean, in code order."""
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s1"))
    joined = per_user.join(viewers.select("user_id", "age").where(F.col("age").isNotNull()), "user_id")
    return (joined.groupBy("age").agg(F.count(F.lit(1)).alias("user_cnt"),
                                      F.sum("n").alias("rating_cnt"),
                                      F.round(F.sum("s1") / F.sum("n"), 3).alias("avg_rating"))
            .orderBy("age"))


AGE_STATS_SQL = f"""
SELECT v.age, count(DISTINCT r.user_id)::BIGINT AS user_cnt, count(*)::BIGINT AS rating_cnt,
  round(avg(r.rating), 3) AS avg_rating
FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id
WHERE v.age IS NOT NULL GROUP BY v.age ORDER BY v.age
"""


def cohort_ratings(valid: DataFrame, viewers: DataFrame, gender: str, age: int) -> DataFrame:
    """Valid ratings by viewers of one gender and age code (a semi join on the cohort)."""
    cohort = viewers.where((F.col("gender") == gender) & (F.col("age") == age)).select("user_id")
    return valid.join(cohort, "user_id", "left_semi")


def cohort_top_movies(valid: DataFrame, movies: DataFrame, viewers: DataFrame, gender: str = "F",
                      age: int = 18, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """Best-rated catalogued movies within a cohort, with a minimum rating count."""
    per_movie = (cohort_ratings(valid, viewers, gender, age).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("_avg"))
                 .where(F.col("cnt") >= min_ratings))
    stats = per_movie.join(movies.select("movie_id", "title"), "movie_id") \
        .withColumn("avg_rating", F.round("_avg", 3))
    return top_k(stats, [F.desc("avg_rating"), F.desc("cnt"), F.asc("movie_id")], k) \
        .select("rank", "movie_id", "title", "avg_rating", "cnt")


def _cohort_sql(gender: str, age: int) -> str:
    return (f"SELECT r.* FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id "
            f"WHERE v.gender = '{gender}' AND v.age = {age}")


COHORT_TOP_MOVIES_SQL = f"""
WITH s AS (SELECT c.movie_id, m.title, round(avg(c.rating), 3) AS avg_rating, count(*)::BIGINT AS cnt
           FROM ({_cohort_sql('F', 18)}) c JOIN movies m ON c.movie_id = m.movie_id
           GROUP BY c.movie_id, m.title HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, cnt DESC, movie_id) AS INTEGER) AS rank,
  movie_id, title, avg_rating, cnt FROM s ORDER BY rank LIMIT 10
"""


def _cohort_genre_moments(valid, movies, viewers, gender, age) -> DataFrame:
    per_movie = rating_moments(cohort_ratings(valid, viewers, gender, age), ["movie_id"])
    g = combine_moments(per_movie.join(movie_genres(movies), "movie_id"), ["genre"])
    return g.select("genre", F.col("n").alias("cnt"), F.round(mean_of(), 3).alias("avg_rating"))


def cohort_top_genres(valid: DataFrame, movies: DataFrame, viewers: DataFrame, gender: str = "M",
                      age: int = 25, k: int = 3, by: str = "mean") -> DataFrame:
    """Top genres of a cohort by mean rating (``by='mean'``) or by count (``by='count'``)."""
    g = _cohort_genre_moments(valid, movies, viewers, gender, age)
    if by == "mean":
        order = [F.desc("avg_rating"), F.desc("cnt"), F.asc("genre")]
        cols = ["rank", "genre", "avg_rating", "cnt"]
    elif by == "count":
        order = [F.desc("cnt"), F.desc("avg_rating"), F.asc("genre")]
        cols = ["rank", "genre", "cnt", "avg_rating"]
    else:
        raise ValueError("by must be 'mean' or 'count'")
    return top_k(g, order, k).select(*cols)


_COHORT_GENRES_SQL = f"""
SELECT g.genre, round(avg(c.rating), 3) AS avg_rating, count(*)::BIGINT AS cnt
FROM ({_cohort_sql('M', 25)}) c JOIN ({MOVIE_GENRES_SQL}) g ON c.movie_id = g.movie_id
GROUP BY g.genre
"""

COHORT_TOP_GENRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, cnt DESC, genre) AS INTEGER) AS rank,
  genre, avg_rating, cnt FROM ({_COHORT_GENRES_SQL}) ORDER BY rank LIMIT 3
"""

COHORT_TOP_GENRES_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, avg_rating DESC, genre) AS INTEGER) AS rank,
  genre, cnt, avg_rating FROM ({_COHORT_GENRES_SQL}) ORDER BY rank LIMIT 3
"""


def top_genres_by_group(valid: DataFrame, movies: DataFrame, viewers: DataFrame,
                        group: str = "occupation", k: int = 3) -> DataFrame:
    """The k most-rated genres per viewer group value (NULL group left out).

    Ratings are counted per (group, movie) first; the genre explode then runs
    on that compact table instead of on every rating.
    """
    rated = valid.select("user_id", "movie_id").join(
        viewers.select("user_id", group).where(F.col(group).isNotNull()), "user_id")
    per_movie = rated.groupBy(group, "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_genre = per_movie.join(movie_genres(movies), "movie_id").groupBy(group, "genre") \
        .agg(F.sum("n").alias("cnt"))
    return top_n_per_group(per_genre, [group], [F.desc("cnt"), F.asc("genre")], k, "rk") \
        .select(group, "genre", "cnt", "rk")


TOP_GENRES_BY_OCCUPATION_SQL = f"""
WITH c AS (SELECT v.occupation, g.genre, count(*)::BIGINT AS cnt
           FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id
           JOIN ({MOVIE_GENRES_SQL}) g ON r.movie_id = g.movie_id
           WHERE v.occupation IS NOT NULL GROUP BY v.occupation, g.genre)
SELECT occupation, genre, cnt, rk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY occupation ORDER BY cnt DESC, genre) AS INTEGER) AS rk FROM c)
WHERE rk <= 3
"""


def audience_skew(valid: DataFrame, movies: DataFrame, viewers: DataFrame, genre: str = "Romance",
                  min_year: int = 1990, min_share: float = 60, k: int = 10) -> DataFrame:
    """Movies of a genre since ``min_year`` whose ratings come mostly from women."""
    year = F.nullif(F.regexp_extract("title", r"\((\d{4})\)", 1), F.lit("")).try_cast("int")
    picked = movies.where(F.col("genres_raw").contains(genre) & (year >= min_year)) \
        .select("movie_id", "title", F.col("genres_raw").alias("genres"))
    rated = valid.join(picked.select("movie_id"), "movie_id", "left_semi") \
        .join(viewers.select("user_id", "gender"), "user_id")
    per_movie = rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_cnt"), F.count_if(F.col("gender") == "F").alias("female_cnt"),
        F.round(F.avg("rating"), 2).alias("avg_rating"))
    shares = per_movie.withColumn("female_pct", pct("female_cnt", "total_cnt", 2)) \
        .where(F.col("female_pct") > min_share)
    out = shares.join(picked, "movie_id")
    return (out.orderBy(F.desc("female_pct"), F.desc("avg_rating"), F.asc("movie_id")).limit(k)
            .select("movie_id", "title", "genres", "total_cnt", "female_cnt", "avg_rating",
                    "female_pct"))


AUDIENCE_SKEW_SQL = f"""
WITH m AS (SELECT movie_id, title, genres_raw FROM movies
           WHERE contains(genres_raw, 'Romance')
             AND TRY_CAST(NULLIF(regexp_extract(title, '\\((\\d{{4}})\\)', 1), '') AS INTEGER) >= 1990),
s AS (SELECT r.movie_id, count(*)::BIGINT AS total_cnt, count_if(v.gender = 'F')::BIGINT AS female_cnt,
        round(avg(r.rating), 2) AS avg_rating,
        round(count_if(v.gender = 'F') * 100.0::DOUBLE / count(*), 2) AS female_pct
      FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id
      WHERE r.movie_id IN (SELECT movie_id FROM m) GROUP BY r.movie_id)
SELECT s.movie_id, m.title, m.genres_raw AS genres, total_cnt, female_cnt, avg_rating, female_pct
FROM s JOIN m ON s.movie_id = m.movie_id WHERE female_pct > 60
ORDER BY female_pct DESC, avg_rating DESC, s.movie_id LIMIT 10
"""


def activity_tiers(valid: DataFrame, cuts: tuple[int, int] = (100, 500)) -> DataFrame:
    """Viewers by rating count tier: viewers, mean of rounded user means, mean count."""
    low, high = cuts
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.round(F.avg("rating"), 3).alias("m"))
    tier = (F.when(F.col("n") >= high, F.lit(TIER_HIGH)).when(F.col("n") >= low, F.lit(TIER_MID))
            .otherwise(F.lit(TIER_LOW)))
    return per_user.groupBy(tier.alias("activity_level")).agg(
        F.count(F.lit(1)).alias("user_cnt"),
        F.round(F.avg(F.col("m").cast("decimal(18,3)")), 3).cast("double").alias("avg_rating"),
        F.round(F.avg("n"), 1).alias("avg_rating_count"))


ACTIVITY_TIERS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS n, round(avg(rating), 3) AS m FROM ({VALID_RATINGS_SQL}) GROUP BY user_id)
SELECT CASE WHEN n >= 500 THEN '{TIER_HIGH}' WHEN n >= 100 THEN '{TIER_MID}' ELSE '{TIER_LOW}' END AS activity_level,
  count(*)::BIGINT AS user_cnt, round(avg(m::DECIMAL(18,3)), 3)::DOUBLE AS avg_rating, round(avg(n), 1) AS avg_rating_count
FROM u GROUP BY 1
"""


def enrich_ratings(valid: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Each valid rating with its viewer profile, movie title and a formatted UTC time."""
    return (valid.join(viewers.select("user_id", "gender", "age", "occupation"), "user_id")
            .join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "gender", "age", "occupation", "movie_id", "title", "rating",
                    F.date_format(F.timestamp_seconds("ts"), "yyyy-MM-dd HH:mm:ss").alias("rated_at")))


ENRICH_RATINGS_SQL = f"""
SELECT r.user_id, v.gender, v.age, v.occupation, r.movie_id, m.title, r.rating,
  strftime(make_timestamp(r.ts * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_at
FROM ({VALID_RATINGS_SQL}) r JOIN viewers v ON r.user_id = v.user_id JOIN movies m ON r.movie_id = m.movie_id
"""


def popular_movies(valid: DataFrame, movies: DataFrame, k: int = 500) -> DataFrame:
    """The k most-rated movies; ids missing from the catalogue appear as ``Movie <id>``."""
    per_movie = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cnt"),
                                              F.round(F.avg("rating"), 2).alias("avg_rating"))
    top = top_k(per_movie, [F.desc("cnt"), F.asc("movie_id")], k)
    cat = movies.select("movie_id", "title", split_distinct("genres_raw", r"\|").alias("genres"))
    known = F.col("title").isNotNull()
    return (top.join(cat, "movie_id", "left")
            .select("rank", "movie_id",
                    F.when(known, F.col("title")).otherwise(
                        F.concat(F.lit("Movie "), F.col("movie_id").cast("string"))).alias("title"),
                    F.when(known, F.col("genres")).otherwise(F.array(F.lit("Unknown"))).alias("genres"),
                    "avg_rating", "cnt"))


def rated_catalogue(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Known movies with valid ratings: title, genres, number of ratings and their mean."""
    per_movie = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cnt"),
                                              F.round(F.avg("rating"), 2).alias("avg_rating"))
    return per_movie.join(movies.select("movie_id", "title", split_distinct("genres_raw", r"\|").alias("genres")), "movie_id")


def search_movies(catalogue: DataFrame, q: str = "night", genre: str | None = "Drama",
                  min_rating: float = 0, max_rating: float = 5, min_count: int = 0,
                  sort_by: str = "count", page: int = 1, size: int = 20, titles: DataFrame | None = None) -> DataFrame:
    """Paged search over a :func:`rated_catalogue` by title text, genre and bounds.

    ``titles``, a text index of the titles by movie_id, saves looking at other movies.
    """
    stats = catalogue
    cond = F.col("avg_rating").between(min_rating, max_rating) & (F.col("cnt") >= min_count)
    if q and q.strip():
        cond = cond & F.lower(F.col("title")).contains(q.lower())
        if titles is not None:
            stats = stats.join(containing(titles, q).withColumnRenamed("key", "movie_id"), "movie_id", "left_semi")
    if genre is not None:
        cond = cond & F.array_contains("genres", genre)
    if sort_by == "count":
        order = [F.desc("cnt"), F.desc("avg_rating"), F.asc("movie_id")]
    elif sort_by == "rating":
        order = [F.desc("avg_rating"), F.desc("cnt"), F.asc("movie_id")]
    else:
        raise ValueError("sort_by must be 'count' or 'rating'")
    return paginate(stats.where(cond), order, page, size) \
        .select("movie_id", "title", "avg_rating", "cnt", "total", "pages")


SEARCH_MOVIES_SQL = f"""
WITH s AS (SELECT r.movie_id, m.title, count(*)::BIGINT AS cnt, round(avg(r.rating), 2) AS avg_rating
           FROM ({VALID_RATINGS_SQL}) r JOIN movies m ON r.movie_id = m.movie_id
           WHERE r.movie_id IN (SELECT movie_id FROM ({MOVIE_GENRES_SQL}) WHERE genre = 'Drama')
             AND contains(lower(m.title), 'night')
           GROUP BY r.movie_id, m.title),
f AS (SELECT * FROM s WHERE avg_rating BETWEEN 0 AND 5 AND cnt >= 10)
SELECT movie_id, title, avg_rating, cnt, (SELECT count(*) FROM f)::BIGINT AS total,
  greatest(ceil((SELECT count(*) FROM f) / 20.0), 1)::INTEGER AS pages
FROM f ORDER BY cnt DESC, avg_rating DESC, movie_id LIMIT 20
"""


def title_word_count(movies: DataFrame) -> DataFrame:
    """Occurrences of each space-separated title token, most frequent first."""
    return word_count(movies, "title", " ", "word").orderBy(F.desc("cnt"), F.asc("word"))


TITLE_WORD_COUNT_SQL = """
SELECT w AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(title, ' ')) AS w FROM movies) WHERE w <> '' GROUP BY w
"""


def sample_ratings(valid: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, valid) distinct valid ratings chosen by a seeded hash."""
    return sample_n(valid.select(*RATING_COLS), n, seed)


def common_ratings(valid: DataFrame, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Distinct (movie, rating) pairs rated alike by two viewers."""
    a = valid.where(F.col("user_id") == user_a).select("movie_id", "rating")
    b = valid.where(F.col("user_id") == user_b).select("movie_id", "rating")
    return a.intersect(b)


COMMON_RATINGS_SQL = f"""
SELECT movie_id, rating FROM ({VALID_RATINGS_SQL}) WHERE user_id = 1
INTERSECT SELECT movie_id, rating FROM ({VALID_RATINGS_SQL}) WHERE user_id = 2
"""


#: Buckets that share the movies without a bucket of their own.
SHARED_BUCKETS = 7


def routed_bucket_default(modulus: int = SHARED_BUCKETS) -> Column:
    return F.lit(1) + F.pmod(F.col("movie_id"), F.lit(modulus))


def routed_ratings_export(valid: DataFrame, path: str, routes: dict[int, int] | None = None,
                          files_per_bucket: int = 2) -> DataFrame:
    """Write valid ratings by bucket: hot movies to their own bucket, others by id."""
    routes = {1: 0} if routes is None else routes
    return io.write_routed(valid.select(*RATING_COLS), "movie_id", routes,
                           routed_bucket_default(), path, 1 + SHARED_BUCKETS, files_per_bucket)


ROUTED_RATINGS_EXPORT_SQL = f"""
SELECT user_id, movie_id, rating, ts,
  (CASE WHEN movie_id = 1 THEN 0 ELSE 1 + (movie_id % 7) END)::INTEGER AS bucket
FROM ({VALID_RATINGS_SQL})
"""


# ---------------------------------------------------------------- report

REPORT_RESULTS = ("dataset_summary", "movie_stats", "top_movies", "rating_distribution",
                  "genre_stats", "gender_stats", "age_stats", "cohort_top_movies",
                  "cohort_top_genres", "activity_tiers")


def report_tables(valid: DataFrame, movies: DataFrame, viewers: DataFrame) -> dict[str, DataFrame]:
    """All standard analyses over one shared valid-ratings input."""
    stats = movie_stats(valid, movies)
    return {
        "dataset_summary": dataset_summary(valid, movies, viewers),
        "movie_stats": stats,
        "top_movies": top_movies(stats),
        "rating_distribution": rating_distribution(valid),
        "genre_stats": genre_stats(valid, movies),
        "gender_stats": gender_stats(valid, viewers),
        "age_stats": age_stats(valid, viewers),
        "cohort_top_movies": cohort_top_movies(valid, movies, viewers),
        "cohort_top_genres": cohort_top_genres(valid, movies, viewers),
        "activity_tiers": activity_tiers(valid),
    }


def ratings_report(spark: SparkSession, ratings: DataFrame, movies: DataFrame, viewers: DataFrame,
                   out_path: str, jdbc_url: str | None) -> DataFrame:
    """Compute the standard analyses once and publish them to Parquet and a database.

    Valid ratings are materialised once (a written table, which also cuts
    lineage) and shared by all results.  Returns (result, rows).
    """
    shared = f"{out_path}/_valid_ratings"
    io.write_table(valid_ratings(ratings), shared)
    valid = spark.read.parquet(shared)
    counts = io.publish(report_tables(valid, movies, viewers), path=out_path, url=jdbc_url)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 "result string, rows bigint")


# ---------------------------------------------------------------- jobs on a table folder

def _tables(spark, base, *names):
    return [load(spark, base, n) for n in names]


def _valid(spark, base):
    return valid_ratings(load(spark, base, "ratings"))


def run_ratings_load_validate(spark: SparkSession, base: str) -> DataFrame:
    return load_validate(load(spark, base, "ratings"), output_dir(spark, "ratings_valid"))[0]


def run_ratings_report(spark: SparkSession, base: str) -> DataFrame:
    ratings, movies, viewers = _tables(spark, base, "ratings", "movies", "viewers")
    return ratings_report(spark, ratings, movies, viewers, output_dir(spark, "ratings_report"),
                          database_url(spark, "ratings_report"))


def run_rating_quarantine(spark, base):
    return rating_quarantine(load(spark, base, "ratings"))


def run_dataset_summary(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return dataset_summary(_valid(spark, base), movies, viewers)


def run_movie_stats(spark, base):
    return movie_stats(_valid(spark, base), load(spark, base, "movies"))


def run_top_movies(spark, base):
    return top_movies(run_movie_stats(spark, base))


def run_rating_distribution(spark, base):
    return rating_distribution(_valid(spark, base))


def run_genre_stats(spark, base):
    return genre_stats(_valid(spark, base), load(spark, base, "movies"))


def run_gender_stats(spark, base):
    return gender_stats(_valid(spark, base), load(spark, base, "viewers"))


def run_age_stats(spark, base):
    return age_stats(_valid(spark, base), load(spark, base, "viewers"))


def run_cohort_top_movies(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return cohort_top_movies(_valid(spark, base), movies, viewers)


def run_cohort_top_genres(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return cohort_top_genres(_valid(spark, base), movies, viewers, by="mean")


def run_cohort_top_genres_by_count(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return cohort_top_genres(_valid(spark, base), movies, viewers, by="count")


def run_top_genres_by_occupation(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    result = top_genres_by_group(_valid(spark, base), movies, viewers, "occupation", 3)
    written = io.replace_table(result, "top_genres_by_occupation")
    io.write_jdbc(written, database_url(spark, "top_genres_by_occupation"), "top_genres_by_occupation")
    return written


def run_audience_skew(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return audience_skew(_valid(spark, base), movies, viewers)


def run_activity_tiers(spark, base):
    return activity_tiers(_valid(spark, base))


def run_enrich_ratings(spark, base):
    movies, viewers = _tables(spark, base, "movies", "viewers")
    return enrich_ratings(_valid(spark, base), movies, viewers)


def run_popular_movies(spark, base):
    result = popular_movies(_valid(spark, base), load(spark, base, "movies"))
    path = output_dir(spark, "popular_movies")
    io.write_table(result.coalesce(1), path, "json")
    return spark.read.schema(result.schema).json(path)


def run_search_movies(spark, base):
    movies, files = load(spark, base, "movies"), table_path(base, "movies")
    catalogue = io.derived_table(spark, "rated_catalogue", [files, table_path(base, "ratings")],
                                 lambda: rated_catalogue(_valid(spark, base), movies))
    titles = io.derived_table(spark, "title_index", [files], lambda: text_index(movies, "movie_id", ["title"]))
    return search_movies(catalogue, min_count=10, titles=titles)


def run_prepare_movies(spark, base):
    return prepare_movies(load(spark, base, "movies"))


def run_label_viewers(spark, base):
    return label_viewers(load(spark, base, "viewers"))


def run_title_word_count(spark, base):
    return title_word_count(load(spark, base, "movies"))


def run_sample_ratings(spark, base):
    return sample_ratings(_valid(spark, base))


def run_common_ratings(spark, base):
    return common_ratings(_valid(spark, base))


def run_routed_ratings_export(spark, base):
    path = output_dir(spark, "routed_ratings")
    routed_ratings_export(_valid(spark, base), path)
    return spark.read.parquet(path).select(*RATING_COLS, F.col("bucket").cast("int"))

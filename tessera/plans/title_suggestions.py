"""Suggestions for the movie search box: what a search for each title word finds.

A search finds a word inside longer words too.  As words hold no white space, a
title contains a word just if one of its own words does, so distinct words are
compared instead of titles.  Each word meets only the words that share its rarest
three characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ratings import VALID_RATINGS_SQL, valid_ratings
from tessera.session import cut_lineage
from tessera.sources import io
from tessera.sources.tables import load


def containing_words(words: DataFrame, least_chars: int = 3) -> DataFrame:
    """Pairs (word, inside): each distinct ``word`` of at least ``least_chars`` (three or more) and every word that it is a part of."""
    if least_chars < 3:
        raise ValueError("words of fewer than three characters can't be looked up")
    grams = F.array_distinct(F.regexp_extract_all("word", F.lit("(?s)(?=(...))"), F.lit(1)))
    index = cut_lineage(words.select("word", F.explode(grams).alias("gram")))
    common = index.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = (index.where(F.length("word") >= least_chars).join(common, "gram")
              .groupBy("word").agg(F.min(F.struct("n", "gram"))["gram"].alias("gram")))
    return (rarest.join(index.withColumnRenamed("word", "inside"), "gram")
            .where(F.contains("inside", "word")).select("word", "inside"))


def title_suggestions(movies: DataFrame, ratings: DataFrame, least_chars: int = 3) -> DataFrame:
    """Per title word, the number of movies whose title contains it and the most-rated of these.

    Titles are compared in lower case; movies without a title are never found.
    """
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count("*").alias("ratings"))
    rated = movies.where("title is not null").join(counts, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"))
    held = cut_lineage(rated.select("movie_id", "ratings", F.explode(F.array_distinct(F.split(F.lower("title"), r"\s+"))).alias("inside"))
                       .where("inside <> ''"))
    pairs = containing_words(held.select(F.col("inside").alias("word")).distinct(), least_chars)
    # A title can contain a word in several of its own words.
    found = pairs.join(held, "inside").groupBy("word", "movie_id").agg(F.max("ratings").alias("ratings"))
    best = found.groupBy("word").agg(F.count("*").alias("movies"), F.max(F.struct("ratings", (-F.col("movie_id")).alias("before"))).alias("top"))
    named = best.select("word", "movies", (-F.col("top.before")).alias("movie_id"), F.col("top.ratings").alias("top_ratings"))
    return named.join(movies.select("movie_id", "title"), "movie_id").select(
        "word", "movies", F.col("movie_id").alias("top_movie_id"), F.col("title").alias("top_title"), "top_ratings")


TITLE_SUGGESTIONS_SQL = rf"""
WITH m AS (SELECT movie_id, title, lower(title) AS low, coalesce(n, 0) AS n FROM movies
           LEFT JOIN (SELECT movie_id, count(*) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id) USING (movie_id) WHERE title IS NOT NULL),
w AS (SELECT DISTINCT unnest(regexp_split_to_array(low, '\s+')) AS word FROM m)
SELECT word, count(*) AS movies, first(movie_id ORDER BY n DESC, movie_id) AS top_movie_id, first(title ORDER BY n DESC, movie_id) AS top_title,
  max(n) AS top_ratings
FROM w JOIN m ON contains(low, word) WHERE length(word) >= 3 GROUP BY word
"""


def run_title_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return io.replace_table(title_suggestions(load(spark, base, "movies"), load(spark, base, "ratings")), "title_suggestions")

"""The nightly job of the learning platform: every dashboard, feature and recommendation table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import learning as L
from tessera.session import cut_lineage, database_url, output_dir
from tessera.sources import io
from tessera.sources.tables import load


def report_tables(learners: DataFrame, subjects: DataFrame, study: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    """All published results by name."""
    features = cut_lineage(L.behavior_features(learners, study, ratings))
    return {
        "platform_overview": L.platform_overview(learners, subjects, study, ratings),
        "status_breakdown": L.status_breakdown(learners, subjects),
        "subject_activity": L.subject_activity(subjects, study),
        "top_learners": L.top_learners(learners, study),
        "subject_heat": L.subject_heat(subjects, study),
        "subject_rating_ranking": L.subject_rating_ranking(ratings, subjects),
        "weighted_recommendations": L.weighted_recommendations(ratings, subjects),
        "subject_scorecard": L.subject_scorecard(subjects, study, ratings),
        "popular_subjects": L.popular_subjects(subjects, study, ratings),
        "behavior_features": features,
        "recency_features": L.recency_features(learners, study, ratings),
        "segment_by_activity": L.segment_by_activity(features),
        "segment_by_rating": L.segment_by_rating(ratings),
        "segment_by_volume": L.segment_by_volume(learners, study),
        "rating_bands": L.rating_bands(ratings),
        "daily_trend": L.daily_trend(study),
        "duration_stats": L.duration_stats(study),
        "learner_recommendations": L.learner_recommendations(learners, study, ratings, subjects),
    }


def learning_report(learners: DataFrame, subjects: DataFrame, study: DataFrame, ratings: DataFrame, url: str) -> DataFrame:
    """Publish all results as tables and to the database at ``url``; returns their names and numbers of rows.

    The sources are read once, into checkpoints, so all results describe the same
    state of them.  New contents become current only after every result has been
    written, so a run that fails leaves the tables of the run before.
    """
    spark = study.sparkSession
    learners, subjects, ratings = map(cut_lineage, (learners, subjects, ratings))
    results = report_tables(learners, subjects, cut_lineage(L.study_rows(study)), ratings)
    paths = {name: io.write_table(result, output_dir(spark, name)) for name, result in results.items()}
    counts = []
    for name, path in paths.items():
        written = io.make_current(spark, name, path)
        io.write_jdbc(written, url, name)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "result string, rows long")


def run_learning_report(spark: SparkSession, base: str) -> DataFrame:
    tables = (load(spark, base, name) for name in ("learners", "subjects", "study_records", "subject_ratings"))
    return learning_report(*tables, database_url(spark, "learning_report"))

"""Physical-plan checks: pushdown, pruning, partial aggregation and top-k shapes."""

from __future__ import annotations

import pytest

from tessera.plans import learning, market, postings, ratings
from tessera.sources.tables import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL_JOBS = [ratings.run_movie_stats, ratings.run_genre_stats, ratings.run_gender_stats,
                   ratings.run_top_genres_by_occupation, ratings.run_activity_tiers, learning.run_subject_activity,
                   learning.run_behavior_features, market.run_daily_bars, market.run_market_breadth,
                   postings.run_posting_kpis]


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, small, job):
    p = plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in p


def test_filters_and_pruning_reach_the_scan(spark, small):
    p = plan(ratings.valid_ratings(load(spark, small, "ratings")))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), IsNotNull(ts)" in p
    p = plan(market.daily_bars(load(spark, small, "market_ticks")))
    assert "In(kind, [index,stock])" in p
    assert "change_pct" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_aggregates_are_partial_before_shuffle(spark, small):
    p = plan(ratings.run_genre_stats(spark, small))
    assert "partial_sum" in p and "partial_count" in p


def test_top_k_shapes(spark, small):
    assert "TakeOrderedAndProject" in plan(ratings.run_sample_ratings(spark, small))
    p = plan(ratings.top_genres_by_group(ratings._valid(spark, small), load(spark, small, "movies"),
                                         load(spark, small, "viewers")))
    assert "WindowGroupLimit" in p


def test_salary_parse_stays_out_of_filters(spark, small):
    from tessera.plans import postings as P
    p = plan(P.clean_postings(load(spark, small, "job_cards")))
    for line in p.split("\n"):
        if "Filter" in line or "DataFilters" in line:
            assert "RLIKE" not in line and "regexp" not in line, line


def test_cleaning_steps_are_counted(spark, odd):
    from pyspark.sql import functions as F
    from tessera.plans import postings as P
    cards = load(spark, odd, "job_cards")
    obs = []
    rows = P.clean_postings(cards, obs).count()
    got = {k: v for o in obs for k, v in o.get.items()}
    assert got["list_cards"] == cards.where(F.col("source") == "list").count()
    assert got["list_cards"] >= got["salary_parsed"] >= got["salary_in_range"] >= got["deduplicated"] == rows


def test_credit_features_are_one_projection(spark, small):
    from tessera.plans import credit
    p = plan(credit.credit_feature_build(load(spark, small, "credit_accounts"))[0])
    assert "SortMergeJoin" not in p and "hashpartitioning" not in p


def test_recommendations_do_not_rescan_sources(spark, small):
    df = learning.learner_recommendations(*[load(spark, small, n) for n in
                                            ("learners", "study_records", "subject_ratings", "subjects")])
    assert plan(df).count("FileScan") <= 2

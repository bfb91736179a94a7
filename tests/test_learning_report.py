from __future__ import annotations

from oracle import assert_same
from tessera.plans import learning
from tessera.plans.learning_report import learning_report
from tessera.session import database_url
from tessera.sources import io
from tessera.sources.tables import load


def test_every_result_is_published(spark, odd):
    url = database_url(spark, "learning_report")
    tables = [load(spark, odd, name) for name in ("learners", "subjects", "study_records", "subject_ratings")]
    rows = {row.result: row.rows for row in learning_report(*tables, url).collect()}
    assert len(rows) == 18
    for name, n in rows.items():
        written = io.current_table(spark, name)
        assert written.count() == n == io.read_jdbc(spark, url, name).count()
        if sql := getattr(learning, f"{name.upper()}_SQL", None):
            assert_same(written, odd, sql)


def test_results_without_rows_are_published(spark, odd):
    url = database_url(spark, "learning_report")
    tables = [load(spark, odd, name).limit(0) for name in ("learners", "subjects", "study_records", "subject_ratings")]
    rows = {row.result: row.rows for row in learning_report(*tables, url).collect()}
    assert len(rows) == 18 and rows["top_learners"] == 0 and io.read_jdbc(spark, url, "top_learners").count() == 0

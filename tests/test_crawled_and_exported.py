"""Postings from stored pages, posting history, learner documents, similar movies and replaced tables."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pytest

from oracle import duck_rows
from tessera.plans import learner_exports as LE
from tessera.sources import io
from tessera.sources.tables import load


def _listing(title: str, salary: str, area: str, company: str = "甲公司") -> str:
    return (f'<div class="joblist-item"><span class="jname">{title}</span><span class="sal">{salary}</span><span class="area">{area}</span>'
            f'<p class="tags"><span>3-5年</span><span>本科</span></p><a class="cname">{company}</a><p class="com-info">互联网民营50-150人</p></div>')


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_learner_documents_hold_everything(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = LE.run_learner_documents(spark, base).collect()
    _, learners = duck_rows(base, "SELECT id, username, real_name, user_type FROM learners")
    _, study = duck_rows(base, """SELECT creator, id, title, subject_id, subject_name, strftime(create_time, '%Y-%m-%d %H:%M:%S'), duration
        FROM study_records WHERE creator IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id) = 1 ORDER BY id""")
    _, ratings = duck_rows(base, "SELECT user_id, subject_id, rating FROM subject_ratings ORDER BY subject_id NULLS FIRST, rating NULLS FIRST")
    assert len(found) == len(learners)
    documents = {row.id: row for row in found}
    for person in learners:
        row, doc = documents[person[0]], json.loads(documents[person[0]].doc)
        assert tuple(doc[key] for key in ("id", "username", "real_name", "user_type")) == person
        assert [tuple(record.values()) for record in doc["records"]] == [record[1:] for record in study if record[0] == person[1]]
        assert [tuple(rating.values()) for rating in doc["ratings"]] == [rating[1:] for rating in ratings if rating[0] == person[0]]
        assert (row.records, row.ratings) == (len(doc["records"]), len(doc["ratings"]))


def test_replaced_table_shows_its_newest_version(spark):
    first = io.replace_table(spark.range(3), "replaced-test")
    io.replace_table(spark.range(5), "replaced-test")
    assert io.current_table(spark, "replaced-test").count() == 5
    assert first.count() == 3  # what a reader already holds stays readable

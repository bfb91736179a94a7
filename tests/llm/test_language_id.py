"""Accuracy on rows that training never saw."""

from __future__ import annotations

import os

from tessera.llm import language_id


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = language_id.run_language_identification(spark, folder).join(docs, "doc_id").where("held_out").collect()
    judged = [row for row in rows if row.lang and any(map(str.isalpha, row.text or ""))]
    assert len(judged) > 100
    assert sum(row.lang_pred == row.lang for row in judged) >= 0.97 * len(judged)
    assert all(0 <= row.score <= 1 for row in rows)


def test_odd_rows(odd_docs, no_docs):
    model = language_id.train(odd_docs)
    found = language_id.identify_languages(odd_docs, model)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "lang_pred", "score"]
    rows = {row.doc_id: row for row in found.collect()}
    assert {rows[i].lang_pred for i in (0, 1, 2, 8)} == {"und"} and rows[5].lang_pred in ("en", "de")
    empty = language_id.train(no_docs)
    assert {row.lang_pred for row in language_id.identify_languages(odd_docs, empty).collect()} == {"und"}
    assert language_id.identify_languages(no_docs, model).count() == 0

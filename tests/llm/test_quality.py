"""Held-out accuracy, the gradient, and odd rows."""

from __future__ import annotations

import os

import numpy as np

from tessera.llm import quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.run_quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(good) > 300 and len(bad) > 50
    better = (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean()
    assert better > 0.95
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.75


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, counts, labels = rng.random((7, quality.FEATURES)), np.array([1, 4, 2]), np.array([0.0, 1.0, 1.0])
    model = quality.AttentionModel.fresh(5, 3, 1)
    loss = lambda: -np.mean(np.log(np.where(labels > 0, s := model.forward(x, counts)["score"], 1 - s)))
    for name, slope in model.gradients(x, counts, labels).items():
        flat, at = model.weights[name].reshape(-1), int(np.abs(slope).argmax())
        flat[at] += 1e-5
        above = loss()
        flat[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope.reshape(-1)[at]) < 1e-6, name
        flat[at] += 1e-5


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (3, 1), (6, 0), (None, 1), (99, 0), (4, None)], "doc_id long, quality int")
    model = quality.train(odd_docs, labels)
    scored = quality.score_quality(odd_docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
    rows = scored.collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    untrained = quality.train(no_docs, labels)
    assert quality.score_quality(no_docs, untrained).count() == 0

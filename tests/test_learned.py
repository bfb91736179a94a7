"""Learned and order-dependent jobs, checked by their laws or against NumPy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import credit as C
from tessera.plans import evaluation as V
from tessera.plans import learning as L
from tessera.plans import posting_models as PM
from tessera.plans import postings as P
from tessera.plans import ratings as R
from tessera.sources.tables import load


def test_stratified_split_exact_counts_and_stable(spark, small):
    raw = load(spark, small, "credit_accounts")
    split = C.stratified_split(raw)
    counts = {(r[C.LABEL], r["split"]): r["count"] for r in
              split.join(raw.select("id", C.LABEL), "id").groupBy(C.LABEL, "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert counts.get((label, "test"), 0) == math.floor(0.2 * n + 0.5)
    again = C.stratified_split(raw.repartition(5))
    assert sorted(split.collect()) == sorted(again.collect())


def test_pca_variance_matches_numpy(spark, small):
    feats, _ = C.credit_feature_build(load(spark, small, "credit_accounts"))
    got = C.pca_variance(feats, k=10).orderBy("component").collect()
    x = feats.select(*C.feature_names()).toPandas().to_numpy(float)
    ev = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    share = ev / ev.sum()
    for r in got:
        assert math.isclose(r["explained"], share[r["component"] - 1], rel_tol=1e-6, abs_tol=1e-9)
    assert got[-1]["cumulative"] <= 1 + 1e-9


def test_salary_regression_is_least_squares(spark, small):
    postings = P.clean_postings(load(spark, small, "job_cards")).cache()
    out, model, codes = PM.salary_regression(postings)
    rows = {r["name"]: r["value"] for r in out.collect()}
    assert math.isclose(rows["rmse"], math.sqrt(rows["mse"]), rel_tol=1e-9)
    data = PM.hash_split(PM.blank_as_unknown(postings, PM.SALARY_FEATURES)).where("split = 'train'")
    pdf = PM.apply_codes(data, codes, PM.SALARY_FEATURES).withColumn(
        "mid", (F.col("salary_lower") + F.col("salary_high")) / 2).toPandas()
    a = np.column_stack([pdf[f"{c}_code"].to_numpy(float) for c in PM.SALARY_FEATURES] + [np.ones(len(pdf))])
    sol, *_ = np.linalg.lstsq(a, pdf["mid"].to_numpy(float), rcond=None)
    for c, v in zip(PM.SALARY_FEATURES, sol):
        assert math.isclose(rows[c], v, rel_tol=1e-5, abs_tol=1e-6)


def test_city_classifier_laws(spark, small):
    postings = P.clean_postings(load(spark, small, "job_cards")).cache()
    metrics, model, codes = PM.city_classifier(postings)
    rows = metrics.collect()
    acc = [r for r in rows if r["city"] == "__accuracy__"][0]
    per = [r for r in rows if r["city"] != "__accuracy__"]
    assert sum(r["support"] for r in per) == acc["support"]
    scored = PM.score_city(model, codes, postings).collect()
    for r in scored:
        pcts = [t["pct"] for t in r["top3"]]
        assert r["top3"][0]["city"] == r["predicted"]
        assert pcts == sorted(pcts, reverse=True) and sum(pcts) <= 100.0 + 1e-6


def test_kmeans_laws(spark, small):
    feats = L.behavior_features(*[load(spark, small, n) for n in ("learners", "study_records", "subject_ratings")])
    out = L.learner_kmeans_segments(feats).collect()
    assert len({r["user_id"] for r in out}) == len(out) == feats.count()
    assert len({r["cluster"] for r in out}) <= 4
    z = L.standardize(feats.select("user_id", *[F.col(c).cast("double") for c in L.BEHAVIOR_COLS]),
                      L.BEHAVIOR_COLS).toPandas().set_index("user_id")
    assign = {r["user_id"]: r["cluster"] for r in out}
    centres = {c: z.loc[[u for u, k in assign.items() if k == c]].mean().to_numpy() for c in set(assign.values())}
    for r in out:
        d = {c: float(np.sqrt(((z.loc[r["user_id"]].to_numpy() - m) ** 2).sum())) for c, m in centres.items()}
        assert math.isclose(r["distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


def test_forests_grow_from_few_partitions(spark):
    train = spark.range(0, 1000, 1, 64)
    few = PM._in_few_parts(train)
    assert few.rdd.getNumPartitions() <= max(PM.FOREST_PARTS, spark.sparkContext.defaultParallelism)
    assert sorted(row["id"] for row in few.collect()) == list(range(1000))


def test_factor_recommendations_laws(spark, small):
    ratings = load(spark, small, "subject_ratings")
    subjects = load(spark, small, "subjects")
    out = L.subject_factor_recommendations(ratings, subjects).collect()
    rated = {(r["user_id"], r["subject_id"]) for r in L.known_ratings(ratings, subjects).collect()}
    per = {}
    for r in out:
        assert (r["user_id"], r["subject_id"]) not in rated
        per.setdefault(r["user_id"], []).append((r["rank"], r["predicted"]))
    for rows in per.values():
        assert len(rows) <= 5
        preds = [p for _, p in sorted(rows)]
        assert preds == sorted(preds, reverse=True)


def test_factor_recommendations_fill_every_list(spark):
    # One user rated nearly everything, others one or a few subjects.
    rows = [(1, s, s % 5 + 1) for s in range(1, 38)] + [(u, s, (u + s) % 5 + 1) for u in range(2, 12) for s in range(1, u)]
    ratings = spark.createDataFrame(rows, "user_id long, subject_id long, rating int")
    subjects = spark.createDataFrame([(s, f"s{s}", "x", "active") for s in range(1, 41)], "id long, name string, creator string, status string")
    found = L.subject_factor_recommendations(ratings, subjects).groupBy("user_id").count().collect()
    # Subjects 38 to 40 have no rating and so no factors.
    assert {row["user_id"]: row["count"] for row in found} == {u: 5 for u in range(2, 12)}


def test_factor_recommendations_take_ids_of_any_size(spark):
    shift = 2 ** 40
    rows = [(shift * u, shift + s, (u + s) % 5 + 1) for u in range(1, 9) for s in range(u)]
    ratings = spark.createDataFrame(rows, "user_id long, subject_id long, rating int")
    subjects = spark.createDataFrame([(shift + s, f"s{s}") for s in range(12)], "id long, name string")
    found = L.subject_factor_recommendations(ratings, subjects, k=2).collect()
    assert {row["user_id"] for row in found} == {shift * u for u in range(1, 8)}
    assert not {(row["user_id"], row["subject_id"]) for row in found} & {row[:2] for row in rows}
    assert {row["subject_id"] for row in found} <= {shift + s for s in range(8)}


def test_sample_ratings_exact_and_valid(spark, odd):
    valid = R.valid_ratings(load(spark, odd, "ratings"))
    s = R.sample_ratings(valid, 1000, 42)
    assert s.count() == min(1000, valid.count())
    assert s.subtract(valid).count() == 0 and s.distinct().count() == s.count()


def test_load_validate_accounts_for_every_row(spark, odd, tmp_path):
    raw = load(spark, odd, "ratings")
    valid, counts = R.load_validate(raw, str(tmp_path / "v"))
    assert counts["kept"] + counts["rejected"] + counts["repeated"] == counts["input"] == raw.count()
    quarantine = spark.read.parquet(str(tmp_path / "v" / "quarantine"))
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {
        "null_field", "rating_out_of_range"}
    again, counts2 = R.load_validate(raw, str(tmp_path / "v"))
    assert counts2 == counts


def test_embedding_head_laws(spark, small):
    emb = load(spark, small, "embeddings")
    metrics, model = V.embedding_head_training(emb)
    m = {r["metric"]: r["value"] for r in metrics.collect()}
    n = emb.where("embedding IS NOT NULL AND label IS NOT NULL").count()
    assert m["train_rows"] + m["test_rows"] == n
    assert 0 <= m["accuracy"] <= 1 and 0 <= m["macro_f1"] <= 1
    scored = V.score_head(model, emb).collect()
    assert all(r["correct"] == (r["true_label"] == r["pred_label"]) and r["confidence"] <= 1 for r in scored)


def test_top_k_classes_probabilities(spark, small):
    out = V.top_k_classes(load(spark, small, "embeddings")).collect()
    per = {}
    for r in out:
        per.setdefault(r["vec_id"], []).append((r["rank"], r["probability"]))
    for rows in per.values():
        probs = [p for _, p in sorted(rows)]
        assert len(probs) == 5 and probs == sorted(probs, reverse=True) and sum(probs) <= 1 + 1e-9


def test_defaults_of_one_name_are_listed_once(spark):
    # Made-up catalogue: two well-rated subjects share a name, and nobody is left to pick for.
    from tessera.plans import learning as L
    subjects = spark.createDataFrame([(1, "A", "x", "active"), (2, "A", "x", "active"), (3, "B", "x", "active")], "id long, name string, creator string, status string")
    ratings = spark.createDataFrame([(9, 1, 5.0), (9, 2, 4.5), (9, 3, 4.0)], "user_id long, subject_id long, rating double")
    learners = spark.createDataFrame([(9, "u", "U", "student")], "id long, username string, real_name string, user_type string")
    study = spark.createDataFrame([(i, "t", i, "n", None, "u", None, 0, 1) for i in (1, 2, 3)],
                                  "id long, title string, subject_id long, subject_name string, summary string, creator string, create_time timestamp, download_count int, duration int")
    rows = L.learner_recommendations(learners, study, ratings, subjects).collect()
    assert sorted((r["rank"], r["subject_id"], r["source"]) for r in rows) == [(1, 1, "default"), (2, 3, "default")]


def test_saved_posting_models_are_not_trained_again(spark, small, tmp_path):
    from pyspark.ml.regression import LinearRegressionModel
    postings = P.clean_postings(load(spark, small, "job_cards"))
    fits = []

    def train():
        fits.append(PM.salary_regression(postings, str(tmp_path))[1])

    for _ in range(2):
        model, codes = PM.saved_model(spark, LinearRegressionModel, str(tmp_path), train)
        assert model.intercept == fits[0].intercept and set(codes) == set(PM.SALARY_FEATURES)
    assert len(fits) == 1

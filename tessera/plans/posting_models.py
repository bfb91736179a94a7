"""Models on the cleaned postings: city classifier, salary and intensity regressors.

Categorical attributes are coded by the sorted order of their values (blank
read as the unknown label); a value unseen when scoring gets code 0.  The
code tables are the only state gathered on the driver (one sorted list of
distinct values per attribute, as a string indexer does), and they are saved
with each model.  Splits are seeded hashes of the posting id, so they do not
depend on partitioning.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import blank_to
from tessera.operators.relational import attach_scalars
from tessera.plans import postings as P
from tessera.plans.credit import regression_metrics
from tessera.session import model_home
from tessera.sources.tables import load

UNKNOWN = P.UNKNOWN
CITY_FEATURES = ("com_type", "com_size", "work_year", "education")
SALARY_FEATURES = ("city", "com_type", "com_size", "work_year", "education")
COMBO_FEATURES = ("city", "com_type", "com_size")
SEED = 42
#: Partitions of training rows that a forest may always have.
FOREST_PARTS = 16


# ---------------------------------------------------------------- coding

def blank_as_unknown(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(c, blank_to(c, UNKNOWN))
    return out


def fit_codes(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct values per column (the code of a value is its position)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols]))
                     .alias("x")).select("x.*").distinct()
    codes: dict[str, list[str]] = {c: [] for c in cols}
    for row in long.collect():
        codes[row["c"]].append(row["v"])
    return {c: sorted(v for v in vals if v is not None) for c, vals in codes.items()}


def code_of(col: str, values: Sequence[str]) -> Column:
    """Position of the value in ``values``; 0 for a value not seen when fitting."""
    mapping = F.create_map(*[F.lit(x) for i, v in enumerate(values) for x in (v, i)]) if values else None
    if mapping is None:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(mapping, F.col(col)), F.lit(0)).cast("double")


def apply_codes(df: DataFrame, codes: dict[str, list[str]], cols: Sequence[str], suffix: str = "_code"
                ) -> DataFrame:
    return df.select("*", *[code_of(c, codes[c]).alias(f"{c}{suffix}") for c in cols])


def hash_split(df: DataFrame, key: str = "id", test_size: float = 0.25, seed: int = SEED) -> DataFrame:
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return df.withColumn("split", F.when(h < int(round(test_size * 10000)), "test").otherwise("train"))


def _assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def _save_json(path: str, payload: dict) -> None:
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(payload, ensure_ascii=False),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def _mid() -> Column:
    return (F.col("salary_lower") + F.col("salary_high")) / F.lit(2.0)


# ---------------------------------------------------------------- city classifier

def city_classifier(postings: DataFrame, path: str | None = None, max_depth: int = 6, min_leaf: int = 3):
    """Decision tree for city from coded company type, size, experience and degree.

    Returns (per-city hold-out metrics, model, codes).
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    data = blank_as_unknown(postings, (*CITY_FEATURES, "city"))
    data = hash_split(data).cache()
    train = data.where(F.col("split") == "train")
    codes = fit_codes(train, (*CITY_FEATURES, "city"))
    feats = [f"{c}_code" for c in CITY_FEATURES]
    enc = lambda d: _assemble(apply_codes(d, codes, (*CITY_FEATURES, "city")), feats)
    bins = max(32, max(len(codes[c]) for c in CITY_FEATURES) + 1)
    model = DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=bins, seed=SEED,
                                   labelCol="city_code", featuresCol="features").fit(enc(train))
    if path:
        model.write().overwrite().save(f"{path}/model")
        _save_json(f"{path}/codes", codes)
    test = data.where(F.col("split") == "test")
    scored = score_city(model, codes, test)
    metrics = class_report(scored, "city", "predicted")
    if path:
        metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    return metrics, model, codes


def score_city(model, codes: dict[str, list[str]], postings: DataFrame, k: int = 3) -> DataFrame:
    """Predicted city and the top k cities with probabilities in percent.

    The prediction is the first of the top list, ordered by probability then
    city name, so ties resolve the same way in both.
    """
    from pyspark.ml.functions import vector_to_array
    data = blank_as_unknown(postings, CITY_FEATURES)
    feats = [f"{c}_code" for c in CITY_FEATURES]
    scored = model.transform(_assemble(apply_codes(data, codes, CITY_FEATURES), feats))
    cities = F.array(*[F.lit(c) for c in codes["city"]])
    probs = F.transform(vector_to_array("probability"), lambda p, i: F.struct(
        (-p).alias("k"), F.element_at(cities, i + 1).alias("city"), p.alias("p")))
    top = F.slice(F.sort_array(probs), 1, k)
    return scored.select(*postings.columns, F.transform(top, lambda s: F.struct(
        s["city"].alias("city"), F.round(s["p"] * 100, 2).alias("pct"))).alias("top3")) \
        .withColumn("predicted", F.col("top3")[0]["city"])


def class_report(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """Per class precision, recall, F1 and support, plus an ``__accuracy__`` row."""
    tp = scored.groupBy(F.col(label).alias("c")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col(label) == F.col(pred)).alias("tp"))
    pr = scored.groupBy(F.col(pred).alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    z = lambda e: F.coalesce(e, F.lit(0.0))
    per = tp.join(pr, "c", "left").fillna({"predicted": 0})
    per = per.withColumn("precision", z(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")))) \
        .withColumn("recall", z(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double"))))
    per = per.withColumn("f1", z(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                              F.col("precision") + F.col("recall"))))
    rows = per.select(F.col("c").alias(label), "precision", "recall", "f1", "support")
    acc = scored.agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("a"),
                     F.count(F.lit(1)).alias("n"))
    acc_row = acc.select(F.lit("__accuracy__").alias(label), F.col("a").alias("precision"),
                         F.col("a").alias("recall"), F.col("a").alias("f1"), F.col("n").alias("support"))
    return rows.unionByName(acc_row)


# ---------------------------------------------------------------- salary regression

def salary_regression(postings: DataFrame, path: str | None = None):
    """Least squares of mid salary on coded attributes; coefficients and hold-out metrics."""
    from pyspark.ml.regression import LinearRegression
    data = hash_split(blank_as_unknown(postings, SALARY_FEATURES)).withColumn("mid", _mid()).cache()
    train = data.where(F.col("split") == "train")
    codes = fit_codes(train, SALARY_FEATURES)
    feats = [f"{c}_code" for c in SALARY_FEATURES]
    enc = lambda d: _assemble(apply_codes(d, codes, SALARY_FEATURES), feats)
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True, labelCol="mid", featuresCol="features").fit(enc(train))
    if path:
        model.write().overwrite().save(f"{path}/model")
        _save_json(f"{path}/codes", codes)
    test = model.transform(enc(data.where(F.col("split") == "test")))
    m = regression_metrics(test, "mid", "prediction").first()
    spark = postings.sparkSession
    rows = [(c, float(v)) for c, v in zip(SALARY_FEATURES, model.coefficients.toArray())]
    rows += [("intercept", float(model.intercept))]
    rows += [(k, None if m[k] is None else float(m[k])) for k in ("r2", "mse", "rmse", "mae")]
    out = spark.createDataFrame(rows, "name string, value double")
    if path:
        out.write.mode("overwrite").parquet(f"{path}/metrics")
    return out, model, codes


# ---------------------------------------------------------------- forests

def _in_few_parts(train: DataFrame) -> DataFrame:
    """``train`` in no more partitions than the cluster runs tasks, or ``FOREST_PARTS`` if that is more.

    Growing a level of a forest shuffles the histograms of all its nodes once for each partition,
    so their volume shouldn't follow the number of rows.
    """
    most = max(FOREST_PARTS, train.sparkSession.sparkContext.defaultParallelism)
    # Bootstrap samples depend on the order of partitions, which coalescing may change.
    return train.coalesce(most) if train.rdd.getNumPartitions() > most else train


def _forest(train: DataFrame, label: str, trees: int, depth: int):
    from pyspark.ml.regression import RandomForestRegressor
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, minInstancesPerNode=2,
                                 featureSubsetStrategy="all", seed=SEED, labelCol=label,
                                 featuresCol="features", maxBins=64).fit(_in_few_parts(train))


def forest_models(postings: DataFrame, path: str | None = None, intensity_trees: int = 150,
                  salary_trees: int = 200):
    """Random-forest regressors for combination intensity and for salary.

    Returns (model, metric, value) rows and the two fitted models with codes.
    """
    spark = postings.sparkSession
    rows = []
    combos = P.combo_intensity(postings).withColumn(
        "id", F.xxhash64(*[F.col(c) for c in COMBO_FEATURES]))
    combos = hash_split(combos).withColumn("intensity", F.col("intensity").cast("double")).cache()
    ctrain = combos.where(F.col("split") == "train")
    ccodes = fit_codes(ctrain, COMBO_FEATURES)
    cfeats = [f"{c}_code" for c in COMBO_FEATURES]
    cenc = lambda d: _assemble(apply_codes(d, ccodes, COMBO_FEATURES), cfeats)
    imodel = _forest(cenc(ctrain), "intensity", intensity_trees, 8)
    lim = ctrain.agg(F.min("intensity").alias("lo"), F.max("intensity").alias("hi")).first()
    m = regression_metrics(imodel.transform(cenc(combos.where(F.col("split") == "test"))),
                           "intensity", "prediction").first()
    rows += [("intensity", k, None if m[k] is None else float(m[k])) for k in ("r2", "mse", "rmse", "mae")]
    rows += [("intensity", "label_min", float(lim["lo"])), ("intensity", "label_max", float(lim["hi"]))]

    data = hash_split(blank_as_unknown(postings, SALARY_FEATURES)).withColumn("mid", _mid()).cache()
    strain = data.where(F.col("split") == "train")
    scodes = fit_codes(strain, SALARY_FEATURES)
    sfeats = [f"{c}_code" for c in SALARY_FEATURES]
    senc = lambda d: _assemble(apply_codes(d, scodes, SALARY_FEATURES), sfeats)
    smodel = _forest(senc(strain), "mid", salary_trees, 10)
    m = regression_metrics(smodel.transform(senc(data.where(F.col("split") == "test"))), "mid", "prediction").first()
    rows += [("salary", k, None if m[k] is None else float(m[k])) for k in ("r2", "mse", "rmse", "mae")]
    out = spark.createDataFrame(rows, "model string, metric string, value double")
    if path:
        imodel.write().overwrite().save(f"{path}/intensity/model")
        _save_json(f"{path}/intensity/codes", {**ccodes, "_label_min": lim["lo"], "_label_max": lim["hi"]})
        smodel.write().overwrite().save(f"{path}/salary/model")
        _save_json(f"{path}/salary/codes", scodes)
        out.write.mode("overwrite").parquet(f"{path}/metrics")
    return out, (imodel, ccodes), (smodel, scodes)


def predict_salary(postings: DataFrame, linear, linear_codes, forest, forest_codes) -> DataFrame:
    """Linear and forest salary predictions side by side, each with a +/- 5K range."""
    data = blank_as_unknown(postings, SALARY_FEATURES)
    feats = [f"{c}_code" for c in SALARY_FEATURES]
    lin = linear.transform(_assemble(apply_codes(data, linear_codes, SALARY_FEATURES), feats)) \
        .select("id", F.round("prediction", 1).alias("linear"))
    fst = forest.transform(_assemble(apply_codes(data, forest_codes, SALARY_FEATURES), feats)) \
        .select("id", F.round("prediction", 1).alias("forest"))
    both = lin.join(fst, "id")
    rng = lambda c: [F.greatest(F.lit(0), F.floor(F.col(c) - 5).cast("int")).alias(f"{c}_low"),
                     F.floor(F.col(c) + 5).cast("int").alias(f"{c}_high")]
    return both.select("id", "linear", *rng("linear"), "forest", *rng("forest"))


# ---------------------------------------------------------------- jobs on a table folder

def _postings(spark, base):
    return P.clean_postings(load(spark, base, "job_cards"))


def saved_model(spark: SparkSession, kind: type, path: str, train: Callable[[], object]):
    """The model of class ``kind`` and its codes from ``path``; ``train`` has to save them there if they are missing.

    Codes are written after their model, so they tell that both are complete.
    """
    try:
        codes = _load_json(spark, f"{path}/codes")
    except AnalysisException:
        train()
        codes = _load_json(spark, f"{path}/codes")
    return kind.load(f"{path}/model"), codes


def run_posting_city_classifier(spark, base):
    return city_classifier(_postings(spark, base), model_home(spark, "city_classifier", base))[0]


def run_posting_salary_regression(spark, base):
    return salary_regression(_postings(spark, base), model_home(spark, "salary_regression", base))[0]


def run_posting_forest_models(spark, base):
    return forest_models(_postings(spark, base), model_home(spark, "posting_forests", base))[0]


def run_predict_salary(spark, base):
    from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
    linear = saved_model(spark, LinearRegressionModel, model_home(spark, "salary_regression", base),
                         lambda: run_posting_salary_regression(spark, base))
    forest = saved_model(spark, RandomForestRegressionModel, f"{model_home(spark, 'posting_forests', base)}/salary",
                         lambda: run_posting_forest_models(spark, base))
    return predict_salary(_postings(spark, base), *linear, *forest)


def run_predict_city_classes(spark, base):
    from pyspark.ml.classification import DecisionTreeClassificationModel
    model, codes = saved_model(spark, DecisionTreeClassificationModel, model_home(spark, "city_classifier", base),
                               lambda: run_posting_city_classifier(spark, base))
    return score_city(model, codes, _postings(spark, base)).select("id", "predicted", "top3")

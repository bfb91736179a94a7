"""Evaluation of classifier predictions and embedding heads.

Inputs: ``predictions`` (one scored item: path, true and predicted label and
name, confidence) and ``embeddings`` (vector per item with a label).  None of
these jobs decodes an image; they work on prediction tables and precomputed
embeddings from any classifier.

Per-class tables are small (one row per declared class) and are built from a
single aggregation of the confusion counts, so every metric comes from one
pass over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import attach_scalars, top_k
from tessera.session import model_home, output_dir
from tessera.sources import io
from tessera.sources.tables import load

N_CLASSES = 102


def confusion_matrix(preds: DataFrame) -> DataFrame:
    return preds.groupBy("true_label", "pred_label").agg(F.count(F.lit(1)).alias("cnt"))


CONFUSION_MATRIX_SQL = "SELECT true_label, pred_label, count(*)::BIGINT AS cnt FROM predictions GROUP BY 1, 2"


def _class_counts(preds: DataFrame, n_classes: int) -> DataFrame:
    """support, predicted, tp and a name for every declared class 0..n-1."""
    spark = preds.sparkSession
    as_true = preds.groupBy(F.col("true_label").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("pred_label") == F.col("true_label")).alias("tp"),
        F.min("true_name").alias("_tn"))
    as_pred = preds.groupBy(F.col("pred_label").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted"), F.min("pred_name").alias("_pn"))
    classes = spark.range(n_classes).select(F.col("id").cast("int").alias("label"))
    out = classes.join(as_true, "label", "left").join(as_pred, "label", "left")
    return out.select("label", F.coalesce("_tn", "_pn").alias("name"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("support", "predicted", "tp")])


def _rates(df: DataFrame) -> DataFrame:
    z = lambda e: F.coalesce(e, F.lit(0.0))
    p = z(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")))
    r = z(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")))
    out = df.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn("f1", z(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                               F.col("precision") + F.col("recall"))))


def per_class_metrics(preds: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Precision, recall and F1 for every declared class (0 when undefined)."""
    m = _rates(_class_counts(preds, n_classes))
    return m.select("label", "name", "support", "predicted", "tp",
                    *[F.round(c, 4).alias(c) for c in ("precision", "recall", "f1")])


_CLASS_SQL = f"""
WITH c AS (SELECT range::INTEGER AS label FROM range(0, {N_CLASSES})),
t AS (SELECT true_label AS label, count(*) AS support, count_if(pred_label = true_label) AS tp, min(true_name) AS tn FROM predictions GROUP BY 1),
p AS (SELECT pred_label AS label, count(*) AS predicted, min(pred_name) AS pn FROM predictions GROUP BY 1),
k AS (SELECT c.label, coalesce(t.tn, p.pn) AS name, coalesce(support, 0)::BIGINT AS support, coalesce(predicted, 0)::BIGINT AS predicted,
        coalesce(tp, 0)::BIGINT AS tp FROM c LEFT JOIN t ON t.label = c.label LEFT JOIN p ON p.label = c.label),
r AS (SELECT *, coalesce(tp::DOUBLE / nullif(predicted, 0), 0.0) AS precision, coalesce(tp::DOUBLE / nullif(support, 0), 0.0) AS recall FROM k),
m AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM r)
"""

PER_CLASS_METRICS_SQL = _CLASS_SQL + """
SELECT label, name, support, predicted, tp, round(precision, 4) AS precision, round(recall, 4) AS recall, round(f1, 4) AS f1 FROM m
"""


def evaluation_summary(preds: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Accuracy, macro averages, recall tiers, perfect classes and the worst class."""
    m = _rates(_class_counts(preds, n_classes))
    per = m.agg(F.round(F.avg("precision") * 100, 2).alias("macro_precision"),
                F.round(F.avg("recall") * 100, 2).alias("macro_recall"),
                F.round(F.avg("f1") * 100, 2).alias("macro_f1"),
                F.count_if(F.col("recall") >= 0.9).cast("int").alias("high_recall"),
                F.count_if(F.col("recall") >= 0.5).cast("int").alias("mid_recall"),
                F.count_if(F.col("recall") < 0.3).cast("int").alias("low_recall"),
                F.count_if(F.col("recall") == 1).cast("int").alias("perfect"),
                F.min(F.struct("recall", "label")).alias("_w"))
    acc = preds.agg(F.count(F.lit(1)).alias("total"),
                    F.round(F.try_divide(F.count_if(F.col("true_label") == F.col("pred_label")) * 100.0,
                                         F.count(F.lit(1))), 2).alias("accuracy"))
    return attach_scalars(acc, per).select(
        "total", "accuracy", "macro_precision", "macro_recall", "macro_f1", "high_recall", "mid_recall",
        "low_recall", "perfect", F.col("_w.label").alias("worst_label"),
        F.round("_w.recall", 4).alias("worst_recall"))


EVALUATION_SUMMARY_SQL = _CLASS_SQL + """
SELECT (SELECT count(*) FROM predictions)::BIGINT AS total,
  (SELECT round(count_if(true_label = pred_label) * 100.0::DOUBLE / count(*), 2) FROM predictions) AS accuracy,
  round(avg(precision) * 100, 2) AS macro_precision, round(avg(recall) * 100, 2) AS macro_recall, round(avg(f1) * 100, 2) AS macro_f1,
  count_if(recall >= 0.9)::INTEGER AS high_recall, count_if(recall >= 0.5)::INTEGER AS mid_recall,
  count_if(recall < 0.3)::INTEGER AS low_recall, count_if(recall = 1)::INTEGER AS perfect,
  arg_min(label, (recall, label))::INTEGER AS worst_label, round(min(recall), 4) AS worst_recall
FROM m
"""


def top_confusions(preds: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent wrong pairs with an example error and a correct example of the predicted class."""
    wrong = preds.where(F.col("true_label") != F.col("pred_label"))
    cells = wrong.groupBy("true_label", "pred_label").agg(
        F.count(F.lit(1)).alias("cnt"), F.min_by("path", "item_id").alias("wrong_path"))
    top = top_k(cells, [F.desc("cnt"), F.asc("true_label"), F.asc("pred_label")], k)
    correct = preds.where(F.col("true_label") == F.col("pred_label")).groupBy(
        F.col("true_label").alias("pred_label")).agg(F.min_by("path", "item_id").alias("correct_path"))
    return top.join(correct, "pred_label", "left").select(
        "rank", "true_label", "pred_label", "cnt", "wrong_path", "correct_path")


TOP_CONFUSIONS_SQL = """
WITH c AS (SELECT true_label, pred_label, count(*) AS cnt, arg_min(path, item_id) AS wrong_path FROM predictions
           WHERE true_label <> pred_label GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, true_label, pred_label) AS rank FROM c),
ok AS (SELECT true_label AS label, arg_min(path, item_id) AS correct_path FROM predictions WHERE true_label = pred_label GROUP BY 1)
SELECT rank::INTEGER AS rank, true_label, pred_label, cnt::BIGINT AS cnt, wrong_path, ok.correct_path
FROM r LEFT JOIN ok ON ok.label = r.pred_label WHERE rank <= 10
"""


def misclassified_as(preds: DataFrame, label: int = 0) -> DataFrame:
    """Wrong labels given to one class's items, by count, with the class's total errors."""
    wrong = preds.where((F.col("true_label") == label) & (F.col("pred_label") != label))
    counts = wrong.groupBy("pred_label").agg(F.min("pred_name").alias("pred_name"), F.count(F.lit(1)).alias("cnt"))
    total = wrong.agg(F.count(F.lit(1)).alias("total_errors"))
    return attach_scalars(counts, total).orderBy(F.desc("cnt"), F.asc("pred_label"))


MISCLASSIFIED_AS_SQL = """
SELECT pred_label, min(pred_name) AS pred_name, count(*)::BIGINT AS cnt,
  (SELECT count(*) FROM predictions WHERE true_label = 0 AND pred_label <> 0)::BIGINT AS total_errors
FROM predictions WHERE true_label = 0 AND pred_label <> 0 GROUP BY pred_label
"""


def class_review(preds: DataFrame, max_recall: float = 0.3, classes: int = 6, examples: int = 4,
                 n_classes: int = N_CLASSES) -> DataFrame:
    """Perfect classes with one example; the weakest classes with errors, examples and top wrong label."""
    m = _rates(_class_counts(preds, n_classes)).where(F.col("support") > 0)
    first = preds.groupBy(F.col("true_label").alias("label")).agg(F.min_by("path", "item_id").alias("_p"))
    perfect = m.where(F.col("recall") == 1).join(first, "label").select(
        F.lit("perfect").alias("kind"), "label", "name", F.round("recall", 4).alias("recall"),
        F.lit(0).cast("bigint").alias("errors"), F.array("_p").alias("examples"),
        F.lit(None).cast("int").alias("top_wrong"))
    weak = top_k(m.where(F.col("recall") < max_recall), [F.asc("recall"), F.asc("label")], classes, "_r")
    wrong = preds.where(F.col("true_label") != F.col("pred_label")).join(
        weak.select(F.col("label").alias("true_label")), "true_label", "left_semi")
    errors = wrong.groupBy(F.col("true_label").alias("label")).agg(F.count(F.lit(1)).alias("errors"))
    firsts = wrong.withColumn("_e", F.row_number().over(Window.partitionBy("true_label").orderBy("item_id"))) \
        .where(F.col("_e") <= examples)
    ex = firsts.groupBy(F.col("true_label").alias("label")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("item_id", "path"))), lambda s: s["path"]).alias("examples")) \
        .join(errors, "label")
    tw = wrong.groupBy("true_label", "pred_label").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(F.col("true_label").alias("label")).agg(
            F.min(F.struct((-F.col("n")).alias("k"), F.col("pred_label").alias("p"))).alias("_t"))
    weak_rows = weak.join(ex, "label", "left").join(tw, "label", "left").select(
        F.lit("weak").alias("kind"), "label", "name", F.round("recall", 4).alias("recall"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        F.col("_t.p").cast("int").alias("top_wrong"))
    return perfect.unionByName(weak_rows)


CLASS_REVIEW_SQL = _CLASS_SQL + """,
first AS (SELECT true_label AS label, arg_min(path, item_id) AS p FROM predictions GROUP BY 1),
w AS (SELECT * FROM predictions WHERE true_label <> pred_label),
weak AS (SELECT * FROM m WHERE support > 0 AND recall < 0.3 ORDER BY recall, label LIMIT 6),
ex AS (SELECT true_label AS label, count(*) AS errors, list(path ORDER BY item_id)[1:4] AS examples FROM w GROUP BY 1),
tw AS (SELECT label, pred_label AS top_wrong FROM (
         SELECT true_label AS label, pred_label,
           row_number() OVER (PARTITION BY true_label ORDER BY count(*) DESC, pred_label) AS r
         FROM w GROUP BY 1, 2) WHERE r = 1)
SELECT 'perfect' AS kind, m.label, m.name, round(m.recall, 4) AS recall, 0::BIGINT AS errors, [first.p] AS examples,
  NULL::INTEGER AS top_wrong
FROM m JOIN first ON first.label = m.label WHERE m.support > 0 AND m.recall = 1
UNION ALL
SELECT 'weak', weak.label, weak.name, round(weak.recall, 4), coalesce(ex.errors, 0)::BIGINT,
  coalesce(ex.examples, []::VARCHAR[]), tw.top_wrong::INTEGER
FROM weak LEFT JOIN ex ON ex.label = weak.label LEFT JOIN tw ON tw.label = weak.label
"""


def top_k_classes(emb: DataFrame, n_logits: int = 10, k: int = 5) -> DataFrame:
    """Softmax over the first ``n_logits`` components and the k most probable classes."""
    logits = F.slice(F.col("embedding"), 1, n_logits)
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x.cast("double") - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda e, i: F.struct((-(e / total)).alias("k"), i.alias("cls"),
                                                    (e / total).alias("p")))
    ranked = emb.select("vec_id", F.slice(F.sort_array(probs), 1, k).alias("top"))
    return ranked.select("vec_id", F.posexplode("top").alias("pos", "t")).select(
        "vec_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.cls").cast("int").alias("class"),
        F.col("t.p").alias("probability"))


TOP_K_CLASSES_SQL = """
WITH e AS (SELECT vec_id, generate_subscripts(embedding[1:10], 1) - 1 AS cls, unnest(embedding[1:10])::DOUBLE AS l FROM embeddings),
x AS (SELECT vec_id, cls, exp(l - max(l) OVER (PARTITION BY vec_id)) AS x FROM e),
p AS (SELECT vec_id, cls, x / sum(x) OVER (PARTITION BY vec_id) AS probability FROM x)
SELECT vec_id, rank::INTEGER AS rank, cls::INTEGER AS class, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY probability DESC, cls) AS rank FROM p) WHERE rank <= 5
"""


def image_manifest(files: DataFrame, extensions: Sequence[str] = ("jpg", "jpeg", "png")) -> DataFrame:
    """Image files with label, split and target path, and how many files their class has.

    The label is the numeric folder that holds the file; images elsewhere have
    none, and ``class_files`` counts them together.  The target is
    ``<split>/<3-digit label>/<name>`` where both are known.  A path listed more
    than once counts once, with its split if any row names one.
    """
    images = (files.where(F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).isin(*extensions))
              .groupBy("path").agg(F.min("split").alias("split")))
    labelled = images.withColumn("label", F.regexp_extract("path", r"(?:^|/)([0-9]{1,9})/[^/]+$", 1).try_cast("int"))
    counts = labelled.groupBy(F.col("label").alias("_label")).agg(F.count("*").alias("class_files"))
    target = F.concat("split", F.lit("/"), F.lpad(F.col("label").cast("string"), 3, "0"), F.lit("/"), F.substring_index("path", "/", -1))
    return labelled.join(F.broadcast(counts), F.col("label").eqNullSafe(F.col("_label"))).select(
        "path", "label", "split", target.alias("target_path"), "class_files")


IMAGE_MANIFEST_SQL = r"""
WITH i AS (SELECT path, min(split) AS split, try_cast(regexp_extract(path, '(?:^|/)([0-9]{1,9})/[^/]+$', 1) AS INTEGER) AS label
           FROM image_files WHERE lower(regexp_extract(path, '\.([^./]+)$', 1)) IN ('jpg', 'jpeg', 'png') GROUP BY path)
SELECT path, label, split, split || '/' || lpad(label::VARCHAR, 3, '0') || '/' || regexp_extract(path, '[^/]+$') AS target_path,
  count(*) OVER (PARTITION BY label)::BIGINT AS class_files
FROM i
"""


# ---------------------------------------------------------------- embedding head

def embedding_split(emb: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Deterministic hash split of embeddings into train and test."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("vec_id")), F.lit(10000))
    return emb.where(F.col("embedding").isNotNull() & F.col("label").isNotNull()).withColumn(
        "split", F.when(h < int(test_size * 10000), "test").otherwise("train"))


def _vectors(emb: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return emb.withColumn("features", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))))


def fit_head(train: DataFrame, max_iter: int = 100, reg: float = 0.0):
    """Multinomial logistic regression on embedding vectors."""
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, featuresCol="features",
                              labelCol="label").fit(_vectors(train).withColumn("label", F.col("label").cast("double")))


def score_head(model, emb: DataFrame) -> DataFrame:
    """Predicted label (ties by lower class), confidence and correctness per item."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(_vectors(emb)).withColumn("_p", vector_to_array("probability"))
    best = F.array_max("_p")
    pred = F.array_position(F.col("_p"), best) - 1
    return scored.select("vec_id", F.col("label").cast("int").alias("true_label"), pred.cast("int").alias("pred_label"),
                         F.round(best, 4).alias("confidence"),
                         (F.col("label").cast("int") == pred.cast("int")).alias("correct"))


def embedding_head_training(emb: DataFrame, path: str | None = None) -> tuple[DataFrame, object]:
    spark = emb.sparkSession
    data = embedding_split(emb).cache()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = fit_head(train)
    if path:
        model.write().overwrite().save(f"{path}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    scored = score_head(model, test)
    classes = scored.select(F.col("true_label").alias("c")).union(scored.select(F.col("pred_label"))).distinct()
    tp = scored.where("correct").groupBy(F.col("true_label").alias("c")).count().withColumnRenamed("count", "tp")
    sup = scored.groupBy(F.col("true_label").alias("c")).count().withColumnRenamed("count", "support")
    prd = scored.groupBy(F.col("pred_label").alias("c")).count().withColumnRenamed("count", "predicted")
    per = _rates(classes.join(tp, "c", "left").join(sup, "c", "left").join(prd, "c", "left").fillna(0))
    f1 = per.agg(F.avg("f1").alias("macro_f1"))
    counts = data.agg(F.count_if(F.col("split") == "train").cast("double").alias("train_rows"),
                      F.count_if(F.col("split") == "test").cast("double").alias("test_rows"))
    acc = scored.agg(F.avg(F.col("correct").cast("double")).alias("accuracy"))
    one = attach_scalars(attach_scalars(counts, acc), f1)
    out = one.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value"))
                                         for c in ("train_rows", "test_rows", "accuracy", "macro_f1")])).alias("x"))
    return out.select("x.*"), model


def saved_head(emb: DataFrame, path: str):
    """The head saved at ``path``; it is trained on ``emb`` first if there is none."""
    from pyspark.ml.classification import LogisticRegressionModel
    try:
        emb.sparkSession.read.parquet(f"{path}/complete")
    except AnalysisException:
        embedding_head_training(emb, path)
    return LogisticRegressionModel.load(f"{path}/model")


# ---------------------------------------------------------------- training logs

def training_curves(log: DataFrame) -> DataFrame:
    """Per run and epoch: mean batch loss and accuracy, and whether it is the run's best epoch.

    ``log`` has one line per batch.  A batch logged again, as after a restart,
    counts with its last line.  Losses are means over batches that have one;
    accuracy is over images.  The best epoch is the first with the highest
    validation accuracy.
    """
    lines = log.groupBy("run_id", "epoch", "phase", "batch").agg(F.max_by(F.struct("images", "correct", "loss"), "log_id").alias("b"))
    phase = lambda name, value: F.when(F.col("phase") == name, value)
    accuracy = lambda name: F.try_divide(F.sum(phase(name, F.col("b.correct"))).cast("double"), F.sum(phase(name, F.col("b.images"))))
    exact = lambda name: phase(name, F.col("b.loss").cast("decimal(20, 8)"))  # sums don't depend on the order of lines
    loss = lambda name: F.try_divide(F.sum(exact(name)).cast("double"), F.count(exact(name)))
    per = lines.groupBy("run_id", "epoch").agg(loss("train").alias("train_loss"), accuracy("train").alias("train_acc"),
                                               loss("val").alias("val_loss"), accuracy("val").alias("val_acc"))
    order = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("val_acc"), "epoch")  # a run has few epochs
    return per.withColumn("is_best", (F.row_number().over(order) == 1) & F.col("val_acc").isNotNull())


TRAINING_CURVES_SQL = """
WITH l AS (SELECT * FROM training_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch, phase, batch ORDER BY log_id DESC) = 1),
p AS (SELECT run_id, epoch, sum(loss::DECIMAL(20, 8)) FILTER (phase = 'train')::DOUBLE / nullif(count(loss) FILTER (phase = 'train'), 0) AS train_loss,
        sum(correct) FILTER (phase = 'train')::DOUBLE / sum(images) FILTER (phase = 'train') AS train_acc,
        sum(loss::DECIMAL(20, 8)) FILTER (phase = 'val')::DOUBLE / nullif(count(loss) FILTER (phase = 'val'), 0) AS val_loss, sum(correct) FILTER (phase = 'val')::DOUBLE / sum(images) FILTER (phase = 'val') AS val_acc
      FROM l GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_acc DESC NULLS LAST, epoch) = 1 AND val_acc IS NOT NULL AS is_best FROM p
"""


# ---------------------------------------------------------------- report

def evaluation_report(spark: SparkSession, preds: DataFrame, path: str) -> DataFrame:
    """Save every evaluation table as a JSON document plus the scored predictions."""
    results = {"evaluation_summary": evaluation_summary(preds), "per_class_metrics": per_class_metrics(preds),
               "confusion_matrix": confusion_matrix(preds), "top_confusions": top_confusions(preds),
               "class_review": class_review(preds)}
    io.write_table(preds.withColumn("correct", F.col("true_label") == F.col("pred_label")),
                   f"{path}/scored_predictions")
    counts = io.publish({k: v.coalesce(1) for k, v in results.items()}, path=path, fmt="json")
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "result string, rows bigint")


# ---------------------------------------------------------------- jobs on a table folder

def _preds(spark, base):
    return load(spark, base, "predictions")


def run_confusion_matrix(spark, base):
    return confusion_matrix(_preds(spark, base))


def run_per_class_metrics(spark, base):
    return per_class_metrics(_preds(spark, base))


def run_evaluation_summary(spark, base):
    return evaluation_summary(_preds(spark, base))


def run_top_confusions(spark, base):
    return top_confusions(_preds(spark, base))


def run_misclassified_as(spark, base):
    return misclassified_as(_preds(spark, base))


def run_class_review(spark, base):
    return class_review(_preds(spark, base))


def run_top_k_classes(spark, base):
    return top_k_classes(load(spark, base, "embeddings"))


def run_image_manifest(spark, base):
    return image_manifest(load(spark, base, "image_files"))


def run_training_curves(spark, base):
    return training_curves(load(spark, base, "training_log"))


def run_embedding_head_training(spark, base):
    return embedding_head_training(load(spark, base, "embeddings"), model_home(spark, "embedding_head", base))[0]


def run_score_embeddings(spark, base):
    emb = load(spark, base, "embeddings")
    return score_head(saved_head(emb, model_home(spark, "embedding_head", base)), emb.where(F.col("embedding").isNotNull() & F.col("label").isNotNull()))


def run_classifier_evaluation_report(spark, base):
    return evaluation_report(spark, _preds(spark, base), output_dir(spark, "evaluation"))

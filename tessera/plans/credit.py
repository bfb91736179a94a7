"""Credit-default profiling, cleaning and feature engineering.

Input: ``credit_accounts``, one card holder per row (``id``, limit, sex,
education, marriage, age, six monthly repayment statuses ``pay_0`` and
``pay_2`` .. ``pay_6``, six bills and six payments, newest first, and the
``default_next_month`` label).

Row-wise features are plain column arithmetic.  Table-wide statistics are one
aggregate pass each; per-column statistics unpivot the table to
(column, value) so one shuffle serves every column.  Exact quartiles and
medians use the distributed order-statistic lookup in
``operators.relational.exact_quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.exprs import pct
from tessera.operators.relational import attach_scalars, exact_quantiles, hash_rank_within
from tessera.session import output_dir
from tessera.sources import io
from tessera.sources.tables import load

LABEL = "default_next_month"
PAY = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
BILL = [f"bill_amt{i}" for i in range(1, 7)]
PAY_AMT = [f"pay_amt{i}" for i in range(1, 7)]
RAW_COLUMNS = ["id", "limit_bal", "sex", "education", "marriage", "age", *PAY, *BILL, *PAY_AMT, LABEL]
FEATURE_COLUMNS = [c for c in RAW_COLUMNS if c != "id"]
HISTORY = ["pay_avg_delay", "pay_delay_trend", "pay_severe_delay_count", "bill_avg", "bill_trend",
           "bill_cv", "pay_amt_avg", "pay_amt_trend"]
RATIOS = ["credit_util_ratio", "repay_coverage", "bill_to_limit", "limit_coverage"]
SCALED = ["limit_bal", "age", *BILL, *PAY_AMT, *HISTORY, *RATIOS]
ONE_HOT = {"sex": (1, 2), "marriage": (1, 2, 3)}
EDUCATION_ORDER = (1, 2, 3, 4)
# Documented codes of the categorical columns: code -> label.
CODE_LABELS = {
    "sex": {1: "male", 2: "female"},
    "education": {1: "graduate school", 2: "university", 3: "high school", 4: "others"},
    "marriage": {1: "married", 2: "single", 3: "others"},
}
OUTLIER_COLUMNS = ["limit_bal", "age", *BILL, *PAY_AMT]
HISTOGRAM_COLUMNS = ["limit_bal", "age", "bill_amt1", "pay_amt1"]


# ---------------------------------------------------------------- cleaning and features

def clean_credit(df: DataFrame) -> DataFrame:
    """Fold undocumented codes (education 0/5/6 -> 4, marriage 0 -> 3) and clip negative bills."""
    out = df.withColumn("education", F.when(F.col("education").isin(0, 5, 6), F.lit(4))
                        .otherwise(F.col("education")))
    out = out.withColumn("marriage", F.when(F.col("marriage") == 0, F.lit(3)).otherwise(F.col("marriage")))
    for b in BILL:
        out = out.withColumn(b, F.when(F.col(b) < 0, F.lit(0.0)).otherwise(F.col(b)))
    return out.select(*RAW_COLUMNS)


def cleaning_counts(df: DataFrame) -> DataFrame:
    """Recoded codes, clipped bills and duplicate rows (equal except ``id``), as one row."""
    recoded = df.agg(F.count_if(F.col("education").isin(0, 5, 6)).alias("education_recoded"),
                     F.count_if(F.col("marriage") == 0).alias("marriage_recoded"),
                     *[F.count_if(F.col(b) < 0).alias(f"{b}_clipped") for b in BILL],
                     F.count(F.lit(1)).alias("rows"))
    distinct = df.select(*FEATURE_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return attach_scalars(recoded, distinct).withColumn(
        "duplicate_rows", F.col("rows") - F.col("_distinct")).drop("_distinct")


CREDIT_CLEANING_COUNTS_SQL = f"""
SELECT count_if(education IN (0, 5, 6))::BIGINT AS education_recoded, count_if(marriage = 0)::BIGINT AS marriage_recoded,
  {', '.join(f'count_if({b} < 0)::BIGINT AS {b}_clipped' for b in BILL)}, count(*)::BIGINT AS rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(FEATURE_COLUMNS)} FROM credit_accounts)))::BIGINT AS duplicate_rows
FROM credit_accounts
"""


CLEAN_CREDIT_SQL = f"""
SELECT id, limit_bal, sex, CASE WHEN education IN (0, 5, 6) THEN 4 ELSE education END AS education,
  CASE WHEN marriage = 0 THEN 3 ELSE marriage END AS marriage, age, {', '.join(PAY)},
  {', '.join(f'CASE WHEN {b} < 0 THEN 0.0 ELSE {b} END AS {b}' for b in BILL)}, {', '.join(PAY_AMT)}, {LABEL}
FROM credit_accounts
"""


def _mean(cols: Sequence[Column]) -> Column:
    return sum(cols) / F.lit(float(len(cols)))


def history_columns() -> list[Column]:
    """Six-month delay, bill and payment history features, as row expressions."""
    delays = [F.greatest(F.col(p), F.lit(-1)) for p in PAY]
    bills = [F.col(b) for b in BILL]
    bill_avg = _mean(bills)
    var = sum((b - bill_avg) ** 2 for b in bills) / F.lit(5.0)
    return [
        _mean(delays).alias("pay_avg_delay"),
        (F.col("pay_0") - F.col("pay_6")).cast("int").alias("pay_delay_trend"),
        sum(F.when(F.col(p) >= 2, 1).otherwise(0) for p in PAY).cast("int").alias("pay_severe_delay_count"),
        bill_avg.alias("bill_avg"),
        (F.col("bill_amt1") - F.col("bill_amt6")).alias("bill_trend"),
        (F.sqrt(var) / (bill_avg + 1)).alias("bill_cv"),
        _mean([F.col(p) for p in PAY_AMT]).alias("pay_amt_avg"),
        (F.col("pay_amt1") - F.col("pay_amt6")).alias("pay_amt_trend")]


def history_features(clean: DataFrame) -> DataFrame:
    """Six-month delay, bill and payment history features per card holder."""
    return clean.select("id", *history_columns())


_BILL_AVG_SQL = "(" + " + ".join(BILL) + ") / 6.0"
HISTORY_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CREDIT_SQL})
SELECT id, ({' + '.join(f'greatest({p}, -1)' for p in PAY)}) / 6.0 AS pay_avg_delay,
  (pay_0 - pay_6)::INTEGER AS pay_delay_trend, ({' + '.join(f'CASE WHEN {p} >= 2 THEN 1 ELSE 0 END' for p in PAY)})::INTEGER AS pay_severe_delay_count,
  {_BILL_AVG_SQL} AS bill_avg, bill_amt1 - bill_amt6 AS bill_trend,
  sqrt(({' + '.join(f'({b} - {_BILL_AVG_SQL}) ^ 2' for b in BILL)}) / 5.0) / ({_BILL_AVG_SQL} + 1) AS bill_cv,
  ({' + '.join(PAY_AMT)}) / 6.0 AS pay_amt_avg, pay_amt1 - pay_amt6 AS pay_amt_trend
FROM c
"""


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def ratio_columns() -> list[Column]:
    """Utilisation, repayment coverage and limit coverage, as row expressions."""
    bill_to_limit = F.col("bill_amt1") / (F.col("limit_bal") + 1)
    bill_avg = _mean([F.col(b) for b in BILL])
    return [bill_to_limit.alias("bill_to_limit"), _clip(bill_to_limit, 0.0, 5.0).alias("credit_util_ratio"),
            _clip(F.col("pay_amt1") / (F.col("bill_amt1") + 1), 0.0, 10.0).alias("repay_coverage"),
            (F.col("limit_bal") / (bill_avg + 1)).alias("limit_coverage")]


def ratio_features(clean: DataFrame) -> DataFrame:
    """Utilisation, repayment coverage and limit coverage per card holder."""
    return clean.select("id", *ratio_columns())


RATIO_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CREDIT_SQL})
SELECT id, bill_amt1 / (limit_bal + 1) AS bill_to_limit, least(greatest(bill_amt1 / (limit_bal + 1), 0.0), 5.0) AS credit_util_ratio,
  least(greatest(pay_amt1 / (bill_amt1 + 1), 0.0), 10.0) AS repay_coverage, limit_bal / ({_BILL_AVG_SQL} + 1) AS limit_coverage
FROM c
"""


def engineered(raw: DataFrame) -> DataFrame:
    """Cleaned columns plus history and ratio features (not yet scaled).

    All features are functions of one row, so they are added in one
    projection of the cleaned rows: no join, no shuffle.
    """
    return clean_credit(raw).select("*", *history_columns(), *ratio_columns())


def fit_scaler(df: DataFrame, cols: Sequence[str] = SCALED) -> DataFrame:
    """Population mean and standard deviation per column, as one row."""
    return df.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols],
                  *[F.stddev_pop(c).alias(f"std_{c}") for c in cols])


def apply_features(df: DataFrame, scaler: DataFrame, cols: Sequence[str] = SCALED) -> DataFrame:
    """Z-scores (constant columns become 0), one-hot indicators and the ordinal code."""
    s = attach_scalars(df, scaler)
    zs = [F.when(F.col(f"std_{c}") > 0, (F.col(c) - F.col(f"mean_{c}")) / F.col(f"std_{c}"))
          .otherwise(F.lit(0.0)).alias(c) for c in cols]
    ohe = [F.when(F.col(col) == v, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"ohe_{col}_{v}")
           for col, values in ONE_HOT.items() for v in values[1:]]
    edu = (F.array_position(F.array(*[F.lit(v) for v in EDUCATION_ORDER]), F.col("education")) - 1) \
        .cast("int").alias("education_ord")
    return s.select("id", *zs, *[F.col(p).cast("int") for p in PAY], *ohe, edu,
                    F.col(LABEL).cast("int").alias(LABEL))


def credit_feature_build(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Processed feature table and the fitted scaler (fitted on all given rows)."""
    eng = engineered(raw)
    scaler = fit_scaler(eng)
    return apply_features(eng, scaler), scaler


def feature_names() -> list[str]:
    ohe = [f"ohe_{c}_{v}" for c, vs in ONE_HOT.items() for v in vs[1:]]
    return [*SCALED, *PAY, *ohe, "education_ord"]


_ENG_SQL = f"""
SELECT c.*, h.* EXCLUDE (id), r.* EXCLUDE (id) FROM ({CLEAN_CREDIT_SQL}) c JOIN ({HISTORY_FEATURES_SQL}) h ON h.id = c.id
JOIN ({RATIO_FEATURES_SQL}) r ON r.id = c.id
"""
CREDIT_FEATURE_BUILD_SQL = f"""
WITH e AS ({_ENG_SQL}), s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in SCALED)} FROM e)
SELECT id, {', '.join(f'CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END::DOUBLE AS {c}' for c in SCALED)},
  {', '.join(PAY)}, CASE WHEN sex = 2 THEN 1.0 ELSE 0.0 END AS ohe_sex_2,
  CASE WHEN marriage = 2 THEN 1.0 ELSE 0.0 END AS ohe_marriage_2, CASE WHEN marriage = 3 THEN 1.0 ELSE 0.0 END AS ohe_marriage_3,
  (list_position([1, 2, 3, 4], education) - 1)::INTEGER AS education_ord, {LABEL}
FROM e, s
"""


def pca_variance(features: DataFrame, k: int = 30, target: float = 0.9) -> DataFrame:
    """Explained and cumulative variance of the top k principal components.

    The covariance matrix (features x features) is accumulated in one
    distributed pass; only that small matrix is decomposed on the driver.
    """
    from pyspark.ml.feature import PCA, VectorAssembler
    names = feature_names()
    vec = VectorAssembler(inputCols=names, outputCol="f").transform(
        features.select(*[F.col(c).cast("double") for c in names]))
    model = PCA(k=min(k, len(names)), inputCol="f", outputCol="p").fit(vec)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    cumulative, total, needed = [], 0.0, None
    for i, e in enumerate(explained):
        total += e
        cumulative.append(total)
        if needed is None and total >= target:
            needed = i + 1
    rows = [(i + 1, e, c, needed) for i, (e, c) in enumerate(zip(explained, cumulative))]
    return features.sparkSession.createDataFrame(
        rows, "component int, explained double, cumulative double, needed int")


def risk_factors(raw: DataFrame) -> DataFrame:
    """Reason rows per card holder: recent delay always, utilisation and coverage when elevated."""
    util = F.col("bill_amt1") / (F.col("limit_bal") + 1)
    cover = F.try_divide(F.col("pay_amt1"), F.col("bill_amt1") + 1)
    item = lambda f, r, v: F.struct(F.lit(f).alias("factor"), r.alias("risk"), v.cast("double").alias("value"))
    delay = item("recent_delay", F.when(F.col("pay_0") >= 2, "high").when(F.col("pay_0") >= 1, "medium")
                 .otherwise("low"), F.col("pay_0"))
    u = item("utilization", F.when(util > 0.8, "high").when(util > 0.5, "medium"), util)
    c = item("coverage", F.when((F.col("bill_amt1") + 1) == 0, F.lit(None)).when(cover < 0.3, "high")
             .when(cover < 0.7, "medium"), cover)
    rows = raw.select("id", F.filter(F.array(delay, u, c), lambda x: x["risk"].isNotNull()).alias("r"))
    return rows.select("id", F.inline("r"))


RISK_FACTORS_SQL = """
SELECT id, 'recent_delay' AS factor, CASE WHEN pay_0 >= 2 THEN 'high' WHEN pay_0 >= 1 THEN 'medium' ELSE 'low' END AS risk,
  pay_0::DOUBLE AS value FROM credit_accounts
UNION ALL SELECT id, 'utilization', CASE WHEN u > 0.8 THEN 'high' ELSE 'medium' END, u
  FROM (SELECT id, bill_amt1 / (limit_bal + 1) AS u FROM credit_accounts) WHERE u > 0.5
UNION ALL SELECT id, 'coverage', CASE WHEN c < 0.3 THEN 'high' ELSE 'medium' END, c
  FROM (SELECT id, pay_amt1 / (bill_amt1 + 1) AS c FROM credit_accounts WHERE bill_amt1 + 1 <> 0) WHERE c < 0.7
"""


# ---------------------------------------------------------------- fixed stand-in scores

def standin_score() -> Column:
    """A fixed score from the latest delay: (max(pay_0, -1) + 1) / 10, clipped to [0, 1]."""
    return _clip((F.greatest(F.col("pay_0"), F.lit(-1)) + 1) / F.lit(10.0), 0.0, 1.0)


def binary_metrics(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Confusion counts, accuracy, and precision/recall/F1 of the positive class (0 when undefined)."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    c = scored.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                   F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))
    z = lambda e: F.coalesce(e, F.lit(0.0))
    prec = z(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")))
    rec = z(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")))
    c = c.withColumn("accuracy", z(F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                                (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("double"))))
    c = c.withColumn("precision", prec).withColumn("recall", rec)
    return c.withColumn("f1", z(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall"))))


def standin_scored(raw: DataFrame) -> DataFrame:
    s = standin_score()
    return raw.select(F.col(LABEL).alias("label"), s.alias("score"),
                      F.when(s > 0.5, 1).otherwise(0).alias("pred"))


_STANDIN_SQL = f"""SELECT {LABEL} AS label, least(greatest((greatest(pay_0, -1) + 1) / 10.0, 0.0), 1.0) AS score FROM credit_accounts"""
BINARY_METRICS_SQL = f"""
WITH s AS (SELECT label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred FROM ({_STANDIN_SQL})),
c AS (SELECT count_if(label = 1 AND pred = 1) AS tp, count_if(label <> 1 AND pred = 1) AS fp,
        count_if(label <> 1 AND pred <> 1) AS tn, count_if(label = 1 AND pred <> 1) AS fn FROM s),
m AS (SELECT *, coalesce((tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
        coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m
"""


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per distinct score (highest first) after a (0, 0) start, with the trapezoid AUC.

    Scores are first grouped (one row per distinct score), and the
    cumulative positive and negative counts come from a range-partitioned
    running sum, so the work scales with the number of distinct scores.
    """
    from tessera.operators.relational import running_totals_global
    spark = scored.sparkSession
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals_global(per, [F.desc("threshold")], ["pos", "neg"])
    pts = attach_scalars(cum, totals).select(
        "threshold",
        F.coalesce(F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")), F.lit(0.0)).alias("fpr"),
        F.coalesce(F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")), F.lit(0.0)).alias("tpr"),
        "neg", "cum_pos", "pos", "P", "N")
    # Trapezoid area of one step: (dfpr) * (tpr_prev + tpr) / 2 = neg * (2*cum_pos - pos) / (2 P N).
    area = pts.agg(F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))).alias("_a"),
                   F.first("P").alias("P"), F.first("N").alias("N"))
    auc = area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_a") / (2.0 * F.col("P") * F.col("N"))).alias("auc"))
    start = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    curve = start.unionByName(pts.select("threshold", "fpr", "tpr"))
    return attach_scalars(curve, auc)


ROC_AUC_SQL = f"""
WITH g AS (SELECT score AS threshold, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM ({_STANDIN_SQL}) GROUP BY 1),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM g),
pts AS (SELECT threshold, coalesce(cn::DOUBLE / nullif(t.n, 0), 0.0) AS fpr, coalesce(cp::DOUBLE / nullif(t.p, 0), 0.0) AS tpr,
          coalesce(lag(cn::DOUBLE / nullif(t.n, 0)) OVER (ORDER BY threshold DESC), 0.0) AS f0,
          coalesce(lag(cp::DOUBLE / nullif(t.p, 0)) OVER (ORDER BY threshold DESC), 0.0) AS t0 FROM c, t),
a AS (SELECT CASE WHEN (SELECT p FROM t) > 0 AND (SELECT n FROM t) > 0 THEN sum((fpr - f0) * (tpr + t0) / 2) END AS auc FROM pts)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr, (SELECT auc FROM a) AS auc
UNION ALL SELECT threshold, fpr, tpr, (SELECT auc FROM a) FROM pts
"""


def regression_metrics(df: DataFrame, y: str, p: str) -> DataFrame:
    """n, R-squared (NULL when y is constant), MSE, RMSE and MAE."""
    err = F.col(y) - F.col(p)
    m = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
               F.sum(err * err).alias("_sse"), F.var_pop(y).alias("_var"))
    return m.select("n", F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
                    "mse", F.sqrt("mse").alias("rmse"), "mae")


REGRESSION_METRICS_SQL = """
SELECT count(*)::BIGINT AS n,
  CASE WHEN var_pop(bill_amt1) > 0 THEN 1 - sum((bill_amt1 - bill_amt2) ^ 2) / (var_pop(bill_amt1) * count(*)) END AS r2,
  avg((bill_amt1 - bill_amt2) ^ 2) AS mse, sqrt(avg((bill_amt1 - bill_amt2) ^ 2)) AS rmse, avg(abs(bill_amt1 - bill_amt2)) AS mae
FROM credit_accounts
"""


def stratified_split(df: DataFrame, label: str = LABEL, key: str = "id", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Exactly round-half-up(test_size * n) test rows per class, chosen by a seeded hash of the key.

    Depends only on the data and the seed; ranks are computed per hash bucket
    plus bucket offsets, so a large class is not ranked in one task.
    """
    sizes = df.groupBy(label).agg(F.round(F.count(F.lit(1)) * F.lit(float(test_size))).cast("long").alias("_k"))
    ranked = hash_rank_within(df.select(key, label), [label], [key], seed)
    return (ranked.join(F.broadcast(sizes), label)
            .select(key, F.when(F.col("hash_rank") <= F.col("_k"), "test").otherwise("train").alias("split")))


# ---------------------------------------------------------------- profiling

def _melt(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])).alias("x")) \
        .select("x.*")


def profile_columns(df: DataFrame, key: str = "id") -> DataFrame:
    """Per column: type, NULL count and percent, distinct non-NULL values; with table counts."""
    spark = df.sparkSession
    cols = df.columns
    types = spark.createDataFrame([(c, t) for c, t in df.dtypes], "column string, type string")
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nulls = one.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])).alias("x")) \
        .select("x.column", "x.nulls", "rows")
    distinct = (_melt(df, cols, "string").where(F.col("value").isNotNull()).distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))
    feats = [c for c in cols if c != key]
    dups = df.select(*feats).distinct().agg(F.count(F.lit(1)).alias("_d"))
    out = attach_scalars(nulls.join(types, "column").join(distinct, "column", "left"), dups)
    return out.select("column", "type", "nulls",
                      F.coalesce(pct("nulls", "rows", 2), F.lit(0.0)).alias("null_pct"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "rows",
                      (F.col("rows") - F.col("_d")).alias("duplicate_rows"))


def describe_numeric(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column (2 decimals)."""
    long = _melt(df, cols)
    basic = long.groupBy("column").agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                                       F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                       F.max("value").alias("max"))
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    out = basic.join(q, "column", "left")
    return out.select("column", "count", *[F.round(c, 2).alias(c) for c in
                                           ("mean", "std", "min", "q25", "q50", "q75", "max")])


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _union_sql([
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, round(avg({c}), 2) AS mean, round(stddev_samp({c}), 2) AS std,"
    f" round(min({c}), 2)::DOUBLE AS min, round(quantile_cont({c}, 0.25), 2)::DOUBLE AS q25, round(quantile_cont({c}, 0.5), 2)::DOUBLE AS q50,"
    f" round(quantile_cont({c}, 0.75), 2)::DOUBLE AS q75, round(max({c}), 2)::DOUBLE AS max FROM credit_accounts"
    for c in FEATURE_COLUMNS])


def code_audit(df: DataFrame, labels: dict[str, dict[int, str]] | None = None) -> DataFrame:
    """Count per code of each categorical column, flagging codes the dictionary lacks."""
    spark = df.sparkSession
    labels = CODE_LABELS if labels is None else labels
    counts = _melt(df, list(labels), "int").groupBy("column", F.col("value").alias("code")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    known = spark.createDataFrame([(c, k, v) for c, m in labels.items() for k, v in m.items()],
                                  "column string, code int, label string")
    return counts.join(F.broadcast(known), ["column", "code"], "left").select(
        "column", "code", "label", "cnt", F.col("label").isNotNull().alias("documented"))


CODE_AUDIT_SQL = f"""
WITH l AS (SELECT 'sex' AS "column", sex AS code FROM credit_accounts UNION ALL SELECT 'education', education FROM credit_accounts
           UNION ALL SELECT 'marriage', marriage FROM credit_accounts),
k AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {k}, '{v}')" for c, m in CODE_LABELS.items() for k, v in m.items())}) t("column", code, label))
SELECT l."column", l.code::INTEGER AS code, k.label, count(*)::BIGINT AS cnt, k.label IS NOT NULL AS documented
FROM l LEFT JOIN k ON k."column" = l."column" AND k.code = l.code GROUP BY l."column", l.code, k.label
"""


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("cnt"))
    r = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 0).alias("_n0"),
               F.count_if(F.col(label) == 1).alias("_n1"))
    return attach_scalars(counts, r).select(
        "label", "cnt", pct("cnt", "_rows", 2).alias("pct"),
        F.when(F.col("_n1") > 0, F.round(F.col("_n0") / F.col("_n1"), 2)).alias("ratio"))


CLASS_BALANCE_SQL = f"""
SELECT {LABEL}::INTEGER AS label, count(*)::BIGINT AS cnt, round(count(*) * 100.0::DOUBLE / (SELECT count(*) FROM credit_accounts), 2) AS pct,
  (SELECT CASE WHEN count_if({LABEL} = 1) > 0 THEN round(count_if({LABEL} = 0)::DOUBLE / count_if({LABEL} = 1), 2) END FROM credit_accounts) AS ratio
FROM credit_accounts GROUP BY 1
"""


def iqr_outliers(df: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """Values beyond k interquartile ranges outside the quartiles, per column."""
    long = _melt(df, cols).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.75], ["q1", "q3"])
    bounds = q.withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1"))) \
        .withColumn("upper", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    flagged = long.join(F.broadcast(bounds.select("column", "lower", "upper")), "column").groupBy("column") \
        .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"))
    return bounds.join(flagged, "column").select("column", "q1", "q3", "lower", "upper", "outliers",
                                                 pct("outliers", "n", 2).alias("pct"))


IQR_OUTLIERS_SQL = _union_sql([
    f"SELECT '{c}' AS \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,"
    f" (SELECT count(*) FROM credit_accounts WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,"
    f" round((SELECT count(*) FROM credit_accounts WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) * 100.0::DOUBLE / n, 2) AS pct"
    f" FROM (SELECT quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.75)::DOUBLE AS q3, count({c}) AS n FROM credit_accounts)"
    for c in OUTLIER_COLUMNS])


def histogram_bins(df: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, bins: int = 60,
                   label: str = LABEL) -> DataFrame:
    """Equal-width histograms per column, overall and per class, with exact medians.

    Every (column, group) gets all ``bins`` rows, empty bins included; the
    last bin is closed at the maximum.
    """
    long = df.select(F.col(label).cast("string").alias("_g"), *cols)
    melted = long.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("x"),
        "_g").select("x.*", "_g")
    grouped = melted.select("column", F.explode(F.array(F.lit("all"), F.col("_g"))).alias("grp"), "value") \
        .where(F.col("value").isNotNull())
    stats = grouped.groupBy("column", "grp").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    med = exact_quantiles(grouped, ["column", "grp"], "value", [0.5], ["median"]).drop("n")
    stats = stats.join(med, ["column", "grp"]).withColumn("_w", (F.col("_max") - F.col("_min")) / F.lit(bins))
    idx = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_min")) / F.col("_w")), F.lit(bins - 1))).cast("int")
    counts = grouped.join(F.broadcast(stats.select("column", "grp", "_min", "_w")), ["column", "grp"]) \
        .groupBy("column", "grp", idx.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    allbins = stats.select("column", "grp", "_min", "_w", "median",
                           F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (allbins.join(counts, ["column", "grp", "bin"], "left")
            .select("column", "grp", "bin", (F.col("_min") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_min") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"), "median"))


HISTOGRAM_BINS_SQL = f"""
WITH l AS ({_union_sql([f"SELECT '{c}' AS col, {c}::DOUBLE AS value, {LABEL}::VARCHAR AS g FROM credit_accounts" for c in HISTOGRAM_COLUMNS])}),
g AS (SELECT col, 'all' AS grp, value FROM l UNION ALL SELECT col, g, value FROM l),
s AS (SELECT col, grp, min(value) AS mn, max(value) AS mx, (max(value) - min(value)) / 60 AS w, quantile_cont(value, 0.5) AS median
      FROM g WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT g.col, g.grp, CASE WHEN s.w = 0 THEN 0 ELSE least(floor((g.value - s.mn) / s.w), 59) END::INTEGER AS bin, count(*) AS cnt
      FROM g JOIN s ON s.col = g.col AND s.grp = g.grp WHERE g.value IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT s.*, range::INTEGER AS bin FROM s, range(0, 60))
SELECT b.col AS "column", b.grp, b.bin, b.mn + b.bin * b.w AS lower, b.mn + (b.bin + 1) * b.w AS upper,
  coalesce(c.cnt, 0)::BIGINT AS cnt, b.median::DOUBLE AS median
FROM b LEFT JOIN c ON c.col = b.col AND c.grp = b.grp AND c.bin = b.bin
"""


def correlations(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair of columns, from one distributed pass.

    Only one row, with a value per pair, reaches the driver.  A constant column
    has no correlation (NULL), including with itself.  Each pair leaves out only
    the rows in which one of its own columns is NULL.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    # Sums of squares instead of corr, which divides by zero if a column is constant.
    values = df.select(*[F.col(c).cast("double") for c in cols]).agg(*[F.stddev_pop(c) for c in cols], *[
        total(a, b) for a, b in pairs for total in (F.regr_sxy, F.regr_sxx, F.regr_syy)]).first()
    found = {(c, c): 1.0 if spread else None for c, spread in zip(cols, values)}
    for i, (a, b) in enumerate(pairs):
        both, one, other = values[len(cols) + 3 * i:len(cols) + 3 * i + 3]
        found[a, b] = found[b, a] = both / (one ** 0.5 * other ** 0.5) if one and other else None
    rows = [(a, b, found[a, b]) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


FEATURE_CORRELATIONS_SQL = _union_sql(
    [f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
     f"{'1.0' if a == b else f'corr({a}, {b})'} END::DOUBLE AS corr FROM credit_accounts"
     for a in FEATURE_COLUMNS for b in FEATURE_COLUMNS])


def means_by_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Mean of every feature per class; repayment-status rows carry their month."""
    cols = [c for c in FEATURE_COLUMNS if c != label]
    long = df.select(F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("x")) \
        .select("label", "x.*")
    months = F.create_map(*[F.lit(x) for p in PAY for x in (p, 1 if p == "pay_0" else int(p[-1]))])
    return long.groupBy("label", "column").agg(F.avg("value").alias("mean")).select(
        "label", "column", F.try_element_at(months, F.col("column")).cast("int").alias("month"), "mean")


MEANS_BY_LABEL_SQL = _union_sql([
    f"SELECT {LABEL}::INTEGER AS label, '{c}' AS \"column\", "
    f"{('1' if c == 'pay_0' else c[-1]) if c in PAY else 'NULL'}::INTEGER AS month, avg({c})::DOUBLE AS mean FROM credit_accounts GROUP BY 1"
    for c in FEATURE_COLUMNS if c != LABEL])


def default_rate_by(df: DataFrame, dims: Sequence[str] = ("pay_0", "education", "marriage"),
                    label: str = LABEL) -> DataFrame:
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("value")) for d in dims])).alias("x")) \
        .select("x.*", "_y")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("cnt"),
                                                  F.round(F.avg("_y") * 100, 2).alias("default_rate"))


DEFAULT_RATE_BY_SQL = _union_sql([
    f"SELECT '{d}' AS dimension, {d}::INTEGER AS value, count(*)::BIGINT AS cnt, round(avg({LABEL}) * 100, 2) AS default_rate "
    f"FROM credit_accounts GROUP BY 2" for d in ("pay_0", "education", "marriage")])

_CREDIT_TYPES = {"id": "bigint", "limit_bal": "double", **{c: "int" for c in
                  ("sex", "education", "marriage", "age", *PAY, LABEL)}, **{c: "double" for c in (*BILL, *PAY_AMT)}}
PROFILE_COLUMNS_SQL = _union_sql([
    f"SELECT '{c}' AS \"column\", '{_CREDIT_TYPES[c]}' AS type, count_if({c} IS NULL)::BIGINT AS nulls,"
    f" coalesce(round(count_if({c} IS NULL) * 100.0::DOUBLE / nullif(count(*), 0), 2), 0.0) AS null_pct,"
    f" count(DISTINCT {c})::BIGINT AS \"distinct\", count(*)::BIGINT AS rows,"
    f" (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(FEATURE_COLUMNS)} FROM credit_accounts)))::BIGINT AS duplicate_rows"
    f" FROM credit_accounts" for c in RAW_COLUMNS])

REPORT_RESULTS = ("profile_columns", "describe_numeric", "code_audit", "class_balance", "iqr_outliers",
                  "histogram_bins", "feature_correlations", "means_by_label", "default_rate_by")


def report_tables(df: DataFrame) -> dict[str, DataFrame]:
    return {"profile_columns": profile_columns(df), "describe_numeric": describe_numeric(df),
            "code_audit": code_audit(df), "class_balance": class_balance(df), "iqr_outliers": iqr_outliers(df),
            "histogram_bins": histogram_bins(df), "feature_correlations": correlations(df),
            "means_by_label": means_by_label(df), "default_rate_by": default_rate_by(df)}


def load_credit(spark: SparkSession, path: str, label_source: str | None = None) -> DataFrame:
    """Read credit accounts, renaming a dotted label column (as in exported CSVs) on load."""
    df = spark.read.parquet(path)
    if label_source and label_source in df.columns:
        df = df.withColumnRenamed(label_source, LABEL)
    return df


def credit_profile_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Compute every exploratory table once and publish each under its name."""
    counts = io.publish(report_tables(df), path=path)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "result string, rows bigint")


# ---------------------------------------------------------------- jobs on a table folder

def _credit(spark, base):
    return load(spark, base, "credit_accounts")


def run_clean_credit(spark, base):
    return clean_credit(_credit(spark, base))


def run_credit_cleaning_counts(spark, base):
    return cleaning_counts(_credit(spark, base))


def run_history_features(spark, base):
    return history_features(clean_credit(_credit(spark, base)))


def run_ratio_features(spark, base):
    return ratio_features(clean_credit(_credit(spark, base)))


def run_credit_feature_build(spark, base):
    features, scaler = credit_feature_build(_credit(spark, base))
    path = output_dir(spark, "credit_features")
    io.write_table(scaler, f"{path}/scaler")
    io.write_table(features, f"{path}/features")
    return spark.read.parquet(f"{path}/features")


def run_pca_variance(spark, base):
    return pca_variance(credit_feature_build(_credit(spark, base))[0])


def run_risk_factors(spark, base):
    return risk_factors(_credit(spark, base))


def run_binary_metrics(spark, base):
    return binary_metrics(standin_scored(_credit(spark, base)))


def run_roc_auc(spark, base):
    return roc_curve(standin_scored(_credit(spark, base)))


def run_regression_metrics(spark, base):
    return regression_metrics(_credit(spark, base), "bill_amt1", "bill_amt2")


def run_stratified_split(spark, base):
    return stratified_split(_credit(spark, base))


def run_profile_columns(spark, base):
    return profile_columns(_credit(spark, base))


def run_describe_numeric(spark, base):
    return describe_numeric(_credit(spark, base))


def run_code_audit(spark, base):
    return code_audit(_credit(spark, base))


def run_class_balance(spark, base):
    return class_balance(_credit(spark, base))


def run_iqr_outliers(spark, base):
    return iqr_outliers(_credit(spark, base))


def run_histogram_bins(spark, base):
    return histogram_bins(_credit(spark, base))


def run_feature_correlations(spark, base):
    return correlations(_credit(spark, base))


def run_means_by_label(spark, base):
    return means_by_label(_credit(spark, base))


def run_default_rate_by(spark, base):
    return default_rate_by(_credit(spark, base))


def run_credit_profile_report(spark, base):
    df = load_credit(spark, f"{base.rstrip('/')}/credit_accounts.parquet", "default.payment.next.month")
    return credit_profile_report(spark, df, output_dir(spark, "credit_profile"))

"""Free-text parsers of the postings jobs, on the documented examples plus odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import postings as P


def _one(spark, fn, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(fn("t").alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("30-60K", (30, 60)), ("3-5万", (30, 50)), ("1-1.3万·13薪", (10, 13)), ("7.5千-1.3万", (7, 13)),
    ("1.5-3万/月", (15, 30)), ("15K以上", (15, 30)), ("面议", (None, None)), (None, (None, None)),
    ("", (None, None)), ("0-0K", (None, None)), ("15k-25k", (None, None)), ("15-25k", (15, 25)),
])
def test_salary_basic(spark, text, expected):
    r = _one(spark, P.salary_basic, text)
    assert (r["lower"], r["high"]) == expected


@pytest.mark.parametrize("text,expected", [
    ("150-250元/天", (3, 5)), ("8000-10000元", (8, 10)), ("1.9-3.5万", (19, 35)), ("1.5-3万/月", (None, None)),
    ("面议", (None, None)), ("10000-8000元", (8, 10)), ("7.5千-1.3万", (7, 13)), ("20K以上", (20, 40)),
    ("15-25K·14薪", (15, 25)),
])
def test_salary_extended(spark, text, expected):
    r = _one(spark, P.salary_extended, text)
    assert (r["lower"], r["high"]) == expected


@pytest.mark.parametrize("text,basic,extended", [
    ("中专", "大专", "高中"), ("本科及以上", "本科", "本科"), ("学历不限", "学历不限", "学历不限"), (None, "", ""),
    ("  硕士 ", "硕士", "硕士"),
])
def test_education(spark, text, basic, extended):
    assert _one(spark, P.education_basic, text) == basic
    assert _one(spark, P.education_extended, text) == extended


@pytest.mark.parametrize("text,basic,bands", [
    ("3年以上", "3年以上", ""), ("3-5 年", "3-5年", "3-5年"), ("5-10 年", "5-10年", "5-10年"), ("1-3年", "1-3年", "1-3年"), ("在校/应届", "应届", "应届"),
    ("经验不限", "经验不限", "经验不限"), ("5 年 经验", "5年以上", ""), (None, "", ""),
])
def test_experience(spark, text, basic, bands):
    assert _one(spark, P.work_year_basic, text) == basic
    assert _one(spark, P.work_year_bands, text) == bands


@pytest.mark.parametrize("text,expected", [
    ("互联网/电子商务民营10000人以上", ("互联网/电子商务", "10000人以上")),
    ("上市公司500-999人", ("上市公司", "500-999人")),
    ("IT服务", ("IT服务", "")), ("", ("", "")), (None, ("", "")),
    ("金融少于50人", ("金融", "少于50人")),
])
def test_split_company_info(spark, text, expected):
    r = _one(spark, P.split_company_info, text)
    assert (r["com_type"], r["com_size"]) == expected


@pytest.mark.parametrize("text,band", [("50-150人", ""), ("上市公司", "1000-9999人"), ("万人以上", "10000人以上"),
                                       (None, "")])
def test_company_size(spark, text, band):
    assert _one(spark, P.company_size_band, text) == band


def test_area_split(spark):
    df = spark.createDataFrame([("北京·海淀区",), ("上海-浦东新区",), ("深圳",), ("",), (None,)], "a string")
    got = [tuple(r["s"]) for r in df.select(P.split_area("a").alias("s")).collect()]
    assert got == [("北京", "海淀区"), ("上海", "浦东新区"), ("深圳", "深圳"), ("未知", "未知"), ("未知", "未知")]


def test_merge_fill_laws(spark, small):
    from tessera.sources.tables import load
    cards = load(spark, small, "job_cards")
    at = F.to_timestamp(F.lit(P.UPSERT_AS_OF))
    target = P.clean_postings(cards.where(F.col("crawled_at") < at))
    incoming = P.clean_postings(cards.where(F.col("crawled_at") >= at))
    merged = P.merge_fill(target, incoming).cache()
    keys = ["job_name", "com_name"]
    assert merged.join(target, keys, "left_anti").where("origin <> 'inserted'").count() == 0
    assert target.join(merged, keys, "left_anti").count() == 0
    assert merged.groupBy(*keys).count().where("count > 1").count() == 0
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in P.FILL_FIELDS])
    changed = merged.join(t, keys).where(" OR ".join(f"(t_{c} <> '' AND t_{c} <> {c})" for c in P.FILL_FIELDS))
    assert changed.count() == 0
    again = P.merge_fill(merged.drop("origin"), incoming)
    assert again.where("origin <> 'kept'").count() == 0

"""Jobs on raw pages, card lines and company names."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tessera.operators.name_labels import infer_labels
from tessera.plans import card_lines, postings
from tessera.sources.tables import load


class Listings(HTMLParser):
    """Title, company and area of each listing, read with a real HTML parser."""

    FIELDS = {"jname": "title", "job-title": "title", "cname": "company", "area": "area"}

    def __init__(self):
        super().__init__()
        self.cards, self.field, self.depth = [], None, 0

    def handle_starttag(self, tag, attrs):
        classes = (dict(attrs).get("class") or "").split()
        if "joblist-item" in classes:
            self.cards.append(dict.fromkeys(("title", "company", "area")))
        named = [self.FIELDS[c] for c in classes if c in self.FIELDS]
        if self.field:
            self.depth += tag != "br"
        elif named and self.cards and self.cards[-1][named[0]] is None:
            self.field, self.depth = named[0], 1
            self.cards[-1][self.field] = ""

    def handle_endtag(self, tag):
        if self.field:
            self.depth -= 1
            self.field = self.field if self.depth else None

    def handle_data(self, data):
        if self.field:
            self.cards[-1][self.field] += data


def test_card_lines(spark):
    # Made-up cards in the layout of text cards.
    cards = [(1, ["数据工程师", "周女士·HR", "急聘", "30-45K", "500-1000人", "3-5年", "硕士", "广州", "定期体检", "民营", "禾峰软件股份有限公司"]),
             (2, [" 分析师 ", "面议", "南京·江北区", "双休", "双休", "云启集团", "经验不限"]), (3, []), (4, None), (5, ["助理"])]
    frame = spark.createDataFrame(cards, "card_id long, lines array<string>")
    cities = spark.createDataFrame([("广州",)], "city string")
    rows = {row.card_id: row for row in card_lines.classify_card_lines(frame, cities=cities).collect()}
    assert tuple(rows[1])[1:] == ("数据工程师", "30-45K", "广州", "硕士", "3-5年", "禾峰软件股份有限公司", "民营", "500-1000人", ["定期体检"])
    assert tuple(rows[2])[1:] == ("分析师", "面议", "南京·江北区", "", "经验不限", "云启集团", "", "", ["双休"])
    assert set(rows) == {1, 2, 5} and rows[5].tags == []


def test_text_cards_are_read(spark, small):
    read = card_lines.run_classify_card_lines(spark, small)
    filled = read.agg(*[F.avg((F.col(c) != "").cast("int")).alias(c) for c in ("salary_str", "location", "company")]).first()
    assert min(filled) > 0.75, filled
    merged, counts = card_lines.multi_source_merge(load(spark, small, "job_cards"))
    assert merged.groupBy("job_name", "com_name").count().where("count > 1").count() == 0 and counts.first()


def test_names_suggest_labels(spark):
    # Made-up company names.
    known = [(f"{a}{b}银行", "finance") for a in "甲乙丙丁" for b in "子丑寅"] + [(f"{a}{b}药业", "health") for a in "甲乙丙丁" for b in "子丑寅"]
    names = spark.createDataFrame([("戊辰银行",), ("戊辰药业",), ("戊辰",), ("",), (None,), ("甲子银行",)], "name string")
    found = {row.name: row.label for row in infer_labels(names, spark.createDataFrame(known, "name string, label string")).collect()}
    assert found == {"戊辰银行": "finance", "戊辰药业": "health", "甲子银行": "finance"}
    assert infer_labels(names, spark.createDataFrame([], "name string, label string")).count() == 0


def test_backfill_fills_each_field(spark):
    # Made-up postings and registry.
    registry = spark.createDataFrame([(1, "甲公司", "银行", "20-99人"), (2, " 甲公司", None, "50-150人"), (3, "乙公司", "", "")],
                                     "entry_no long, com_name string, com_type string, com_size string")
    rows = [(1, "甲公司", "", ""), (2, "甲公司", "保险", None), (3, "甲公司", "保险", "x"), (4, "丙", None, "")]
    out, counts = postings.company_backfill(spark.createDataFrame(rows, "id long, com_name string, com_type string, com_size string"), registry)
    assert sorted(map(tuple, out.select("id", "com_type", "com_size", "filled_from").collect())) == [
        (1, "银行", "50-150人", "registry"), (2, "保险", "50-150人", "registry"), (3, "保险", "x", ""), (4, "", "", "")]
    assert tuple(counts.first()) == (2, 0, 1)


def test_industries(spark, odd):
    cards = load(spark, odd, "job_cards")
    rows = postings.classify_industry(cards)
    assert rows.count() == cards.count() and rows.where("industry is null or industry = ''").count() == 0
    assert {row.source for row in rows.select("source").distinct().collect()} <= {"text", "name", "default"}

"""Quote-feed line parser on made-up feed lines."""

from __future__ import annotations

from tessera.plans.market import quotes_from_feed


def test_feed_lines_skip_and_parse(spark):
    lines = [
        (1, 'var hq_str_sh000001="上证指数,100,3000.5,3010.25,9";'),
        (2, 'var hq_str_sz399001="";'),
        (3, 'var hq_str_sh600000="浦发银行,1,2";'),
        (4, 'var hq_str_sh600519="贵州茅台,5,abc,1500,7,extra";'),
        (5, "not a feed line"),
        (6, None),
    ]
    df = spark.createDataFrame(lines, "n int, line string")
    got = {r["n"]: (r["code"], r["name"], r["prev_close"], r["price"]) for r in quotes_from_feed(df).collect()}
    assert got == {1: ("sh000001", "上证指数", 3000.5, 3010.25), 4: ("sh600519", "贵州茅台", None, 1500.0)}

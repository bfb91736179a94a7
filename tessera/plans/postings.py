"""Job-posting cleaning, merging and reporting.

Input: ``job_cards``, crawled postings as they arrive.  ``list`` cards carry
structured text fields; ``text`` cards carry only unlabelled ``lines``.
``company_registry`` is a curated company lookup.

Free-text parsing is written as ordered rule lists (data) evaluated as
column expressions: the first rule that hits gives the result, and
everything stays inside Spark's generated code.  The cleaned postings table
keeps the first surviving card per (job, company); de-duplication uses a
``min`` over a struct led by ``card_id``, which Spark aggregates partially on
the map side, so a company that posts very often never lands in one task
with all its rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import blank_to, first_match, pct
from tessera.operators.name_labels import infer_labels
from tessera.operators.relational import attach_scalars, top_k
from tessera.session import database_url, output_dir
from tessera.sources import io
from tessera.sources.tables import load

log = logging.getLogger(__name__)

UNKNOWN = "未知"
SEP = "[-~至到]"
NUM = r"([\d.]+)"

# Degree labels, basic list: (pattern, label), first hit wins.
EDUCATION_BASIC = [("博士", "博士"), ("硕士", "硕士"), ("本科", "本科"), ("大专", "大专"),
                   ("中专|中技", "大专"), ("高中", "高中"), ("学历不限", "学历不限")]
# Degree labels, extended list.
EDUCATION_EXTENDED = [("博士", "博士"), ("硕士", "硕士"), ("本科", "本科"), ("大专", "大专"),
                      ("高中|中专", "高中"), ("不限", "学历不限")]
# Experience bands: (pattern, label), first hit wins.
EXPERIENCE_BANDS = [("应届|在校|实习|管培|培训生|校招", "应届"), ("1年以下|1年以内|无需经验|无经验", "应届"),
                    ("1-3年|1-3 年", "1-3年"), ("3-5年|3-5 年", "3-5年"), ("5-10年|5-10 年", "5-10年"),
                    ("10年|十年以上", "10年以上"), ("不限", "经验不限")]
# Head-count bands from free company text.
COMPANY_SIZE_RULES = [("10000人以上|万人以上", "10000人以上"), ("1000-9999人|1000-10000人", "1000-9999人"),
                      ("500-999人|500-1000人", "500-999人"), ("100-499人|100-500人", "100-499人"),
                      ("50-99人|50-100人", "50-99人"), ("20-99人|20-100人", "20-99人"),
                      ("20人以下|1-20人|少于20人", "20人以下"), ("上市", "1000-9999人")]
# Industry labels that mean the same thing: alias -> label.
INDUSTRY_ALIASES = {"互联网/IT": "互联网"}
OWNERSHIP_WORDS = ("民营", "国企", "外资", "合资", "事业单位")
SIZE_TEXT = r"(\d+人以上|\d+-\d+人|少于\d+人)"

EDUCATION_ORDER = ("博士", "硕士", "本科", "大专")
EXPERIENCE_ORDER = ("应届", "1-3年", "3-5年", "5-10年", "10年以上")
BENEFIT_STOPWORDS = ("其他", "等", "及")
FACET_DEFAULTS = {"city": ["北京", "上海"], "education": ["本科", "大专", "硕士"],
                  "work_year": ["1-3年", "3-5年"], "com_type": ["互联网"], "com_size": ["100-499人"]}
COVERAGE_FIELDS = ("job_name", "com_name", "salary_lower", "salary_high", "education", "work_year",
                   "com_type", "com_size", "job_benefits", "city", "district")
POSTING_COLS = ["id", "job_name", "com_name", "salary_lower", "salary_high", "education", "work_year",
                "com_type", "com_size", "job_benefits", "city", "district", "job_area"]
UPSERT_AS_OF = "2026-03-01 00:00:00"


def rules(pairs: Sequence[tuple[str, str]]) -> list[tuple[list[str], str]]:
    return [([p], label) for p, label in pairs]


# ---------------------------------------------------------------- salary

def _num(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9.]", "").try_cast("double")


def _trunc(c: Column) -> Column:
    return c.try_cast("int")


def _none() -> Column:
    return F.struct(F.lit(None).cast("int").alias("lower"), F.lit(None).cast("int").alias("high"))


def _basic_text(raw: Column) -> Column:
    s = F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), " ", "")
    s = F.regexp_replace(s, "·1[3-6]薪", "")
    return F.replace(F.replace(F.replace(s, F.lit("万/月"), F.lit("万")), F.lit("千/月"), F.lit("千")),
                     F.lit("/月"), F.lit(""))


_B1 = NUM + r"千\s*" + SEP + r"\s*" + NUM + "万"
_B2 = "(?i)" + NUM + r"\s*" + SEP + r"\s*" + NUM + r"\s*(万|千|K)?"
_B3 = "(?i)" + NUM + r"\s*(万|千|K)\s*以上"


def _basic_parts(s: Column) -> Column:
    """Numbers captured by each basic-dialect rule (NULL when the rule does not match)."""
    m2 = F.when(F.regexp_extract(s, _B2, 3) == "万", F.lit(10.0)).otherwise(F.lit(1.0))
    m3 = F.when(F.regexp_extract(s, _B3, 2) == "万", F.lit(10.0)).otherwise(F.lit(1.0))
    hit = lambda p, v: F.when(s.rlike(p), v)
    return F.struct(hit(_B1, _num(F.regexp_extract(s, _B1, 1))).alias("a1"),
                    hit(_B1, _num(F.regexp_extract(s, _B1, 2))).alias("b1"),
                    hit(_B2, _num(F.regexp_extract(s, _B2, 1)) * m2).alias("a2"),
                    hit(_B2, _num(F.regexp_extract(s, _B2, 2)) * m2).alias("b2"),
                    hit(_B3, _num(F.regexp_extract(s, _B3, 1)) * m3).alias("v3"))


def _basic_pick(raw: Column, m: Column) -> Column:
    pair = lambda lo, hi: F.struct(_trunc(lo).alias("lower"), _trunc(hi).alias("high"))
    return (F.when(raw.isNull() | (F.trim(raw) == ""), _none())
            .when(m["a1"].isNotNull() & m["b1"].isNotNull(), pair(m["a1"], m["b1"] * 10))
            .when((m["a2"] > 0) & (m["b2"] > 0), pair(m["a2"], m["b2"]))
            .when(m["v3"].isNotNull(), pair(m["v3"], m["v3"] * 2))
            .otherwise(_none()))


def salary_basic(salary: str | Column) -> Column:
    """Monthly (lower, high) in thousands, basic dialect, as a struct of ints.

    A single expression, for small inputs; ``add_salary`` evaluates the same
    rules in stages so each intermediate is computed once per row.
    """
    raw = F.col(salary) if isinstance(salary, str) else salary
    return _basic_pick(raw, _basic_parts(_basic_text(raw)))


_E1 = NUM + "-" + NUM + "元/天"
_E2 = r"^(\d+)\s*" + SEP + r"\s*(\d+)\s*元$"
_E3 = NUM + r"千\s*" + SEP + r"\s*" + NUM + "万"
_E4 = "(?i)^" + NUM + r"\s*" + SEP + r"\s*" + NUM + r"\s*(万|千|K)?$"
_E5 = NUM + r"\s*(万|K|k)\s*以上"


def _extended_text(raw: Column) -> Column:
    s = F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), " ", "")
    return F.regexp_replace(s, r"·\d+薪", "")


def _extended_parts(s: Column) -> Column:
    hit = lambda p, v: F.when(s.rlike(p), v)
    m4 = F.when(F.regexp_extract(s, _E4, 3) == "万", F.lit(10.0)).otherwise(F.lit(1.0))
    m5 = F.when(F.regexp_extract(s, _E5, 2) == "万", F.lit(10.0)).otherwise(F.lit(1.0))
    return F.struct(
        hit(_E1, _trunc(_num(F.regexp_extract(s, _E1, 2))) * F.lit(22) / F.lit(1000)).alias("daily"),
        hit(_E2, _trunc(F.regexp_extract(s, _E2, 1).try_cast("double") / 1000)).alias("lo2"),
        hit(_E2, _trunc(F.regexp_extract(s, _E2, 2).try_cast("double") / 1000)).alias("hi2"),
        hit(_E3, _num(F.regexp_extract(s, _E3, 1))).alias("a3"),
        hit(_E3, _num(F.regexp_extract(s, _E3, 2))).alias("b3"),
        hit(_E4, _trunc(_num(F.regexp_extract(s, _E4, 1)) * m4)).alias("lo4"),
        hit(_E4, _trunc(_num(F.regexp_extract(s, _E4, 2)) * m4)).alias("hi4"),
        hit(_E5, _trunc(_num(F.regexp_extract(s, _E5, 1)) * m5)).alias("v5"))


def _extended_pick(raw: Column, m: Column) -> Column:
    in_range = lambda v: (v >= 1) & (v < 500)
    pair = lambda lo, hi: F.struct(lo.cast("int").alias("lower"), hi.cast("int").alias("high"))
    ordered = lambda lo, hi: pair(F.least(lo, hi), F.greatest(lo, hi))
    return (F.when(raw.isNull() | (F.trim(raw) == "") | (raw == "面议"), _none())
            .when(m["daily"].isNotNull(), pair(F.greatest(F.lit(1), _trunc(m["daily"] * 0.7)),
                                               F.greatest(F.lit(2), _trunc(m["daily"]))))
            .when(in_range(m["lo2"]) & in_range(m["hi2"]), ordered(m["lo2"], m["hi2"]))
            .when(m["a3"].isNotNull() & m["b3"].isNotNull(), pair(_trunc(m["a3"]), _trunc(m["b3"] * 10)))
            .when(in_range(m["lo4"]) & in_range(m["hi4"]), ordered(m["lo4"], m["hi4"]))
            .when(m["v5"].isNotNull(), pair(m["v5"], _trunc(m["v5"] * 2)))
            .otherwise(_none()))


def salary_extended(salary: str | Column) -> Column:
    """Monthly (lower, high) in thousands, extended dialect with daily and yuan pay."""
    raw = F.col(salary) if isinstance(salary, str) else salary
    return _extended_pick(raw, _extended_parts(_extended_text(raw)))


def salary_steps(dialect: str = "basic"):
    """The (text, parts, pick) stages of a salary dialect.

    ``text(raw)`` normalises the string, ``parts(text)`` captures each rule's
    numbers and ``pick(raw, parts)`` chooses the (lower, high) struct.  Callers
    that keep each stage's result (columns, or struct fields inside arrays)
    evaluate every stage once per value.
    """
    return ((_basic_text, _basic_parts, _basic_pick) if dialect == "basic"
            else (_extended_text, _extended_parts, _extended_pick))


def add_salary(df: DataFrame, src: str, out: str = "_salary", dialect: str = "basic") -> DataFrame:
    """Add a (lower, high) struct column parsed from ``src`` in three stages.

    The normalised text and the per-rule captures are separate columns, so
    Spark keeps them as separate projections instead of repeating the text
    clean-up inside every rule (which would also exceed generated-code size
    limits).
    """
    text, parts, pick = salary_steps(dialect)
    staged = df.withColumn("_sal_text", text(F.col(src)))
    staged = staged.withColumn("_sal_parts", parts(F.col("_sal_text")))
    return staged.withColumn(out, pick(F.col(src), F.col("_sal_parts"))).drop("_sal_text", "_sal_parts")


def normalize_salary(cards: DataFrame, dialect: str = "basic") -> DataFrame:
    parsed = add_salary(cards.select("card_id", "salary"), "salary", "_s", dialect)
    return parsed.select("card_id", "salary", F.col("_s.lower").alias("salary_lower"),
                         F.col("_s.high").alias("salary_high"))


_SALARY_PREP_SQL = """replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(
  salary, '^\\s+|\\s+$', '', 'g'), ' ', '', 'g'), '·1[3-6]薪', '', 'g'), '万/月', '万'), '千/月', '千'), '/月', '')"""

NORMALIZE_SALARY_BASIC_SQL = f"""
WITH p AS (SELECT card_id, salary, {_SALARY_PREP_SQL} AS s FROM job_cards),
x AS (SELECT *,
  TRY_CAST(regexp_extract(s, '([\\d.]+)千\\s*[-~至到]\\s*([\\d.]+)万', 1) AS DOUBLE) AS a1,
  TRY_CAST(regexp_extract(s, '([\\d.]+)千\\s*[-~至到]\\s*([\\d.]+)万', 2) AS DOUBLE) AS b1,
  TRY_CAST(regexp_extract(s, '(?i)([\\d.]+)\\s*[-~至到]\\s*([\\d.]+)\\s*(万|千|K)?', 1) AS DOUBLE)
    * CASE WHEN regexp_extract(s, '(?i)([\\d.]+)\\s*[-~至到]\\s*([\\d.]+)\\s*(万|千|K)?', 3) = '万' THEN 10.0 ELSE 1.0 END AS a2,
  TRY_CAST(regexp_extract(s, '(?i)([\\d.]+)\\s*[-~至到]\\s*([\\d.]+)\\s*(万|千|K)?', 2) AS DOUBLE)
    * CASE WHEN regexp_extract(s, '(?i)([\\d.]+)\\s*[-~至到]\\s*([\\d.]+)\\s*(万|千|K)?', 3) = '万' THEN 10.0 ELSE 1.0 END AS b2,
  TRY_CAST(regexp_extract(s, '(?i)([\\d.]+)\\s*(万|千|K)\\s*以上', 1) AS DOUBLE)
    * CASE WHEN regexp_extract(s, '(?i)([\\d.]+)\\s*(万|千|K)\\s*以上', 2) = '万' THEN 10.0 ELSE 1.0 END AS v3
  FROM p)
SELECT card_id, salary,
  CASE WHEN salary IS NULL OR trim(salary) = '' THEN NULL
       WHEN a1 IS NOT NULL AND b1 IS NOT NULL THEN trunc(a1)
       WHEN a2 > 0 AND b2 > 0 THEN trunc(a2) WHEN v3 IS NOT NULL THEN trunc(v3) END::INTEGER AS salary_lower,
  CASE WHEN salary IS NULL OR trim(salary) = '' THEN NULL
       WHEN a1 IS NOT NULL AND b1 IS NOT NULL THEN trunc(b1 * 10)
       WHEN a2 > 0 AND b2 > 0 THEN trunc(b2) WHEN v3 IS NOT NULL THEN trunc(v3 * 2) END::INTEGER AS salary_high
FROM x
"""


# ---------------------------------------------------------------- text fields

def education_basic(c: str | Column) -> Column:
    return first_match(F.trim(F.col(c) if isinstance(c, str) else c), rules(EDUCATION_BASIC), "", "rlike")


def education_extended(c: str | Column) -> Column:
    return first_match(F.trim(F.col(c) if isinstance(c, str) else c), rules(EDUCATION_EXTENDED), "", "rlike")


def work_year_basic(c: str | Column) -> Column:
    """Experience label keeping the captured numbers; first hit wins."""
    t = F.col(c) if isinstance(c, str) else c
    p_range, p_plus, p_exp = r"(\d+)-(\d+)\s*年", r"(\d+)年以上", r"(\d+)\s*年\s*经验"
    return (F.when(t.isNull(), F.lit(""))
            .when(t.rlike(p_range), F.concat(F.regexp_extract(t, p_range, 1), F.lit("-"),
                                             F.regexp_extract(t, p_range, 2), F.lit("年")))
            .when(t.rlike("应届|在校|实习生|培训生|管培生|校招"), F.lit("应届"))
            .when(t.rlike(p_plus), F.concat(F.regexp_extract(t, p_plus, 1), F.lit("年以上")))
            .when(t.rlike(p_exp), F.concat(F.regexp_extract(t, p_exp, 1), F.lit("年以上")))
            .when(t.contains("经验不限"), F.lit("经验不限"))
            .when(t.contains("一年以内"), F.lit("1-3年"))
            .when(t.contains("1年以内"), F.lit("应届"))
            .otherwise(F.lit("")))


def work_year_bands(c: str | Column) -> Column:
    return first_match(F.trim(F.col(c) if isinstance(c, str) else c), rules(EXPERIENCE_BANDS), "", "rlike")


def split_company_info(c: str | Column) -> Column:
    """(com_type, com_size) from concatenated industry, ownership and head count."""
    t = F.col(c) if isinstance(c, str) else c
    pattern = "(?:" + "|".join(OWNERSHIP_WORDS) + ")?" + SIZE_TEXT
    pos = F.regexp_instr(t, F.lit(pattern), 0)
    blank = t.isNull() | (F.trim(t) == "")
    com_type = F.when(blank, F.lit("")).when(pos > 0, F.trim(F.substring(t, F.lit(1), pos - 1))) \
        .otherwise(t)
    com_size = F.when(blank, F.lit("")).when(pos > 0, F.regexp_extract(t, pattern, 1)).otherwise(F.lit(""))
    return F.struct(com_type.alias("com_type"), com_size.alias("com_size"))


def company_size_band(c: str | Column) -> Column:
    return first_match(F.trim(F.col(c) if isinstance(c, str) else c), rules(COMPANY_SIZE_RULES), "", "rlike")


def split_area(c: str | Column) -> Column:
    """(city, district) from ``city·district``, ``city-district`` or a city alone."""
    t = F.col(c) if isinstance(c, str) else c
    pos = F.regexp_instr(t, F.lit("[·-]"), 0)
    city = F.trim(F.when(pos > 0, F.substring(t, F.lit(1), pos - 1)).otherwise(t))
    district = F.when(pos > 0, F.trim(F.substr(t, pos + 1))).otherwise(city)
    blank = t.isNull() | (F.trim(t) == "")
    return F.struct(F.when(blank, F.lit(UNKNOWN)).otherwise(city).alias("city"),
                    F.when(blank, F.lit(UNKNOWN)).otherwise(district).alias("district"))


def normalize_education(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", "education", education_basic("education").alias("education_basic"),
                        education_extended("education").alias("education_extended"))


def normalize_experience(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", "experience", work_year_basic("experience").alias("work_year_basic"),
                        work_year_bands("experience").alias("work_year_bands"))


def split_company_info_table(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", "com_info", split_company_info("com_info").alias("_c")) \
        .select("card_id", "com_info", "_c.com_type", "_c.com_size")


def normalize_company_size(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", "com_info", company_size_band("com_info").alias("size_band"))


def classify_industry(cards: DataFrame) -> DataFrame:
    """Industry from company text, else inferred from the company name; catch-all label last.

    Company text starts with the industry.  Cards without it take the label that
    their company's name suggests, learned from the names of cards that have one.
    """
    read = cards.select("card_id", "company", "com_info", split_company_info("com_info")["com_type"].alias("_text"))
    known = read.where(F.col("_text") != "").select(F.trim("company").alias("name"), F.col("_text").alias("label"))
    blank = read.where(F.col("_text") == "").select(F.trim("company").alias("name"))
    named = infer_labels(blank, known).withColumnRenamed("label", "_named")
    joined = read.join(named, (F.col("_text") == "") & (F.trim("company") == F.col("name")), "left")
    return joined.select("card_id", "company", "com_info",
                         F.when(F.col("_text") != "", F.col("_text")).otherwise(F.coalesce("_named", F.lit("其他"))).alias("industry"),
                         F.when(F.col("_text") != "", "text").when(F.col("_named").isNotNull(), "name").otherwise("default").alias("source"))


def _case_sql(col: str, pairs, default="''", trim=True) -> str:
    t = f"trim({col})" if trim else col
    arms = " ".join(f"WHEN regexp_matches({t}, '{p}') THEN '{label}'" for p, label in pairs)
    return f"CASE WHEN {col} IS NULL THEN {default} {arms} ELSE {default} END"


NORMALIZE_EDUCATION_SQL = f"""
SELECT card_id, education, {_case_sql('education', EDUCATION_BASIC)} AS education_basic,
  {_case_sql('education', EDUCATION_EXTENDED)} AS education_extended FROM job_cards
"""

NORMALIZE_EXPERIENCE_SQL = f"""
SELECT card_id, experience,
  CASE WHEN experience IS NULL THEN ''
    WHEN regexp_matches(experience, '(\\d+)-(\\d+)\\s*年') THEN regexp_extract(experience, '(\\d+)-(\\d+)\\s*年', 1) || '-' || regexp_extract(experience, '(\\d+)-(\\d+)\\s*年', 2) || '年'
    WHEN regexp_matches(experience, '应届|在校|实习生|培训生|管培生|校招') THEN '应届'
    WHEN regexp_matches(experience, '(\\d+)年以上') THEN regexp_extract(experience, '(\\d+)年以上', 1) || '年以上'
    WHEN regexp_matches(experience, '(\\d+)\\s*年\\s*经验') THEN regexp_extract(experience, '(\\d+)\\s*年\\s*经验', 1) || '年以上'
    WHEN contains(experience, '经验不限') THEN '经验不限' WHEN contains(experience, '一年以内') THEN '1-3年'
    WHEN contains(experience, '1年以内') THEN '应届' ELSE '' END AS work_year_basic,
  {_case_sql('experience', EXPERIENCE_BANDS)} AS work_year_bands
FROM job_cards
"""

NORMALIZE_COMPANY_SIZE_SQL = f"""
SELECT card_id, com_info, {_case_sql('com_info', COMPANY_SIZE_RULES)} AS size_band FROM job_cards
"""

_CI_PATTERN = "(?:" + "|".join(OWNERSHIP_WORDS) + ")?" + SIZE_TEXT
SPLIT_COMPANY_INFO_SQL = f"""
WITH m AS (SELECT card_id, com_info, regexp_extract(com_info, '{_CI_PATTERN}', 0) AS whole,
             regexp_extract(com_info, '{_CI_PATTERN}', 1) AS size FROM job_cards)
SELECT card_id, com_info,
  CASE WHEN com_info IS NULL OR trim(com_info) = '' THEN ''
       WHEN whole <> '' THEN trim(substr(com_info, 1, strpos(com_info, whole) - 1)) ELSE com_info END AS com_type,
  CASE WHEN com_info IS NULL OR trim(com_info) = '' THEN '' WHEN whole <> '' THEN size ELSE '' END AS com_size
FROM m
"""


# ---------------------------------------------------------------- cleaned postings

def clean_postings(cards: DataFrame, observations: list[Observation] | None = None) -> DataFrame:
    """Cleaned postings from list cards: one row per (job_name, com_name), first card wins.

    Steps: parse salary (basic dialect) and drop missing or non-positive
    ranges, swap reversed ranges, keep 1 <= lower and high <= 200; label
    degree and experience; split company info; split the area into city and
    district; then keep the lowest ``card_id`` per job and company among the
    rows that passed.  The salary checks are folded into the de-duplicating
    aggregate (rows that fail get no ordering key) instead of a filter, so
    the optimizer has no filter to push below the parse and the parse runs
    once per row.  When a list is passed, an observation with the row count
    after every step is appended to it (filled once the result is computed).
    """
    lst = cards.where(F.col("source") == "list")
    sal = add_salary(lst, "salary", "_s", "basic")
    lower, high = F.col("_s.lower"), F.col("_s.high")
    parsed = lower.isNotNull() & high.isNotNull() & (lower > 0) & (high > 0)
    in_range = parsed & (F.least(lower, high) >= 1) & (F.greatest(lower, high) <= 200)
    comp = split_company_info("com_info")
    area = split_area("area")
    rows = sal.select(
        F.col("card_id").alias("id"), F.coalesce("title", F.lit("")).alias("job_name"),
        F.coalesce("company", F.lit("")).alias("com_name"),
        F.least(lower, high).alias("salary_lower"), F.greatest(lower, high).alias("salary_high"),
        education_basic("education").alias("education"), work_year_basic("experience").alias("work_year"),
        comp["com_type"].alias("com_type"), comp["com_size"].alias("com_size"),
        F.coalesce("tags", F.lit("")).alias("job_benefits"), area["city"].alias("city"),
        area["district"].alias("district"), parsed.alias("_parsed"),
        F.when(in_range, F.col("card_id")).alias("_order"))
    if observations is not None:
        steps = Observation()
        observations.append(steps)
        rows = rows.observe(steps, F.count(F.lit(1)).alias("list_cards"),
                            F.count_if(F.col("_parsed")).alias("salary_parsed"),
                            F.count(F.col("_order")).alias("salary_in_range"))
    rows = rows.withColumn("job_area", F.concat_ws("·", "city", "district"))
    first = rows.groupBy("job_name", "com_name").agg(
        F.min_by(F.struct(*[F.col(c) for c in POSTING_COLS]), F.col("_order")).alias("r")) \
        .where(F.col("r").isNotNull()).select("r.*")
    if observations is not None:
        done = Observation()
        observations.append(done)
        first = first.observe(done, F.count(F.lit(1)).alias("deduplicated"))
    return first


def coverage_report(postings: DataFrame, cols: Sequence[str] = ("education", "work_year", "com_type",
                                                                "com_size")) -> DataFrame:
    """Filled share (percent) of the given fields in one pass."""
    total = F.count(F.lit(1))
    aggs = [F.round(F.try_divide(F.count_if(F.coalesce(F.col(c), F.lit("")) != "") * 100.0, total), 1)
            .alias(c) for c in cols]
    return postings.agg(*aggs)


def postings_clean_load(spark: SparkSession, cards: DataFrame, path: str, jdbc_url: str | None = None
                        ) -> tuple[DataFrame, dict]:
    """Build the cleaned postings, write them (file and, if given, database) and log counts."""
    obs: list[Observation] = []
    postings = clean_postings(cards, obs)
    io.write_table(postings, path)
    written = spark.read.parquet(path)
    if jdbc_url:
        io.write_jdbc(written, jdbc_url, "postings", truncate=True)
    counts = {name: value for o in obs for name, value in o.get.items()}
    counts["coverage"] = coverage_report(written).first().asDict()
    log.info("cleaned postings: %s", counts)
    return written, counts


def _postings(spark: SparkSession, base: str) -> DataFrame:
    return clean_postings(load(spark, base, "job_cards"))


_CLEAN_BASE_SQL = f"""
WITH b AS ({NORMALIZE_SALARY_BASIC_SQL}),
c AS (SELECT j.*, b.salary_lower AS lo, b.salary_high AS hi FROM job_cards j JOIN b ON b.card_id = j.card_id
      WHERE j.source = 'list'),
d AS (SELECT *, least(lo, hi) AS l2, greatest(lo, hi) AS h2 FROM c WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo > 0 AND hi > 0),
e AS (SELECT d.*, n.education_basic, x.work_year_basic, s.com_type AS ct, s.com_size AS cs,
        CASE WHEN area IS NULL OR trim(area) = '' THEN '{UNKNOWN}'
             WHEN regexp_matches(area, '[·-]') THEN trim(substr(area, 1, strpos(regexp_replace(area, '-', '·', 'g'), '·') - 1))
             ELSE trim(area) END AS city,
        CASE WHEN area IS NULL OR trim(area) = '' THEN '{UNKNOWN}'
             WHEN regexp_matches(area, '[·-]') THEN trim(substr(area, strpos(regexp_replace(area, '-', '·', 'g'), '·') + 1))
             ELSE trim(area) END AS district
      FROM d JOIN ({NORMALIZE_EDUCATION_SQL}) n ON n.card_id = d.card_id
      JOIN ({NORMALIZE_EXPERIENCE_SQL}) x ON x.card_id = d.card_id
      JOIN ({SPLIT_COMPANY_INFO_SQL}) s ON s.card_id = d.card_id
      WHERE l2 >= 1 AND h2 <= 200)
SELECT card_id AS id, coalesce(title, '') AS job_name, coalesce(company, '') AS com_name, l2::INTEGER AS salary_lower,
  h2::INTEGER AS salary_high, education_basic AS education, work_year_basic AS work_year, ct AS com_type, cs AS com_size,
  coalesce(tags, '') AS job_benefits, city, district, city || '·' || district AS job_area
FROM e QUALIFY row_number() OVER (PARTITION BY coalesce(title, ''), coalesce(company, '') ORDER BY card_id) = 1
"""

POSTINGS_CLEAN_LOAD_SQL = _CLEAN_BASE_SQL


# ---------------------------------------------------------------- merge and fill

def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


FILL_FIELDS = ("education", "work_year", "com_type", "com_size")


def merge_fill(target: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("job_name", "com_name"),
               fields: Sequence[str] = FILL_FIELDS) -> DataFrame:
    """Upsert that only fills blanks: one row per key with ``origin``.

    Target rows are all kept and their non-blank values never change; a blank
    field takes the incoming non-blank value ('updated'); incoming keys not in
    the target are inserted.  Incoming rows with a blank key are skipped.
    """
    keys = list(keys)
    inc = incoming
    for k in keys:
        inc = inc.where(~_blank(k))
    inc = inc.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in inc.columns if c not in keys]))
                                 .alias("r")).select(*keys, "r.*")
    t = target.select(*[F.col(c).alias(c if c in keys else f"t_{c}") for c in target.columns]) \
        .withColumn("_in_t", F.lit(True))
    i = inc.select(*[F.col(c).alias(c if c in keys else f"i_{c}") for c in inc.columns]) \
        .withColumn("_in_i", F.lit(True))
    j = t.join(i, keys, "full_outer")
    others = [c for c in target.columns if c not in keys]
    out_cols = []
    filled_any = F.lit(False)
    for c in others:
        if c in fields:
            fill = _blank(f"t_{c}") & ~_blank(f"i_{c}")
            filled_any = filled_any | fill
            val = F.when(fill, F.col(f"i_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            val = F.col(f"t_{c}")
        out_cols.append(F.when(F.col("_in_t"), val).otherwise(F.col(f"i_{c}")).alias(c))
    origin = (F.when(F.col("_in_t").isNull(), F.lit("inserted"))
              .when(F.col("_in_i") & filled_any, F.lit("updated")).otherwise(F.lit("kept")))
    order = [c for c in target.columns]
    return j.select(*keys, *out_cols, origin.alias("origin")).select(*order, "origin")


def merge_counts(merged: DataFrame, target: DataFrame, fields: Sequence[str] = FILL_FIELDS) -> DataFrame:
    """Updated and inserted counts and fills per field, as one row."""
    t = target.select("job_name", "com_name", *[F.col(f).alias(f"t_{f}") for f in fields])
    j = merged.join(t, ["job_name", "com_name"], "left")
    return j.agg(F.count_if(F.col("origin") == "updated").alias("updated"),
                 F.count_if(F.col("origin") == "inserted").alias("inserted"),
                 *[F.count_if((F.col("origin") == "updated") & (F.col(f) != F.coalesce(F.col(f"t_{f}"), F.lit("")))
                              ).alias(f"filled_{f}") for f in fields])


def incremental_postings_upsert(spark: SparkSession, cards: DataFrame, as_of: str = UPSERT_AS_OF,
                                path: str | None = None) -> DataFrame:
    """Merge postings crawled since ``as_of`` into those crawled before, as a new snapshot."""
    at = F.to_timestamp(F.lit(as_of))
    target = clean_postings(cards.where(F.col("crawled_at") < at))
    incoming = clean_postings(cards.where(F.col("crawled_at") >= at))
    merged = merge_fill(target, incoming)
    if path is None:
        return merged
    io.write_table(merged, path)
    written = spark.read.parquet(path)
    log.info("merged postings: %s", merge_counts(written, target).first().asDict())
    return written


def registry_fill(postings: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill blank company type and size from the newest registry entry of the same name."""
    reg = (registry.withColumn("com_name", F.trim("com_name")).groupBy("com_name")
           .agg(F.max_by(F.struct("com_type", "com_size"), "entry_no").alias("r"))
           .select("com_name", F.col("r.com_type").alias("r_type"), F.col("r.com_size").alias("r_size")))
    j = postings.join(reg, "com_name", "left")
    fill_t = _blank("com_type") & ~_blank("r_type")
    fill_s = _blank("com_size") & ~_blank("r_size")
    return j.select("id", "job_name", "com_name",
                    F.when(fill_t, F.col("r_type")).otherwise(F.col("com_type")).alias("com_type"),
                    F.when(fill_s, F.col("r_size")).otherwise(F.col("com_size")).alias("com_size"),
                    F.when(fill_t | fill_s, F.lit("registry")).otherwise(F.lit("")).alias("filled_from"))


REGISTRY_FILL_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
r AS (SELECT trim(com_name) AS com_name, com_type AS rt, com_size AS rs FROM company_registry
      QUALIFY row_number() OVER (PARTITION BY trim(com_name) ORDER BY entry_no DESC) = 1)
SELECT p.id, p.job_name, p.com_name,
  CASE WHEN (p.com_type IS NULL OR p.com_type = '') AND NOT (r.rt IS NULL OR r.rt = '') THEN r.rt ELSE p.com_type END AS com_type,
  CASE WHEN (p.com_size IS NULL OR p.com_size = '') AND NOT (r.rs IS NULL OR r.rs = '') THEN r.rs ELSE p.com_size END AS com_size,
  CASE WHEN ((p.com_type IS NULL OR p.com_type = '') AND NOT (r.rt IS NULL OR r.rt = ''))
         OR ((p.com_size IS NULL OR p.com_size = '') AND NOT (r.rs IS NULL OR r.rs = '')) THEN 'registry' ELSE '' END AS filled_from
FROM p LEFT JOIN r ON r.com_name = p.com_name
"""


def company_backfill(postings: DataFrame, registry: DataFrame,
                     aliases: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fill blank company type and size: registry first, else inferred from the name.

    Each field is filled by itself, from the newest registry entry that has it;
    what names suggest is learned from the registry.  Known values are never
    overwritten.  Alias labels are merged.  Returns the filled postings, with
    ``filled_from`` (registry, inferred or blank; registry if the two differ),
    and one row of counts: matched, inferred, and remaining with a blank field.
    """
    aliases = INDUSTRY_ALIASES if aliases is None else aliases
    fields = ("com_type", "com_size")
    entries = registry.select("entry_no", F.trim("com_name").alias("name"), *fields)
    newest = entries.groupBy("name").agg(*[F.max_by(F.when(~_blank(f), F.col(f)), F.when(~_blank(f), F.col("entry_no"))).alias(f"_r_{f}") for f in fields])
    joined = postings.join(newest, F.trim("com_name") == F.col("name"), "left").drop("name")
    for f in fields:
        asked = joined.where(_blank(f) & F.col(f"_r_{f}").isNull()).select(F.trim("com_name").alias("name"))
        guess = infer_labels(asked, entries.select("name", F.col(f).alias("label"))).withColumnRenamed("label", f"_n_{f}")
        joined = joined.join(guess, F.trim("com_name") == F.col("name"), "left").drop("name")
    from_registry = reduce(or_, [_blank(f) & F.col(f"_r_{f}").isNotNull() for f in fields])
    from_name = reduce(or_, [_blank(f) & F.col(f"_n_{f}").isNotNull() for f in fields])
    filled = {f: F.when(_blank(f), F.coalesce(f"_r_{f}", f"_n_{f}", F.lit(""))).otherwise(F.col(f)) for f in fields}
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    filled["com_type"] = F.coalesce(F.try_element_at(alias_map, filled["com_type"]), filled["com_type"])
    out = joined.select(*[c for c in postings.columns if c not in fields], *[value.alias(f) for f, value in filled.items()],
                        F.when(from_registry, "registry").when(from_name, "inferred").otherwise("").alias("filled_from"))
    counts = out.agg(F.count_if(F.col("filled_from") == "registry").alias("matched"),
                     F.count_if(F.col("filled_from") == "inferred").alias("inferred"),
                     F.count_if(_blank("com_type") | _blank("com_size")).alias("remaining"))
    return out, counts


# ---------------------------------------------------------------- reports

def _nonblank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != UNKNOWN)


def field_coverage(postings: DataFrame, fields: Sequence[str] = COVERAGE_FIELDS) -> DataFrame:
    """Filled count and percent per field, graded OK (> 80), WARN (> 50) or FAIL."""
    spark = postings.sparkSession
    cols = dict(postings.dtypes)
    filled = []
    for f in fields:
        cond = F.col(f).isNotNull() if cols[f] != "string" else _nonblank(f)
        filled.append(F.count_if(cond).alias(f))
    one = postings.agg(F.count(F.lit(1)).alias("total"), *filled)
    long = one.select("total", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])).alias("x")) \
        .select("x.field", "x.filled", "total")
    p = F.coalesce(pct("filled", "total", 1), F.lit(0.0))
    return long.withColumn("pct", p).withColumn(
        "status", F.when(F.col("pct") > 80, "OK").when(F.col("pct") > 50, "WARN").otherwise("FAIL"))


def _nb_sql(c):
    return f"({c} IS NOT NULL AND {c} <> '' AND {c} <> '{UNKNOWN}')"


FIELD_COVERAGE_SQL = "WITH p AS (" + _CLEAN_BASE_SQL + ")\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS field, count_if({_nb_sql(f) if f not in ('salary_lower', 'salary_high') else f + ' IS NOT NULL'})::BIGINT AS filled,"
    f" count(*)::BIGINT AS total, coalesce(round(count_if({_nb_sql(f) if f not in ('salary_lower', 'salary_high') else f + ' IS NOT NULL'}) * 100.0::DOUBLE / nullif(count(*), 0), 1), 0.0) AS pct,"
    f" CASE WHEN coalesce(round(count_if({_nb_sql(f) if f not in ('salary_lower', 'salary_high') else f + ' IS NOT NULL'}) * 100.0::DOUBLE / nullif(count(*), 0), 1), 0.0) > 80 THEN 'OK'"
    f" WHEN coalesce(round(count_if({_nb_sql(f) if f not in ('salary_lower', 'salary_high') else f + ' IS NOT NULL'}) * 100.0::DOUBLE / nullif(count(*), 0), 1), 0.0) > 50 THEN 'WARN' ELSE 'FAIL' END AS status FROM p"
    for f in COVERAGE_FIELDS)


def _mid() -> Column:
    return (F.col("salary_lower") + F.col("salary_high")) / F.lit(2.0)


def posting_kpis(postings: DataFrame) -> DataFrame:
    """Count, mean mid salary, top salary, most frequent city and city count."""
    cities = postings.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    top = cities.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("city").alias("c"))).alias("t"),
                     F.count(F.lit(1)).alias("city_count"))
    main = postings.agg(F.count(F.lit(1)).alias("total_jobs"), F.round(F.avg(_mid()), 1).alias("avg_salary"),
                        F.max("salary_high").alias("max_salary"))
    return attach_scalars(main, top).select(
        "total_jobs", "avg_salary", "max_salary", F.col("t.c").alias("top_city"),
        F.when(F.col("total_jobs") > 0, F.col("city_count")).alias("city_count"))


POSTING_KPIS_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}), c AS (SELECT city, count(*) AS n FROM p GROUP BY city)
SELECT (SELECT count(*) FROM p)::BIGINT AS total_jobs, (SELECT round(avg((salary_lower + salary_high) / 2.0), 1) FROM p) AS avg_salary,
  (SELECT max(salary_high) FROM p)::INTEGER AS max_salary,
  (SELECT city FROM c ORDER BY n DESC, city LIMIT 1) AS top_city,
  (SELECT CASE WHEN count(*) > 0 THEN count(*) END FROM c)::BIGINT AS city_count
"""


def _long(postings: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    return postings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).alias("value")) for c in cols])).alias("x")).select("x.*")


def category_distribution(postings: DataFrame, cols: Sequence[str] = ("city", "com_type", "com_size")
                          ) -> DataFrame:
    """Count and share per value of each column, blanks excluded, with column coverage."""
    long = _long(postings, cols).where(_nonblank("value"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    nb = counts.groupBy("column").agg(F.sum("cnt").alias("_nb"))
    total = postings.agg(F.count(F.lit(1)).alias("_all"))
    return (counts.join(F.broadcast(attach_scalars(nb, total)), "column")
            .select("column", "value", "cnt", pct("cnt", "_nb", 1).alias("pct"),
                    pct("_nb", "_all", 1).alias("coverage")))


CATEGORY_DISTRIBUTION_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
l AS (SELECT 'city' AS "column", city AS value FROM p UNION ALL SELECT 'com_type', com_type FROM p
      UNION ALL SELECT 'com_size', com_size FROM p),
c AS (SELECT "column", value, count(*) AS cnt FROM l WHERE {_nb_sql('value')} GROUP BY 1, 2),
n AS (SELECT "column", sum(cnt) AS nb FROM c GROUP BY 1)
SELECT c."column", c.value, c.cnt::BIGINT AS cnt, round(c.cnt * 100.0::DOUBLE / n.nb, 1) AS pct,
  round(n.nb * 100.0::DOUBLE / (SELECT count(*) FROM p), 1) AS coverage
FROM c JOIN n ON n."column" = c."column"
"""


def _ordered_positions(counts: DataFrame, label: str, order: Sequence[str], tail: list[Column]) -> DataFrame:
    """Number rows: listed labels first in list order, then the rest by ``tail``.

    ``counts`` is one row per label (already aggregated and small).
    """
    listed = F.array_position(F.array(*[F.lit(x) for x in order]), F.col(label))
    key = F.when(listed > 0, listed).otherwise(F.lit(len(order) + 1))
    w = Window.orderBy(key, *tail)
    return counts.withColumn("pos", F.row_number().over(w))


def education_distribution(postings: DataFrame, order: Sequence[str] = EDUCATION_ORDER) -> DataFrame:
    counts = postings.where(~_blank("education")).groupBy("education").agg(F.count(F.lit(1)).alias("cnt"))
    return _ordered_positions(counts, "education", order, [F.desc("cnt"), F.asc("education")]) \
        .select("pos", "education", "cnt")


EDUCATION_DISTRIBUTION_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}), c AS (SELECT education, count(*) AS cnt FROM p WHERE education <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY coalesce(list_position(['博士', '硕士', '本科', '大专'], education), 5), cnt DESC, education)::INTEGER AS pos,
  education, cnt::BIGINT AS cnt FROM c
"""


def top_companies(postings: DataFrame, k: int = 15) -> DataFrame:
    counts = postings.where(~_blank("com_name")).groupBy("com_name").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.desc("cnt"), F.asc("com_name")], k).select("rank", "com_name", "cnt")


TOP_COMPANIES_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}), c AS (SELECT com_name, count(*) AS cnt FROM p WHERE com_name <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY cnt DESC, com_name)::INTEGER AS rank, com_name, cnt::BIGINT AS cnt
FROM c ORDER BY rank LIMIT 15
"""


def salary_by_experience(postings: DataFrame, order: Sequence[str] = EXPERIENCE_ORDER) -> DataFrame:
    stats = postings.where(~_blank("work_year")).groupBy("work_year").agg(
        F.round(F.avg("salary_lower"), 1).alias("avg_low"), F.round(F.avg("salary_high"), 1).alias("avg_high"),
        F.round(F.avg(_mid()), 1).alias("avg_salary"), F.count(F.lit(1)).alias("cnt"))
    return _ordered_positions(stats, "work_year", order, [F.asc("work_year")]) \
        .select("pos", "work_year", "avg_low", "avg_high", "avg_salary", "cnt")


SALARY_BY_EXPERIENCE_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
s AS (SELECT work_year, round(avg(salary_lower), 1) AS avg_low, round(avg(salary_high), 1) AS avg_high,
        round(avg((salary_lower + salary_high) / 2.0), 1) AS avg_salary, count(*)::BIGINT AS cnt
      FROM p WHERE work_year <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY coalesce(list_position(['应届', '1-3年', '3-5年', '5-10年', '10年以上'], work_year), 6), work_year)::INTEGER AS pos,
  work_year, avg_low, avg_high, avg_salary, cnt FROM s
"""


def salary_histogram(postings: DataFrame, width: int = 10, upper: int = 70) -> DataFrame:
    """Left-closed bins of mid salary below ``upper``; every bin present."""
    spark = postings.sparkSession
    mids = postings.select(_mid().alias("mid")).where(F.col("mid") < upper).where(F.col("mid") >= 0)
    counts = mids.groupBy((F.floor(F.col("mid") / width) * width).cast("int").alias("lower")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    bins = spark.range(0, upper, width).select(F.col("id").cast("int").alias("lower"))
    return (bins.join(F.broadcast(counts), "lower", "left")
            .select("lower", F.concat(F.col("lower").cast("string"), F.lit("-"),
                                      (F.col("lower") + width).cast("string"), F.lit("K")).alias("label"),
                    F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


SALARY_HISTOGRAM_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
c AS (SELECT (floor((salary_lower + salary_high) / 2.0 / 10) * 10)::INTEGER AS lower, count(*) AS cnt
      FROM p WHERE (salary_lower + salary_high) / 2.0 < 70 GROUP BY 1),
b AS (SELECT range::INTEGER AS lower FROM range(0, 70, 10))
SELECT b.lower, b.lower || '-' || (b.lower + 10) || 'K' AS label, coalesce(c.cnt, 0)::BIGINT AS cnt
FROM b LEFT JOIN c ON c.lower = b.lower
"""


def benefit_terms(postings: DataFrame, k: int = 120, stopwords: Sequence[str] = BENEFIT_STOPWORDS) -> DataFrame:
    """The k most frequent benefit terms (>= 2 characters, not stop words)."""
    terms = postings.select(F.explode(F.split(F.col("job_benefits"), r"[/、，+\s]")).alias("term")) \
        .select(F.trim("term").alias("term"))
    terms = terms.where((F.length("term") >= 2) & ~F.col("term").isin(*stopwords))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.desc("cnt"), F.asc("term")], k).select("rank", "term", "cnt")


BENEFIT_TERMS_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
t AS (SELECT trim(unnest(regexp_split_to_array(job_benefits, '[/、，+\\s]'))) AS term FROM p),
c AS (SELECT term, count(*) AS cnt FROM t WHERE length(term) >= 2 AND term NOT IN ('其他', '等', '及') GROUP BY 1)
SELECT row_number() OVER (ORDER BY cnt DESC, term)::INTEGER AS rank, term, cnt::BIGINT AS cnt FROM c
ORDER BY rank LIMIT 120
"""


def facet_values(postings: DataFrame, defaults: dict[str, list[str]] | None = None) -> DataFrame:
    """Sorted distinct non-blank values per field, or the field's defaults when it has none."""
    spark = postings.sparkSession
    defaults = FACET_DEFAULTS if defaults is None else defaults
    fields = list(defaults)
    vals = _long(postings, fields, "field").where(_nonblank("value")).distinct()
    ranked = vals.withColumn("pos", F.row_number().over(Window.partitionBy("field").orderBy("value"))) \
        .withColumn("is_default", F.lit(False))
    present = vals.select("field").distinct()
    dflt = spark.createDataFrame([(f, i + 1, v, True) for f, vs in defaults.items() for i, v in enumerate(vs)],
                                 "field string, pos int, value string, is_default boolean")
    dflt = dflt.join(present, "field", "left_anti")
    return ranked.select("field", F.col("pos").cast("int"), "value", "is_default").unionByName(
        dflt.select("field", "pos", "value", "is_default"))


FACET_VALUES_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
l AS (SELECT DISTINCT * FROM (SELECT 'city' AS field, city AS value FROM p UNION ALL SELECT 'education', education FROM p
      UNION ALL SELECT 'work_year', work_year FROM p UNION ALL SELECT 'com_type', com_type FROM p
      UNION ALL SELECT 'com_size', com_size FROM p) WHERE {_nb_sql('value')}),
d AS (SELECT * FROM (VALUES ('city', 1, '北京'), ('city', 2, '上海'), ('education', 1, '本科'), ('education', 2, '大专'),
        ('education', 3, '硕士'), ('work_year', 1, '1-3年'), ('work_year', 2, '3-5年'), ('com_type', 1, '互联网'),
        ('com_size', 1, '100-499人')) t(field, pos, value))
SELECT field, row_number() OVER (PARTITION BY field ORDER BY value)::INTEGER AS pos, value, false AS is_default FROM l
UNION ALL SELECT field, pos::INTEGER, value, true FROM d WHERE field NOT IN (SELECT field FROM l)
"""

DIMENSIONS = ("city", "com_type", "com_size")


def combo_intensity(postings: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Postings per (city, com_type, com_size), blanks read as the unknown label."""
    return postings.select(*[blank_to(d, UNKNOWN).alias(d) for d in dims]).groupBy(*dims) \
        .agg(F.count(F.lit(1)).alias("intensity"))


def hiring_intensity(postings: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    combos = combo_intensity(postings, dims)
    long = combos.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("x"), "intensity") \
        .select("x.*", "intensity")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("combos"),
                                                  F.round(F.avg("intensity"), 2).alias("avg_intensity"))


_COMBOS_SQL = f"""
SELECT CASE WHEN city IS NULL OR city = '' THEN '{UNKNOWN}' ELSE city END AS city,
  CASE WHEN com_type IS NULL OR com_type = '' THEN '{UNKNOWN}' ELSE com_type END AS com_type,
  CASE WHEN com_size IS NULL OR com_size = '' THEN '{UNKNOWN}' ELSE com_size END AS com_size, count(*) AS intensity
FROM ({_CLEAN_BASE_SQL}) GROUP BY 1, 2, 3
"""

HIRING_INTENSITY_SQL = f"""
WITH c AS ({_COMBOS_SQL}),
l AS (SELECT 'city' AS dimension, city AS value, intensity FROM c UNION ALL SELECT 'com_type', com_type, intensity FROM c
      UNION ALL SELECT 'com_size', com_size, intensity FROM c)
SELECT dimension, value, count(*)::BIGINT AS combos, round(avg(intensity), 2) AS avg_intensity FROM l GROUP BY 1, 2
"""


def intensity_score(postings: DataFrame) -> DataFrame:
    """Each combination's intensity scaled to 0-100 and banded high, medium or low."""
    combos = combo_intensity(postings)
    rng = combos.agg(F.min("intensity").alias("_lo"), F.max("intensity").alias("_hi"))
    raw = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("intensity") - F.col("_lo")) / (F.lit(0.95) * (F.col("_hi") - F.col("_lo"))))
    score = F.round(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 1)
    out = attach_scalars(combos, rng).withColumn("score", score)
    return out.select("city", "com_type", "com_size", F.col("intensity").cast("bigint"), "score",
                      F.when(F.col("score") >= 65, "high").when(F.col("score") >= 30, "medium")
                      .otherwise("low").alias("level"))


INTENSITY_SCORE_SQL = f"""
WITH c AS ({_COMBOS_SQL}), r AS (SELECT min(intensity) AS lo, max(intensity) AS hi FROM c),
s AS (SELECT c.*, round(least(greatest(CASE WHEN r.hi = r.lo THEN 0.0
        ELSE 100.0 * (intensity - r.lo) / (0.95 * (r.hi - r.lo)) END, 0.0), 100.0), 1) AS score FROM c, r)
SELECT city, com_type, com_size, intensity::BIGINT AS intensity, score::DOUBLE AS score,
  CASE WHEN score >= 65 THEN 'high' WHEN score >= 30 THEN 'medium' ELSE 'low' END AS level FROM s
"""


def posting_digest(postings: DataFrame) -> DataFrame:
    """Long-form summary: total, mean salary, value counts and coverage, ranked per section."""
    total = postings.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("total").alias("section"), F.lit("").alias("label"), "value")
    avg = postings.agg(F.round(F.avg(_mid()), 1).alias("value")).select(
        F.lit("avg_salary").alias("section"), F.lit("").alias("label"), "value")
    long = _long(postings, ("city", "education", "work_year", "com_type", "com_size"), "section") \
        .where(_nonblank("value"))
    counts = long.groupBy("section", F.col("value").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    all_n = postings.agg(F.count(F.lit(1)).alias("_n"))
    cov = attach_scalars(postings.agg(*[F.count_if(_nonblank(c)).alias(c) for c in ("com_type", "com_size")]),
                         all_n)
    cov = cov.select(F.explode(F.array(*[F.struct(F.lit(c).alias("label"),
                                                  F.coalesce(pct(c, "_n", 1), F.lit(0.0)).alias("value"))
                                         for c in ("com_type", "com_size")])).alias("x")) \
        .select(F.lit("coverage").alias("section"), "x.label", "x.value")
    rows = total.unionByName(avg).unionByName(counts).unionByName(cov)
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("section").orderBy(F.desc("value"), F.asc("label"))))
    keep = ~F.col("section").isin("com_type", "com_size") | (F.col("rank") <= 3)
    return ranked.where(keep).select("section", "label", "value", F.col("rank").cast("int"))


POSTING_DIGEST_SQL = f"""
WITH p AS ({_CLEAN_BASE_SQL}),
l AS (SELECT 'city' AS section, city AS label FROM p UNION ALL SELECT 'education', education FROM p
      UNION ALL SELECT 'work_year', work_year FROM p UNION ALL SELECT 'com_type', com_type FROM p
      UNION ALL SELECT 'com_size', com_size FROM p),
r AS (SELECT 'total' AS section, '' AS label, count(*)::DOUBLE AS value FROM p
      UNION ALL SELECT 'avg_salary', '', round(avg((salary_lower + salary_high) / 2.0), 1) FROM p
      UNION ALL SELECT section, label, count(*)::DOUBLE FROM l WHERE {_nb_sql('label')} GROUP BY 1, 2
      UNION ALL SELECT 'coverage', 'com_type', coalesce(round(count_if({_nb_sql('com_type')}) * 100.0::DOUBLE / nullif(count(*), 0), 1), 0.0) FROM p
      UNION ALL SELECT 'coverage', 'com_size', coalesce(round(count_if({_nb_sql('com_size')}) * 100.0::DOUBLE / nullif(count(*), 0), 1), 0.0) FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY value DESC NULLS LAST, label)::INTEGER AS rank FROM r)
SELECT section, label, value, rank FROM k WHERE section NOT IN ('com_type', 'com_size') OR rank <= 3
"""

REPORT_RESULTS = ("posting_kpis", "category_distribution", "education_distribution", "top_companies",
                  "salary_by_experience", "salary_histogram", "benefit_terms", "facet_values",
                  "hiring_intensity", "posting_digest", "field_coverage")


def report_tables(postings: DataFrame) -> dict[str, DataFrame]:
    return {
        "posting_kpis": posting_kpis(postings),
        "category_distribution": category_distribution(postings),
        "education_distribution": education_distribution(postings),
        "top_companies": top_companies(postings),
        "salary_by_experience": salary_by_experience(postings),
        "salary_histogram": salary_histogram(postings),
        "benefit_terms": benefit_terms(postings),
        "facet_values": facet_values(postings),
        "hiring_intensity": hiring_intensity(postings),
        "posting_digest": posting_digest(postings),
        "field_coverage": field_coverage(postings),
    }


def postings_report(spark: SparkSession, cards: DataFrame, path: str) -> DataFrame:
    """Clean once (a written table shared by all results), then publish every report."""
    postings_path = f"{path}/postings"
    io.write_table(clean_postings(cards), postings_path)
    postings = spark.read.parquet(postings_path)
    counts = io.publish(report_tables(postings), path=path)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "result string, rows bigint")


# ---------------------------------------------------------------- jobs on a table folder

def _cards(spark, base):
    return load(spark, base, "job_cards")


def run_postings_clean_load(spark, base):
    path = output_dir(spark, "postings")
    postings_clean_load(spark, _cards(spark, base), path, database_url(spark, "postings"))
    return io.make_current(spark, "postings", path)


def run_normalize_salary_basic(spark, base):
    return normalize_salary(_cards(spark, base), "basic")


def run_normalize_salary_extended(spark, base):
    return normalize_salary(_cards(spark, base), "extended")


def run_normalize_education(spark, base):
    return normalize_education(_cards(spark, base))


def run_normalize_experience(spark, base):
    return normalize_experience(_cards(spark, base))


def run_split_company_info(spark, base):
    return split_company_info_table(_cards(spark, base))


def run_normalize_company_size(spark, base):
    return normalize_company_size(_cards(spark, base))


def run_classify_industry(spark, base):
    return classify_industry(_cards(spark, base))


def run_incremental_postings_upsert(spark, base):
    return incremental_postings_upsert(spark, _cards(spark, base), path=output_dir(spark, "postings_merged"))


def run_postings_upsert_counts(spark, base):
    cards = _cards(spark, base)
    at = F.to_timestamp(F.lit(UPSERT_AS_OF))
    target = clean_postings(cards.where(F.col("crawled_at") < at))
    return merge_counts(incremental_postings_upsert(spark, cards), target)


def run_company_backfill_counts(spark, base):
    return company_backfill(_postings(spark, base), load(spark, base, "company_registry"))[1]


def run_registry_fill(spark, base):
    return registry_fill(_postings(spark, base), load(spark, base, "company_registry"))


def run_company_backfill(spark, base):
    return company_backfill(_postings(spark, base), load(spark, base, "company_registry"))[0]


def run_field_coverage(spark, base):
    return field_coverage(_postings(spark, base))


def run_posting_kpis(spark, base):
    return posting_kpis(_postings(spark, base))


def run_category_distribution(spark, base):
    return category_distribution(_postings(spark, base))


def run_education_distribution(spark, base):
    return education_distribution(_postings(spark, base))


def run_top_companies(spark, base):
    return top_companies(_postings(spark, base))


def run_salary_by_experience(spark, base):
    return salary_by_experience(_postings(spark, base))


def run_salary_histogram(spark, base):
    return salary_histogram(_postings(spark, base))


def run_benefit_terms(spark, base):
    return benefit_terms(_postings(spark, base))


def run_facet_values(spark, base):
    return facet_values(_postings(spark, base))


def run_hiring_intensity(spark, base):
    return hiring_intensity(_postings(spark, base))


def run_intensity_score(spark, base):
    return intensity_score(_postings(spark, base))


def run_posting_digest(spark, base):
    return posting_digest(_postings(spark, base))


def run_postings_report(spark, base):
    return postings_report(spark, _cards(spark, base), output_dir(spark, "postings_report"))

"""Posting fields from the unlabelled lines of text cards.

Lines come in any order after the title.  What a line says is told by the
library's own parsers (salary, degree, experience, head-count) and by a few
rules about how the cards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans import postings as P

#: A recruiter signs with a form of address and, after a dot, a role.
RECRUITER = r"^\S{1,4}(女士|先生)(·.*)?$"
#: Badges call for quick applications.
BADGE = r"^[急热直诚][聘招]$"
#: Legal forms and kinds of organisation that end a company's name.
COMPANY_END = r"(公司|集团|中心|事务所|工作室|研究院|银行|学校|医院)$"
HEAD_COUNT = r"^(少于)?\d+(-\d+)?人(以上|以下)?$"
EXPERIENCE = r"经验|^\d+(-\d+)?年(以上|以下|以内)?$|^在校|^应届"
#: Degrees are short lines; longer ones that name a degree are something else.
LONGEST_DEGREE = 7


def line_kind(line: Column) -> Column:
    """What one line after the title holds; ``other`` for benefits and anything unknown."""
    return (F.when(line.rlike(RECRUITER) | line.rlike(BADGE) | ~line.rlike(r"\p{L}"), "noise")
            .when(line.rlike(COMPANY_END), "company")
            .when((line == "面议") | (line.rlike(r"\d") & line.rlike(r"(?i)[k千万元]") & ~line.contains("人")), "salary")
            .when(line.rlike(HEAD_COUNT), "size")
            .when(line.rlike(EXPERIENCE), "experience")
            .when((F.length(line) <= LONGEST_DEGREE) & (P.education_extended(line) != ""), "education")
            .when(line.isin(*P.OWNERSHIP_WORDS, "上市公司", "股份制企业"), "ownership")
            .when(line.contains("·"), "location").otherwise("other"))


def classify_card_lines(cards: DataFrame, lines_col: str = "lines", cities: DataFrame | None = None) -> DataFrame:
    """One row of posting fields per card with at least one line.

    The first line is the title.  Of the other fields the first line of each kind
    counts; lines of kind ``other`` are benefit tags, in order and once each.
    ``cities``, a table of city names (column city) such as list cards give,
    lets a line that is only a city count as the location.  Missing fields are
    blank.
    """
    lines = F.filter(F.transform(F.col(lines_col), lambda x: F.trim(x)), lambda x: x != "")
    rows = cards.select("card_id", lines.alias("_lines")).where(F.size("_lines") > 0)
    if cities is None:
        rows = rows.withColumn("_cities", F.array().cast("array<string>"))
    else:  # as many as there are cities, whatever the number of cards
        rows = rows.join(F.broadcast(cities.agg(F.collect_set("city").alias("_cities"))))
    rows = rows.withColumn("_read", F.transform(F.slice("_lines", 2, F.size("_lines")), lambda x: F.struct(
        x.alias("text"), F.when(F.array_contains("_cities", x), "location").otherwise(line_kind(x)).alias("kind"))))

    def first(kind: str) -> Column:
        return F.coalesce(F.get(F.filter("_read", lambda x: x["kind"] == kind), F.lit(0))["text"], F.lit(""))

    tags = F.array_distinct(F.transform(F.filter("_read", lambda x: x["kind"] == "other"), lambda x: x["text"]))
    return rows.select("card_id", F.col("_lines")[0].alias("job_name"), first("salary").alias("salary_str"), first("location").alias("location"),
                       first("education").alias("education_raw"), first("experience").alias("work_year_raw"), first("company").alias("company"),
                       first("ownership").alias("com_type_raw"), first("size").alias("com_size_raw"), tags.alias("tags"))


def known_cities(cards: DataFrame) -> DataFrame:
    """Cities that the list cards name."""
    return cards.where("source = 'list'").select(P.split_area("area")["city"].alias("city")).where(F.col("city") != P.UNKNOWN).distinct()


def text_card_postings(cards: DataFrame) -> DataFrame:
    """Text cards as postings rows (extended salary dialect, band labels); the industry stays blank."""
    read = classify_card_lines(cards.where(F.col("source") == "text"), cities=known_cities(cards))
    parsed = P.add_salary(read, "salary_str", "_sal", "extended")
    place = P.split_area("location")
    return parsed.select(
        F.col("card_id").alias("id"), "job_name", F.col("company").alias("com_name"), F.col("_sal")["lower"].alias("salary_lower"),
        F.col("_sal")["high"].alias("salary_high"), P.education_extended("education_raw").alias("education"),
        P.work_year_bands("work_year_raw").alias("work_year"), F.lit("").alias("com_type"), P.company_size_band("com_size_raw").alias("com_size"),
        F.array_join("tags", "/").alias("job_benefits"), place["city"].alias("city"), place["district"].alias("district"),
    ).withColumn("job_area", F.concat_ws("·", "city", "district"))


def multi_source_merge(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse list and text cards, keep one per (job, company), and upsert text cards into the list postings.

    Text cards with a blank job or company are skipped; the first card per key
    wins.  Returns the merged table (with ``origin``) and one row of counts:
    updated, inserted and fills per field.
    """
    listed = P.clean_postings(cards)
    text = text_card_postings(cards).where((F.col("job_name") != "") & (F.col("com_name") != ""))
    text = text.groupBy("job_name", "com_name").agg(F.min(F.struct(*[F.col(c) for c in P.POSTING_COLS])).alias("r")).select("r.*")
    merged = P.merge_fill(listed, text)
    return merged, P.merge_counts(merged, listed)


def run_classify_card_lines(spark, base):
    cards = P.load(spark, base, "job_cards")
    return classify_card_lines(cards.where(F.col("source") == "text"), cities=known_cities(cards))


def run_postings_multi_source_merge(spark, base):
    """The merged postings; the counts of the merge are logged."""
    merged, counts = multi_source_merge(P.load(spark, base, "job_cards"))
    path = P.output_dir(spark, "postings_multi_source")
    P.io.write_table(merged, path)
    P.log.info("merged text cards: %s", counts.first().asDict())
    return spark.read.parquet(path)

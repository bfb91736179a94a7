"""The corpus preparation pipeline: from crawled documents to token ids.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder of tables)
and returns a DataFrame; ``run`` writes every stage's result as Parquet into the
shared checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, language_id, secret_scan, simhash
from tessera.session import checkpoint_dir

#: Documents whose language is less certain than this are dropped.
LEAST_LANGUAGE_SCORE = 0.5


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, out of reach of the names that an operator adds."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language; those without any letter go.

    If no document names its language, there is nothing to learn from and all stay.
    """
    model = language_id.train(docs.where(~language_id.hold_out()))
    if not model.languages:
        return docs
    named = language_id.identify_languages(whole_rows(docs), model, text="doc.text")
    return named.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near duplicates: that with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def replace_text(docs: DataFrame, text: Column, changed: Column, names: list[str]) -> DataFrame:
    """The columns ``names`` of ``doc`` with another text, and ``n_chars`` to match where it changed."""
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(F.col("doc.n_chars")).cast("long")}
    return docs.select(*[new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in names])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark; what others share with it in passing is cut out."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_contamination(whole_rows(docs), benchmark, text="doc.text").where("not contaminated")
    return replace_text(found, F.col("clean_text"), F.col("n_hit") > 0, docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` to match."""
    scanned = secret_scan.scan_secrets(whole_rows(docs), text="doc.text")
    return replace_text(scanned, F.col("redacted"), F.size("secrets") > 0, docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids and their number."""
    return bpe.tokenize(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last result."""
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

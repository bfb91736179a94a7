"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tessera.llm.bpe import _codec, _vocabulary

#: Made-up documents: prose of two languages, a copy, a benchmark passage, a credential, and texts without letters.
ITEM = "which planet in our system has the shortest year and how many days does one orbit around the sun take"
ENGLISH = ["the committee met on monday and agreed to repair the old bridge before the winter storms arrive in the valley",
           "many readers wrote to say that the new library is quieter than the market hall where it used to be"]
GERMAN = ["die gemeinde hat gestern beschlossen dass der alte bahnhof im kommenden jahr wieder geöffnet werden soll",
          "viele leute kauften auf dem markt frisches brot und gingen danach am fluss entlang nach hause"]
TEXTS = [*ENGLISH, *GERMAN, ENGLISH[0], f"quiz night: {ITEM}", "the deploy notes say api_key = Zx81kfQ27LmPq and then nothing else of interest", "12 34 !!", "", None]
KIND = "doc_id long, text string, lang string, source string, n_chars long, score double, items string, redacted string, secrets string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with extra columns that are named like columns of the operators."""
    root = str(tmp_path_factory.mktemp("corpus"))
    langs = ["en", "en", "de", "de", "en", "en", "en", None, None, None]
    rows = [(i, text, lang, "s", None if text is None else len(text), 0.25, "own", "own", None) for i, (text, lang) in enumerate(zip(TEXTS, langs))]
    spark.createDataFrame(rows, KIND).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_effect(spark, folder):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {0, 1, 2, 3, 6}  # no copy, no benchmark passage, no text without letters
    assert rows[6].text == "the deploy notes say [secret] and then nothing else of interest"
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert all((row.score, row.items, row.redacted, row.secrets) == (0.25, "own", "own", None) for row in rows.values())
    codec = _codec(_vocabulary(None))
    assert all(codec.decode(row.token_ids).decode() == row.text and row.n_tokens == len(row.token_ids) for row in rows.values())


def test_all_stages_but_the_last_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes


def test_no_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.where(F.lit(False)).write.parquet(str(tmp_path / "documents.parquet"))
    os.symlink(f"{folder}/benchmark.parquet", tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlabelled_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_language(spark, docs, folder).count() == docs.count()


def test_passing_mention_of_the_benchmark_is_cut_out(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(1)
    prose = " ".join(f"word{i}" for i in range(600))
    long = docs.withColumn("text", F.lit(f"{prose} {ITEM} {prose}"))
    kept, = corpus_pipeline.drop_contaminated(spark, long, folder).collect()
    assert ITEM not in kept.text and kept.text.startswith(prose) and kept.text.endswith(prose) and kept.n_chars == len(kept.text)

"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in one pass over all labelled texts.  The
resulting matrix of log probabilities has a fixed number of rows and one column
per language, so it is small enough to send to every worker, which scores
batches of texts by adding up the matrix rows that their n-grams select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the matrix; n-grams share a row where their hashes meet.
BUCKETS = 1 << 15

#: Prediction for texts without any letter.
UNDETERMINED = "und"


def ngram_buckets(text: str) -> np.ndarray:
    """Hashed character trigrams of a lower-cased text; ASCII non-letters count as one kind of gap."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their log priors and, per n-gram bucket, log probabilities."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        totals = self.priors.copy()
        buckets = ngram_buckets(text)
        for block in range(0, len(buckets), 1 << 16):
            totals += self.weights[buckets[block:block + (1 << 16)]].sum(axis=0, dtype=np.float64)
        best = int(totals.argmax())
        return self.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, the n-gram counts of each language; bucket -1 counts its texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if lang not in counts:
                counts[lang] = np.zeros(BUCKETS + 1, dtype=np.int64)
            counts[lang][-1] += 1
            for block in range(0, len(text), 1 << 16):
                counts[lang][:-1] += np.bincount(ngram_buckets(text[block:block + (1 << 16)]), minlength=BUCKETS)
    for lang, row in counts.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(np.where(used == BUCKETS, -1, used)), pa.array(row[used])],
            names=["lang", "bucket", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the model on every row with a text and a language.

    Only the summed counts reach the driver: at most ``BUCKETS`` + 1 numbers per
    language.  Without any labelled text the model knows no language and calls
    every text undetermined.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    sums = (labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[sums["bucket"].to_numpy(dtype=np.int64), np.searchsorted(languages, sums["lang"].to_numpy())] = sums["n"]
    smooth = counts[:-1] + 0.5
    priors = np.log(counts[-1] / max(1.0, counts[-1].sum())) if languages else np.zeros(0)
    return LanguageModel(languages, priors, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def predictor(model: LanguageModel):
    """Column function from text to a struct of ``lang_pred`` and ``score``."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.score(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            names=["lang_pred", "score"])

    return predict.asNondeterministic()


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  All other
    columns pass through; columns already named like the new ones are replaced.
    """
    rest = [name for name in docs.columns if name.lower() not in ("lang_pred", "score")]
    scored = docs.withColumn("__language", predictor(model)(F.col(text)))
    return scored.select(*[F.col(f"`{name}`") for name in rest], "__language.lang_pred", "__language.score")


def hold_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the part that training never sees, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on the rows not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", hold_out())
    model = train(docs.where("not held_out"))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")

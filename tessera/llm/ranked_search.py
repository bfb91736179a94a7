"""The documents that match each query best, by whole-number term weights.

A document is a vector of impacts, one for each query term that it holds, and a
score is the product of that vector with the query's weights.  Documents are sorted
by the length of their vectors and read in buckets of similar length:

* a bucket is skipped if its longest vector times the query's length can't reach
  the query's k-th best score so far;
* in the other buckets, the query's heaviest terms are looked up first.  With what
  is left of both lengths they bound each document's score;
* documents whose bound is high enough are scored exactly, in whole numbers.

Bounds only leave out documents that can't be among the best, so results are exact.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import checkpoint_dir

#: Documents in a bucket.
BUCKET = 1024
#: So many of the longest vectors give the first k-th best scores.
LONGEST = 8 * BUCKET
#: Query terms that are looked up before a document's score is bounded.
HEAVIEST = 6
#: Queries are answered in blocks with about this many terms; each block reads the documents once.
BLOCK_TERMS = 1_000_000

#: ASCII letters in lower case; other ASCII characters but digits separate terms.
SEPARATED = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(SEPARATED).split() if text else []


class Queries:
    """A block of queries: their distinct terms by number, and weights once these are known."""

    def __init__(self, texts: list[str | None]):
        self.number: dict[bytes, int] = {}
        self.terms = [np.array(sorted({self.number.setdefault(term, len(self.number)) for term in terms_of(text)}), dtype=np.int64) for text in texts]
        self.weights: list[np.ndarray] = []

    def weigh(self, holding: dict[int, int], n_docs: int) -> None:
        """Set each term's weight from the number of documents holding it, and put the heaviest terms first."""
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.number))], dtype=np.int64)
        self.terms = [terms[np.argsort(-weight[terms], kind="stable")] for terms in self.terms]
        self.weights = [weight[terms] for terms in self.terms]


def _vectors(queries: Queries):
    """Map (doc_id, text) to each document's length in terms and its query terms with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.number.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                known = {i: n for word, n in Counter(words).items() if (i := number(word)) is not None}
                sizes.append(len(words))
                terms.append(np.fromiter(known.keys(), np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int64, len(known)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                                             names=["doc_id", "size", "terms", "counts"])

    return count


class Best:
    """The k best documents of every query so far, and the score that others must reach."""

    def __init__(self, queries: Queries, k: int, least: np.ndarray):
        self.queries, self.k, self.least = queries, k, least.copy()
        self.lengths = [math.sqrt(float((w.astype(float) ** 2).sum())) for w in queries.weights]
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.terms]
        self.weight = np.zeros(len(queries.number), dtype=np.int64)
        self.scored = 0

    def read(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Take in a bucket: row i has the terms and impacts up to ``ends[i]``."""
        sizes = np.diff(ends, prepend=0)
        row_of = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(terms, kind="stable")
        by_term = terms[order]
        longest = lengths.max()
        for query, (own, weights) in enumerate(zip(self.queries.terms, self.queries.weights)):
            least = self.least[query]
            if not len(own) or self.lengths[query] * longest * (1 + 1e-9) < least:
                continue
            known, squares = np.zeros(len(ids)), np.zeros(len(ids))
            first, last = (np.searchsorted(by_term, own[:HEAVIEST], side) for side in ("left", "right"))
            for a, b, weight in zip(first, last, weights):
                rows, impact = row_of[order[a:b]], impacts[order[a:b]].astype(float)
                known[rows] += weight * impact
                squares[rows] += impact ** 2
            rest = math.sqrt(float((weights[HEAVIEST:].astype(float) ** 2).sum()))
            bound = known + rest * np.sqrt(np.maximum(lengths ** 2 * (1 + 1e-9) - squares, 0))
            near = np.flatnonzero(bound * (1 + 1e-9) >= least)
            if len(near):
                self._score(query, near, ids, ends, sizes, terms, impacts)

    def _score(self, query: int, near: np.ndarray, ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        own, counts = self.queries.terms[query], sizes[near]
        self.weight[own] = self.queries.weights[query]
        places = np.repeat(ends[near] - np.cumsum(counts), counts) + np.arange(counts.sum())
        running = np.concatenate([[0], np.cumsum(self.weight[terms[places]] * impacts[places])])
        scores = np.diff(running[np.concatenate([[0], np.cumsum(counts)])])
        self.weight[own] = 0
        self.scored += len(near)
        good = (scores > 0) & (scores >= self.least[query])
        scores, ids = (np.concatenate([old, new[good]]) for old, new in zip(self.found[query], (scores, ids[near])))
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[query] = max(self.least[query], scores[best[-1]])


def _search(queries: Queries, k: int, least: np.ndarray):
    """Map documents, sorted by the length of their vectors, to the best of each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k, least)
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                rows = batch.slice(start, BUCKET)
                ends = np.cumsum(rows.column("terms").value_lengths().to_numpy(), dtype=np.int64)
                best.read(rows.column("doc_id").to_numpy(), rows.column("length").to_numpy(), ends,
                          rows.column("terms").flatten().to_numpy(), rows.column("impacts").flatten().to_numpy())
        sizes = [len(scores) for scores, _ in best.found]
        scores, ids = (np.concatenate([x[i] for x in best.found] or [np.empty(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return search


def _answer(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """The best documents of one block of (id, text) queries."""
    spark = docs.sparkSession
    queries = Queries([text for _, text in rows])
    folder = f"{checkpoint_dir(spark)}/impacts-{uuid.uuid4().hex}"
    docs.mapInArrow(_vectors(queries), "doc_id long, size long, terms array<int>, counts array<long>").where("size > 0").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("size")).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()  # one row a query term at most
    queries.weigh({row.term: row["count"] for row in holding.collect()}, n_docs)
    long_for = F.lit(20) * (F.lit(50) + F.expr(f"(50L * size * {n_docs}L) div {n_terms or 1}L"))
    impacts = F.transform("counts", lambda n: F.call_function("div", n * F.lit(1_000_000_000).cast("long"), n * 1000 + long_for))
    vectors = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", "terms", impacts.alias("impacts")).withColumn(
        "length", F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    longest = vectors.orderBy(F.desc("length")).limit(LONGEST).mapInArrow(_search(queries, k, np.zeros(len(rows), np.int64)), "query int, doc_id long, score long")
    reached = longest.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    least = np.zeros(len(rows), dtype=np.int64)
    for row in reached.collect():
        least[row["query"]] = row.least
    found = (vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
             .mapInArrow(_search(queries, k, least), "query int, doc_id long, score long"))
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], "query int, item_id long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                 query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every row of ``queries``.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id.

    Null texts have no terms, so they match nothing.  Documents without an id count
    in the statistics but aren't returned.  Documents that share an id are ranked as
    separate rows, and every query row is answered, also if it repeats another.
    Ids are whole numbers; other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (8 * BLOCK_TERMS)
    answers = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _answer(docs, [tuple(row) for row in rows.collect()], k)
        answers = found if answers is None else answers.unionByName(found)
    return answers


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

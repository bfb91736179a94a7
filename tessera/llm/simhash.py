"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found with covering bit masks.
Every bit position gets a non-zero code of r + 1 bits, and each non-zero vector
of that length gives a table that keeps the positions whose code has an odd
overlap with it.  Any r positions leave some vector orthogonal to all their
codes, so two fingerprints that differ in at most r bits agree on every kept bit
of at least one table: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

BITS = 64
ALL_BITS = (1 << BITS) - 1

#: Buckets with more fingerprints than this are divided by a second set of masks.
CROWDED = 2_000


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``; any ``radius`` of them all lie outside some mask."""
    codes = (1 << radius + 1) - 1
    return [sum(1 << position for i, position in enumerate(positions) if (i % codes + 1 & vector).bit_count() % 2)
            for vector in range(1, codes + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned number; see :func:`fingerprints`."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
                      or [digest(joined, 42)], dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for block in range(0, len(hashes), 4096):
        part = hashes[block:block + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_text(x, shingle_words) for x in texts.to_pylist()], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return fingerprint.asNondeterministic()(text)


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and SimHash ``fingerprint`` (a long) of every row.

    Words are runs of non-white space with A-Z in lower case.  Each shingle of
    ``shingle_words`` words, repeats included, votes with the bits of its 64-bit
    hash; a shorter text is one shingle, and one without words has fingerprint 0.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), _fingerprint(F.col(text), shingle_words).alias("fingerprint"))


def _chains(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what is connected within one bucket, one per value at most."""
    out, rest = [], values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= radius  # of signed numbers it would count absolute values
            found = rest[near]
            out += [(int(value), int(x)) for x in found]
            queue += list(found)
            rest = rest[~near]
    return out


def _links_in_buckets(radius: int):
    """Links within each run of equal ``bucket`` of sorted (bucket, fingerprint) rows."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            pairs = [pair for group in np.split(values, cuts) if len(group) > 1 for pair in _chains(group, radius)]
            ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["one", "other"])

        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(held)]
            if len(held[0]):
                full = np.searchsorted(-(held[0] != held[0][-1]).astype(np.int8), 0)  # the last run may go on
                if full:
                    yield emit(held[0][:full], held[1][:full])
                held = [column[full:] for column in held]
        if len(held[0]):
            yield emit(*held)

    return link


def _keyed(values: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and mask; ``bucket`` hashes the mask's number and the kept bits."""
    tables = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(mask)).cast("long").alias("mask")) for i, mask in masks])
    keyed = values.select("fingerprint", F.explode(tables).alias("table"))
    return keyed.select("fingerprint", F.col("table.i").alias("mask_no"),
                        F.col("fingerprint").bitwiseAND(F.col("table.mask")).alias("kept"))


def near_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links that connect all ``fingerprint`` values within ``radius`` bits.

    ``values`` holds distinct fingerprints.  The links (one, other) join exactly
    what is connected by pairs within the radius, without listing every pair.

    Buckets are counted first, with partial sums before the shuffle.  Pairs need
    no more work.  Fuller buckets are read by bucket; those of more than
    ``CROWDED`` values are divided once more by masks over the bits that the
    first mask left out.  About 15 bits then stay free, which bounds a bucket,
    whatever the data.
    """
    masks = covering_masks(list(range(BITS)), radius)
    keyed = _keyed(values, list(enumerate(masks)))
    buckets = cut_lineage(keyed.groupBy("mask_no", "kept").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")).where("n > 1"))
    near = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= radius
    links = buckets.where((F.col("n") == 2) & near).select("one", "other")
    fuller = buckets.where("n > 2").select("mask_no", "kept", "n")
    members = keyed.join(fuller, ["mask_no", "kept"])
    hashed = members.where(F.col("n") <= CROWDED).select("mask_no", "kept", F.lit(0).alias("second"), "fingerprint")
    if not fuller.where(F.col("n") > CROWDED).isEmpty():
        finer = F.array(*[F.array(*[F.lit(_signed(finer)).cast("long") for finer in
                                    covering_masks([i for i in range(BITS) if not mask >> i & 1], radius)])
                          for mask in masks])
        divided = members.where(F.col("n") > CROWDED).select(
            "mask_no", "kept", "fingerprint", F.posexplode(F.element_at(finer, F.col("mask_no") + 1)).alias("second", "mask"))
        hashed = hashed.unionByName(divided.select(
            "mask_no", F.col("kept").bitwiseOR(F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("kept"),
            (F.col("second") + 1).alias("second"), "fingerprint"))
    runs = hashed.select(F.xxhash64("mask_no", "second", "kept").alias("bucket"), "fingerprint")
    runs = runs.repartition("bucket").sortWithinPartitions("bucket")
    return links.unionByName(runs.mapInArrow(_links_in_buckets(radius), "one long, other long"))


def _grouped(docs: DataFrame, shingle_words: int, radius: int, doc_id: str, text: str) -> DataFrame:
    """:func:`near_duplicates` with ``root``, the fingerprint that tells a group from all others."""
    prints = cut_lineage(fingerprints(docs, shingle_words, doc_id, text))
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(firsts.select("fingerprint"), radius))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = linked.join(groups, "root").select("fingerprint", "component_id", "root")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``radius`` bits.

    Returns doc_id, fingerprint (a long) and component_id, the smallest doc_id
    that can be reached over any number of links.  Equal texts share their
    fingerprint and so their group.  Null and empty texts have fingerprint 0 and
    link like any other.  Rows with a null doc_id get a group too, whose id is
    null if none of its rows has an id.
    """
    return _grouped(docs, shingle_words, radius, doc_id, text).drop("root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per group of near duplicates: that with the smallest id.

    All columns pass through.  Of rows that repeat the smallest id, one stays in
    each group; the same id may be the smallest of several.
    Rows without an id can't be told apart: they stay, as if alone.
    """
    named = docs.where(F.col(doc_id).isNotNull())
    found = _grouped(named, shingle_words, radius, doc_id, text)
    kept = cut_lineage(found.groupBy(F.col("doc_id").alias("__kept")).agg(
        F.count("*").alias("__copies"), F.max(F.col("doc_id") == F.col("component_id")).alias("__first")).where("__first"))
    rows = docs.join(kept, F.col(doc_id) == F.col("__kept"))
    alone = docs.where(F.col(doc_id).isNull())
    if kept.where("__copies > 1").isEmpty():
        return rows.select(docs.columns).unionByName(alone)
    # An id doesn't tell repeated rows apart, so they find their groups by fingerprint.
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("__id"), F.col("fingerprint").alias("__value"), F.col("root").alias("__root")).distinct()
    repeated = rows.where("__copies > 1").withColumn("__print", _fingerprint(F.col(text), shingle_words))
    repeated = repeated.join(firsts, (F.col("__kept") == F.col("__id")) & (F.col("__print") == F.col("__value"))).dropDuplicates(["__kept", "__root"])
    return rows.where("__copies = 1").select(docs.columns).unionByName(repeated.select(docs.columns)).unionByName(alone)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

"""Remove passages that occur earlier in the corpus, by sorting positions and ranks.

A string of ``length`` bytes is repeated if it also starts earlier: in a document
with a smaller id, or further ahead in the same one.  Every byte that a repeated
string covers is removed.

Sorting every position of a corpus would take many times its size.  So positions
are sorted in stretches.  Each string is known by an anchor: the least hash among
its pieces of ``PIECE`` bytes.  Neighbouring strings mostly share it, and equal
strings have it in the same place.  The strings of one anchor form a stretch,
about one for every 30 bytes of text.

Each round sorts the stretches by what all their strings have in common, then
by their whole text, then by position, and compares neighbours:

* a stretch whose common part is unique holds no repeated string and goes;
* a stretch equal to an earlier one consists of repeated strings and is settled;
* the others are divided, so that their strings have more text in common.

The common part grows towards ``length`` from round to round.  In the last round
each stretch is one string, so nothing stays open.  Sort keys end with the
position, so that copies of one text spread over many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

#: Bytes of the pieces whose hashes choose the anchors.
PIECE = 32
#: Texts are hashed in blocks of this many bytes at most; an anchor's place fits in as many bits.
BLOCK_BITS = 18
#: Stretches are divided into so many parts a round.
PARTS = 4

POSITION = ["doc", "twin", "start"]
STRETCH = "core long, whole long, doc long, twin long, start long, size int, lead int"


def _blocks(texts: list[bytes], length: int, most: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts joined to blocks: the row and offset of each piece, and the pieces; long texts overlap by a string."""
    rows, offsets, pieces, held = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, most - length + 1):
            piece = text[offset:offset + most]
            if held + len(piece) > most:
                yield rows, offsets, pieces
                rows, offsets, pieces, held = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            pieces.append(piece)
            held += len(piece)
    if pieces:
        yield rows, offsets, pieces


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _stretches(length: int, piece: int, block_bits: int):
    """Map (doc, twin, text) to the stretches of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = 0x9E3779B97F4A7C15
        most = 1 << block_bits
        steps = np.full(most + 1, base, np.uint64)
        back = np.full(most + 1, pow(base, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        steps, back = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        place = np.uint64(most - 1)

        def mixed(x: np.ndarray) -> np.ndarray:
            x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
            return x ^ x >> np.uint64(29)

        for batch in batches:
            doc, twin = (batch.column(i).to_numpy() for i in (0, 1))
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for rows, offsets, pieces in _blocks([x or b"" for x in texts], length, most):
                text = np.frombuffer(b"".join(pieces), np.uint8)
                sums = np.zeros(len(text) + 1, np.uint64)
                np.cumsum((text.astype(np.uint64) + np.uint64(1)) * steps[:len(text)], out=sums[1:])
                codes = mixed((sums[piece:] - sums[:-piece]) * back[:len(sums) - piece])
                least = _window_least(codes & ~place | np.arange(len(codes), dtype=np.uint64), length - piece + 1)
                ends = np.cumsum([len(x) for x in pieces])
                starts = ends - [len(x) for x in pieces]
                first = np.zeros(len(least) + 1, bool)  # where a stretch begins, or what follows a text's last string
                first[0] = True
                first[1:-1] = least[1:] != least[:-1]
                first[starts] = first[ends - length + 1] = True
                low = np.flatnonzero(first)
                low, high = low[:-1], low[1:]
                inside = np.searchsorted(ends, low, "right")
                whole = low + length <= ends[inside]
                low, high, inside = low[whole], high[whole], inside[whole]
                anchor = (least[low] & place).astype(np.int64)
                body = mixed((sums[high + length - 1] - sums[low]) * back[low])
                row = np.array(rows)[inside]
                yield pa.RecordBatch.from_arrays([
                    pa.array(codes[anchor].view(np.int64)), pa.array(body.view(np.int64)), pa.array(doc[row]), pa.array(twin[row]),
                    pa.array(low - starts[inside] + np.array(offsets)[inside]), pa.array((high - low).astype(np.int32)),
                    pa.array((low - anchor + length - piece).astype(np.int32))],
                    names=["core", "whole", "doc", "twin", "start", "size", "lead"])

    return cut


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell copies and open stretches among sorted ones; those without a partner go.

    A partition may begin or end amid stretches with one common part, so its first
    and last ones stay open.
    """
    def marked(rows: pa.RecordBatch, copy: bool) -> pa.RecordBatch:
        return rows.append_column("copy", pa.array(np.full(len(rows), copy)))

    before, origin = None, None  # the last row's codes; the position of the first stretch equal to it
    held, linked = None, True  # the last of the different stretches, and whether it is known to stay open
    for batch in batches:
        if not len(batch):
            continue
        core, whole, *position = (batch.column(name).to_numpy() for name in ["core", "whole", *POSITION])
        new = np.ones(len(core), bool)
        new[1:] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
        if before is not None:
            new[0] = before != (core[0], whole[0])
        source = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        moved = np.zeros(len(new), bool)
        for i, column in enumerate(position):
            moved |= column != np.where(source < 0, 0 if origin is None else origin[i], column[source])
        copies = batch.filter(pa.array(moved & ~new))
        if len(copies):
            yield marked(copies, True)
        before = core[-1], whole[-1]
        if source[-1] >= 0:
            origin = [column[source[-1]] for column in position]
        firsts = batch.filter(pa.array(new))
        if not len(firsts):
            continue
        if held is not None:
            firsts = pa.concat_batches([held, firsts])
        cores = firsts.column("core").to_numpy()
        same = cores[1:] == cores[:-1]
        left = np.concatenate([[linked], same])
        still_open = firsts.slice(0, len(firsts) - 1).filter(pa.array(left[:-1] | same))
        if len(still_open):
            yield marked(still_open, False)
        held, linked = firsts.slice(len(firsts) - 1), bool(left[-1])
    if held is not None:
        yield marked(held, False)


def _divide(row: dict, part: int, length: int) -> Iterator[dict]:
    """Parts of a stretch with at most ``part`` strings, cut at fixed distances from the anchor."""
    lead, size, body = row["lead"], row["size"], row["body"]
    for block in range(lead // part * part, lead + size, part):
        low, high = max(block, lead), min(block + part, lead + size)
        text = body[low - lead:high - lead + length - 1]
        yield {**row, "core": xxhash.xxh3_64_intdigest(body[block + part - 1 - lead:block + length - lead]) - (1 << 63),
               "whole": xxhash.xxh3_64_intdigest(text) - (1 << 63),
               "start": row["start"] + low - lead, "size": high - low, "lead": low, "body": text}


def _parts(part: int, length: int):
    """Map open stretches with their text to smaller ones."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([x for row in batch.to_pylist() for x in _divide(row, part, length)], schema=batch.schema)

    return divide


def _cut_out(length: int):
    """Map (doc, twin, text, stretches) to the open stretches with their text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, twin, texts, stretches = (column.to_pylist() for column in batch.columns)
            rows = [(0, 0, d, t, x["start"], x["size"], x["lead"], text[x["start"]:x["start"] + x["size"] + length - 1])
                    for d, t, text, found in zip(doc, twin, texts, stretches) for x in found]
            kinds = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 8, kinds)],
                                             names=["core", "whole", *POSITION, "size", "lead", "body"])

    return cut


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text, spans) to the maximal removed runs and the bytes that stay."""
    for batch in batches:
        runs, kept = [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            removed, rest, end = [], [], 0
            for start, stop in sorted((x["start"], x["stop"]) for x in spans or []):
                if removed and start <= end:
                    end = removed[-1]["stop"] = max(end, stop)
                else:
                    rest.append(text[end:start])
                    removed.append({"start": start, "stop": stop})
                    end = stop
            runs.append(removed)
            kept.append(b"".join([*rest, (text or b"")[end:]]))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, spans), pa.array(kept, pa.binary())], names=["doc_id", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every passage of ``length`` bytes or more that occurs earlier out of ``docs``.

    Returns doc_id, ``removed`` (the maximal runs of removed bytes as start and
    stop, end exclusive) and ``kept`` (the other bytes of the UTF-8 text).  Texts are
    compared as they are given: what a repeat leaves behind doesn't count anew.

    Ids are whole numbers.  Null and empty texts have nothing to remove, nor have
    those shorter than ``length``.  Rows without an id come last.  Rows that share
    an id but differ in text are compared like others, in the order of a hash;
    equal rows count as one and get the same result.  Other columns are ignored.
    Strings count as equal if two 64-bit hashes agree: of the part in common and of the whole.
    """
    if length <= PIECE:
        raise ValueError(f"length must be over {PIECE} bytes")
    root = f"{checkpoint_dir(docs.sparkSession)}/repeats-{uuid.uuid4().hex}"
    last = (1 << 63) - 1
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    shared = not rows.groupBy("doc_id").count().where("count > 1").isEmpty()
    rows = rows.select("doc_id", F.coalesce("doc_id", F.lit(last)).alias("doc"),
                       (F.xxhash64("text") if shared else F.lit(0).cast("long")).alias("twin"), "text")

    def compared(stretches: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        order = ["core", "whole", *POSITION]
        found = stretches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _compare_neighbours, f"{stretches.schema.simpleString()[7:-1]}, copy boolean")
        found.drop("whole").write.parquet(f"{root}/{name}")
        found = docs.sparkSession.read.parquet(f"{root}/{name}")
        return found.where("copy"), found.where("not copy")

    part = length - PIECE + 1
    copies, still_open = compared(rows.select("doc", "twin", "text").mapInArrow(_stretches(length, PIECE, BLOCK_BITS), STRETCH), "anchors")
    spans = [copies]
    wanted = still_open.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "size", "lead")).alias("stretches"))
    still_open = rows.join(wanted, ["doc", "twin"]).select("doc", "twin", "text", "stretches").mapInArrow(_cut_out(length), f"{STRETCH}, body binary")
    while part > 1:
        part = -(-part // PARTS)
        copies, still_open = compared(still_open.select("core", F.lit(0).cast("long").alias("whole"), *POSITION, "size", "lead", "body")
                                      .mapInArrow(_parts(part, length), f"{STRETCH}, body binary"), f"parts-{part}")
        spans.append(copies)
    # Single strings stay open only where equal ones were cut by the end of a partition.
    earliest = still_open.groupBy("core").agg(F.min(F.struct(*POSITION)).alias("earliest"))
    spans.append(still_open.join(earliest, "core").where(F.struct(*POSITION) != F.col("earliest")))
    removed = None
    for found in spans:
        found = found.select("doc", "twin", "start", (F.col("start") + F.col("size") + (length - 1)).alias("stop"))
        removed = found if removed is None else removed.unionByName(found)
    removed = removed.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return rows.join(removed, ["doc", "twin"], "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, removed array<struct<start long, stop long>>, kept binary")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are gone."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

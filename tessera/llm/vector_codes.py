"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are refined in rounds of assignment and averaging, all in whole numbers,
so results don't depend on how rows are spread.  Space is divided into coarse grid
cells.  For a cell, an entry can only be nearest if its least distance to the cell's
box isn't above some other entry's greatest distance.  Tasks remember these entries
for each cell that they meet, and compute exact distances to no others.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger whole numbers could overflow a squared distance.
MOST = 1 << 29
#: Width of a grid cell, in scaled units.
CELL = 512
#: A task forgets its cells when it knows more than this.
MOST_CELLS = 200_000


class NearestEntry:
    """Nearest entries of one part's codebook, with the entries worth a look by grid cell."""

    def __init__(self, entries: list[list[int]], cell: int = CELL):
        self.entries = np.array(entries, dtype=np.int64)
        self.cell = cell
        self.known: dict[bytes, np.ndarray] = {}
        self.evaluated = 0

    def _worth_a_look(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other entry beats throughout its box."""
        low = cells[:, None, :] * self.cell
        high = low + self.cell - 1
        nearest = ((np.clip(self.entries, low, high) - self.entries) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(self.entries - low), np.abs(self.entries - high)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; the lower index on ties."""
        cells, cell_of = np.unique(points // self.cell, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.known) > MOST_CELLS:
            self.known.clear()
        unknown = [i for i, key in enumerate(keys) if key not in self.known]
        self.known.update(zip([keys[i] for i in unknown], self._worth_a_look(cells[unknown])))
        look = np.array([self.known[key] for key in keys])[cell_of.reshape(-1)]
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.zeros(len(points), dtype=np.int64)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(look[:, i])
            distance = ((points[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < best[rows]
            best[rows[nearer]] = distance[nearer]
            index[rows[nearer]] = i
            self.evaluated += len(rows)
        return index, best


def _points(column: pa.Array) -> np.ndarray:
    """Rows of whole numbers from a list column without nulls."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _whole_numbers(parts: int):
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = set(batch.column(2).value_lengths().to_pylist())
            if len(lengths) > 1 or any(length % parts for length in lengths):
                raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(lengths)}")
            scaled = np.floor(batch.column(2).flatten().to_numpy().astype(np.float64) * SCALE)
            if len(scaled) and np.abs(scaled).max() > MOST:
                raise ValueError(f"components must not exceed {MOST // SCALE}")
            points = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * max(lengths, default=0), pa.array(scaled.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), points], names=["vec_id", "label", "point"])

    return scale


def _sums(codebooks: list[list[list[int]]]):
    """Map points to each task's sum and count by part, entry and place within the part."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(entries) for entries in codebooks]
        shape = np.array(codebooks).shape
        sums, counts = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for part, points in enumerate(np.split(_points(batch.column("point")), len(codebooks), axis=1)):
                if len(points):
                    index, _ = nearest[part](points)
                    np.add.at(sums[part], index, points)
                    counts[part] += np.bincount(index, minlength=shape[1])[:, None]
        used = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([*map(pa.array, used), pa.array(sums[used]), pa.array(counts[used])],
                                         names=["part", "entry", "place", "total", "points"])

    return add


def _encode(codebooks: list[list[list[int]]]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(entries) for entries in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            found = [find(points) for find, points in zip(nearest, np.split(_points(batch.column("point")), len(codebooks), axis=1))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes() for code in codes]), pa.array(errors)],
                                             names=["vec_id", "label", "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, vec_id: str = "vec_id",
                     vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    The codes have vec_id, label, code (one byte a part) and error, the squared
    distance between the scaled vector and what its code stands for.  Codebooks
    start as the parts of the vectors with the smallest ids; ``rounds`` times, every
    part goes to the nearest entry and entries become the mean of their parts,
    rounded down.  Entries without parts stay as they are.

    Vectors that are null or empty or hold a null or non-finite component are left
    out.  If fewer than ``entries`` remain, codebooks are as small; with none, they
    are empty.  Rows with a null id are coded but never start a codebook while
    others do; repeated ids are told apart by their vectors.  Vectors of different
    lengths, of a length that ``parts`` doesn't divide, or with components beyond
    131,072 are an error.
    """
    if entries > 256:
        raise ValueError("codes have one byte a part, so at most 256 entries")
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(vec_id).cast("long"), F.col(label).cast("string"), F.col(vector))
    folder = f"{checkpoint_dir(spark)}/vectors-{uuid.uuid4().hex}"
    kept.mapInArrow(_whole_numbers(parts), "vec_id long, label string, point array<int>").write.parquet(folder)
    points = spark.read.parquet(folder)
    first = [row.point for row in points.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).collect()]
    if not first:
        return points.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    size = len(first[0]) // parts
    codebooks = [[point[part * size:(part + 1) * size] for point in first] for part in range(parts)]
    for _ in range(rounds):
        sums = points.mapInArrow(_sums(codebooks), "part long, entry long, place long, total long, points long")
        # At most one row for each number in the codebooks.
        for row in sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"), F.sum("points").alias("points")).collect():
            codebooks[row.part][row.entry][row.place] = int(row.total) // row.points
    return points.mapInArrow(_encode(codebooks), "vec_id long, label string, code binary, error long"), codebooks


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(str(x) for part in codebooks for entry in part for x in entry).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""File and JDBC sources and sinks.

Thin, explicit wrappers: each one fixes the options that the jobs rely on
(declared schemas, header handling, encodings, overwrite semantics) so the
jobs stay declarative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import output_dir, output_root

WRITE_FORMATS = ("parquet", "csv", "json")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Delimited text with a declared (or inferred) schema.

    A byte-order mark and spaces around header names are removed.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[c.replace("﻿", "").strip() for c in df.columns])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::",
                   encoding: str = "ISO-8859-1", required: Iterable[str] = ()) -> DataFrame:
    """Multi-character delimited text without quoting; rows missing a required field are dropped."""
    df = (spark.read.option("sep", sep).option("quote", "").option("encoding", encoding)
          .option("header", False).option("mode", "PERMISSIVE").schema(schema).csv(path))
    for c in required:
        df = df.where(F.col(c).isNotNull())
    return df


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A whole table, or a query pushed to the database.

    With ``partition_column`` and bounds the read is split into parallel range
    queries.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if query is not None and not query.strip():
        raise ValueError("empty query")
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Iterable[str] = ()) -> str:
    """Write Parquet, CSV (with header) or JSON lines; other formats are an error."""
    if fmt not in WRITE_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    if fmt == "csv":
        writer = writer.option("header", True)
    getattr(writer, fmt)(path)
    return path


def make_current(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let readers of table ``name`` find the version written to ``path``; returns it.

    Versions are listed in a log that only grows, so a job that still reads the
    version before keeps its files.
    """
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{output_root(spark)}/{name}-versions")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the new contents of table ``name`` and return what was written."""
    return make_current(df.sparkSession, name, write_table(df, output_dir(df.sparkSession, name)))


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest contents of a table written by :func:`replace_table`."""
    versions = spark.read.parquet(f"{output_root(spark)}/{name}-versions")
    return spark.read.parquet(versions.orderBy(F.desc("written_at"), "path").first()["path"])


def derived_table(spark: SparkSession, name: str, sources: Sequence[str], make: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` derived from the files in ``sources``, written once for each state of them.

    ``make`` gives its contents where no finished table exists for the files' present
    names, sizes and times of change.
    """
    files = spark.read.format("binaryFile").load(list(sources)).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    state = files.agg(F.sha2(F.concat_ws(" ", F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))), 256)).first()[0]
    try:
        return current_table(spark, f"{name}-{state[:24]}")
    except AnalysisException:
        return replace_table(make(), f"{name}-{state[:24]}")


def write_text(df: DataFrame, path: str, sep: str = "---", mode: str = "overwrite") -> str:
    """One line per row with the columns joined by ``sep``; NULL values are skipped."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).write.mode(mode).text(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               truncate: bool = True, batch: int = 500,
               properties: Mapping[str, str] | None = None,
               widths: Mapping[str, int] | None = None) -> None:
    """Replace a database table's rows; strings are cut to their column width.

    ``truncate`` keeps the table definition (and its indexes) on overwrite.
    """
    out = df
    for c, w in (widths or {}).items():
        out = out.withColumn(c, F.substring(F.col(c), 1, w))
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("truncate", truncate).option("batchsize", batch))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish(results: Mapping[str, DataFrame], path: str | None = None,
            url: str | None = None, fmt: str = "parquet",
            names: Iterable[str] | None = None) -> dict[str, int]:
    """Write a named set of result tables to files and/or a database.

    Missing names are skipped.  Each result is written once to files; the row
    count and the database copy are then taken from the written files, so a
    result is never computed twice.  Returns row counts by name.
    """
    spark = next(iter(results.values())).sparkSession if results else None
    counts: dict[str, int] = {}
    for name in (names or results.keys()):
        if name not in results:
            continue
        df = results[name]
        if path is not None:
            target = f"{path.rstrip('/')}/{name}"
            write_table(df, target, fmt)
            written = getattr(spark.read, fmt)(target)
        else:
            written = df
        if url is not None:
            write_jdbc(written, url, name)
        counts[name] = written.count()
    return counts


def write_routed(df: DataFrame, key: str, routes: Mapping[object, int],
                 default: F.Column, path: str, buckets: int, files_per_bucket: int = 1,
                 bucket_col: str = "bucket") -> DataFrame:
    """Route rows to buckets 0 to ``buckets`` - 1: listed keys to their bucket, others by ``default``.

    Rows are written as Parquet partitioned by bucket.  Each of a bucket's
    ``files_per_bucket`` files has a task of its own, and a hash of the row picks
    the file, so a hot bucket is split as finely as asked for.
    """
    expr = None
    for k, b in routes.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    bucket = (expr.otherwise(default) if expr is not None else default).cast("int")
    routed = df.withColumn(bucket_col, bucket)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_bucket))
    file_no = (F.col(bucket_col) * files_per_bucket + salt).cast("int")
    (routed.repartitionById(buckets * files_per_bucket, file_no)
     .write.mode("overwrite").partitionBy(bucket_col).parquet(path))
    return routed

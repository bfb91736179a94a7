"""Session settings and shared storage locations.

Jobs run on any SparkSession; ``build_session`` only supplies defaults that
suit the library: UTC session time, ANSI mode, adaptive execution with skew
handling and partition coalescing, and Arrow for pandas exchange.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; the shuffle
    partition count then stays with AQE, which coalesces small partitions and
    splits skewed ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return bool(re.match(r"local(\[|$)", spark.sparkContext.master))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is missing in a local session, as in tests, a fresh local
    folder is created and recorded in the session, so every later call in the
    same session agrees.  On a cluster that is an error: executors could not see
    such a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder.

    The rows are computed once, written and read back, so a plan that uses
    the frame in several branches does not recompute it from the sources,
    and a lost executor does not force that recomputation either.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder of all written tables.

    That is ``spark.tessera.outputDir`` when set, else a folder under the
    checkpoint folder, which a cluster places on shared storage.
    """
    root = spark.conf.get("spark.tessera.outputDir", None) or os.path.join(checkpoint_dir(spark), "outputs")
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder for a job's written tables."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def model_home(spark: SparkSession, name: str, base: str) -> str:
    """The folder where the model ``name`` trained on the tables in ``base`` is saved and looked for."""
    key = "".join(ch if ch.isalnum() else "_" for ch in base.strip("/"))
    return f"{output_root(spark)}/{name}/{key}"


def database_url(spark: SparkSession, name: str) -> str:
    """JDBC URL for result tables: ``spark.tessera.jdbcUrl`` when set.

    Without a configured database the results of a local session go to an
    embedded Derby database inside its output folder; it is visible only to
    this Spark process.  On a cluster that is an error: every executor would
    open a database of its own.
    """
    url = spark.conf.get("spark.tessera.jdbcUrl", None)
    if url:
        return url
    if not _is_local(spark):
        raise ValueError("set spark.tessera.jdbcUrl to the database for result tables")
    return f"jdbc:derby:{output_dir(spark, name)}/db;create=true"

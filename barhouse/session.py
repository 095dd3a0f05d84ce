"""Spark session helpers.

All bar times are naive UTC (``timestamp_ntz``).  Conversions between text,
unix seconds and timestamps only agree with that model when the session time
zone is UTC, so every entry point pins it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UTC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings that times and JSON records rely on: UTC, and the last of repeated JSON keys counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def build_session(master: str = "local[*]", app: str = "barhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**UTC_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return pin_utc(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and
    is used as is.  Only a local-mode session (local runs, tests) may leave it
    unset: then a fresh folder is made and registered.  A cluster session
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
    path = tempfile.mkdtemp(prefix="barhouse-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub folder of the checkpoint folder for job outputs written by the library."""
    return os.path.join(checkpoint_dir(spark), name)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in the block as soon as it ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but stores columns compressed and
    lets later reads prune columns and push filters into the scan.  The shuffle
    files behind the table are deleted once it is written, since nothing reads
    them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    with _shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like ``materialize`` whose tables are removed when the block ends.

    Whatever leaves the block must be written with ``materialize`` inside it.
    """
    folder = f"temporary-{uuid.uuid4().hex}"
    try:
        yield lambda df, name: materialize(df, f"{folder}/{name}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, folder))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

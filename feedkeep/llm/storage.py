"""Files in shared storage: opened by tasks through the path's own file system, or written as tables of known size."""

from __future__ import annotations

import gc
import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.workspace import new_run_dir

BROADCAST_BYTES = 16 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path (local, HDFS or an object store) and the path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def free_storage(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that no DataFrame refers to any more.

    Spark does so when the driver's JVM collects garbage, which a driver with little to do puts off
    for up to half an hour, while the files of finished steps fill the disks of all executors.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared run folder, compressed by column, which a checkpoint is not."""
    path = new_run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    free_storage(df.sparkSession)
    return df.sparkSession.read.parquet(path)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a stored table for joins.

    Unlike a checkpoint, Spark knows the size of such a table. A join then sends it to all
    tasks if it has at most ``BROADCAST_BYTES``; a larger one is shuffled like any other.
    In memory a table of hashes takes about ten times as much as on disk.
    """
    table = stored(df)
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= BROADCAST_BYTES else table

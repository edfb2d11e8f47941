"""Where jobs keep their outputs, checkpoints and intermediate tables.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses a written table and
lineage can be cut with ``checkpoint()``. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a new temporary folder only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="feedkeep-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "feedkeep-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)

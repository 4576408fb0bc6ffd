"""Where jobs that write tables put them.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.  In
local mode with no such setting a private temporary folder is created and registered
as the checkpoint folder; on a cluster a missing setting is an error, since a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-aging-"))
    return spark.sparkContext.getCheckpointDir()


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system it lies in."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a writing job, never shared with an earlier run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back, so that later steps start from its files."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

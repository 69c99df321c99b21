"""Where jobs put their outputs when the caller does not name paths.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can reach them and they outlive a lost executor.  Only in
local mode, with no such folder configured, a fresh temporary folder is taken
and registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="aerolens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing that exists is ever reused or removed."""
    return os.path.join(work_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, so that steps which use it several times compute it once."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

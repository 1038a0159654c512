"""Where jobs keep what they write: the shared workspace folder.

The workspace is the shared folder named by `spark.checkpoint.dir`, which every executor
can reach and which outlives a lost executor. A session without that setting uses its
SQL warehouse folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The folder jobs write under: the session's checkpoint directory."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_workspace")
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of `job`."""
    return f"{workspace_root(spark)}/loomstar/{job}/{uuid.uuid4().hex}"

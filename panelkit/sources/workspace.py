"""Shared work area for written tables, exports and stream state.

Jobs that must write (partitioned outputs, single-file exports, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage on a real cluster. When a
local session has none, a fresh temporary folder is created and registered
as the checkpoint directory; a cluster session without one is an error,
because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and stream state survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="panelkit-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder path of a job's output for one ``source``, the same in every run.

    It lies directly below ``spark.checkpoint.dir``, as Spark's own checkpoint folder has a new name in each session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}"

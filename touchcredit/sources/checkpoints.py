"""Where jobs cut lineage: the checkpoint folder the cluster names.

Jobs read ``spark.checkpoint.dir`` from the session. Only a local session without
one gets a fresh folder of its own; on a cluster an unset folder is an error,
since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="touchcredit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()

"""Written intermediate tables, which cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from touchcredit.sources.checkpoints import ensure_checkpoint_dir

_FREE_SHUFFLE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, free_shuffle: bool = False) -> DataFrame:
    """``df`` written as Parquet beside the session's checkpoints and read back.

    Later jobs read the files instead of computing ``df`` again, and Spark plans joins by
    their real size. The files go with the checkpoint folder.
    With ``free_shuffle``, Spark removes the shuffle files of the job as soon as it has ended.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLE)
    conf.set(_FREE_SHUFFLE, str(free_shuffle or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)

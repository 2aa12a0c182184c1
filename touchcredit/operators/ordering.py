"""Global ordering without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task. This
module numbers rows with a range-partitioned sort instead: each range partition is
sorted locally, ``monotonically_increasing_id`` tags rows with (partition, local
index), and the per-partition row counts (one row per partition) give each
partition its starting offset. The tagged rows are checkpointed (reliably, to the
cluster's checkpoint folder) before they are counted, because range bounds are
sampled and a recomputed sort could place rows differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.checkpoints import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``, as bigint.

    ``order`` must be a total order (ties broken by a key) for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt")).alias(
            "_offset"
        ),
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_mid", "_pid", "_offset")
    )

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from touchcredit.sources.store import TableStore, warehouse_root


def test_store_goes_on_after_failed_writes(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    good = spark.createDataFrame([(1,)], "n int")
    bad = good.select(F.raise_error(F.lit("made-up failure")).cast("int").alias("n"))
    for write in (store.write, store.append):
        with pytest.raises(Exception, match="made-up failure"):
            write("numbers", bad)
        write("numbers", good)
        write("numbers", good.select((F.col("n") + 1).alias("n")))
    assert [r.n for r in store.read("numbers").collect()] == [2]
    assert sorted(r.n for r in store.read_parts("numbers", "n int").collect()) == [1, 2]


@pytest.mark.parametrize("warehouse", ["file:/shared/spark-warehouse", "/shared/spark-warehouse/", "hdfs://tables/warehouse"])
def test_cluster_sessions_keep_runs_in_their_warehouse(warehouse):
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=SimpleNamespace(master="spark://made-up:7077"))
    assert warehouse_root(session) == f"{warehouse.rstrip('/')}/touchcredit"


class WriterElsewhere:
    """Commits like a job whose executors wrote to disks of their own."""

    def mode(self, _):
        return self

    def parquet(self, path):
        os.makedirs(path)
        open(f"{path}/_SUCCESS", "w").close()


def test_a_folder_the_cluster_does_not_share_is_an_error(spark, scratch_dir):
    with pytest.raises(RuntimeError, match="shared by the cluster"):
        TableStore(spark, scratch_dir).write("numbers", SimpleNamespace(write=WriterElsewhere()))
    empty = spark.range(0)
    assert TableStore(spark, scratch_dir).write("none", empty)

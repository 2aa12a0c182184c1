import pytest

from touchcredit.operators import credit as C
from touchcredit.sources.store import TableStore

DDL = "conv_id string, session_id string, ihc double"


def test_upsert_replaces_and_inserts_and_keeps(spark):
    stored = spark.createDataFrame([("c1", "s1", 0.4), ("c1", "s2", 0.6)], DDL)
    incoming = spark.createDataFrame(
        [("c1", "s1", 0.7, 1, 0), ("c1", "s1", 1.0, 1, 1), ("c9", "s9", 1.0, 2, 0)],
        DDL + ", batch_id int, position int",
    )
    merged = C.upsert_credit(stored, incoming, order=["batch_id", "position"])
    assert sorted(map(tuple, merged.collect())) == [("c1", "s1", 1.0), ("c1", "s2", 0.6), ("c9", "s9", 1.0)]


def test_upsert_twice_equals_once_and_empty_changes_nothing(spark):
    stored = spark.createDataFrame([("c1", "s1", 0.4), ("c1", "s2", 0.6)], DDL)
    new = spark.createDataFrame([("c1", "s1", 0.5), ("c2", "s3", 1.0)], DDL)
    once = C.upsert_credit(stored, new)
    twice = C.upsert_credit(once, new)
    assert sorted(once.collect()) == sorted(twice.collect())
    empty = spark.createDataFrame([], DDL)
    assert sorted(C.upsert_credit(stored, empty).collect()) == sorted(stored.collect())


def test_change_preview(spark):
    stored = spark.createDataFrame([("c1", "s1", 0.4), ("c1", "s2", 0.6), ("c3", "s5", 1.0)], DDL)
    new = spark.createDataFrame([("c1", "s1", 0.4), ("c1", "s2", 0.5), ("c2", "s3", 1.0)], DDL)
    got = {(r.conv_id, r.session_id): r.change for r in C.credit_changes(stored, new).collect()}
    assert got == {("c1", "s1"): "same", ("c1", "s2"): "changed", ("c2", "s3"): "new", ("c3", "s5"): "untouched"}


def test_store_versions_and_parts(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("attribution_customer_journey")
    assert store.ensure("attribution_customer_journey") is True
    assert store.ensure("attribution_customer_journey") is False
    store.write("attribution_customer_journey", spark.createDataFrame([("c", "s", 1.0)], DDL))
    assert store.versions("attribution_customer_journey") == [1, 2]
    assert store.read("attribution_customer_journey").count() == 1
    store.append("calls", spark.createDataFrame([(1,)], "x int"))
    store.append("calls", spark.createDataFrame([(2,)], "x int"))
    assert sorted(r.x for r in store.read_parts("calls", "x int").collect()) == [1, 2]
    assert store.read_parts("nothing", "x int").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("channel_reporting")

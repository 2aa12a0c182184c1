"""Resuming a stopped remote run. Requests and answers are made up for the tests."""

import json
import os
from datetime import datetime

import pytest
from helpers import WORKED_CONVERSIONS, WORKED_COSTS, WORKED_SESSIONS, CountingTransport, write_raw_tables

from touchcredit.plans import resume
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore
from touchcredit.sources.tables import AttributionTables, table_path

T = datetime(2025, 3, 1)
GOOD = json.dumps([{"conv_id": "c1", "session_id": "s1", "ihc": 0.25}, {"conv_id": "c1", "session_id": "s2", "ihc": 0.75}])


@pytest.fixture()
def run(spark, scratch_dir):
    """Batch 1 has a good answer, 2 failed once, 3 was never sent, and 4 has no journey left."""
    folder = f"{scratch_dir}/tables"
    responses = [(1, 1, 200, GOOD, None, T), (2, 1, 502, "<html>", None, T)]
    write_raw_tables(spark, folder, WORKED_SESSIONS, WORKED_CONVERSIONS, WORKED_COSTS, [("c7", "s5", 1.0)], responses)
    requests = [(1, ["c1"]), (2, ["c2"]), (3, ["c1", "gone"]), (4, ["c3"]), (4, ["c3"])]
    spark.createDataFrame(requests, S.SCORER_REQUESTS_SCHEMA).write.parquet(f"{folder}/scorer_requests.parquet")
    store = TableStore(spark, f"{scratch_dir}/store", {S.CREDIT: table_path(folder, S.CREDIT)})
    os.mkdir(f"{scratch_dir}/sent")
    return AttributionTables(spark, folder), store, f"{scratch_dir}/sent"


def test_only_unanswered_batches_are_sent(run):
    t, store, sent = run
    rows = resume.resume_run(t, store, CountingTransport(sent)).collect()
    assert {(r.batch_id, r.attempt, r.conversion_id, r.session_id) for r in rows} == {
        (2, 2, "c2", "s1"), (2, 2, "c2", "s2"), (2, 2, "c2", "s3"), (2, 2, "c2", "s4"), (3, 1, "c1", "s1"), (3, 1, "c1", "s2"),
    }
    assert {f: os.path.getsize(f"{sent}/{f}") for f in os.listdir(sent)} == {"c1": 1, "c2": 1}
    credit = {(r.conv_id, r.session_id): r.ihc for r in store.read(S.CREDIT).collect()}
    # Batch 3 answers c1 again, after batch 1.
    assert credit["c1", "s1"] == 0.4 and credit["c2", "s3"] == 0.25 and credit["c7", "s5"] == 1.0
    assert store.read(S.CHANNEL_REPORTING).count() == 5


def test_answers_of_a_broken_run_are_kept(run):
    t, store, sent = run
    with pytest.raises(Exception, match="the worker died"):
        resume.resume_run(t, store, CountingTransport(sent, failing="c2"), concurrency=2)
    kept = store.read_parts(S.SCORER_RESPONSES, S.SCORER_RESPONSES_SCHEMA).count()
    resume.resume_run(t, store, CountingTransport(sent))
    assert os.path.getsize(f"{sent}/c1") == 2 - kept
    assert store.versions(S.CREDIT)


def test_rows_of_finished_tasks_outlive_a_failed_write(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    late = "raise_error(concat('lost', coalesce(java_method('java.lang.Thread', 'sleep', 3000L), '')))"
    rows = spark.range(0, 2, 1, 2).selectExpr(f"if(id = 1, {late}, id) id")
    with pytest.raises(Exception, match="lost"):
        store.append_each("rows", rows)
    assert [r.id for r in store.read_parts("rows", "id bigint").collect()] == [0]

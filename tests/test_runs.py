import os

import pytest
from helpers import (
    WorkedTransport,
    WORKED_CONVERSIONS,
    WORKED_COSTS,
    WORKED_SESSIONS,
    FlakyTransport,
    write_raw_tables,
)

from touchcredit.plans import runs as U
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore
from touchcredit.sources.tables import AttributionTables, table_path

STORED = [("c1", "s1", 0.9), ("c1", "s6", 0.1), ("c7", "s5", 1.0)]


@pytest.fixture()
def tables(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    write_raw_tables(spark, folder, WORKED_SESSIONS, WORKED_CONVERSIONS, WORKED_COSTS, STORED)
    return AttributionTables(spark, folder)


def _store(spark, tables, name):
    return TableStore(spark, f"{tables.root}/../{name}", {S.CREDIT: table_path(tables.root, S.CREDIT)})


def _credit(store):
    return {(r.conv_id, r.session_id): round(r.ihc, 9) for r in store.read(S.CREDIT).collect()}


def test_local_run_upserts_reports_and_summarizes(spark, tables):
    store = _store(spark, tables, "local")
    result = U.run_attribution(tables, store)
    assert _credit(store) == {
        ("c1", "s1"): 0.4, ("c1", "s2"): 0.6, ("c1", "s6"): 0.1, ("c7", "s5"): 1.0,
        ("c2", "s1"): 0.2, ("c2", "s2"): 0.3, ("c2", "s3"): 0.25, ("c2", "s4"): 0.25,
    }
    summary = result.summary.first().asDict()
    assert summary == dict(journeys=2, payload_rows=6, credit_rows=6, report_rows=5, remote_calls=0, violations=0)
    report = {(r.channel_name, r.date): r for r in result.report.collect()}
    # The stale stored pair (c1, s6) still counts: nothing is deleted.
    assert round(report[("Email", "2023-09-02")].ihc, 6) == 0.1
    assert os.path.isdir(result.report_csv)
    assert {t for t in ["quarantine_session_sources", "quarantine_conversions"] if store.versions(t)} == {
        "quarantine_session_sources", "quarantine_conversions"
    }


def test_remote_run_with_equal_answers_equals_local(spark, tables):
    local, remote = _store(spark, tables, "l"), _store(spark, tables, "r")
    U.run_attribution(tables, local)
    settings = U.RunSettings(mode="remote", max_journeys_per_request=1, max_sessions_per_request=3)
    result = U.run_attribution(tables, remote, settings, WorkedTransport())
    assert _credit(local) == _credit(remote)
    assert result.summary.first().remote_calls == 2


def test_failed_batch_is_retried(spark, tables, scratch_dir):
    store = _store(spark, tables, "flaky")
    settings = U.RunSettings(mode="remote", max_journeys_per_request=1, run_id="r1")
    result = U.run_attribution(tables, store, settings, FlakyTransport(f"{scratch_dir}/first-call"))
    calls = store.read_parts(U.run_table(U.RESPONSES, "r1"), U.RESPONSE_SCHEMA).collect()
    assert sorted(r.attempt for r in calls) == [1, 1, 2]
    assert result.summary.first().remote_calls == 3
    local = _store(spark, tables, "plain")
    U.run_attribution(tables, local)
    assert _credit(store) == _credit(local)


def test_adjoining_date_ranges_equal_one_full_run(spark, tables):
    full, parts = _store(spark, tables, "full"), _store(spark, tables, "parts")
    U.run_attribution(tables, full)
    U.run_attribution(tables, parts, U.RunSettings(end="2023-09-01"))
    second = U.run_attribution(tables, parts, U.RunSettings(start="2023-09-02"))
    assert _credit(full) == _credit(parts)
    assert second.summary.first().journeys == 1


def test_journey_export_has_header_and_counts(spark, tables, scratch_dir):
    path, journeys, rows = U.export_journeys_csv(tables, f"{scratch_dir}/all")
    assert (journeys, rows) == (2, 6)
    back = U.read_journeys_csv(spark, path).collect()
    assert [(r.conversion_id, r.session_id) for r in back] == [
        ("c1", "s1"), ("c1", "s2"), ("c2", "s1"), ("c2", "s2"), ("c2", "s3"), ("c2", "s4")
    ]
    path, journeys, rows = U.export_journeys_csv(tables, f"{scratch_dir}/none", cap=1)
    assert (journeys, rows) == (0, 0)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert files and open(f"{path}/{files[0]}").readline().startswith('"conversion_id","session_id","timestamp"')


def test_journey_export_respects_bounds_and_cap(spark, tables, scratch_dir):
    _, journeys, rows = U.export_journeys_csv(tables, f"{scratch_dir}/capped", cap=2)
    assert (journeys, rows) == (1, 2)
    path, journeys, rows = U.export_journeys_csv(tables, f"{scratch_dir}/bounded", start="2023-09-02", end="2023-09-30")
    assert (journeys, rows) == (1, 4)
    assert {r.conversion_id for r in U.read_journeys_csv(spark, path).collect()} == {"c2"}


def test_remote_runs_over_adjoining_ranges_equal_one_local_run(spark, tables):
    local = _store(spark, tables, "whole")
    U.run_attribution(tables, local)
    early, late = {"end": "2023-09-01"}, {"start": "2023-09-02"}
    for name, order in (("forward", (early, late)), ("backward", (late, early))):
        store = _store(spark, tables, name)
        for days in order:
            run = U.run_attribution(tables, store, U.RunSettings(mode="remote", **days), WorkedTransport())
            assert run.summary.first().remote_calls == 1
        assert _credit(store) == _credit(local)


def test_remote_run_without_a_scorer_fails(spark, tables):
    with pytest.raises(ValueError, match="no scorer"):
        U.run_attribution(tables, _store(spark, tables, "none"), U.RunSettings(mode="remote"))

import pytest
from helpers import (
    CONVERSION_DDL,
    COST_DDL,
    SESSION_DDL,
    WORKED_CONVERSIONS,
    WORKED_COSTS,
    WORKED_SESSIONS,
    frame,
)

from touchcredit.operators import reporting as R
from touchcredit.plans.reports import read_report_csv, write_report_csv

EXPECTED_WORKED_REPORT = {
    ("Email", "2023-08-31"): (0.0, 0.6, 48.0, 0.0, None),
    ("Display", "2023-09-01"): (2.0, 0.25, 10.0, 8.0, 5.0),
    ("Search", "2023-09-01"): (9.0, 1.15, 82.0, 7.826087, 9.111111),
    ("Email", "2023-09-02"): (0.0, 0.0, 0.0, None, None),
    ("Search", "2023-09-02"): (5.0, 0.0, 0.0, None, 0.0),
}


def _rounded(rows):
    return {
        (r.channel_name, r.date): tuple(None if v is None else round(v, 6) for v in (r.cost, r.ihc, r.ihc_revenue, r.CPO, r.ROAS))
        for r in rows
    }


def test_worked_example_report_with_fresh_credit(spark):
    s = frame(spark, WORKED_SESSIONS, SESSION_DDL)
    c = frame(spark, WORKED_CONVERSIONS, CONVERSION_DDL)
    k = frame(spark, WORKED_COSTS, COST_DDL)
    got = _rounded(R.report_with_fresh_credit(s, k, c).collect())
    assert got == {key: tuple(None if v is None else round(v, 6) for v in val) for key, val in EXPECTED_WORKED_REPORT.items()}


def test_cost_counts_once_however_many_conversions_credit_a_session(spark):
    s = frame(spark, WORKED_SESSIONS, SESSION_DDL)
    c = frame(spark, WORKED_CONVERSIONS, CONVERSION_DDL)
    k = frame(spark, WORKED_COSTS, COST_DDL)
    credit = spark.createDataFrame(
        [("c1", "s2", 0.5), ("c2", "s2", 0.5), ("c9", "s2", 1.0), ("c1", "s404", 1.0)],
        "conv_id string, session_id string, ihc double",
    )
    rows = {(r.channel_name, r.date): r for r in R.channel_report(s, k, c, credit).collect()}
    search = rows[("Search", "2023-09-01")]
    assert (search.cost, search.ihc, search.ihc_revenue) == (9.0, 1.0, 70.0)
    assert sum(r.cost for r in rows.values()) == 16.0


@pytest.mark.parametrize(
    "cost,ihc,rev,cpo,roas",
    [
        (30.0, 1.5, 120.0, 20.0, 4.0),
        (12.0, 0.0, 0.0, None, 0.0),
        (0.0, 0.25, 9.0, 0.0, None),
        (0.0, 0.0, 0.0, None, None),
        (-2.0, -1.0, 3.0, None, None),
        (float("nan"), float("nan"), 1.0, None, None),
    ],
)
def test_kpis(spark, cost, ihc, rev, cpo, roas):
    df = spark.createDataFrame([("X", "d", cost, ihc, rev)], "channel_name string, date string, cost double, ihc double, ihc_revenue double")
    r = R.with_kpis(df).first()
    assert r.CPO == (pytest.approx(cpo) if cpo is not None else None)
    assert r.ROAS == (pytest.approx(roas) if roas is not None else None)


REPORT_DDL = "channel_name string, date string, cost double, ihc double, ihc_revenue double"


def test_report_csv_round_trip_sorted_with_header(spark, scratch_dir):
    rows = [
        ("Search, paid", "2023-09-02", 5.0, 0.0, 0.0),
        (" Email ", "2023-09-01", 0.0, 0.6, 48.0),
        ("Display", "2023-09-01", 2.0, 0.25, 10.0),
    ]
    path = write_report_csv(spark.createDataFrame(rows, REPORT_DDL), f"{scratch_dir}/report")
    text = "".join(open(f"{path}/{f}").read() for f in sorted(__import__("os").listdir(path)) if f.endswith(".csv"))
    lines = text.splitlines()
    assert lines[0] == '"channel_name","date","cost","ihc","ihc_revenue","CPO","ROAS"'
    assert [line.split(",")[0] for line in lines[1:]] == ['" Email "', '"Display"', '"Search']
    back = read_report_csv(spark, path).collect()
    assert [r.channel_name for r in back] == [" Email ", "Display", "Search, paid"]
    assert back[0].ROAS is None and back[2].CPO is None


def test_empty_report_csv_is_header_only(spark, scratch_dir):
    path = write_report_csv(spark.createDataFrame([], REPORT_DDL), f"{scratch_dir}/empty")
    import os

    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert open(f"{path}/{files[0]}").read().strip() == '"channel_name","date","cost","ihc","ihc_revenue","CPO","ROAS"'

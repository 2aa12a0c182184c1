"""Approximate journey profiles against exact answers on the sf0.001 tables."""

import os

import duckdb
import pytest

from touchcredit.plans import journeys as PJ
from touchcredit.plans.sql_common import JOURNEY_CTES, with_ctes


@pytest.fixture(scope="module")
def exact(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ["session_sources", "conversions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_distinct_journeys_per_day_within_five_percent(spark, exact):
    folder, con = exact
    want = dict(con.execute(with_ctes(*JOURNEY_CTES) + " SELECT conv_date, count(DISTINCT conv_id) FROM journeys GROUP BY 1").fetchall())
    got = {r.conv_date: r.journeys for r in PJ.distinct_journeys_per_day(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_length_quantiles_bracket_the_exact_ranks(spark, exact):
    folder, con = exact
    lengths = sorted(n for (n,) in con.execute(
        with_ctes(*JOURNEY_CTES) + " SELECT count(*) FROM journeys GROUP BY conv_id").fetchall())
    got = {r.q: r.n_sessions for r in PJ.journey_length_quantiles(spark, folder).collect()}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99):
        rank = sum(1 for n in lengths if n <= got[q]) / len(lengths)
        below = sum(1 for n in lengths if n < got[q]) / len(lengths)
        assert below - 0.01 <= q <= rank + 0.01

"""Invariants of a fresh local attribution on the sf0.001 tables."""

import os

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators import reporting as R
from touchcredit.sources.tables import AttributionTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return AttributionTables(spark, os.path.join(data_dir, "sf0.001"))


def test_fresh_report_totals_equal_journey_count_and_revenue(tables):
    sessions, costs, conversions = tables.sessions(), tables.costs(), tables.conversions()
    report = R.report_with_fresh_credit(sessions, costs, conversions)
    totals = report.agg(F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("rev"), F.sum("cost").alias("cost")).first()
    journeys = J.journey_join(sessions, conversions).select("conv_id").distinct()
    n = journeys.count()
    revenue = conversions.join(journeys, "conv_id", "left_semi").agg(F.sum("revenue")).first()[0]
    assert totals.ihc == pytest.approx(n)
    assert totals.rev == pytest.approx(revenue)
    stored = R.channel_report(sessions, costs, conversions, tables.credit())
    assert stored.agg(F.sum("cost")).first()[0] == pytest.approx(totals.cost)


def test_credit_does_not_depend_on_input_partitioning(spark, tables):
    sessions, conversions = tables.sessions(), tables.conversions()
    a = {(r.conversion_id, r.session_id): r.ihc for r in J.engagement_attribution(J.measured_journeys(sessions, conversions)).collect()}
    b_sessions = sessions.repartition(13, "channel_name")
    b_conversions = conversions.repartition(3)
    b = {(r.conversion_id, r.session_id): r.ihc for r in J.engagement_attribution(J.measured_journeys(b_sessions, b_conversions)).collect()}
    assert a == pytest.approx(b)
    per_conversion = {}
    for (conv, _), v in a.items():
        per_conversion[conv] = per_conversion.get(conv, 0.0) + v
    assert all(abs(t - 1.0) < 1e-9 for t in per_conversion.values())


def test_each_journey_has_one_last_touch(tables):
    flags = J.last_touch_flag(J.measured_journeys(tables.sessions(), tables.conversions()))
    per_journey = flags.groupBy("conv_id").agg(F.sum("conversion").alias("n"))
    assert per_journey.where(F.col("n") != 1).count() == 0

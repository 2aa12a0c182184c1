"""Channel and day reporting: cost, credited orders, credited revenue, CPO and ROAS.

Cost and credit are aggregated separately and only then joined on
``(channel_name, date)``. Joining credit to sessions before summing cost would
repeat a session's cost once per conversion that credits it.

All inputs are current rows (see :mod:`touchcredit.sources.tables`); ``credit`` is
a table of ``conv_id, session_id, ihc``. Text is kept as stored, so channel
spellings that differ in case or spaces are separate report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import cost_per_order, return_on_ad_spend

REPORT_COLUMNS = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]
KPI_REPORT_COLUMNS = REPORT_COLUMNS + ["CPO", "ROAS"]


def session_cost_join(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Each current session with its current cost; a missing row or null cost is 0.0.

    Both sides are keyed by ``session_id`` after de-duplication, so the join reuses
    their hash partitioning. Cost rows without a session vanish.
    """
    return sessions.select("session_id", "channel_name", F.col("event_date").alias("date")).join(
        costs.select("session_id", F.col("cost").alias("_cost")), "session_id", "left"
    ).select("session_id", "channel_name", "date", F.coalesce(F.col("_cost"), F.lit(0.0)).alias("cost"))


def channel_daily_cost(session_costs: DataFrame) -> DataFrame:
    """Cost summed per channel and session date over all sessions, converting or not."""
    return session_costs.groupBy("channel_name", "date").agg(F.sum("cost").alias("cost"))


def attribution_revenue_join(credit: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Credit rows with their session's channel and date and their conversion's revenue.

    Inner joins: credit whose session or conversion is not current vanishes. Whether
    the session precedes the conversion is not checked here.
    """
    s = sessions.select("session_id", "channel_name", F.col("event_date").alias("date"))
    c = conversions.select("conv_id", "revenue")
    return (
        credit.select("conv_id", "session_id", "ihc")
        .join(s, "session_id", "inner")
        .join(c, "conv_id", "inner")
        .select(
            "conv_id",
            "session_id",
            "channel_name",
            "date",
            "ihc",
            "revenue",
            (F.col("ihc") * F.col("revenue")).alias("ihc_revenue"),
        )
    )


def channel_daily_attribution(credit_rows: DataFrame) -> DataFrame:
    """Credit and credited revenue per channel and *session* date."""
    return credit_rows.groupBy("channel_name", "date").agg(
        F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue")
    )


def report_join(daily_cost: DataFrame, daily_credit: DataFrame) -> DataFrame:
    """Every channel and day with a session, with its credit; missing credit is 0.0."""
    return daily_cost.join(daily_credit, ["channel_name", "date"], "left").select(
        "channel_name",
        "date",
        "cost",
        F.coalesce(F.col("ihc"), F.lit(0.0)).alias("ihc"),
        F.coalesce(F.col("ihc_revenue"), F.lit(0.0)).alias("ihc_revenue"),
    )


def channel_report(sessions: DataFrame, costs: DataFrame, conversions: DataFrame, credit: DataFrame) -> DataFrame:
    """The channel_reporting table: one row per (channel_name, date) of current sessions."""
    daily_cost = channel_daily_cost(session_cost_join(sessions, costs))
    daily_credit = channel_daily_attribution(attribution_revenue_join(credit, sessions, conversions))
    return report_join(daily_cost, daily_credit)


def with_kpis(report: DataFrame) -> DataFrame:
    """Add CPO = cost / ihc and ROAS = ihc_revenue / cost, null unless the divisor is positive."""
    return report.withColumn("CPO", cost_per_order()).withColumn("ROAS", return_on_ad_spend())


def channel_period_kpis(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    credit: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Per-channel totals over an inclusive range of session dates, with CPO and ROAS.

    Equals summing the daily report over the range; the date bound is applied to
    sessions before either side is aggregated.
    """
    in_range = sessions
    if start:
        in_range = in_range.where(F.col("event_date") >= F.lit(start))
    if end:
        in_range = in_range.where(F.col("event_date") <= F.lit(end))
    cost = session_cost_join(in_range, costs).groupBy("channel_name").agg(F.sum("cost").alias("cost"))
    credit_sum = (
        attribution_revenue_join(credit, in_range, conversions)
        .groupBy("channel_name")
        .agg(F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"))
    )
    joined = cost.join(credit_sum, "channel_name", "left").select(
        "channel_name",
        "cost",
        F.coalesce(F.col("ihc"), F.lit(0.0)).alias("ihc"),
        F.coalesce(F.col("ihc_revenue"), F.lit(0.0)).alias("ihc_revenue"),
    )
    return with_kpis(joined)


def last_touch_report(sessions: DataFrame, costs: DataFrame, last_touches: DataFrame) -> DataFrame:
    """Report under last-touch credit: each journey's order and revenue go to its last session.

    ``last_touches`` has one row per journey: ``session_id`` of its last touch and
    the conversion's ``revenue``.
    """
    daily_cost = channel_daily_cost(session_cost_join(sessions, costs))
    s = sessions.select("session_id", "channel_name", F.col("event_date").alias("date"))
    orders = (
        last_touches.join(s, "session_id", "inner")
        .groupBy("channel_name", "date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    joined = daily_cost.join(orders, ["channel_name", "date"], "left").select(
        "channel_name",
        "date",
        "cost",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return joined.withColumn("CPO", cost_per_order("cost", "orders")).withColumn(
        "ROAS", return_on_ad_spend("revenue", "cost")
    )


def report_with_fresh_credit(sessions: DataFrame, costs: DataFrame, conversions: DataFrame) -> DataFrame:
    """Channel report with CPO and ROAS, crediting every journey anew with engagement weights.

    No stored credit is read: the credit is the built-in model's share of every
    journey built from ``sessions`` and ``conversions``.
    """
    from touchcredit.operators import journeys as J

    credit = J.engagement_attribution(J.measured_journeys(sessions, conversions)).withColumnRenamed(
        "conversion_id", "conv_id"
    )
    return with_kpis(channel_report(sessions, costs, conversions, credit)).select(*KPI_REPORT_COLUMNS)

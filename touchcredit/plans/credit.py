"""Credit jobs: upserting fresh credit, re-running date ranges and auditing stored credit.

Writes go to a :class:`~touchcredit.sources.store.TableStore` run folder whose
stored credit starts from the given ``attribution_customer_journey`` table, so the
given tables are never changed. ``<NAME>_SQL`` beside a job states its result in
SQL over the raw tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import reporting as R
from touchcredit.plans.reports import replace_report
from touchcredit.plans.sql_common import ENGAGEMENT_CTE, JOURNEY_CTES, report_ctes, with_ctes
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore, new_run_store
from touchcredit.sources.tables import AttributionTables, table_path

# New credit on its way into the stored credit.
FRESH_CREDIT = "fresh_credit"

# Conversion dates re-scored by the example re-run.
RERUN_START, RERUN_END = "2025-03-01", "2025-03-14"


def local_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Engagement credit of every journey, as ``conv_id, session_id, ihc``."""
    return J.engagement_attribution(J.measured_journeys(sessions, conversions)).withColumnRenamed(
        "conversion_id", "conv_id"
    )


def _store_with_given_credit(spark: SparkSession, tables_dir: str) -> TableStore:
    return new_run_store(spark, {S.CREDIT: table_path(tables_dir, S.CREDIT)})


def upsert_into_store(store: TableStore, incoming: DataFrame, order: list[str] | None = None) -> int:
    """Upsert ``incoming`` credit into the store's credit as a new version; return the number of incoming rows.

    ``incoming`` is read more than once, so it should be a stored table.
    """
    store.write(S.CREDIT, C.upsert_credit(store.read(S.CREDIT), incoming, order))
    return incoming.count()


def upserted_local_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored credit after upserting fresh engagement credit of every journey."""
    t = AttributionTables(spark, tables_dir)
    store = _store_with_given_credit(spark, tables_dir)
    store.write(FRESH_CREDIT, local_credit(t.sessions(), t.conversions()))
    upsert_into_store(store, store.read(FRESH_CREDIT))
    return store.read(S.CREDIT)


_UPSERT_TAIL = """
SELECT conv_id, session_id, ihc FROM engagement
UNION ALL
SELECT a.conv_id, a.session_id, a.ihc FROM attribution_customer_journey a
WHERE NOT EXISTS (SELECT 1 FROM engagement e WHERE e.conv_id = a.conv_id AND e.session_id = a.session_id)"""

UPSERTED_LOCAL_CREDIT_SQL = with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE) + _UPSERT_TAIL


def credit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of fresh engagement credit would do to each stored or new pair."""
    t = AttributionTables(spark, tables_dir)
    return C.credit_changes(t.credit(), local_credit(t.sessions(), t.conversions()))


CREDIT_CHANGES_SQL = with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE) + """
SELECT COALESCE(a.conv_id, e.conv_id) AS conv_id, COALESCE(a.session_id, e.session_id) AS session_id,
       a.ihc AS old_ihc, e.ihc AS new_ihc,
       CASE WHEN a.conv_id IS NULL THEN 'new' WHEN e.conv_id IS NULL THEN 'untouched'
            WHEN a.ihc = e.ihc THEN 'same' ELSE 'changed' END AS change
FROM attribution_customer_journey a
FULL OUTER JOIN engagement e ON a.conv_id = e.conv_id AND a.session_id = e.session_id"""


def stored_credit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions whose stored credit misses 1 by more than 1e-3, with total and row count."""
    return C.audit_stored_credit(AttributionTables(spark, tables_dir).credit())


STORED_CREDIT_AUDIT_SQL = """
SELECT conv_id, sum(ihc) AS total, count(*) AS n_rows FROM attribution_customer_journey
GROUP BY conv_id HAVING isnan(sum(ihc)) OR abs(sum(ihc) - 1.0) > 1e-3"""


def missing_credit_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions with a journey but no stored credit at all."""
    t = AttributionTables(spark, tables_dir)
    conv = t.conversions().join(t.credit().select("conv_id"), "conv_id", "left_anti")
    found = J.measured_conversions(t.sessions(), conv)
    return found.select("conv_id", "conv_date", "revenue", F.col("n_sessions").alias("journey_sessions"))


MISSING_CREDIT_CONVERSIONS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT c.conv_id, c.conv_date, c.revenue, j.n AS journey_sessions
FROM cur_conversions c JOIN (SELECT conv_id, count(*) AS n FROM journeys GROUP BY conv_id) j ON c.conv_id = j.conv_id
WHERE NOT EXISTS (SELECT 1 FROM attribution_customer_journey a WHERE a.conv_id = c.conv_id)"""


def stale_credit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pairs of a current conversion and session that is not in its journey."""
    t = AttributionTables(spark, tables_dir)
    return C.stale_credit_pairs(t.credit(), t.sessions(), t.conversions())


STALE_CREDIT_PAIRS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT a.conv_id, a.session_id, a.ihc FROM attribution_customer_journey a
WHERE EXISTS (SELECT 1 FROM cur_sessions s WHERE s.session_id = a.session_id)
  AND EXISTS (SELECT 1 FROM cur_conversions c WHERE c.conv_id = a.conv_id)
  AND NOT EXISTS (SELECT 1 FROM journeys j WHERE j.conv_id = a.conv_id AND j.session_id = a.session_id)"""


def orphan_credit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored credit rows that the report drops, and whether the session, conversion or both are missing."""
    t = AttributionTables(spark, tables_dir)
    return C.orphan_credit_rows(t.credit(), t.sessions(), t.conversions())


ORPHAN_CREDIT_ROWS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT * FROM (
  SELECT a.conv_id, a.session_id, a.ihc,
    CASE WHEN s.session_id IS NULL AND c.conv_id IS NULL THEN 'neither'
         WHEN s.session_id IS NULL THEN 'no_session'
         WHEN c.conv_id IS NULL THEN 'no_conversion' END AS reason
  FROM attribution_customer_journey a
  LEFT JOIN cur_sessions s ON a.session_id = s.session_id
  LEFT JOIN cur_conversions c ON a.conv_id = c.conv_id
) WHERE reason IS NOT NULL"""


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversion date: booked revenue, revenue of conversions with journeys, credited revenue."""
    t = AttributionTables(spark, tables_dir)
    sessions, conv = t.sessions(), t.conversions()
    stats = J.conversions_with_journey(sessions, conv).select("conv_id", F.lit(True).alias("_has_journey"))
    credited = (
        t.credit()
        .join(sessions.select("session_id"), "session_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sum("ihc").alias("_ihc"))
    )
    rows = (
        conv.select("conv_id", "conv_date", "revenue")
        .join(stats, "conv_id", "left")
        .join(credited, "conv_id", "left")
    )
    with_journey = F.col("_has_journey").isNotNull()
    return rows.groupBy("conv_date").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.count(F.when(with_journey, F.lit(1))).alias("with_journey"),
        F.coalesce(F.sum(F.when(with_journey, F.col("revenue"))), F.lit(0.0)).alias("journey_revenue"),
        F.coalesce(F.sum(F.col("_ihc") * F.col("revenue")), F.lit(0.0)).alias("credited_revenue"),
    )


REVENUE_RECONCILIATION_SQL = with_ctes(*JOURNEY_CTES) + """
, jc AS (SELECT DISTINCT conv_id FROM journeys),
cr AS (
  SELECT a.conv_id, sum(a.ihc) AS ihc FROM attribution_customer_journey a
  WHERE EXISTS (SELECT 1 FROM cur_sessions s WHERE s.session_id = a.session_id) GROUP BY a.conv_id
)
SELECT c.conv_date, count(*) AS conversions, sum(c.revenue) AS revenue,
       count(jc.conv_id) AS with_journey,
       COALESCE(sum(CASE WHEN jc.conv_id IS NOT NULL THEN c.revenue END), 0.0) AS journey_revenue,
       COALESCE(sum(cr.ihc * c.revenue), 0.0) AS credited_revenue
FROM cur_conversions c LEFT JOIN jc ON c.conv_id = jc.conv_id LEFT JOIN cr ON c.conv_id = cr.conv_id
GROUP BY c.conv_date"""


def rescore_date_range(
    store: TableStore, t: AttributionTables, start: str | None, end: str | None
) -> DataFrame:
    """Re-score conversions of a conv_date range locally and upsert over the store's credit.

    Journeys of the range use all current sessions, so late sessions are picked
    up; credit of other conversions is untouched. Returns the fresh credit rows.
    """
    conv = J.filter_conversion_dates(t.conversions(), start, end)
    fresh = local_credit(t.sessions(), conv)
    upsert_into_store(store, fresh)
    return fresh


def rerun_date_range(
    spark: SparkSession, tables_dir: str, start: str | None = RERUN_START, end: str | None = RERUN_END
) -> DataFrame:
    """Stored credit after re-scoring a conversion date range; the report is rebuilt from it."""
    t = AttributionTables(spark, tables_dir)
    store = _store_with_given_credit(spark, tables_dir)
    rescore_date_range(store, t, start, end)
    credit = store.read(S.CREDIT)
    store.write(S.CHANNEL_REPORTING, R.channel_report(t.sessions(), t.costs(), t.conversions(), credit))
    return credit


_RANGE_JOURNEYS_CTE = f"""
journeys AS (
  SELECT c.conv_id, s.session_id, s.holder_engagement, s.closer_engagement, s.impression_interaction
  FROM c_inst c JOIN s_inst s ON c.user_id = s.user_id AND s.s_sec < c.c_sec
  WHERE c.c_sec IS NOT NULL AND s.s_sec IS NOT NULL
    AND c.conv_date >= '{RERUN_START}' AND c.conv_date <= '{RERUN_END}'
)"""

_RERUN_CTES = (*JOURNEY_CTES[:-1], _RANGE_JOURNEYS_CTE, ENGAGEMENT_CTE)

RERUN_DATE_RANGE_SQL = with_ctes(*_RERUN_CTES) + _UPSERT_TAIL


def refresh_report_rows(store: TableStore, t: AttributionTables, changed_sessions: DataFrame) -> int:
    """Rewrite the stored report's rows for every channel and day that a changed session is or was in.

    ``changed_sessions`` holds ``session_id``. All other rows are carried over. Returns the
    number of rows of the new report.
    """
    versions = t.raw(S.SESSION_SOURCES).join(changed_sessions, "session_id", "left_semi")
    days = versions.select("channel_name", F.col("event_date").alias("date")).dropna().distinct()
    sessions = t.sessions().join(days.withColumnRenamed("date", "event_date"), ["channel_name", "event_date"], "left_semi")
    rebuilt = R.channel_report(sessions, t.costs(), t.conversions(), store.read(S.CREDIT))
    kept = store.read(S.CHANNEL_REPORTING).join(days, ["channel_name", "date"], "left_anti")
    return replace_report(store, kept.unionByName(rebuilt))


def recredited_sessions(old_credit: DataFrame, fresh: DataFrame) -> DataFrame:
    """The sessions whose share ``fresh`` credit adds or changes."""
    return C.credit_changes(old_credit, fresh).where(F.col("change").isin("new", "changed")).select("session_id")


def sessions_touched_since(t: AttributionTables, credit: DataFrame, since: datetime) -> DataFrame:
    """The sessions for which a session or cost row, or a credited conversion's row, was loaded after ``since``."""
    late = lambda name: t.raw(name).where(F.col("loaded_at") > F.lit(since))
    orders = credit.join(late(S.CONVERSIONS), "conv_id", "left_semi").select("session_id")
    return late(S.SESSION_SOURCES).select("session_id").unionByName(late(S.SESSION_COSTS).select("session_id")).unionByName(orders)


def incremental_report_refresh(
    spark: SparkSession, tables_dir: str, start: str | None = RERUN_START, end: str | None = RERUN_END
) -> DataFrame:
    """Re-score a date range, then rewrite only the report rows the new credit changes."""
    t = AttributionTables(spark, tables_dir)
    store = _store_with_given_credit(spark, tables_dir)
    old_credit = store.read(S.CREDIT)
    store.write(S.CHANNEL_REPORTING, R.channel_report(t.sessions(), t.costs(), t.conversions(), old_credit))
    fresh = rescore_date_range(store, t, start, end)
    refresh_report_rows(store, t, recredited_sessions(old_credit, fresh))
    return store.read(S.CHANNEL_REPORTING)


INCREMENTAL_REPORT_REFRESH_SQL = with_ctes(*_RERUN_CTES) + """
, new_credit AS (""" + _UPSERT_TAIL + """
)""" + "," + ",".join(report_ctes("new_credit")[4:]).lstrip(",") + """
SELECT channel_name, date, cost, ihc, ihc_revenue FROM report"""

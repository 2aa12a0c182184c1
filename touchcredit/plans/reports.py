"""Channel report jobs over an attribution database folder.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
file per table, reads current rows and returns a DataFrame. ``<NAME>_SQL`` beside
a job states the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import reporting as R
from touchcredit.operators.journeys import measured_conversions
from touchcredit.operators.ordering import with_row_number
from touchcredit.plans.sql_common import KPI_COLUMNS_SQL, JOURNEYS_CTE, report_ctes, with_ctes
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore, new_run_store
from touchcredit.sources.tables import AttributionTables, table_path

# Session dates covered by the period KPI job by default.
PERIOD_START = "2025-02-03"
PERIOD_END = "2025-04-27"


def _report(t: AttributionTables) -> DataFrame:
    return R.channel_report(t.sessions(), t.costs(), t.conversions(), t.credit())


def session_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current session with its current cost (missing or null cost is 0.0)."""
    t = AttributionTables(spark, tables_dir)
    return R.session_cost_join(t.sessions(), t.costs())


SESSION_COST_SQL = with_ctes(*report_ctes()) + """
SELECT session_id, channel_name, date, cost FROM session_cost"""


def channel_daily_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per channel and session date over all current sessions."""
    t = AttributionTables(spark, tables_dir)
    return R.channel_daily_cost(R.session_cost_join(t.sessions(), t.costs()))


CHANNEL_DAILY_COST_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, cost FROM daily_cost"""


def credit_with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored credit joined to its session's channel and date and its conversion's revenue."""
    t = AttributionTables(spark, tables_dir)
    return R.attribution_revenue_join(t.credit(), t.sessions(), t.conversions())


CREDIT_WITH_REVENUE_SQL = with_ctes(*report_ctes()) + """
SELECT conv_id, session_id, channel_name, date, ihc, revenue, ihc_revenue FROM credit_rows"""


def channel_daily_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored credit and credited revenue per channel and session date."""
    t = AttributionTables(spark, tables_dir)
    return R.channel_daily_attribution(R.attribution_revenue_join(t.credit(), t.sessions(), t.conversions()))


CHANNEL_DAILY_CREDIT_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, ihc, ihc_revenue FROM daily_credit"""


def channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel report (cost, credit, credited revenue per channel and day)."""
    return _report(AttributionTables(spark, tables_dir))


CHANNEL_REPORT_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, cost, ihc, ihc_revenue FROM report"""


def replace_report(store: TableStore, report: DataFrame) -> int:
    """Replace the stored channel report as a whole; return its number of rows."""
    store.write(S.CHANNEL_REPORTING, report)
    return store.read(S.CHANNEL_REPORTING).count()


def stored_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the channel report, store it as a new version of channel_reporting, read it back.

    The table is replaced whole: readers see either the old or the new version.
    """
    t = AttributionTables(spark, tables_dir)
    store = new_run_store(spark)
    replace_report(store, _report(t))
    return store.read(S.CHANNEL_REPORTING)


def channel_report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel report with CPO and ROAS."""
    return R.with_kpis(_report(AttributionTables(spark, tables_dir)))


CHANNEL_REPORT_KPIS_SQL = with_ctes(*report_ctes()) + f"""
SELECT channel_name, date, cost, ihc, ihc_revenue, {KPI_COLUMNS_SQL} FROM report"""


def cost_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per credited order for each channel and day."""
    return channel_report_kpis(spark, tables_dir).select("channel_name", "date", "CPO")


COST_PER_ORDER_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, CASE WHEN ihc > 0 AND NOT isnan(ihc) THEN cost / ihc END AS CPO FROM report"""


def return_on_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited revenue per unit of cost for each channel and day."""
    return channel_report_kpis(spark, tables_dir).select("channel_name", "date", "ROAS")


RETURN_ON_AD_SPEND_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, CASE WHEN cost > 0 AND NOT isnan(cost) THEN ihc_revenue / cost END AS ROAS
FROM report"""


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with their 1-based position in (date, channel_name) text order."""
    report = _report(AttributionTables(spark, tables_dir)).select("channel_name", "date")
    return with_row_number(report, [F.col("date").asc(), F.col("channel_name").asc()], "position")


ORDERED_REPORT_SQL = with_ctes(*report_ctes()) + """
SELECT channel_name, date, row_number() OVER (ORDER BY date, channel_name) AS position FROM report"""


def channel_period_kpis(
    spark: SparkSession, tables_dir: str, start: str | None = PERIOD_START, end: str | None = PERIOD_END
) -> DataFrame:
    """Per-channel cost, credit, credited revenue, CPO and ROAS over a session-date range."""
    t = AttributionTables(spark, tables_dir)
    return R.channel_period_kpis(t.sessions(), t.costs(), t.conversions(), t.credit(), start, end)


CHANNEL_PERIOD_KPIS_SQL = with_ctes(*report_ctes()) + f"""
, period AS (
  SELECT channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
  FROM report WHERE date >= '{PERIOD_START}' AND date <= '{PERIOD_END}' GROUP BY channel_name
)
SELECT channel_name, cost, ihc, ihc_revenue, {KPI_COLUMNS_SQL} FROM period"""


def orphan_session_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cost rows whose session is not a current session; their spend leaves the report."""
    t = AttributionTables(spark, tables_dir)
    return t.costs().join(t.sessions().select("session_id"), "session_id", "left_anti").select(
        "session_id", "cost"
    )


ORPHAN_SESSION_COSTS_SQL = with_ctes(*report_ctes()) + """
SELECT k.session_id, k.cost FROM cur_costs k
WHERE NOT EXISTS (SELECT 1 FROM cur_sessions s WHERE s.session_id = k.session_id)"""


def last_touch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel report under last-touch credit, with CPO per order and ROAS."""
    t = AttributionTables(spark, tables_dir)
    sessions, conversions = t.sessions(), t.conversions()
    last = measured_conversions(sessions, conversions).select("last_touch.session_id", "revenue")
    return R.last_touch_report(sessions, t.costs(), last)


LAST_TOUCH_REPORT_SQL = with_ctes(*report_ctes(), JOURNEYS_CTE) + """
, last AS (
  SELECT * FROM (
    SELECT conv_id, session_id, revenue, row_number() OVER (PARTITION BY conv_id
           ORDER BY event_date DESC, event_time DESC, session_id DESC) AS rn FROM journeys
  ) WHERE rn = 1
),
orders AS (
  SELECT s.channel_name, s.event_date AS date, count(*) AS orders, sum(l.revenue) AS revenue
  FROM last l JOIN cur_sessions s ON l.session_id = s.session_id GROUP BY 1, 2
)
SELECT d.channel_name, d.date, d.cost, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       COALESCE(o.revenue, 0.0) AS revenue,
       CASE WHEN COALESCE(o.orders, 0) > 0 THEN d.cost / o.orders END AS CPO,
       CASE WHEN d.cost > 0 AND NOT isnan(d.cost) THEN COALESCE(o.revenue, 0.0) / d.cost END AS ROAS
FROM daily_cost d LEFT JOIN orders o ON d.channel_name = o.channel_name AND d.date = o.date"""


def report_csv_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/channel_reporting_csv"


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write the report with CPO and ROAS as one CSV file with a header, sorted by date, channel.

    Null KPIs are empty fields; all fields are quoted, so any text survives. The sorted data is
    coalesced into one partition, which keeps the range order; the report has one
    row per channel and day, so one writer suffices.
    """
    (
        R.with_kpis(report)
        .select(*R.KPI_REPORT_COLUMNS)
        .orderBy("date", "channel_name")
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "channel_name string, date string, cost double, ihc double, ihc_revenue double, CPO double, ROAS double"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def exported_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the channel report with CPO and ROAS as one sorted CSV and read it back."""
    t = AttributionTables(spark, tables_dir)
    store = new_run_store(spark)
    path = write_report_csv(_report(t), report_csv_path(store.root))
    return read_report_csv(spark, path)


def replaced_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace channel_reporting wholly with a fresh build and return the stored table."""
    t = AttributionTables(spark, tables_dir)
    store = new_run_store(spark, {S.CREDIT: table_path(tables_dir, S.CREDIT)})
    store.ensure(S.CHANNEL_REPORTING)
    replace_report(store, _report(t))
    return store.read(S.CHANNEL_REPORTING)

"""Whole attribution runs, scorer choice, request batches and the journey export.

A run loads the raw feeds (quarantining rows that break the schema), builds the
journeys of the selected conversions, scores them locally or at the external
scorer, upserts the credit, checks credit sums, replaces the channel report and
exports it as CSV. Every intermediate that is read more than once (current rows,
journeys, scorer answers, run credit) is written to the run's
:class:`~touchcredit.sources.store.TableStore` once and read back, which cuts the
lineage and means a lost executor never re-sends requests or rebuilds joins.
The driver only sees counts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import batching as B
from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import reporting as R
from touchcredit.operators import responses as RS
from touchcredit.operators.remote import RESPONSE_SCHEMA, Transport, score_batches
from touchcredit.plans.credit import upsert_into_store
from touchcredit.plans.loads import ensure_tables, load_conversions_into, load_costs_into, load_sessions_into
from touchcredit.plans.reports import replace_report, report_csv_path, write_report_csv
from touchcredit.plans.scorer import PendingBatchesError
from touchcredit.plans.sql_common import (
    ENGAGEMENT_CTE,
    JOURNEY_CTES,
    KPI_COLUMNS_SQL,
    LAST_TOUCH_CTE,
    report_ctes,
    with_ctes,
)
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore, new_run_store
from touchcredit.sources.tables import AttributionTables, table_path

# Run tables written beside the five attribution tables.
JOURNEYS = "run_journeys"
RUN_CREDIT = "run_credit"
BATCHES = "request_batches"
REQUESTS = "requests"
RESPONSES = "scorer_calls"

SUMMARY_SCHEMA = (
    "journeys bigint, payload_rows bigint, credit_rows bigint, report_rows bigint, "
    "remote_calls bigint, violations bigint"
)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one run.

    ``start``/``end`` bound ``conv_date`` (inclusive, as text); ``max_conversions``
    keeps only the earliest conversions (none or <= 0: all). ``mode`` is
    ``"local"`` (engagement weights) or ``"remote"`` (the external scorer).
    """

    start: str | None = None
    end: str | None = None
    max_conversions: int | None = None
    mode: str = "local"
    max_journeys_per_request: int = B.MAX_JOURNEYS
    max_sessions_per_request: int | None = B.MAX_SESSIONS
    bucket_journeys: int = B.BUCKET_JOURNEYS
    redistribution: dict | None = field(default=None, hash=False)
    max_attempts: int = 3
    run_id: str | None = None
    concurrency: int | None = None
    tolerance: float = C.SUM_TOLERANCE


@dataclass
class RunResult:
    report: DataFrame
    report_csv: str
    violations: DataFrame
    summary: DataFrame


def journey_rows(sessions: DataFrame, conversions: DataFrame, settings: RunSettings) -> DataFrame:
    """Salted journey rows of the selected conversions with their journey figures attached."""
    selected = J.filter_conversion_dates(conversions, settings.start, settings.end)
    if settings.max_conversions is not None and settings.max_conversions > 0:
        selected = J.earliest_conversions(selected, settings.max_conversions).drop("rank")
    return J.measured_journeys(sessions, selected)


def journey_sizes(rows: DataFrame) -> DataFrame:
    """One row per journey of measured journey rows: ``conversion_id, n_sessions`` (aggregated map-side first)."""
    return rows.groupBy(F.col("conv_id").alias("conversion_id")).agg(F.max("n_sessions").alias("n_sessions"))


def score_locally(rows: DataFrame) -> DataFrame:
    """Engagement credit of journey rows with a non-empty conversion id."""
    credit = J.engagement_attribution(rows)
    return J.drop_blank_conversions(credit).withColumnRenamed("conversion_id", "conv_id")


def run_table(name: str, run_id: str) -> str:
    """The table ``name`` of one remote run; other runs in the store keep their own."""
    return f"{name}_{run_id}"


def unanswered_requests(store: TableStore, run_id: str) -> DataFrame:
    """The run's requests that have no answer yet, or whose latest answer failed."""
    answers = RS.latest_attempts(store.read_parts(run_table(RESPONSES, run_id), RESPONSE_SCHEMA))
    good = answers.where(F.col("outcome") == "ok").select("batch_id")
    return store.read(run_table(REQUESTS, run_id)).join(good, "batch_id", "left_anti")


def score_remotely(
    store: TableStore, rows: DataFrame, transport: Transport, settings: RunSettings
) -> DataFrame:
    """Batch, send and retry; return the credit rows of every batch's successful answer.

    Batches and request bodies are written once per run id, so retries and restarts send
    the same bodies. Each round sends only what has no good answer yet, counts its
    attempts on from those stored, and keeps every answer as soon as its task ends. Raises :class:`PendingBatchesError` before any credit is written if some
    batch still has no successful answer after ``max_attempts`` rounds.
    """
    run_id = settings.run_id
    batches, requests, answers = (run_table(name, run_id) for name in (BATCHES, REQUESTS, RESPONSES))
    if not store.versions(requests):
        payload = J.drop_blank_conversions(J.journey_payload(rows))
        sizes = journey_sizes(rows.where((F.col("conv_id") != "")))
        store.write(
            batches,
            B.pack_batches(
                sizes, settings.max_journeys_per_request, settings.max_sessions_per_request, settings.bucket_journeys
            ),
        )
        store.write(requests, B.build_requests(payload, store.read(batches), settings.redistribution))
    last = store.read_parts(answers, RESPONSE_SCHEMA).agg(F.max("attempt")).head()[0] or 0
    for attempt in range(last + 1, last + settings.max_attempts + 1):
        todo = unanswered_requests(store, run_id)
        if todo.isEmpty():
            break
        store.append_each(answers, score_batches(todo, transport, attempt, settings.concurrency))
    pending = unanswered_requests(store, run_id).count()
    if pending:
        raise PendingBatchesError(pending)
    return RS.successful_credit(store.read_parts(answers, RESPONSE_SCHEMA))


def score_journeys(
    store: TableStore, rows: DataFrame, settings: RunSettings, transport: Transport | None = None
) -> DataFrame:
    """Credit of a run's journeys from the chosen scorer.

    No journeys give no credit and no calls; ``local`` mode uses engagement
    weights; otherwise batches go to ``transport``, and without one the run fails
    before anything is sent. Remote rows keep ``batch_id`` and ``position``, so the
    upsert can let the last answer win.
    """
    if settings.mode != "local" and transport is None:
        raise ValueError("no scorer is configured: a remote run needs a transport")
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "conv_id string, session_id string, ihc double")
    if settings.mode == "local":
        return score_locally(rows)
    return score_remotely(store, rows, transport, settings)


def run_attribution(
    t: AttributionTables, store: TableStore, settings: RunSettings = RunSettings(), transport: Transport | None = None
) -> RunResult:
    """The whole run. The store's credit starts from its base or its latest version.

    A remote run that stopped goes on when it is started again with its ``run_id``.
    """
    spark = t.spark
    settings = replace(settings, run_id=settings.run_id or uuid.uuid4().hex[:12])
    ensure_tables(store)
    sessions = load_sessions_into(store, t.raw(S.SESSION_SOURCES))
    conversions = load_conversions_into(store, t.raw(S.CONVERSIONS))
    costs = load_costs_into(store, t.raw(S.SESSION_COSTS))

    store.write(JOURNEYS, journey_rows(sessions, conversions, settings))
    rows = store.read(JOURNEYS)
    store.write(RUN_CREDIT, score_journeys(store, rows, settings, transport))
    run_credit = store.read(RUN_CREDIT)
    order = ["batch_id", "position"] if "position" in run_credit.columns else None
    credit_rows = upsert_into_store(store, run_credit, order)

    violations = C.validate_credit_sums(run_credit, settings.tolerance)
    report_rows = replace_report(store, R.channel_report(sessions, costs, conversions, store.read(S.CREDIT)))
    report = store.read(S.CHANNEL_REPORTING)
    version = store.versions(S.CHANNEL_REPORTING)[-1]
    csv_path = write_report_csv(report, f"{report_csv_path(store.root)}/v={version:06d}")

    payload = J.drop_blank_conversions(rows.withColumnRenamed("conv_id", "conversion_id"))
    counts = payload.agg(F.count_distinct("conversion_id").alias("j"), F.count(F.lit(1)).alias("p")).first()
    remote_calls = store.read_parts(run_table(RESPONSES, settings.run_id), RESPONSE_SCHEMA).count() if settings.mode != "local" else 0
    summary = spark.createDataFrame(
        [(counts.j, counts.p, credit_rows, report_rows, remote_calls, violations.count())],
        SUMMARY_SCHEMA,
    )
    return RunResult(R.with_kpis(report).select(*R.KPI_REPORT_COLUMNS), csv_path, violations, summary)


def _run_store(spark: SparkSession, tables_dir: str) -> TableStore:
    return new_run_store(spark, {S.CREDIT: table_path(tables_dir, S.CREDIT)})


def run_attribution_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run with local scoring; returns the channel report with CPO and ROAS."""
    return run_attribution(AttributionTables(spark, tables_dir), _run_store(spark, tables_dir)).report


def run_attribution_remote(spark: SparkSession, tables_dir: str, transport: Transport) -> DataFrame:
    """Whole run through the batched scorer; returns the channel report with CPO and ROAS."""
    settings = RunSettings(mode="remote")
    return run_attribution(AttributionTables(spark, tables_dir), _run_store(spark, tables_dir), settings, transport).report


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of a whole local run."""
    return run_attribution(AttributionTables(spark, tables_dir), _run_store(spark, tables_dir)).summary


def scored_journeys(spark: SparkSession, tables_dir: str, transport: Transport) -> DataFrame:
    """Credit of every journey through the batched scorer."""
    t = AttributionTables(spark, tables_dir)
    store = _run_store(spark, tables_dir)
    store.write(JOURNEYS, journey_rows(t.sessions(), t.conversions(), RunSettings()))
    credit = score_journeys(store, store.read(JOURNEYS), RunSettings(mode="remote", run_id="all"), transport)
    return credit.select("conv_id", "session_id", "ihc")


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every journey's request batch under the 200-journey, 200-session limits."""
    t = AttributionTables(spark, tables_dir)
    sizes = J.measured_conversions(t.sessions(), t.conversions())
    return B.pack_batches(sizes.select(F.col("conv_id").alias("conversion_id"), "n_sessions"))


def _stored_journeys(spark: SparkSession, tables_dir: str) -> tuple[TableStore, DataFrame]:
    """Journey rows written once to a fresh run folder, for jobs that read them twice."""
    store = new_run_store(spark)
    t = AttributionTables(spark, tables_dir)
    store.write(JOURNEYS, journey_rows(t.sessions(), t.conversions(), RunSettings()))
    return store, store.read(JOURNEYS)


def request_bodies(spark: SparkSession, tables_dir: str, redistribution: dict | None = None) -> DataFrame:
    """One JSON request body per batch with its journey and session counts."""
    store, rows = _stored_journeys(spark, tables_dir)
    store.write(BATCHES, B.pack_batches(journey_sizes(rows)))
    return B.build_requests(J.journey_payload(rows), store.read(BATCHES), redistribution)


def sent_batches(spark: SparkSession, tables_dir: str, transport: Transport) -> DataFrame:
    """Send every request once and return the stored answers (status, body, error)."""
    store, rows = _stored_journeys(spark, tables_dir)
    store.write(BATCHES, B.pack_batches(journey_sizes(rows)))
    store.write(REQUESTS, B.build_requests(J.journey_payload(rows), store.read(BATCHES)))
    store.append(RESPONSES, score_batches(store.read(REQUESTS), transport))
    return store.read_parts(RESPONSES, RESPONSE_SCHEMA)


# Journey export -------------------------------------------------------------

JOURNEY_CSV_SCHEMA = (
    "conversion_id string, session_id string, timestamp string, channel_label string, "
    "holder_engagement int, closer_engagement int, conversion int, impression_interaction int"
)


def export_journeys_csv(
    t: AttributionTables,
    path: str,
    start: str | None = None,
    end: str | None = None,
    cap: int | None = None,
) -> tuple[str, int, int]:
    """Write the payload of the selected journeys as CSV; return (path, journeys, rows).

    Rows are range-partitioned and sorted by conversion id, then journey order, so
    the part files in name order hold the rows in order, each with a header. An
    empty export is one header-only file. No table is changed.
    """
    settings = RunSettings(start=start, end=end, max_conversions=cap)
    payload = J.journey_payload(journey_rows(t.sessions(), t.conversions(), settings))
    ordered = payload.orderBy("conversion_id", "timestamp", "session_id")
    (
        ordered.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    written = read_journeys_csv(t.spark, path)
    counts = written.agg(F.count_distinct("conversion_id").alias("j"), F.count(F.lit(1)).alias("n")).first()
    return path, counts.j, counts.n


def read_journeys_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(JOURNEY_CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def exported_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every journey's payload as CSV in a fresh run folder and read it back."""
    store = new_run_store(spark)
    path, _, _ = export_journeys_csv(AttributionTables(spark, tables_dir), f"{store.root}/journeys_csv")
    return read_journeys_csv(spark, path)


EXPORTED_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES, LAST_TOUCH_CTE) + """
SELECT conv_id AS conversion_id, session_id, event_date || ' ' || event_time AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       CAST(conversion AS INTEGER) AS conversion, impression_interaction
FROM flagged"""


# Reference SQL --------------------------------------------------------------

_NEW_CREDIT = """
, new_credit AS (
SELECT conv_id, session_id, ihc FROM engagement
UNION ALL
SELECT a.conv_id, a.session_id, a.ihc FROM attribution_customer_journey a
WHERE NOT EXISTS (SELECT 1 FROM engagement e WHERE e.conv_id = a.conv_id AND e.session_id = a.session_id)
),"""

RUN_ATTRIBUTION_LOCAL_SQL = (
    with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE)
    + _NEW_CREDIT
    + report_ctes("new_credit")[-1]
    + "\nSELECT channel_name, date, cost, ihc, ihc_revenue,"
    + KPI_COLUMNS_SQL
    + "\nFROM report"
)

RUN_SUMMARY_SQL = with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE) + """
SELECT (SELECT count(DISTINCT conv_id) FROM journeys WHERE conv_id <> '') AS journeys,
       (SELECT count(*) FROM journeys WHERE conv_id <> '') AS payload_rows,
       (SELECT count(*) FROM engagement WHERE conv_id <> '') AS credit_rows,
       (SELECT count(*) FROM (SELECT DISTINCT channel_name, event_date FROM cur_sessions)) AS report_rows,
       CAST(0 AS BIGINT) AS remote_calls,
       (SELECT count(*) FROM (SELECT conv_id FROM engagement GROUP BY conv_id
                              HAVING isnan(sum(ihc)) OR abs(sum(ihc) - 1.0) > 1e-3)) AS violations"""

SCORED_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE) + """
SELECT conv_id, session_id, ihc FROM engagement"""

_BATCHES_CTE = f"""
sizes AS (SELECT conv_id, CAST(count(*) AS INTEGER) AS n FROM journeys GROUP BY conv_id),
numbered AS (SELECT conv_id, n, row_number() OVER (ORDER BY conv_id) - 1 AS pos FROM sizes),
bk AS (SELECT conv_id, n, pos // {B.BUCKET_JOURNEYS} AS bucket, pos % {B.BUCKET_JOURNEYS} AS k FROM numbered),
packed AS (
  SELECT bucket, k, conv_id, n, 0 AS batch_no, 1 AS j, n AS s FROM bk WHERE k = 0
  UNION ALL
  SELECT x.bucket, x.k, x.conv_id, x.n,
         CASE WHEN p.j >= {B.MAX_JOURNEYS} OR p.s + x.n > {B.MAX_SESSIONS} THEN p.batch_no + 1 ELSE p.batch_no END,
         CASE WHEN p.j >= {B.MAX_JOURNEYS} OR p.s + x.n > {B.MAX_SESSIONS} THEN 1 ELSE p.j + 1 END,
         CASE WHEN p.j >= {B.MAX_JOURNEYS} OR p.s + x.n > {B.MAX_SESSIONS} THEN x.n ELSE p.s + x.n END
  FROM packed p JOIN bk x ON x.bucket = p.bucket AND x.k = p.k + 1
),
batches AS (
  SELECT conv_id AS conversion_id, CAST(bucket AS VARCHAR) || '-' || CAST(batch_no AS VARCHAR) AS batch_id,
         n AS n_sessions, n > {B.MAX_SESSIONS} AS oversized
  FROM packed
)"""

PACKED_BATCHES_SQL = (
    with_ctes(*JOURNEY_CTES, _BATCHES_CTE).replace("WITH ", "WITH RECURSIVE ", 1)
    + "\nSELECT conversion_id, batch_id, n_sessions, oversized FROM batches"
)

REQUEST_BODIES_SQL = with_ctes(*JOURNEY_CTES, LAST_TOUCH_CTE, _BATCHES_CTE).replace(
    "WITH ", "WITH RECURSIVE ", 1
) + """
SELECT b.batch_id, CAST(count(DISTINCT f.conv_id) AS INTEGER) AS journeys, CAST(count(*) AS INTEGER) AS sessions,
       CAST(json_object('customer_journeys', list(json_object(
         'conversion_id', f.conv_id, 'session_id', f.session_id,
         'timestamp', f.event_date || ' ' || f.event_time, 'channel_label', f.channel_name,
         'holder_engagement', f.holder_engagement, 'closer_engagement', f.closer_engagement,
         'conversion', CAST(f.conversion AS INTEGER), 'impression_interaction', f.impression_interaction)
         ORDER BY f.conv_id, f.event_date || ' ' || f.event_time, f.session_id)) AS VARCHAR) AS body
FROM flagged f JOIN batches b ON f.conv_id = b.conversion_id
GROUP BY b.batch_id"""

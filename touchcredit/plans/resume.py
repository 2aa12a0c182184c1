"""Going on with a stopped remote run from its stored requests and answers.

``scorer_requests`` names the conversions of every planned batch, and ``scorer_responses``
holds the answers so far. Batches without a good answer are sent again, with journeys built
from the current rows; all others keep theirs. Credit is written once every batch
has a good answer. Batches whose conversions have no journey any more have nothing
to send and hold nothing up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import batching as B
from touchcredit.operators import journeys as J
from touchcredit.operators import reporting as R
from touchcredit.operators import responses as RS
from touchcredit.operators.remote import Transport, score_batches
from touchcredit.plans.reports import replace_report
from touchcredit.plans.scorer import PENDING_CTES, PendingBatchesError, apply_responses
from touchcredit.plans.sql_common import JOURNEY_CTES, LAST_TOUCH_CTE, with_ctes
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore, new_run_store
from touchcredit.sources.tables import AttributionTables, table_path

RESENT = "resent_payload"


def unanswered_batches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Batches without a good answer: ``batch_id``, the ``attempt`` to make next and its distinct ``conversion_id`` values."""
    latest = RS.latest_attempts(responses).select("batch_id", F.col("attempt").alias("_last"), "outcome")
    asked = requests.select("batch_id", F.explode("conversion_ids").alias("conversion_id")).where("conversion_id <> ''").distinct()
    todo = asked.join(latest, "batch_id", "left").where("outcome is null or outcome <> 'ok'")
    return todo.select("batch_id", (F.coalesce("_last", F.lit(0)) + 1).cast("long").alias("attempt"), "conversion_id")


def payload_to_send(t: AttributionTables, responses: DataFrame) -> DataFrame:
    """The payload rows of all unanswered batches, with ``batch_id`` and ``attempt``."""
    todo = unanswered_batches(t.requests(), responses)
    wanted = t.conversions().join(todo.select(F.col("conversion_id").alias("conv_id")), "conv_id", "left_semi")
    payload = J.journey_payload(J.measured_journeys(t.sessions(), wanted))
    return todo.join(payload, "conversion_id").select("batch_id", "attempt", *J.PAYLOAD_COLUMNS)


def resume_run(t: AttributionTables, store: TableStore, transport: Transport | None, concurrency: int | None = None) -> DataFrame:
    """Send what has no good answer yet, then apply the credit of all batches and replace the report.

    New answers join the store's ``scorer_responses`` under their attempt, each as soon as it
    arrives, so a resumed run that stops can be resumed again. Raises
    :class:`PendingBatchesError` before any credit is written if a batch failed again.
    Returns the payload rows sent.
    """
    if transport is None:
        raise ValueError("no scorer is configured: resuming a remote run needs a transport")

    def answers() -> DataFrame:
        return t.responses().unionByName(store.read_parts(S.SCORER_RESPONSES, S.SCORER_RESPONSES_SCHEMA))

    store.write(RESENT, payload_to_send(t, answers()))
    sent = store.read(RESENT)
    batches = sent.select("batch_id", "attempt").distinct()
    new = score_batches(B.request_bodies(sent).join(batches, "batch_id"), transport, concurrency=concurrency)
    store.append_each(S.SCORER_RESPONSES, new.withColumn("batch_id", F.col("batch_id").cast("long")))

    good = RS.latest_attempts(answers()).where("outcome = 'ok'").select("batch_id")
    good = good.join(t.requests(), "batch_id", "left_semi")
    pending = batches.join(good, "batch_id", "left_anti").count()
    if pending:
        raise PendingBatchesError(pending)
    apply_responses(answers().join(good, "batch_id", "left_semi"), store)
    replace_report(store, R.channel_report(t.sessions(), t.costs(), t.conversions(), store.read(S.CREDIT)))
    return sent


def resumed_run(spark: SparkSession, tables_dir: str, transport: Transport) -> DataFrame:
    """Resume the run whose requests and answers are given; return the payload rows it sends."""
    store = new_run_store(spark, {S.CREDIT: table_path(tables_dir, S.CREDIT)})
    return resume_run(AttributionTables(spark, tables_dir), store, transport)


PAYLOAD_TO_SEND_SQL = with_ctes(*JOURNEY_CTES, LAST_TOUCH_CTE) + "," + PENDING_CTES + """
SELECT DISTINCT a.batch_id, CAST(COALESCE(l.attempt, 0) + 1 AS BIGINT) AS attempt, f.conv_id AS conversion_id, f.session_id,
       f.event_date || ' ' || f.event_time AS timestamp, f.channel_name AS channel_label, f.holder_engagement,
       f.closer_engagement, CAST(f.conversion AS INTEGER) AS conversion, f.impression_interaction
FROM asked a LEFT JOIN last_answer l ON a.batch_id = l.batch_id JOIN flagged f ON a.conv_id = f.conv_id
WHERE l.outcome IS NULL OR l.outcome <> 'ok'"""

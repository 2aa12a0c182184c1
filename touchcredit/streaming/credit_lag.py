"""How long after a conversion its credit first reached the report, kept up as feeds arrive.

Every row takes effect at its ``loaded_at``, whichever batch brings it. A conversion is first
credited at the earliest moment at which its row then in effect has an earlier session of the
same user, also in effect. Later changes don't move that moment.

The job keeps all versions of both feeds and, per conversion, its first credited moment. A batch
looks again only at conversions that it can change: those without credit so far, or credited no
earlier than the batch's first row took effect. Parts are written once per batch id, so a batch
that runs again after a stop counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import instant_seconds
from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore
from touchcredit.sources.tables import accepted_rows
from touchcredit.streaming.jobs import read_feed, run_batches, tagged

SESSION_HISTORY = "session_history"
CONVERSION_HISTORY = "conversion_history"
FIRST_CREDIT = "first_credit"

_HISTORY = "id string, user_id string, date string, sec bigint, loaded_at timestamp"
_FIRST_CREDIT = "id string, credited_at timestamp, conv_date string, sec bigint, _batch bigint"

# Parts that each user's sessions are thinned out in before they meet.
SPLITS = 16


def _versions(rows: DataFrame, required: list[str], key: str, date: str, time: str) -> DataFrame:
    sec = instant_seconds(date, time)
    versions = accepted_rows(rows, required).select(F.col(key).alias("id"), "user_id", F.col(date).alias("date"), sec.alias("sec"), "loaded_at")
    return versions.dropDuplicates(["id", "loaded_at"])


def _in_effect(versions: DataFrame) -> DataFrame:
    """Dated versions with ``until``, when the next version of their id takes effect; null for the latest."""
    following = F.lead("loaded_at").over(Window.partitionBy("id").orderBy("loaded_at"))
    return versions.dropDuplicates(["id", "loaded_at"]).withColumn("until", following).where("sec is not null")


def _first_to_count(sessions: DataFrame, *split: Column) -> DataFrame:
    """Without sessions that an earlier one, loaded before them and in effect for good, makes needless."""
    known = Window.partitionBy("user_id", *split).orderBy("loaded_at", F.col("until").asc_nulls_first(), "sec")
    lasting = F.min(F.when(F.col("until").isNull(), F.col("sec"))).over(known.rowsBetween(Window.unboundedPreceding, -1))
    return sessions.withColumn("_lasting", lasting).where("_lasting is null or sec < _lasting").drop("_lasting")


def first_credited(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """``id``, ``credited_at``, ``conv_date`` and ``sec`` (instant) of each conversion at the moment its credit first appears.

    Takes all versions of the sessions and conversions in question. A user with very many sessions is left
    with the few that can come first, so the join forms no pairs of all sessions and conversions.
    """
    seen = _first_to_count(_first_to_count(_in_effect(sessions), F.pmod(F.xxhash64("id"), F.lit(SPLITS)))).alias("s")
    bought = _in_effect(conversions).alias("c")
    together = (
        (F.col("s.user_id") == F.col("c.user_id"))
        & (F.col("s.sec") < F.col("c.sec"))
        & (F.col("c.until").isNull() | (F.col("s.loaded_at") < F.col("c.until")))
        & (F.col("s.until").isNull() | (F.col("c.loaded_at") < F.col("s.until")))
    )
    moments = bought.join(seen, together).select("c.id", "c.date", "c.sec", F.greatest("s.loaded_at", "c.loaded_at").alias("at"))
    first = moments.groupBy("id").agg(F.min(F.struct("at", "date", "sec")).alias("first"))
    return first.select("id", F.col("first.at").alias("credited_at"), F.col("first.date").alias("conv_date"), F.col("first.sec").alias("sec"))


def _latest_first_credit(store: TableStore, before: int | None = None) -> DataFrame:
    rows = store.read_parts(FIRST_CREDIT, _FIRST_CREDIT)
    if before is not None:
        rows = rows.where(F.col("_batch") < before)
    latest = rows.groupBy("id").agg(F.max_by(F.struct("credited_at", "conv_date", "sec"), "_batch").alias("_v"))
    return latest.select("id", "_v.*").where("credited_at is not null")


def update_first_credit(store: TableStore, sessions: DataFrame, conversions: DataFrame, batch_id: int) -> None:
    """Take in one batch of raw session and conversion rows."""
    store.write_part(SESSION_HISTORY, batch_id, _versions(sessions, S.SESSION_SOURCE_COLUMNS, "session_id", "event_date", "event_time"))
    store.write_part(CONVERSION_HISTORY, batch_id, _versions(conversions, S.CONVERSION_SOURCE_COLUMNS, "conv_id", "conv_date", "conv_time"))
    seen, bought = (store.read_parts(t, _HISTORY) for t in (SESSION_HISTORY, CONVERSION_HISTORY))
    new_seen, new_bought = (store.read_parts(t, _HISTORY, after=batch_id - 1) for t in (SESSION_HISTORY, CONVERSION_HISTORY))
    earliest = new_seen.unionByName(new_bought).agg(F.min("loaded_at").alias("at")).head()["at"]
    if earliest is None:
        return
    settled = _latest_first_credit(store, before=batch_id).where(F.col("credited_at") < F.lit(earliest)).select("id")

    # A session may have moved between users, so all users that its versions ever named are affected.
    users = seen.join(new_seen.select("id").distinct(), "id", "left_semi").select("user_id").distinct()
    affected = bought.join(users, "user_id", "left_semi").select("id").unionByName(new_bought.select("id")).distinct()
    affected = affected.join(settled, "id", "left_anti")
    bought = bought.join(affected, "id", "left_semi")
    theirs = seen.join(bought.select("user_id").distinct(), "user_id", "left_semi").select("id").distinct()
    found = first_credited(seen.join(theirs, "id", "left_semi"), bought)
    rows = affected.join(found, "id", "left").withColumn("_batch", F.lit(batch_id).cast("long"))
    store.write_part(FIRST_CREDIT, batch_id, rows)


def first_credit_stream(spark: SparkSession, sessions_landing: str, conversions_landing: str, store: TableStore, checkpoint: str) -> None:
    """Keep each conversion's first credited moment as sessions and conversions arrive, in any order."""
    s = tagged(read_feed(spark, sessions_landing, S.SESSION_SOURCES_SCHEMA), "s")
    c = tagged(read_feed(spark, conversions_landing, S.CONVERSIONS_SCHEMA), "c")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        update_first_credit(store, batch.where(F.col("_source") == "s"), batch.where(F.col("_source") == "c"), batch_id)
        batch.unpersist()

    run_batches(s.unionByName(c, allowMissingColumns=True), handle, checkpoint)


def credit_lag(store: TableStore) -> DataFrame:
    """``conversions`` per ``conv_date`` and ``lag_days``, the whole days from conversion to first credit, rounded down."""
    micros = F.unix_micros("credited_at") - F.col("sec") * 1_000_000
    days = F.floor(micros / 86_400_000_000).cast("long").alias("lag_days")
    return _latest_first_credit(store).groupBy("conv_date", days).agg(F.count("*").alias("conversions"))

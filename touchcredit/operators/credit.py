"""Credit rows: upsert into stored credit, sum checks and audits.

A credit table has ``conv_id, session_id, ihc``: one session's share of one
conversion. Stored credit accumulates across runs; an upsert replaces the share of
pairs it brings and inserts new pairs, and deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import instant_seconds

CREDIT_KEY = ["conv_id", "session_id"]
SUM_TOLERANCE = 1e-3


def last_per_pair(incoming: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One incoming row per pair: the one greatest in ``order`` (the last one written).

    Without ``order`` the incoming rows must already hold each pair once.
    """
    if not order:
        return incoming.select(*CREDIT_KEY, "ihc")
    return incoming.groupBy(*CREDIT_KEY).agg(F.max_by("ihc", F.struct(*order)).alias("ihc"))


def upsert_credit(stored: DataFrame, incoming: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Stored credit after merging ``incoming``: incoming pairs take the new ``ihc``.

    Every stored pair not in ``incoming`` keeps its share. Applying the same rows
    twice equals applying them once, and empty input changes nothing.
    """
    new = last_per_pair(incoming, order)
    kept = stored.select(*CREDIT_KEY, "ihc").join(new.select(*CREDIT_KEY), CREDIT_KEY, "left_anti")
    return kept.unionByName(new)


def credit_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """What an upsert of ``new`` would do to each pair: new, changed, same or untouched."""
    old = stored.select(*CREDIT_KEY, F.col("ihc").alias("old_ihc"))
    fresh = new.select(*CREDIT_KEY, F.col("ihc").alias("new_ihc"), F.lit(True).alias("_in_new"))
    joined = old.join(fresh, CREDIT_KEY, "full_outer").withColumn("_in_old", F.col("old_ihc").isNotNull())
    change = (
        F.when(~F.col("_in_old"), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("untouched"))
        .when(F.col("old_ihc") == F.col("new_ihc"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*CREDIT_KEY, "old_ihc", "new_ihc", change.alias("change"))


def _misses_one(total: Column, tolerance: float) -> Column:
    return F.isnan(total) | (F.abs(total - F.lit(1.0)) > F.lit(tolerance))


def validate_credit_sums(credit: DataFrame, tolerance: float = SUM_TOLERANCE) -> DataFrame:
    """Conversions whose credit does not sum to 1 within ``tolerance``; NaN counts as a miss.

    Duplicates are summed, not removed. Conversions absent from ``credit`` are not
    listed.
    """
    return (
        credit.groupBy("conv_id")
        .agg(F.sum("ihc").alias("total"))
        .where(_misses_one(F.col("total"), tolerance))
    )


def audit_stored_credit(credit: DataFrame, tolerance: float = SUM_TOLERANCE) -> DataFrame:
    """Like :func:`validate_credit_sums` over a stored table, with each conversion's row count."""
    return (
        credit.groupBy("conv_id")
        .agg(F.sum("ihc").alias("total"), F.count(F.lit(1)).alias("n_rows"))
        .where(_misses_one(F.col("total"), tolerance))
    )


def stale_credit_pairs(credit: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Stored pairs of a current conversion and current session that is not in its journey.

    A session belongs to the journey when user and time fit, so each pair is tested alone.
    """
    s = sessions.select("session_id", F.col("user_id").alias("_s_user"), instant_seconds("event_date", "event_time").alias("_s_sec"))
    c = conversions.select("conv_id", F.col("user_id").alias("_c_user"), instant_seconds("conv_date", "conv_time").alias("_c_sec"))
    fits = F.coalesce((F.col("_s_user") == F.col("_c_user")) & (F.col("_s_sec") < F.col("_c_sec")), F.lit(False))
    return credit.join(s, "session_id").join(c, "conv_id").where(~fits).select(*CREDIT_KEY, "ihc")


def orphan_credit_rows(credit: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Stored credit rows whose session or conversion is not current, with the reason."""
    flagged = credit.join(
        sessions.select("session_id", F.lit(True).alias("_has_session")), "session_id", "left"
    ).join(conversions.select("conv_id", F.lit(True).alias("_has_conv")), "conv_id", "left")
    reason = (
        F.when(F.col("_has_session").isNull() & F.col("_has_conv").isNull(), F.lit("neither"))
        .when(F.col("_has_session").isNull(), F.lit("no_session"))
        .when(F.col("_has_conv").isNull(), F.lit("no_conversion"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *CREDIT_KEY, "ihc", "reason"
    )

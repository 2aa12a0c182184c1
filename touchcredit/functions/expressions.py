"""Column expressions shared by the attribution jobs.

Every helper returns a Spark ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and is pushed into scans where Catalyst can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid instant is "YYYY-MM-DD HH:MM:SS" with an optional ".fff" fraction,
# hours 00-23, minutes and seconds 00-59.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?$"

SECONDS_PER_DAY = 86400


def instant_text(date_col: str | Column, time_col: str | Column) -> Column:
    """Date, one space, time. ``concat`` (not ``concat_ws``) keeps a null a null."""
    return F.concat(_col(date_col), F.lit(" "), _col(time_col))


def instant_seconds(date_col: str | Column, time_col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, or null when the text is not a real instant.

    The value is computed from the text with date arithmetic only, so it does not
    depend on the session time zone, and a fraction of a second is ignored.
    """
    text = instant_text(date_col, time_col)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hms = (
        F.substring(text, 12, 2).cast("long") * 3600
        + F.substring(text, 15, 2).cast("long") * 60
        + F.substring(text, 18, 2).cast("long")
    )
    return F.when(
        text.rlike(INSTANT_PATTERN) & day.isNotNull(),
        F.unix_date(day).cast("long") * SECONDS_PER_DAY + hms,
    )


def engagement_weight(
    holder: str | Column = "holder_engagement",
    closer: str | Column = "closer_engagement",
    impression: str | Column = "impression_interaction",
) -> Column:
    """w = 1 + holder + 2 * closer + 0.5 * impression, as double; a missing flag is 0."""
    h = F.coalesce(_col(holder).cast("double"), F.lit(0.0))
    c = F.coalesce(_col(closer).cast("double"), F.lit(0.0))
    i = F.coalesce(_col(impression).cast("double"), F.lit(0.0))
    return F.lit(1.0) + h + F.lit(2.0) * c + F.lit(0.5) * i


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is a positive number, else null.

    ``NaN > 0`` is true in Spark, so NaN is excluded explicitly.
    """
    den = _col(denominator).cast("double")
    return F.when((den > 0) & ~F.isnan(den), _col(numerator).cast("double") / den)


def cost_per_order(cost: str | Column = "cost", ihc: str | Column = "ihc") -> Column:
    """CPO: cost per credited order, null unless credit is positive."""
    return guarded_ratio(cost, ihc)


def return_on_ad_spend(ihc_revenue: str | Column = "ihc_revenue", cost: str | Column = "cost") -> Column:
    """ROAS: credited revenue per unit of cost, null unless cost is positive."""
    return guarded_ratio(ihc_revenue, cost)


def touch_order_key(
    date_col: str | Column = "event_date",
    time_col: str | Column = "event_time",
    session_col: str | Column = "session_id",
) -> Column:
    """Struct ordering sessions by (date, time, session id) as text; used for last touch."""
    return F.struct(
        _col(date_col).alias("event_date"),
        _col(time_col).alias("event_time"),
        _col(session_col).alias("session_id"),
    )


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c

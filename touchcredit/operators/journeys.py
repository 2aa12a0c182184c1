"""Customer journeys: every conversion paired with its user's strictly earlier sessions.

A journey holds *all* current sessions of the conversion's user (exact text match on
``user_id``) whose valid instant is strictly before the conversion's, with no
lookback limit and no reset after a purchase. Sessions or conversions without a
valid instant never pair.

Scale design
------------
The journey join is an equi-join on ``user_id`` with a range residual. One user id
(for example a shared placeholder for visitors without consent) may own a large
share of all sessions, so hot users are *salted*: their sessions are spread over
``n_split`` splits by a hash of the session id and their conversions are
replicated once per split. The join key is ``(user_id, _split)``, so no join task
receives a whole hot user. The number of splits follows the user's sessions and
pairs without an upper limit.

Per-journey figures (length, total weight, last touch) need no pairs: they are running
totals over the user's sessions up to the conversion. A hot user's timeline is cut into hours,
which are totalled apart and then added up, so their sessions spread over tasks
here too. Conversions carry their figures into the journey join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import engagement_weight, instant_seconds, instant_text, touch_order_key
from touchcredit.operators.ordering import with_row_number

CONVERSION_COLUMNS = ["conv_id", "user_id", "conv_date", "conv_time", "revenue"]
SESSION_COLUMNS = [
    "session_id",
    "event_date",
    "event_time",
    "channel_name",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
]
JOURNEY_COLUMNS = CONVERSION_COLUMNS + SESSION_COLUMNS
FIGURES = ["n_sessions", "total_weight", "last_touch"]
PAYLOAD_COLUMNS = [
    "conversion_id",
    "session_id",
    "timestamp",
    "channel_label",
    "holder_engagement",
    "closer_engagement",
    "conversion",
    "impression_interaction",
]


@dataclass(frozen=True)
class SkewSettings:
    """How much of one user a join task may get.

    A user is split when their sessions or their pairs of session and conversion
    exceed what one split should hold.
    """

    sessions_per_split: int = 20_000
    pairs_per_split: int = 5_000_000


DEFAULT_SKEW = SkewSettings()


def filter_conversion_dates(conversions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep conversions with ``start <= conv_date <= end`` compared as text.

    An absent or empty bound is dropped, so no predicate is added for it.
    """
    out = conversions
    if start:
        out = out.where(F.col("conv_date") >= F.lit(start))
    if end:
        out = out.where(F.col("conv_date") <= F.lit(end))
    return out


def earliest_conversions(conversions: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` earliest conversions with their ``rank``; none or ``n <= 0`` keeps all.

    Conversions without a valid instant come first, then by instant, ties by
    ``conv_id``. Ranks come from a distributed sort, whatever ``n``.
    """
    order = [F.col("_c_sec").asc_nulls_first(), F.col("conv_id").asc()]
    ranked = conversions.withColumn("_c_sec", instant_seconds("conv_date", "conv_time"))
    ranked = with_row_number(ranked, order, "rank").drop("_c_sec")
    return ranked.where(F.col("rank") <= n) if n is not None and n > 0 else ranked


def _valid_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_s_sec", instant_seconds("event_date", "event_time")).where(
        F.col("_s_sec").isNotNull()
    )


def _valid_conversions(conversions: DataFrame) -> DataFrame:
    return conversions.withColumn("_c_sec", instant_seconds("conv_date", "conv_time")).where(
        F.col("_c_sec").isNotNull()
    )


def hot_users(valid_sessions: DataFrame, valid_conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Users to split, with their split count."""
    sessions = valid_sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    conversions = valid_conversions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_m"))
    by_sessions = F.ceil(F.col("_n") / F.lit(skew.sessions_per_split))
    by_pairs = F.least(F.col("_n"), F.ceil(F.col("_n") * F.coalesce("_m", F.lit(0)) / F.lit(skew.pairs_per_split)))
    counts = sessions.join(conversions, "user_id", "left")
    return counts.select("user_id", F.greatest(by_sessions, by_pairs).cast("int").alias("_n_split")).where("_n_split > 1")


def salted_journeys(
    sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Journey rows plus ``_split`` and ``_n_split``, the salt used to spread hot users.

    ``sessions`` and ``conversions`` are current rows. The result has the twelve
    journey columns, the hidden columns ``_split`` and ``_n_split``, and the
    instants ``_s_sec`` and ``_c_sec``.
    """
    return _paired(sessions, conversions, hot_users(_valid_sessions(sessions), _valid_conversions(conversions), skew), [])


def measured_journeys(sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Salted journey rows that carry the figures of their journey: ``n_sessions``, ``total_weight``, ``last_touch``."""
    hot = hot_users(_valid_sessions(sessions), _valid_conversions(conversions), skew)
    return _paired(sessions, measured_conversions(sessions, conversions), hot, FIGURES)


def _paired(sessions: DataFrame, conversions: DataFrame, hot: DataFrame, figures: list[str]) -> DataFrame:
    s = _valid_sessions(sessions).select("user_id", *SESSION_COLUMNS, "_s_sec")
    c = _valid_conversions(conversions).select(*CONVERSION_COLUMNS, *figures, "_c_sec")
    s = (
        s.join(hot, "user_id", "left")
        .withColumn("_n_split", F.coalesce(F.col("_n_split"), F.lit(1)))
        .withColumn("_split", F.pmod(F.xxhash64("session_id"), F.col("_n_split")).cast("int"))
        .drop("_n_split")
    )
    c = (
        c.join(hot, "user_id", "left")
        .withColumn("_n_split", F.coalesce(F.col("_n_split"), F.lit(1)))
        .withColumn("_split", F.explode(F.sequence(F.lit(0), F.col("_n_split") - 1)))
    )
    sa, ca = s.alias("s"), c.alias("c")
    joined = ca.join(
        sa,
        (F.col("c.user_id") == F.col("s.user_id"))
        & (F.col("c._split") == F.col("s._split"))
        & (F.col("s._s_sec") < F.col("c._c_sec")),
        "inner",
    )
    return joined.select(
        *[F.col(f"c.{x}").alias(x) for x in CONVERSION_COLUMNS],
        *[F.col(f"s.{x}").alias(x) for x in SESSION_COLUMNS],
        F.col("c._split").alias("_split"),
        F.col("c._n_split").alias("_n_split"),
        F.col("s._s_sec").alias("_s_sec"),
        F.col("c._c_sec").alias("_c_sec"),
        *[F.col(f"c.{x}").alias(x) for x in figures],
    )


def in_stretches(line: DataFrame, second: Column, most_rows: int = DEFAULT_SKEW.sessions_per_split) -> DataFrame:
    """The rows of users' timelines with ``_hour``, which cuts users of more than ``most_rows`` rows into hours.

    All other users keep one stretch, so totals per stretch are few. ``line`` has no null ``user_id``.
    """
    long = line.groupBy("user_id").agg(F.count("*").alias("_rows")).where(F.col("_rows") > most_rows)
    # Few users can be so long, which keeps them small enough to send to every task.
    long = F.broadcast(long.select("user_id", F.lit(True).alias("_long")))
    hour = F.coalesce(F.when(F.col("_long"), F.floor(second / 3600)), F.lit(0))
    return line.join(long, "user_id", "left").withColumn("_hour", hour).drop("_long")


def conversions_with_journey(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """The conversions that have a journey: their user's earliest session came before them."""
    first = _valid_sessions(sessions).groupBy("user_id").agg(F.min("_s_sec").alias("_first"))
    return _valid_conversions(conversions).join(first, "user_id").where("_first < _c_sec").select(conversions.columns)


def channel_roles(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per channel, the journeys it has a session in, and those it opened, assisted and closed.

    A journey's first session is its user's first. Whether a channel has one, two or three sessions in a
    journey follows from its user's first three sessions of that channel, so no pairs are built.
    """
    touches = _valid_sessions(sessions).where("user_id is not null")
    touches = touches.select("user_id", "session_id", "channel_name", "_s_sec", touch_order_key().alias("_touch"))
    opening = touches.groupBy("user_id").agg(F.min_by(F.struct("session_id", "channel_name"), "_touch").alias("_opened"))
    place = F.row_number().over(Window.partitionBy("user_id", "channel_name").orderBy("_s_sec"))
    seconds = [F.max(F.when(F.col("_place") == k, F.col("_s_sec"))).alias(f"_sec{k}") for k in (1, 2, 3)]
    early = touches.select("user_id", "channel_name", "_s_sec", place.alias("_place")).where("_place <= 3")
    early = early.groupBy("user_id", "channel_name").agg(*seconds)

    ends = measured_conversions(sessions, conversions).select(
        "conv_id", "user_id", instant_seconds("conv_date", "conv_time").alias("_c_sec"), F.col("last_touch.session_id").alias("_last")
    )
    ends = ends.join(touches.select(F.col("session_id").alias("_last"), F.col("channel_name").alias("_closed")), "_last")
    rows = ends.join(opening, "user_id").join(early, "user_id").where("_sec1 < _c_sec")
    opened, closed = F.col("_opened.channel_name") == F.col("channel_name"), F.col("_closed") == F.col("channel_name")
    is_end = opened.cast("int") + (closed & (F.col("_last") != F.col("_opened.session_id"))).cast("int")
    next_one = F.when(is_end == 0, F.col("_sec1")).when(is_end == 1, F.col("_sec2")).otherwise(F.col("_sec3"))
    return rows.groupBy("channel_name").agg(
        F.count("*").alias("journeys"),
        F.count_if(opened).alias("opened"),
        F.count_if(F.coalesce(next_one < F.col("_c_sec"), F.lit(False))).alias("assisted"),
        F.count_if(closed).alias("closed"),
    )


def journey_join(sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """The raw journey rows: the five conversion columns, then seven session columns."""
    return salted_journeys(sessions, conversions, skew).select(*JOURNEY_COLUMNS)


def build_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    start: str | None = None,
    end: str | None = None,
    max_conversions: int | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Date filter, earliest-N cap (before the join), then the journey join.

    Conversions without sessions use up the cap, since it applies before the join.
    """
    selected = filter_conversion_dates(conversions, start, end)
    if max_conversions is not None and max_conversions > 0:
        selected = earliest_conversions(selected, max_conversions).drop("rank")
    return journey_join(sessions, selected, skew)


def measured_conversions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """The conversions that have a journey, with its length, total weight, last touch and fingerprint.

    The fingerprint combines the journey's sessions and their weights in any order.

    Sessions and conversions of a user stand on one timeline, conversions first within a
    second. A conversion's figures are the totals of all earlier hours and the running
    totals of its own. No pairs are built.
    """
    bought = _valid_conversions(conversions).where("user_id is not null")
    seen = _valid_sessions(sessions).join(bought.select("user_id").distinct(), "user_id", "left_semi")
    touches = seen.select(
        "user_id", (2 * F.col("_s_sec") + 1).alias("_at"), engagement_weight().alias("_weight"), touch_order_key().alias("_touch"),
        F.xxhash64("session_id", engagement_weight()).alias("_mark"),
    )
    orders = bought.select("user_id", (2 * F.col("_c_sec")).alias("_at"), F.struct(*CONVERSION_COLUMNS).alias("_order"))
    line = in_stretches(touches.unionByName(orders, allowMissingColumns=True), F.col("_at") / 2)

    earlier = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy("user_id", "_hour").agg(
        F.count("_touch").alias("_n"), F.sum("_weight").alias("_weight"), F.max("_touch").alias("_touch"),
        F.bit_xor("_mark").alias("_mark"),
    )
    hours = hours.select(
        "user_id", "_hour", F.sum("_n").over(earlier).alias("_n_before"), F.sum("_weight").over(earlier).alias("_weight_before"),
        F.max("_touch").over(earlier).alias("_touch_before"), F.bit_xor("_mark").over(earlier).alias("_mark_before"),
    )
    so_far = Window.partitionBy("user_id", "_hour").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    running = line.select(
        "user_id", "_hour", "_order", F.count("_touch").over(so_far).alias("_n"), F.sum("_weight").over(so_far).alias("_weight"),
        F.max("_touch").over(so_far).alias("_touch"), F.bit_xor("_mark").over(so_far).alias("_mark"),
    )
    zero = F.lit(0)
    found = running.where("_order is not null").join(hours, ["user_id", "_hour"]).select(
        "_order.*",
        (F.col("_n") + F.coalesce("_n_before", zero)).alias("n_sessions"),
        (F.coalesce("_weight", zero) + F.coalesce("_weight_before", zero)).alias("total_weight"),
        F.coalesce("_touch", "_touch_before").alias("last_touch"),
        F.coalesce("_mark", zero).bitwiseXOR(F.coalesce("_mark_before", zero)).alias("fingerprint"),
    )
    return found.where("n_sessions > 0")


def engagement_ihc() -> Column:
    """A journey row's engagement share, on rows carrying ``total_weight`` and ``n_sessions``."""
    return F.when(F.col("total_weight") > 0, engagement_weight() / F.col("total_weight")).otherwise(
        F.lit(1.0) / F.col("n_sessions").cast("double")
    )


def engagement_attribution(journeys: DataFrame) -> DataFrame:
    """Built-in credit model over measured journey rows.

    ``ihc = w / sum(w)`` over the journey with ``w = 1 + holder + 2*closer +
    0.5*impression`` (stored values, even outside 0/1); when the sum is not positive
    every session gets ``1 / n``. Returns ``conversion_id, session_id, ihc``.
    """
    return journeys.select(F.col("conv_id").alias("conversion_id"), "session_id", engagement_ihc().alias("ihc"))


def last_touch_flag(journeys: DataFrame) -> DataFrame:
    """Measured journey rows with ``conversion = 1`` on each journey's greatest (event_date, event_time, session_id)."""
    return journeys.select(
        "conv_id",
        "session_id",
        (touch_order_key() == F.col("last_touch")).cast("int").alias("conversion"),
    )


def journey_payload(journeys: DataFrame) -> DataFrame:
    """The scorer's payload row for every measured journey row, with the last-touch flag."""
    return journeys.select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        instant_text("event_date", "event_time").alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        "holder_engagement",
        "closer_engagement",
        (touch_order_key() == F.col("last_touch")).cast("int").alias("conversion"),
        "impression_interaction",
    )


def drop_blank_conversions(payload: DataFrame) -> DataFrame:
    """Drop payload rows whose conversion id is null or empty; spaces-only ids stay."""
    return payload.where(F.col("conversion_id").isNotNull() & (F.col("conversion_id") != F.lit("")))


def first_journeys(sessions: DataFrame, conversions: DataFrame, n: int | None) -> DataFrame:
    """Rows of the first ``n`` whole journeys in ``conv_id`` order, with ``journey_rank``.

    Ranks conversions first, so only the chosen journeys are built. None or ``n <= 0``
    keeps all journeys.
    """
    ids = conversions_with_journey(sessions, conversions).select("conv_id")
    ids = with_row_number(ids, [F.col("conv_id").asc()], "journey_rank")
    ids = ids.withColumn("journey_rank", F.col("journey_rank").cast("int"))
    if n is not None and n > 0:
        ids = ids.where(F.col("journey_rank") <= n)
    return salted_journeys(sessions, conversions.join(ids, "conv_id", "left_semi")).join(ids, "conv_id")


def group_journeys(journeys: DataFrame) -> DataFrame:
    """One row per conversion of measured journey rows, with its touchpoints in time order and their count.

    The list is gathered in two steps, per split and then per conversion, so the
    partial lists are reduced before the final merge; the output row of a journey
    still holds all of its touchpoints, as the payload format requires.
    """
    tp = F.struct(
        F.col("event_date").alias("_d"),
        F.col("event_time").alias("_t"),
        F.col("session_id").alias("session_id"),
        instant_text("event_date", "event_time").alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        F.col("holder_engagement").alias("holder_engagement"),
        F.col("closer_engagement").alias("closer_engagement"),
        (touch_order_key() == F.col("last_touch")).cast("int").alias("conversion"),
        F.col("impression_interaction").alias("impression_interaction"),
    )
    partial = journeys.groupBy("conv_id", "_split").agg(F.collect_list(tp).alias("_tp"))
    merged = partial.groupBy("conv_id").agg(F.flatten(F.collect_list("_tp")).alias("_tp"))
    touchpoints = F.transform(
        F.array_sort(F.col("_tp")),
        lambda x: F.struct(
            x["session_id"].alias("session_id"),
            x["timestamp"].alias("timestamp"),
            x["channel_label"].alias("channel_label"),
            x["holder_engagement"].alias("holder_engagement"),
            x["closer_engagement"].alias("closer_engagement"),
            x["conversion"].alias("conversion"),
            x["impression_interaction"].alias("impression_interaction"),
        ),
    )
    return merged.select(
        F.col("conv_id").alias("conversion_id"),
        F.size("_tp").cast("int").alias("n_sessions"),
        touchpoints.alias("touchpoints"),
    )

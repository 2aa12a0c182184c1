"""The most frequent channel paths of journeys, counted without gathering any journey in one row.

A journey is the start of its user's sessions in time order, up to its last session. So its
path is known by two running hashes over the text up to there, and journeys are
counted by those. Text is written for the leading paths only. Where many paths tie for the last
ranks, the starts of their texts rule out most of them, and longer starts decide between the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import instant_seconds, touch_order_key
from touchcredit.llm.staging import staged
from touchcredit.operators.journeys import in_stretches, measured_conversions
from touchcredit.sources.checkpoints import ensure_checkpoint_dir

MARK = ">"
# Steps of a path that are written first to compare texts, and how much longer each next try is.
FIRST_STEPS = 32
LONGER = 8

_LAST_CHARACTER = "\U0010ffff"


def path_steps(sessions: DataFrame, mark: str = MARK) -> DataFrame:
    """Every dated session with its ``place`` in its user's order, and two hashes of the path text that ends with it.

    Hashes are made of the pieces between marks, so channels that hold a mark themselves count by the text they
    give. Users with many sessions are cut into hours, totalled apart and then added up, so their sessions spread over tasks.
    """
    hour = ["user_id", "_hour"]
    earlier = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*hour).orderBy("_touch").rowsBetween(Window.unboundedPreceding, 0)

    touches = sessions.withColumn("_s_sec", instant_seconds("event_date", "event_time")).where("_s_sec is not null and user_id is not null")
    touches = in_stretches(touches, F.col("_s_sec"))
    pieces = F.split(F.concat(F.lit(" "), "channel_name", F.lit(" ")), re.escape(mark), -1)
    touches = touches.select(*hour, "session_id", "channel_name", touch_order_key().alias("_touch"), pieces.alias("_pieces"))
    counts = touches.groupBy(*hour).agg(F.count("*").alias("_n"), F.sum(F.size("_pieces")).alias("_m"))
    counts = counts.select(*hour, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_m")])
    placed = touches.join(counts, hour).select(
        *touches.columns,
        (F.col("_n_before") + F.count("*").over(so_far)).alias("place"),
        (F.col("_m_before") + F.sum(F.size("_pieces")).over(so_far) - F.size("_pieces")).alias("_at"),
    )

    def hashed(piece: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(F.transform("_pieces", lambda x, i: piece(x, F.col("_at") + i)), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    placed = placed.withColumn("_a", hashed(lambda x, at: F.xxhash64(at, x))).withColumn("_b", hashed(lambda x, at: F.xxhash64(x, at)))
    hours = placed.groupBy(*hour).agg(F.bit_xor("_a").alias("_a"), F.bit_xor("_b").alias("_b"))
    hours = hours.select(*hour, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_a", "_b")])
    running = placed.select(*hour, "session_id", "channel_name", "place", *[F.bit_xor(c).over(so_far).alias(c) for c in ("_a", "_b")])
    return running.join(hours, hour).select(
        "user_id",
        "session_id",
        "channel_name",
        "place",
        F.col("_a").bitwiseXOR(F.col("_a_before")).alias("path_a"),
        F.col("_b").bitwiseXOR(F.col("_b_before")).alias("path_b"),
    )


def _with_starts(paths: DataFrame, steps: DataFrame, n: int, mark: str) -> DataFrame:
    """``paths`` with ``path``, the text of their first ``n`` steps, and ``cut``, whether more follow."""
    longest = paths.groupBy("user_id").agg(F.least(F.max("place"), F.lit(n)).alias("_longest"))
    starts = steps.join(longest, "user_id").where(F.col("place") <= F.col("_longest"))
    starts = starts.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("place", "channel_name"))).alias("_steps"))
    channels = F.slice("_steps.channel_name", F.lit(1), F.least("place", F.lit(n)).cast("int"))
    return paths.join(starts, "user_id").select(
        *paths.columns, F.array_join(channels, f" {mark} ").alias("path"), (F.col("place") > n).alias("cut")
    )


def top_paths(sessions: DataFrame, conversions: DataFrame, k: int, mark: str = MARK, first_steps: int = FIRST_STEPS) -> DataFrame:
    """The ``k`` paths (``path``, ``journeys``) of most journeys, ties by text.

    A path is its channels with ``mark``, one character between two spaces, between them.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    # Only the users who bought have paths, and their sessions are read several times.
    sessions = staged(sessions.join(conversions.select("user_id").distinct(), "user_id", "left_semi"), "buyers-sessions")
    steps = path_steps(sessions, mark).checkpoint()
    ends = measured_conversions(sessions, conversions).groupBy(F.col("last_touch.session_id").alias("session_id"))
    counted = ends.agg(F.count("*").alias("_n")).join(steps, "session_id").groupBy("path_a", "path_b")
    paths = counted.agg(F.sum("_n").alias("journeys"), F.min(F.struct("user_id", "place")).alias("_one"))
    paths = paths.select("journeys", "_one.*").checkpoint()

    least = paths.orderBy(F.desc("journeys")).limit(k).agg(F.min("journeys")).head()[0]
    # One user's paths start alike and the shorter sorts first, so at most k of them can lead among equals.
    shortest = F.row_number().over(Window.partitionBy("user_id", "journeys").orderBy("place"))
    leading = paths.where(F.col("journeys") >= F.lit(least)).withColumn("_nth", shortest).where(F.col("_nth") <= k)
    leading = leading.select("user_id", "place", "journeys")

    n = first_steps
    while True:
        known = _with_starts(leading, steps, n, mark).checkpoint()
        if known.where("cut").isEmpty():
            return known.orderBy(F.desc("journeys"), "path").limit(k).select("path", "journeys")
        # A cut path sorts at or after its start, and before its start with the last character behind it.
        latest = F.when(F.col("cut"), F.concat("path", F.lit(_LAST_CHARACTER))).otherwise(F.col("path"))
        bounds = known.select((-F.col("journeys")).alias("rank"), latest.alias("path"))
        last = bounds.orderBy("rank", "path").limit(k).agg(F.max(F.struct("rank", "path")).alias("last")).select("last.*").head()
        within = (-F.col("journeys") < last["rank"]) | ((-F.col("journeys") == last["rank"]) & (F.col("path") <= last["path"]))
        leading = known.where(within).select("user_id", "place", "journeys")
        n *= LONGER

"""Journey jobs: selecting conversions, building, ordering and profiling journeys.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over current rows.
``<NAME>_SQL`` beside a job states its result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import instant_seconds
from touchcredit.operators import journeys as J
from touchcredit.operators.ordering import with_row_number
from touchcredit.operators.paths import top_paths
from touchcredit.plans.sql_common import (
    ENGAGEMENT_CTE,
    JOURNEY_CTES,
    LAST_TOUCH_CTE,
    with_ctes,
)
from touchcredit.sources.tables import AttributionTables

# Parameters of the example jobs.
DATE_FILTER_START, DATE_FILTER_END = "2025-02-10", "2025-02-23"
EARLIEST_N = 500
BUILD_START, BUILD_END, BUILD_CAP = "2025-03-01", "2025-03-31", 1000
FIRST_JOURNEYS_N = 300
SESSION_LIMIT = 200
TOP_PATHS_K = 20


def _salted(t: AttributionTables) -> DataFrame:
    return J.salted_journeys(t.sessions(), t.conversions())


def _measured(t: AttributionTables) -> DataFrame:
    return J.measured_journeys(t.sessions(), t.conversions())


def _journey_figures(t: AttributionTables) -> DataFrame:
    return J.measured_conversions(t.sessions(), t.conversions())


def conversions_in_date_range(
    spark: SparkSession, tables_dir: str, start: str | None = DATE_FILTER_START, end: str | None = DATE_FILTER_END
) -> DataFrame:
    """Current conversions with start <= conv_date <= end, compared as text."""
    conv = AttributionTables(spark, tables_dir).conversions()
    return J.filter_conversion_dates(conv, start, end).select(*J.CONVERSION_COLUMNS)


CONVERSIONS_IN_DATE_RANGE_SQL = with_ctes(*JOURNEY_CTES) + f"""
SELECT conv_id, user_id, conv_date, conv_time, revenue FROM cur_conversions
WHERE conv_date >= '{DATE_FILTER_START}' AND conv_date <= '{DATE_FILTER_END}'"""


def earliest_conversions(spark: SparkSession, tables_dir: str, n: int | None = EARLIEST_N) -> DataFrame:
    """The N earliest current conversions (invalid instants first) with their rank."""
    conv = AttributionTables(spark, tables_dir).conversions().select(*J.CONVERSION_COLUMNS)
    return J.earliest_conversions(conv, n)


EARLIEST_CONVERSIONS_SQL = with_ctes(*JOURNEY_CTES) + f"""
SELECT * FROM (
  SELECT conv_id, user_id, conv_date, conv_time, revenue,
         row_number() OVER (ORDER BY c_sec ASC NULLS FIRST, conv_id) AS rank
  FROM c_inst
) WHERE rank <= {EARLIEST_N}"""


def journey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current conversion paired with every strictly earlier session of its user."""
    t = AttributionTables(spark, tables_dir)
    return J.journey_join(t.sessions(), t.conversions())


JOURNEY_ROWS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT * FROM journeys"""


def capped_journeys(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = BUILD_START,
    end: str | None = BUILD_END,
    cap: int | None = BUILD_CAP,
) -> DataFrame:
    """Journeys of a conversion date range, after keeping the earliest ``cap`` conversions."""
    t = AttributionTables(spark, tables_dir)
    return J.build_journeys(t.sessions(), t.conversions(), start, end, cap)


CAPPED_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES) + f"""
, kept AS (
  SELECT * FROM c_inst WHERE conv_date >= '{BUILD_START}' AND conv_date <= '{BUILD_END}'
  ORDER BY c_sec ASC NULLS FIRST, conv_id LIMIT {BUILD_CAP}
)
SELECT c.conv_id, c.user_id, c.conv_date, c.conv_time, c.revenue,
       s.session_id, s.event_date, s.event_time, s.channel_name,
       s.holder_engagement, s.closer_engagement, s.impression_interaction
FROM kept c JOIN s_inst s ON c.user_id = s.user_id AND s.s_sec < c.c_sec
WHERE c.c_sec IS NOT NULL AND s.s_sec IS NOT NULL"""


def ordered_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey rows with ``position`` in their journey and ``row_number`` over all rows.

    Both follow (conv_id, event_date, event_time, session_id) text order. The global
    number comes from a range-partitioned sort; each journey's first number is a
    partial aggregate joined back per split, so no journey is gathered in one task.
    """
    rows = _salted(AttributionTables(spark, tables_dir)).select(
        "conv_id", "session_id", "event_date", "event_time", "_split", "_n_split"
    )
    order = [F.col(c).asc() for c in ("conv_id", "event_date", "event_time", "session_id")]
    numbered = with_row_number(rows, order, "row_number")
    firsts = (
        numbered.groupBy("conv_id")
        .agg(F.min("row_number").alias("_first"), F.max("_n_split").alias("_n"))
        .withColumn("_split", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .drop("_n")
    )
    return numbered.join(firsts, ["conv_id", "_split"]).select(
        "conv_id",
        "session_id",
        (F.col("row_number") - F.col("_first") + 1).cast("int").alias("position"),
        "row_number",
    )


ORDERED_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT conv_id, session_id,
       CAST(row_number() OVER (PARTITION BY conv_id ORDER BY event_date, event_time, session_id) AS INTEGER)
         AS position,
       row_number() OVER (ORDER BY conv_id, event_date, event_time, session_id) AS row_number
FROM journeys"""


def journey_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer payload of every journey row, last touch flagged."""
    return J.journey_payload(_measured(AttributionTables(spark, tables_dir)))


JOURNEY_PAYLOAD_SQL = with_ctes(*JOURNEY_CTES, LAST_TOUCH_CTE) + """
SELECT conv_id AS conversion_id, session_id, event_date || ' ' || event_time AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       CAST(conversion AS INTEGER) AS conversion, impression_interaction
FROM flagged"""


def last_touch_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journey row with ``conversion = 1`` on the journey's last session only."""
    return J.last_touch_flag(_measured(AttributionTables(spark, tables_dir)))


LAST_TOUCH_FLAGS_SQL = with_ctes(*JOURNEY_CTES, LAST_TOUCH_CTE) + """
SELECT conv_id, session_id, CAST(conversion AS INTEGER) AS conversion FROM flagged"""


def first_journeys(spark: SparkSession, tables_dir: str, n: int | None = FIRST_JOURNEYS_N) -> DataFrame:
    """Rows of the first N whole journeys in conv_id order, with their journey rank."""
    t = AttributionTables(spark, tables_dir)
    rows = J.first_journeys(t.sessions(), t.conversions(), n)
    return rows.select("conv_id", "session_id", "journey_rank")


FIRST_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES) + f"""
, ranked AS (
  SELECT conv_id, CAST(row_number() OVER (ORDER BY conv_id) AS INTEGER) AS journey_rank
  FROM (SELECT DISTINCT conv_id FROM journeys)
)
SELECT j.conv_id, j.session_id, r.journey_rank
FROM journeys j JOIN ranked r ON j.conv_id = r.conv_id WHERE r.journey_rank <= {FIRST_JOURNEYS_N}"""


def payload_with_conversion_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows whose conversion id is set and non-empty, ready for batching."""
    payload = J.journey_payload(_measured(AttributionTables(spark, tables_dir)))
    return J.drop_blank_conversions(payload).select("conversion_id", "session_id", "channel_label")


PAYLOAD_WITH_CONVERSION_IDS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT conv_id AS conversion_id, session_id, channel_name AS channel_label FROM journeys
WHERE conv_id IS NOT NULL AND conv_id <> ''"""


def grouped_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per conversion with its touchpoints in time order and their count."""
    return J.group_journeys(_measured(AttributionTables(spark, tables_dir)))


def engagement_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built-in engagement-weighted credit of every journey session."""
    return J.engagement_attribution(_measured(AttributionTables(spark, tables_dir)))


ENGAGEMENT_CREDIT_SQL = with_ctes(*JOURNEY_CTES, ENGAGEMENT_CTE) + """
SELECT conv_id AS conversion_id, session_id, ihc FROM engagement"""


def oversized_journeys(spark: SparkSession, tables_dir: str, limit: int = SESSION_LIMIT) -> DataFrame:
    """Journeys longer than the per-request session limit, which are sent alone."""
    figures = _journey_figures(AttributionTables(spark, tables_dir))
    return figures.where(F.col("n_sessions") > F.lit(limit)).select("conv_id", "user_id", "n_sessions")


OVERSIZED_JOURNEYS_SQL = with_ctes(*JOURNEY_CTES) + f"""
SELECT conv_id, any_value(user_id) AS user_id, count(*) AS n_sessions FROM journeys
GROUP BY conv_id HAVING count(*) > {SESSION_LIMIT}"""


def journey_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many journeys have each number of sessions."""
    stats = _journey_figures(AttributionTables(spark, tables_dir))
    return stats.groupBy(F.col("n_sessions").cast("long").alias("n_sessions")).agg(
        F.count(F.lit(1)).alias("journeys")
    )


JOURNEY_LENGTH_PROFILE_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT n_sessions, count(*) AS journeys FROM (
  SELECT conv_id, count(*) AS n_sessions FROM journeys GROUP BY conv_id
) GROUP BY n_sessions"""


def journey_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of journey length.

    ``percentile_approx`` with accuracy 10,000 keeps each rank within 0.01% of the
    count, far inside the 1% needed to choose request limits.
    """
    stats = _journey_figures(AttributionTables(spark, tables_dir))
    agg = stats.agg(
        F.percentile_approx("n_sessions", [0.5, 0.9, 0.99], 10000).alias("_p"),
        F.max("n_sessions").alias("_max"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.5).alias("q"), F.col("_p")[0].alias("n")),
                F.struct(F.lit(0.9).alias("q"), F.col("_p")[1].alias("n")),
                F.struct(F.lit(0.99).alias("q"), F.col("_p")[2].alias("n")),
                F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("n")),
            )
        ).alias("_r")
    ).select(F.col("_r.q").alias("q"), F.col("_r.n").cast("long").alias("n_sessions")).where(
        F.col("n_sessions").isNotNull()
    )


def distinct_journeys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct conversions with a journey, per conversion date.

    HyperLogLog++ with 1% relative standard deviation.
    """
    t = AttributionTables(spark, tables_dir)
    rows = J.conversions_with_journey(t.sessions(), t.conversions())
    return rows.groupBy("conv_date").agg(F.approx_count_distinct("conv_id", 0.01).cast("double").alias("journeys"))


def top_journey_paths(spark: SparkSession, tables_dir: str, k: int = TOP_PATHS_K) -> DataFrame:
    """The k most frequent channel paths of converting journeys, ties by path text."""
    t = AttributionTables(spark, tables_dir)
    top = top_paths(t.sessions(), t.conversions(), k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("journeys"), F.asc("path"))).cast("int").alias("rank"),
        "path",
        "journeys",
    )


TOP_JOURNEY_PATHS_SQL = with_ctes(*JOURNEY_CTES) + f"""
, paths AS (
  SELECT conv_id, string_agg(channel_name, ' > ' ORDER BY event_date, event_time, session_id) AS path
  FROM journeys GROUP BY conv_id
),
counts AS (SELECT path, count(*) AS journeys FROM paths GROUP BY path)
SELECT CAST(rank AS INTEGER) AS rank, path, journeys FROM (
  SELECT row_number() OVER (ORDER BY journeys DESC, path) AS rank, path, journeys FROM counts
) WHERE rank <= {TOP_PATHS_K}"""


def unattributed_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current conversions without a journey and why: invalid_instant or no_prior_session."""
    t = AttributionTables(spark, tables_dir)
    conv = t.conversions()
    with_journey = J.conversions_with_journey(t.sessions(), conv).select("conv_id")
    reason = F.when(instant_seconds("conv_date", "conv_time").isNull(), F.lit("invalid_instant")).otherwise(
        F.lit("no_prior_session")
    )
    return conv.join(with_journey, "conv_id", "left_anti").select("conv_id", "conv_date", "revenue", reason.alias("reason"))


UNATTRIBUTED_CONVERSIONS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT conv_id, conv_date, revenue,
       CASE WHEN c_sec IS NULL THEN 'invalid_instant' ELSE 'no_prior_session' END AS reason
FROM c_inst c WHERE NOT EXISTS (SELECT 1 FROM journeys j WHERE j.conv_id = c.conv_id)"""


def invalid_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sessions and conversions whose date and time are not a valid instant."""
    t = AttributionTables(spark, tables_dir)
    s = t.sessions().where(instant_seconds("event_date", "event_time").isNull()).select(
        F.lit("session_sources").alias("table_name"),
        F.col("session_id").alias("id"),
        F.col("event_date").alias("date"),
        F.col("event_time").alias("time"),
    )
    c = t.conversions().where(instant_seconds("conv_date", "conv_time").isNull()).select(
        F.lit("conversions").alias("table_name"),
        F.col("conv_id").alias("id"),
        F.col("conv_date").alias("date"),
        F.col("conv_time").alias("time"),
    )
    return s.unionByName(c)


INVALID_INSTANTS_SQL = with_ctes(*JOURNEY_CTES) + """
SELECT 'session_sources' AS table_name, session_id AS id, event_date AS date, event_time AS time
FROM s_inst WHERE s_sec IS NULL
UNION ALL
SELECT 'conversions', conv_id, conv_date, conv_time FROM c_inst WHERE c_sec IS NULL"""


def channel_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, how many journeys it is part of, opened, assisted and closed."""
    t = AttributionTables(spark, tables_dir)
    return J.channel_roles(t.sessions(), t.conversions())


CHANNEL_ROLES_SQL = with_ctes(*JOURNEY_CTES) + """
, placed AS (
  SELECT conv_id, channel_name,
         row_number() OVER (PARTITION BY conv_id ORDER BY event_date, event_time, session_id) AS i,
         count(*) OVER (PARTITION BY conv_id) AS n
  FROM journeys
)
SELECT channel_name, count(DISTINCT conv_id) AS journeys, count(DISTINCT CASE WHEN i = 1 THEN conv_id END) AS opened,
       count(DISTINCT CASE WHEN i > 1 AND i < n THEN conv_id END) AS assisted,
       count(DISTINCT CASE WHEN i = n THEN conv_id END) AS closed
FROM placed GROUP BY channel_name"""

"""Reference SQL fragments, used to state in plain SQL what a job returns.

The fragments are common table expressions over the raw tables, registered as
views under their table names. Jobs compose them into one reference statement
each (``<NAME>_SQL`` beside the job), which the tests run on DuckDB and compare
with the Spark result.
"""

from __future__ import annotations

import re

# Valid instant: "YYYY-MM-DD HH:MM:SS" with an optional ".fff", hour 00-23.
_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?"


def instant_seconds_sql(date_col: str, time_col: str) -> str:
    """Whole seconds since 1970-01-01 UTC, or NULL when the text is not a real instant."""
    text = f"({date_col} || ' ' || {time_col})"
    parsed = f"try_strptime(substr({text}, 1, 19), '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN regexp_full_match({text}, '{_PATTERN}') AND {parsed} IS NOT NULL "
        f"THEN CAST(epoch({parsed}) AS BIGINT) END"
    )


CURRENT_SESSIONS_CTE = """
cur_sessions AS (
  SELECT session_id, user_id, event_date, event_time, channel_name,
         holder_engagement, closer_engagement, impression_interaction, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) AS _rn
    FROM session_sources
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_date IS NOT NULL
      AND event_time IS NOT NULL AND channel_name IS NOT NULL AND holder_engagement IS NOT NULL
      AND closer_engagement IS NOT NULL AND impression_interaction IS NOT NULL
  ) WHERE _rn = 1
)"""

CURRENT_CONVERSIONS_CTE = """
cur_conversions AS (
  SELECT conv_id, user_id, conv_date, conv_time, revenue, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY loaded_at DESC) AS _rn
    FROM conversions
    WHERE conv_id IS NOT NULL AND user_id IS NOT NULL AND conv_date IS NOT NULL
      AND conv_time IS NOT NULL AND revenue IS NOT NULL
  ) WHERE _rn = 1
)"""

CURRENT_COSTS_CTE = """
cur_costs AS (
  SELECT session_id, cost, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) AS _rn
    FROM session_costs
  ) WHERE _rn = 1
)"""

INSTANTS_CTE = f"""
s_inst AS (
  SELECT *, {instant_seconds_sql('event_date', 'event_time')} AS s_sec FROM cur_sessions
),
c_inst AS (
  SELECT *, {instant_seconds_sql('conv_date', 'conv_time')} AS c_sec FROM cur_conversions
)"""

JOURNEYS_CTE = """
journeys AS (
  SELECT c.conv_id, c.user_id, c.conv_date, c.conv_time, c.revenue,
         s.session_id, s.event_date, s.event_time, s.channel_name,
         s.holder_engagement, s.closer_engagement, s.impression_interaction
  FROM c_inst c JOIN s_inst s ON c.user_id = s.user_id AND s.s_sec < c.c_sec
  WHERE c.c_sec IS NOT NULL AND s.s_sec IS NOT NULL
)"""

ENGAGEMENT_CTE = """
weighted AS (
  SELECT *, 1.0 + CAST(holder_engagement AS DOUBLE) + 2.0 * CAST(closer_engagement AS DOUBLE)
            + 0.5 * CAST(impression_interaction AS DOUBLE) AS w
  FROM journeys
),
engagement AS (
  SELECT conv_id, session_id,
         CASE WHEN sum(w) OVER (PARTITION BY conv_id) > 0 THEN w / sum(w) OVER (PARTITION BY conv_id)
              ELSE 1.0 / count(*) OVER (PARTITION BY conv_id) END AS ihc
  FROM weighted
)"""

LAST_TOUCH_CTE = """
flagged AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY conv_id
                 ORDER BY event_date DESC, event_time DESC, session_id DESC) = 1 THEN 1 ELSE 0 END AS conversion
  FROM journeys
)"""

REPORT_CTE = """
session_cost AS (
  SELECT s.session_id, s.channel_name, s.event_date AS date, COALESCE(k.cost, 0.0) AS cost
  FROM cur_sessions s LEFT JOIN cur_costs k ON s.session_id = k.session_id
),
daily_cost AS (
  SELECT channel_name, date, sum(cost) AS cost FROM session_cost GROUP BY channel_name, date
),
credit_rows AS (
  SELECT a.conv_id, a.session_id, s.channel_name, s.event_date AS date, a.ihc, c.revenue,
         a.ihc * c.revenue AS ihc_revenue
  FROM {credit} a
  JOIN cur_sessions s ON a.session_id = s.session_id
  JOIN cur_conversions c ON a.conv_id = c.conv_id
),
daily_credit AS (
  SELECT channel_name, date, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
  FROM credit_rows GROUP BY channel_name, date
),
report AS (
  SELECT d.channel_name, d.date, d.cost, COALESCE(a.ihc, 0.0) AS ihc,
         COALESCE(a.ihc_revenue, 0.0) AS ihc_revenue
  FROM daily_cost d LEFT JOIN daily_credit a ON d.channel_name = a.channel_name AND d.date = a.date
)"""

KPI_COLUMNS_SQL = """
  CASE WHEN ihc > 0 AND NOT isnan(ihc) THEN cost / ihc END AS CPO,
  CASE WHEN cost > 0 AND NOT isnan(cost) THEN ihc_revenue / cost END AS ROAS"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


BASE_CTES = (CURRENT_SESSIONS_CTE, CURRENT_CONVERSIONS_CTE, CURRENT_COSTS_CTE, INSTANTS_CTE)
JOURNEY_CTES = BASE_CTES + (JOURNEYS_CTE,)


def report_ctes(credit: str = "attribution_customer_journey") -> tuple[str, ...]:
    return BASE_CTES + (REPORT_CTE.replace("{credit}", credit),)


def ctes_as_of(until: str, *ctes: str) -> str:
    """``ctes`` over the rows loaded up to ``until`` only, each under its name with ``old_`` before it."""
    text = ",".join(ctes)
    for name in re.findall(r"(?m)^(\w+) AS \(", text):
        text = re.sub(rf"\b{name}\b", f"old_{name}", text)
    rows = rf"FROM (SELECT * FROM \1 WHERE loaded_at <= TIMESTAMP '{until}') "
    return re.sub(r"FROM (session_sources|session_costs|conversions)\b", rows, text)

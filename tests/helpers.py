"""Small tables and scorer transports built in tests.

This module is shipped to Python workers, so transports defined here can run in tasks.
"""

import json
import os

from pyspark.sql import SparkSession

from touchcredit.sources import schemas as S

SESSION_DDL = (
    "session_id string, user_id string, event_date string, event_time string, channel_name string, "
    "holder_engagement int, closer_engagement int, impression_interaction int"
)
CONVERSION_DDL = "conv_id string, user_id string, conv_date string, conv_time string, revenue double"
COST_DDL = "session_id string, cost double"
CREDIT_DDL = "conv_id string, session_id string, ihc double"


def frame(spark: SparkSession, rows, ddl: str):
    return spark.createDataFrame(rows, ddl)


def write_raw_tables(spark, folder, sessions, conversions, costs, credit=(), responses=()):
    """Write raw feed tables (with loaded_at) as one Parquet folder per table."""
    from datetime import datetime

    t0 = datetime(2025, 3, 1)
    spark.createDataFrame([r + (t0,) for r in sessions], S.SESSION_SOURCES_SCHEMA).write.parquet(
        f"{folder}/session_sources.parquet"
    )
    spark.createDataFrame([r + (t0,) for r in conversions], S.CONVERSIONS_SCHEMA).write.parquet(
        f"{folder}/conversions.parquet"
    )
    spark.createDataFrame([r + (t0,) for r in costs], S.SESSION_COSTS_SCHEMA).write.parquet(
        f"{folder}/session_costs.parquet"
    )
    spark.createDataFrame(list(credit), S.CREDIT_SCHEMA).write.parquet(f"{folder}/attribution_customer_journey.parquet")
    spark.createDataFrame(list(responses), S.SCORER_RESPONSES_SCHEMA).write.parquet(
        f"{folder}/scorer_responses.parquet"
    )


# The worked example: three conversions, six sessions and costs, one cost row without a session.
WORKED_CONVERSIONS = [
    ("c1", "u1", "2023-09-01", "12:00:00", 100.0),
    ("c2", "u1", "2023-09-02", "12:00:00", 40.0),
    ("c3", "u2", "2023-08-31", "09:00:00", 50.0),
]
WORKED_SESSIONS = [
    ("s1", "u1", "2023-08-31", "10:00:00", "Email", 1, 0, 0),
    ("s2", "u1", "2023-09-01", "11:00:00", "Search", 0, 1, 0),
    ("s3", "u1", "2023-09-01", "12:00:00", "Display", 1, 0, 1),
    ("s4", "u1", "2023-09-01", "12:00:00", "Search", 1, 0, 1),
    ("s5", "u2", "2023-09-02", "08:00:00", "Search", 0, 0, 0),
    ("s6", "u3", "2023-09-02", "09:00:00", "Email", 0, 0, 0),
]
WORKED_COSTS = [("s1", None), ("s2", 6.0), ("s3", 2.0), ("s4", 3.0), ("s5", 5.0), ("s9", 7.0)]


# Made-up answers of a scorer for the worked journeys: the credit of each (conversion, session).
WORKED_CREDIT = {
    ("c1", "s1"): 0.4, ("c1", "s2"): 0.6,
    ("c2", "s1"): 0.2, ("c2", "s2"): 0.3, ("c2", "s3"): 0.25, ("c2", "s4"): 0.25,
}


class WorkedTransport:
    """Answers with the credit in ``WORKED_CREDIT``."""

    def __call__(self, body):
        pairs = [(r["conversion_id"], r["session_id"]) for r in json.loads(body)["customer_journeys"]]
        return 200, json.dumps([{"conv_id": c, "session_id": s, "ihc": WORKED_CREDIT[c, s]} for c, s in pairs]), None


class FailingTransport:
    """Answers every request with a made-up gateway error page."""

    def __call__(self, body):
        return 502, "<html>bad gateway</html>", None


class FlakyTransport:
    """Fails the first call of the job (made-up timeout), then answers like WorkedTransport."""

    def __init__(self, marker):
        self.marker = marker

    def __call__(self, body):
        try:
            fd = os.open(self.marker, os.O_CREAT | os.O_EXCL)
            os.close(fd)
            return None, None, "TimeoutError: timed out"
        except FileExistsError:
            return WorkedTransport()(body)


class CountingTransport(WorkedTransport):
    """Notes each request in a folder, and fails those that hold a given conversion."""

    def __init__(self, folder, failing=None):
        self.folder, self.failing = folder, failing

    def __call__(self, body):
        name = "-".join(sorted({r["conversion_id"] for r in json.loads(body)["customer_journeys"]}))
        with open(f"{self.folder}/{name}", "a") as f:
            f.write("x")
        if name == self.failing:
            raise RuntimeError("the worker died")
        return super().__call__(body)

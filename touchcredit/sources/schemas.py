"""Declared schemas of the attribution tables.

Tables are read with these schemas and never with inference. ``loaded_at`` and
``received_at`` record when a row version arrived; they are not source columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SESSION_SOURCES = "session_sources"
CONVERSIONS = "conversions"
SESSION_COSTS = "session_costs"
CREDIT = "attribution_customer_journey"
CHANNEL_REPORTING = "channel_reporting"
SCORER_RESPONSES = "scorer_responses"
SCORER_REQUESTS = "scorer_requests"


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


SESSION_SOURCES_SCHEMA = _fields(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("event_date", StringType()),
    ("event_time", StringType()),
    ("channel_name", StringType()),
    ("holder_engagement", IntegerType()),
    ("closer_engagement", IntegerType()),
    ("impression_interaction", IntegerType()),
    ("loaded_at", TimestampType()),
)

CONVERSIONS_SCHEMA = _fields(
    ("conv_id", StringType()),
    ("user_id", StringType()),
    ("conv_date", StringType()),
    ("conv_time", StringType()),
    ("revenue", DoubleType()),
    ("loaded_at", TimestampType()),
)

SESSION_COSTS_SCHEMA = _fields(
    ("session_id", StringType()),
    ("cost", DoubleType()),
    ("loaded_at", TimestampType()),
)

CREDIT_SCHEMA = _fields(
    ("conv_id", StringType()),
    ("session_id", StringType()),
    ("ihc", DoubleType()),
)

CHANNEL_REPORTING_SCHEMA = _fields(
    ("channel_name", StringType()),
    ("date", StringType()),
    ("cost", DoubleType()),
    ("ihc", DoubleType()),
    ("ihc_revenue", DoubleType()),
)

SCORER_RESPONSES_SCHEMA = _fields(
    ("batch_id", LongType()),
    ("attempt", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
    ("received_at", TimestampType()),
)

SCORER_REQUESTS_SCHEMA = _fields(
    ("batch_id", LongType()),
    ("conversion_ids", ArrayType(StringType())),
)

SCHEMAS: dict[str, StructType] = {
    SESSION_SOURCES: SESSION_SOURCES_SCHEMA,
    CONVERSIONS: CONVERSIONS_SCHEMA,
    SESSION_COSTS: SESSION_COSTS_SCHEMA,
    CREDIT: CREDIT_SCHEMA,
    CHANNEL_REPORTING: CHANNEL_REPORTING_SCHEMA,
    SCORER_RESPONSES: SCORER_RESPONSES_SCHEMA,
    SCORER_REQUESTS: SCORER_REQUESTS_SCHEMA,
}

# Source columns that must not be null for a row to be accepted, in declared order.
SESSION_SOURCE_COLUMNS = [
    "session_id",
    "user_id",
    "event_date",
    "event_time",
    "channel_name",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
]
CONVERSION_SOURCE_COLUMNS = ["conv_id", "user_id", "conv_date", "conv_time", "revenue"]

# Primary keys of the four declared input tables.
TABLE_KEYS: dict[str, list[str]] = {
    CONVERSIONS: ["conv_id"],
    SESSION_COSTS: ["session_id"],
    SESSION_SOURCES: ["session_id"],
    CREDIT: ["conv_id", "session_id"],
}

# Required (NOT NULL) columns of the declared tables; only session_costs.cost may be null.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    CONVERSIONS: CONVERSION_SOURCE_COLUMNS,
    SESSION_COSTS: ["session_id"],
    SESSION_SOURCES: SESSION_SOURCE_COLUMNS,
    CREDIT: ["conv_id", "session_id", "ihc"],
}

# The five tables of an attribution database.
ATTRIBUTION_TABLES = [CONVERSIONS, SESSION_COSTS, SESSION_SOURCES, CREDIT, CHANNEL_REPORTING]

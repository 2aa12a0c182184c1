"""Reading raw tables, choosing current row versions and quarantining bad rows.

Raw feeds hold several versions of a row. The *current* version of a key is the
latest-loaded one among rows with no null source column. It is chosen with one
grouped ``max_by`` per key, which Spark aggregates partially on the map side, so
exact copies and hot keys collapse before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources import schemas as S


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema; never infers types."""
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(root, name))


def no_nulls(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def first_null_column(columns: list[str]) -> Column:
    """Name of the first null column in declared order, or null when none is."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def latest_per_key(df: DataFrame, key: str, order_col: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are copies, so ``max_by`` is deterministic.
    The aggregate runs partially before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def accepted_rows(df: DataFrame, required: list[str]) -> DataFrame:
    return df.where(no_nulls(required))


def rejected_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a null required column, with the first such column as ``reason``."""
    return df.where(~no_nulls(required)).withColumn("reason", first_null_column(required))


def current_sessions(raw: DataFrame) -> DataFrame:
    """Latest version of each session among rows with all eight source columns set."""
    return latest_per_key(accepted_rows(raw, S.SESSION_SOURCE_COLUMNS), "session_id")


def current_conversions(raw: DataFrame) -> DataFrame:
    """Latest version of each conversion among rows with all five source columns set."""
    return latest_per_key(accepted_rows(raw, S.CONVERSION_SOURCE_COLUMNS), "conv_id")


def current_costs(raw: DataFrame) -> DataFrame:
    """Latest cost row of each session, kept even when its cost is null."""
    return latest_per_key(raw, "session_id")


class AttributionTables:
    """The raw input tables of one attribution database, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def sessions(self) -> DataFrame:
        return current_sessions(self.raw(S.SESSION_SOURCES))

    def conversions(self) -> DataFrame:
        return current_conversions(self.raw(S.CONVERSIONS))

    def costs(self) -> DataFrame:
        return current_costs(self.raw(S.SESSION_COSTS))

    def credit(self) -> DataFrame:
        return self.raw(S.CREDIT)

    def responses(self) -> DataFrame:
        return self.raw(S.SCORER_RESPONSES)

    def requests(self) -> DataFrame:
        return self.raw(S.SCORER_REQUESTS)

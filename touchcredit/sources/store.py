"""Versioned Parquet tables: upserts and replacements without an in-place overwrite.

Parquet has no ``MERGE``, and overwriting a path that the same plan reads deletes
the data being read. A :class:`TableStore` therefore writes every change as a new
version folder ``<root>/<table>/v=<n>-<unique>/``; readers take the newest version whose
``_SUCCESS`` marker exists, so a failed write never becomes visible nor blocks the next. One writer per
table is assumed. A table may also start from a *base* location (for example the
landed input file), used until the first version is written.

Folders are listed through Hadoop's ``FileSystem`` so the store works on any
shared file system the cluster uses.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources import schemas as S

_VERSION = re.compile(r"^v=(\d+)(-\w+)?$")

# Session setting naming the folder under which runs keep their tables.
WAREHOUSE_SETTING = "spark.touchcredit.warehouse"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of ``table``, ascending."""
        return sorted(self._version_folders(table))

    def _version_folders(self, table: str) -> dict[int, str]:
        folder = f"{self.root}/{table}"
        fs, p = self._fs_path(folder)
        if not fs.exists(p):
            return {}
        found = {}
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found[int(m.group(1))] = status.getPath().toString()
        return found

    def _write_new(self, df: DataFrame, path: str) -> str:
        df.write.mode("errorifexists").parquet(path)
        # Spark writes a file even for no rows. None means that they stayed on the executors' own disks.
        fs, p = self._fs_path(f"{path}/part-*")
        if not fs.globStatus(p):
            raise RuntimeError(f"no file arrived in {path}: set {WAREHOUSE_SETTING} to a folder shared by the cluster")
        return path

    # -- tables ----------------------------------------------------------
    def location(self, table: str) -> str | None:
        """Folder of the newest committed version, else the base location, else None."""
        found = self._version_folders(table)
        if found:
            return found[max(found)]
        return self.base.get(table)

    def exists(self, table: str) -> bool:
        loc = self.location(table)
        return loc is not None and self._exists(loc)

    def read(self, table: str) -> DataFrame:
        """Newest committed version of ``table`` with its declared schema."""
        loc = self.location(table)
        if loc is None:
            raise FileNotFoundError(f"table {table} does not exist in {self.root}")
        reader = self.spark.read
        if table in S.SCHEMAS:
            reader = reader.schema(S.SCHEMAS[table])
        return reader.parquet(loc)

    def write(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``table`` and return its folder.

        The new version becomes visible only once the write has committed.
        """
        v = self.versions(table)
        path = f"{self.root}/{table}/v={(v[-1] + 1 if v else 1):06d}-{uuid.uuid4().hex[:12]}"
        return self._write_new(df, path)

    def append(self, table: str, df: DataFrame) -> str:
        """Add ``df`` as one more committed part of an append-only ``table``.

        Parts live beside versions as ``<root>/<table>/part=<n>/`` and are read
        together by :meth:`read_parts`.
        """
        parts = self._parts(table)
        path = f"{self.root}/{table}/part={(_part_id(parts[-1]) if parts else 0) + 1:06d}-{uuid.uuid4().hex[:12]}"
        return self._write_new(df, path)

    def append_each(self, table: str, df: DataFrame) -> str:
        """Like :meth:`append`, but the rows of each task are kept as soon as it ends, even if the write fails later.

        For rows that are dear to make again. They are read by :meth:`read_parts` as well.
        """
        path = f"{self.root}/{table}/kept={uuid.uuid4().hex[:12]}"
        # This way of committing moves a task's files to their place when the task ends, not when the job does.
        df.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
        return path

    def write_part(self, table: str, part_id: int, df: DataFrame) -> str:
        """Write ``df`` as part ``part_id`` of an append-only table, once.

        A part already committed under ``part_id`` (a replayed stream batch) is
        kept and nothing is written, so appends keyed by a stream's batch id are
        exactly once. A try that failed before committing is ignored by readers.
        """
        prefix = f"part={part_id:09d}-"
        done = [p for p in self._parts(table) if p.rsplit("/", 1)[-1].startswith(prefix)]
        if done:
            return done[0]
        path = f"{self.root}/{table}/{prefix}{uuid.uuid4().hex[:12]}"
        return self._write_new(df, path)

    def _parts(self, table: str) -> list[str]:
        """Committed part folders, one per part id, in part order."""
        folder = f"{self.root}/{table}"
        fs, p = self._fs_path(folder)
        if not fs.exists(p):
            return []
        committed = sorted(
            status.getPath().toString()
            for status in fs.listStatus(p)
            if status.getPath().getName().startswith("part=")
            and fs.exists(status.getPath().suffix("/_SUCCESS"))
        )
        first: dict[str, str] = {}
        for path in committed:
            first.setdefault(path.rsplit("/", 1)[-1].split("-", 1)[0], path)
        return list(first.values())

    def _kept_files(self, table: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{table}/kept=*/part-*")
        return [status.getPath().toString() for status in fs.globStatus(p) or []]

    def read_parts(self, table: str, schema, after: int | None = None) -> DataFrame:
        """Committed parts of an append-only table (with a part id above ``after``, if given).

        Empty with ``schema`` when there are none.
        """
        parts = self._parts(table)
        if after is not None:
            parts = [p for p in parts if _part_id(p) > after]
        else:
            parts = parts + self._kept_files(table)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def read_last_part(self, table: str, schema, before: int | None = None) -> DataFrame:
        """The committed part with the greatest id (below ``before``, if given); empty when none."""
        parts = [p for p in self._parts(table) if before is None or _part_id(p) < before]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(parts[-1])

    def ensure(self, table: str) -> bool:
        """Create ``table`` empty with its declared schema when absent; True if created."""
        if self.exists(table):
            return False
        self.write(table, self.spark.createDataFrame([], S.SCHEMAS[table]))
        return True


def _part_id(path: str) -> int:
    return int(path.rsplit("/", 1)[-1].split("=", 1)[1].split("-", 1)[0])


def warehouse_root(spark: SparkSession) -> str:
    """Folder for the tables of attribution runs, from the session settings.

    On a cluster all machines must share it, as they must for Spark's own tables.
    """
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/touchcredit"


def new_run_store(spark: SparkSession, base: dict[str, str] | None = None) -> TableStore:
    """A store in a fresh run folder under the warehouse, starting from ``base`` tables."""
    return TableStore(spark, f"{warehouse_root(spark)}/run-{uuid.uuid4().hex[:12]}", base)

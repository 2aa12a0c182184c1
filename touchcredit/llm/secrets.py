"""Secret scanning with an incremental ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its text. The ledger
remembers which (content, rule version) pairs were scanned and the spans found, so a
run reads the text of unseen pairs only: a new copy, a renamed path or an old version
seen before costs a hash, and a changed rule rescans contents for that rule alone.
Findings are joined back to every path that holds the content.

A ledger is a folder of Parquet runs; a run is readable only once its write has
committed, so a lost executor or a stopped job leaves no half-scanned contents behind.

Null text counts as empty text. Empty tables, repeated rows and further columns are
fine: each input row yields one output row, its other columns are not read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.checkpoints import ensure_checkpoint_dir

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int, end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of what ``group`` captures.

    Matches are taken leftmost and non-overlapping; too short ones are dropped
    afterwards, so they still use up the text they cover. Change ``version`` whenever
    the pattern or the length changes.
    """

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of the rule's matches, in text order."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.arrays_zip(F.slice(gaps, 1, F.size(lengths)).alias("gap"), lengths.alias("n"), values.alias("value"))
    start = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + m["n"]).alias("at"),
            F.when(
                m["value"] >= rule.min_length,
                F.array_append(
                    acc["spans"],
                    F.struct((acc["at"] + m["gap"]).alias("start"), (acc["at"] + m["gap"] + m["n"]).alias("end")),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.regexp_like(text, pattern), start).otherwise(none)


class BlobLedger:
    """Scanned (content, rule version) pairs with their spans, in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        """All scanned pairs; empty for a new ledger."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = []
        if fs.exists(path):
            for run in fs.listStatus(path):
                if fs.exists(run.getPath().suffix("/_SUCCESS")):
                    runs.append(run.getPath().toString())
        if not runs:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*sorted(runs))

    def scan(self, documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
        """Scan what ``documents`` holds and the ledger does not, and add it as one run."""
        body = F.coalesce(F.col(text), F.lit(""))
        blobs = documents.select(F.sha2(body, 256).alias("blob"), body.alias("body")).dropDuplicates(["blob"])
        known = self.read().where(F.col("rule").isin([r.key for r in rules]))
        done = known.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        todo = blobs.join(done, "blob", "left").where(F.coalesce(F.size("done"), F.lit(0)) < len(rules))
        seen = F.coalesce("done", F.array().cast("array<string>"))
        scanned = F.array(
            *[
                F.when(
                    ~F.array_contains(seen, rule.key),
                    F.struct(F.lit(rule.key).alias("rule"), match_spans(F.col("body"), rule).alias("spans")),
                )
                for rule in rules
            ]
        )
        rows = todo.select("blob", F.explode(F.filter(scanned, lambda x: x.isNotNull())).alias("found"))
        rows.select("blob", "found.rule", "found.spans").write.parquet(f"{self.root}/run-{uuid.uuid4().hex}")

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """One row per content with findings: ``found``, its (start, rank of the rule, end, kind) in text order."""
        rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
        kind = F.create_map(*[x for r in rules for x in (F.lit(r.key), F.lit(r.kind))])
        rows = self.read().where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
        marked = rows.select(
            "blob",
            F.transform(
                "spans",
                lambda s: F.struct(
                    s["start"].alias("start"), rank[F.col("rule")].alias("rank"), s["end"].alias("end"), kind[F.col("rule")].alias("kind")
                ),
            ).alias("marks"),
        )
        return marked.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("marks")))).alias("found"))


def secret_findings(
    documents: DataFrame, ledger: BlobLedger, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``found`` (null when clean) of every row of ``documents``, scanning unseen contents first."""
    ledger.scan(documents, rules, text)
    ensure_checkpoint_dir(documents.sparkSession)
    found = ledger.findings(rules).checkpoint()
    paths = documents.select(key, F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"))
    return paths.join(found, "blob", "left").select(key, "found")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans as text, and their digest."""
    root = f"{ensure_checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    rows = secret_findings(spark.read.parquet(f"{tables_dir}/documents.parquet"), BlobLedger(spark, root))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
    spans = F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return rows.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))

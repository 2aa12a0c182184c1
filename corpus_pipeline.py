"""From raw documents to token ids: the stages that prepare a training corpus, in order.

``STAGES`` names them. Each takes (spark, docs, tables_dir) and works on all documents that
the stage before it kept. The caller writes each result and reads it back, so a failed stage
starts again from files. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.bpe import coded_texts
from touchcredit.llm.contamination import benchmark_passages
from touchcredit.llm.lines import without_repeated_lines
from touchcredit.llm.neardup import near_duplicates
from touchcredit.llm.quality import judged_documents
from touchcredit.llm.staging import staged


def _whole(docs: DataFrame) -> Column:
    """All columns of a document as one, so that none can clash with what a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    same = F.xxhash64("text", "lang", "source")
    judged = judged_documents(docs.select("doc_id", same.alias("same"), "text", "lang", "source"))
    # Written before it is filtered: Spark would move the filter into the measures and compute them again for every word.
    rejected = staged(judged.select("doc_id", "same", "kept"), "quality-verdicts").where("not kept").distinct()
    rejected = rejected.select(F.col("doc_id").alias("_id"), F.col("same").alias("_same"))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_id")) & (same == F.col("_same")), "left_anti")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier document; those left without text go."""
    cleaned = without_repeated_lines(docs.select(_whole(docs), "doc_id", "text"))
    emptied = (F.col("n_lines_removed") > 0) & (F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) == 0)
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(document.alias("document")).select("document.*")


def _named(docs: DataFrame) -> DataFrame:
    """``key`` and ``text`` of each document. The key holds its id and a hash of its text, as ids may repeat or be null."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("body")).alias("key"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for those with a ``key`` of ``keys``."""
    gone = keys.select(F.col("key.doc_id").alias("_id"), F.col("key.body").alias("_body"))
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body")), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of those that repeat an id and text."""
    judged = staged(near_duplicates(_named(docs), key="key"), "near-copies")
    repeated = staged(judged.where("kept").groupBy("key").count().where("count > 1").select("key"), "repeated-rows")
    once = _without(docs, judged.where("not kept").select("key").unionByName(repeated))
    again = docs.join(
        repeated.select(F.col("key.doc_id").alias("_id"), F.col("key.body").alias("_body")),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body")),
    )
    return once.unionByName(again.dropDuplicates(["_id", "_body"]).drop("_id", "_body"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_passages(_named(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key="key")
    return _without(docs, staged(found.select("key").distinct(), "benchmark-documents"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document."""
    return coded_texts(docs).select("doc_id", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus made from the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

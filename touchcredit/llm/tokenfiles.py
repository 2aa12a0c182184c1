"""Token ids in compact files: frequency ranks in one to four bytes, with separate control bytes.

A token file set is a folder with two Parquet tables, so it lives in any store that Spark
writes to and its commits survive lost executors:

* ``ranks``: the token id of each rank, the most frequent first. As large as the vocabulary.
* ``blocks``: runs of documents in ascending id order. Each rank takes as many bytes as it
  needs, so frequent tokens take one. The lengths, two bits each, stand apart in ``control``,
  four to a byte; ``data`` holds the rank bytes, lowest first. ``file`` and ``before`` place
  the block in the whole sequence.

Reading looks up the four lengths of each control byte in a table and gathers the ranks
with numpy. Null text counts as empty; a document then has its end token alone. Null ids come
first, and rows with equal ids stand together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.bpe import flat_ranges, tokenizer_text, worker_encoder
from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import chunked, text_buffer
from touchcredit.operators.workers import ship_library
from touchcredit.sources.checkpoints import ensure_checkpoint_dir

END_ID = 0
BLOCK_TOKENS = 1 << 19
_CONTROL_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def packed_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    codes = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(codes, axis=1).astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks of a block."""
    length = _CONTROL_LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(length) - length
    source = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = source[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        ranks[longer] |= source[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _encoding(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        width = "<u2" if len(encoder.length) <= 1 << 16 else "<u4"
        for batch in chunked(batches):
            ids, counts = encoder.encode(*text_buffer(batch.column("text")))
            texts = [x.astype(width).tobytes() for x in np.split(ids, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(texts, pa.binary())], ["doc_id", "n", "ids"])

    return encoded


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The batch's ids in a row with an end id after each document, and the count of each."""
    counts = batch.column("n").to_numpy(zero_copy_only=False)
    raw = b"".join(batch.column("ids").to_pylist())
    flat = np.frombuffer(raw, f"<u{len(raw) // max(int(counts.sum()), 1) or 4}")
    out = np.full(len(flat) + len(counts), END_ID, np.uint32)
    out[flat_ranges(np.cumsum(counts + 1) - counts - 1, counts)] = flat
    return out, counts + 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            counts = np.bincount(_ids(batch)[0], minlength=len(total))
            counts[: len(total)] += total
            total = counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])


def _packing(by_rank: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            at, sizes = 0, np.cumsum(batch.column("n").to_numpy(zero_copy_only=False) + 1)
            while at < batch.num_rows:
                done = int(sizes[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + BLOCK_TOKENS, "right")))
                part = batch.slice(at, to - at)
                ids, counts = _ids(part)
                control, data = packed_ranks(rank[ids])
                columns = [
                    pa.array([file]),
                    pa.array([before]),
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(batch.column("doc_id").type)),
                    pa.array([counts.tolist()], pa.list_(pa.int64())),
                    pa.array([control], pa.binary()),
                    pa.array([data], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["file", "before", "docs", "counts", "control", "data"])
                before, at = before + len(ids), to

    return packed


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end each document with ``END_ID``, and write the ids to the new folder ``path``."""
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = staged(rows.mapInArrow(_encoding(tokenizer or tokenizer_text()), f"doc_id {kind}, n bigint, ids binary"), "token-ids")
    counts = encoded.select("n", "ids").mapInArrow(_counted, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    ranks = counts.orderBy(F.desc("n"), "token").select("token").toPandas()["token"].to_numpy(np.int64)
    spark = documents.sparkSession
    spark.createDataFrame([(ranks.astype("<u4").tobytes(),)], "tokens binary").coalesce(1).write.parquet(f"{path}/ranks")
    ordered = encoded.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    schema = f"file bigint, before bigint, docs array<{kind}>, counts array<bigint>, control binary, data binary"
    ordered.mapInArrow(_packing(ranks), schema).write.parquet(f"{path}/blocks")


def _unpacking(by_rank: np.ndarray, starts: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                counts = row.column("counts").flatten().to_numpy(zero_copy_only=False)
                ids = by_rank[unpacked_ranks(row.column("control")[0].as_py(), row.column("data")[0].as_py(), int(counts.sum()))]
                ends = np.cumsum(counts)
                start = starts[row.column("file")[0].as_py()] + row.column("before")[0].as_py() + ends - counts
                texts = pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([row.column("docs").flatten(), pa.array(start), pa.array(counts), texts], ["doc_id", "start", "n_tokens", "ids"])

    return unpacked


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    ship_library(spark)
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").head()[0], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    starts, total = {}, 0
    for row in blocks.groupBy("file").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n")).orderBy("file").collect():
        starts[row["file"]] = total
        total += row["n"]
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.mapInArrow(_unpacking(by_rank, starts), f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from its token files."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

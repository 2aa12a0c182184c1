"""Near-duplicate documents by SimHash fingerprints, compared bit by bit for many at once.

A fingerprint has a bit set where over half of the text's word shingles have it in their hash
(XXH64, seed 42). Texts are compared in lower case (A to Z only), by three-word shingles with
repeats; shorter texts are one shingle, and texts without words have fingerprint zero. Two
fingerprints are linked if at most ``RADIUS`` bits differ.

Equal fingerprints are one from the start. The others are dealt into blocks that agree on a third
of their bits, once for each third, as two differing bits leave one third alike. A block
above ``BLOCK`` members is cut again by thirds of the bits still free. As members differ, a block with
few free bits is small, so this ends, whatever the data.

Within a block, fingerprints are stored as bit planes: one word holds the same bit of 64 of them.
The differences to a fingerprint are counted for all 64 at once by carry-save adders, and a word is
abandoned once all its counts exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import connected_components
from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import chunked, text_buffer
from touchcredit.operators.workers import ship_library

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
BLOCK = 4096
BUCKET_ROWS = 50_000
_AT_ONCE = 1 << 16
_TO_PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes) -> bytes:
    """The fingerprint of a text in UTF-8, highest bit first."""
    text = text.translate(_TO_PLAIN)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    text = text.strip(b" ")
    if not text:
        return bytes(8)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    size = min(SHINGLE_WORDS, len(spaces) + 1)
    starts = np.append(0, spaces + 1)[: len(spaces) + 2 - size]
    ends = np.append(spaces, len(text))[size - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        places = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = b"".join([xxhash.xxh64_digest(text[s:e], SEED) for s, e in places])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * counts > len(starts)).tobytes()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        data, offsets = text_buffer(batch.column("text"))
        found = b"".join([fingerprint(data[s:e].tobytes()) for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
        found = np.frombuffer(found, ">i8").astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 to a word."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(bits) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _lanes_from(n: np.ndarray) -> np.ndarray:
    """A word with all bits from the n-th on set; n may lie outside the word."""
    n = np.clip(n, 0, 64)
    return np.where(n < 64, np.uint64(2**64 - 1) << np.minimum(n, 63).astype(np.uint64), np.uint64(0))


def close_pairs(fingerprints: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs within the radius.

    Each fingerprint is compared with those after it and before its entry in ``ends``.
    """
    planes = bit_planes(fingerprints)
    first = (np.arange(len(ends)) + 1) // 64
    words = np.maximum((ends + 63) // 64 - first, 0)
    before = np.cumsum(words) - words
    found = []
    for at in range(0, int(words.sum()), _AT_ONCE):
        turn = np.arange(at, min(at + _AT_ONCE, int(words.sum())))
        query = np.searchsorted(before, turn, "right") - 1
        word = first[query] + turn - before[query]
        lanes = _lanes_from(query + 1 - 64 * word) & ~_lanes_from(ends[query] - 64 * word)
        own = fingerprints[query]
        one, two, more = np.zeros((3, len(turn)), np.uint64)
        for b in range(64):
            differs = planes[b][word] ^ -(own >> np.uint64(b) & np.uint64(1))
            carry = one & differs
            one ^= differs
            more |= two & carry
            two ^= carry
            if b % 4 == 3:
                near = lanes & ~(more | one & two)
                alive = np.flatnonzero(near)
                if len(alive) < 0.8 * len(near) or b == 63:
                    query, word, lanes, own, one, two, more = (x[alive] for x in (query, word, near, own, one, two, more))
        bits = np.unpackbits(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(bits)
        found.append((query[row], 64 * word[row] + lane))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _links(table: pa.Table) -> pa.Table:
    """One link for each fingerprint that is near another of its block, to the least entry it reaches there."""
    block = np.stack([table.column(c).to_numpy() for c in ("shared", "agreed")])
    prints = table.column("fingerprint").to_numpy()
    order = np.lexsort(block)
    block, prints = block[:, order], prints[order]
    last = np.append((block[:, 1:] != block[:, :-1]).any(axis=0), True)
    ends = np.flatnonzero(last)[np.cumsum(last) - last] + 1
    a, b = close_pairs(prints.view(np.uint64), ends)
    least = np.arange(len(prints))
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        np.minimum.at(lower, b, least[a])
        lower = lower[lower]
        if (lower == least).all():
            break
        least = lower
    linked = np.flatnonzero(least != np.arange(len(prints)))
    return pa.table({"a": prints[least[linked]], "b": prints[linked]})


def _thirds(agreed: int) -> list[int]:
    """``agreed`` with each third of the bits it lacks added, as signed numbers."""
    free = [b for b in range(64) if not agreed >> b & 1]
    parts = [free[i * len(free) // (RADIUS + 1) : (i + 1) * len(free) // (RADIUS + 1)] for i in range(RADIUS + 1)]
    masks = [agreed % 2**64 | sum(1 << b for b in part) for part in parts]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values within the radius, directly or through others."""
    spark = fingerprints.sparkSession
    masks = [0]
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("agreed"))
    blocks = None
    while masks:
        parts = spark.createDataFrame([(m, t) for m in masks for t in _thirds(m)], "agreed bigint, next bigint")
        members = members.join(F.broadcast(parts), "agreed").select("fingerprint", F.col("next").alias("agreed"))
        if masks != [0]:
            # Bits agreed in another order can make the same mask, so a member may come twice.
            members = members.distinct()
        members = members.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("agreed")))
        sizes = members.groupBy("agreed", "shared").agg(F.count("*").alias("size")).where("size > 1")
        members = staged(members.join(sizes, ["agreed", "shared"]), "fingerprint-blocks")
        small = members.where(F.col("size") <= BLOCK).select("fingerprint", "agreed", "shared")
        blocks = small if blocks is None else blocks.unionByName(small)
        members = members.where(F.col("size") > BLOCK).select("fingerprint", "agreed")
        masks = [r.agreed for r in members.select("agreed").distinct().collect()]
    buckets = blocks.count() // BUCKET_ROWS + 1
    dealt = blocks.withColumn("bucket", F.pmod(F.xxhash64("agreed", "shared"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInArrow(_links, "a bigint, b bigint")


def fingerprint_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the least key reachable over links, of every row.

    Null text counts as empty, and texts without words are linked with each other. Repeated
    rows stay. Rows with a null key get the least key of their group, if any has one. Further columns are ignored.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    prints = staged(rows.mapInArrow(_fingerprints, f"doc_id {kind}, fingerprint bigint"), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(distinct))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = staged(rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = staged(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(ids, "fingerprint").select(F.col("doc_id").alias(key), digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return fingerprint_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

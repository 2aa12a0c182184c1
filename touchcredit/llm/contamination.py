"""Benchmark passages in training documents, found by edit distance.

Every word of a document starts a window. A random walk turns window and item into
sequences whose Hamming distance stays close to their edit distance: each step writes the
current word, and a random bit of the word and the step decides whether to move on, so after
an edit both walks soon fall into step again. Some positions of the written sequence are
sampled and hashed together; an equal hash makes a candidate. Several walks and samples bring
the share of missed passages with one word in ten changed to about one in fifty. Items longer
than a walk are hashed in several stretches that cover them whole, so a passage is found by
whichever part of it was left alone.

Candidates are confirmed exactly: the least edit distance between the item and any part of the
text around the window may be at most ``MAX_DISTANCE`` of the item's length. Case and the kind
and amount of white space do not count.

The benchmark is taken in blocks of about ``BLOCK_ITEMS`` items, each sent to all tasks, so it
may be of any size. Items with fewer than ``MIN_ITEM_WORDS`` words identify nothing and are
skipped, as are null items. Null and empty texts hold no passages. Repeated rows and items
each give their own result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.wordblocks import Words, chunked, run_bounds, text_buffer, words_of
from touchcredit.operators.workers import ship_library

MAX_DISTANCE = 0.2
MIN_ITEM_WORDS = 4
BLOCK_ITEMS = 20_000
# Windows hashed at once; their arrays fit a core's cache.
BLOCK_STARTS = 16_384
WALKS = 3
SAMPLES = 4
SAMPLED_WORDS = 4
# The stretches of an item have the greatest of these sizes, in words, that it reaches.
SIZES = (4, 8, 16)


def _plan() -> tuple[np.ndarray, list[list[list[tuple[int, int]]]]]:
    """The bit multipliers of each walk and step, and which (size, sample) hashes each step feeds."""
    draw = np.random.default_rng(20240229)
    steps = 2 * SIZES[-1]
    bits = draw.integers(1, 1 << 63, (WALKS, steps), dtype=np.uint64) | np.uint64(1)
    feeds: list = [[[] for _ in range(steps)] for _ in range(WALKS)]
    for walk in range(WALKS):
        for size in range(len(SIZES)):
            for sample in range(SAMPLES):
                for step in draw.choice(2 * SIZES[size], SAMPLED_WORDS, replace=False):
                    feeds[walk][step].append((size, sample))
    return bits, feeds


_BITS, _FEEDS = _plan()


class Walks:
    """The words of a chunk laid out for random walks: behind every text stands room for a whole walk."""

    def __init__(self, words: Words, sizes: set[int]):
        self.sizes = sizes
        self.steps = 2 * SIZES[max(sizes)]
        self.place = np.arange(len(words.hash)) + words.doc * self.steps
        self.line = np.zeros(len(words.hash) + (int(words.doc[-1]) + 1) * self.steps + 1, np.uint64)
        self.line[self.place] = words.hash

    def hashes(self, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each size in use, walk and sample: the size and the hash of the window at every start."""
        for walk in range(WALKS):
            at = self.place[starts]
            hashes = {(size, k): np.full(len(starts), walk * SAMPLES + k + 1, np.uint64) for size in self.sizes for k in range(SAMPLES)}
            for step in range(self.steps):
                word = self.line[at]
                for feed in _FEEDS[walk][step]:
                    if feed in hashes:
                        hashes[feed] ^= word
                        hashes[feed] *= np.uint64(0x9FB21C651E98DF25)
                word *= _BITS[walk, step]
                at -= word.view(np.int64) >> 63  # the highest bit: one word on, or none
            for (size, _), value in hashes.items():
                yield size, value


def least_distance(item: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    If ``anchored``, only parts that begin with the text count. A column of the distance table is
    kept as bits of whole numbers (Myers 1999), so each character of the text takes a few operations.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | anchored, less << 1
        same |= down
        up, down = full & (less | ~(same | more)), full & more & same
        if distance < best[0]:
            best = (distance, end)
    return best


def _plain(text: np.ndarray) -> str:
    """The text in lower case with single spaces."""
    return re.sub(r"[ \t-\r]+", " ", text.tobytes().decode("utf-8", "replace")).lower()


def _stretches(n_words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Item and first word of the stretches that cover each item; the last one ends with the item."""
    pairs = [(item, at) for item, (n, k) in enumerate(zip(n_words.tolist(), size.tolist())) for at in sorted({*range(0, n - SIZES[k], SIZES[k]), n - SIZES[k]})]
    item, at = np.array(pairs, np.int64).reshape(-1, 2).T
    return item, at


def _searching(items: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Key, item, start (in characters) and distance of the passages in each text."""
    data, offsets = text_buffer(pa.array(items, pa.string()))
    words = words_of(data, offsets)
    first = np.searchsorted(words.doc, np.arange(len(items) + 1))
    size = np.searchsorted(SIZES, np.diff(first), "right") - 1
    plain = [_plain(data[words.start[a] : words.end[b - 1]]) for a, b in zip(first, first[1:])]
    allowed = [int(MAX_DISTANCE * len(p)) for p in plain]
    item_of, at = _stretches(np.diff(first), size)
    places = _places(words, data)
    before = places[first[item_of] + at] - places[first[item_of]]
    sizes = set(size.tolist())
    tables = []
    for k, hashes in Walks(words, sizes).hashes(first[item_of] + at):
        own = np.flatnonzero(size[item_of] == k)
        own = own[np.argsort(hashes[own])]
        bits = (64 * len(own)).bit_length() + 1
        shift, seen = np.uint64(64 - bits), np.zeros(1 << bits, bool)
        seen[(hashes[own] >> shift).view(np.int64)] = True
        tables.append((hashes[own], own, shift, seen))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            data, offsets = text_buffer(batch.column("text"))
            words = words_of(data, offsets)
            if not len(words.hash):
                continue
            walks = Walks(words, sizes)
            found = set()
            for block in range(0, len(words.hash), BLOCK_STARTS):
                starts = np.arange(block, min(block + BLOCK_STARTS, len(words.hash)))
                for (keys, own, shift, seen), (_, hashes) in zip(tables, walks.hashes(starts)):
                    at = np.flatnonzero(seen[(hashes >> shift).view(np.int64)])
                    first, last = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
                    for k in np.flatnonzero(first < last):
                        found.update((block + int(at[k]), int(stretch)) for stretch in own[first[k] : last[k]])
            places, bounds = _places(words, data), run_bounds(words.doc, batch.num_rows)
            regions: dict[tuple[int, int], list[list[int]]] = {}
            for word, stretch in sorted(found, key=lambda x: places[x[0]] - before[x[1]]):
                doc, item = int(words.doc[word]), int(item_of[stretch])
                start = places[word] - before[stretch]
                # An edit moves the passage by one character at most.
                a = max(int(np.searchsorted(places, start - allowed[item], "right")) - 1, int(bounds[doc]))
                b = min(int(np.searchsorted(places, start + len(plain[item]) + allowed[item])), int(bounds[doc + 1]))
                known = regions.setdefault((doc, item), [])
                if known and a < known[-1][1]:
                    known[-1][1] = max(b, known[-1][1])
                else:
                    known.append([a, b])
            letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            rows = []
            for (doc, item), known in regions.items():
                for a, b in known:
                    text, passage = _plain(data[words.start[a] : words.end[b - 1]]), plain[item]
                    start, distance = text.find(passage), 0
                    if start < 0:
                        distance, end = least_distance(passage, text)
                        if distance > allowed[item]:
                            continue
                        start = end - least_distance(passage[::-1], text[:end][::-1], anchored=True)[1]
                    word = int(np.searchsorted(places, places[a] + start, "right")) - 1
                    start += int(places[a] - places[word] + letters[words.start[word]] - letters[offsets[doc]])
                    rows.append((doc, item, start, distance))
            columns = list(zip(*rows)) or [()] * 4
            docs, *columns = (pa.array(c, pa.int64()) for c in columns)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(docs), *columns], ["key", "item", "start", "distance"])

    return searched


def _places(words: Words, data: np.ndarray) -> np.ndarray:
    """Where each word starts, in characters, when one space stands between words."""
    letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return np.concatenate([[0], np.cumsum(letters[words.end] - letters[words.start] + 1)])[:-1]


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and item found in it: ``key``, ``item_key``, ``start`` (in characters) and ``distance`` of the closest passage."""
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text"))
    items = items.where(F.size(F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), r"\s+")) >= MIN_ITEM_WORDS)
    kinds = (rows.schema["key"].dataType.simpleString(), items.schema["id"].dataType)
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = None
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1))) == block).collect()
        table = spark.createDataFrame([(k, r["id"]) for k, r in enumerate(part)], f"item bigint, id {kinds[1].simpleString()}")
        schema = f"key {kinds[0]}, item bigint, start bigint, distance bigint"
        if part:
            near = rows.mapInArrow(_searching([r["text"] for r in part]), schema)
        else:
            near = spark.createDataFrame([], schema)
        near = near.join(F.broadcast(table), "item").select("key", "id", "start", F.col("distance").cast("int").alias("distance"))
        found = near if found is None else found.unionByName(near)
    best = found.groupBy("key", "id").agg(F.min(F.struct("distance", "start")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("id").alias(item_key), "best.start", "best.distance")


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return benchmark_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

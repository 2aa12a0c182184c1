"""Text likelihoods under a hierarchical Pitman-Yor language model.

Each word is a context with a restaurant of its own: the words that follow it are customers,
seated at tables by the Chinese restaurant process. Every table sends one customer to the
parent that all contexts share, whose own tables draw from an even spread over the vocabulary.
So a context predicts from its own counts as far as they go, and from its parent beyond.

Gibbs sampling draws the number of tables of each word in each context given the rest: the
totals of the restaurants and the parent's distribution of the sweep before. Draws are then
independent of each other, so one pass over the data, in any number of tasks, makes a sweep.
They are seeded by sweep and block, so a task that runs again seats alike. Probabilities are
averaged over the sweeps after the first ``BURN_IN``.

How the work is spread: the vocabulary is cut into slices, and the word pairs into blocks, one
per slice of words and slice of contexts. So neither a frequent word nor a frequent context
fills a task. A block holds its pairs' counts and the documents they stand in; the totals of
restaurants and dishes are kept per slice and joined to the blocks in each sweep. There are
more slices the more tokens there are, which keeps the blocks about as large.

All word pairs with their documents outweigh the texts, so they are kept small: frequent words go
by their rank instead of their hash, documents by a number, and arrays are compressed. Shuffle
files go as soon as their job has written its result.

Words are lower-cased runs without white space; each text ends with one more token. Null text
is an empty text. Nothing learned leaves every token at the even spread. Rows with equal ids
and texts share their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import chunked, found_at, packed, summed, text_buffer, unpacked, words_of
from touchcredit.operators.workers import ship_library

DISCOUNT = 0.8
STRENGTH = 10.0
SWEEPS = 3
BURN_IN = 1
LEAST_SLICES = 16
BLOCK_TOKENS = 2_000_000
# Text is taken in pieces of so many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 20
# A word goes by its rank if at least one in so many tokens is that word, so there are no more ranks than this.
RANKED = 4_000_000
# Up to so many words, the slices are sent to all tasks; beyond, they are joined by a shuffle.
SENT_WORDS = 8_000_000
# A task adds up so many sums of documents before it passes them on.
HELD_SUMS = 1_000_000
END = np.uint64(1)
# A document's number is made of its task, its chunk of text there and its place in the chunk; a shelf is 16 chunks.
_TASK_BITS, _CHUNK_BITS, _SHELF_BITS = 44, 22, 26

_BLOCK = "block bigint, word_slice bigint, context_slice bigint, names binary, befores binary, words binary, contexts binary, counts binary, sizes binary, docs binary, times binary"
_SLICE = "slice bigint, names binary, counts binary, tables array<binary>, own array<binary>, parent_customers double, parent_tables double"
_PICKED = "block bigint, places binary, counts binary, seats array<binary>"
_SUMS = ("score", "base", "unknown")
_POSTING = np.dtype([("word", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("times", "<u4"), ("learn", "u1")])
_LISTED = np.dtype([("doc", "<i8"), ("key", "<i8"), ("tokens", "<u4")])


@dataclass(frozen=True)
class Parent:
    """Customers and tables of the restaurant that all contexts share."""

    customers: float
    tables: float

    def chance(self, own: np.ndarray, even: float) -> np.ndarray:
        """Probability of words with so many customers ``own``, less the discount of their tables."""
        return (own + (STRENGTH + DISCOUNT * self.tables) * even) / (STRENGTH + self.customers)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word and word before of every token; each text starts after, and closes with, ``END``."""
    words = words_of(*text_buffer(texts))
    n = len(texts)
    each = np.bincount(words.doc, minlength=n)
    word = np.full(len(words.hash) + n, END, np.uint64)
    word[np.arange(len(words.hash)) + words.doc] = words.hash
    doc = np.repeat(np.arange(n), each + 1)
    return doc, word, np.concatenate([[END], word[:-1]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in training texts; 0 for words of other texts only."""
    for batch in chunked(batches, size=PIECE_BYTES):
        doc, word, _ = _tokens(batch.column("text"))
        learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)[doc]
        (word,), n = summed([word], learn.astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _slice_of(word: np.ndarray, slices: int) -> np.ndarray:
    return (word >> np.uint64(32)).astype(np.int64) % slices


def _opened(rows: pa.Table) -> pa.Table:
    """One slice of the vocabulary, with a guess of its tables."""
    word, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(word)
    n = n[order].astype("<f4")
    row = {"slice": rows["slice"][0].as_py(), "names": packed(word[order]), "counts": packed(n), "tables": [packed((0.2 * n).astype("<f4"))], "own": [packed(n)]}
    return pa.Table.from_pylist([row | {"parent_customers": 0.0, "parent_tables": 0.0}], _SLICE_ARROW)


_SLICE_ARROW = pa.schema(
    [("slice", pa.int64()), ("names", pa.binary()), ("counts", pa.binary()), ("tables", pa.list_(pa.binary())), ("own", pa.list_(pa.binary())), ("parent_customers", pa.float64()), ("parent_tables", pa.float64())]
)


def _coded(words: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the words in ``ranked``, which ``order`` sorts; other words as they are."""
    at = found_at(ranked[order], words)
    return np.where(at < 0, words, order[at].astype(np.uint64))


def _decoded(codes: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    return np.where(codes < len(ranked), ranked[np.minimum(codes, np.uint64(len(ranked) - 1))], codes)


def _posted(slices: int, ranked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word, context, document and number of times of all word pairs, by block.

    A row with a block below 0 lists the documents of a chunk instead, with their keys and tokens.
    """

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(ranked)
        task = TaskContext.get().partitionId() << _TASK_BITS
        for k, batch in enumerate(chunked(batches, size=PIECE_BYTES)):
            doc, word, before = _tokens(batch.column("text"))
            listed = np.zeros(batch.num_rows, _LISTED)
            listed["doc"] = task + (k << _CHUNK_BITS) + np.arange(batch.num_rows)
            listed["key"] = batch.column("row").to_numpy(zero_copy_only=False)
            listed["tokens"] = np.bincount(doc)
            block = _slice_of(word, slices) * slices + _slice_of(before, slices)
            code = _coded(word, ranked, order)
            (block, word, before, doc), times = summed([block, code, np.append(_coded(before[:1], ranked, order), code[:-1]), doc])
            postings = np.zeros(len(block), _POSTING)
            postings["word"], postings["context"], postings["doc"], postings["times"] = word, before, listed["doc"][doc], times
            postings["learn"] = ~batch.column("held_out").to_numpy(zero_copy_only=False)[doc]
            blocks, parts = _parted(block, postings)
            blocks = np.append(blocks, -1 - (listed["doc"][0] >> _SHELF_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array([*parts, packed(listed)], pa.binary())], ["block", "postings"])

    return posted


def _parted(key: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The distinct values of ``key``, which ascends, and what stands beside each."""
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], [packed(values[a:b]) for a, b in zip(first, np.append(first[1:], len(key)))]


def _gathered(slices: int, ranked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block from all its parts: its words and contexts, and the training count and documents of each pair.

    Lists of documents are passed on as ``docs``.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] < 0:
                    yield _block_row(row["block"], slices, docs=row["postings"])
                else:
                    held.setdefault(row["block"], []).append(row["postings"])
        for block in sorted(held):
            postings = np.concatenate([unpacked(x, _POSTING) for x in held.pop(block)])
            names, word = np.unique(_decoded(postings["word"], ranked), return_inverse=True)
            befores, context = np.unique(_decoded(postings["context"], ranked), return_inverse=True)
            pair = word * len(befores) + context
            order = np.lexsort([postings["doc"], pair])
            pair, postings = pair[order], postings[order]
            first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            columns = {
                "words": pair[first] // len(befores),
                "contexts": pair[first] % len(befores),
                "counts": np.add.reduceat(postings["times"] * postings["learn"].astype(np.int64), first),
                "sizes": np.diff(np.append(first, len(pair))),
                "times": postings["times"],
            }
            columns = {c: packed(x.astype("<u4")) for c, x in columns.items()}
            yield _block_row(block, slices, names=packed(names), befores=packed(befores), docs=packed(postings["doc"]), **columns)

    return gathered


def _block_row(block: int, slices: int, **columns: bytes) -> pa.RecordBatch:
    names = ["names", "befores", "words", "contexts", "counts", "sizes", "docs", "times"]
    numbers = [pa.array([x], pa.int64()) for x in (block, block // slices, block % slices)]
    return pa.RecordBatch.from_arrays([*numbers, *[pa.array([columns.get(c)], pa.binary()) for c in names]], ["block", "word_slice", "context_slice", *names])


def drawn_tables(count: np.ndarray, chance: np.ndarray, strength: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """How many tables ``count`` customers of a dish take, when a new table has the weight ``strength * chance``.

    Customers sit down one by one for the first 32, then in steps of a tenth of those seated.
    """
    tables = np.minimum(count, 1).astype(float)
    seated = tables.copy()
    open_rows = np.flatnonzero(count > 1)
    while len(open_rows):
        n, t = seated[open_rows], tables[open_rows]
        step = np.minimum(np.where(n < 32, 1, np.floor(n / 10)), count[open_rows] - n)
        new = strength[open_rows] * chance[open_rows]
        tables[open_rows] += random.binomial(step.astype(np.int64), new / (n - DISCOUNT * t + new))
        seated[open_rows] += step
        open_rows = open_rows[seated[open_rows] < count[open_rows]]
    return tables


def _picked(known: dict, names: bytes, states: str) -> dict:
    """What a slice knows of some of its words, and their places in it; ``states`` names the figures to pick."""
    at = found_at(unpacked(known["names"], np.uint64), unpacked(names, np.uint64))
    seats = [packed(unpacked(x, "<f4")[at]) for x in known[states]]
    return {"places": packed(at.astype("<u4")), "counts": packed(unpacked(known["counts"], "<f4")[at]), "seats": seats}


# The two slices of a block: the column with its words there, and the figures that it needs of them.
_SIDES = (("word", "names", "own"), ("context", "befores", "tables"))


def _known(row: dict, side: str, names: str, states: str) -> dict:
    known = row[f"{side}_known"]
    return known if "places" in known else _picked(known, row[names], states)


class Block:
    """The word pairs of a block, with what its two slices know of their words and contexts."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.word, self.context, self.count = (unpacked(row[c], "<u4").astype(np.int64) for c in ("words", "contexts", "counts"))
        word, context = (_known(row, *side) for side in _SIDES)
        self.word_at, self.context_at = (unpacked(x["places"], "<u4") for x in (word, context))
        self.total, self.customers = (unpacked(x["counts"], "<f4").astype(float) for x in (word, context))
        self._own = [unpacked(x, "<f4").astype(float) for x in word["seats"]]
        self._tables = [unpacked(x, "<f4").astype(float) for x in context["seats"]]

    def _lower(self, k: int, parent: Parent, even: float) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair in state ``k``: the parent's probability of the word, and its weight in the context."""
        return parent.chance(self._own[k], even)[self.word], (STRENGTH + DISCOUNT * self._tables[k])[self.context]

    def seated(self, sweep: int, k: int, parent: Parent, even: float) -> np.ndarray:
        """Tables of each pair, drawn in ``sweep`` given state ``k``."""
        return drawn_tables(self.count, *self._lower(k, parent, even), np.random.default_rng([sweep, self.number]))

    def predicted(self, tables: np.ndarray, k: int, parent: Parent, even: float) -> np.ndarray:
        """Probability of each pair's word after its context, in state ``k``."""
        chance, weight = self._lower(k, parent, even)
        return (self.count - DISCOUNT * tables + weight * chance) / (STRENGTH + self.customers[self.context])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _sweeping(sweep: int, parent: Parent, even: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's tables, summed by word and by context, for the slices of both."""

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            tables = block.seated(sweep, 0, parent, even)
            sides = [(block.word_at, block.word), (block.context_at, block.context)]
            columns = [[packed(at) for at, _ in sides], [packed(np.bincount(x, tables, len(at)).astype("<f4")) for at, x in sides]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["word_slice"], row["context_slice"]]), pa.array([True, False]), *[pa.array(x, pa.binary()) for x in columns]],
                ["slice", "as_words", "places", "tables"],
            )

    return swept


def _reseated(sweep: int, parent_tables: float, even: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A slice with the state after ``sweep``: tables of its contexts, and the parent's customers and tables of its words."""

    def reseated(slices: pa.Table, sums: pa.Table) -> pa.Table:
        (row,) = slices.to_pylist()
        tables, above = np.zeros((2, len(unpacked(row["counts"], "<f4"))))
        for part in _rows(sums.to_batches()):
            (above if part["as_words"] else tables)[unpacked(part["places"], "<u4")] += unpacked(part["tables"], "<f4")
        weight = np.full(len(above), STRENGTH + DISCOUNT * parent_tables)
        top = drawn_tables(above, np.full(len(above), even), weight, np.random.default_rng([sweep, row["slice"], 1]))
        row["tables"].append(packed(tables.astype("<f4")))
        row["own"].append(packed((above - DISCOUNT * top).astype("<f4")))
        return pa.Table.from_pylist([row | {"parent_customers": above.sum(), "parent_tables": top.sum()}], _SLICE_ARROW)

    return reseated


def _scoring(parents: list[Parent], even: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's sums over its tokens in a task's blocks, by shelf: log probability, log base count, unknown words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for row in _rows(batches):
            block = Block(row)
            chance = np.zeros(len(block.word))
            for k, sweep in enumerate(range(BURN_IN, SWEEPS)):
                chance += block.predicted(block.seated(sweep, k, parents[sweep], even), k + 1, parents[sweep + 1], even)
            total = block.total[block.word]
            values = [np.log10(chance / (SWEEPS - BURN_IN)), np.log10(total + 0.5), (total == 0).astype(float)]
            size, times = (unpacked(row[c], "<u4").astype(np.int64) for c in ("sizes", "times"))
            held.append(_by_document(unpacked(row["docs"], np.int64), [np.repeat(v, size) * times for v in values]))
            if sum(len(x[0]) for x in held) > HELD_SUMS:
                yield _shelved(held)
                held = []
        if held:
            yield _shelved(held)

    return scored


def _by_document(doc: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    docs, at = np.unique(doc, return_inverse=True)
    return [docs, *[np.bincount(at, v, len(docs)) for v in values]]


def _shelved(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """The sums of several blocks added up, one row per shelf."""
    doc, *values = map(np.concatenate, zip(*held))
    columns = _by_document(doc, values)
    shelf = columns[0] >> _SHELF_BITS
    parts = [_parted(shelf, x) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(parts[0][0]), *[pa.array(x, pa.binary()) for _, x in parts]], ["shelf", "docs", *_SUMS])


def _totalled(parts: pa.Table) -> pa.Table:
    """Key, tokens and sums of every document of a shelf, from its lists of documents and the sums of all tasks."""
    rows = parts.to_pylist()
    listed = np.concatenate([unpacked(r["docs"], _LISTED) for r in rows if r["score"] is None])
    listed = listed[np.argsort(listed["doc"])]
    sums = np.zeros((len(_SUMS), len(listed)))
    for r in rows:
        if r["score"] is not None:
            at = np.searchsorted(listed["doc"], unpacked(r["docs"], np.int64))
            for total, c in zip(sums, _SUMS):
                total[at] += unpacked(r[c], np.float64)
    score, base, unknown = sums
    tokens = listed["tokens"].astype(float)
    return pa.table({"row": np.ascontiguousarray(listed["key"]), "tokens": tokens, "score": score, "base": base, "known": tokens - unknown})


def _picking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield pa.RecordBatch.from_pylist([{"block": row["block"]} | _picked(row, row["asked"], "seats")], _PICKED_ARROW)


_PICKED_ARROW = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("counts", pa.binary()), ("seats", pa.list_(pa.binary()))])


def _informed(blocks: DataFrame, slices: DataFrame, first: int, sent: bool) -> DataFrame:
    """The blocks with what the slices of their words and of their contexts know, in the states from ``first`` on.

    Slices that are too large to be sent to all tasks are asked for each block's words only.
    """
    last = lambda c: F.slice(c, first, SWEEPS + 1).alias(c)
    # Both joins take the very same table, so Spark sends it once and executors hold it once.
    whole = slices.select("slice", F.struct("names", "counts", last("own"), last("tables")).alias("known"))
    out = blocks
    for side, names, states in _SIDES:
        if sent:
            known = whole.select(F.col("slice").alias(f"{side}_slice"), F.col("known").alias(f"{side}_known"))
            out = out.join(F.broadcast(known), f"{side}_slice")
        else:
            known = slices.select(F.col("slice").alias(f"{side}_slice"), "names", "counts", last(states).alias("seats"))
            asked = blocks.select("block", f"{side}_slice", F.col(names).alias("asked")).join(known, f"{side}_slice")
            picked = asked.mapInArrow(_picking, _PICKED).select("block", F.struct("places", "counts", "seats").alias(f"{side}_known"))
            out = out.join(picked, "block")
    return out


def text_likelihoods(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (smoothed
    single-word counts) and ``score`` (the model). Perplexity is ``10 ** (-score / n_tokens)``.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), held_out.alias("held_out"), F.col(text).alias("text"))
    counts = rows.select("held_out", "text").mapInArrow(_counted, "word bigint, n bigint")
    counts = staged(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts", free_shuffle=True)
    tokens, vocabulary, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count("*")).head()
    even = 1 / (vocabulary + 1)
    n_slices = max(LEAST_SLICES, int(np.ceil(np.sqrt(tokens / BLOCK_TOKENS))))
    sliced = counts.withColumn("slice", F.shiftrightunsigned("word", 32) % n_slices)
    slices = staged(sliced.groupBy("slice").applyInArrow(_opened, _SLICE), "vocabulary", free_shuffle=True)

    frequent = counts.where((F.col("n") > 0) & (F.col("n") * RANKED >= tokens) & (F.col("word") != int(END))).toArrow()
    order = np.argsort(-frequent["n"].to_numpy(), kind="stable")
    ranked = np.append(END, frequent["word"].to_numpy().view(np.uint64)[order])
    postings = rows.select("row", "held_out", "text").mapInArrow(_posted(n_slices, ranked), "block bigint, postings binary").repartition("block")
    gathered = staged(postings.mapInArrow(_gathered(n_slices, ranked), _BLOCK), "word-pairs", free_shuffle=True)
    blocks = gathered.where("block >= 0")

    parents = [Parent(float(tokens), 0.0)]
    parent_tables = float(vocabulary)
    for sweep in range(SWEEPS):
        known = _informed(blocks.drop("sizes", "docs", "times"), slices, -1, words <= SENT_WORDS)
        sums = known.mapInArrow(_sweeping(sweep, parents[-1], even), "slice bigint, as_words boolean, places binary, tables binary")
        seated = slices.groupBy("slice").cogroup(sums.groupBy("slice")).applyInArrow(_reseated(sweep, parent_tables, even), _SLICE)
        slices = staged(seated, "vocabulary", free_shuffle=True)
        customers, parent_tables = slices.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in ("parent_customers", "parent_tables")]).head()
        parents.append(Parent(customers, parent_tables))

    known = _informed(blocks, slices, BURN_IN + 1, words <= SENT_WORDS)
    sums = known.mapInArrow(_scoring(parents, even), "shelf bigint, docs binary, score binary, base binary, unknown binary")
    lists = gathered.where("block < 0").select((-1 - F.col("block")).alias("shelf"), "docs")
    sums = sums.unionByName(lists, allowMissingColumns=True).groupBy("shelf")
    sums = sums.applyInArrow(_totalled, "row bigint, tokens double, score double, base double, known double")
    sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("tokens", "score", "base", "known")])
    keys = rows.select("key", "row", "held_out")
    both = keys.join(keys.groupBy("row").agg(F.count("*").alias("copies")), "row").join(sums, "row")
    total = lambda c: F.col(c) / F.col("copies")
    norm = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    return both.select(
        F.col("key").alias(key),
        "held_out",
        F.round(total("tokens")).cast("long").alias("n_tokens"),
        F.round(total("known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total("base") - total("tokens") * norm).alias("base_score"),
        total("score").alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return text_likelihoods(documents, held_out)

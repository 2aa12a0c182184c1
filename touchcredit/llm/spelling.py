"""Grouping spelling variants of words with the spelling they most likely stand for.

Words are runs of letters (A to Z and U+00C0 to U+00FF), A to Z in lower case, with at least ``MIN_LETTERS``
letters and ``MIN_COUNT`` occurrences. Two words are near if one inserted, deleted or replaced letter turns one
into the other. A word's form is its near word with the most occurrences (ties: the first in code-point order) if
that has at least ``DOMINANCE`` times as many; following forms leads to its root.

All words one edit away are generated, as hashes only, and looked up in Bloom filters of the
vocabulary: one filter for each word length, made of 64-bit blocks so that a lookup reads one number. Only
hits are shuffled, to a join with the vocabulary that removes the false ones. Of two near words, the longer
one generates the shorter, and of two equally long ones that with the greater letter the other.

A filter takes two bytes per word. The filters broadcast at once hold ``FILTER_WORDS`` words; a
larger vocabulary is cut by hash and looked up part by part.

Null and empty texts have no words. Repeated documents count again. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import mixed
from touchcredit.operators.workers import ship_library

MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10
FILTER_WORDS = 4_000_000
WORDS_PER_BLOCK = 4

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_CELLS = 1 << 18


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts."""
    runs = documents.select(F.explode(F.split(F.col(text), NO_LETTERS, -1)).alias("run")).where(F.char_length("run") >= MIN_LETTERS)
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the words of each length, in portions, and their letters as a matrix."""
    letters = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in letters])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), max(1, _CELLS // length)):
            part = rows[at : at + max(1, _CELLS // length)]
            yield part, np.frombuffer(b"".join([letters[i] for i in part]), np.uint8).reshape(-1, length)


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each position, and the sums of weighted letters up to it."""
    weights = np.full(letters.shape[1], _STEP, np.uint64)
    weights = np.multiply.accumulate(weights)
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(_VALUES[letters] * weights, axis=1, out=sums[:, 1:])
    return weights, sums


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    keys = np.zeros(len(words), np.uint64)
    for rows, letters in _by_length(words):
        keys[rows] = mixed(_sums(letters)[1][:, -1])
    return keys


def edit_keys(letters: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the words made by deleting a letter or replacing it by a lesser one.

    ``letters`` holds words of equal length. Yields the new letter (empty for deletions), and the
    row, changed place and hash of each made word.
    """
    weights, sums = _sums(letters)
    total = sums[:, -1:]
    # Deleting any of several equal letters in a row makes the same word.
    row, place = np.nonzero(np.diff(letters, axis=1, prepend=np.uint8(0)))
    yield "", row, place, mixed(sums[row, place] + (total[row, 0] - sums[row, place + 1]) * _STEP_BACK)
    for letter in LETTERS[LETTERS < letters.max()]:
        row, place = np.nonzero(letters > letter)
        changed = (_VALUES[letter] - _VALUES[letters[row, place]]) * weights[place]
        yield chr(letter), row, place, mixed(total[row, 0] + changed)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("key", pa.array(word_keys(batch.column("word")).view(np.int64)))


def _prober(filters, part: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map function giving each word's key with its edits that the filters hold: their key, place and letter."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_of = filters.value
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            for rows, letters in _by_length(batch.column("word")):
                for letter, row, place, edits in edit_keys(letters):
                    blocks = blocks_of.get(letters.shape[1] - (not letter))
                    if blocks is None:
                        continue
                    if parts > 1:
                        here = edits % np.uint64(parts) == part
                        row, place, edits = row[here], place[here], edits[here]
                    bits = np.zeros(len(edits), np.uint64)
                    for k in range(4):
                        bits |= np.uint64(1) << (edits >> np.uint64(6 * k) & np.uint64(63))
                    hit = blocks[(edits >> np.uint64(24)) % np.uint64(len(blocks))] & bits == bits
                    if hit.any():
                        found = [keys[rows[row[hit]]].view(np.int64), edits[hit].view(np.int64), place[hit]]
                        found = [*map(pa.array, found), pa.array([letter] * int(hit.sum()))]
                        yield pa.RecordBatch.from_arrays(found, ["key", "edit", "place", "letter"])

    return hits


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Bloom filters of ``words`` (``key``, ``length``) by word length."""
    sizes = {r.length: r.n // WORDS_PER_BLOCK + 1 for r in words.groupBy("length").agg(F.count("*").alias("n")).collect()}
    blocks_of = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    counts = words.sparkSession.createDataFrame(list(sizes.items()) or [(0, 1)], "length int, blocks bigint")
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {6 * k}) & 63 as int))" for k in range(4))
    block = F.shiftrightunsigned("key", 24) % F.col("blocks")
    made = words.join(F.broadcast(counts), "length").groupBy("length", block.alias("block")).agg(F.bit_or(F.expr(bits)).alias("bits"))
    made = made.toArrow()
    length, block, bits = (made.column(c).to_numpy() for c in ("length", "block", "bits"))
    for each, blocks in blocks_of.items():
        blocks[block[length == each]] = bits[length == each].view(np.uint64)
    return blocks_of


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of near words, once each. ``words`` has ``word``, ``key`` and ``length``."""
    spark = words.sparkSession
    parts = words.count() // FILTER_WORDS + 1
    hits = None
    for part in range(parts):
        # The key as an unsigned number, modulo the parts.
        share = F.pmod(F.shiftrightunsigned("key", 1) % parts * 2 + F.col("key").bitwiseAND(F.lit(1)), F.lit(parts))
        filters = spark.sparkContext.broadcast(_filters(words.where(share == part).select("key", "length")))
        schema = "key bigint, edit bigint, place bigint, letter string"
        found = staged(words.select("word", "key").mapInArrow(_prober(filters, part, parts), schema), "possible-edits")
        filters.unpersist()
        hits = found if hits is None else hits.unionByName(found)
    named = words.select("key", "word")
    pairs = hits.join(named.toDF("edit", "b"), "edit").join(named.toDF("key", "a"), "key")
    place = F.col("place").cast("int")
    made = F.concat(F.substring("a", F.lit(1), place), "letter", F.substring("a", place + 2, F.char_length("a")))
    return pairs.where(made == F.col("b")).select("a", "b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that following ``form`` leads to. Each step doubles the distance covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if roots.where("further is not null").isEmpty():
            return roots.drop("further")
        roots = roots.drop("further")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n`` (occurrences of the form) of every word."""
    ship_library(documents.sparkSession)
    words = word_counts(documents, text).mapInArrow(_keyed, "word string, n bigint, key bigint")
    words = staged(words.withColumn("length", F.char_length("word")), "vocabulary")
    pairs = staged(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.join(words.select(F.col("word").alias("b"), (-F.col("n")).alias("rank")), "b")
    near = counted.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "b")).alias("best"))
    near = words.select("word", "n").join(near.withColumnRenamed("a", "word"), "word", "left")
    strong = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = near.select(
        "word", F.when(strong, F.col("best.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(strong, -F.col("best.rank")).alias("form_n"),
    )
    found = staged(found, "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

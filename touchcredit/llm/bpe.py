"""Byte-pair encoding of whole texts, exactly as the tokenizers library encodes them.

Long texts are encoded as trees: the text is cut into leaves at arbitrary places, all leaves
of a batch are encoded together, and neighbours are joined pairwise. At a join a window
around the cut is encoded again and grown until its first ids equal those of the left side
and its last ids equal those of the right side; then left, window and right fit together.
An encoding is valid when each two neighbouring ids are, so agreement at both ends proves the
whole. In the worst case the window grows to the full text.

Leaves are encoded by distinct piece. A text always splits where white space follows
another character, so pieces cut there are encoded once per task, whatever their number.

Null text counts as empty and has no ids. Special tokens written in a text become their
own id, as in the library. Rows keep their order within a task; ids may repeat or be null.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.wordblocks import chunked, found_at, range_hashes, text_buffer
from touchcredit.operators.workers import ship_library

TOKENIZER_FILE = "byte_bpe_50k.json"
LEAF_BYTES = 8192
FIRST_WINDOW = 32
CACHED_PIECES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's JSON, from ``folder`` or else the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def flat_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 for itself, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes and decodes many texts at once; keeps the ids of pieces it has seen."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        letters = _byte_letters()
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            spelled[k] = token.encode() if token in special else bytes(letters[c] for c in token)
        self.length = np.array([len(t) for t in spelled], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(0, np.uint64)  # ascending, as are the places and numbers of their ids
        self.firsts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.kept = np.zeros(1 << 20, np.uint32)
        self.filled = 0

    # -- pieces ----------------------------------------------------------
    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: at every text, and where ASCII white space follows a character that is none.

        White space beyond ASCII ends in certain bytes after certain first bytes; no cut is made behind
        any character that starts like it.
        """
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = ~_SPACE[data[:-1]] & _SPACE[data[1:]]
        starts[2:-1] &= data[:-2] != 0xC2
        starts[3:-1] &= ~np.isin(data[:-3], (0xE1, 0xE2, 0xE3))
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(starts[:-1])

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, names: np.ndarray) -> None:
        """Encode the pieces and keep their ids under their names, which ascend."""
        length, last = end - start, data[end - 1]
        joins = _SPACE[data[start]] & (last > 32) & (last < 127)
        joined, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        groups = [joined[i : i + 2000] for i in range(0, len(joined), 2000)]
        raw = [data[flat_ranges(start[group], length[group])].tobytes() for group in groups]
        raw += [data[a:b].tobytes() for a, b in zip(start[alone].tolist(), end[alone].tolist())]
        encoded = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in raw], add_special_tokens=False)
        parts = [e.ids for e in encoded]
        sizes = np.array([len(x) for x in parts])
        ids = np.fromiter(chain.from_iterable(parts), np.uint32, int(sizes.sum()))
        before = np.cumsum(sizes) - sizes
        firsts, counts = np.zeros((2, len(start)), np.int64)
        for group, at, size in zip(groups, before, sizes):
            ends = np.cumsum(self.length[ids[at : at + size]])
            bounds = np.concatenate([[0], np.searchsorted(ends, np.cumsum(length[group])) + 1])
            firsts[group], counts[group] = at + bounds[:-1], np.diff(bounds)
        firsts[alone], counts[alone] = before[len(groups) :], sizes[len(groups) :]

        while self.filled + len(ids) > len(self.kept):
            self.kept = np.concatenate([self.kept, np.zeros_like(self.kept)])
        self.kept[self.filled : self.filled + len(ids)] = ids
        at = np.searchsorted(self.names, names)
        self.names, self.firsts, self.counts = (
            np.insert(old, at, new) for old, new in ((self.names, names), (self.firsts, self.filled + firsts), (self.counts, counts))
        )
        self.filled += len(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        start = self._cuts(data, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        end = np.append(start[1:], len(data))
        names, first, piece = np.unique(range_hashes(data, start, end, _EXACT), return_index=True, return_inverse=True)
        if len(self.names) + len(names) > CACHED_PIECES:
            self._forget()
        new = np.flatnonzero(found_at(self.names, names) < 0)
        if len(new):
            self._learn(data, start[first[new]], end[first[new]], names[new])
        at = np.searchsorted(self.names, names)[piece]
        length = self.counts[at]
        ids = self.kept[flat_ranges(self.firsts[at], length)]
        before = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(before[np.searchsorted(start, offsets)])

    # -- trees -----------------------------------------------------------
    def encode_tree(self, data: np.ndarray, offsets: np.ndarray, leaf: int = LEAF_BYTES) -> list[np.ndarray]:
        """The ids of each text; texts longer than ``leaf`` bytes are encoded in parts and joined."""
        cuts, leaves = [0], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            at = a + leaf
            while at < b:
                while at > cuts[-1] and data[at] & 0xC0 == 0x80:
                    at -= 1
                if at > cuts[-1]:
                    cuts.append(at)
                at += leaf
            cuts.append(b)
            leaves.append(len(cuts) - 1)
        ids, counts = self.encode(data, np.array(cuts))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        trees, first = [], 0
        for last in leaves:
            trees.append([(cuts[k], cuts[k + 1], parts[k]) for k in range(first, last)])
            first = last
        while any(len(tree) > 1 for tree in trees):
            joins = [(tree[k], tree[k + 1]) for tree in trees for k in range(0, len(tree) - 1, 2)]
            joined = iter(self._joined(data, joins))
            trees = [[next(joined) if k + 1 < len(tree) else tree[k] for k in range(0, len(tree), 2)] for tree in trees]
        return [tree[0][2] for tree in trees]

    def _joined(self, data: np.ndarray, joins: list) -> list:
        done: list = [None] * len(joins)
        open_joins, reach = list(range(len(joins))), FIRST_WINDOW
        while open_joins:
            places = [(*self._left_edge(data, joins[k][0], reach), *self._right_edge(data, joins[k][1], reach)) for k in open_joins]
            windows = [data[s:e] for _, s, _, e in places]
            ids, counts = self.encode(np.concatenate(windows), np.cumsum([0, *map(len, windows)]))
            again = []
            for k, (i, s, j, e), window in zip(open_joins, places, np.split(ids, np.cumsum(counts)[:-1])):
                (a, _, left), (_, b, right) = joins[k]
                if (s == a or self._agreed(window, left[i:]) >= reach // 2) and (
                    e == b or self._agreed(window[::-1], right[:j][::-1]) >= reach // 2
                ):
                    done[k] = (a, b, np.concatenate([left[:i], window, right[j:]]))
                else:
                    again.append(k)
            open_joins, reach = again, reach * 2
        return done

    def _agreed(self, x: np.ndarray, y: np.ndarray) -> int:
        """How many bytes the common first ids cover."""
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        return int(self.length[x[: differ[0] if len(differ) else n]].sum())

    def _left_edge(self, data: np.ndarray, part: tuple, reach: int) -> tuple[int, int]:
        """The last token of the part that starts a character at least ``reach`` bytes before its end."""
        start, end, ids = part
        at = end
        for i in range(len(ids) - 1, 0, -1):
            at -= int(self.length[ids[i]])
            if at <= end - reach and data[at] & 0xC0 != 0x80:
                return i, at
        return 0, start

    def _right_edge(self, data: np.ndarray, part: tuple, reach: int) -> tuple[int, int]:
        """How many tokens of the part end with a character at least ``reach`` bytes after its start."""
        start, end, ids = part
        at = start
        for j in range(len(ids) - 1):
            at += int(self.length[ids[j]])
            if at >= start + reach and data[at] & 0xC0 != 0x80:
                return j + 1, at
        return len(ids), end

    # -- texts -----------------------------------------------------------
    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        return self.bytes[flat_ranges(self.start[ids], self.length[ids])].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def worker_encoder(text: str) -> Encoder:
    """The encoder of this worker process, made once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads would only take memory
    return Encoder(text)


def _coding(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in chunked(batches):
            ids = encoder.encode_tree(*text_buffer(batch.column("text")))
            columns = [batch.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return coded


def coded_texts(documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the text they stand for, of every row.

    ``tokenizer`` is the tokenizer's JSON; see :func:`tokenizer_text`.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return rows.mapInArrow(_coding(tokenizer or tokenizer_text()), schema).withColumnRenamed("doc_id", key)


def document_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    coded = coded_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

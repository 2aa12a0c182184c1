"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Used inside Arrow map functions: Spark deals out the documents, and each batch is split
and hashed without a Python object per word. Words are runs of bytes other than space
and the controls 9 to 13; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_TABLE_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values scrambled, so that any of their bits can be used as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(-(-n // _TABLE_STEP) * _TABLE_STEP, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


class Words(NamedTuple):
    """Start and end byte, document and hash of each word of a chunk, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts (one entry more than texts). Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunked(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes of text, whole rows each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A hash of each byte range, alike for ranges of equal content wherever they stand."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every word of the texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside[1:-1] & ~inside[:-2]
    begins[firsts] = inside[firsts + 1]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = inside[lasts + 1]
    end = np.flatnonzero(ends) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, doc, range_hashes(data, start, end))


def run_bounds(doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Where each document's entries start in ``doc``, which ascends; one entry more than documents."""
    return np.searchsorted(doc, np.arange(n_docs + 1))


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Buffer, offsets and words of the texts in lower case, with everything but letters taken as space."""
    import pyarrow.compute as pc

    texts = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), r"[^\p{L}]+", " ")
    data, offsets = text_buffer(texts)
    return data, offsets, words_of(data, offsets)


def summed(keys: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the key columns, and how often each occurs or what its counts add up to."""
    if not len(keys[0]):
        return keys, np.zeros(0, np.int64)
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    each = np.ones(len(order), np.int64) if counts is None else counts[order]
    return [k[first] for k in keys], np.add.reduceat(each, first)


def found_at(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def packed(values: np.ndarray) -> bytes:
    """The array compressed, after putting the first bytes of all values together, then the second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: np.dtype | type | str) -> np.ndarray:
    """The array that was ``packed``."""
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        planes = np.frombuffer(stream.read(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()

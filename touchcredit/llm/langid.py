"""Language identification: known words first, then ever shorter character n-grams.

A word that is frequent in some language scores by its log frequency in each. Any other
word scores by its n-grams of four characters, or of three, two or one where none of the
longer ones is known. A text gets the language with the highest sum.

The model learns from a sample with at most about ``SAMPLE_ROWS`` documents per language,
and keeps words and n-grams with a share of at least ``LEAST_SHARE`` in a language. So it
holds at most 1 / ``LEAST_SHARE`` entries per language and length, however large the corpus.

Words are runs of letters in lower case. Null text, and text without letters, is ``und``
with score 0, as is every text when nothing could be learned. Rows without a language teach
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.wordblocks import Words, chunked, found_at, letter_words, range_hashes, summed
from touchcredit.operators.workers import ship_library

SAMPLE_ROWS = 3000
LEAST_SHARE = 2e-5
LONGEST_GRAM = 4
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per length (0 for whole words): sorted hashes, and their log frequency in each language."""

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]


def _grams(data: np.ndarray, words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word of every run of ``n`` characters inside the chosen words."""
    letters = np.flatnonzero(data & 0xC0 != 0x80)
    word = np.searchsorted(words.start, letters, "right") - 1
    inside = (word >= 0) & (letters < words.end[word]) if len(words.start) else np.zeros(len(letters), bool)
    letters, word = letters[inside], word[inside]
    last = np.arange(len(letters)) + n
    end = np.where(last < len(letters), letters[np.minimum(last, len(letters) - 1)], len(data)) if len(letters) else letters
    if len(letters):
        same = np.zeros(len(letters), bool)
        same[: max(len(letters) - n + 1, 0)] = word[n - 1 :] == word[: max(len(letters) - n + 1, 0)]
        pick = same & chosen[word]
        letters, word = letters[pick], word[pick]
        end = np.minimum(end[pick], words.end[word])
    return range_hashes(data, letters, end), word


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        data, _, words = letter_words(batch.column("text"))
        names = batch.column("lang").dictionary_encode()
        lang = names.indices.to_numpy(zero_copy_only=False)[words.doc]
        everything = np.ones(len(words.hash), bool)
        for n in range(LONGEST_GRAM + 1):
            hashes, word = _grams(data, words, everything, n) if n else (words.hash, np.arange(len(words.hash)))
            (langs, keys), counts = summed([lang[word], hashes])
            columns = [names.dictionary.take(pa.array(langs, pa.int32())), pa.array(np.full(len(keys), n)), pa.array(keys.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "length", "hash", "n"])


def learned_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """The model of the languages named in ``documents``."""
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    share = F.least(F.lit(1.0), SAMPLE_ROWS / F.col("rows"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    sample = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    counts = sample.select("text", "lang").mapInArrow(_counted, "lang string, length bigint, hash bigint, n bigint")
    counts = counts.groupBy("lang", "length", "hash").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    kept = counts.join(F.broadcast(totals), ["lang", "length"]).where((F.col("n") >= LEAST_SHARE * F.col("total")) & (F.col("n") > 1)).toPandas()
    languages = sorted(kept["lang"].unique())
    hashes, scores = [], []
    for n in range(LONGEST_GRAM + 1):
        part = kept[kept["length"] == n]
        names, at = np.unique(part["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        found = np.zeros((len(names), len(languages)))
        total = np.ones(len(languages))
        column = np.searchsorted(languages, part["lang"].to_numpy()) if len(part) else np.zeros(0, int)
        found[at, column] = part["n"]
        total[column] = part["total"]
        hashes.append(names)
        scores.append(np.log((found + 0.5) / (total + 0.5 * len(names))))
    return LanguageModel(languages, hashes, scores)


def language_scores(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Summed log frequencies per text and language, and the number of words per text."""
    data, _, words = letter_words(texts)
    values = np.zeros((len(words.hash), len(model.languages)))
    at = found_at(model.hashes[0], words.hash)
    values[at >= 0] = model.scores[0][at[at >= 0]]
    open_words = at < 0
    for n in range(LONGEST_GRAM, 0, -1):
        grams, word = _grams(data, words, open_words, n)
        at = found_at(model.hashes[n], grams)
        word, at = word[at >= 0], at[at >= 0]
        known = np.bincount(word, minlength=len(words.hash))
        for k in range(len(model.languages)):
            values[:, k] += np.bincount(word, model.scores[n][at, k], len(words.hash)) / np.maximum(known, 1)
        open_words &= known == 0
    totals = np.stack([np.bincount(words.doc, values[:, k], len(texts)) for k in range(len(model.languages))], 1)
    return totals, np.bincount(words.doc, minlength=len(texts))


def _naming(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            if model.languages:
                totals, n = language_scores(model, batch.column("text"))
                best = totals.argmax(1)
                ahead = (totals - totals.max(1, keepdims=True)) / np.sqrt(np.maximum(n, 1))[:, None]
                score = np.where(n > 0, 1 / np.exp(ahead).sum(1), 0.0)
                names = [model.languages[k] if words else UNKNOWN for k, words in zip(best.tolist(), n.tolist())]
            else:
                names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names, pa.string()), pa.array(score)], ["key", "lang_pred", "score"])

    return named


def identified_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1, the lead over the other languages) of every row."""
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(_naming(model), schema).withColumnRenamed("key", key)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learned_languages(documents.where(~held_out))
    return identified_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

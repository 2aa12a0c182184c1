"""Toxicity scores from two Kneser-Ney language models, one per label.

Each label has its own word and word-pair counts with absolute discounting. What the discount
frees goes to a lower order, and below single words to one distribution that both labels
share: how many different words each word follows anywhere. A rare expression thus counts for
a label only as far as that label's texts show it more often than both together suggest.

A text's score compares its log-likelihoods, divided by the root of its length, on a logistic
scale fitted on documents that were left out of the counts. A toxic text is mostly ordinary
language with some toxic expressions, so the toxic side is a mixture of both models, and
common phrases do not speak against it.

Labelled documents are sampled down to about ``SAMPLE_ROWS`` per label, which bounds the model.
Words counted once only stand for the words never seen; all others have their own counts.

An expression counts once per text, so a text that repeats itself speaks no louder. Words are
runs of letters in lower case. Null, empty and letterless texts get the score of a
text that speaks for neither side. If one label is missing, all texts get the share of toxic
rows among the labelled, or 0 without any. Equal labelled texts teach once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import Words, chunked, found_at, letter_words, mixed, run_bounds, summed
from touchcredit.operators.workers import ship_library

SAMPLE_ROWS = 20_000
LEAST_COUNT = 2
DISCOUNT = 0.75
# Further weight of the lower order, in counts, for contexts seen only a few times.
STRENGTH = 20.0
# Share of a toxic text's words that the toxic model is taken to have written.
TOXIC_PART = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios, toxic to ordinary, of words and word pairs."""

    words: np.ndarray
    word_ratio: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray


@dataclass(frozen=True)
class ToxicityScale:
    """A model that all tasks share, with the slope and base of its logistic scale."""

    model: Broadcast
    slope: float = 1.0
    base: float = 0.0


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + word)


def _before(words: Words, n_texts: int) -> np.ndarray:
    """The word before each word; 0 at the start of a text."""
    before = np.zeros(len(words.hash), np.uint64)
    before[1:] = words.hash[:-1]
    first = run_bounds(words.doc, n_texts)[:-1]
    before[first[first < len(before)]] = 0
    return before


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        _, _, words = letter_words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.doc]
        before = _before(words, batch.num_rows)
        (_, label, left, right), _ = summed([words.doc, toxic, before, words.hash])
        (label, left, right), n = summed([label, left, right])
        columns = [pa.array(label), pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["toxic", "before", "word", "n"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
        yield pa.RecordBatch.from_arrays([pa.array(_pair(left, right).view(np.int64)), batch.column("ratio")], ["key", "ratio"])


def _ratios(words: DataFrame, pairs: DataFrame) -> ToxicityModel:
    """The two models from counts: ``words`` (word, toxic, ordinary, follows; the pooled rest is word 0) and ``pairs``.

    Everything is worked out in Spark, and only the names and ratios are fetched.
    """
    labels = ("toxic", "ordinary")
    kept = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in labels}
    sums = words.agg(F.sum("follows").alias("follows"), *[F.sum(c).alias(c) for c in labels], *[F.sum(kept[c]).alias(f"kept_{c}") for c in labels]).head()

    def share(c: str) -> Column:
        freed = sums[c] - sums[f"kept_{c}"] + STRENGTH
        return (kept[c] + freed * F.col("follows") / max(sums["follows"], 1)) / (sums[c] + STRENGTH)

    known = words.select("word")
    pairs = pairs.join(known, "word", "left_semi").join(known.withColumnRenamed("word", "before"), "before", "left_semi")
    pairs = staged(pairs, "frequent-pairs")
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(*[F.sum(kept[c]).alias(f"of_{c}") for c in labels])
    words = words.join(contexts, "word", "left").fillna(0.0, [f"of_{c}" for c in labels])
    total = {c: F.greatest(F.col(c), F.col(f"of_{c}")) + STRENGTH for c in labels}
    words = words.select(
        "word", *[share(c).alias(f"share_{c}") for c in labels], *[total[c].alias(f"total_{c}") for c in labels],
        *[((total[c] - F.col(f"of_{c}")) / total[c]).alias(f"weight_{c}") for c in labels],
    )
    words = staged(words, "word-shares")
    ratio = lambda part: (F.log(part("toxic")) - F.log(part("ordinary"))).cast("float").alias("ratio")
    before = words.drop("share_toxic", "share_ordinary").withColumnRenamed("word", "before")
    pairs = pairs.join(before, "before").join(words.select("word", "share_toxic", "share_ordinary"), "word")
    pairs = pairs.select("before", "word", ratio(lambda c: kept[c] / F.col(f"total_{c}") + F.col(f"weight_{c}") * F.col(f"share_{c}")))

    found = words.select("word", ratio(lambda c: F.col(f"share_{c}")), ratio(lambda c: F.col(f"weight_{c}")).alias("backoff")).toArrow()
    names = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(names)
    single = [names[order], *(found.column(c).to_numpy()[order] for c in ("ratio", "backoff"))]
    found = pairs.mapInArrow(_keyed, "key bigint, ratio float").toArrow()
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return ToxicityModel(*single, keys[order], found.column("ratio").to_numpy()[order])


def evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Log-likelihood ratio of each text over the root of its number of different expressions."""
    _, _, words = letter_words(texts)
    if not len(words.hash) or not len(model.words):
        return np.zeros(len(texts))
    (doc, left, right), _ = summed([words.doc, _before(words, len(texts)), words.hash])
    pooled = max(int(found_at(model.words, np.zeros(1, np.uint64))[0]), 0)
    before, word = (np.where(at >= 0, at, pooled) for at in (found_at(model.words, left), found_at(model.words, right)))
    pair = found_at(model.pairs, _pair(model.words[before], model.words[word]))
    ratio = model.word_ratio[word] + model.backoff[before]
    ratio[pair >= 0] = model.pair_ratio[pair[pair >= 0]]
    ratio = np.log1p(TOXIC_PART * np.expm1(ratio))
    return np.bincount(doc, ratio, len(texts)) / np.sqrt(np.maximum(np.bincount(doc, minlength=len(texts)), 1))


def _fitted(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a weak pull to zero."""
    spread = x.std() or 1.0
    design = np.stack([x / spread, np.ones(len(x))], 1)
    weight = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weight
        weight = weight + np.linalg.solve(design.T * (p * (1 - p)) @ design + 0.01 * np.eye(2), slope)
    return float(weight[0] / spread), float(weight[1])


def learned_toxicity(documents: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityScale | float:
    """The model of the labelled rows (``toxic`` 0 or 1), or a fixed score when a label is missing."""
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return float(1 in sizes)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE_ROWS / sizes[1])).otherwise(min(1.0, SAMPLE_ROWS / sizes[0]))
    sample = staged(rows.where(draw < share * 1_000_000).dropDuplicates(["text"]), "labelled-sample")
    apart = F.pmod(F.xxhash64(F.lit("scale"), "text"), F.lit(4)) == 0

    counts = sample.where(~apart).mapInArrow(_counted, "toxic int, before bigint, word bigint, n bigint")
    sums = [F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(c) for k, c in ((1, "toxic"), (0, "ordinary"))]
    pairs = staged(counts.groupBy("before", "word").agg(*sums), "label-pairs")
    both = F.col("toxic") + F.col("ordinary")
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("follows"))
    words = words.withColumn("word", F.when(both >= LEAST_COUNT, F.col("word")).otherwise(0))
    words = words.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "follows")])
    words = staged(words, "label-words")
    if words.isEmpty():
        return sizes[1] / (sizes[0] + sizes[1])
    model = spark.sparkContext.broadcast(_ratios(words, pairs.where((both >= LEAST_COUNT) & (F.col("before") != 0))))
    known = sample.where(apart).mapInArrow(_measuring(model), "toxic int, evidence double").toPandas()
    if known["toxic"].nunique() < 2:
        return ToxicityScale(model)
    return ToxicityScale(model, *_fitted(known["evidence"].to_numpy(), known["toxic"].to_numpy(float)))


def _measuring(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(evidence(model.value, batch.column("text")))], ["toxic", "evidence"])

    return measured


def _scoring(scale: ToxicityScale) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            x = evidence(scale.model.value, batch.column("text"))
            score = 1 / (1 + np.exp(-np.clip(scale.slope * x + scale.base, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score)], ["key", "score"])

    return scored


def toxicity_scores(documents: DataFrame, model: ToxicityScale | float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more toxic) of every row."""
    if isinstance(model, float):
        return documents.select(key, F.lit(model).alias("score"))
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, score double"
    return rows.mapInArrow(_scoring(model), schema).withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learned_toxicity(documents.where(~held_out).join(labels, "doc_id"))
    scores = toxicity_scores(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Near-duplicate documents by fast similarity sketching.

A document's set holds its distinct five-word shingles. Sets are sketched by rounds of
hashed bin placement: in each round every shingle falls into one bin with a random
value, and a bin keeps the least value of the earliest round that reached it. After as
many random rounds as there are bins, one round per bin places all shingles there, so every
coordinate fills, and the share of equal coordinates concentrates around the Jaccard
similarity. Sketches agreeing on a whole band share a bucket.

Equal sets are one class from the start. Every class is first compared with the least of its
buckets' leaders, which joins groups of any size with one comparison each. In buckets that
still hold several groups, all classes are compared with the bucket's leader, and those that
are still apart with each other, unless their distances to the leader already rule a link
out (Jaccard distance obeys the triangle inequality). Links are confirmed on the full sets, and
only links leave the join.

Null text and texts without words have empty sets and link with nothing, as do rows with a
null id. Shorter texts are one shingle. Rows that share an id get that id's classes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import connected_components
from touchcredit.llm.staging import staged
from touchcredit.llm.wordblocks import chunked, mixed, run_bounds, text_buffer, words_of
from touchcredit.operators.workers import ship_library

SHINGLE_WORDS = 5
SIMILARITY = 75
# A pair at the least similarity misses every band with probability (1 - 0.75^7)^48 = 0.1 %.
BANDS = 48
BAND_ROWS = 7
BINS = BANDS * BAND_ROWS


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_buffer(texts)
    words = words_of(data, offsets)
    bounds = run_bounds(words.doc, len(texts))
    n = len(words.hash)
    hashes = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, n)):
        hashes[: n - k] = mixed(hashes[: n - k] * np.uint64(3) + words.hash[k:])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(hashes[start : end - SHINGLE_WORDS + 1])
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for h in words.hash[start:end]:
                whole = mixed(whole * np.uint64(5) + h)
            yield whole
        else:
            yield hashes[:0]


_ROUND_SEEDS = mixed(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_FILL = BINS * (np.log(BINS) + 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's sketch; the set must not be empty.

    A coordinate holds the round in its high bits and the hash value below, so the least
    entry is the least value of the earliest round. As many rounds run at once as are likely
    to fill all bins; later rounds cannot change a filled bin.
    """
    out = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < BINS and (done == 0 or (out >> np.uint64(54) == 1023).any()):
        rounds = np.arange(done, min(BINS, done + 1 + int(_FILL / len(shingles))))
        value = mixed(shingles ^ _ROUND_SEEDS[rounds, None])
        place = (value >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
        entry = value >> np.uint64(10) | rounds.astype(np.uint64)[:, None] << np.uint64(54)
        np.minimum.at(out, place.ravel().astype(np.int64), entry.ravel())
        done = int(rounds[-1]) + 1
    for k in np.flatnonzero(out >> np.uint64(54) == 1023):
        out[k] = mixed(shingles ^ _ROUND_SEEDS[BINS + k]).min() >> np.uint64(10) | np.uint64(BINS + k) << np.uint64(54)
    return out


def set_name(shingles: np.ndarray) -> bytes:
    """128 bits that name the set."""
    return b"".join(np.add.reduce(mixed(shingles ^ np.uint64(seed))).tobytes() for seed in (1, 2))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = np.arange(BANDS, dtype=np.uint64)
    for batch in chunked(batches):
        sizes, names, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            names.append(set_name(shingles) if len(shingles) else None)
            if len(shingles):
                rows = sketch(shingles).reshape(BANDS, BAND_ROWS)
                keys = turns
                for column in rows.T:
                    keys = mixed(keys * np.uint64(3) + column)
                bands.append(keys.view(np.int64))
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set", "bands"],
        )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        sets = list(shingle_sets(batch.column("text")))
        names = pa.array([set_name(s) if len(s) else None for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([names, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``shared`` and ``total``, the sizes of intersection and union."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    return both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).cast("long").alias("sizes")).select(
        "a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("total")
    )


def _still_apart(places: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``places`` (with ``bucket`` and ``set``) whose bucket holds several groups, with their group's ``root``."""
    rooted = places.join(groups.toDF("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    rooted = staged(rooted.select(*places.columns, "root"), "bucket-groups")
    several = rooted.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r <> s").select("bucket")
    return rooted.join(staged(several, "mixed-buckets"), "bucket", "left_semi").select(*places.columns, "root")


def duplicate_links(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join every pair of similar sets directly or through others."""
    sets = sketches.where("set is not null and doc_id is not null").dropDuplicates(["set"])
    members = staged(sets.select("set", "doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")), "bucket-members")
    leaders = members.groupBy("bucket").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where("leader <> last").drop("last")
    full = staged(members.join(staged(leaders, "bucket-leaders"), "bucket"), "full-buckets")

    needed = staged(full.select("doc_id").distinct(), "candidate-documents")
    texts = documents.select("doc_id", "text").join(needed, "doc_id", "left_semi").select("text")
    listed = staged(texts.mapInArrow(_listed, "set binary, shingles array<bigint>").dropDuplicates(["set"]), "shingle-sets")

    linked = F.expr(f"100 * shared >= {SIMILARITY} * total")
    closest = full.groupBy("set").agg(F.min("leader").alias("a")).where("a <> set").select("a", F.col("set").alias("b"))
    closest = staged(_confirmed(closest, listed).where(linked).select("a", "b"), "first-links")
    full = staged(_still_apart(full, connected_components(closest)), "open-buckets").drop("root")

    stars = full.where("set <> leader").select(F.col("leader").alias("a"), F.col("set").alias("b")).distinct()
    stars = staged(_confirmed(stars, listed), "leader-pairs")
    first = closest.unionByName(stars.where(linked).select("a", "b"))
    roots = staged(connected_components(first), "leader-groups")

    away = stars.select(F.col("a").alias("leader"), F.col("b").alias("set"), (1 - F.col("shared") / F.col("total")).alias("away"))
    places = full.join(away, ["leader", "set"], "left").select("bucket", "set", "n", F.coalesce("away", F.lit(0.0)).alias("away"))
    places = staged(_still_apart(places, roots), "open-places")
    limit = 1 - SIMILARITY / 100
    places = places.join(listed, "set")
    loose = places.where(F.col("away") > limit).toDF(*[f"{c}_a" for c in places.columns])
    others = places.toDF(*[f"{c}_b" for c in places.columns])
    sizes = F.col("n_a") + F.col("n_b")
    rest = loose.join(
        others,
        (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("root_a") != F.col("root_b"))
        & ((F.col("away_b") <= limit) | (F.col("set_a") < F.col("set_b")))
        & (F.col("away_b") > 0)
        & (F.abs(F.col("away_a") - F.col("away_b")) <= limit + 1e-9)
        & (100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
        & ((100 + SIMILARITY) * F.size(F.array_intersect("shingles_a", "shingles_b")) >= SIMILARITY * sizes),
    )
    return first.unionByName(rest.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (least key reachable) and ``kept`` of every row."""
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, set binary, bands array<bigint>"
    sketches = staged(rows.mapInArrow(_sketched, schema), "sketches")
    groups = connected_components(duplicate_links(rows, sketches))
    named = sketches.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    named = named.join(groups.toDF("set", "root"), "set", "left").select("set", "doc_id", F.coalesce("root", "set").alias("root"))
    named = staged(named, "distinct-sets")
    least = staged(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-ids")
    ids = staged(named.join(least, "root").select("set", "component_id"), "set-components")
    found = sketches.drop("bands").join(ids, "set", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

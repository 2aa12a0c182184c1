"""Removing lines that repeat, exactly or with one word changed, across all documents.

Two lines are near-duplicates when inserting, deleting or replacing one word turns one
into the other. A line goes when an equal line or a near-duplicate stands earlier, in
order of document id and line number; so the earliest always stays.

Near-duplicates are found through deletion neighbourhoods: every line emits a hash of
itself without each of its words. Lines one replaced word apart share such a hash at the
same position; a line with one word more has the shorter line among its variants. Equal
hashes are joined and the words compared. One changed word leaves one half of the line as it
is, so only lines that share a half with another line emit variants at all, and no pairs
within a group are formed: each line meets the earliest of its group.

Lines without a letter, such as a lone bracket, always stay, and those below ``MIN_NEAR_WORDS``
words go only if equal. Runs of white space count as one space. Null text stays null. Rows with the
same id and text count as one document; null ids come first in the order. Further columns
pass through, but for one named like the count that is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged

MIN_NEAR_WORDS = 8
# Words whose running hashes are made in one array.
PIECE = 256


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+", -1)


def _without(words: Column, i: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), i), F.slice(words, i + 2, F.size(words)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), 0)


def _xor(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _running(hashes: Column) -> Column:
    """Of each place, all hashes before it combined, and of the place after the last one, all."""
    first = F.array(F.lit(0).cast("long"))
    return F.aggregate(hashes, first, lambda so_far, x: F.array_append(so_far, F.element_at(so_far, -1).bitwiseXOR(x)))


def _before_each(hashes: Column) -> Column:
    """Of each place, all hashes before it combined. Long arrays go by pieces, since each step copies what it adds to."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / PIECE).cast("int")),
        lambda p: _running(F.slice(hashes, p * PIECE + 1, F.lit(PIECE))),
    )

    def joined(pieces: Column) -> Column:
        starts = _running(F.transform(pieces, lambda x: F.element_at(x, -1)))
        within = lambda x, start: F.transform(F.slice(x, F.lit(1), F.size(x) - 1), lambda y: y.bitwiseXOR(start))
        return F.flatten(_bound(starts, lambda s: F.transform(pieces, lambda x, p: within(x, F.get(s, p)))))

    return _bound(pieces, joined)


def line_hash(words: Column) -> Column:
    """A hash of the words and their places."""
    return _xor(F.transform(words, lambda w, i: F.xxhash64(w, i)))


def variant_hashes(words: Column) -> Column:
    """For each word, the ``line_hash`` of the line without it: words before it keep their place, those behind move up."""

    def variants(moved: Column, before: Column) -> Column:
        return _bound(_xor(moved), lambda all_moved: F.zip_with(moved, before, lambda m, b: all_moved.bitwiseXOR(m).bitwiseXOR(b)))

    moved = F.transform(words, lambda w, i: F.xxhash64(w, i - 1))
    change = F.transform(words, lambda w, i: F.xxhash64(w, i).bitwiseXOR(F.xxhash64(w, i - 1)))
    return _bound(moved, lambda m: variants(m, _bound(change, _before_each)))


def _halves(words: Column) -> Column:
    """Hashes of the line's first and last half, as seen from lines up to one word shorter or longer."""
    n = F.size(words)
    hashes = []
    for half in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        hashes.append(F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), half)))
        hashes.append(F.xxhash64(F.lit("last"), F.slice(words, n - half + 1, half)))
    return F.array_distinct(F.array(*hashes))


def _document_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    rows = documents.select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "line")
    )
    return rows.where(F.col("line").rlike(r"\p{L}")).select("doc", "body", "line_no", _words(F.col("line")).alias("words"))


def _near_duplicates(documents: DataFrame, occurrences: DataFrame, firsts: DataFrame, key: str, text: str) -> DataFrame:
    """Keys (``h1``, ``h2``) of the distinct lines that have an earlier near-duplicate."""
    halves = occurrences.select("h1", "h2", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b").select("half")
    keys = halves.join(staged(shared, "shared-halves"), "half", "left_semi").select("h1", "h2").distinct()
    ordered = firsts.join(keys, ["h1", "h2"]).select("h1", "h2", "first.*").orderBy("doc", "body", "line_no")
    lines = staged(ordered.withColumn("id", F.monotonically_increasing_id()), "candidate-lines")

    wanted = lines.groupBy("doc", "body").agg(F.collect_list(F.struct("line_no", "id")).alias("wanted"))
    bodies = documents.select(F.col(key).alias("doc_"), F.xxhash64(text).alias("body_"), F.col(text).alias("text_")).dropDuplicates(
        ["doc_", "body_"]
    )
    found = wanted.join(bodies, F.col("doc").eqNullSafe(F.col("doc_")) & (F.col("body") == F.col("body_")))
    found = found.select(F.split("text_", "\n", -1).alias("all"), F.explode("wanted").alias("w"))
    texts = staged(found.select("w.id", _words(F.get("all", F.col("w.line_no"))).alias("words")), "candidate-texts")

    variants = texts.select(
        "id",
        F.posexplode(variant_hashes(F.col("words"))).alias("at", "hash"),
    )
    variants = staged(variants, "line-variants")
    groups = variants.groupBy("hash", "at").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    groups = staged(groups.where("earliest < latest").drop("latest"), "variant-groups")
    replaced = variants.join(groups, ["hash", "at"]).where("id > earliest").select("id", "earliest", "at", "at")
    replaced = replaced.toDF("id", "earliest", "at", "other_at")
    whole = texts.select(F.col("id").alias("whole"), line_hash(F.col("words")).alias("hash"))
    longer = variants.join(whole, "hash")
    none = F.lit(None).cast("int")
    inserted = longer.select(
        F.greatest("id", "whole").alias("id"),
        F.least("id", "whole").alias("earliest"),
        F.when(F.col("id") > F.col("whole"), F.col("at")).otherwise(none).alias("at"),
        F.when(F.col("id") < F.col("whole"), F.col("at")).otherwise(none).alias("other_at"),
    )
    pairs = staged(replaced.unionByName(inserted).dropDuplicates(["id", "earliest"]), "line-pairs")
    pairs = pairs.join(texts.toDF("id", "a"), "id").join(texts.toDF("earliest", "b"), "earliest")
    rest = lambda words, at: F.when(F.col(at).isNull(), F.col(words)).otherwise(_without(F.col(words), F.col(at)))
    near = pairs.where(rest("a", "at") == rest("b", "other_at")).select("id").distinct()
    return lines.join(near, "id", "left_semi").select("h1", "h2")


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with repeated lines: ``doc``, ``body`` (hash of its text) and ``drop``, their line numbers."""
    lines = _document_lines(documents, key, text)
    near = F.size("words") >= MIN_NEAR_WORDS
    occurrences = staged(
        lines.select(
            "doc",
            "body",
            "line_no",
            F.xxhash64("words").alias("h1"),
            F.xxhash64(F.lit("again"), "words").alias("h2"),
            F.when(near, _halves(F.col("words"))).otherwise(F.array().cast("array<bigint>")).alias("halves"),
        ),
        "lines",
    )
    place = F.struct("doc", "body", "line_no")
    firsts = staged(occurrences.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct-lines")
    late = _near_duplicates(documents, occurrences, firsts, key, text).withColumn("late", F.lit(True))
    affected = firsts.join(late, ["h1", "h2"], "left").where("n > 1 or late")
    affected = staged(affected.select("h1", "h2", "first", "late"), "affected-lines")
    gone = occurrences.drop("halves").join(affected, ["h1", "h2"]).where(F.col("late").isNotNull() | ~place.eqNullSafe(F.col("first")))
    return gone.groupBy("doc", "body").agg(F.sort_array(F.collect_set("line_no")).alias("drop"))


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without their repeated lines, and ``n_lines_removed`` (long)."""
    drops = staged(repeated_lines(documents, key, text), "dropped-lines").toDF("_doc", "_body", "_drop")
    joined = documents.join(drops, F.col(key).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_body")), "left")
    lines = F.split(F.col(text), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    body = F.when(F.col("_drop").isNull(), F.col(text)).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    columns = [body.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns if c != "n_lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_lines_removed"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents).select("doc_id", "n_lines_removed", "text")

"""Quality rules with thresholds that adapt to each language and source.

Fixed limits on word length or symbols suit one language and punish another. Here each
measure gets a mergeable KLL quantile sketch per language and source; a document is
rejected when a measure lies far outside the middle half of its own group. Sketches of
separate runs or days can be merged before thresholds are read from them.

A group of few documents says little, and one with much junk takes junk for normal and spreads
widely. Such groups are held to the limits of their language as well, and languages of that
kind to those of all documents, except for word length, which differs between languages.

Null text has no words. Null languages and sources form groups of their own. A document
without any word has no measures and fails the base rules. Repeated rows are judged
alike, and further columns pass through untouched, but for those named like a column that is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# How far outside the quartiles a measure may lie: in interquartile ranges, plus a slack in the
# measure's own unit for groups in which nearly all documents agree.
FENCE = 4.0
SLACK = {"word_length": 0.5, "symbols_per_word": 0.1, "dup_lines_per_ten_words": 0.35, "repeat_share": 0.35}

# Groups with fewer documents, or with a middle half so many times as wide as that of the groups
# they belong to, are held to the limits of those as well.
SMALL_GROUP = 30
WIDE = 2.0


def with_text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice
    in the text. Each window becomes one number: its hash in the high bits, its position in
    the low bits that the length needs. Sorted, equal windows are neighbours, and neighbours
    are compared word by word, so a shared hash alone does not count. A text of n words
    takes n log n time and linear memory.
    """
    documents = documents.drop(*MEASURES)
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    rows = documents.select(
        "*",
        words.alias("_words"),
        lines.alias("_lines"),
        F.length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    rows = rows.select("*", F.expr("shiftleft(1L, length(bin(size(_words)))) - 1").alias("_low"))
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    windows = F.when(
        F.size("_words") >= 4,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - 3),
                lambda i: window(i).bitwiseAND(F.bitwise_not("_low")).bitwiseOR(i.cast("long")),
            )
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("*", windows.alias("_windows"))

    def same(x: Column, y: Column) -> Column:
        p, q = (v.bitwiseAND(F.col("_low")).cast("int") for v in (x, y))
        alike = x.bitwiseAND(F.bitwise_not("_low")) == y.bitwiseAND(F.bitwise_not("_low"))
        for k in range(3):
            alike = alike & (F.get("_words", p + k) == F.get("_words", q + k))
        return F.coalesce(alike, F.lit(False))

    repeated = F.filter("_windows", lambda x, k: same(x, F.get("_windows", k - 1)) | same(x, F.get("_windows", k + 1)))
    starts = F.transform(repeated, lambda x: x.bitwiseAND(F.col("_low")))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2))))
    return rows.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {
        "word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_lines_per_ten_words": 10 * F.col("n_dup_lines") / n,
        "repeat_share": F.col("n_repeat_words") / n,
    }


def measure_sketches(measured: DataFrame, groups: list[str]) -> DataFrame:
    """One KLL sketch per group and measure; ``kll_merge_agg_double`` merges those of several runs."""
    return measured.groupBy(*groups).agg(
        *[F.kll_sketch_agg_double(rate.cast("double")).alias(name) for name, rate in _rates().items()]
    )


def _level_limits(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Documents, width of the middle half, and least and greatest value by each measure's own quartiles."""
    merged = sketches.groupBy(*groups).agg(*[F.kll_merge_agg_double(name).alias(name) for name in SLACK])
    columns = []
    for name in SLACK:
        n = F.kll_sketch_get_n_double(name)
        low, high = (F.when(n > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.75))
        reach = (high - low) * FENCE + SLACK[name]
        columns += [n.alias(f"n_{name}"), (high - low).alias(f"width_{name}"), (low - reach).alias(f"least_{name}"), (high + reach).alias(f"most_{name}")]
    return merged.select(*groups, *columns)


def group_limits(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """The least and greatest accepted value of each measure per group; ``groups`` go from wide to narrow."""
    limits = _level_limits(sketches, [])
    for depth in range(1, len(groups) + 1):
        above = limits.toDF(*[f"{c}_above" for c in limits.columns])
        own = _level_limits(sketches, groups[:depth])
        on = F.lit(True)
        for g in groups[: depth - 1]:
            on = on & F.col(g).eqNullSafe(F.col(f"{g}_above"))
        columns = []
        for name in SLACK:
            width = F.col(f"width_{name}")
            unsure = (F.col(f"n_{name}") < SMALL_GROUP) | (width > WIDE * F.col(f"width_{name}_above") + SLACK[name])
            if depth == 1 and name == "word_length":
                unsure = F.lit(False)
            least, most = F.col(f"least_{name}"), F.col(f"most_{name}")
            columns += [
                F.col(f"n_{name}"),
                width,
                F.when(unsure, F.greatest(least, f"least_{name}_above")).otherwise(least).alias(f"least_{name}"),
                F.when(unsure, F.least(most, f"most_{name}_above")).otherwise(most).alias(f"most_{name}"),
            ]
        limits = own.join(above, on).select(*groups[:depth], *columns)
    return limits.select(*groups, *[f"{side}_{name}" for name in SLACK for side in ("least", "most")])


def judged_documents(documents: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``documents`` with their measures, ``base_failed`` and ``kept``."""
    measured = with_text_measures(documents.drop("base_failed", "kept"), text)
    keys = [f"_group_{i}" for i in range(len(groups))]
    keyed = measured.select("*", *[F.col(g).alias(k) for g, k in zip(groups, keys)])
    sketches = staged(measure_sketches(keyed, keys), "quality-sketches")
    limits = staged(group_limits(sketches, keys), "quality-limits")
    limits = limits.toDF(*[f"{c}_" if c in keys else c for c in limits.columns])
    on = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    inside = F.lit(True)
    for name, rate in _rates().items():
        inside = inside & F.coalesce(rate.between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = keyed.join(limits, on, "left").select(*measured.columns, failed.alias("base_failed"), (~failed & inside).alias("kept"))
    return judged


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

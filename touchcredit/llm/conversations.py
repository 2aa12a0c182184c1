"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns are taken in order of ``turn`` (nulls first), then role
and text. A turn is *blank* without a visible character, a *duplicate* if the
conversation has the same role and text earlier, or *truncated* if it ends without
``.``, ``!`` or ``?``; the first of these that holds counts. Repairing may

* keep a turn (K, free),
* give it the role of user or assistant (R, 3),
* delete it (D, 4), which blank turns and duplicates need,
* insert an empty turn of the user or assistant anywhere (I, 3);

a truncated turn that stays adds 3. Of the cheapest repairs, the one whose letters come
first in ASCII order is taken.

Every way to treat a turn is an edge between the states of that pattern, weighted by one
integer: its high digits hold the cost, and below them every turn has three bytes of its
own for its letters (at most two insertions come before a turn), ended by zero bytes. So the
least sum is the cheapest repair with the least letters, and its low digits spell them.

A conversation of any length is cut into segments. Each yields the least integer between any two
states; these join in the same way, with the order of a segment's letters as digits.

Null roles and texts count as empty. Rows with a null ``conv_id`` form one conversation.
Repeated rows are duplicates of the first. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import staged
from touchcredit.operators.ordering import with_row_number
from touchcredit.operators.workers import ship_library

SEGMENT_TURNS = 1000
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# States of the pattern: nothing yet, after the system's, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_ENDINGS = {START: b"", ASSISTANT: b"", USER: b"I", SYSTEM: b"II"}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}


def _number(letters: bytes, width: int) -> int:
    return int.from_bytes(letters.ljust(width, b"\0"), "big")


def _treatments(role: str, fault: str) -> dict[int, list[tuple[int, int, int]]]:
    """From each state, the ways to treat a turn: next state, cost and letters as a number."""
    ways = {}
    late = TRUNCATED if fault == "t" else 0
    for start in range(4):
        best = {}
        state = start
        for inserted in range(3):
            found = [(state, DELETE, b"D")]
            if fault not in "bd":
                found.append((_FOLLOWS[state, _NEEDED[state]], REROLE + late, b"R"))
                if (state, role) in _FOLLOWS:
                    found.append((_FOLLOWS[state, role], KEEP + late, b"K"))
            for after, cost, letter in found:
                way = (cost + inserted * INSERT, _number(b"I" * inserted + letter, 3))
                best[after] = min(best.get(after, way), way)
            state = _FOLLOWS[state, _NEEDED[state]]
        ways[start] = [(after, *way) for after, way in best.items()]
    return ways


_WAYS = {role + fault: _treatments(role, fault) for role in "sua-" for fault in "btd-"}


def segment_paths(kinds: str) -> list[dict]:
    """The best repair of consecutive turns between any two states.

    ``kinds`` has two characters per turn: the role's initial (``-`` if no ``s``, ``u``
    or ``a``) and the fault's (``-`` for none). ``rank`` orders the repairs by their letters.
    """
    turns = [kinds[i : i + 2] for i in range(0, len(kinds), 2)]
    width = 24 * len(turns)
    best = {(state, state): 0 for state in range(4)}
    for i, kind in enumerate(turns, 1):
        found = {}
        for (first, state), value in best.items():
            for after, cost, letters in _WAYS[kind][state]:
                weight = value + (cost << width) + (letters << width - 24 * i)
                if (first, after) not in found or weight < found[first, after]:
                    found[first, after] = weight
        best = found
    letters = {ends: value & (1 << width) - 1 for ends, value in best.items()}
    ranks = {value: rank for rank, value in enumerate(sorted(set(letters.values())))}
    return [
        {"first": first, "last": last, "cost": value >> width, "rank": ranks[letters[first, last]],
         "letters": letters[first, last].to_bytes(width // 8, "big")}
        for (first, last), value in best.items()
    ]


def joined_path(segments: list[list[dict]]) -> tuple[int, list[int], bytes]:
    """The best repair through all segments: its cost, the states between them and the letters after the last."""
    width = 8 * len(segments) + 16
    best = {START: 0}
    for i, paths in enumerate(segments, 1):
        found = {}
        for p in paths:
            if p["first"] in best:
                weight = best[p["first"]] + (p["cost"] << width) + (p["rank"] << width - 8 * i)
                found[p["last"]] = min(found.get(p["last"], weight), weight)
        best = found
    total = min(value + (INSERT * len(_ENDINGS[s]) << width) + _number(_ENDINGS[s], 2) for s, value in best.items())
    digits = (total & (1 << width) - 1).to_bytes(width // 8, "big")
    states = [START]
    for rank, paths in zip(digits, segments):
        states.append(next(p["last"] for p in paths if p["first"] == states[-1] and p["rank"] == rank))
    return total >> width, states, digits[len(segments) :].rstrip(b"\0")


def spelled_out(kinds: str, letters: bytes, state: int, ending: bytes) -> Iterator[tuple[int, str, str | None]]:
    """Index of the turn, letter and new role (None if it keeps its own or goes) of every edit."""
    for i in range(len(letters) // 3):
        for letter in letters[3 * i : 3 * i + 3].rstrip(b"\0").decode():
            role = _NEEDED[state] if letter in "IR" else kinds[2 * i]
            if letter != "D":
                state = _FOLLOWS[state, role]
            yield i, letter, _ROLES[role] if letter in "IR" else None
    for _ in ending:
        yield len(letters) // 3 - 1, "I", _ROLES[_NEEDED[state]]
        state = _FOLLOWS[state, _NEEDED[state]]


_PATHS = "array<struct<first:int,last:int,cost:bigint,rank:int,letters:binary>>"
_PATH_TYPE = pa.list_(
    pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("letters", pa.binary())])
)


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = batch.column("kinds").to_pylist()
        roles = [k[::2] for k in kinds]
        illegal = pa.array([sum(r[i : i + 2] not in _LEGAL for i in range(len(r) - 1)) for r in roles], pa.int64())
        yield batch.append_column("illegal", illegal).append_column("paths", pa.array(map(segment_paths, kinds), _PATH_TYPE))


def _with_choice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    choice = pa.list_(pa.struct([("start", pa.int64()), ("state", pa.int32()), ("next", pa.int32()), ("ending", pa.binary())]))
    for batch in batches:
        costs, chosen, illegal = [], [], []
        for segments in batch.column("segments").to_pylist():
            cost, states, ending = joined_path([s["paths"] for s in segments])
            endings = [b""] * (len(segments) - 1) + [ending]
            costs.append(cost)
            chosen.append(
                [{"start": s["start"], "state": a, "next": b, "ending": e} for s, a, b, e in zip(segments, states, states[1:], endings)]
            )
            borders = sum(a["roles"][-1] + b["roles"][0] not in _LEGAL for a, b in zip(segments, segments[1:]))
            illegal.append(borders + sum(s["illegal"] for s in segments))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(chosen, choice)],
            ["conv_id", "cost", "illegal", "chosen"],
        )


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for s in batch.to_pylist():
            path = next(p for p in s["paths"] if (p["first"], p["last"]) == (s["state"], s["next"]))
            found = spelled_out(s["kinds"], path["letters"], s["state"], s["ending"])
            rows.extend((s["start"] + i, n, letter, role) for n, (i, letter, role) in enumerate(found))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["at", "n", "edit", "new_role"])


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns in order: ``at`` numbers all rows, ``fault`` is blank, duplicate, truncated or null."""
    kept = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    rows = with_row_number(kept, order, "at")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    rows = rows.withColumn("last", last).withColumn(
        "same", F.when(F.col("last") != "", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    )
    first = rows.where("same is not null").groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("times"))
    first = staged(first.where("times > 1").drop("times"), "repeated-turns")
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("at") > F.col("first"), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return staged(rows.join(first, "same", "left").select("conv_id", "turn", "at", "role", "text", fault.alias("fault")), "turns")


def repaired_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and a summary of each.

    Edits: ``conv_id``, ``at`` and ``n`` (their order), ``turn``, ``edit`` (K, R, D or I), and the
    repaired ``role`` and ``text``; those with D are no longer part of the conversation.
    Summary: ``conv_id``, ``gaps`` (numbers missing between the least and greatest turn),
    turns by fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` (neighbours whose
    roles cannot follow each other) and ``cost``.
    """
    ship_library(turns.sparkSession)
    rows = _faulty_turns(turns)
    initial = F.left("role", F.lit(1))
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))
    pieces = rows.groupBy("conv_id", F.floor(F.col("at") / SEGMENT_TURNS).alias("piece")).agg(
        F.min("at").alias("start"), F.sort_array(F.collect_list(F.struct("at", kind.alias("kind")))).alias("kinds")
    )
    pieces = pieces.select("conv_id", "start", F.array_join("kinds.kind", "").alias("kinds"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    pieces = staged(pieces.mapInArrow(_with_paths, f"{schema}, start bigint, kinds string, illegal bigint, paths {_PATHS}"), "turn-segments")

    ends = F.concat(F.substring("kinds", 1, 1), F.substring("kinds", -2, 1))
    paths = F.transform("paths", lambda p: p.dropFields("letters"))
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", ends.alias("roles"), "illegal", paths.alias("paths")))).alias("segments")
    )
    chosen = "array<struct<start:bigint,state:int,next:int,ending:binary>>"
    whole = staged(whole.mapInArrow(_with_choice, f"{schema}, cost bigint, illegal bigint, chosen {chosen}"), "repair-paths")

    picked = pieces.join(whole.select(F.inline("chosen")), "start").select("start", "kinds", "paths", "state", "next", "ending")
    edits = picked.mapInArrow(_edits, "at bigint, n bigint, edit string, new_role string")
    inserted = F.col("edit") == "I"
    repaired = edits.join(rows, "at").select(
        "conv_id", "at", "n", F.when(~inserted, F.col("turn")).alias("turn"), "edit",
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = rows.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *faults)
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    costs = whole.select(F.col("conv_id").alias("_id"), "illegal", "cost")
    return repaired, counts.join(costs, same).drop("_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit and digest of each conversation; its rows come in order, in any number of batches."""

    def result():
        return pa.RecordBatch.from_pylist([{"_id": current, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

    schema = current = audit = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id").with_name("_id"), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for conv_id, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text"))):
            if audit is None or conv_id != current:
                if audit is not None:
                    yield result()
                current, audit, digest, between = conv_id, [], hashlib.sha256(), ""
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
    if audit is not None:
        yield result()


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: its summary, ``audit`` and ``repaired_sha256``.

    ``audit`` holds the letters of all edits, and ``repaired_sha256`` the SHA-256 of the repaired
    ``role:text`` lines. Conversations without turns have zeros, no letters and the digest of nothing.
    A digest needs its conversation in order, so one task reads it, a row at a time.
    """
    edits, summary = repaired_turns(turns)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "n").select("conv_id", "edit", "role", "text")
    digests = ordered.mapInArrow(_digests, f"_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string")
    wanted = conversations.select(F.col("conv_id").alias("_wanted")).distinct()
    found = summary.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")))
    found = wanted.join(found, F.col("_wanted").eqNullSafe(F.col("conv_id")), "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        F.col("_wanted").alias("conv_id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

"""Repairs of conversations against a search through all of them. The turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from touchcredit.llm import conversations

DDL = "conv_id bigint, turn bigint, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def _cheapest(rows):
    """Cost, letters and repaired turns, by trying edits from the cheapest and least on until the roles are sound."""
    faults = _faults(rows)
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, i, kept = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch("".join(r[:1] or "-" for r, _ in kept)):
            return cost, audit, kept
        for role in ("user", "assistant"):
            if len(kept) < len(rows) + 3:
                heapq.heappush(queue, (cost + 3, audit + "I", i, (*kept, (role, ""))))
        if i == len(rows):
            continue
        role, text = rows[i]
        heapq.heappush(queue, (cost + 4, audit + "D", i + 1, kept))
        if faults[i] in "t-":
            late = 3 * (faults[i] == "t")
            heapq.heappush(queue, (cost + late, audit + "K", i + 1, (*kept, (role, text))))
            for other in ("user", "assistant"):
                heapq.heappush(queue, (cost + late + 3, audit + "R", i + 1, (*kept, (other, text))))


def _expected(rows):
    faults = _faults([r[1:] for r in rows])
    turns = {r[0] for r in rows} - {None}
    cost, audit, kept = _cheapest([r[1:] for r in rows])
    roles = [r[1][:1] for r in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    )


def _conversation(draw):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No?", "Go on", "", " \n", "Sure! ", "É"]
    rows = [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("segment", [1000, 2])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    draw = random.Random(7)
    cases = {k: _conversation(draw) for k in range(120)}
    rows = [(k, *r, "extra") for k, case in cases.items() for r in case]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*cases, 500, 500, None]], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in conversations.conversation_repairs(spark.createDataFrame(rows, DDL), ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    want = {k: _expected(case) for k, case in cases.items()} | {500: empty, None: empty}
    assert {k: (got[k], want[k]) for k in want if got.get(k) != want[k]} == {}
    assert len(got) == len(want)


def test_nulls_and_no_turns(spark):
    rows = [(None, None, None, None, "x"), (None, 1, "user", None, "x"), (None, 2, "user", "Hi.", "x"), (None, 3, "assistant", "Yes.", "x")]
    turns = spark.createDataFrame(rows, DDL)
    (row,) = conversations.conversation_repairs(turns, turns).collect()
    assert (row.conv_id, row.gaps, row.blank, row.cost, row.audit) == (None, 0, 2, 8, "DDKK")
    assert conversations.conversation_repairs(turns.limit(0), turns.limit(0)).count() == 0


def test_a_long_conversation_is_cut_into_segments(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    (row,) = conversations.conversation_repairs(turns.where("turn <> 5001"), turns).collect()
    text = "\n".join("assistant:" if i == 5001 else f"{('user', 'assistant')[i % 2]}:{i}." for i in range(n))
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 5001 + "I" + "K" * (n - 5002)
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()

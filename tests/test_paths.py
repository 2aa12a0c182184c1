"""Leading channel paths, against counting the written paths of all journeys."""

import random
from collections import Counter

import pytest
from helpers import CONVERSION_DDL, SESSION_DDL, frame

from touchcredit.operators.paths import top_paths

# Channels that hold the separator or a part of it, so that different channels give equal texts.
CHANNELS = ["A", "B", "A > B", "A !", "A >", "> B"]


def _tables(seed, users, days):
    rng = random.Random(seed)
    sessions, conversions = [], []
    for u in range(users):
        for i in range(rng.randint(0, days)):
            day, hour = rng.randint(1, 3), rng.randint(0, 2)
            time = f"{hour:02}:{rng.randint(0, 2):02}:00" + rng.choice(["", ".500"])
            sessions.append((f"s{u}-{i}", f"u{u}", f"2023-09-0{day}", time, rng.choice(CHANNELS[: 1 + u % 6]), 0, 0, 0))
        for i in range(rng.randint(0, 4)):
            conversions.append((f"c{u}-{i}", f"u{u}", f"2023-09-0{rng.randint(1, 4)}", f"0{rng.randint(0, 2)}:01:00.900", 1.0))
    sessions.append(("undated", "u1", "2023-09-31", "00:00:00", "A", 0, 0, 0))
    return sessions, conversions


def _written(sessions, conversions, k):
    counts = Counter()
    for c in conversions:
        seen = sorted((s[2], s[3], s[0], s[4]) for s in sessions if s[1] == c[1] and s[0] != "undated" and (s[2], s[3][:8]) < (c[2], c[3][:8]))
        if seen:
            counts[" > ".join(s[3] for s in seen)] += 1
    return sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("seed,k,first_steps", [(1, 5, 32), (2, 12, 1), (3, 40, 2)])
def test_leading_paths_equal_the_counted_texts(spark, seed, k, first_steps):
    sessions, conversions = _tables(seed, 40, 12)
    got = top_paths(frame(spark, sessions, SESSION_DDL), frame(spark, conversions, CONVERSION_DDL), k, first_steps=first_steps)
    assert [tuple(r) for r in got.collect()] == _written(sessions, conversions, k)


def test_no_journeys_give_no_paths(spark):
    assert top_paths(frame(spark, [], SESSION_DDL), frame(spark, [], CONVERSION_DDL), 3).collect() == []


def test_only_long_timelines_are_cut_into_hours(spark):
    from pyspark.sql import functions as F

    from touchcredit.operators.journeys import in_stretches

    line = spark.createDataFrame([("long", 0), ("long", 3600), ("long", 7300), ("short", 0), ("short", 7200)], "user_id string, at long")
    found = in_stretches(line, F.col("at"), most_rows=2).select("user_id", "_hour").collect()
    assert sorted(tuple(r) for r in found) == [("long", 0), ("long", 1), ("long", 2), ("short", 0), ("short", 0)]

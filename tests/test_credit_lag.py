"""First credited moments of a stream, against trying every moment in turn."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from touchcredit.sources import schemas as S
from touchcredit.sources.store import TableStore
from touchcredit.streaming import credit_lag as CL

T0 = datetime(2023, 9, 1)


def _rows(seed):
    """Made-up feeds: rows loaded early and late, amended times, users and channels, copies and undated rows."""
    rng = random.Random(seed)
    sessions, conversions = [], []
    for i in range(60):
        for load in rng.sample(range(80), rng.randint(1, 3)):
            user, at = f"u{rng.randint(0, 4)}", (f"2023-09-0{rng.randint(1, 4)}", f"0{rng.randint(0, 9)}:00:00")
            loaded = T0 + timedelta(hours=load)
            if i % 2:
                channel = None if rng.random() < 0.1 else "Email"
                sessions.append((f"s{i}", user, *at, channel, 0, 0, 0, loaded))
            else:
                conversions.append((f"c{i}", user, at[0] if load % 9 else "2023-09-31", at[1], 1.0, loaded))
    return sessions + sessions[:5], conversions + conversions[:5]


def _by_trying(sessions, conversions):
    """(date, lag) counts from the rows in effect at every load time."""
    found = {}
    for now in sorted({r[-1] for r in sessions + conversions}):
        current = []
        for rows in (sessions, conversions):
            valid = [r for r in rows if r[-1] <= now and None not in r]
            latest = {}
            for r in sorted(valid, key=lambda r: r[-1]):
                latest[r[0]] = r
            current.append([r for r in latest.values() if r[2] != "2023-09-31"])
        for c in current[1]:
            if c[0] not in found and any(s[1] == c[1] and s[2:4] < c[2:4] for s in current[0]):
                found[c[0]] = (c[2], (now - datetime.fromisoformat(f"{c[2]} {c[3]}")).days)
    return Counter(found.values())


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed,in_order", [(1, True), (2, False)])
def test_lags_equal_those_found_by_trying_each_moment_also_after_a_stop(spark, scratch_dir, seed, in_order):
    sessions, conversions = _rows(seed)
    store = TableStore(spark, f"{scratch_dir}/store")
    folders = f"{scratch_dir}/landing/s", f"{scratch_dir}/landing/c"
    if in_order:
        sessions.sort(key=lambda r: r[-1])
        conversions.sort(key=lambda r: r[-1])
    for half in range(2):
        for folder, rows, schema in zip(folders, (sessions, conversions), (S.SESSION_SOURCES_SCHEMA, S.CONVERSIONS_SCHEMA)):
            part = rows[half * len(rows) // 2 : (half + 1) * len(rows) // 2]
            _land(spark, folder, part[: len(part) // 2], schema)
            _land(spark, folder, part[len(part) // 2 :], schema)
        CL.first_credit_stream(spark, *folders, store, f"{scratch_dir}/checkpoint")
    want = _by_trying(sessions, conversions)
    assert {(r.conv_date, r.lag_days): r.conversions for r in CL.credit_lag(store).collect()} == want
    # A batch that runs again changes nothing.
    CL.update_first_credit(store, spark.createDataFrame(sessions, S.SESSION_SOURCES_SCHEMA), spark.createDataFrame(conversions, S.CONVERSIONS_SCHEMA), 0)
    assert {(r.conv_date, r.lag_days): r.conversions for r in CL.credit_lag(store).collect()} == want

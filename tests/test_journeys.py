import random
import re

import pytest
from helpers import CONVERSION_DDL, SESSION_DDL, WORKED_CONVERSIONS, WORKED_SESSIONS, frame

from touchcredit.operators import journeys as J
from touchcredit.operators.credit import stale_credit_pairs


def _credit(df):
    return {(r.conversion_id, r.session_id): r.ihc for r in df.collect()}


@pytest.fixture()
def worked(spark):
    return frame(spark, WORKED_SESSIONS, SESSION_DDL), frame(spark, WORKED_CONVERSIONS, CONVERSION_DDL)


def test_worked_example_engagement_credit(worked):
    s, c = worked
    got = _credit(J.engagement_attribution(J.measured_journeys(s, c)))
    assert got == pytest.approx(
        {
            ("c1", "s1"): 0.4,
            ("c1", "s2"): 0.6,
            ("c2", "s1"): 0.2,
            ("c2", "s2"): 0.3,
            ("c2", "s3"): 0.25,
            ("c2", "s4"): 0.25,
        }
    )


def test_same_second_session_is_not_in_journey(worked):
    s, c = worked
    rows = {(r.conv_id, r.session_id) for r in J.journey_join(s, c).collect()}
    assert ("c1", "s3") not in rows and ("c1", "s4") not in rows
    assert not any(conv == "c3" for conv, _ in rows)


def test_last_touch_ties_broken_by_session_id(worked):
    s, c = worked
    flags = {(r.conv_id, r.session_id): r.conversion for r in J.last_touch_flag(J.measured_journeys(s, c)).collect()}
    assert flags[("c1", "s2")] == 1 and flags[("c1", "s1")] == 0
    assert flags[("c2", "s4")] == 1
    assert sum(flags[k] for k in flags if k[0] == "c2") == 1


@pytest.mark.parametrize("cap,expected", [(1, set()), (2, {"c1"}), (3, {"c1", "c2"}), (None, {"c1", "c2"}), (0, {"c1", "c2"})])
def test_cap_applies_before_the_join(worked, cap, expected):
    s, c = worked
    got = {r.conv_id for r in J.build_journeys(s, c, max_conversions=cap).collect()}
    assert got == expected


def test_date_bounds_are_inclusive_text(worked):
    s, c = worked
    kept = {r.conv_id for r in J.filter_conversion_dates(c, "2023-09-01", "2023-09-01").collect()}
    assert kept == {"c1"}
    assert J.filter_conversion_dates(c, "", None).count() == 3


def test_payload_keeps_values_and_flags_the_last_touch(worked):
    rows = {(r.conversion_id, r.session_id): r for r in J.journey_payload(J.measured_journeys(*worked)).collect()}
    assert rows["c2", "s3"].asDict() == dict(
        conversion_id="c2", session_id="s3", timestamp="2023-09-01 12:00:00", channel_label="Display",
        holder_engagement=1, closer_engagement=0, conversion=0, impression_interaction=1,
    )
    assert {k for k, r in rows.items() if r.conversion} == {("c1", "s2"), ("c2", "s4")}


def test_figures_equal_those_of_the_pairs(spark):
    draw = random.Random(4)
    times = ["2023-01-01 00:00:00", "2023-01-01 00:00:01", "2023-01-01 00:59:59", "2023-01-01 01:00:00", "2023-01-03 07:00:00", "n/a 0"]
    places = [t.split(" ") for t in times]
    s = [(f"s{i:02d}", draw.choice(["u", "v", None]), *draw.choice(places), "X", draw.choice([0, 1, -3]), 1, None) for i in range(60)]
    c = [(f"c{i:02d}", draw.choice(["u", "v", "w", None]), *draw.choice(places), 1.0) for i in range(40)]
    s, c = frame(spark, s, SESSION_DDL), frame(spark, c, CONVERSION_DDL)
    weight = lambda r: 1 + r.holder_engagement + 2 * r.closer_engagement
    want = {}
    for r in J.journey_join(s, c).collect():
        n, total, last = want.get(r.conv_id, (0, 0, ("",)))
        want[r.conv_id] = (n + 1, total + weight(r), max(last, (r.event_date, r.event_time, r.session_id)))
    got = {r.conv_id: (r.n_sessions, r.total_weight, tuple(r.last_touch)) for r in J.measured_conversions(s, c).collect()}
    assert got == want and want


def test_pairs_are_joined_once(worked, capsys):
    J.engagement_attribution(J.measured_journeys(*worked)).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Join .*_s_sec#\d+L < _c_sec#\d+L", plan)) == 1


def test_non_positive_total_weight_shares_equally(spark):
    s = frame(
        spark,
        [("a", "u", "2023-01-01", "00:00:01", "X", -3, 0, 0), ("b", "u", "2023-01-01", "00:00:02", "X", 0, 0, 0)],
        SESSION_DDL,
    )
    c = frame(spark, [("c", "u", "2023-01-02", "00:00:00", 1.0)], CONVERSION_DDL)
    assert _credit(J.engagement_attribution(J.measured_journeys(s, c))) == {("c", "a"): 0.5, ("c", "b"): 0.5}


def test_odd_instants_never_join_and_fractions_are_ignored(spark):
    odd_times = ["24:00:00", "12:60:00", "7:5:3", "n/a", ""]
    rows = [(f"bad{i}", "u", "2023-01-01", t, "X", 0, 0, 0) for i, t in enumerate(odd_times)]
    rows += [
        ("slash", "u", "2023/01/01", "01:00:00", "X", 0, 0, 0),
        ("frac", "u", "2023-01-01", "11:59:59.999", "X", 0, 0, 0),
        ("same", "u", "2023-01-01", "12:00:00.500", "X", 0, 0, 0),
    ]
    s = frame(spark, rows, SESSION_DDL)
    c = frame(spark, [("c", "u", "2023-01-01", "12:00:00", 1.0)], CONVERSION_DDL)
    # "same" is in the conversion's second once its fraction is dropped, so it is not earlier.
    assert {r.session_id for r in J.journey_join(s, c).collect()} == {"frac"}


def test_hot_user_splitting_gives_the_same_rows(spark):
    sessions = [
        (f"s{i:03d}", "hot", "2023-01-01", f"00:{i // 60:02d}:{i % 60:02d}", "X", i % 2, 1 if i % 3 == 0 else 0, 0)
        for i in range(120)
    ]
    sessions += [("other", "cold", "2023-01-01", "00:00:00", "Y", 1, 1, 1)]
    conversions = [("c1", "hot", "2023-01-01", "00:01:30", 5.0), ("c2", "hot", "2023-01-02", "00:00:00", 7.0),
                   ("c3", "cold", "2023-01-02", "00:00:00", 1.0)]
    s, c = frame(spark, sessions, SESSION_DDL), frame(spark, conversions, CONVERSION_DDL)
    split, plain = J.SkewSettings(sessions_per_split=7), J.SkewSettings()
    split_credit = _credit(J.engagement_attribution(J.measured_journeys(s, c, split)))
    assert split_credit == pytest.approx(_credit(J.engagement_attribution(J.measured_journeys(s, c, plain))))
    assert sorted(J.journey_payload(J.measured_journeys(s, c, split)).collect()) == sorted(
        J.journey_payload(J.measured_journeys(s, c, plain)).collect()
    )
    assert len(split_credit) == 90 + 120 + 1
    for conv in ("c1", "c2", "c3"):
        assert sum(v for (k, _), v in split_credit.items() if k == conv) == pytest.approx(1.0)


def test_users_are_split_by_sessions_and_by_pairs(spark):
    s = spark.createDataFrame([("visits",)] * 40 + [("buys",)] * 10 + [("idle",)] * 4, "user_id string")
    c = spark.createDataFrame([("visits",)] + [("buys",)] * 30, "user_id string")
    got = {r.user_id: r._n_split for r in J.hot_users(s, c, J.SkewSettings(sessions_per_split=20, pairs_per_split=50)).collect()}
    assert got == {"visits": 2, "buys": 6}


def test_group_journeys_lists_touchpoints_in_time_order(worked):
    s, c = worked
    rows = {r.conversion_id: r for r in J.group_journeys(J.measured_journeys(s, c)).collect()}
    assert set(rows) == {"c1", "c2"}
    assert rows["c2"].n_sessions == 4
    assert [t.session_id for t in rows["c2"].touchpoints] == ["s1", "s2", "s3", "s4"]
    assert [t.conversion for t in rows["c2"].touchpoints] == [0, 0, 0, 1]


def test_only_conversions_after_a_session_have_a_journey(spark):
    s = frame(spark, [("s1", "u", "2023-01-01", "10:00:00", "X", 0, 0, 0), ("s2", "w", "2023-01-01", "25:00:00", "X", 0, 0, 0)], SESSION_DDL)
    c = [("same", "u", "2023-01-01", "10:00:00", 1.0), ("later", "u", "2023-01-01", "10:00:01", 1.0), ("odd", "u", "2023-01-02", "", 1.0),
         ("unseen", "v", "2023-01-02", "00:00:00", 1.0), ("untimed", "w", "2023-01-02", "00:00:00", 1.0), ("nobody", None, "2023-01-02", "00:00:00", 1.0)]
    got = J.conversions_with_journey(s, frame(spark, c, CONVERSION_DDL)).collect()
    assert [r.conv_id for r in got] == ["later"]


def test_stale_pairs_differ_in_user_or_time(spark):
    s = frame(spark, [("s1", "u", "2023-01-01", "10:00:00", "X", 0, 0, 0), ("s2", "u", "2023-01-03", "10:00:00", "X", 0, 0, 0),
                      ("s3", "w", "2023-01-01", "10:00:00", "X", 0, 0, 0)], SESSION_DDL)
    c = frame(spark, [("c", "u", "2023-01-02", "00:00:00", 1.0)], CONVERSION_DDL)
    credit = [("c", "s1", 0.4), ("c", "s2", 0.3), ("c", "s3", 0.2), ("c", "gone", 0.05), ("gone", "s1", 0.05)]
    got = stale_credit_pairs(spark.createDataFrame(credit, "conv_id string, session_id string, ihc double"), s, c)
    assert {r.session_id for r in got.collect()} == {"s2", "s3"}


def test_caps_keep_the_first_ranks(worked):
    s, c = worked
    assert [(r.conv_id, r.rank) for r in J.earliest_conversions(c, 2).orderBy("rank").collect()] == [("c3", 1), ("c1", 2)]
    rows = J.first_journeys(s, c, 1).collect()
    assert {(r.conv_id, r.journey_rank) for r in rows} == {("c1", 1)}

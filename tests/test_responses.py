from datetime import datetime

import pytest

from touchcredit.operators import credit as C

DDL = "batch_id bigint, attempt int, http_status int, body string, error string, received_at timestamp"
T = datetime(2025, 3, 1)


def _responses(spark, rows):
    return spark.createDataFrame([r + (T,) for r in rows], DDL)


def test_sums_within_the_tolerance_pass(spark):
    rows = [("k1", "x1", 0.9995), ("k2", "x1", 0.5), ("k2", "x2", 0.502), ("k3", "x3", -1.0)]
    credit = spark.createDataFrame(rows, "conv_id string, session_id string, ihc double")
    assert {r.conv_id: round(r.total, 6) for r in C.validate_credit_sums(credit, 1e-3).collect()} == {"k2": 1.002, "k3": -1.0}


# Made-up requests and answers: batch 1 is answered, 2 failed after a good try, 3 was never sent.
REQUESTS = [(1, ["a", "b", "c", "d", "", None]), (1, ["a", "b", "c", "d", "", None]), (2, ["e"]), (3, ["f"])]
ANSWER = """{"partialFailureErrors": [7, {"conversion_id": "b", "message": "too old"}, {"conversion_id": "b", "message": "again"}],
 "value": [{"conversion_id": "a", "session_id": "s", "ihc": 1}, {"conv_id": "a", "session_id": "s", "ihc": 0.5}, 5, {"session_id": "s", "ihc": 1},
 {"conv_id": "d", "session_id": "", "ihc": 1}, {"conv_id": "a", "session_id": "t", "ihc": "1"}, {"conv_id": "a", "session_id": "u", "ihc": 1.5},
 {"conv_id": "z", "session_id": "s", "ihc": 1}]}""".replace('"1"', "null")


@pytest.fixture()
def answered(spark):
    good = '[{"conv_id": "e", "session_id": "s", "ihc": 1}]'
    rows = [(1, 1, 200, ANSWER, None), (2, 1, 200, good, None), (2, 2, 500, good, None), (9, 1, 200, good, None)]
    return spark.createDataFrame(REQUESTS, "batch_id bigint, conversion_ids array<string>"), _responses(spark, rows)

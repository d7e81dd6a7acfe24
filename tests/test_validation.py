"""Reject reasons: the first rule that applies wins, and nothing is lost."""

from __future__ import annotations

from profiles import golden, messages, without
from pyspark.sql import functions as F

from profileflow.operators import profiles as P

# Payloads made up for the test, each one change to the invented golden profile.
CASES = [
    (None, "bad_payload"),
    (b"\xff\xfe{}", "bad_payload"),
    ("{broken", "malformed_json"),
    ("", "malformed_json"),
    ("   \n", "malformed_json"),
    ("null", "malformed_json"),
    ("[1, 2]", "malformed_json"),
    ("42", "malformed_json"),
    ('{"gender":"male","name":{"title":"Herr","first":', "malformed_json"),
    ("{}", "missing_contact"),
    (golden(email=None), "missing_contact"),
    (without("phone"), "missing_contact"),
    (golden(cell=None), "missing_contact"),
    ({**without("email"), "Email": "ada@example.com"}, "missing_contact"),
    (golden(dob__date=None), "bad_dob"),
    (golden(dob__date="not-a-date"), "bad_dob"),
    (golden(dob__date="1993-07-02T09:04:18Z"), "bad_dob"),
    (golden(dob__date="1993-07-02T99:04:18.674Z"), "bad_dob"),
    (golden(dob__date="1993-07-02T11:04:18.674+02:00"), None),
    (golden(registered__date="junk"), None),
    (golden(location__street__number="42"), None),
    ({**golden(), "unknown": {"x": 1}}, None),
    (golden(nat=None), None),
    (golden(), None),
]


def test_each_case(spark):
    df = P.classified(P.parsed(messages(spark, [c for c, _ in CASES])))
    got = {r.seq: r.reject_reason for r in df.collect()}
    assert [got[i] for i in range(len(CASES))] == [want for _, want in CASES]


def test_copies_count_once_and_cover_every_message(spark):
    msgs = messages(spark, [c for c, _ in CASES])
    doubled = msgs.unionByName(msgs.where(F.col("seq") % 3 == 0))
    parsed = P.parsed(doubled)
    classified = P.classified(parsed)
    assert classified.count() == len(CASES)
    accepted = classified.where(F.col("reject_reason").isNull()).count()
    rejected = P.rejects(parsed).count()
    assert accepted + rejected == len(CASES)
    assert set(P.rejects(parsed).columns) == {"seq", "arrival_ts", "reject_reason"}

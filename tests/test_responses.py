"""Publishing profiles under the fixed schema, and the producer's numbering."""

from __future__ import annotations

import datetime as dt
import json

from example_key import TEST_KEY
from profiles import golden
from pyspark.sql import functions as F

from profileflow.operators import responses as R
from profileflow.plans.producer import backfill_from_responses, fetched_messages
from profileflow.schemas import PROFILE_FIELDS, RESPONSE_SCHEMA


def test_fixed_schema_value(spark):
    # Made-up profile texts: an unknown key, a number in a text field, a text in a number
    # field, a non-object and a JSON null element.
    texts = [
        '{"email": "a@b.example", "extra": 1, "location": {"postcode": 53111, "street": {"number": "7"}}}',
        "42",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [json.loads(bytes(r[0]).decode()) for r in df.select(R.profile_message_value(F.col("t"))).collect()]
    assert list(out[0]) == PROFILE_FIELDS
    assert "extra" not in out[0]
    assert out[0]["location"]["postcode"] == "53111"
    assert out[0]["location"]["street"]["number"] is None
    assert out[0]["gender"] is None
    assert all(v is None for v in out[1].values()) and all(v is None for v in out[2].values())


def test_fetched_messages_numbered_by_time_then_id(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = '{"results": [{"email": "x@y.example"}, {"email": "z@y.example"}], "info": {}}'
    rows = [
        (5, t0 + dt.timedelta(seconds=3), 200, body),
        (2, t0 + dt.timedelta(seconds=3), 200, body),
        (9, t0, 200, body),
        (9, t0, 200, body),
        (4, t0, 503, None),
        (6, t0, 200, '{"results": []}'),
        (7, t0, 200, '{"results": [{"email": "cut'),
        (8, t0, 200, '{"error": "busy"}'),
    ]
    msgs = fetched_messages(spark.createDataFrame(rows, RESPONSE_SCHEMA)).orderBy("seq").collect()
    assert [(m.seq, m.response_id) for m in msgs] == [(0, 9), (1, 2), (2, 5)]
    assert all(m.msg_key is None for m in msgs)
    assert json.loads(bytes(msgs[0].value).decode()) == {"email": "x@y.example"}


def test_outcome_counts(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, 200, '{"results": [{}, {}, {}]}'),
        (1, t0, 200, '{"results": [{}, {}, {}]}'),
        (2, t0, 200, '{"results": []}'),
        (3, t0, 429, '{"results": [{}]}'),
        (4, t0, 500, "<html>busy</html>"),
        (5, t0, 200, '{"results": [{}, {'),
    ]
    got = {
        r.status_code: (r.responses, r.with_profiles, r.profiles)
        for r in R.outcome_counts(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()
    }
    assert got == {200: (3, 1, 3), 429: (1, 1, 1), 500: (1, 0, 0)}


def test_backfill_takes_any_response_id(spark, tmp_path):
    # Made-up replies of one moment: the profile latest by (response_id, position) is stored.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    reply = lambda *nats: '{"results": [%s]}' % ", ".join(json.dumps(golden(nat=n)) for n in nats)
    rows = [(2**62, t0, 200, reply("DE", "FR")), (2**62 - 1, t0, 200, reply("ES", "GB", "US")), (-5, t0, 200, reply("CH"))]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{tmp_path}/api_responses.parquet")
    assert [r.nat for r in backfill_from_responses(spark, str(tmp_path), TEST_KEY).collect()] == ["FR"]

"""Builders for small message tables used by the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

from profileflow.schemas import MESSAGE_SCHEMA

# An invented person (not real data), with postcode given as a JSON number on purpose.
GOLDEN = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Zoë", "last": "Müller"},
    "location": {
        "street": {"number": 42, "name": "Lindenweg"},
        "city": "Bonn",
        "state": "NRW",
        "country": "Germany",
        "postcode": 53111,
        "coordinates": {"latitude": "50.7374", "longitude": "7.0982"},
        "timezone": {"offset": "+1:00", "description": "Central Europe"},
    },
    "email": "ada@example.com",
    "login": {
        "uuid": "u",
        "username": "zoe",
        "password": "login-marker",
        "salt": "s",
        "md5": "m",
        "sha1": "h1",
        "sha256": "h2",
    },
    "dob": {"date": "1993-07-02T09:04:18.674Z", "age": 30},
    "registered": {"date": "2012-03-05T00:07:09.001Z", "age": 12},
    "phone": "555-0100",
    "cell": "555-0101",
    "id": {"name": "NID", "value": "ID-1"},
    "picture": {"large": "l.jpg", "medium": "m.jpg", "thumbnail": "t.jpg"},
    "nat": "DE",
}

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def golden(**changes) -> dict:
    """The golden profile with top-level or dotted-path changes (None deletes nothing)."""
    prof = copy.deepcopy(GOLDEN)
    for path, value in changes.items():
        keys = path.split("__")
        node = prof
        for k in keys[:-1]:
            node = node[k]
        node[keys[-1]] = value
    return prof


def without(path: str) -> dict:
    prof = copy.deepcopy(GOLDEN)
    keys = path.split("__")
    node = prof
    for k in keys[:-1]:
        node = node[k]
    del node[keys[-1]]
    return prof


def payload(value) -> bytes | None:
    if value is None or isinstance(value, (bytes, bytearray)):
        return value
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value, ensure_ascii=False).encode("utf-8")


def messages(spark, payloads, start_seq: int = 0, minutes=None):
    """A message table with one row per payload (dict, text, bytes or None)."""
    rows = []
    for i, p in enumerate(payloads):
        seq = start_seq + i
        offset = minutes[i] if minutes is not None else seq
        rows.append((seq, 0, BASE_TIME + dt.timedelta(minutes=offset), None, payload(p)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)

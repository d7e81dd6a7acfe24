"""People behind several emails, users with keys of their own, and profiles that depart from the schema."""

from __future__ import annotations

import glob
import json
import random
import tempfile
from collections import defaultdict

from example_key import TEST_KEY
from profiles import GOLDEN, golden, messages, without
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.operators.drift import departures
from profileflow.operators.people import link_people, linked_groups
from profileflow.plans.consumer import run_consumer_batch
from profileflow.plans.privacy import consume_under_user_keys
from profileflow.schemas import ENCRYPTED_COLUMNS, HISTORY_COLUMNS
from profileflow.sinks import store, user_keys


def groups(members, links):
    """Least member of the group of each, by joining sets."""
    own = {m: {m} for m in members}
    for a, b in links:
        both = own[a] | own[b]
        for m in both:
            own[m] = both
    return {m: min(g) for m, g in own.items()}


def test_linked_groups(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    links = chain + [(100 + rng.randint(0, 60), 100 + rng.randint(0, 60)) for _ in range(50)] + [(200, 200 + i) for i in range(60)]
    rng.shuffle(links)
    found = {r["member"]: r["least"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    members = {m for a, b in links if a != b for m in (a, b)}
    assert found == {m: g for m, g in groups(members | {m for x in links for m in x}, links).items() if m in members}


def test_people_share_contacts(spark):
    rng = random.Random(4)
    profiles = []
    for i in range(120):  # made-up people, some with old versions that link them
        number = lambda n: rng.choice(["", *map(str, range(n))])
        profiles.append(golden(email=f"u{i % 70}@example.com", phone=number(300), cell=number(300), id__name=rng.choice(["", None, "A", "B"]), id__value=number(60)))
    out = run_consumer_batch(spark, messages(spark, profiles), tempfile.mkdtemp(prefix="linked-"), "a", TEST_KEY)
    found = link_people(store.read_history(spark, out.history), TEST_KEY)
    clear = lambda c: crypto.decrypt(F.col(c), TEST_KEY)
    rows = found.select(clear("email"), clear("person"), "emails").collect()
    holders = defaultdict(list)
    for p in profiles:
        for kind, value in (("phone", p["phone"]), ("cell", p["cell"]), (p["id"]["name"], p["id"]["value"])):
            if kind and value:
                holders[kind, value].append(p["email"])
    same = groups({p["email"] for p in profiles}, [(own[0], o) for own in holders.values() for o in own])
    teams = defaultdict(set)
    for member, least in same.items():
        teams[least].add(member)
    people = defaultdict(set)
    for email, person, n in rows:
        people[person].add(email)
        assert n == len(teams[same[email]])
    assert {frozenset(x) for x in people.values()} == {frozenset(x) for x in teams.values()} and len(teams) > 5
    # The least email is that of the stored values, as they are.
    assert {r["person"] for r in found.collect()} == {r[0] for r in found.groupBy("person").agg(F.min("email")).select("min(email)").collect()}


def test_destroyed_keys_make_users_unreadable(spark):
    root = tempfile.mkdtemp(prefix="user-keys-")
    emails = ["ada@example.com", " Ada@Example.com", "bob@example.com", "é@example.com"]
    people = [golden(email=e, name__first=e) for e in emails] + [without("phone")]
    out = consume_under_user_keys(spark, messages(spark, people), root, "a", TEST_KEY)
    path = f"{root}/user_keys"
    files = lambda: set(glob.glob(f"{root}/history/**/*.parquet", recursive=True)) | set(glob.glob(f"{root}/analytics/**/*.parquet", recursive=True))
    before, first = files(), {r["data_key"] for r in user_keys.known_keys(spark, path).where("person IS NOT NULL").collect()}
    assert len(first) == 3
    plain = run_consumer_batch(spark, messages(spark, people), tempfile.mkdtemp(prefix="one-key-"), "a", TEST_KEY)
    known = {r["seq"]: r for r in store.read_history(spark, plain.history).withColumns({c: crypto.decrypt(F.col(c), TEST_KEY) for c in ENCRYPTED_COLUMNS}).collect()}

    def seen(table):
        return {r["seq"]: r for r in user_keys.decrypt_per_user(table, user_keys.known_keys(spark, path), TEST_KEY).collect()}

    history, analytics = store.read_history(spark, out.history), store.read_analytics(spark, out.analytics)
    assert {s: [r[c] for c in HISTORY_COLUMNS] for s, r in seen(history).items()} == {s: [r[c] for c in HISTORY_COLUMNS] for s, r in known.items()}
    requests = spark.createDataFrame([("ADA@example.com",), ("nobody@example.com",), (None,)], "email string")
    for _ in range(2):
        user_keys.destroy_keys(spark, path, requests, TEST_KEY)
        for table in (history, analytics):
            for seq, row in seen(table).items():
                for c in ENCRYPTED_COLUMNS:
                    if c in table.columns:
                        assert row[c] == (None if seq < 2 else known[seq][c])
    assert files() == before
    left = {r["data_key"] for r in user_keys.known_keys(spark, path).where("person IS NOT NULL").collect()}
    assert len(left) == 2 and left < first
    # Whoever comes back gets a new key, which opens nothing from before.
    consume_under_user_keys(spark, messages(spark, people[:1], start_seq=9, minutes=[9]), root, "b", TEST_KEY)
    assert {s for s, r in seen(store.read_history(spark, out.history)).items() if r["email"]} == {2, 3, 9}


def plain_departures(value, expected, path=""):
    """(path, expected, found) of a profile, by walking it beside the golden one."""
    kind = lambda v: {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
    for key in value.keys() | expected.keys():
        where = f"{path}.{key}".lstrip(".")
        if key not in expected:
            yield where, None, kind(value[key])
        elif key not in value:
            yield where, kind(expected[key]), "absent"
        elif kind(value[key]) == kind(expected[key]) == "object":
            yield from plain_departures(value[key], expected[key], where)
        elif kind(value[key]) not in (kind(expected[key]), "null"):
            yield where, kind(expected[key]), kind(value[key])


def test_departures_from_the_schema(spark):
    expected = golden(location__postcode="1")
    texts = [
        json.dumps(p)
        for p in (
            GOLDEN, expected, golden(location=[1]), golden(dob=None), golden(name="x"), without("location__street"), golden(Email="x", **{"a.b": {"c": 1}}),
            golden(location__street__number="7", location__timezone={"new": None}), golden(gender=True), golden(nat=1.5), {}, golden(location__coordinates={}),
        )
    ]
    texts += [texts[1][:-1] + ', "nat": 5, "nat": {"x": 1}}', '{"a": "\\u00e9"}', texts[1] + " \n"]
    bad = ["", "[]", "null", "{", texts[0] + "}", texts[0] + texts[0], texts[0] + ', "~after~": 0}', None, b"\xff"]
    sent = messages(spark, [*texts, *bad])
    sent = sent.union(sent.where("seq % 2 = 0"))
    wanted = defaultdict(list)
    for seq, text in enumerate(texts):
        for d in plain_departures(json.loads(text), expected):
            wanted[d].append(seq)
    first = {r["seq"]: r["arrival_ts"] for r in sent.collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in departures(sent).collect()}
    assert found == {d: (len(s), first[min(s)], first[max(s)]) for d, s in wanted.items()}
    assert departures(sent.limit(0)).count() == 0

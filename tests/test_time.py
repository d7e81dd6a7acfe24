"""As-of joins, populations, gaps and period reports, compared with plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from example_key import TEST_KEY
from profiles import BASE_TIME, golden, messages
from pyspark.sql import functions as F

from profileflow.operators.asof import as_of_join
from profileflow.operators.history import current_at, users_by_latest_nationality
from profileflow.operators.population import population_by_day
from profileflow.plans.consumer import run_consumer_batch
from profileflow.sinks import store
from profileflow.streaming.gaps import feed_gaps, read_gaps, run_gap_stream

at = lambda minutes: BASE_TIME + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("busy_rows", [0, 100, 10**5])
@pytest.mark.parametrize("slot_seconds", [60, 7200, 10**7])
def test_as_of_join(spark, slot_seconds, busy_rows):
    rng = random.Random(2)
    # One user has most versions and most questions.
    users = ["busy"] * 8 + ["a", "b", "c", "unseen"]
    versions = {(rng.choice(users[:-1]), rng.randint(0, 999)): rng.choice(["DE", None]) for _ in range(500)}
    asked = [(i, rng.choice([*users, None]), rng.choice([None, *range(1000, 1010), *range(0, 1000, 7)])) for i in range(600)]
    asked += asked[:20]
    left = spark.createDataFrame([(i, u, t if t is None else at(t), "own") for i, u, t in asked], "id int, user string, time timestamp, _at string")
    right = spark.createDataFrame([(u, at(t), n, t) for (u, t), n in versions.items()], "user string, since timestamp, nat string, made int")
    found = Counter((r["id"], r["nat"], r["made"]) for r in as_of_join(left, right, "user", "time", "since", ["nat", "made"], slot_seconds, busy_rows).collect())

    def newest(user, time):
        made = max((t for u, t in versions if u == user and time is not None and t <= time), default=None)
        return versions.get((user, made)), made

    assert found == Counter((i, *newest(u, t)) for i, u, t in asked)
    assert as_of_join(left.limit(0), right, "user", "time", "since", ["nat"]).count() == 0
    assert as_of_join(left, right.limit(0), "user", "time", "since", ["nat"]).where("nat IS NULL").count() == len(asked)


def test_as_of_join_moves_versions_once(spark):
    rows = spark.range(9).selectExpr("id AS user", "timestamp_seconds(id) AS time")
    plan = as_of_join(rows, rows, "user", "time", "time", ["user"])._jdf.queryExecution().executedPlan().toString()
    # One shuffle for all rows; the other two are for the slots of busy keys.
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning(_by") <= 3


def test_every_day_is_what_its_last_moment_gives(spark):
    rng = random.Random(5)
    people = [golden(email=f"{rng.choice('aaab')}{rng.randint(0, 3)}@example.com", nat=rng.choice(["DE", "FR", None])) for _ in range(60)]
    out = run_consumer_batch(spark, messages(spark, people, minutes=[rng.randint(0, 15 * 1440) for _ in people]), tempfile.mkdtemp(prefix="days-"), "a", TEST_KEY)
    history = store.read_history(spark, out.history)
    found = defaultdict(dict)
    for r in population_by_day(history).collect():
        found[r["day"]][r["nat"]] = r["users"]
    first, last = history.select(F.min("ingest_date"), F.max("ingest_date")).first()
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(n)
        end = dt.datetime.combine(day, dt.time.max, dt.timezone.utc)
        assert found[day] == {r["nat"]: r["users"] for r in users_by_latest_nationality(current_at(history, end)).collect()}
    assert max(found) == last and population_by_day(history.limit(0)).count() == 0


def plain_gaps(rows, quiet):
    gaps = set()
    for part in {p for p, _ in rows}:
        times = sorted({t for p, t in rows if p == part})
        gaps |= {(part, a, b) for a, b in zip(times, times[1:], strict=False) if b - a > quiet}
    return gaps


def test_gaps_in_batches_of_any_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 2), rng.randint(0, 3000)) for _ in range(150)]
    rows += [(5, 0), (5, 60), (5, 121), (6, 10)] + rows[:9]  # exactly an hour, a minute more, and copies
    rng.shuffle(rows)
    frame = lambda some: spark.createDataFrame([(i, p, at(t), None, None) for i, (p, t) in enumerate(some)], "seq long, kafka_partition int, arrival_ts timestamp, msg_key binary, value binary")
    wanted = lambda some: {(p, at(a).replace(tzinfo=None), at(b).replace(tzinfo=None)) for p, a, b in plain_gaps(some, 60)}
    assert {tuple(r) for r in feed_gaps(frame(rows)).collect()} == wanted(rows)
    root = tempfile.mkdtemp(prefix="gaps-")
    for n in range(1, 8):
        # Each turn lands a few more messages, late ones among them, and goes on from the last.
        frame(rows[(n - 1) * 25 : n * 25]).coalesce(2).write.mode("append").parquet(f"{root}/landed")
        run_gap_stream(spark, f"{root}/landed", f"{root}/out", f"{root}/progress", max_files_per_trigger=1)
        assert {tuple(r) for r in read_gaps(spark, f"{root}/out").collect()} == wanted(rows[: n * 25])

"""Hot groups: a message copied many times and one account with most versions.

Results must stay exact, and the plans must fold hot groups inside each task before any
shuffle (partial aggregation or a partial group limit), never funnel them whole.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.operators import history as H
from profileflow.operators import profiles as P
from profileflow.plans.consumer import run_consumer_batch
from profileflow.sinks import store


def _skewed(spark):
    # Made-up traffic: one busy account with 600 versions, a few others, and one message
    # redelivered 400 times.
    payloads = [golden(email="busy@probe.example", nat="DE") for _ in range(600)]
    payloads += [golden(email=f"user{i}@x.example", nat="FR") for i in range(20)]
    minutes = list(range(600)) + [5 * i for i in range(20)]
    msgs = messages(spark, payloads, minutes=minutes).repartition(8)
    copies = msgs.where(F.col("seq") == 7).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.lit(400)))
    )
    return msgs.unionByName(copies.drop("_copy"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_and_busy_account_are_exact(spark):
    msgs = _skewed(spark)
    cur = P.curated_profiles(msgs, TEST_KEY)
    ana = P.analytics_rows(cur)
    assert ana.count() == 620
    assert ana.groupBy("seq").count().where(F.col("count") > 1).count() == 0
    root = tempfile.mkdtemp(prefix="skew-")
    out = run_consumer_batch(spark, msgs, root, "first", TEST_KEY)
    hist = store.read_history(spark, out.history)
    assert hist.count() == 620
    newest = {r.email: r.insertion_timestamp for r in H.newest_versions(hist, 1).collect()}
    busy = P.crypto.encrypt_literal("busy@probe.example", TEST_KEY)
    busy_text = spark.range(1).select(busy).first()[0]
    assert newest[busy_text] == dt.datetime(2024, 1, 1) + dt.timedelta(minutes=599)
    listed = H.newest_first(H.by_email(hist, "busy@probe.example", TEST_KEY)).orderBy("position").collect()
    assert [r.position for r in listed] == list(range(1, 601))
    assert listed[0].insertion_timestamp > listed[-1].insertion_timestamp


def test_hot_groups_fold_before_the_shuffle(spark):
    cur = P.curated_profiles(_skewed(spark), TEST_KEY)
    dedupe = _plan(P.analytics_rows(cur))
    assert "partial_first" in dedupe
    resolve = _plan(H.resolve_keys(P.history_rows(cur)))
    assert "WindowGroupLimit" in resolve and "Partial" in resolve

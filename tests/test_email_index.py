"""Lookups through the email index equal a search of the whole history, and open few files."""

from __future__ import annotations

import tempfile

from example_key import TEST_KEY
from profiles import golden, messages

from profileflow.operators.history import by_email
from profileflow.plans.consumer import run_consumer_batch
from profileflow.plans.privacy import access_export
from profileflow.sinks import email_index, store

DAY = 24 * 60


def consume(spark, root, load, emails, days, start=0):
    sent = messages(spark, [golden(email=e) for e in emails], start, minutes=[d * DAY for d in days])
    return run_consumer_batch(spark, sent, root, load, TEST_KEY).history


def seqs(rows):
    return sorted(row["seq"] for row in rows.collect())


def test_index_follows_the_history(spark):
    root, index = tempfile.mkdtemp(prefix="indexed-"), tempfile.mkdtemp(prefix="index-") + "/emails"
    emails = [f"user{i}@example.com" for i in range(8)]
    history = consume(spark, root, "1", [*emails, emails[0]], [0, 1, 2, 3, 4, 5, 6, 7, 3])
    look = lambda *wanted: email_index.versions_of(spark, history, index, wanted, TEST_KEY)
    whole = lambda email: seqs(by_email(store.read_history(spark, history), email, TEST_KEY))

    # Without an index every file is searched.
    assert seqs(look(emails[0])) == whole(emails[0]) == [0, 8]
    assert email_index.refresh(spark, history, index) == len(store.read_history(spark, history).inputFiles())
    assert email_index.refresh(spark, history, index) == 0
    assert seqs(look(emails[0])) == [0, 8]
    assert len(look(emails[0]).inputFiles()) == 2
    assert len(look(emails[5]).inputFiles()) == 1
    assert seqs(look(emails[5], emails[6], emails[5], "nobody@example.com")) == [5, 6]
    assert seqs(look("nobody@example.com")) == seqs(look()) == []

    # A later load adds a version, and replaces one with the same time, whose date is rewritten.
    consume(spark, root, "2", [emails[0], emails[5]], [9, 5], start=100)
    for _ in range(2):
        assert seqs(look(emails[0])) == whole(emails[0]) == [0, 8, 100]
        assert seqs(look(emails[5])) == whole(emails[5]) == [101]
        assert email_index.refresh(spark, history, index) in (0, 2)
    assert len(look(emails[5]).inputFiles()) == 1


def test_stopped_refresh_is_repeated(spark):
    root, index = tempfile.mkdtemp(prefix="indexed-"), tempfile.mkdtemp(prefix="index-") + "/emails"
    history = consume(spark, root, "1", ["a@example.com", "b@example.com"], [0, 1])
    email_index.refresh(spark, history, index)
    # Users were written, but the note of their files was not.
    stopped = tempfile.mkdtemp(prefix="index-") + "/emails"
    spark.read.parquet(f"{index}/users").write.parquet(f"{stopped}/users")
    for _ in range(2):
        assert seqs(email_index.versions_of(spark, history, stopped, ["b@example.com"], TEST_KEY)) == [1]
        email_index.refresh(spark, history, stopped)


def test_export_is_readable(spark):
    root, index = tempfile.mkdtemp(prefix="indexed-"), tempfile.mkdtemp(prefix="index-") + "/emails"
    history = consume(spark, root, "1", ["a@example.com", "b@example.com"], [0, 1])
    (row,) = access_export(spark, history, index, ["b@example.com"], TEST_KEY).collect()
    assert (row["email"], row["phone"], row["cell"]) == ("b@example.com", "555-0100", "555-0101")

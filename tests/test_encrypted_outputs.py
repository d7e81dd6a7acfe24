"""Encrypted outputs decrypt to the plaintext queries' values; nothing else is kept."""

from __future__ import annotations

from example_key import TEST_KEY
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.plans import messages


def test_encrypt_pii_round_trips(spark, odd):
    enc = messages.encrypt_pii(spark, odd, TEST_KEY)
    plain = messages.flatten_profile(spark, odd).select("seq", "email", "phone", "cell")
    names = messages.complete_name(spark, odd)
    addresses = messages.complete_address(spark, odd)
    joined = (
        enc.select(
            "seq",
            *[crypto.decrypt(F.col(c), TEST_KEY).alias(f"d_{c}") for c in ("email", "phone", "cell", "complete_name", "complete_address")],
            *[F.length(F.unbase64(c)).alias(f"n_{c}") for c in ("email",)],
        )
        .join(plain, "seq")
        .join(names, "seq")
        .join(addresses, "seq")
    )
    rows = joined.collect()
    assert len(rows) == enc.count() > 0
    for r in rows:
        assert (r.d_email, r.d_phone, r.d_cell) == (r.email, r.phone, r.cell)
        assert (r.d_complete_name, r.d_complete_address) == (r.complete_name, r.complete_address)
        assert r.n_email == 16 * (len(r.email.encode("utf-8")) // 16 + 1)


def test_reencrypted_twice(spark, sf0001):
    once = messages.encrypt_pii(spark, sf0001, TEST_KEY).select("seq", F.col("complete_name").alias("once"))
    twice = messages.reencrypt_pii(spark, sf0001, TEST_KEY)
    back = twice.select("seq", crypto.decrypt(F.col("complete_name"), TEST_KEY).alias("back")).join(once, "seq")
    assert back.where(F.col("back") != F.col("once")).count() == 0
    assert back.count() > 0


def test_minimised_tables_hold_only_their_columns(spark, sf0001):
    hist = messages.minimise_history(spark, sf0001, TEST_KEY)
    ana = messages.minimise_analytics(spark, sf0001, TEST_KEY)
    for banned in ("name_title", "login_password", "dob_age", "picture_large", "location_coordinates_latitude"):
        assert banned not in hist.columns and banned not in ana.columns
    assert not {"email", "phone", "cell"} & set(ana.columns)
    assert len(hist.columns) == 20 and len(ana.columns) == 20

"""Derived columns of one profile and the column encryption."""

from __future__ import annotations

import datetime as dt

from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.operators import profiles as P
from profileflow.schemas import PROFILE_SCHEMA


def _plain(spark, payloads):
    return {r.seq: r for r in P.plain_profiles(messages(spark, payloads)).collect()}


def test_golden_record(spark):
    r = _plain(spark, [golden()])[0]
    assert r.reject_reason is None
    assert r.complete_name == "Zoë Müller"
    assert r.complete_address == "42, Lindenweg, Bonn, NRW, Germany, 53111"
    assert r.dob_date == dt.datetime(1993, 7, 2, 9, 4, 18, 674000)
    assert (r.dob_year, r.dob_month, r.dob_day, r.dob_hours, r.dob_minutes) == ("1993", "7", "2", "9", "4")
    assert r.registration_date == dt.datetime(2012, 3, 5, 0, 7, 9, 1000)
    assert r.age == 31
    assert r.email_domain == "example.com"
    assert r.timezone_offset == "+1:00" and r.nat == "DE" and r.id_value == "ID-1"


def test_completed_years(spark):
    rows = P.parsed(messages(spark, [golden()]), PROFILE_SCHEMA).select(
        F.col("dob.age").alias("stated"),
        P.derive.completed_years(F.col("dob_date")).alias("computed"),
    ).collect()
    assert (rows[0].stated, rows[0].computed) == (30, 30)


def test_leap_day_birthday_is_reached_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 2, 29, 12, 0),)], "d timestamp")
    from profileflow.functions.derive import completed_years

    before = df.select(completed_years(F.col("d"), dt.date(2023, 2, 28))).first()[0]
    on = df.select(completed_years(F.col("d"), dt.date(2023, 3, 1))).first()[0]
    assert (before, on) == (22, 23)


def test_name_and_address_parts(spark):
    rows = _plain(
        spark,
        [
            golden(name__first=None),
            golden(name__first=None, name__last=None),
            golden(location__state=None),
            golden(location__state=""),
            golden(location__street__number="42"),
            golden(name__first=" Zoé"),
        ],
    )
    assert rows[0].complete_name == "Müller"
    assert rows[1].complete_name == ""
    assert rows[2].complete_address == "42, Lindenweg, Bonn, Germany, 53111"
    assert rows[3].complete_address == "42, Lindenweg, Bonn, , Germany, 53111"
    assert rows[4].complete_address == "Lindenweg, Bonn, NRW, Germany, 53111"
    assert rows[4].reject_reason is None
    assert rows[5].complete_name == " Zoé Müller"


def test_dates_with_offset_and_junk(spark):
    rows = _plain(
        spark,
        [
            golden(dob__date="1993-07-02T11:04:18.674+02:00"),
            golden(registered__date="soon"),
            golden(dob__date="1993-07-02T09:04:18.67Z"),
            golden(dob__date="1993-02-30T09:04:18.674Z"),
        ],
    )
    assert rows[0].dob_date == dt.datetime(1993, 7, 2, 9, 4, 18, 674000)
    assert rows[1].registration_date is None and rows[1].reject_reason is None
    assert rows[2].reject_reason == "bad_dob"
    assert rows[3].reject_reason == "bad_dob"


def test_email_domain_rules(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [("a@Mail.Example",), ("a@b.example ",), ("no-at",), ("ends@",), (None,), ("x@y@Z.org",)], "e string"
    )
    got = [r[0] for r in df.select(P.derive.email_domain(F.col("e"))).collect()]
    assert got == ["mail.example", "b.example ", None, None, None, "z.org"]


def test_aes_vectors(spark):
    df = spark.createDataFrame([("ada@example.com",), ("Zoë Müller",), ("",)], "s string")
    enc = df.select(crypto.encrypt(F.col("s"), TEST_KEY).alias("c"))
    hexes = [r[0] for r in enc.select(F.hex(F.unbase64("c"))).collect()]
    assert hexes == [
        "66DD4F7D87C95E6DEA16D3C64EA0F495",
        "4C549DAAF0D2A796E364DF40A6DCAAD6",
        "954F64F2E4E86E9EEE82D20216684899",
    ]


def test_long_ciphertext_has_no_line_breaks_and_round_trips(spark):
    text = "Straße " * 40
    df = spark.createDataFrame([(text,), (None,)], "s string")
    out = df.select(crypto.encrypt(F.col("s"), TEST_KEY).alias("c")).select(
        "c", crypto.decrypt(F.col("c"), TEST_KEY).alias("p"), F.length(F.unbase64("c")).alias("n")
    ).collect()
    assert "\n" not in out[0].c and "\r" not in out[0].c
    assert out[0].p == text
    n_bytes = len(text.encode("utf-8"))
    assert out[0].n == 16 * (n_bytes // 16 + 1)
    assert out[1].c is None


def test_randomised_fields_round_trip_and_hide_equal_values(spark):
    from profiles import golden as g

    rows = P.curated_profiles(messages(spark, [g(), g()]), TEST_KEY, randomised=("phone",)).collect()
    assert rows[0].email == rows[1].email
    assert rows[0].phone != rows[1].phone
    back = spark.createDataFrame([(rows[0].phone,)], "c string").select(
        crypto.decrypt(F.col("c"), TEST_KEY, crypto.RANDOMISED)
    )
    assert back.first()[0] == "555-0100"

"""Strict timestamp readers for the text dates of profiles and stored documents.

Spark's datetime patterns are lenient (``SSS`` also takes two fraction digits), so each
reader first checks the exact written form with a regular expression and only then lets
``try_to_timestamp`` check that the calendar time exists. Both steps are JVM
expressions inside whole-stage code generation; a bad value gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth and registration times of a profile: millisecond ISO text ending in Z or +HH:MM/-HH:MM.
ISO_MILLIS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# The three text forms earlier analytics writers used for stored dates (all UTC).
STORED_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
STORED_MILLIS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
STORED_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _try_ts(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_iso_millis(text: Column) -> Column:
    """The instant named by ``yyyy-MM-ddTHH:mm:ss.SSS`` + ``Z`` or an offset; NULL otherwise.

    The offset is applied ("...T11:00:00.000+02:00" is 09:00 UTC), so the value does not
    depend on the session zone.
    """
    return F.when(text.rlike(ISO_MILLIS_RE), _try_ts(text, ISO_MILLIS_PATTERN))


def parse_stored_date(text: Column) -> Column:
    """Read a stored date text in any of its three UTC forms; NULL for anything else.

    The zone-less forms are read as UTC by appending ``Z``, independent of the session zone.
    """
    return (
        F.when(text.rlike(STORED_ISO_RE), _try_ts(text, ISO_MILLIS_PATTERN))
        .when(
            text.rlike(STORED_MILLIS_RE),
            _try_ts(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSXXX"),
        )
        .when(
            text.rlike(STORED_SECONDS_RE),
            _try_ts(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ssXXX"),
        )
    )


def insertion_time(arrival_ts: Column) -> Column:
    """Insertion time of both stores: the message's own arrival time, cut to the millisecond.

    Taken from the message, not the clock, so reruns and both stores agree.
    """
    return F.date_trunc("millisecond", arrival_ts)

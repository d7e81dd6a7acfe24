"""Derived profile columns: display name, address line, birth-date parts, ages, domain.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Birth-date parts are taken in the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def complete_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL parts are skipped, none gives ''."""
    return F.concat_ws(" ", first, last)


def complete_address(
    number: Column, street: Column, city: Column, state: Column, country: Column, postcode: Column
) -> Column:
    """The six address parts joined by ', '; NULL parts are skipped, empty ones kept."""
    return F.concat_ws(", ", number.cast("string"), street, city, state, country, postcode)


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour and minute of ``ts`` as unpadded decimal text."""
    return {
        "dob_year": F.year(ts).cast("string"),
        "dob_month": F.month(ts).cast("string"),
        "dob_day": F.dayofmonth(ts).cast("string"),
        "dob_hours": F.hour(ts).cast("string"),
        "dob_minutes": F.minute(ts).cast("string"),
    }


def year_difference_age(dob: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Age as the analytics store defines it: as-of year minus birth year, birthday ignored."""
    return (F.lit(as_of.year) - F.year(dob)).cast("int")


def completed_years(dob: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Whole years from the birth date to ``as_of``.

    The birthday counts once its month and day are reached, so a 29 February birthday is
    reached on 1 March in other years.
    """
    before_birthday = (F.lit(as_of.month) < F.month(dob)) | (
        (F.lit(as_of.month) == F.month(dob)) & (F.lit(as_of.day) < F.dayofmonth(dob))
    )
    return (F.lit(as_of.year) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@'; NULL without an '@' or when nothing follows it.

    White space is kept as given.
    """
    domain = F.substring_index(email, "@", -1)
    return F.when(email.contains("@") & (F.length(domain) > 0), F.lower(domain))

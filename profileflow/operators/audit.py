"""Audit of stored outputs for plaintext personal data.

Every stored row is joined back (on ``seq``) to the plaintext contact fields and password
of the message that produced it; a text column leaks when its value contains that email
or equals that phone, cell or password. The join is a shuffle on ``seq`` over narrow
rows; the result has one row per table and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PlaintextLeak(RuntimeError):
    """Raised when an audited table holds plaintext personal data."""


def secrets_by_seq(parsed: DataFrame) -> DataFrame:
    """Plaintext email, phone, cell and password per message (internal to the audit)."""
    return parsed.select(
        "seq",
        F.col("email").alias("_email"),
        F.col("phone").alias("_phone"),
        F.col("cell").alias("_cell"),
        F.col("login.password").alias("_password"),
    ).dropDuplicates(["seq"])


def _leaks(value: F.Column) -> F.Column:
    """Whether a stored value holds the email or is one of the others; an empty secret cannot leak."""
    hit = value.contains(F.nullif(F.col("_email"), F.lit("")))
    for secret in ("_phone", "_cell", "_password"):
        hit = F.coalesce(hit, F.lit(False)) | ((value != "") & (value == F.col(secret)))
    return F.coalesce(hit, F.lit(False))


def audit_table(table: DataFrame, name: str, secrets: DataFrame) -> DataFrame:
    """Leak count per text column of ``table`` (which must carry ``seq``)."""
    text_cols = [
        f.name
        for f in table.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in ("load_id",)
    ]
    joined = table.join(secrets, "seq", "left")
    counts = joined.agg(*[F.count_if(_leaks(F.col(c))).alias(c) for c in text_cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in text_cols)
    return counts.select(
        F.lit(name).alias("output_table"),
        F.expr(f"stack({len(text_cols)}, {pairs}) AS (column_name, leaks)"),
    )


def assert_no_leaks(report: DataFrame) -> DataFrame:
    """Fail when any audited column leaks.

    The report has one row per table and column (a few dozen rows), so it is computed once
    and returned as a small local DataFrame.
    """
    rows = report.collect()
    bad = [r for r in rows if r.leaks > 0]
    if bad:
        details = ", ".join(f"{r.output_table}.{r.column_name}={r.leaks}" for r in bad)
        raise PlaintextLeak(f"plaintext personal data found: {details}")
    return report.sparkSession.createDataFrame(rows, report.schema)

"""Made-up documents for the tests: invented words, copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def documents(seed: int = 1) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(60)
    rows = [text(rng.randint(5, 200)) for _ in range(30)]
    rows += [f"{text(20)}\n{passage}  {text(rng.randint(0, 30))}" for _ in range(12)]
    rows += [rows[3], rows[3], rows[31], rows[4].replace(" ", "\n"), rows[5].upper(), rows[6][:-5], passage, passage + " " + passage]
    rows += [None, "", " \n\t", "x", "a b c", "word " * 400, "é" * 300, text(6000)]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows, strict=True))


def frame(spark, rows=None):
    """The documents with the columns of the table, and extra ones whose names clash."""
    rows = documents() if rows is None else rows
    made = [(i, t, "en" if i % 3 else None, f"s{i % 4 // 2}", len(t or ""), 0.5, "k") for i, t in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(3)

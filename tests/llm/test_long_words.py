"""Very long words, lines and runs of spaces, made up to bring out what short texts don't."""

from __future__ import annotations

import os

import pytest
from made_up import frame
from pyspark.sql import functions as F

from profileflow.llm import contamination, licences, passages, tokens


def twins() -> tuple[str, str]:
    """Two words whose sums of powers are equal modulo 2^64, whatever the powers are of."""
    one, two = "a", "b"
    while len(one) < 2048:
        one, two = one + two, two + one
    return one, two


def test_different_long_words_are_told_apart(spark):
    one, two = twins()
    rest = " ".join(f"w{i}" for i in range(19))
    rows = [(1, f"{one} {rest}"), (2, f"{two} {rest}"), (3, f"{one}\n{rest}")]
    found = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(frame(spark, rows)).collect()}
    assert found == {1: 0, 2: 0, 3: 20}
    item = spark.createDataFrame([(7, f"{one} " + " ".join(f"w{i}" for i in range(12)))], "item_id long, text string")
    hits = {r["key"]: r["n_hit"] for r in contamination.search(contamination.build_index(frame(spark, rows)), item).collect()}
    assert hits == {1: 13, 2: 0, 3: 13}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_tokens_of_long_white_space(spark):
    with open(tokens.default_vocabulary(), "rb") as file:
        encoding, _ = tokens._encoding(file.read())
    for space in (" " * 3000, "\n" * 3000, " \n " * 700, "\t" * 999 + " "):
        for text in (space, "a" + space, space + "b", f"é{space}b, {space}\x1c{space}"):
            assert tokens.encode(encoding, text) == encoding.encode_ordinary(text)
    found = tokens.section_tokens(frame(spark, [(1, "x" + " " * 1_000_000 + "y"), (2, " " * 1_000_000)])).collect()
    assert all(r["n_tokens"] == sum(r["sections"]) > 0 for r in found)


def test_one_long_line_of_notices(spark):
    line = "Sold as is. " * 20 + "Released under the MIT License. " + "No license for the cat, permission or not, is in it. " * 3000
    df = spark.createDataFrame([(0, "a/one", line), (1, "a/two", "x")], "doc_id long, path string, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.licences(df, F.col("path")).collect()}
    assert found == {0: "MIT", 1: None}
    spans = licences._spans(df.where("doc_id = 0").selectExpr("sha2(text, 256) line", "text words"), [5, 12])
    assert max(len(str(r)) for r in spans.collect()) < 400

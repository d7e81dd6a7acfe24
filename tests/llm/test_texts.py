"""The other text operators, against brute force, exact sums or held-out labels."""

from __future__ import annotations

import os
import random
import re

import pytest
from made_up import documents, frame
from pyspark.sql import functions as F

from profileflow.llm import contamination, licences, links, mixing, quality, queries, tokens


def test_benchmark_passages(spark):
    lower = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = documents()
    long = [t for _, t in docs if t and len(t.split()) > 60]
    items = [(0, " ".join(long[0].split()[5:40])), (1, " ".join(long[1].split()[:8]).upper()), (1, "x"), (2, None), (3, ""), (None, long[2][:300])]
    windows = {}
    for item, text in items:
        own = lower(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(item)
    expected = {}
    for doc, text in docs:
        own, hit, found = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if named := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= named - {None}
        expected[doc] = len(own), len(hit), found
    index = contamination.build_index(frame(spark))
    passages = spark.createDataFrame(items, "item_id long, text string")
    got = lambda: {r["key"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in contamination.search(index, passages).collect()}
    assert got() == expected
    # The same in many passes over the index.
    whole, contamination.PASS_WORDS = contamination.PASS_WORDS, 20
    try:
        assert got() == expected
    finally:
        contamination.PASS_WORDS = whole


def test_passages_close_by(spark):
    docs = [(1, "one two three four five six"), (2, "six " + "x " * 60 + "one two three four"), (3, None), (4, "five two")]
    items = [
        (1, "six five unheard four three one"),  # one word is in no text
        (2, "six never seen before"),
        (3, ""),
        (4, "five two"),
    ]
    index = contamination.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = contamination.search(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["key"]: set(r["near_items"]) for r in found} == {1: {1, 4}, 2: set(), 3: set(), 4: {4}}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        own = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        rows.append((i, " ".join(own) + "." if i % 2 else " ".join(w.upper() + "!!" for w in own), i % 2))
    df = spark.createDataFrame([*rows, (400, None, None), (401, "", 7)], "doc_id long, text string, label int")
    described = quality.describe(df, keep=("doc_id", "label"))
    scores = quality.score(described, quality.fit(described.where("doc_id % 5 != 0"))).collect()
    assert len(scores) == 402 and all(0 <= r["score"] <= 1 for r in scores)
    held = [r for r in scores if r["doc_id"] % 5 == 0 and r["doc_id"] < 400]
    assert sum((r["score"] >= 0.3) == r["label"] for r in held) >= 0.97 * len(held)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["en"] * 6 + ["fr", None]), rng.choice("aaab")) for i in range(20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("probability", F.lit("old"))
    groups = {"source": (F.col("source"), 0.0), "lang": (F.col("lang"), {"en": 0.5, "fr": 0.3})}
    drawn = mixing.sample_to_targets(df, groups, mixing.token_count("text")).withColumn("n", mixing.token_count("text"))
    total = drawn.agg(F.sum("n")).first()[0]
    share = lambda c: {r[0]: r[1] / total for r in drawn.groupBy(c).agg(F.sum("n")).collect()}
    assert share("source") == pytest.approx({"a": 0.5, "b": 0.5}, abs=0.04)
    assert share("lang") == pytest.approx({"en": 0.5, "fr": 0.3, None: 0.2}, abs=0.04)
    assert mixing.sample_to_targets(df.limit(0), groups, mixing.token_count("text")).count() == 0


def test_tiny_sources_come_whole_and_leave_the_rest(spark):
    rows = [(i, "w " * 10, "ab"[i % 4 == 0]) for i in range(4000)] + [(5000 + i, "w", f"tiny{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.sample_to_targets(df, {"source": (F.col("source"), 0.5)}, mixing.token_count("text"), size=0.4).collect()
    assert sum(len(r["text"].split()) for r in drawn) == pytest.approx(0.4 * 40020, rel=0.06)
    assert sum(r["source"].startswith("tiny") for r in drawn) == 20
    assert all(0 < r["probability"] <= 1 for r in drawn)


def test_mix_draws_every_language(spark):
    langs = ["en"] * 60 + ["fr", "de", "es"] * 12 + ["it", "pt", None, None]
    df = spark.createDataFrame([(i, "w w w", x, "a") for i, x in enumerate(langs * 5)], "doc_id long, text string, lang string, source string")
    assert {r["lang"] for r in queries.mixed(df).collect()} == set(langs)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_section_tokens_add_up(spark):
    docs = dict(documents())
    docs[5000] = "one\n\n\ntwo \n\n x\n"
    found = {r["doc_id"]: r for r in tokens.section_tokens(frame(spark, list(docs.items()))).collect()}
    assert found.keys() == docs.keys()
    with open(tokens.default_vocabulary(), "rb") as file:
        encoding, _ = tokens._encoding(file.read())
    for doc, text in docs.items():
        text = text or ""
        assert found[doc]["n_tokens"] == sum(found[doc]["sections"]) == len(encoding.encode_ordinary(text))
        assert len(found[doc]["sections"]) == len(re.findall(r"[^\n]*\n|[^\n]+$", text))
    assert found[5000]["crossing"] > 0


def test_url_rules_and_trust(spark):
    rules = {"good.org/": "allow", "bad.org/": "block", "bad.org/ok/": "allow", "x.bad.org/ok/no/": "block"}
    link = '<a href="http://{}/">'
    pages = [
        ("http://GOOD.org/a?q#f", None, "good.org", "/a", "good.org/", "allow"),
        ("http://bad.org/b", "", "bad.org", "/b", "bad.org/", "block"),
        ("http://bad.org/c", "", "bad.org", "/c", "bad.org/", "block"),
        ("http://x.bad.org/ok/1", "", "x.bad.org", "/ok/1", "bad.org/ok/", "allow"),
        ("http://x.bad.org/ok/no/", "", "x.bad.org", "/ok/no/", "x.bad.org/ok/no/", "block"),
        ("http://notbad.org/", "", "notbad.org", "/", None, "allow"),
        ("http://friend.net/", link.format("bad.org"), "friend.net", "/", None, "block"),
        (None, None, "", "", None, "allow"),
        ("no host", link.format("bad.org"), "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in links.verdicts(df, rules).collect()}
    assert found == {i: p[2:] for i, p in enumerate(pages)}


def test_trust_and_distrust_over_a_graph_of_hosts(spark):
    draw = random.Random(5)
    names = [f"h{i}.test" for i in range(40)]
    rules = {"h0.test/": "allow", "h1.test/": "allow", "h2.test/": "block", "h3.test/": "block", "h4.test/bad/": "block"}
    pages, edges, seeds, sizes = [], {}, {}, dict.fromkeys(names, 0)
    for _ in range(300):
        own, path = draw.choice(names), draw.choice(["", "bad/1"])
        others = draw.sample(names, draw.choice([0, 1, 1, 2]))
        pages.append((len(pages), f"https://{own}/{path}", "".join(f"<a href='https://{o}/x'>" for o in others)))
        sizes[own] += 1
        verdict = next((v for r, v in rules.items() if f"{own}/{path}".startswith(r)), None)
        if verdict:
            seeds[verdict, own] = seeds.get((verdict, own), 0) + 1
        for other in set(others) - {own}:
            for edge in (("allow", own, other), ("block", other, own)):
                edges[edge] = edges.get(edge, 0) + 1
    total = {}
    for (kind, a, _), n in edges.items():
        total[kind, a] = total.get((kind, a), 0) + n
    scores = start = {seed: (1 - links.DAMPING) * n for seed, n in seeds.items()}
    for _ in range(links.STEPS):
        moved = dict(start)
        for (kind, a, b), n in edges.items():
            moved[kind, b] = moved.get((kind, b), 0) + links.DAMPING * n / total[kind, a] * scores.get((kind, a), 0)
        scores = moved
    least = (1 - links.DAMPING) * links.BLOCKED_SHARE
    bad = {h for h in names if scores.get(("block", h), 0) - scores.get(("allow", h), 0) > least * sizes[h]}
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    unruled = links.verdicts(table, rules).where("rule is null").collect()
    assert all(r["verdict"] == ("block" if r["host"] in bad else "allow") for r in unruled)
    assert {r["verdict"] for r in unruled if r["host"] not in ("h4.test",)} == {"allow", "block"}
    assert links.verdicts(table.limit(0), rules).collect() == []


def test_licences_and_inheritance(spark):
    filler = "\nsome words that say nothing of the kind" * 10
    rows = [
        ("a/LICENCE", "Released under the MIT License.", "MIT", "a/LICENCE"),
        ("a/b/one", "hello", "MIT", "a"),
        ("a/b/c/LICENCE", "Licensed under the Apache License, Version 2.0.", "Apache-2.0", "a/b/c/LICENCE"),
        ("a/b/c/two", None, "Apache-2.0", "a/b/c"),
        ("ab/three", "Licensed under CC BY-NC 4.0." + filler, "CC-BY-NC-4.0", "ab/three"),
        ("ab/four", "", None, None),
        (None, "the license to dance", None, None),
    ]
    df = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "doc_id long, path string, text string")
    found = {r["doc_id"]: (r["licence"], r["licensed_by"]) for r in licences.licences(df, F.col("path")).collect()}
    assert found == {i: r[2:] for i, r in enumerate(rows)}


def test_licence_inside_a_longer_line(spark):
    text = "The tool was written over many long winters. Released under the MIT License. Bread is baked fresh every morning" + " and sold" * 40
    df = spark.createDataFrame([(0, "a/one", text), (1, "a/two", "nothing here")], "doc_id long, path string, text string")
    found = {r["doc_id"]: (r["licence"], r["licensed_by"]) for r in licences.licences(df, F.col("path")).collect()}
    assert found == {0: ("MIT", "a/one"), 1: (None, None)}


def test_licence_versions_and_families(spark):
    rows = [
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
        ("Licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
        ("Licensed under the BSD 2-Clause License.", "BSD-2-Clause"),
        ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
        ("Licensed under the Mozilla Public License, version 1.1.", None),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ]
    df = spark.createDataFrame([(i, f"{i}/x", r[0]) for i, r in enumerate(rows)], "doc_id long, path string, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.licences(df, F.col("path")).collect()}
    assert found == {i: r[1] for i, r in enumerate(rows)}

"""Duplicate removal compared with brute force over made-up documents."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from made_up import documents, frame

from profileflow.llm import passages, simhash, substrings, vectors
from profileflow.llm.suffixes import SuffixArray

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def reachable(keys, linked):
    root = {k: k for k in keys}
    find = lambda k: k if root[k] == k else find(root[k])
    for a in keys:
        for b in keys:
            if a < b and linked(a, b) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def test_repeated_passages(spark):
    expected, seen = {}, set()
    for doc, text in sorted(documents()):
        own, gone = words(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[doc] = len(own), len(gone), [w for i, w in enumerate(own) if i not in gone]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["kept"])) for r in passages.remove_repeats(frame(spark)).collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert passages.remove_repeats(frame(spark, [])).count() == 0


def test_repeated_bytes(spark):
    expected, seen = {}, set()
    for doc, text in sorted(documents()):
        raw = (text or "").encode()
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen |= set(own)
        expected[doc] = len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(raw, gone, strict=True) if not g)
    found = substrings.remove_repeats(frame(spark)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert substrings.remove_repeats(frame(spark, [])).count() == 0


def test_common_phrase_does_not_fill_a_suffix_array(spark, monkeypatch):
    rng = np.random.default_rng(6)
    phrase, letters = "as the saying goes, ", list("abcdefgh ")
    near = ["".join(rng.choice(letters, 40)) for _ in range(12)]
    rows = [(i, near[rng.integers(12)] + phrase + near[rng.integers(12)] + "".join(rng.choice(letters, 9))) for i in range(300)]
    expected, seen = {}, set()
    for doc, text in rows:
        own = [text[i : i + 50] for i in range(len(text) - 49)]
        expected[doc] = len({j for i, s in enumerate(own) if s in seen for j in range(i, i + 50)})
        seen |= set(own)

    def small(text, depth):
        assert len(text) <= 20 * 85
        return SuffixArray(text, depth)

    monkeypatch.setattr(substrings, "SuffixArray", small)
    monkeypatch.setattr(substrings, "MOST_PIECES", 20, raising=False)
    found = substrings.remove_repeats(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == expected


def test_texts_that_share_only_a_phrase_are_not_sorted(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(i, "".join(rng.choice(list("abcdefgh "), 60)) + "as the saying goes, " + "".join(rng.choice(list("abcdefgh "), 60))) for i in range(40)]

    def none(text, depth):
        raise AssertionError("nothing here is repeated")

    monkeypatch.setattr(substrings, "SuffixArray", none)
    assert {r["n_removed"] for r in substrings.remove_repeats(frame(spark, rows)).collect()} == {0}


def test_suffix_order_and_shared_prefixes():
    rng = np.random.default_rng(3)
    for depth in (3, 10, 50) * 20:
        strings = [bytes(rng.integers(97, 97 + rng.integers(1, 5), rng.integers(0, 40)).astype(np.uint8)) for _ in range(8)]
        raw = b"\0".join([*strings, strings[0], b""])
        found = [(int(a), int(s)) for at, shared in SuffixArray(np.frombuffer(raw, np.uint8), depth) for a, s in zip(at, shared, strict=True)]
        assert sorted(a for a, _ in found) == [i for i, c in enumerate(raw) if c]
        suffix = [raw[a : raw.index(b"\0", a)][:depth] for a, _ in found]
        assert suffix == sorted(suffix)
        for (a, b), (_, shared) in zip(zip(suffix, suffix[1:], strict=False), found[1:], strict=True):
            same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert shared == same


def test_near_duplicate_fingerprints(spark):
    prints = {}
    for doc, text in documents():
        own = words((text or "").encode().translate(LOWER).decode())
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + 4]), 42) for i in range(max(1, len(own) - 3))] if own else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(frame(spark)).withColumn("hex", simhash.hex_digits("fingerprint")).collect()
    assert {r["doc_id"]: (r["hex"], r["component_id"]) for r in found} == {d: (f"{p:016x}", component[d]) for d, p in prints.items()}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("depth", [None, 18])
def test_close_fingerprints_of_many_kinds(spark, depth):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, False)) for b in base for n in (2, 4, 5, 7)]
    prints = sorted({*map(int, base), *near})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.near_fingerprints(spark.createDataFrame(rows, "first long, fingerprint long"), 4, depth).collect()
    linked = {frozenset((r["a"], r["b"])) for r in links}
    every = reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert reachable(range(len(prints)), lambda a, b: frozenset((a, b)) in linked) == every


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + 0.08 * rng.normal(size=16) * (i >= 40)).tolist(), i % 40 % 3) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None), (401, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = {i: (np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i < 300}
    linked = lambda a, b: a in sound and b in sound and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.93
    keys = [r[0] for r in rows]
    expected = {a: sum(linked(a, b) for b in keys if b != a) for a in keys}
    found = {r["vec_id"]: r for r in vectors.near_duplicates(df).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k]["n_links"] <= n for k, n in expected.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * sum(expected.values()) > 500
    assert vectors.near_duplicates(df.limit(0)).count() == 0

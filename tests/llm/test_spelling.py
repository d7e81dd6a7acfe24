"""Near words and their forms, compared with brute force over made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from made_up import frame

from profileflow.llm import spelling


def edits(word, letters):
    """Everything one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain(counts, shortest, least, factor=2):
    kept = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    letters = set("".join(kept))
    near = {w: [x for x in edits(w, letters) if x in kept] for w in kept}
    best = {w: min(near[w], key=lambda x: (-kept[x], x), default=None) for w in kept}
    form = {w: b if b and kept[b] >= factor * kept[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}


def made_up(seed=3):
    rng = random.Random(seed)
    stems = ["".join(rng.choices("aabcdé÷ÿ", k=rng.randint(1, 12))) for _ in range(300)]
    words = stems + [rng.choice(sorted(edits(rng.choice(stems), "abé"))) for _ in range(600)]
    words += ["a" * n for n in range(1, 14)] + ["ab" * 300, "ab" * 300 + "a", "b" + "ab" * 300]
    return {w: int(rng.paretovariate(0.7)) % 500 + 1 for w in words}


def test_variants(spark):
    counts = made_up()
    rows = [(w, n) for w, n in counts.items()] + [(None, 9), ("", 9)]
    words = spark.createDataFrame(rows, "word string, n int").selectExpr("word", "explode(sequence(1, n)) as near", "1 as key")
    for shortest, least in ((5, 3), (1, 1)):
        found = {r["word"]: tuple(r)[1:] for r in spelling.variants(words.repartition(4), shortest, least).collect()}
        assert found == plain({w: n for w, n in counts.items() if w}, shortest, least)
    assert sum(f[0] is not None for f in found.values()) > 100
    assert spelling.variants(words.limit(0)).count() == 0


def test_large_groups_are_compared_in_pieces(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    words = sorted({w for w in edits("abcdef", "xyz") | {"abcdef"} if w.startswith("abcd")}, key=len)
    rows = [w for w in words if len(w) in (6, 7)]
    table = pa.table({"size": [6] * len(rows), "part": [3] * len(rows), "key": [1] * len(rows), "word": rows, "n": range(len(rows))})
    table = table.cast(pa.schema([("size", pa.int32()), ("part", pa.int32()), ("key", pa.int64()), ("word", pa.string()), ("n", pa.int64())]))
    found = [(p["word"], p["near"]) for b in spelling._pairs(iter(table.to_batches(max_chunksize=3))) for p in b.to_pylist()]
    letters = set("abcdefxyz")
    wanted = {(a, b) for a in rows for b in edits(a, letters) & set(rows)}
    # Longer words are compared with each other elsewhere, and differences before the last part too.
    wanted = {(a, b) for a, b in wanted if min(len(a), len(b)) == 6 and a[:4] == b[:4]}
    assert len(found) == len(set(found)) and set(found) == wanted


def test_words_of_documents(spark):
    df = frame(spark, [(1, "The ÉCOLE l'été×x 9a"), (2, None), (3, ""), (4, "A-b")])
    found = Counter((r["doc_id"], r["word"]) for r in spelling.document_words(df.select("doc_id", "text")).collect())
    assert found == Counter([(1, "the"), (1, "École"), (1, "l"), (1, "été×x"), (1, "a"), (4, "a"), (4, "b")])

"""Personal data in made-up texts: patterns against plain expressions, the tagger on unseen sentences."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np

from profileflow.llm import crf, queries
from profileflow.llm import personal_data as P
from profileflow.llm.personal_data_examples import labelled_rows

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return found


def test_patterns():
    rng = random.Random(1)
    pieces = ["@", ".", "a", "b-", "_", "1", "23", "255", "256", "007", "+", "+1", " ", "  ", "-", "(", ")", "é", "4539148803436467", "0000 0000-00000000", "x@y.z", "1.2.3.4"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(20000)]
    assert all(P.pattern_spans(t) == plain(t) for t in texts)
    kinds = {k for t in texts for k, *_ in plain(t)}
    assert kinds == set(P.KINDS)


def test_long_runs_take_time_in_proportion():
    start = time.monotonic()
    for text in ("a" * 10**6 + "@", "1" * 10**6, "1." * 10**6, "+1" + " " * 10**6, "@" * 10**6, "a@" * 10**5, "1 " * 10**5):
        P.pattern_spans(text)
    assert time.monotonic() - start < 20


def test_decoding_finds_the_best_of_all_paths():
    rng = np.random.default_rng(4)
    labels = ("O", "B-x", "I-x", "B-y", "I-y")
    follow, begin = (np.where(ban, -1e4, rng.normal(size=ban.shape)).astype(np.float32) for ban in crf._forbidden(labels))
    field = crf.Field(labels, rng.normal(size=(crf.BUCKETS, 5)).astype(np.float32), follow, begin)
    sequences = [rng.integers(0, 9, n) for n in (0, 1, 5, 3, 5, 2)]
    for shapes, found in zip(sequences, field.decode(sequences), strict=True):
        emit = field.emit[crf.features(shapes)].sum(1)
        score = lambda path: sum(emit[i, p] + (follow[path[i - 1], p] if i else begin[p]) for i, p in enumerate(path))
        best = max(itertools.product(range(5), repeat=len(shapes)), key=score)
        assert tuple(found) == best


def test_tagger_on_unseen_values():
    rows = labelled_rows(4, seed=77)
    found = P.tagged_spans(P.default_tagger(), [t for t, _ in rows])
    wanted = [[s for s in spans if P.possible(s[0], t[s[1] : s[2]])] for t, spans in rows]
    right = sum(len(set(a) & set(b)) for a, b in zip(found, wanted, strict=True))
    assert right >= 0.95 * max(sum(map(len, found)), sum(map(len, wanted))) > 100


def test_documents(spark, tmp_path):
    # Made-up numbers. In the first text, the phone number runs into the address behind it.
    texts = {
        1: "é call +1 (826) 555-4081 190.137.223.204 du pain",
        2: "write to kim (at) example.org or ada@example.com",
        3: "nothing here, not even in 1999 or 3.14",
        4: None,
        5: "",
        6: "word " * 50000 + "10.0.0.1",
    }
    rows = [(i, t, 1, "x") for i, t in [*texts.items(), (3, texts[3])]]
    df = spark.createDataFrame(rows, "doc_id long, text string, key int, tagged string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_with_personal_data(spark, str(tmp_path)).collect()
    assert len(found) == 7
    for r in found:
        base = plain(texts[r["doc_id"]])
        name = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r["base_sha256"] == hashlib.sha256(name.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in P.KINDS] == [sum(k == b[0] for b in base) for k in P.KINDS]
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert spans == {1: "ip:25:40,phone:7:24", 2: "email:9:29,email:33:48", 3: "", 4: "", 5: "", 6: "ip:250000:250008"}
    assert P.find(df.limit(0)).count() == 0

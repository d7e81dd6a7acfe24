"""Queries over stored tables against plain Python, and every stage of the corpus pipeline."""

from __future__ import annotations

import hashlib
import re

import pytest
import xxhash
from made_up import SCHEMA, documents, frame

from profileflow.llm import queries

WORDS = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}
TEXTS = {key: text or "" for key, text in documents(7)}
sha = lambda data: hashlib.sha256(data).hexdigest()


def benchmark():
    long = [t for t in TEXTS.values() if len(t.split()) > 100]
    quotes = [" ".join(long[i].split()[20:50]).upper() for i in range(3)]
    return [("i2", quotes[0]), ("i10", quotes[1]), ("i3", quotes[2] + " unheard of"), ("i4", "a b c"), ("i5", None), ("i6", " . "), ("i7", "words that no document has")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    frame(spark, documents(7)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(key, int(len(text) > 200)) for key, text in TEXTS.items()]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(found, *columns):
    return {row[0]: tuple(row)[1:] for row in found.select("doc_id", *columns).collect()}


def repeated(items: dict, size: int, within: bool) -> dict:
    """By text, whether each item lies in a run that an earlier text (or place in the text) has."""
    seen, out = set(), {}
    for key in sorted(items):
        own, gone = set(), [False] * len(items[key])
        for i in range(len(gone) - size + 1):
            run = tuple(items[key][i : i + size])
            if run in seen or (within and run in own):
                gone[i : i + size] = [True] * size
            own.add(run)
        seen |= own
        out[key] = gone
    return out


def test_repeated_passages(spark, folder):
    words = {key: WORDS.findall(text) for key, text in TEXTS.items()}
    wanted = {
        key: (len(gone), sum(gone), sha(" ".join(w for w, g in zip(words[key], gone, strict=True) if not g).encode()))
        for key, gone in repeated(words, 20, within=True).items()
    }
    assert rows(queries.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == wanted


def test_repeated_bytes(spark, folder):
    data = {key: text.encode() for key, text in TEXTS.items()}
    wanted = {}
    for key, gone in repeated(data, 50, within=False).items():
        runs = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        wanted[key] = (len(gone), sum(gone), runs, sha(bytes(b for b, g in zip(data[key], gone, strict=True) if not g)))
    assert rows(queries.repeated_bytes(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == wanted


def quoted():
    """By text: words, quoted words, quoted items."""
    out = {}
    for key, text in TEXTS.items():
        words, items = ALNUM.findall(text.translate(UPPER)), set()
        hit = [False] * len(words)
        for item, quote in benchmark():
            own = ALNUM.findall((quote or "").translate(UPPER))
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i : i + size]) in windows:
                    hit[i : i + size] = [True] * size
                    items.add(item)
        out[key] = (len(words), sum(hit), items)
    return out


def test_benchmark_hits(spark, folder):
    wanted = {
        key: (n, hit, len(items), sha(",".join(sorted(items)).encode()), hit > 0 and 20 * hit >= n)
        for key, (n, hit, items) in quoted().items()
    }
    assert {w[4] for w in wanted.values()} == {True, False}
    found = queries.benchmark_hits(spark, folder)
    assert rows(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == wanted


def groups():
    """By text: fingerprint, and the smallest text that it is linked with."""
    prints = {}
    for key, text in TEXTS.items():
        words = WORDS.findall(text.translate(UPPER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {key: key for key in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == group:
            break
        group = new
    return {key: (f"{prints[key]:016x}", group[key]) for key in prints}


def test_near_duplicate_groups(spark, folder):
    assert rows(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == groups()


def test_pipeline_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    kept = lambda stage: stage(spark, docs, folder)
    ids = lambda found: sorted(row.doc_id for row in found.select("doc_id").collect())

    scores = rows(queries.quality_scores(spark, folder), "score", "predicted")
    good = kept(queries.keep_good_documents)
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in scores.values())
    assert ids(good) == sorted(key for key, (_, predicted) in scores.items() if predicted)

    single = kept(queries.keep_one_of_each_group)
    assert ids(single) == sorted(key for key, (_, group) in groups().items() if key == group)

    clean = kept(queries.without_benchmark_documents)
    assert ids(clean) == sorted(key for key, (n, hit, _) in quoted().items() if not hit or 20 * hit < n)

    cut = kept(queries.without_repeated_passages)
    gone = repeated({key: WORDS.findall(text) for key, text in TEXTS.items()}, 20, within=True)
    left = {key: [w for w, g in zip(WORDS.findall(TEXTS[key]), gone[key], strict=True) if not g] for key in TEXTS}
    assert {row.doc_id: WORDS.findall(row.text) for row in cut.collect()} == {k: v for k, v in left.items() if v or not gone[k]}
    for stage in (good, single, clean, cut):
        assert stage.columns == docs.columns

    drawn = kept(queries.drawn_for_the_mix)
    assert set(ids(drawn)) <= TEXTS.keys() and len(ids(drawn)) == len(set(ids(drawn)))


def test_stages_without_documents(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for stage in (queries.keep_one_of_each_group, queries.without_repeated_passages, queries.without_benchmark_documents):
        assert stage(spark, none, folder).count() == 0

"""Benchmark passages in a corpus, found through a positional inverted index.

:func:`build_index` turns texts into blocks. A block lists, for each term in it, the
positions at which the term stands, and is one row of a stored table, so an index of any
size is built and read by independent tasks.

:func:`search` looks for passages in it. A passage is cut into windows of consecutive words.
For each window the postings of its rarest term give the places where it could start; those of
the next rarest term, shifted by the distance between the two words, keep the places where
both agree; and so on until every word has been checked. The same lists answer which passages
have their rarest terms close together without being quoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.storage import stored
from profileflow.llm.words import LOWER, NOT_ALNUM, covered, find_words, hash_words, slices

# Words of passages that one pass over the index looks for; more passages take more passes.
PASS_WORDS = 2_000_000
# Blocks, of some megabytes each, that a task writes or reads at once.
FILE_BLOCKS = 8
# A passage is close by when this many of its rarest terms lie within NEAR_WORDS words. Terms that
# the corpus lacks don't count, but it has to have more than half of the passage's terms.
NEAR_TERMS, NEAR_WORDS = 4, 40


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The stored index of all words of all texts; a word is lower-cased letters and digits.

    Columns: ``keys`` and ``first`` (the block's texts and the position of each one's first
    word, with the end), ``terms`` (sorted 64-bit hashes), ``counts`` and ``positions``
    (term after term). Null texts have no words but keep their place in ``keys``.
    """

    def blocks(rows):
        for batch in rows:
            keys = batch.column(0)
            for a, b, data, texts in slices(batch.column(1)):
                words = find_words(LOWER[data], texts, NOT_ALNUM)
                hashes = hash_words(words).view(np.int64)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [_cell(keys.slice(a, b - a)), *map(_cell, (
                        words.first.astype(np.int32), terms, counts.astype(np.int32), order.astype(np.int32)
                    ))],
                    ["keys", "first", "terms", "counts", "positions"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, first array<int>, terms array<long>, counts array<int>, positions array<int>"
    return stored(docs.select(key, text).mapInArrow(blocks, schema), "postings", FILE_BLOCKS)


def _cell(values) -> pa.Array:
    """One list cell that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def search(
    index: DataFrame, passages: DataFrame, text: str = "text", key: str = "item_id", window: int = 13
) -> DataFrame:
    """What each indexed text has of the passages, one row per text.

    Columns: ``key`` (of the text), ``n_words``, ``n_hit`` (words inside any occurrence of any
    window of ``window`` words), ``items`` (passages with an occurring window) and
    ``near_items`` (passages whose rarest terms stand close together). A passage of fewer words
    is one window; one without words, or null, has none. Repeated passages and keys count
    once in the lists; a passage with a null key adds to ``n_hit`` only.

    Passages are read in passes of a fixed number of words, so their table may have any size.
    """
    found = [_one_pass(index, part, window) for part in _passes(passages.select(key, text))]
    if len(found) == 1:
        return found[0].drop("hits")
    # Further passes may hit the same words again, so their hit positions are united.
    both = found[0]
    for more in found[1:]:
        both = both.union(more)
    lists = {c: F.array_distinct(F.flatten(F.collect_list(c))) for c in ("hits", "items", "near_items")}
    out = both.groupBy("key").agg(F.first("n_words").alias("n_words"), *(v.alias(k) for k, v in lists.items()))
    return out.select("key", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")


class _Passages:
    """Windows and terms of a bounded number of passages."""

    def __init__(self, keys: list, texts: list[str | None]):
        column = pa.array(texts, pa.large_string())
        self.keys, words, first = keys, [], [0]
        for _, _, data, at in slices(column):
            found = find_words(LOWER[data], at, NOT_ALNUM)
            words.append(hash_words(found).view(np.int64))
            first.extend(first[-1] + found.first[1:])
        self.words = np.concatenate(words) if words else np.zeros(0, np.int64)
        self.first = np.array(first)
        self.terms, self.ids = np.unique(self.words, return_inverse=True)

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and passage of every window."""
        n = np.diff(self.first)
        each = np.where(n > 0, np.maximum(n - window + 1, 1), 0)
        item = np.repeat(np.arange(len(n)), each)
        start = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + self.first[:-1][item]
        return start, np.minimum(n, window)[item], item


def _passes(passages: DataFrame) -> Iterator[_Passages]:
    keys, texts, size = [], [], 0
    for key, text in passages.toLocalIterator():
        keys.append(key)
        texts.append(text)
        size += len(text or "") // 6
        if size >= PASS_WORDS:
            yield _Passages(keys, texts)
            keys, texts, size = [], [], 0
    yield _Passages(keys, texts)


def _one_pass(index: DataFrame, passages: _Passages, window: int) -> DataFrame:
    terms, ids, keys = passages.terms, passages.ids, passages.keys
    starts, lengths, items = passages.windows(window)

    def frequencies(rows):
        total = np.zeros(len(terms), np.int64)
        for batch in rows:
            for own, counts in zip(batch.column(0), batch.column(1), strict=True):
                own, counts = own.values.to_numpy(), counts.values.to_numpy()
                place, known = _find(own, terms)
                total[known] += counts[place]
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total)], ["term", "n"])

    # One count per term of the passages, of which a pass has a bounded number.
    counted = index.select("terms", "counts").mapInArrow(frequencies, "term long, n long")
    common = np.zeros(len(terms), np.int64)
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        common[np.searchsorted(terms, term)] = n
    # The words of each window from the rarest to the commonest, as distances from its start.
    width = int(lengths.max(initial=1))
    away = np.arange(width)
    rarity = np.where(away < lengths[:, None], common[ids[np.minimum(starts[:, None] + away, max(len(ids) - 1, 0))]] if len(ids) else 0, np.iinfo(np.int64).max)
    rarest = np.argsort(rarity, axis=1, kind="stable")
    near = [_near_terms(np.unique(ids[a:b]), common) for a, b in zip(passages.first[:-1], passages.first[1:], strict=True)]
    kind = index.schema["keys"].dataType.elementType
    item_kind = pa.array(keys).type if any(k is not None for k in keys) else pa.int64()
    item_name = {pa.string(): "string"}.get(item_kind, "long")

    def batches(rows):
        for batch in rows:
            for doc_keys, first, own, counts, positions in zip(*batch.columns, strict=True):
                first = first.values.to_numpy()
                postings = _Postings(own, counts, positions, terms)
                at, which = postings.phrases(ids, starts, lengths, rarest)
                text = np.searchsorted(first, at, "right") - 1
                whole = at + lengths[which] <= first[text + 1]
                at, which, text = at[whole], which[whole], text[whole]
                hit = np.flatnonzero(covered(at, at + lengths[which], int(first[-1])))
                close = postings.close(near, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_keys.values,
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array(np.diff(np.searchsorted(hit, first))),
                        _lists(np.searchsorted(hit, first), pa.array(hit - np.repeat(first[:-1], np.diff(np.searchsorted(hit, first))))),
                        _named(text, items[which], keys, len(first) - 1, item_kind),
                        _named(*close, keys, len(first) - 1, item_kind),
                    ],
                    ["key", "n_words", "n_hit", "hits", "items", "near_items"],
                )

    schema = (
        f"key {kind.simpleString()}, n_words long, n_hit long, hits array<long>, "
        f"items array<{item_name}>, near_items array<{item_name}>"
    )
    return index.select("keys", "first", "terms", "counts", "positions").mapInArrow(batches, schema)


def _near_terms(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The rarest of a passage's terms that the corpus has; none if it has half of them or fewer."""
    known = own[common[own] > 0]
    return known[np.argsort(common[known], kind="stable")][: NEAR_TERMS if 2 * len(known) > len(own) else 0]


def _find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted ``among`` of the ``wanted`` values it has, and which those are."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
    known = np.flatnonzero(among[place] == wanted)
    return place[known], known


class _Postings:
    """The postings of the wanted terms in one block, as one sorted list of (term, position)."""

    def __init__(self, own, counts, positions, terms: np.ndarray):
        own, counts, positions = (x.values.to_numpy() for x in (own, counts, positions))
        ends = np.cumsum(counts, dtype=np.int64)
        place, known = _find(own, terms)
        size = counts[place].astype(np.int64)
        take = np.arange(size.sum()) + np.repeat(ends[place] - np.cumsum(size), size)
        self.positions = positions[take].astype(np.int64)
        self.pairs = (np.repeat(known, size) << 32) | self.positions
        self.sizes = np.zeros(len(terms), np.int64)
        self.sizes[known] = size
        self.begin = np.cumsum(self.sizes) - self.sizes

    def has(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.zeros(len(term), bool)
        pair = (term << 32) | position
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return (self.pairs[place] == pair) & (position >= 0)

    def phrases(self, ids, starts, lengths, rarest) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all windows that occur, and which windows they are."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        term = ids[starts + rarest[:, 0]]
        size = self.sizes[term]
        which = np.repeat(np.arange(len(starts)), size)
        take = np.arange(size.sum()) + np.repeat(self.begin[term] - np.cumsum(size) + size, size)
        at = self.positions[take] - rarest[which, 0]
        for k in range(1, rarest.shape[1]):
            shift = rarest[which, k]
            over = k >= lengths[which]
            fits = over | self.has(ids[np.where(over, starts[which], starts[which] + shift)], at + shift)
            at, which = at[fits], which[fits]
        fits = at >= 0
        return at[fits], which[fits]

    def close(self, near: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts and passages of which all the given terms stand within ``NEAR_WORDS`` words."""
        texts, items = [], []
        for item, own in enumerate(near):
            if not len(own) or not self.sizes[own].all():
                continue
            begin, size = self.begin[own[0]], self.sizes[own[0]]
            at = self.positions[begin : begin + size]
            text = np.searchsorted(first, at, "right") - 1
            low, high = np.maximum(at - NEAR_WORDS, first[text]), np.minimum(at + NEAR_WORDS, first[text + 1] - 1)
            fits = np.ones(len(at), bool)
            for term in own[1:]:
                a, b = (np.searchsorted(self.pairs, (term << 32) | x, side) for x, side in ((low, "left"), (high, "right")))
                fits &= b > a
            texts.append(text[fits])
            items.append(np.full(fits.sum(), item))
        return (np.concatenate(texts), np.concatenate(items)) if texts else (np.zeros(0, np.int64),) * 2


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _named(text: np.ndarray, item: np.ndarray, keys: list, n: int, kind: pa.DataType) -> pa.Array:
    """For each of ``n`` texts the distinct keys of its items, without nulls."""
    pairs = sorted({(t, keys[i]) for t, i in set(zip(text.tolist(), item.tolist(), strict=True)) if keys[i] is not None})
    counts = np.bincount([t for t, _ in pairs], minlength=n) if pairs else np.zeros(n, np.int64)
    return _lists(np.concatenate([[0], np.cumsum(counts)]), pa.array([k for _, k in pairs], kind))

"""Spelling variants: words of a corpus that differ from a much more frequent one by one letter.

Words are compared through a bit-sliced index. For each position and letter it has a set of bits, one
per word, that says which words have this letter there. Going through the letters of a word, three
such sets follow which words agree so far: without an error, with one letter replaced, and with one
letter more, whose later letters are therefore looked up one position further on. Each step is a few
operations on whole machine words, for 64 words at a time.

Words that are near each other agree in all but one quarter of their letters. So that no index has to
hold the whole vocabulary, words are dealt out by what they have outside each quarter, and an index
takes those that agree in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from profileflow.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
BLOCK_WORDS = 1024  # of one index
BLOCK_LETTERS = 1 << 22
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def document_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of every document: ``docs`` without its text, and ``word``."""
    runs = docs.withColumn("word", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)))).drop(text)
    return runs.withColumn("word", lower_ascii(F.col("word")))


def variants(words: DataFrame, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """One row per frequent word of ``words``: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row for each occurrence of a ``word`` made of letters up to U+00FF. Those with
    at least ``shortest`` letters and ``least`` occurrences count. Two words are near if they differ
    by exactly one inserted, deleted or replaced letter. The ``form`` of a word is the most frequent
    of its near words (the first in code-point order on ties) if that has at least ``factor`` times
    its occurrences ``n``; else it is null. ``root`` is where forms lead in the end, the word itself
    if it has none. Null and empty words are ignored, and an empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("forms could lead in a circle")
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least), "vocabulary")
    near = near_words(vocabulary, shortest).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= factor * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "variants")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Where the links of each word lead in the end; each turn doubles how far they reach.

    A form is at least twice as frequent as its word, so chains are short.
    """
    while True:
        seen = Observation()
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left").observe(seen, F.count("next").alias("moved"))
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")
        if not seen.get["moved"]:
            return links


def near_words(vocabulary: DataFrame, shortest: int = 1) -> DataFrame:
    """All ordered pairs of near words of a ``vocabulary`` (``word``, ``n``): ``word``, ``near``, ``near_n``.

    A pair with words of ``size`` and ``size`` or ``size`` + 1 letters is found where both have the
    same letters before and after the ``part`` of the shorter word that holds the difference.
    """
    size, part = F.col("size"), F.col("part")
    edge = lambda i: F.floor(i * size / PARTS).cast("int")
    dealt = (
        vocabulary.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1))))
        .withColumn("size", F.length("word") - F.floor(F.col("turn") / PARTS).cast("int"))
        .withColumn("part", F.col("turn") % PARTS)
        .where(size >= shortest)
        .withColumn("key", F.xxhash64(size, part, F.substring("word", F.lit(1), edge(part)), F.right("word", size - edge(part + 1))))
        .select("size", "part", "key", "word", "n")
    )
    dealt = dealt.repartition("key").sortWithinPartitions("size", "part", "key")
    return dealt.mapInArrow(_pairs, "word string, near string, near_n long")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of all groups in sorted rows; a group may reach over several batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        first, last = (kept[0].slice(0, 1), batch.slice(len(batch) - 1))
        if all(first.column(c)[0] == last.column(c)[0] for c in range(3)):
            continue
        table = pa.Table.from_batches(kept)
        starts = _group_starts(table)
        yield from _grouped_pairs(table.slice(0, starts[-1]), starts)
        kept = table.slice(starts[-1]).to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield from _grouped_pairs(table, np.append(_group_starts(table), len(table)))


def _group_starts(table: pa.Table) -> np.ndarray:
    new = np.ones(len(table), bool)
    keys = [table[c].to_numpy() for c in ("size", "part", "key")]
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _grouped_pairs(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Near pairs within the groups that begin at ``edges``, the last of which ends the table."""
    sizes = np.diff(edges)
    table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
    if not len(table):
        return
    sizes = sizes[sizes > 1]
    group, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
    lengths = pc.utf8_length(table["word"]).to_numpy()
    start = 0
    while start < len(table):
        # As many whole groups as fit an index, or one larger group in pieces.
        most = min(BLOCK_WORDS, max(2, BLOCK_LETTERS // int(lengths[start : start + BLOCK_WORDS].max())))
        fit = int(np.searchsorted(ends, start + most, "right"))
        end = int(ends[fit - 1]) if fit and ends[fit - 1] > start else int(ends[group[start]])
        pieces = [(a, min(a + most, end)) for a in range(start, end, most)]
        for piece in pieces:
            for other in pieces:
                yield from _piece_pairs(table, group, piece, other)
        start = end


def _piece_pairs(table: pa.Table, group: np.ndarray, piece: tuple[int, int], other: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Near pairs of a word in ``piece`` and one as long, or a letter longer, in ``other``."""
    one, two = (table.slice(a, b - a) for a, b in (piece, other))
    (a, n), (b, m) = letters(one["word"]), letters(two["word"])
    size, part = (one[c].to_numpy() for c in ("size", "part"))
    same, longer = near(a, n, b, m)
    fits = lambda i, j: (group[piece[0] + i] == group[other[0] + j]) & (n[i] == size[i])
    i, j = same
    own = fits(i, j)
    i, j = i[own], j[own]
    # An inserted letter beside an equal one has several places; the last one counts.
    k, l = longer
    own = fits(k, l)
    k, l = k[own], l[own]
    width = min(a.shape[1], b.shape[1])
    differ = np.ones((len(k), width + 1), bool)
    differ[:, :width] = a[k, :width] != b[l, :width]
    at = differ.argmax(1)
    at = np.minimum(at, n[k] - 1)
    own = (part[k] * n[k] // PARTS <= at) & (at < (part[k] + 1) * n[k] // PARTS)
    k, l = k[own], l[own]
    # Words of the same length are found from both sides.
    left = [one["word"].take(pa.array(np.concatenate([i, k]))), two["word"].take(pa.array(l))]
    right = [two.take(pa.array(np.concatenate([j, l]))), one.take(pa.array(k))]
    for word, found in zip(left, right, strict=True):
        if len(word):
            yield pa.RecordBatch.from_arrays([x.combine_chunks() for x in (word, found["word"], found["n"])], ["word", "near", "near_n"])


def letters(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each word in a row, followed by zeros, and the number of letters."""
    raw = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    lengths = pc.utf8_length(words).to_numpy()
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.uint8)
    out[np.arange(out.shape[1]) < lengths[:, None]] = raw
    return out, lengths


def _bits(rows: np.ndarray) -> np.ndarray:
    """Truth values of each row as 64-bit words."""
    return np.packbits(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 64))), axis=1).view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and member of each bit that is set."""
    row, word = np.nonzero(sets)
    at, bit = np.nonzero(np.unpackbits(sets[row, word].view(np.uint8).reshape(-1, 8), axis=1))
    return row[at], word[at] * 64 + bit


def near(a: np.ndarray, n: np.ndarray, b: np.ndarray, m: np.ndarray) -> tuple[tuple, tuple]:
    """Pairs (row of ``a``, row of ``b``) with one letter replaced, and with one letter more in ``b``.

    ``a`` and ``b`` have the letters of words and ``n`` and ``m`` their numbers, as :func:`letters` gives them.
    """
    alphabet = np.unique(np.concatenate([np.zeros(1, np.uint8), a.ravel()]))
    code = np.searchsorted(alphabet, a)

    def index(position: int) -> np.ndarray:
        """For each letter, the words of ``b`` that have it at a position; all for the end of a word."""
        column = b[:, position] if position < b.shape[1] else np.zeros(len(b), np.uint8)
        rows = column == alphabet[:, None]
        rows[0] = True
        return _bits(rows)

    same = np.repeat(_bits(np.ones((1, len(b)), bool)), len(a), axis=0)
    replaced, longer = np.zeros_like(same), np.zeros_like(same)
    here = index(0)
    for i in range(a.shape[1]):
        after = index(i + 1)
        fits, fits_later = here[code[:, i]], after[code[:, i]]
        longer = (longer | same) & fits_later
        replaced = (replaced & fits) | (same & ~fits)
        same &= fits
        here = after
    sizes = np.unique(np.concatenate([n, n + 1]))
    have = _bits(m == sizes[:, None])
    replaced &= have[np.searchsorted(sizes, n)]
    longer = (longer | same) & have[np.searchsorted(sizes, n + 1)]
    return _members(replaced), _members(longer)

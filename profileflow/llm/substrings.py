"""Byte strings that texts repeat from earlier texts, found with suffix arrays.

A suffix array puts equal strings next to each other, so the strings of ``length`` bytes that
also occur in an earlier text are those that share ``length`` bytes with a neighbour. Sorting
every suffix of a corpus is only needed where something repeats, and equal strings must meet in
one task. Both follow from the anchor of a string, the ``inner`` bytes inside it with the
smallest hash:

1. Neighbouring strings with the same anchor form a piece of text. Pieces whose anchor occurs
   nowhere else repeat nothing.
2. Of equal pieces, all but the one in the earliest text are repeats as a whole.
3. Only pieces that share an anchor but differ are left. A string that two of them share reaches
   far beyond the anchor on one side at least, so pieces that no other text equals on either side
   repeat nothing. The others are sorted in shards, by anchor, by
   :class:`~profileflow.llm.suffixes.SuffixArray`, which tells string by string.
4. An anchor with too many different pieces for one suffix array, such as a common phrase, is
   split further: each of its strings goes by all its bytes, not only those of the anchor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profileflow.llm.chunks import Chunks, answered, question_schema, questions, read_answers
from profileflow.llm.storage import stored
from profileflow.llm.suffixes import END, SuffixArray
from profileflow.llm.words import covered, hash_bytes, hash_runs, least_in_window, mix, text_bytes

EARLIER, SORT, SPLIT = 1, 2, 3
MOST_PIECES = 1 << 16  # in one suffix array; some 5 MB of text, and sorting takes fifty times its memory


class _Pieces:
    """Pieces of a chunk's texts: runs of strings of ``length`` bytes with the same anchor."""

    def __init__(self, texts: pa.Array, length: int, inner: int):
        self.data, self.at = text_bytes(texts)
        hashes = hash_runs(self.data, inner)
        anchor = least_in_window(hashes, length - inner + 1)
        # Strings that cross the end of a text are no strings.
        sizes = np.diff(self.at)
        strings = np.maximum(sizes - length + 1, 0)
        inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([strings, sizes - strings], 1).ravel())[: len(anchor)]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        self.start = np.flatnonzero(new)
        self.text = np.searchsorted(self.at, self.start, "right") - 1
        self.count = np.minimum(np.append(self.start[1:], len(self.data)), (self.at[:-1] + strings)[self.text]) - self.start
        self.place = anchor[self.start]
        self.anchor = mix(hashes[self.place])  # smallest hashes alone would crowd the first buckets
        self.length, self.inner = length, inner

    def take(self, own: np.ndarray) -> None:
        self.start, self.count, self.text = self.start[own], self.count[own], self.text[own]
        self.place, self.anchor = self.place[own], self.anchor[own]

    def classes(self, keys: pa.Array) -> None:
        """Number the distinct pieces by anchor and bytes, and find the earliest text of each."""
        content = hash_bytes(self.data, self.start, self.start + self.count + self.length - 1)
        self.doc = keys.to_numpy()[self.text] if len(self.text) else self.text
        order = np.lexsort((self.doc, content, self.anchor))
        a, c = self.anchor[order], content[order]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (c[1:] != c[:-1])])[: len(order)]
        self.first = order[new]  # one piece of each class, in its earliest text of the chunk
        self.own = np.empty(len(order), np.int64)
        self.own[order] = np.cumsum(new) - 1
        self.content = content

    def sides(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the anchor with the bytes before it and with those after it; 0 if the piece has too few.

        They take half the bytes that a string has besides its anchor, so each string has one of them whole.
        """
        half = (self.length - self.inner + 1) // 2
        place, start = self.place[own], self.start[own]
        end = start + self.count[own] + self.length - 1
        found = []
        for a, b in ((place - half, place + self.inner), (place, place + self.inner + half)):
            whole = (a >= start) & (b <= end)
            side = np.zeros(len(own), np.uint32)
            side[whole] = hash_bytes(self.data, a[whole], b[whole]).astype(np.uint32) | np.uint32(1)
            found.append(side)
        return found[0], found[1]

    def strings(self, own: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every string of some pieces: piece, place in it, number of its bytes' class.

        Then, for each class of equal strings, in order of hash: the hash and the earliest text.
        """
        count = self.count[own]
        piece = np.repeat(np.arange(len(own)), count)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        start = self.start[own][piece] + place
        hashes, kind = np.unique(hash_bytes(self.data, start, start + self.length), return_inverse=True)
        least = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, self.doc[own][piece])
        return piece, place, kind, hashes, least


def remove_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50, inner: int = 16, digest_only: bool = False
) -> DataFrame:
    """Texts without the bytes of ``length``-byte strings that also start in an earlier text.

    One row per text: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes (with ``digest_only`` their SHA-256 as ``kept_sha256``). A cut
    may fall inside a UTF-8 character, so ``kept`` is binary. Earlier means a smaller key; repeats
    within one text stay. Strings are judged on the texts as given, not on what is left. ``key`` is
    a unique integer, a null text is empty, other columns are ignored, and an empty table gives no
    rows.
    """
    chunks = Chunks(docs, text, key)
    buckets = chunks.buckets

    def ask_anchors(chunk, keys, texts):
        pieces = _Pieces(texts, length, inner)
        anchors, times = np.unique(pieces.anchor, return_counts=True)
        yield from questions(chunk, buckets, anchors, (times > 1).astype(np.uint8))

    def repeated(hashes, chunk, within):
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        return [(times[place] > 1) | (np.frombuffer(within, np.uint8) > 0)]

    seen = stored(answered(chunks.each(ask_anchors, question_schema(1)), repeated, ("repeated",), buckets), "strings")

    def candidates(keys, texts, seen):
        pieces = _Pieces(texts, length, inner)
        _, own = np.unique(pieces.anchor, return_inverse=True)
        pieces.take(np.flatnonzero(read_answers(seen, "repeated", bool)[own]))
        pieces.classes(keys)
        return pieces

    def ask_pieces(chunk, keys, texts, seen):
        p = candidates(keys, texts, seen)
        yield from questions(chunk, buckets, p.anchor[p.first], p.content[p.first], p.doc[p.first], *p.sides(p.first))

    def compare(anchor, chunk, content, doc, before, after):
        content, doc = np.frombuffer(content, np.uint64), np.frombuffer(doc, np.int64)
        order = np.lexsort((doc, content, anchor))
        a, c = anchor[order], content[order]
        new_anchor = np.concatenate([[True], a[1:] != a[:-1]])
        new = new_anchor | np.concatenate([[True], c[1:] != c[:-1]])
        own = order[new]
        near = np.zeros(len(order), bool)
        for side in (before, after):
            near[new] |= _in_several_texts(anchor[own], np.frombuffer(side, np.uint32)[own], doc[own])
        kinds = np.add.reduceat(near.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        out = np.empty(len(order), np.uint8)
        out[order] = np.where(~new, EARLIER, np.where(~near, 0, np.where(kinds > MOST_PIECES, SPLIT, SORT)))
        return [out]

    asked = chunks.each(ask_pieces, question_schema(4), seen)
    verdicts = stored(answered(asked, compare, ("verdict",), buckets), "strings")
    width = 2 * length - inner  # bytes of the longest piece

    def ask_strings(chunk, keys, texts, seen, verdicts):
        p = candidates(keys, texts, seen)
        verdict = read_answers(verdicts, "verdict", np.uint8)
        own = p.first[verdict == SORT]
        size = p.count[own] + length - 1
        place = np.arange(width)
        padded = np.concatenate([p.data + np.uint8(1), np.zeros(width, np.uint8)])  # UTF-8 has no byte 255
        strings = np.where(place < size[:, None], padded[p.start[own][:, None] + place], END).astype(np.uint8)
        yield from questions(chunk, buckets, p.anchor[own], p.doc[own], strings)
        if (verdict == SPLIT).any():
            *_, hashes, least = p.strings(p.first[verdict == SPLIT])
            none = np.empty((len(hashes), 0), np.uint8)
            yield from questions(chunk, buckets, hashes, least, none, first=buckets)

    def later(hashes, chunk, doc, strings):
        """For each piece a bit per string that an earlier text has; for split strings only one."""
        doc = np.frombuffer(doc, np.int64)
        if not strings:
            kinds, kind = np.unique(hashes, return_inverse=True)
            least = np.full(len(kinds), np.iinfo(np.int64).max)
            np.minimum.at(least, kind, doc)
            return [(least[kind] < doc).astype(np.uint64)]
        strings = np.frombuffer(strings, np.uint8).reshape(-1, width)
        order = np.argsort(hashes, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        found, begin = np.zeros(len(doc), np.uint64), 0
        while begin < len(order):
            # As many whole anchors as fit; none has more pieces than that.
            end = begin + MOST_PIECES
            end = len(order) if end >= len(order) else int(heads[np.searchsorted(heads, end, "right") - 1])
            own = order[begin:end]
            found[own] = sort(doc[own], strings[own])
            begin = end
        return [found]

    def sort(doc, strings):
        size = (strings != END).sum(1)
        begin = np.cumsum(size + 1) - size - 1
        shown = np.arange(width + 1) <= size[:, None]
        array = SuffixArray(np.hstack([strings, np.zeros((len(strings), 1), np.uint8)])[shown], length)
        found = np.zeros(len(doc), np.uint64)
        for at in _equal_strings(array, length):
            piece = np.searchsorted(begin, at[0], "right") - 1
            heads = np.flatnonzero(at[1])
            least = np.minimum.reduceat(doc[piece], heads)[np.cumsum(at[1]) - 1]
            later = least < doc[piece]
            np.bitwise_or.at(found, piece[later], np.uint64(1) << (at[0] - begin[piece])[later].astype(np.uint64))
        return found

    asked = chunks.each(ask_strings, question_schema(2), seen, verdicts)
    strings = stored(answered(asked, later, ("later",), buckets), "strings")
    out, kind = ("kept_sha256", "string") if digest_only else ("kept", "binary")

    def cut(chunk, keys, texts, seen, verdicts, strings):
        p = candidates(keys, texts, seen)
        verdict = read_answers(verdicts, "verdict", np.uint8)
        bits = np.zeros(len(verdict), np.uint64)
        answers, sorted_ = read_answers(strings, "later", np.uint64), np.count_nonzero(verdict == SORT)
        bits[verdict == SORT] = answers[:sorted_]
        if (verdict == SPLIT).any():
            own = np.flatnonzero(verdict == SPLIT)
            piece, place, kind, _, least = p.strings(p.first[own])
            gone = (answers[sorted_:][kind] > 0) | (p.doc[p.first[own]][piece] > least[kind])
            np.bitwise_or.at(bits, own[piece[gone]], np.uint64(1) << place[gone].astype(np.uint64))
        # A piece is a repeat if its class has an earlier text, here or in another chunk.
        whole = (verdict[p.own] == EARLIER) | (p.doc > p.doc[p.first][p.own])
        starts, ends = [p.start[whole]], [(p.start + p.count + length - 1)[whole]]
        some = np.flatnonzero(~whole & (bits[p.own] > 0))
        for i in range(length - inner + 1):
            own = p.start[some[(bits[p.own[some]] >> np.uint64(i)) & np.uint64(1) > 0]] + i
            starts.append(own)
            ends.append(own + length)
        gone = covered(np.concatenate(starts), np.concatenate(ends), len(p.data))
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        first = p.at[:-1][np.diff(p.at) > 0]
        head[first] = gone[first]
        total = lambda flags: pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[p.at]))
        kept = [p.data[a:b][~gone[a:b]].tobytes() for a, b in zip(p.at[:-1], p.at[1:], strict=True)]
        kept = pa.array([hashlib.sha256(x).hexdigest() for x in kept] if digest_only else kept, pa.string() if digest_only else pa.binary())
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(np.diff(p.at)), total(gone), total(head), kept], ["key", "n_bytes", "n_removed", "n_spans", out]
        )

    schema = f"key long, n_bytes long, n_removed long, n_spans long, {out} {kind}"
    return chunks.each(cut, schema, seen, verdicts, strings).withColumnRenamed("key", key)


def _in_several_texts(anchor: np.ndarray, side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether another text has the same bytes at this side of the same anchor."""
    both = anchor ^ side
    order = np.lexsort((doc, both))
    heads = np.flatnonzero(np.concatenate([[True], both[order][1:] != both[order][:-1]]))
    ends = np.append(heads[1:], len(order))
    several = np.empty(len(order), bool)
    several[order] = np.repeat(doc[order[heads]] != doc[order[ends - 1]], ends - heads)
    return several & (side > 0)


def _equal_strings(array: SuffixArray, length: int):
    """Groups of suffixes that share ``length`` bytes: places, and True where a group begins."""
    rest = np.zeros(0, np.int64), np.zeros(0, bool)
    for at, shared in array:
        at, new = np.concatenate([rest[0], at]), np.concatenate([rest[1], shared < length])
        last = int(np.flatnonzero(new)[-1]) if new.any() else 0
        rest = at[last:], new[last:]
        if last:
            yield _repeated(at[:last], new[:last])
    if len(rest[0]):
        yield _repeated(*rest)


def _repeated(at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = new.copy()
    new[0] = True
    alone = new & np.append(new[1:], True)
    return at[~alone], new[~alone]

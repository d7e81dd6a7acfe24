"""Long word sequences that a corpus repeats, found on its de Bruijn graph.

Every run of ``k`` words is an edge of the graph. Only edges that occur more than once matter,
and each of those has an earliest occurrence, its source. Edges that follow each other both in
a text and at their source form a path without branches, and are compacted to one span with
its coordinates in the text and at the source. A span counts only after the bytes at both
places have been compared through a cryptographic hash.

To find the repeated edges without shuffling them all, each is first represented by one short
run of words inside it, the one with the smallest hash. Equal edges have equal representatives,
and neighbouring edges mostly share theirs, so far fewer items show which edges may repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.chunks import Chunks, answered, cell, question_schema, questions, read_answers
from profileflow.llm.storage import stored
from profileflow.llm.words import covered, digests, find_words, hash_items, hash_words, least_in_window, mix, text_bytes

CLAIM = "source_chunk: bigint, source_doc: bigint, source_start: int, size: int, digest: bigint"
SPANS = f"chunk long, spans array<struct<doc: bigint, start: int, size: int, claim: int>>, claims array<struct<{CLAIM}>>"


class _Edges:
    """The words of a chunk, its edges and their representatives."""

    def __init__(self, texts: pa.Array, k: int, inner: int):
        data, at = text_bytes(texts)
        self.words = find_words(data, at)
        self.hashes = hash_words(self.words)
        start = np.arange(max(len(self.hashes) - k + 1, 0))
        self.text = np.repeat(np.arange(len(at) - 1), self.words.counts)
        self.start = start[self.text[start] == self.text[start + k - 1]] if len(start) else start
        short = np.arange(max(len(self.hashes) - inner + 1, 0))
        short = hash_items(self.hashes, short, short + inner)
        place = least_in_window(short, k - inner + 1)[self.start]
        # The representatives of the chunk: each distinct one, how often it is one, and by edge.
        places, each = np.unique(place, return_inverse=True)
        self.inner, own, times = np.unique(mix(short[places]), return_inverse=True, return_counts=True)
        self.repeats = times > 1
        self.of_edge = own[each]
        self.k = k

    def may_repeat(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the edges whose representative occurs more than once."""
        start = self.start[(self.repeats | (elsewhere > 0))[self.of_edge]]
        return start, hash_items(self.hashes, start, start + self.k)

    def digests(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of word spans, whatever white space is between the words."""
        words, last = self.words, end - 1
        # Where single spaces separate all words of a span, it is hashed as it stands.
        plain = (words.starts[1:] == words.ends[:-1] + 1) & (words.data[np.minimum(words.ends[:-1], len(words.data) - 1)] == 0x20)
        breaks = np.concatenate([[0], np.cumsum(~plain)])
        found = np.empty(len(start), np.uint64)
        whole = breaks[last] == breaks[start]
        found[whole] = digests(words.data, words.starts[start[whole]], words.ends[last[whole]])
        for i in np.flatnonzero(~whole):
            own = [words.data[a:b].tobytes() for a, b in zip(words.starts[start[i] : end[i]], words.ends[start[i] : end[i]], strict=True)]
            joined = np.frombuffer(b" ".join(own), np.uint8)
            found[i] = digests(joined, np.zeros(1, np.int64), np.array([len(joined)]))[0]
        return found.view(np.int64)


def repeated_spans(chunks: Chunks, k: int = 20, inner: int = 6) -> tuple[DataFrame, DataFrame]:
    """Spans of words whose every ``k``-word run also starts earlier in the corpus.

    Earlier means in a text with a smaller key, or before it in the same text. One row per
    chunk: ``spans`` with ``doc``, ``start`` and ``size`` in words, and the ``claims`` they make,
    each that certain words stand at a certain source. Spans of one text may overlap, and spans
    that say the same share a claim. The second table has the claims (``chunk`` and ``claim``)
    that turned out false, which takes two different runs of words with the same hash.
    """
    buckets = chunks.buckets

    def ask_inner(chunk, keys, texts):
        yield from questions(chunk, buckets, _Edges(texts, k, inner).inner)

    def elsewhere(hashes, chunk):
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        return [(times[place] > 1).astype(np.uint8)]

    seen = stored(answered(chunks.each(ask_inner, question_schema()), elsewhere, ("elsewhere",), buckets), "passages")

    def firsts(keys, texts, seen):
        """Candidate edges in corpus order, and the distinct ones with their first occurrence."""
        edges = _Edges(texts, k, inner)
        start, hashes = edges.may_repeat(read_answers(seen, "elsewhere", np.uint8))
        doc = keys.to_numpy()[edges.text[start]] if len(start) else start
        order = np.lexsort((start, doc))
        start, hashes, doc = start[order], hashes[order], doc[order]
        distinct, first, own = np.unique(hashes, return_index=True, return_inverse=True)
        return edges, start, doc, distinct, first, own

    def ask_edges(chunk, keys, texts, seen):
        edges, start, doc, distinct, first, _ = firsts(keys, texts, seen)
        within = start[first] - edges.words.first[edges.text[start[first]]] if len(first) else first
        yield from questions(chunk, buckets, distinct, doc[first], within.astype(np.int32))

    def earliest(hashes, chunk, doc, start):
        doc, start = np.frombuffer(doc, np.int64), np.frombuffer(start, np.int32)
        order = np.lexsort((doc, hashes))
        new = np.ones(len(order), bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        source = np.empty(len(order), np.int64)
        source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        return [chunk[source], doc[source], start[source]]

    asked = chunks.each(ask_edges, question_schema(2), seen)
    sources = stored(answered(asked, earliest, ("chunk_of", "doc_of", "start_of"), buckets), "passages")

    def compact(chunk, keys, texts, seen, found):
        edges, start, doc, distinct, first, own = firsts(keys, texts, seen)
        if not len(start):
            return
        place = start - edges.words.first[edges.text[start]]
        of = {c: read_answers(found, c, t)[own] for c, t in (("chunk_of", np.int64), ("doc_of", np.int64), ("start_of", np.int32))}
        later = (of["doc_of"] != doc) | (of["start_of"] != place)
        start, doc, place = start[later], doc[later], place[later]
        chunk_of, doc_of, start_of = (x[later] for x in of.values())
        if not len(start):
            return
        joins = np.zeros(len(start), bool)
        joins[1:] = (
            (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + 1)
            & (doc_of[1:] == doc_of[:-1]) & (start_of[1:] == start_of[:-1] + 1)
        )
        head = np.flatnonzero(~joins)
        size = np.diff(np.append(head, len(start))) + k - 1
        digest = edges.digests(start[head], start[head] + size)
        claims = np.stack([chunk_of[head], doc_of[head], start_of[head], size, digest])
        claims, claim = np.unique(claims, axis=1, return_inverse=True)
        ints = lambda values: pa.array(values.astype(np.int32))
        spans = pa.StructArray.from_arrays(
            [pa.array(doc[head]), ints(place[head]), ints(size), ints(claim.ravel())], ["doc", "start", "size", "claim"]
        )
        columns = [pa.array(claims[0]), pa.array(claims[1]), ints(claims[2]), ints(claims[3]), pa.array(claims[4])]
        made = pa.StructArray.from_arrays(columns, ["source_chunk", "source_doc", "source_start", "size", "digest"])
        yield pa.RecordBatch.from_arrays([pa.array([chunk]), cell(spans), cell(made)], ["chunk", "spans", "claims"])

    spans = stored(chunks.each(compact, SPANS, seen, sources), "passages")
    return spans, _refuted(chunks, spans, k, inner)


def _refuted(chunks: Chunks, spans: DataFrame, k: int, inner: int) -> DataFrame:
    """The claims whose words differ from those at their source: ``chunk`` and ``claim``.

    Equal claims are compared with the source once, and only false ones are joined back, so a
    passage that many texts share costs no row for each of them.
    """
    place = ["source_chunk", "source_doc", "source_start", "size", "digest"]
    claims = spans.select("chunk", F.posexplode("claims").alias("claim", "made")).select("chunk", "claim", "made.*")
    wanted = claims.select(*place).distinct().withColumnRenamed("source_chunk", "chunk")

    def read(chunk, keys, texts, wanted):
        if not wanted:
            return
        edges = _Edges(texts, k, inner)
        row = {key: i for i, key in enumerate(keys.to_pylist())}
        doc, start, size, digest = (np.array([w[c] for w in wanted]) for c in place[1:])
        begin = edges.words.first[[row[d] for d in doc.tolist()]] + start
        off = edges.digests(begin, begin + size) != digest
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(off.sum(), chunk)), pa.array(doc[off]), pa.array(start[off], pa.int32()),
             pa.array(size[off], pa.int32()), pa.array(digest[off])],
            place,
        )

    off = chunks.each(read, "source_chunk long, source_doc long, source_start int, size int, digest long", wanted)
    return claims.join(off, place).select("chunk", "claim")


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", k: int = 20, digest_only: bool = False) -> DataFrame:
    """Texts without the words of ``k``-word runs that also start earlier in the corpus.

    One row per text: ``key``, ``n_words``, ``n_removed`` and ``kept``, the text without the
    removed words and the white space after them. With ``digest_only`` the last column is
    ``kept_sha256`` instead, of the remaining words joined by single spaces. Words are separated
    by ASCII white space. Runs are judged on the texts as given, not on what is left of them.
    ``key`` is a unique integer. Null and blank texts have no words; texts under ``k`` words keep
    all. Other columns are ignored, and an empty table gives no rows.
    """
    chunks = Chunks(docs, text, key)
    spans, refuted = repeated_spans(chunks, k)
    out = "kept_sha256" if digest_only else "kept"

    def cut(chunk, keys, texts, spans, refuted):
        false = {row["claim"] for row in refuted}
        spans = [span for row in spans for span in row["spans"] if span["claim"] not in false]
        data, at = text_bytes(texts)
        words = find_words(data, at)
        row = {key: i for i, key in enumerate(keys.to_pylist())}
        start = np.array([words.first[row[s["doc"]]] + s["start"] for s in spans], np.int64)
        gone = covered(start, start + np.array([s["size"] for s in spans], np.int64), len(words.starts))
        if digest_only:
            raw, bounds = data.tobytes(), np.stack([words.starts, words.ends], 1)
            kept = [
                hashlib.sha256(b" ".join([raw[s:e] for s, e in bounds[a:b][~gone[a:b]].tolist()])).hexdigest()
                for a, b in zip(words.first[:-1], words.first[1:], strict=True)
            ]
        else:
            # A removed word goes with the bytes up to the next word or the end of its text.
            after = np.append(words.starts[1:], len(data))
            ends = words.first[1:][words.counts > 0]
            after[ends - 1] = at[1:][words.counts > 0]
            left = ~covered(words.starts[gone], after[gone], len(data))
            kept = [data[a:b][left[a:b]].tobytes().decode() for a, b in zip(at[:-1], at[1:], strict=True)]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())], ["key", "n_words", "n_removed", out]
        )

    done = chunks.each(cut, f"key long, n_words long, n_removed long, {out} string", spans.select("chunk", "spans"), refuted)
    return done.withColumnRenamed("key", key)

"""Email and IP addresses, card and phone numbers in texts.

Patterns find those that are written in the usual way. They miss a value that runs into the next
one, and forms such as ``ada (at) example.com`` or a phone number without ``+``. A tagger, a conditional
random field over the shapes of tokens, reads the surroundings of every digit and at-sign and adds
these. What it adds must still be possible: a card number needs its check digit, for instance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm import crf
from profileflow.llm.personal_data_examples import labelled_rows

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
Span = tuple[str, int, int]

# Each pattern takes time in proportion to the text, however long a run of letters or digits is.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

REACH = 48  # characters around a digit or at-sign that the tagger reads
_MARK = re.compile(r"[0-9@]+|[(\[]at[)\]]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for a card number."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")] if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) else []
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; matches of one kind never overlap."""
    found: list[Span] = []
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append(("email", start, end))
    for match in _DOTTED.finditer(text):
        # Each four numbers of a longer chain are one address.
        if (chain := match[0]).count(".") >= 3:
            ends = [m.span() for m in re.finditer("[0-9]+", chain)]
            for i in range(0, len(ends) - 3, 4):
                a, b = ends[i][0], ends[i + 3][1]
                if _is_ip(chain[a:b]):
                    found.append(("ip", match.start() + a, match.start() + b))
    for match in _NUMBER.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(d := digits_of(match[0])) <= 19 and passes_luhn(d):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(digits_of(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def possible(kind: str, text: str) -> bool:
    """Whether a text can be a value of a kind at all."""
    digits = digits_of(text)
    if kind == "email":
        return len(text) > 5 and re.search(r"@|[(\[]at[)\]]", text) is not None and re.search(r"\.|dot", text) is not None
    if kind == "ip":
        return _is_ip(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of the text around digits and at-signs."""
    start = end = -1
    for match in _MARK.finditer(text):
        if match.start() - REACH > end:
            if end >= 0:
                yield start, end
            start = max(0, match.start() - REACH)
        end = min(len(text), match.end() + REACH)
    if end >= 0:
        yield start, end


def tokens(text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the runs of letters, runs of digits and single signs of a stretch, and their shapes."""
    spans, shapes, last = [], [], start
    for match in _TOKEN.finditer(text, start, end):
        a, b = match.span()
        sign = text[a]
        if "0" <= sign <= "9":
            shape = min(b - a, 20)
        elif sign.isalpha():
            shape = 21 + sign.isupper()
        else:
            shape = 30 + min(ord(sign), 128)
        spans.append((a, b))
        shapes.append(2 * shape + (a > last))
        last = b
    return np.array(spans, np.int64).reshape(-1, 2), np.array(shapes, np.int64)


def train_tagger(rows: Iterable[tuple[str, Sequence[Span]]]) -> crf.Field:
    """A tagger fitted to labelled texts: each a text and the (kind, start, end) of what it holds.

    The texts are held in memory, so this is for a small table.
    """
    examples = []
    for text, spans in rows:
        at, shapes = tokens(text, 0, len(text))
        own = np.zeros(len(at), np.int64)
        for kind, start, end in spans:
            inside = np.flatnonzero((at[:, 0] >= start) & (at[:, 1] <= end))
            own[inside] = LABELS.index(f"I-{kind}")
            own[inside[:1]] -= 1
        if len(at):
            examples.append((shapes, own))
    return crf.train(examples, LABELS)


@cache
def default_tagger() -> crf.Field:
    return train_tagger(labelled_rows())


def tagged_spans(tagger: crf.Field, texts: Sequence[str]) -> list[list[Span]]:
    """What the tagger finds in each text, if it is possible."""
    owner, spans, shapes = [], [], []
    for i, text in enumerate(texts):
        for start, end in windows(text):
            at, shape = tokens(text, start, end)
            owner.append(i)
            spans.append(at)
            shapes.append(shape)
    found: list[list[Span]] = [[] for _ in texts]
    for i, at, labels in zip(owner, spans, tagger.decode(shapes), strict=True):
        begins = np.flatnonzero(labels % 2 == 1)
        for b in begins:
            inner = labels[b + 1 :] != labels[b] + 1
            e = b + (int(inner.argmax()) if inner.any() else len(inner))
            span = tagger.labels[labels[b]][2:], int(at[b, 0]), int(at[e, 1])
            if possible(span[0], texts[i][span[1] : span[2]]):
                found[i].append(span)
    return found


def _apart(spans: list[Span], more: list[Span]) -> list[Span]:
    """Those of ``more`` that overlap none of ``spans``."""
    if not more or not spans:
        return more
    taken = sorted((a, b) for _, a, b in spans)
    starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken])
    before = [int(np.searchsorted(starts, end)) for _, _, end in more]
    return [s for s, i in zip(more, before, strict=True) if not i or ends[i - 1] <= s[1]]


def find(docs: DataFrame, text: str = "text", key: str = "doc_id", tagger: crf.Field | None = None) -> DataFrame:
    """One row per document: ``key``, and ``patterned`` and ``tagged`` spans of personal data.

    A span has a ``kind``, a ``start`` and an ``end``: code points of the text, the end not included.
    ``patterned`` are those that patterns find, ``tagged`` what the tagger adds beside them; it never
    changes or overlaps the former. Both are ordered by kind, as in ``KINDS``, then by start. A
    null or empty text has none, and repeated rows are read alike. Other columns are ignored, and an
    empty table gives no rows.
    """
    field = tagger or default_tagger()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    order = {kind: i for i, kind in enumerate(KINDS)}

    def batches(rows):
        for batch in rows:
            # A few texts at a time, so that long ones don't add up.
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                patterned = [pattern_spans(t) for t in texts]
                tagged = [_apart(p, t) for p, t in zip(patterned, tagged_spans(field, texts), strict=True)]
                columns = [
                    pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(x, key=lambda s: (order[s[0]], s[1]))] for x in found], pa.list_(span))
                    for found in (patterned, tagged)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["key", "patterned", "tagged"])

    kind = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    found = docs.select(F.col(key), F.col(text)).mapInArrow(batches, f"key {kind}, patterned {spans}, tagged {spans}")
    return found.withColumnRenamed("key", key)

"""Words of whole Arrow text columns, found and hashed with numpy.

A batch of texts is handled as one byte buffer, so the cost of a word is a few vector
operations rather than a Python object. Batches are cut into slices of whole texts to keep
those vectors small; a text longer than the limit is a slice of its own.

Word breaks are ASCII bytes in every definition used here, and UTF-8 never uses ASCII bytes
inside other characters, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
LONG_WORD = 32
BLOCK = 1 << 14  # places handled at a time where each takes many steps, so that they stay in the cache

# Bytes that end a word: space and the controls from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes that are no letter, digit or part of a non-ASCII character (after lower-casing).
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a slice of texts: byte spans, and where each text's words begin."""

    data: np.ndarray  # bytes of the slice
    texts: np.ndarray  # byte offsets of the texts, one more than there are texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, one more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column and their offsets; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, row after, bytes, offsets."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def find_words(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes that are no ``breaks``; a word never crosses a text's end."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


class _Powers:
    """Powers of an odd number modulo 2^64 and their inverses, as far as needed so far."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTES, _ITEMS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes."""
    return _spans(_VALUES[data], starts, ends, _BYTES)


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 bits of a cryptographic hash of each byte span, one span after the other."""
    view = memoryview(np.ascontiguousarray(data))
    found = [hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return np.frombuffer(b"".join(found), np.uint64)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word.

    Sums of powers serve short words. Long ones that have the same sum can be made up, so these are
    hashed one by one.
    """
    hashes = hash_bytes(words.data, words.starts, words.ends)
    long = np.flatnonzero(words.ends - words.starts > LONG_WORD)
    hashes[long] = digests(words.data, words.starts[long], words.ends[long])
    return hashes


def hash_runs(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on, as :func:`hash_bytes` gives it."""
    found = np.empty(max(len(data) - size + 1, 0), np.uint64)
    for begin in range(0, len(found), BLOCK):
        part = data[begin : begin + BLOCK + size - 1]
        up, down = _BYTES.to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:-1], out=sums[1:])
        runs = sums[size:] - sums[:-size]
        runs *= down[: len(runs)]
        runs += np.uint64(size)
        found[begin : begin + BLOCK] = mix(runs)
    return found


def hash_items(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit items, such as the words of a window."""
    return _spans(items, starts, ends, _ITEMS)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True at each of ``size`` places that lies in at least one span."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def least_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among ``width`` values from each place on.

    The lowest bits of a value hold how far ahead it is, so that one minimum finds both.
    """
    ahead = np.uint64((1 << (width - 1).bit_length()) - 1)
    places = np.arange(max(len(hashes) - width + 1, 0))
    for begin in range(0, len(places), BLOCK):
        least, reach = hashes[begin : begin + BLOCK + width - 1] & ~ahead, 1
        while reach < width:
            shift = min(reach, width - reach)
            later = least[shift:] + np.uint64(shift)
            least = np.minimum(later, least[: len(later)], out=later)
            reach += shift
        places[begin : begin + BLOCK] += (least & ahead).astype(np.int64)
    return places

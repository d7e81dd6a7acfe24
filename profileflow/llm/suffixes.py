"""Suffix arrays by external induced sorting, with the common prefixes of neighbours.

A suffix is small if it sorts before the suffix one byte later, else large. Once the small
suffixes that follow large ones (the seeds) are in order, all others follow by induction:
reading suffixes in order, the suffix one byte before each is appended to the queue of its
first byte, large ones in ascending and then small ones in descending order. Each entry
carries the length of the prefix it shares with the entry before it: one more than the least
such length between the two entries it was induced from.

The seeds are put in order by the same induction, run on seeds known only by their first byte.
That sorts the pieces between seeds and names them; the names of neighbouring pieces are then
combined, twice as many in each step.

Queues are files that stay in memory until they grow, and are read and written in sequence.
Order and lengths are exact up to ``depth`` bytes, which is all a search for repeats of that
length needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np

END = 0  # ends a string; no shared prefix goes beyond it
QUEUE_BYTES = 1 << 20  # of one queue that are held in memory
BLOCK = 1 << 18  # entries read from a queue at a time
_ENTRY = np.dtype([("at", np.int64), ("shared", np.uint8)])

Entries = Iterator[tuple[np.ndarray, np.ndarray]]


class _Queue:
    """Suffixes in the order they were appended; more may be appended while it is read."""

    def __init__(self):
        self.file, self.size = SpooledTemporaryFile(QUEUE_BYTES), 0

    def append(self, at: np.ndarray, shared: np.ndarray) -> None:
        entries = np.empty(len(at), _ENTRY)
        entries["at"], entries["shared"] = at, shared
        if not self.size:
            entries["shared"][0] = 0
        self.file.seek(0, 2)
        self.file.write(entries.tobytes())
        self.size += len(at)

    def _block(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        self.file.seek(begin * _ENTRY.itemsize)
        entries = np.frombuffer(self.file.read((end - begin) * _ENTRY.itemsize), _ENTRY)
        return entries["at"], entries["shared"]

    def forwards(self) -> Entries:
        done = 0
        while done < self.size:
            end = min(done + BLOCK, self.size)
            yield self._block(done, end)
            done = end

    def backwards(self) -> Entries:
        end, shared_with_next = self.size, 0
        while end:
            begin = max(0, end - BLOCK)
            at, shared = self._block(begin, end)
            yield at[::-1], np.concatenate([[shared_with_next], shared[:0:-1]]).astype(np.uint8)
            end, shared_with_next = begin, shared[0]


class SuffixArray:
    """The suffixes of ``text``, bytes of 1 to 255 in strings that each end in ``END``."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, min(depth, 254)
        self.small = _small(text)
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        # The eight bytes from each place on, as one number: overlapping views of the same bytes.
        self.eight = np.ndarray((len(text),), ">u8", padded, strides=(1,))
        self.ends = np.flatnonzero(text == END)

        seeds = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1
        by_byte = seeds[np.argsort(text[seeds], kind="stable")]
        same = np.concatenate([[False], text[by_byte][1:] == text[by_byte][:-1]])[: len(seeds)]
        ordered = self._order_seeds(seeds, self._induce(by_byte, same.astype(np.uint8)))
        shared = np.concatenate([[0], self.shared(ordered[:-1], ordered[1:])])[: len(seeds)]
        self.queues = self._induce(ordered, shared.astype(np.uint8))

    def __iter__(self) -> Entries:
        """Blocks of all suffixes but the empty ones, in order, with their shared prefixes."""
        return self._ascending(self.queues)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the prefix that suffixes ``a`` and ``b`` share, up to the depth."""
        most = np.minimum(self.ends[np.searchsorted(self.ends, a)] - a, self.depth)
        out, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(0, self.depth, 8):
            inside = np.maximum(a[left], b[left]) + i < len(self.text)
            left = left[inside]
            differ = (self.eight[a[left] + i] ^ self.eight[b[left] + i]).astype(np.uint64)
            out[left] = i + sum((differ >> np.uint64(s)) == 0 for s in range(0, 64, 8))
            left = left[(differ == 0) & (out[left] < most[left])]
        return np.minimum(out, most)

    def _ascending(self, queues: tuple[list[_Queue], list[_Queue]]) -> Entries:
        for large, small in zip(*queues, strict=True):
            last = None
            for part in (large.forwards(), small.backwards()):
                first = True
                for at, shared in part:
                    if first and last is not None:
                        shared = np.concatenate([self.shared(last, at[:1]), shared[1:]]).astype(np.uint8)
                    first, last = False, at[-1:]
                    yield at, shared

    def _induce(self, seeds: np.ndarray, shared: np.ndarray) -> tuple[list[_Queue], list[_Queue]]:
        """Queues by first byte of the large suffixes, ascending, and the small ones, descending."""
        large, small = [_Queue() for _ in range(256)], [_Queue() for _ in range(256)]
        cuts = np.searchsorted(self.text[seeds], np.arange(257))
        for byte in range(256):
            own = slice(cuts[byte], cuts[byte + 1])
            self._read((large[byte].forwards(), iter([(seeds[own], shared[own])])), large, False)
        for byte in range(255, -1, -1):
            self._read((small[byte].forwards(), large[byte].backwards()), small, True)
        return large, small

    def _read(self, parts: tuple[Entries, Entries], queues: list[_Queue], small: bool) -> None:
        """Induce from all suffixes with one first byte, given in order."""
        least = np.zeros(256, np.uint8)  # shared by the last source of each queue and all since
        last = None
        for part in parts:
            first = True
            for at, shared in part:
                if not len(at):
                    continue
                if first:
                    joint = 0 if last is None else self.shared(last, at[:1])[0]
                    shared = np.concatenate([[joint], shared[1:]]).astype(np.uint8)
                first, last = False, at[-1:]
                self._append(at, shared, least, queues, small)

    def _append(self, at, shared, least, queues, small) -> None:
        before = at - 1
        from_ = np.flatnonzero((before >= 0) & (self.small[before] == small) & (self.text[before] != END))
        upto = np.minimum.accumulate(shared)
        if len(from_):
            byte = self.text[before[from_]]
            order = np.argsort(byte, kind="stable")
            from_, byte = from_[order], byte[order]
            head = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
            carried = np.empty(len(from_), np.uint8)
            carried[1:] = _least_between(shared, from_[:-1], from_[1:])
            carried[head] = np.minimum(least[byte[head]], upto[from_[head]])
            carried = np.minimum(carried, self.depth - 1) + np.uint8(1)
            ends = np.append(head[1:], len(from_))
            for a, b in zip(head.tolist(), ends.tolist(), strict=True):
                queues[byte[a]].append(before[from_[a:b]], carried[a:b])
        np.minimum(least, upto[-1], out=least)
        if len(from_):
            since = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.uint8(self.depth))
            least[byte[head]] = since[from_[ends - 1] + 1]

    def _order_seeds(self, seeds: np.ndarray, queues: tuple[list[_Queue], list[_Queue]]) -> np.ndarray:
        """Seeds in order of their suffixes, from queues in order of the pieces between seeds."""
        if not len(seeds):
            return seeds
        rank = np.zeros(len(seeds), np.int64)  # 0 for the ends of strings
        is_seed = np.zeros(len(self.text), bool)
        is_seed[seeds] = True
        size = np.append(np.diff(seeds), 0)
        last, name, since = -1, 0, self.depth
        for at, shared in self._ascending(queues):
            found = np.flatnonzero(is_seed[at])
            if not len(found):
                since = min(since, int(shared.min()))
                continue
            own = np.searchsorted(seeds, at[found])
            prior = np.concatenate([[last], own[:-1]])
            between = np.minimum.reduceat(shared[: found[-1] + 1], np.concatenate([[0], found[:-1] + 1])).astype(np.int64)
            between[0] = min(between[0], since)
            # A piece reaches to the first byte of the next seed; an end is never shared.
            whole = size[own] + (self.text[seeds[np.minimum(own + 1, len(seeds) - 1)]] != END)
            same = (prior >= 0) & (size[own] == size[prior]) & (between >= whole) | (between >= self.depth)
            rank[own] = name + np.cumsum(~same)
            last, name = own[-1], int(rank[own[-1]])
            since = int(shared[found[-1] + 1 :].min(initial=self.depth))
        string = np.searchsorted(self.ends, seeds)
        own, reach = np.arange(len(seeds)), 1
        while True:
            ahead = np.minimum(own + reach, len(seeds) - 1)
            inside = (string[ahead] == string) & (own + reach < len(seeds))
            if not (inside & (seeds[ahead] - seeds < self.depth)).any():
                return seeds[np.argsort(rank, kind="stable")]
            _, rank = np.unique((rank << 32) | np.where(inside, rank[ahead], 0), return_inverse=True)
            rank += 1
            reach *= 2


def _small(text: np.ndarray) -> np.ndarray:
    """True for suffixes that sort before the next one, and for ends."""
    last = np.flatnonzero(text[1:] != text[:-1])  # of each run of equal bytes but the final one
    small = np.ones(len(text), bool)
    small[: last[-1] + 1 if len(last) else 0] = np.repeat(text[last + 1] > text[last], np.diff(last, prepend=-1))
    small[text == END] = True
    return small


def _least_between(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Least of the values behind ``after`` up to ``upto``; one for each pair, if after < upto."""
    size = np.maximum(upto - after, 1)
    level = np.frexp(size.astype(np.float64))[1] - 1
    out, table = np.zeros(len(after), np.uint8), values
    for k in range(int(level.max(initial=0)) + 1):
        own = np.flatnonzero(level == k)
        begin, end = np.minimum(after[own] + 1, len(table) - 1), np.clip(upto[own] - (1 << k) + 1, 0, len(table) - 1)
        out[own] = np.minimum(table[begin], table[end])
        if len(table) > 1 << k:
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out

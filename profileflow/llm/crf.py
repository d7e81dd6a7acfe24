"""A linear-chain conditional random field in numpy: features, training and decoding of many sequences at once.

A sequence is a list of small numbers, the shapes of its tokens. Features are the shapes around a
token, alone and in combination. All sequences of similar length are worked on together, one token
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BUCKETS = 1 << 14
# Offsets of the neighbours that form one feature each.
TEMPLATES = ((0,), (-1,), (1,), (-2,), (2,), (-1, 0), (0, 1), (-1, 0, 1), (-2, -1, 0), (0, 1, 2), (-3, -2, -1, 0), (0, 1, 2, 3))
TOGETHER = 512  # sequences


def features(shapes: np.ndarray) -> np.ndarray:
    """Feature numbers of each token, by template; ``shapes`` are those of one sequence."""
    reach = 3
    padded = np.pad(shapes.astype(np.int64) + 1, reach)
    out = np.empty((len(shapes), len(TEMPLATES)), np.int64)
    for t, offsets in enumerate(TEMPLATES):
        mixed = np.full(len(shapes), t + 1, np.int64)
        for o in offsets:
            mixed = (mixed * 1_000_003 + padded[reach + o : reach + o + len(shapes)]) & 0x7FFFFFFF
        out[:, t] = (mixed * 2_654_435_761 >> 11) % BUCKETS
    return out


def _alike(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences in groups of similar size, so that little of a group is padding."""
    order = np.argsort(sizes, kind="stable")
    start = 0
    while start < len(order):
        end = int(np.searchsorted(sizes[order], 2 * max(1, sizes[order[start]]), "right"))
        end = min(end, start + TOGETHER)
        yield order[start:end]
        start = end


@dataclass
class Field:
    """Weights of features by label, of a label after another, and of a label at the start."""

    labels: tuple[str, ...]
    emit: np.ndarray
    follow: np.ndarray
    begin: np.ndarray

    def decode(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The most likely label numbers of each sequence of shapes (Viterbi)."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        sizes = np.array([len(s) for s in sequences], np.int64)
        for group in _alike(sizes):
            n, longest = sizes[group], int(sizes[group].max())
            if not longest:
                continue
            scores = np.zeros((longest, len(group), len(self.labels)), np.float32)
            for i, s in enumerate(group):
                scores[: n[i], i] = self.emit[features(sequences[s])].sum(1)
            back = np.zeros(scores.shape, np.int8)
            best = scores[0] + self.begin
            for t in range(1, longest):
                ways = best[:, :, None] + self.follow
                back[t] = ways.argmax(1)
                # Sequences that have ended keep their scores.
                best = np.where((t < n)[:, None], ways.max(1) + scores[t], best)
            label, rows = best.argmax(1), np.arange(len(group))
            path = np.zeros((longest, len(group)), np.int64)
            for t in range(longest - 1, -1, -1):
                path[t] = label
                label = np.where(t < n, back[t, rows, label], label) if t else label
            for i, s in enumerate(group):
                out[s] = path[: n[i], i]
        return out


def _forbidden(labels: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Where a label cannot follow another or begin: ``I-x`` continues ``B-x`` or ``I-x`` only."""
    inner = [x[2:] if x[0] == "I" else None for x in labels]
    follow = np.array([[kind is not None and a[2:] != kind for kind in inner] for a in labels])
    return follow, np.array([kind is not None for kind in inner])


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: tuple[str, ...], steps: int = 120, penalty: float = 0.02
) -> Field:
    """Fit a field to pairs of (shapes, label numbers) by their likelihood, with a squared penalty.

    The examples are all held in memory: this is for hundreds or thousands of short sequences.
    """
    count, k = len(examples), len(labels)
    n = np.array([len(s) for s, _ in examples])
    longest = int(n.max())
    inside = np.arange(longest)[:, None] < n
    found = np.zeros((longest, count, len(TEMPLATES)), np.int64)
    truth = np.zeros((longest, count), np.int64)
    for i, (shapes, own) in enumerate(examples):
        found[: n[i], i], truth[: n[i], i] = features(shapes), own
    used, place = np.unique(found[inside], return_inverse=True)
    place = place.reshape(-1, len(TEMPLATES))
    order = np.argsort(place, axis=None, kind="stable")
    runs = np.searchsorted(place.ravel()[order], np.arange(len(used)))
    no_follow, no_begin = _forbidden(labels)
    emit, follow, begin = np.zeros((len(used), k)), np.zeros((k, k)), np.zeros(k)
    one = np.eye(k)[truth]
    pairs = inside[1:]
    seen_follow = np.einsum("tsa,tsb->ab", one[:-1] * pairs[:, :, None], one[1:])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (emit, follow, begin)]
    for step in range(1, steps + 1):
        scores = np.zeros((longest, count, k))
        scores[inside] = emit[place].sum(1)
        # Chances ahead of and behind each token, scaled at every token.
        here = np.exp(scores - scores.max(2, keepdims=True))
        to, start = np.where(no_follow, 0, np.exp(follow)), np.where(no_begin, 0, np.exp(begin))
        ahead, behind = np.ones_like(here), np.ones_like(here)
        ahead[0] = here[0] * start
        for t in range(1, longest):
            now = ahead[t - 1] @ to * here[t]
            ahead[t] = np.where(inside[t][:, None], now / now.sum(1, keepdims=True), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            now = (here[t + 1] * behind[t + 1]) @ to.T
            behind[t] = np.where(inside[t + 1][:, None], now / now.sum(1, keepdims=True), 1)
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        wrong = (chance - one)[inside]
        later = (here * behind)[1:]
        share = pairs / ((ahead[:-1] @ to) * later).sum(2)
        both = to * np.einsum("tsa,tsb->ab", ahead[:-1] * share[:, :, None], later, optimize=True)
        slopes = (
            np.add.reduceat(wrong[order // len(TEMPLATES)], runs) + penalty * emit,
            both - seen_follow + penalty * follow,
            (chance[0] - one[0]).sum(0) + penalty * begin,
        )
        for weights, slope, (mean, square) in zip((emit, follow, begin), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    table, low = np.zeros((BUCKETS, k), np.float32), -1e4
    table[used] = emit
    return Field(labels, table, np.where(no_follow, low, follow).astype(np.float32), np.where(no_begin, low, begin).astype(np.float32))

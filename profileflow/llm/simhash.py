"""Near-duplicate texts by SimHash: fingerprints joined with themselves through a binary trie.

Two texts are linked when their 64-bit fingerprints differ in at most ``max_bits`` bits. The
fingerprints form a binary trie. The join starts from pairs of trie nodes and descends both
sides together, adding up the bits in which the two paths differ, and drops a pair of nodes
as soon as the sum exceeds its budget.

Two tries are walked, one from each half of the fingerprint. Of the bits in which a linked
pair differs, either few lie in the first half or few lie in the second, so each trie can
use a small budget for its first 32 levels, and no pair is missed.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.llm.components import connected_components
from profileflow.llm.storage import stored
from profileflow.llm.words import LOWER, find_words, slices

SEED = 42
# Fingerprints of one trie node that a task compares with those of another at a time.
NODE_ROWS = 2048
STEP = 6  # trie levels taken at once inside a task


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each run of
    ``shingle`` words, repeats included, is joined by spaces and hashed with XXH64; a bit is
    set where more than half of the hashes have it. A text of fewer words is one shingle; a
    text without words (null, empty or blank) has fingerprint 0.
    """

    def batches(rows):
        for batch in rows:
            prints = [_fingerprints(data, texts, shingle) for _, _, data, texts in slices(batch.column(1))]
            prints = np.concatenate(prints) if prints else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key), F.col(text)).mapInArrow(batches, f"key {kind}, fingerprint long")
    return out.withColumnRenamed("key", key)


def _fingerprints(data: np.ndarray, texts: np.ndarray, shingle: int) -> np.ndarray:
    words = find_words(LOWER[data], texts)
    counts = words.counts
    # Leave the words of a text joined by single spaces: each word and the byte after it.
    last = np.zeros(len(words.starts) + 1, bool)
    last[words.first] = True
    gap = words.ends[~last[1:]]
    steps = np.zeros(len(data) + 1, np.int8)
    steps[words.starts] += 1
    steps[words.ends] -= 1
    keep = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    joined = words.data.copy()
    joined[gap], keep[gap] = 0x20, True
    moved = np.concatenate([[0], np.cumsum(keep)])
    raw = joined[keep].tobytes()

    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    head = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    tail = np.minimum(head + shingle, np.repeat(words.first[1:], shingles)) - 1
    spans = map(slice, moved[words.starts[head]].tolist(), moved[words.ends[tail]].tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(raw.__getitem__, spans), repeat(SEED)), np.uint64, len(head)
    )
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * sums > shingles[some, None], axis=1).view(">u8").ravel()
    return out.view(np.int64)


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per text: ``key``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links, the text's own
    included. ``key`` is a unique integer. Texts without words all have fingerprint 0 and are
    linked with each other like any other equal fingerprints. Other columns are ignored, and
    an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, text, key, shingle), "fingerprints")
    # Equal fingerprints are one node from here on, however many texts share them.
    classes = prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("first"))
    found = connected_components(near_fingerprints(classes, max_bits))
    classes = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def near_fingerprints(classes: DataFrame, max_bits: int, depth: int | None = None) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    ``classes`` has distinct fingerprints and the id ``first`` of each. Within a pair of
    trie nodes only as many links are returned as connect the fingerprints, never all pairs. Node
    pairs start at level ``depth`` of the trie, by default where a node has few fingerprints, so
    that a node's work stays the same however many fingerprints there are.
    """
    depth = depth or min(31, math.ceil(math.log2(classes.count() / NODE_ROWS + 1)) + 1)
    half = max_bits // 2
    walks = [(F.col("fingerprint"), half)]
    if max_bits > half:
        turned = F.shiftleft("fingerprint", 32).bitwiseOR(F.shiftrightunsigned("fingerprint", 32))
        walks.append((turned, max_bits - half - 1))
    links = [_walk(classes.select("first", bits.alias("bits")), depth, budget, max_bits) for bits, budget in walks]
    return links[0] if len(links) == 1 else links[0].union(links[1])


def _walk(classes: DataFrame, depth: int, budget: int, max_bits: int) -> DataFrame:
    """Links of one trie: node pairs at ``depth`` as Spark groups, the levels below in numpy."""
    node = F.shiftrightunsigned("bits", 64 - depth).cast("int")
    classes = classes.withColumn("node", node)
    # A crowded node is dealt out in blocks, and blocks are paired.
    crowd = classes.groupBy("node").agg(F.ceil(F.count("*") / NODE_ROWS).cast("int").alias("blocks"))
    masks = [sum(1 << b for b in bits) for n in range(budget + 1) for bits in combinations(range(depth), n)]
    other = crowd.select(F.col("node").alias("other"), F.col("blocks").alias("other_blocks"))
    if depth <= 16:  # at most 65,536 nodes
        crowd, other = F.broadcast(crowd), F.broadcast(other)
    rows = (
        classes.join(crowd, "node")
        .withColumn("block", F.pmod(F.xxhash64("bits"), "blocks").cast("int"))
        .withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
        .withColumn("other", F.col("node").bitwiseXOR(F.col("mask")))
        .join(other, "other")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    )
    mine, its = F.struct("node", "block"), F.struct(F.col("other").alias("node"), F.col("other_block").alias("block"))
    pairs = rows.select(
        F.least(mine, its).alias("low"), F.greatest(mine, its).alias("high"), (mine <= its).alias("left"),
        (mine == its).alias("same"), "bits", "first",
    )

    def linked(group: pa.Table) -> pa.Table:
        bits, first = group["bits"].to_numpy().view(np.uint64), group["first"].to_numpy()
        order = np.argsort(bits)
        bits, first, left = bits[order], first[order], group["left"].to_numpy()[order]
        if group["same"][0].as_py():
            x = y = np.arange(len(bits))
        else:
            x, y = np.flatnonzero(left), np.flatnonzero(~left)
        root = np.arange(len(bits))
        for i, j in _close(bits[x], bits[y], depth, budget, max_bits):
            merge_groups(root, x[i], y[j])
        apart = np.flatnonzero(root != np.arange(len(bits)))
        return pa.table({"a": first[apart], "b": first[root[apart]]})

    return pairs.groupBy("low", "high").applyInArrow(linked, "a long, b long")


def _close(left: np.ndarray, right: np.ndarray, depth: int, budget: int, max_bits: int):
    """Index pairs of sorted fingerprints within ``max_bits`` bits, in blocks."""
    if not len(left) or not len(right):
        return

    def nodes(bits, level):
        """First index of each trie node at ``level``, and the end."""
        top = bits >> np.uint64(64 - level)
        return np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))

    levels = [depth, *range(depth + STEP, 32, STEP), 32, *range(32 + STEP, 64, STEP), 64]
    levels = sorted(set(levels))
    at = [(nodes(left, level), nodes(right, level)) for level in levels]
    # Every node pair at the starting level, as positions among the nodes of that level.
    m, n = len(at[0][0]) - 1, len(at[0][1]) - 1
    todo = [(0, np.repeat(np.arange(m), n), np.tile(np.arange(n), m))]
    while todo:
        k, i, j = todo.pop()
        a, b = left[at[k][0][i]], right[at[k][1][j]]
        apart = np.bitwise_count((a ^ b) >> np.uint64(64 - levels[k]))
        near = apart <= (budget if levels[k] <= 32 else max_bits)
        i, j = i[near], j[near]
        if levels[k] == 64:
            yield at[k][0][i], at[k][1][j]
            continue
        # Children of node i are the nodes of the next level that begin inside it.
        (down_a, down_b) = (np.searchsorted(at[k + 1][s], at[k][s]) for s in (0, 1))
        wide, tall = down_a[i + 1] - down_a[i], down_b[j + 1] - down_b[j]
        sizes = np.cumsum(wide * tall)
        cuts = np.searchsorted(sizes, np.arange(1 << 20, sizes[-1] if len(sizes) else 0, 1 << 20))
        for part in np.split(np.arange(len(i)), cuts):
            if len(part):
                count = (wide * tall)[part]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                across = np.repeat(tall[part], count)
                todo.append((
                    k + 1,
                    np.repeat(down_a[i[part]], count) + step // across,
                    np.repeat(down_b[j[part]], count) + step % across,
                ))


def merge_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` names every item's smallest group member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def hex_digits(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

"""Token counts of the sections of documents.

A document is encoded once, as a whole, because tokens don't stop at the edges of its parts.
Each token has a span of bytes, and so has each section; joining the two kinds of spans gives
every token to a section. A token that reaches over an edge goes to the section that holds its
first byte, so the counts of a document's sections add up to its tokens.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
_encodings: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def default_vocabulary() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the bytes that each token stands for."""
    if (known := _encodings.get(hash(ranks))) is None:
        pairs = [line.split() for line in ranks.splitlines() if line]
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(token) for token in table]
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        known = _encodings[hash(ranks)] = encoding, sizes
    return known


# White space as the pattern has it, in runs longer than its matcher can go back over.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, however long its runs of white space are.

    The pattern takes such a run as one piece, but leaves its last character to the word behind it. So
    the run can be encoded by itself, and what lies before and after it too.
    """
    found: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += encoding.encode_ordinary(text[start : run.start()])
        found += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return found + encoding.encode_ordinary(text[start:])


def section_tokens(
    docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str | None = None
) -> DataFrame:
    """One row per document: ``key``, ``n_tokens``, ``sections`` and ``crossing``.

    A section is a line with its line break. ``sections`` has the number of tokens of each,
    in order, and ``crossing`` how many tokens reach over an edge. An empty or null text has no
    tokens and no sections. A section may have none: all its bytes can belong to a token that
    begins before it. ``vocabulary`` is a rank file that the driver can read; its content, not
    its path, goes to the tasks. Other columns are ignored, repeated rows are counted alike, and
    an empty table gives no rows.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(rows):
        encoding, sizes = _encoding(ranks.value)
        for batch in rows:
            for a, b, data, texts in slices(batch.column(1)):
                raw = data.tobytes()
                ids = [
                    encode(encoding, raw[s:e].decode()) if e > s else []
                    for s, e in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True)
                ]
                counts = np.array([len(x) for x in ids])
                lengths = sizes[np.fromiter((i for x in ids for i in x), np.int64, counts.sum())]
                ends = np.cumsum(lengths)
                starts = ends - lengths
                # Sections begin where texts do and after line breaks.
                edges = np.unique(np.concatenate([texts[:-1][np.diff(texts) > 0], np.flatnonzero(data == 0x0A) + 1]))
                edges = edges[edges < len(data)]
                own = np.searchsorted(edges, starts, "right") - 1
                tokens = np.bincount(own, minlength=len(edges))
                over = np.searchsorted(edges, ends - 1, "right") - 1 > own
                first = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(edges, texts).astype(np.int32)), pa.array(tokens)),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(over)])[first])),
                    ],
                    ["key", "n_tokens", "sections", "crossing"],
                )

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key), F.col(text)).mapInArrow(batches, f"key {kind}, n_tokens long, sections array<long>, crossing long")
    return out.withColumnRenamed("key", key)

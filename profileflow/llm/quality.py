"""Text quality by a regularised quadratic discriminant.

A text is described by a few statistics, transformed to be roughly normal within a class.
Each class gets a mean and a covariance, shrunk towards the covariance common to both
classes and towards a multiple of the identity. The score of a text is the probability of
class 1 from the difference of the two log densities, whose Mahalanobis distances use the
classes' Cholesky factors, computed once when the model is fitted.

Fitting reads every labelled text: tasks sum moments, Spark adds them up, and only those sums
(a few hundred numbers, whatever the input) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.words import find_words, hash_bytes, slices

FEATURES = (
    "bytes", "words", "word_length", "upper_case", "digits", "symbols", "stops", "short_words",
    "distinct_words", "distinct_lines", "line_length", "symbol_words",
)


def _flags(*groups) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.concatenate([np.atleast_1d(np.asarray(g)) for g in groups])] = True
    return table


UPPER = _flags(range(0x41, 0x5B))
DIGIT = _flags(range(0x30, 0x3A))
STOP = _flags(list(b".,;:?"))
SYMBOL = _flags(range(0x21, 0x7F)) & ~_flags(range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), list(b".,;:?'-\""))
LINE = _flags(0x0A)


def statistics(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """One row of transformed statistics (``FEATURES``) per text; an empty text has a row too."""
    words = find_words(data, texts)
    lines = find_words(data, texts, LINE)
    sums = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    size, n, rows = np.diff(texts), words.counts, lines.counts
    lengths = words.ends - words.starts
    marks = np.concatenate([[0], np.cumsum(SYMBOL[data])])
    share = lambda part, whole: np.sqrt((part + 0.05) / (whole + 1.0))
    return np.column_stack([
        np.log1p(size),
        np.log1p(n),
        np.log1p(sums(lengths, words.first) / np.maximum(n, 1)),
        share(sums(UPPER[data], texts), size),
        share(sums(DIGIT[data], texts), size),
        share(sums(SYMBOL[data], texts), size),
        share(sums(STOP[data], texts), n),
        share(sums(lengths <= 3, words.first), n),
        share(_distinct(hash_bytes(data, words.starts, words.ends), words.first), n),
        share(_distinct(hash_bytes(data, lines.starts, lines.ends), lines.first), rows),
        np.log1p(size / np.maximum(rows, 1)),
        share(sums(marks[words.ends] > marks[words.starts], words.first), n),
    ])


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of distinct items of each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(text[new], minlength=len(first) - 1)


@dataclass(frozen=True)
class Discriminant:
    """Two fitted classes: log prior, mean, inverse Cholesky factor and log determinant of each."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [
            prior - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1) - 0.5 * log_det
            for prior, mean, factor, log_det in zip(
                self.priors, self.means, self.factors, self.log_determinants, strict=True
            )
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def discriminant(n: np.ndarray, sums: np.ndarray, products: np.ndarray, common: float, ridge: float) -> Discriminant:
    """The model from each class's row count, sums and sums of products of the statistics.

    ``common`` is the weight of the covariance common to both classes, ``ridge`` that of the
    identity, scaled per statistic. A class without rows takes the common mean and covariance.
    """
    d = sums.shape[1]
    total = max(n.sum(), 1)
    means = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], sums.sum(0) / total)
    within = [p - c * np.outer(m, m) for p, c, m in zip(products, n, means, strict=True)]
    pooled = sum(within) / total + 1e-6 * np.eye(d)
    factors, log_determinants = [], []
    for scatter, count in zip(within, n, strict=True):
        own = scatter / count if count else pooled
        cov = (1 - common) * own + common * pooled
        cov = (1 - ridge) * cov + ridge * np.diag(np.diag(pooled))
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        log_determinants.append(2 * np.log(np.diag(lower)).sum())
    priors = np.log((n + 1) / (total + 2))
    return Discriminant(priors, means, np.array(factors), np.array(log_determinants))


def describe(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every text and its ``statistics``."""

    def batches(rows):
        for batch in rows:
            for a, b, data, texts in slices(batch.column(0)):
                x = statistics(data, texts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel())
                )
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[1:]), lists], [*names, "statistics"])

    names = [f"k{i}" for i in range(len(keep))]
    kinds = ", ".join(f"{n} {docs.schema[k].dataType.simpleString()}" for n, k in zip(names, keep, strict=True))
    out = docs.select(F.col(text).cast("string"), *keep).mapInArrow(batches, f"{kinds}, statistics array<double>")
    return out.toDF(*keep, "statistics")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def fit(labelled: DataFrame, label: str = "label", common: float = 0.2, ridge: float = 0.001) -> Discriminant:
    """Fit on all rows of ``statistics`` whose ``label`` is 0 or 1; others are left out."""
    d = len(FEATURES)

    def moments(rows):
        total = np.zeros((2, 1 + d + d * d))
        for batch in rows:
            x, labels = _matrix(batch.column(0)), batch.column(1).to_numpy()
            for c in (0, 1):
                own = x[labels == c]
                total[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        label, place = np.divmod(np.arange(total.size), total.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(place), pa.array(total.ravel())], ["label", "place", "value"])

    rows = labelled.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int").alias("label"))
    parts = rows.mapInArrow(moments, "label long, place long, value double")
    total = np.zeros((2, 1 + d + d * d))
    for row in parts.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        total[row["label"], row["place"]] = row["value"]
    return discriminant(total[:, 0], total[:, 1 : 1 + d], total[:, 1 + d :].reshape(2, d, d), common, ridge)


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """Every row with ``score`` (0 to 1, higher: class 1 likelier) instead of ``statistics``.

    Null and empty texts are scored from their statistics like any other. An existing column
    ``score`` is replaced, and an empty table gives no rows.
    """

    def batches(rows):
        for batch in rows:
            scores = pa.array(model.scores(_matrix(batch.column(0))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*names, "score"])

    keep = [c for c in described.columns if c not in ("statistics", "score")]
    names = [f"k{i}" for i in range(len(keep))]
    kinds = ", ".join(f"{n} {described.schema[k].dataType.simpleString()}" for n, k in zip(names, keep, strict=True))
    return described.select("statistics", *keep).mapInArrow(batches, f"{kinds}, score double").toDF(*keep, "score")

"""Quality scores from a factorisation machine.

Features are hashed words, statistics of the text's structure, and its length class.  Each
feature has a weight and a short vector, and every pair of features adds the product of
their values and vectors.  The sum over all pairs equals half of the squared sum less the sum
of squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..session import ship_package
from .labelled import fitted, training_sample
from .words import batches, split_words

WORD_BITS = 15
FACTORS = 4
EPOCHS = 60
LEARNING_RATE = 0.05
DECAY = 1e-4
LENGTH_CLASSES = 24
_MARKS = b"*$#%&!|<>{}@=_~^"
_KINDS = np.array([0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57 else 3
                   if b in b" \t\r" else 4 if b == 10 else 5 if b in _MARKS else 6 if b < 128
                   else 7 for b in range(256)])
_STATISTICS = 12
FEATURES = (1 << WORD_BITS) + _STATISTICS + LENGTH_CLASSES


def _structure(text: bytes, n_words: int, n_distinct: int) -> list[float]:
    """Shares of kinds of letters, mean word length, and how much repeats."""
    size = max(len(text), 1)
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 8) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = kinds[0] / max(kinds[0] + kinds[1] + kinds[7], 1e-9)
    return [*kinds.tolist(), capitals, min(size / max(n_words, 1), 40) / 10,
            n_distinct / max(n_words, 1), len(set(lines)) / max(len(lines), 1)]


def features(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of every non-zero feature, in text order."""
    words, count = split_words(texts), len(texts)
    owner = np.repeat(np.arange(count), np.diff(words.bounds))
    keys, times = np.unique((owner << WORD_BITS) + (words.hashes >> np.uint64(64 - WORD_BITS)).astype(
        np.int64), return_counts=True)
    row, column = keys >> WORD_BITS, keys & (1 << WORD_BITS) - 1
    n_words, distinct = np.diff(words.bounds), np.bincount(row, minlength=count)
    value = times / np.sqrt(np.bincount(row, times * times, count))[row]
    dense = np.array([_structure(t or b"", n, d) for t, n, d in
                      zip(texts, n_words, distinct, strict=True)]).reshape(count, _STATISTICS)
    length = [min(len(t or b"").bit_length(), LENGTH_CLASSES - 1) for t in texts]
    rows = np.concatenate([row, np.repeat(np.arange(count), _STATISTICS), np.arange(count)])
    columns = np.concatenate([column, np.tile(np.arange(_STATISTICS) + (1 << WORD_BITS), count),
                              np.array(length, np.int64) + (1 << WORD_BITS) + _STATISTICS])
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], np.concatenate(
        [value, dense.ravel(), np.ones(count)])[order]


class FactorisationMachine:
    """``bias``, one weight a feature, and one vector of ``FACTORS`` numbers a feature."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.weights, self.vectors = bias, weights, vectors

    def margins(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int
                ) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the summed vectors that the pairs come from."""
        total = self.bias + np.bincount(rows, self.weights[columns] * values, count)
        sums = np.empty((count, self.vectors.shape[1]))
        for f in range(self.vectors.shape[1]):
            part = self.vectors[columns, f] * values
            sums[:, f] = np.bincount(rows, part, count)
            total += (sums[:, f] ** 2 - np.bincount(rows, part * part, count)) / 2
        return total, sums

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        for part in batches(texts):
            margin, _ = self.margins(*features(texts[part]), part.stop - part.start)
            out[part] = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        return out


def fit(texts: Sequence[bytes], labels: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Fit by gradient steps over the whole sample.

    Without texts of both labels, every score is that of the only label (0 without texts).
    """
    rng = np.random.default_rng(seed)
    model = [np.zeros(1), np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS))]
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(50.0 if len(labels) and labels[0] else -50.0, model[1],
                                    0 * model[2])
    parts = [features(texts[part]) for part in batches(texts)]
    offsets = np.cumsum([0, *(p[0][-1] + 1 for p in parts)])
    rows = np.concatenate([p[0] + at for p, at in zip(parts, offsets, strict=False)])
    columns, values = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in model]
    for epoch in range(1, EPOCHS + 1):
        margin, sums = FactorisationMachine(model[0][0], model[1], model[2]).margins(
            rows, columns, values, len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / len(labels)
        pull = error[rows] * values
        slopes = [error.sum(keepdims=True), np.bincount(columns, pull, FEATURES) + DECAY * model[1],
                  np.stack([np.bincount(columns, pull * (sums[rows, f] - model[2][columns, f] * values),
                                        FEATURES) for f in range(FACTORS)], 1) + DECAY * model[2]]
        for value, slope, (m, v) in zip(model, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= LEARNING_RATE * (m / (1 - 0.9 ** epoch)) / (
                np.sqrt(v / (1 - 0.99 ** epoch)) + 1e-6)
    return FactorisationMachine(float(model[0][0]), model[1], model[2])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> FactorisationMachine:
    """Fit on a bounded sample of the labelled documents; see :func:`training_sample`."""
    return fitted(training_sample(docs, labels, label), fit)


def with_quality(docs: DataFrame, model: FactorisationMachine, text_column: str = "text",
                 score_column: str = "quality") -> DataFrame:
    """Add each document's score from 0 to 1; a NULL text is scored as an empty one."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(score_column, score(F.col(text_column).cast("binary")))

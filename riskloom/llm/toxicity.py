"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage is the mean of its
words, and a linear softmax turns the passage into the probability of label 1.  Vectors
and softmax are trained together.  A misspelt or inflected word that was never seen shares
most n-grams with a known one, so it lands close to it.

A document is judged by its most toxic passage: a few insults in a long text would vanish
in the mean of all its words.  Because everything before the softmax is an average, a
trained model scores with one number for each n-gram bucket.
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
from .words import Words, batches, pieces, split_words

GRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 12
WARM_UP, EPOCHS = 30, 70
LEARNING_RATE = 0.2
STEP_TEXTS = 1000
THRESHOLD = 0.7


def _grams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and n-gram buckets of all words; the spaces around a word count too."""
    for low, high in pieces(words.buffer):
        low = max(low - 1, 0)
        data = np.frombuffer(words.buffer, np.uint8, high - low, low)
        spaces = np.cumsum(data == 32, dtype=np.int32)
        first = np.searchsorted(words.starts, low)
        begins = np.zeros(len(data), np.int32)
        begins[words.starts[first:np.searchsorted(words.starts, high)] - low] = 1
        owner = np.cumsum(begins) + (first - 1)
        for size in GRAMS:
            count = len(data) - size + 1
            if count <= 0:
                continue
            inside = np.flatnonzero((spaces[size - 2:size - 2 + count] == spaces[:count])
                                    & (data[1:count + 1] != 32))
            code = np.full(len(inside), size, np.uint32)
            for step in range(size):
                code = code * np.uint32(0x01000193) + data[inside + step]
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield owner[inside + 1], code >> np.uint32(32 - BUCKET_BITS)


def word_means(words: Words, table: np.ndarray) -> np.ndarray:
    """For each word the mean of its n-grams' entries in ``table``."""
    total, count = np.zeros(len(words.hashes)), np.zeros(len(words.hashes))
    for owner, bucket in _grams(words):
        total += np.bincount(owner, table[bucket], len(total))
        count += np.bincount(owner, minlength=len(total))
    return total / np.maximum(count, 1)


def strongest_passages(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length and mean of each text's passage with the highest mean word value."""
    sizes = np.diff(bounds)
    length = np.minimum(sizes, PASSAGE_WORDS)
    start, mean = bounds[:-1].copy(), np.zeros(len(sizes))
    sums = np.append(0.0, np.cumsum(values))
    for i in np.flatnonzero(sizes):
        low, high, n = bounds[i], bounds[i + 1], length[i]
        totals = sums[low + n:high + 1] - sums[low:high + 1 - n]
        best = int(totals.argmax())
        start[i], mean[i] = low + best, totals[best] / n
    return start, length, mean


class SubwordSoftmax:
    """The trained model; ``table`` and ``bias`` hold the softmax margin of label 1."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table, bias

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        for part in batches(texts):
            words = split_words(texts[part])
            _, _, mean = strongest_passages(word_means(words, self.table), words.bounds)
            out[part] = 1.0 / (1.0 + np.exp(-np.clip(mean + self.bias, -50, 50)))
        return out


def fit(texts: Sequence[bytes], labels: np.ndarray, seed: int = 1) -> SubwordSoftmax:
    """Train vectors and softmax jointly by gradient steps over one passage a text.

    The first steps take a passage at random, which finds the n-grams that go with the
    label; later steps take the passage that the model itself finds most toxic.  Without
    texts of both labels, every score is the share of label 1 (0 without texts).
    """
    if len(set(labels.tolist())) < 2:
        return SubwordSoftmax(np.zeros(1 << BUCKET_BITS, np.float32),
                              50.0 if len(labels) and labels[0] else -50.0)
    rng = np.random.default_rng(seed)
    parts = [split_words(texts[part]) for part in batches(texts)]
    hashes = np.concatenate([p.hashes for p in parts])
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts])))
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    offsets = np.cumsum([0, *(len(p.hashes) for p in parts)])
    owner = np.searchsorted(offsets, sample, "right") - 1
    distinct = split_words([b" ".join(parts[p].word(i - offsets[p])
                                      for p, i in zip(owner, sample, strict=True))])
    del parts, hashes
    owners, grams = zip(*((o.astype(np.int32), g.astype(np.int32)) for o, g in _grams(distinct)),
                        strict=True)
    owners, buckets = np.concatenate(owners), np.concatenate(grams)
    order = np.argsort(owners, kind="stable")
    buckets, first = buckets[order], np.append(0, np.cumsum(np.bincount(owners, minlength=len(sample))))
    del owners, grams, order

    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    speeds = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    used = np.flatnonzero(np.diff(bounds))
    target = np.eye(2)[labels[used]]

    def slopes_of(start: np.ndarray, length: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gradients of the summed loss over one passage a text."""
        text = np.repeat(np.arange(len(start)), length)
        token = word[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]
        grams = first[token + 1] - first[token]
        at = np.repeat(first[token] - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())
        bucket, row = buckets[at], np.repeat(text, grams)
        share = np.repeat(1.0 / (length[text] * grams), grams)
        mean = np.stack([np.bincount(row, vectors[bucket, d] * share, len(start))
                         for d in range(DIMENSIONS)], 1)
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = p / p.sum(1, keepdims=True) - wanted
        back = error @ softmax.T
        return (np.stack([np.bincount(bucket, back[row, d] * share, len(vectors))
                          for d in range(DIMENSIONS)], 1), mean.T @ error, error.sum(0))

    for epoch in range(1, WARM_UP + EPOCHS + 1):
        rate = LEARNING_RATE * (1.2 - epoch / (WARM_UP + EPOCHS))
        if epoch <= WARM_UP:
            length = np.minimum(np.diff(bounds), 4 * PASSAGE_WORDS)
            start = bounds[:-1] + (rng.random(len(length)) * (np.diff(bounds) - length + 1)).astype(int)
        else:
            table = vectors @ (softmax[:, 1] - softmax[:, 0])
            values = np.add.reduceat(table[buckets], first[:-1]) / np.diff(first)
            start, length, _ = strongest_passages(values[word], bounds)
        slopes = [np.zeros(x.shape) for x in (vectors, softmax, bias)]
        for low in range(0, len(used), STEP_TEXTS):
            some = used[low:low + STEP_TEXTS]
            parts = slopes_of(start[some], length[some], target[low:low + STEP_TEXTS])
            for slope, part in zip(slopes, parts, strict=True):
                slope += part / len(used)
        for value, slope, speed in zip((vectors, softmax, bias), slopes, speeds, strict=True):
            speed *= 0.9
            speed += slope
            value -= rate * speed / (np.abs(speed).max() + 1e-12)
    return SubwordSoftmax((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32),
                          float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> SubwordSoftmax:
    """Fit on a bounded sample of the labelled documents; see :func:`training_sample`."""
    return fitted(training_sample(docs, labels, label), fit)


def with_toxicity(docs: DataFrame, model: SubwordSoftmax, text_column: str = "text",
                  score_column: str = "toxicity") -> DataFrame:
    """Add each document's score from 0 to 1; NULL and wordless texts get the model's bias."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(score_column, score(F.col(text_column).cast("binary")))

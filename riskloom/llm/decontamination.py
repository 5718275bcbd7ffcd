"""Benchmark decontamination by exact word windows.

Every benchmark item is cut into windows of thirteen consecutive words (an item with fewer
words is one window).  The windows are broadcast, the documents are scanned where they lie,
and a document word is hit when an occurrence of any window covers it.  Hashes find the
candidates; the words themselves are compared before anything counts.

The windows are kept as sorted hashes with places in the benchmark's text, a few times as
large as that text, built once and broadcast.  A broadcast covers at most ``BROADCAST_BYTES`` of
benchmark text.  A larger benchmark is cut into parts that scan the documents one after the other,
each adding to the stored hits so far, so a worker holds one part at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..session import ship_package
from .scratch import Scratch
from .words import Words, batches, fold, shingles, split_words

WINDOW_WORDS = 13
BROADCAST_BYTES = 16_000_000
# Windows whose items a task remembers, as popular passages recur.
_REMEMBERED = 1024
_HITS = "n_words bigint, n_hit bigint, ranges array<int>, items array<string>"


class WindowIndex:
    """The windows of some benchmark items: by length, sorted hashes with each window's place and item."""

    def __init__(self, ids: Sequence[str | None], texts: Sequence[bytes | None],
                 size: int = WINDOW_WORDS):
        words = split_words([b" ".join(fold(t).split()) for t in texts])
        self.ids, self.text = list(ids), words.buffer
        counts = np.diff(words.bounds)
        item = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        left = words.bounds[1:][item] - np.arange(len(item))
        self.windows, self.maybe = {}, {}
        for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
            whole = counts >= size if length == size else counts == length
            at = np.flatnonzero(whole[item] & (left >= length))
            keys = shingles(words.hashes, length)[at]
            order = np.argsort(keys, kind="stable")
            self.windows[length] = (keys[order], words.starts[at][order].astype(np.int32), item[at][order])
            self.maybe[length] = np.zeros(1 << 20, bool)
            self.maybe[length][keys >> np.uint64(44)] = True

    def items(self, length: int, key: int, window: bytes) -> frozenset:
        """Ids of the items that hold a window of this length, hash and text."""
        keys, starts, items = self.windows[length]
        low, high = (np.searchsorted(keys, np.uint64(key), side) for side in ("left", "right"))
        return frozenset(self.ids[item] for start, item in zip(starts[low:high].tolist(), items[low:high].tolist(),
                                                               strict=True)
                         if self.text.startswith(window + b" ", start))

    def hits(self, words: Words, low: int, high: int, items: Callable) -> Iterator[tuple[int, int, frozenset]]:
        """Start, length and items of every window that occurs in one document; ``items`` is
        :meth:`items`, which may remember its answers."""
        for length, (known, _, _) in self.windows.items():
            if high - low >= length:
                keys = shingles(words.hashes[low:high], length)
                at = np.flatnonzero(self.maybe[length][keys >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                for i in at[known[place] == keys[at]].tolist():
                    window = b" ".join(words.word(low + i + j) for j in range(length))
                    found = items(length, int(keys[i]), window)
                    if found:
                        yield i, length, found


def _scan(index: WindowIndex, items_of: Callable, texts: Sequence[bytes | None],
          before: pd.DataFrame | None) -> Iterator[tuple]:
    for part in batches(texts):
        words = split_words(texts[part])
        for row, low, high in zip(range(part.start, part.stop), words.bounds[:-1],
                                  words.bounds[1:], strict=True):
            change, items = None, set()
            for start, length, found in index.hits(words, int(low), int(high), items_of):
                if change is None:
                    change = np.zeros(high - low + 1, np.int32)
                change[start] += 1
                change[start + length] -= 1
                items |= found
            ranges = [] if before is None else before["ranges"].iloc[row]
            if before is not None:
                items.update(before["items"].iloc[row])
            if change is not None:
                for start, end in zip(ranges[::2], ranges[1::2], strict=True):
                    change[start] += 1
                    change[end] -= 1
                hit = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=np.int8(0))
                ranges = np.flatnonzero(hit)
            yield (int(high - low), int(sum(ranges[1::2]) - sum(ranges[::2])), list(ranges),
                   sorted(i for i in items if i is not None))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, hits_column: str = "hits",
                        text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
                        window: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with a column that tells which words of each document the benchmark covers.

    Fields: ``n_words``, ``n_hit``, ``ranges`` (first and past-last word number of each
    covered stretch, one after the other) and ``items`` (ids of the items found, as sorted
    strings).  NULL texts have no words, on either side.  An item without an id still
    covers words, but is not named.  Repeated documents and repeated items are each judged alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "benchmark_hits")
    items = benchmark.select(F.col(item_column).cast("string").alias("id"),
                             F.col(item_text).cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // broadcast_bytes + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toPandas()
        shared = spark.sparkContext.broadcast(WindowIndex(rows["id"].tolist(), rows["text"].tolist(), window))
        before = [F.col(hits_column)] if part else []
        docs = docs.withColumn(hits_column, _hits_udf(shared, bool(part))(
            F.col(text_column).cast("binary"), *before))
        if part + 1 < parts:
            docs = scratch.keep(f"part-{part}", docs)
            if part:
                scratch.drop(f"part-{part - 1}")
    return docs


def _hits_udf(shared, adds: bool):
    """The function that scans texts for one part; ``adds`` to the hits given beside them."""
    def scan(columns: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        index = shared.value
        items_of = lru_cache(_REMEMBERED)(index.items)
        for texts, *before in columns:
            yield pd.DataFrame(list(_scan(index, items_of, texts.tolist(), before[0] if before else None)),
                               columns=["n_words", "n_hit", "ranges", "items"])

    def first(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from scan((texts,) for texts in columns)

    def later(columns: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        yield from scan(columns)

    return F.pandas_udf(later if adds else first, _HITS)


def is_contaminated(hits: str) -> Column:
    """True where covered words make up a twentieth of the document or more."""
    return F.expr(f"{hits}.n_hit > 0 AND 20 * {hits}.n_hit >= {hits}.n_words")


@F.pandas_udf(BinaryType())
def _cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    out = []
    for text, cuts in zip(texts, ranges, strict=True):
        if text and len(cuts):
            words = split_words([text])
            kept, at = [], 0
            for start, end in zip(cuts[::2], cuts[1::2], strict=True):
                kept.append(text[at:words.starts[start] - 1])
                at = words.ends[end - 1] - 1
            text = b"".join([*kept, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def without_hits(text_column: str, hits: str) -> Column:
    """The text with every covered stretch of words removed."""
    return _cut(F.col(text_column).cast("binary"), F.col(f"{hits}.ranges")).cast("string")

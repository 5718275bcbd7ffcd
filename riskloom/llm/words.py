"""Words of many texts at once, as numpy arrays.

A word is a run of ASCII letters, ASCII digits and any characters beyond ASCII;
``A-Z`` count as ``a-z``.  Texts travel as UTF-8 bytes, so a byte table does the
folding and no text is decoded.  All work is done for a whole batch of texts in
pieces of bounded size, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_PIECE = 1 << 20
_SPACE = 32
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57
              else _SPACE for b in range(256))
_POWERS = np.ones(1, np.uint64)


def fold(text: bytes | None) -> bytes:
    """The text in lower case with every separator as a space; nothing for a NULL text."""
    return text.translate(_FOLD) if text else b""


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Scrambled integers as numbers above 0 and up to 1."""
    return ((values >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        factors = np.full(max(n, 256), 0x9E3779B97F4A7C15, np.uint64)
        factors[0] = 1
        _POWERS = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``hashes`` has one 64-bit value a word, ``starts`` and ``ends`` its place in
    ``buffer`` (the folded texts with a space before and after each), and text ``i`` owns the
    words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    buffer: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def word(self, i: int) -> bytes:
        return self.buffer[self.starts[i]:self.ends[i]]


def pieces(buffer: bytes) -> Iterator[tuple[int, int]]:
    """Pieces of about a megabyte that end at a separator."""
    at = 0
    while at < len(buffer):
        end = buffer.find(b" ", at + _PIECE)
        end = len(buffer) if end < 0 else end + 1
        yield at, end
        at = end


def split_words(texts: Sequence[bytes | None]) -> Words:
    """Find and hash the words of all texts."""
    folded = [fold(t) for t in texts]
    buffer = b" ".join([b"", *folded, b""])
    hashes, starts, ends = [], [], []
    for low, high in pieces(buffer):
        data = np.frombuffer(buffer, np.uint8, high - low, low)
        edge = np.diff((data != _SPACE).view(np.int8), prepend=np.int8(0))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(first):
            sizes = last - first
            begins = np.cumsum(sizes) - sizes
            letters = data[data != _SPACE].astype(np.uint64) + np.uint64(1)
            within = np.arange(len(letters)) - np.repeat(begins, sizes)
            letters *= _powers(int(sizes.max()))[within]
            hashes.append(mix(np.add.reduceat(letters, begins)))
            starts.append(first + low)
            ends.append(last + low)
    texts_at = np.cumsum([1, *(len(t) + 1 for t in folded)])
    if not hashes:
        empty = np.zeros(0, np.int64)
        return Words(buffer, empty.astype(np.uint64), empty, empty,
                     np.zeros(len(texts_at), np.int64))
    where = np.concatenate(starts)
    return Words(buffer, np.concatenate(hashes), where, np.concatenate(ends),
                 np.searchsorted(where, texts_at))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words make one shorter run."""
    n = min(size, len(hashes))
    if n == 0:
        return hashes
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for j in range(n):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[j:len(hashes) - n + 1 + j]
    return mix(out)


def batches(texts: Sequence[bytes | None], size: int = _PIECE) -> Iterator[slice]:
    """Slices of a column of texts that hold about ``size`` bytes each."""
    low = held = 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= size:
            yield slice(low, i + 1)
            low, held = i + 1, 0
    if low < len(texts):
        yield slice(low, len(texts))

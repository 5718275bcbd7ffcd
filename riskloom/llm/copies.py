"""Exact duplicates through an exchange of Golomb-coded fingerprints.

Texts are equal when they are identical after ``A-Z`` became ``a-z``.  Almost all texts of a
collection are unique, so it pays to find the few suspects before any text travels:

1. Every partition turns its texts into fingerprints, sorts them, and sends each once to the owner
   of its range.  Only the gaps between them are sent, in a Golomb code whose divisor is a power of
   two: about 10 bits a text.
2. An owner sees which fingerprints came from several partitions, and answers each packet with a
   bitmap.  Fingerprints that a partition holds several times are suspect without an answer.
3. Only texts that suspects may have are shuffled, once for each task that holds them, and are
   compared byte for byte.

Fingerprints are short, and some texts are suspected in vain; the comparison clears them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .scratch import Scratch

# A fingerprint is one of this many values for each row, so one text in so many is suspected in vain.
SPREAD = 256
# Rows whose fingerprints one owner receives, and rows of one round of packets.
OWNED = 1 << 20
SENT = 1 << 18
# Bits of the table that tells which texts to compare: 16 MB at any size of the input.
FILTER_BITS = 1 << 27

_PACKET = ("sender bigint, owner int, count int, shift int, high binary, low binary, "
           "copies array<int>, ids array<bigint>, digests binary")
_ROW = "id bigint, digest binary, suspect boolean"


def golomb_code(gaps: np.ndarray) -> tuple[int, bytes, bytes]:
    """Whole numbers as ``(shift, high, low)``: quotients by ``2 ** shift`` in unary, and remainders."""
    shift = max(0, int(np.log2(max(1.0, gaps.mean() * np.log(2)))))
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    bits = gaps[:, None] >> np.arange(shift, dtype=np.uint64) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(count: int, shift: int, high: bytes, low: bytes) -> np.ndarray:
    """The ``count`` numbers that :func:`golomb_code` has packed."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:count]
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=count * shift).reshape(count, shift)
    rest = (bits.astype(np.uint64) << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return (quotients << np.uint64(shift)) + rest


def _digests(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Lower-cased texts (``bytes.lower`` leaves all but ``A-Z`` alone) and their SHA-256, a row each."""
    lowered = [(text or b"").lower() for text in texts.to_pylist()]
    joined = b"".join(hashlib.sha256(text).digest() for text in lowered)
    return lowered, np.frombuffer(joined, np.uint8).reshape(-1, 32)


def _words(digests: np.ndarray, at: int) -> np.ndarray:
    """Eight bytes of each digest as a number."""
    return np.ascontiguousarray(digests[:, at:at + 8]).view(np.uint64).ravel()


def _sender(rows: int, owners: int):
    span = rows * SPREAD
    width = -(-span // owners)

    def packets(ids: list, digests: np.ndarray, sender: int) -> pa.RecordBatch:
        prints = _words(digests, 0) % np.uint64(span)
        order = np.argsort(prints, kind="stable")
        values, copies = np.unique(prints, return_counts=True)
        owner = (values // np.uint64(width)).astype(np.int64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        out = []
        for low, high in zip(starts, np.append(starts[1:], len(values)), strict=True):
            first = int(copies[:low].sum())
            own = order[first:first + int(copies[low:high].sum())]
            base = np.uint64(int(owner[low]) * width)
            out.append((sender, int(owner[low]), int(high - low),
                        *golomb_code(np.diff(values[low:high], prepend=base)),
                        copies[low:high].tolist(), [ids[i] for i in own], digests[own].tobytes()))
        columns = zip(*out, strict=True)
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(),
                 pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary())
        names = [field.split()[0] for field in _PACKET.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, ids, digests = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests.append(_digests(batch.column(1))[1])
            if len(ids) >= SENT:
                yield packets(ids, np.concatenate(digests), sender)
                sender, ids, digests = sender + 1, [], []
        if ids:
            yield packets(ids, np.concatenate(digests), sender)

    return send


def _answer(packets: pd.DataFrame) -> pd.DataFrame:
    """For each packet of one owner a bitmap of the fingerprints that other packets hold too."""
    held = [np.cumsum(golomb_decode(*packet), dtype=np.uint64) for packet in
            packets[["count", "shift", "high", "low"]].itertuples(index=False)]
    values, packets_with = np.unique(np.concatenate(held), return_counts=True)
    shared = values[packets_with > 1]
    return packets[["sender", "owner"]].assign(
        marks=[np.packbits(np.isin(own, shared)).tobytes() for own in held])


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of answered packets, each with what its bitmap says."""
    for batch in batches:
        for packet in batch.to_pylist():
            copies = np.array(packet["copies"])
            marks = np.unpackbits(np.frombuffer(packet["marks"], np.uint8), count=len(copies))
            suspect = np.repeat((marks == 1) | (copies > 1), copies)
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(32), len(suspect), [None, pa.py_buffer(packet["digests"])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(packet["ids"], pa.int64()), digests.cast(pa.binary()), pa.array(suspect)],
                names=["id", "digest", "suspect"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of digests in the filter table, as the word and the bit in it."""
    for batch in batches:
        digests = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, 32)
        slots = np.unique(_words(digests, 8) % np.uint64(FILTER_BITS))
        bits = np.uint64(1) << (slots & np.uint64(63))
        yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)),
                                          pa.array(bits.view(np.int64))], names=["word", "bits"])


def _suspected(table):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table.value
        for batch in batches:
            lowered, digests = _digests(batch.column(0))
            slots = _words(digests, 8) % np.uint64(FILTER_BITS)
            hit = np.flatnonzero(words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([digests[i].tobytes() for i in hit], pa.binary()),
                 pa.array([lowered[i] for i in hit], pa.binary())], names=["digest", "text"])
    return texts


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with its group of equal texts, as ``(id, keep_id, group_size, kept, digest)``.

    Of equal texts the row with the largest id is kept; a row without an id only if none has one,
    and of rows that also repeat the id just one.  A NULL text counts as empty.  ``digest`` is the
    SHA-256 of the lower-cased text.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "exact_copies")
    rows = docs.count()
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.col(text_column).cast("binary").alias("text"))
    packets = scratch.keep("packets", texts.mapInArrow(
        _sender(max(1, rows), 8 + rows // OWNED), _PACKET))
    marks = scratch.keep("marks", packets.select("sender", "owner", "count", "shift", "high", "low").groupBy(
        "owner").applyInPandas(_answer, "sender bigint, owner int, marks binary"))
    answered = packets.select("sender", "owner", "copies", "ids", "digests").join(marks, ["sender", "owner"])
    opened = scratch.keep("rows", answered.mapInArrow(_open, _ROW).withColumn(
        "row", F.monotonically_increasing_id()))
    suspects = opened.where("suspect")

    filled = suspects.select("digest").mapInArrow(_slots, "word bigint, bits bigint").groupBy(
        "word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    compared = texts.select("text").mapInArrow(
        _suspected(spark.sparkContext.broadcast(table)), "digest binary, text binary").groupBy(
        "digest", "text").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count("*").alias("texts"))

    groups = scratch.keep("groups", suspects.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("size")).join(
        compared, "digest").select("digest", "keep", F.when(
            F.col("texts") > 1, F.raise_error(F.lit("two texts share a SHA-256 digest"))).otherwise(
            F.col("size")).cast("bigint").alias("size")))
    scratch.drop("packets", "marks")
    found = suspects.join(groups, "digest").select(
        "id", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return found.unionByName(opened.where("NOT suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "digest"))

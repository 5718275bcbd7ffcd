"""Near-duplicate documents by weighted MinHash signatures and banded joining.

Documents are sets of five-word shingles.  :mod:`riskloom.llm.darts` turns each set into
a signature, whose bands are compared by key.  Documents that share a band are
candidates; the exact Jaccard similarity of their shingle sets decides.

Documents with equal shingle sets fold into one before any comparison.  Large groups seldom need
all their pairs, and the number of comparisons grows in proportion to the members of all bands:

1. The members of a band are ordered by the coordinates that follow it, so that similar ones come
   to lie side by side.  Each is compared with its neighbours and with the member of smallest id.
2. Where a band still holds several classes, its most linked members are compared with all members
   of other classes, which joins the copies of one original.
3. What is still divided is ordered anew, several times and by other coordinates each time, and
   each member is compared with the nearest one of another class.
4. An exact join finds the links that are left between different classes, whether or not the two
   documents share a band.  Similar sets have several of their rarest shingles in common, so only
   documents that do are compared.

The first three steps alone are an estimate: a pair can escape if it shares no band, or is far apart in
every order of the bands that it shares.  ``every_pair=False`` stops there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .darts import cells, signatures
from .scratch import Scratch
from .words import batches, mix, shingles, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 6
NEIGHBOURS = 2
PIVOT_TURNS = 2
# How far each further order of a band turns the eight coordinates that follow it.
ORDERS = (2, 4, 6)
# Frequent shingles are found in about this many documents; they only settle the order of comparison.
SAMPLE_DOCUMENTS = 10_000
FREQUENT = 1 << 17
# Similar sets must have one more of their rarest shingles in common for each so many shingles.
SIZE_PER_NEEDED = 15

_SKETCH = ("id bigint, content binary, shingles array<int>, "
           "bands array<bigint>, places array<bigint>")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _band_keys(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set and band its key, and the band's following coordinates as an order."""
    bands, places = [], []
    for band in range(BANDS):
        key = np.full(len(signature), band, np.uint64)
        for column in range(band * ROWS, (band + 1) * ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, column])
        place = np.zeros(len(signature), np.uint64)
        for step in range(8):
            column = ((band + 1) * ROWS + step) % (BANDS * ROWS)
            place = place << np.uint64(8) | signature[:, column] & np.uint64(255)
        bands.append(key)
        places.append(place)
    return tuple(np.stack(x, 1).astype(np.uint64).view(np.int64) for x in (bands, places))


def _sketches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "content", "shingles", "bands", "places"]
    for batch in rows:
        texts = batch.column(1).to_pylist()
        for part in batches(texts):
            words = split_words(texts[part])
            count = part.stop - part.start
            sets = [np.unique(shingles(words.hashes[words.bounds[i]:words.bounds[i + 1]],
                                       SHINGLE_WORDS)) for i in range(count)]
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets)
            signature = signatures(cells(flat, np.ones(len(flat), np.int64)),
                                   np.repeat(np.arange(count), sizes), count, BANDS * ROWS)
            content = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                       for s in sets]
            shared = np.where(sizes > 0, BANDS, 0)
            keys = [_lists(x[sizes > 0].ravel(), shared) for x in _band_keys(signature)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.start, count), pa.array(content, pa.binary()),
                 _lists(flat.astype(np.uint32).view(np.int32), sizes), *keys], names=names)


def _neighbours(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of adjacent members of a band; the rows arrive in band order.

    A band may be split between partitions; :func:`join_classes` compares the pairs across.
    """
    last = pd.DataFrame({"band": [], "id": []}, dtype="int64")
    for part in rows:
        held = pd.concat([last, part[["band", "id"]]], ignore_index=True)
        band, ids = held["band"].to_numpy(), held["id"].to_numpy()
        pairs = [np.zeros((0, 2), np.int64)]
        for step in range(1, NEIGHBOURS + 1):
            at = np.arange(max(len(last), step), len(held))
            at = at[band[at] == band[at - step]]
            pairs.append(np.stack([ids[at - step], ids[at]], 1))
        found = np.sort(np.concatenate(pairs), axis=1)
        yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})
        last = held.tail(NEIGHBOURS)


def _next_classes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each member with the last one before it that is of another class; the rows arrive in band order."""
    last = None
    for part in rows:
        held = part if last is None else pd.concat([last, part], ignore_index=True)
        if held.empty:
            continue
        band, label, ids = (held[c].to_numpy() for c in ("band", "label", "id"))
        starts = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (band[1:] != band[:-1])))
        before = np.repeat(starts, np.diff(np.append(starts, len(held)))) - 1
        at = np.arange(0 if last is None else len(last), len(held))
        at = at[(before[at] >= 0) & (band[before[at]] == band[at])]
        found = np.sort(np.stack([ids[before[at]], ids[at]], 1), axis=1)
        yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})
        last = held.iloc[[before[-1], -1] if before[-1] >= 0 else [-1]]


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets reach the similarity."""
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(
        common >= F.lit(similarity) * (F.size("x") + F.size("y") - common)).select("a", "b")


def _divided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the bands that hold several classes, with the largest class as ``main``."""
    classes = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    main = classes.groupBy("band", "label").count().groupBy("band").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.count("*").alias("classes")).where("classes > 1").drop("classes")
    return classes.join(main, "band")


def _compared(divided: DataFrame, turn: int) -> DataFrame:
    """The pairs ``(a, b)`` of different classes that a turn compares within divided bands."""
    if turn >= PIVOT_TURNS:
        bits = 8 * ORDERS[turn - PIVOT_TURNS]
        order = F.expr(f"shiftleft(place, {bits}) | shiftrightunsigned(place, {64 - bits})")
        ordered = divided.select("band", order.alias("place"), "id", "label").repartitionByRange(
            "band", "place", "id").sortWithinPartitions("band", "place", "id")
        return ordered.select("band", "label", "id").mapInPandas(_next_classes, "a bigint, b bigint").distinct()
    pivots = divided.groupBy("band", F.expr("label = main")).agg(F.max_by(
        F.struct("id", "label"), F.struct("links", "id")).alias("p")).select("band", "p")
    return pivots.join(divided, "band").where("p.label <> label").select(
        F.least("p.id", "id").alias("a"), F.greatest("p.id", "id").alias("b")).distinct()


def _frequent(sets: DataFrame) -> pd.DataFrame:
    """The most frequent shingles of a sample of the sets, rarest first, as ``shingle``."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(sets.count(), 1))
    sample = sets.where(F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5 < share)
    top = sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(
        "count > 2").orderBy(F.desc("count"), "shingle").limit(FREQUENT)
    return top.toPandas().sort_values(["count", "shingle"], ignore_index=True)


def _rarest(frequent: np.ndarray, similarity: float):
    """For each set its rarest shingles, so many that similar sets have ``needed`` of them in common.

    Two sets that reach the similarity share at least ``least`` shingles, by the size of either.  In an
    order that is the same for all sets, the first ``needed`` of these lie before the last
    ``least - needed`` shingles of both.  Any order will do; rare shingles first gives few candidates.
    """
    known = np.argsort(frequent)
    values = frequent[known]

    def rarest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bounds = batch.column(2).offsets.to_numpy()
            flat = batch.column(2).values.to_numpy(zero_copy_only=False)
            keys = flat.view(np.uint32).astype(np.uint64)
            if len(values):
                at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
                keys |= np.where(values[at] == flat, known[at] + 1, 0).astype(np.uint64) << np.uint64(32)
            sizes = np.diff(bounds)
            needed = 1 + sizes // SIZE_PER_NEEDED
            least = np.ceil(similarity * sizes - 1e-6).astype(np.int64)
            firsts = [np.unique(keys[low:high]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
            firsts = [s[:max(len(s) - o + n, 0)] for s, o, n in zip(firsts, least, needed, strict=True)]
            owner = np.repeat(np.arange(len(sizes)), [len(s) for s in firsts])
            shingle = np.concatenate([np.zeros(0, np.uint64), *firsts]).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle), batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                 pa.array(sizes[owner].astype(np.int32))], names=["shingle", "id", "label", "size"])
    return rarest


def _unjoined(sets: DataFrame, labels: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs ``(a, b)`` of different classes that may be similar: all that are, and few others."""
    frequent = _frequent(sets)["shingle"].to_numpy(np.int32)
    labelled = sets.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"), "shingles")
    rarest = scratch.keep("rarest", labelled.mapInArrow(
        _rarest(frequent, similarity), "shingle int, id bigint, label bigint, size int"))
    several = rarest.groupBy("shingle").agg(
        F.count("*").alias("holders"), (F.min("label") < F.max("label")).alias("divided")).where("divided")
    shared = scratch.keep("shared-rarest", rarest.join(several.drop("divided"), "shingle"))
    # Similar sets have several of these in common, so one of them is left without each set's most frequent.
    place = Window.partitionBy("id").orderBy("holders", "shingle")
    needed = F.expr(f"1 + int({similarity} * size - 1e-6) div {SIZE_PER_NEEDED}")
    enough = scratch.keep("fewest-holders", shared.withColumns({
        "place": F.row_number().over(place), "held": F.count("*").over(Window.partitionBy("id"))}).where(
        F.col("place") <= F.col("held") - needed + 1).select("shingle", "id", "label", "size"))
    main = enough.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("classes")).where(
        "classes > 1").drop("classes")
    others = enough.join(main, "shingle").where("label <> main").toDF("shingle", "p", "p_label", "p_size", "main")
    return others.join(enough, "shingle").where(
        (F.col("label") != F.col("p_label")) &
        (F.least("size", "p_size") >= F.lit(similarity) * F.greatest("size", "p_size") - 1e-6)).select(
        F.least("p", "id").alias("a"), F.greatest("p", "id").alias("b")).distinct()


def _merged(labels: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch,
            turn: int) -> DataFrame:
    """The labels after the classes of all similar ``pairs`` were joined."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = _similar(pairs, sets.join(needed, "id", "left_semi"), similarity)
    for end in "ab":
        found = found.join(labels.toDF(end, f"{end}_label"), end, "left").withColumn(
            end, F.coalesce(f"{end}_label", end)).select("a", "b")
    bridges = scratch.keep(f"bridges-{turn}", found.distinct())
    if bridges.isEmpty():
        return labels
    merged = components(bridges, Scratch(labels.sparkSession, "near_duplicates")).toDF("label", "merged")
    known = labels.union(merged.selectExpr("label", "label")).distinct()
    return scratch.keep(f"classes-{turn}", known.join(merged, "label", "left").select(
        "id", F.coalesce("merged", "label").alias("label")))


def join_classes(members: DataFrame, sets: DataFrame, tried: DataFrame, links: DataFrame,
                 similarity: float, scratch: Scratch, every_pair: bool = False) -> DataFrame:
    """Labels of the linked ids after similar classes were joined: those that share a band, or all."""
    labels = components(links, scratch)
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count("*").alias("links"))
    members = scratch.keep("ranked", members.join(degrees, "id", "left").select(
        "band", "place", "id", F.coalesce("links", F.lit(0)).alias("links")))
    turns = PIVOT_TURNS + len(ORDERS)
    for turn in range(turns):
        divided = scratch.keep(f"divided-{turn}", _divided(members, labels))
        if divided.isEmpty():
            break
        pairs = scratch.keep(f"pairs-{turn}", _compared(divided, turn).join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        labels = _merged(labels, pairs, sets, similarity, scratch, turn)
    if every_pair:
        rest = _unjoined(sets, labels, similarity, scratch).join(tried, ["a", "b"], "left_anti")
        labels = _merged(labels, scratch.keep("pairs-rest", rest), sets, similarity, scratch, turns)
        scratch.drop("rarest", "shared-rarest", "fewest-holders")
    return labels


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: float = SIMILARITY, every_pair: bool = True) -> DataFrame:
    """The near-duplicate class of every document, as ``(id, class_id, copy_of)``.

    ``class_id`` is the smallest id of the class and ``copy_of`` the smallest id with the
    same set of shingles.  A text of one to four words is one shingle.  A document without
    words, or with a NULL text, is a class of its own; rows without an id are left out,
    and rows that repeat an id count as one document.  Any two documents that reach the similarity share
    a class, unless ``every_pair`` is false: that is faster, and misses a few links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "near_duplicates")
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(text_column).cast("binary").alias("text"))
    sketches = scratch.keep("sketches", texts.mapInArrow(_sketches, _SKETCH))
    firsts = scratch.keep("firsts", sketches.where("content IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("copy_of")))
    copies = scratch.keep("copies", sketches.select("id", "content").join(
        firsts, "content", "left").select("id", F.coalesce("copy_of", "id").alias("copy_of")))
    leaders = scratch.keep("leaders", sketches.join(
        firsts.withColumnRenamed("copy_of", "id"), ["id", "content"], "left_semi").drop("content"))
    scratch.drop("sketches", "firsts")
    members = scratch.keep("members", leaders.select(
        "id", F.explode(F.arrays_zip("bands", "places")).alias("m")).select(
        "id", F.col("m.bands").alias("band"), F.col("m.places").alias("place")))
    hubs = scratch.keep("hubs", members.groupBy("band").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1"))
    shared = scratch.keep("shared", members.join(hubs, "band"))
    scratch.drop("members", "hubs")
    ordered = shared.repartitionByRange("band", "place", "id").sortWithinPartitions(
        "band", "place", "id").select("band", "id")
    pairs = scratch.keep("pairs", ordered.mapInPandas(_neighbours, "a bigint, b bigint").union(
        shared.select("hub", "id")).where("a < b").distinct())
    sets = leaders.select("id", "shingles")
    links = scratch.keep("links", _similar(pairs, sets, similarity))
    labels = join_classes(shared.where("size > 2").select("band", "place", "id"), sets, pairs, links,
                          similarity, scratch, every_pair)
    scratch.drop("leaders", "shared")
    return copies.join(labels.withColumnRenamed("id", "copy_of"), "copy_of", "left").select(
        "id", F.coalesce("label", "copy_of").alias("class_id"), "copy_of")

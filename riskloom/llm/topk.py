"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks of bounded size.  Within a block, every dimension has a list of
the vectors sorted by that component.  A query walks all lists at once, from the end that
its own sign favours, scores the vectors it meets, and stops when the best score that an
unseen vector could still reach is below its kth result.  The best of all blocks follow
from the best of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .scratch import Scratch

BLOCK = 16384
QUERY_BLOCK = 8192
STEP = 64


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), dtype=np.int64)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, without the query's own id.

    ``number`` is the place of the query among those given."""
    count, width = vectors.shape
    reach = max(1, width) * int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0))
    exact = np.float64 if reach < 1 << 53 else np.int64
    table, order = vectors.astype(exact), np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(table, order, axis=0)
    found = []
    for number, (query, own) in enumerate(zip(queries.astype(exact), query_ids, strict=True)):
        lists = np.where(query >= 0, -1, 1)
        seen, scores, members = np.zeros(count, bool), [], []
        best, dims = None, np.flatnonzero(query)
        for depth in range(0, count, STEP):
            at = np.arange(depth, min(depth + STEP, count))
            walk = np.where(lists[dims] < 0, count - 1 - at[:, None], at[:, None])
            met = np.zeros(count, bool)
            met[order[walk, dims]] = True
            new = np.flatnonzero(met & ~seen) if len(dims) else np.flatnonzero(~seen)
            seen[new] = True
            members.append(new)
            scores.append(table[new] @ query)
            value, member = np.concatenate(scores), np.concatenate(members)
            keep = ids[member] != own
            value, member = value[keep], member[keep]
            top = np.lexsort((ids[member], -value))[:k]
            scores, members, best = [value[top]], [member[top]], value[top]
            bound = ranked[walk[-1], dims] @ query[dims]
            if seen.all() or len(best) == k and best[-1] > bound:
                break
        found.append(pd.DataFrame({"number": number, "query_id": own, "vec_id": ids[members[0]],
                                   "score": scores[0].astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "vector", block: int = BLOCK) -> DataFrame:
    """For each query its ``k`` highest inner products, as ``(query_id, rank, vec_id, score)``.

    Vectors are arrays of whole numbers.  Ties go to the smaller id, and rows with the
    query's own id are no candidates.  NULL vectors, vectors with a NULL component and rows
    without an id take no part; vectors of another length than the query's are not compared
    with it.  When there are fewer than ``k`` candidates, all are returned.  A query row given twice
    gets its results twice, and a vector row given twice is a candidate twice.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "top_k")
    whole = f"{id_column} IS NOT NULL AND {vector_column} IS NOT NULL AND NOT exists({vector_column}, x -> x IS NULL)"

    def stored(name: str, df: DataFrame, *more: str) -> DataFrame:
        return scratch.keep(name, df.where(whole).select(
            *more, F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector")))

    held = stored("vectors", vectors).withColumn("number", F.lit(0).cast("bigint"))
    asked = stored("queries", queries.withColumn("number", F.monotonically_increasing_id()), "number")
    blocks = held.count() // block + 1
    parts = asked.count() // QUERY_BLOCK + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        return df.select("number", "id", "vector", F.size("vector").alias("width"),
                         F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    keys = ["width", "block", "part"]
    candidates = dealt(held, "block", blocks, "part", parts)
    wanted = dealt(asked, "part", parts, "block", blocks)

    def search(query: pd.DataFrame, candidate: pd.DataFrame) -> pd.DataFrame:
        if query.empty or candidate.empty:
            return pd.DataFrame({"number": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = search_block(_matrix(query["vector"]), query["id"].to_numpy(),
                             _matrix(candidate["vector"]), candidate["id"].to_numpy(), k)
        return found.assign(number=query["number"].to_numpy()[found["number"]])

    best = wanted.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "number bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

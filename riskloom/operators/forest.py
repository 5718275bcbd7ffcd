"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied per dataset.

Spark layout:

* **Sampling.**  Every tree draws its rows from the whole dataset: seeded hashes decide which
  trees may sample a row, for about 1.5 times the wanted number of rows a tree.
* **Fitting.**  ``groupBy("dataset_id").applyInArrow`` receives the candidates (their number
  depends on the trees, not on the dataset) and grows all trees level by level with numpy.
  Every random draw comes from a generator seeded by ``(seed, dataset_id)`` and the candidates
  are ordered by ``(cik, seq)``, so the forest does not depend on partitioning.
* **Scoring.**  Rows are spread over ``ceil(rows / rows_per_bucket)`` buckets per
  dataset; the dataset's trees are replicated to each bucket and the two sides
  are co-grouped by ``(dataset_id, bucket)``.  A hot dataset is therefore split
  over many tasks, and nothing is collected on the driver.
* **Offset.**  The score offset is the exact lower ``contamination`` quantile
  of the raw scores of the dataset, so at most that share of rows is flagged.

A tree is held in heap layout (children of node ``i`` are ``2i+1`` and
``2i+2``) as arrays: split feature (``-1`` leaf, ``-2`` unused), threshold
(``x <= threshold`` goes left) and leaf sample count.  Between the stages a dataset's
trees travel as one row of packed bytes, without the nodes that are not used;
:func:`tree_rows` lists them one by one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.quantiles import exact_quantiles
from ..session import ship_package
from .statements import ANOMALY_FEATURES, small_side

N_TREES = 200
MAX_SAMPLES = 256
CONTAMINATION = 0.02
SEED = 42
CANDIDATES = 1.5
ROWS_PER_BUCKET = 25_000
# Rows and trees that are walked at once when scoring.
_SCORE_ROWS = 2048
_SCORE_TREES = 8
EULER_GAMMA = 0.5772156649
# The five constants of xxHash64.
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                    0x27D4EB2F165667C5], dtype=np.uint64)

Z_COLUMNS = tuple(f"z_{f}" for f in ANOMALY_FEATURES)

TREE_SCHEMA = ("dataset_id string, tree_id int, sample_size int, depth_limit int, "
               "split_feature array<int>, threshold array<double>, leaf_size array<int>")
# The trees of a dataset in one row: every node's split feature as a byte, the thresholds of the nodes
# that split, and the sample counts of the leaves.
FOREST_SCHEMA = ("dataset_id string, trees int, sample_size int, depth_limit int, "
                 "split_feature binary, threshold binary, leaf_size binary")
RAW_SCHEMA = "dataset_id string, cik long, seq int, is_latest boolean, raw double"


def average_path_length(k):
    """c(k): mean path length of an unsuccessful search in a binary search tree of k items."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + EULER_GAMMA) - 2.0 * (kb - 1.0) / kb
    return out


def _seed_words(seed: int, dataset_id: str) -> list[int]:
    digest = hashlib.blake2b(str(dataset_id).encode("utf-8"), digest_size=16).digest()
    return [int(seed), int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")]


def depth_limit(m: int) -> int:
    return int(math.ceil(math.log2(max(m, 2))))


def _hash_with(row_hash: np.ndarray, number: int) -> np.ndarray:
    """``xxhash64(..., number)`` for rows whose hash of the columns before it is ``row_hash``."""
    h = (row_hash + (_PRIMES[4] + np.uint64(4))) ^ np.uint64(number * int(_PRIMES[0]) % 2 ** 64)
    h = (h << np.uint64(23) | h >> np.uint64(41)) * _PRIMES[1] + _PRIMES[2]
    h = (h ^ h >> np.uint64(33)) * _PRIMES[1]
    h = (h ^ h >> np.uint64(29)) * _PRIMES[2]
    return h ^ h >> np.uint64(32)


def wanted_rows(first: np.ndarray, row_hash: np.ndarray, share: float, n_trees: int) -> list[np.ndarray]:
    """For each tree the rows that it may sample: those it is the first to want, and of those that
    an earlier tree wants the given share, by a hash of row and tree."""
    wanted = []
    for tree in range(n_trees):
        again = first < tree
        if share < 1:
            again &= _hash_with(row_hash, tree).view(np.int64) / 2.0 ** 64 + 0.5 < share
        wanted.append(np.flatnonzero(again | (first == tree)))
    return wanted


def draw_samples(wanted: list[np.ndarray], m: int, rng: np.random.Generator) -> np.ndarray:
    """At most ``m`` of the wanted rows for each tree, all trees the same number."""
    m = min(m, min(map(len, wanted)))
    return np.stack([rng.choice(own, size=m, replace=False) for own in wanted])


def grow_forest(X: np.ndarray, usable: np.ndarray, samples: np.ndarray, rng: np.random.Generator):
    """Grow an isolation tree on the rows of ``X`` that each row of ``samples`` names, all trees
    per level at once.

    Returns (split_feature, threshold, leaf_size), each of shape (n_trees, nodes).
    """
    n_trees, m = samples.shape
    D = depth_limit(m)
    nodes = 2 ** (D + 1) - 1
    feat = np.full((n_trees, nodes), -2, dtype=np.int32)
    thr = np.zeros((n_trees, nodes), dtype=float)
    size = np.zeros((n_trees, nodes), dtype=np.int32)

    # The sampled values of a node lie side by side, one line for each feature.
    Xs = np.where(usable[:, None], X.T[:, samples.ravel()], 0.0)
    tree = np.arange(n_trees)
    node = np.zeros(n_trees, dtype=np.int64)
    counts = np.full(n_trees, m)
    for depth in range(D + 1):
        G = len(tree)
        if G == 0:
            break
        starts = np.cumsum(counts) - counts
        mins = np.minimum.reduceat(Xs, starts, axis=1)
        maxs = np.maximum.reduceat(Xs, starts, axis=1)
        nonconst = (maxs > mins) & usable[:, None]
        n_choice = nonconst.sum(axis=0)
        split = (counts > 1) & (depth < D) & (n_choice > 0)
        u_feat = rng.random(G)
        u_cut = rng.random(G)
        leaf = ~split
        feat[tree[leaf], node[leaf]] = -1
        size[tree[leaf], node[leaf]] = counts[leaf]
        pick = np.minimum((u_feat * n_choice).astype(np.int64), np.maximum(n_choice - 1, 0))
        f = np.argmax(np.cumsum(nonconst, axis=0) > pick, axis=0)
        lo = mins[f, np.arange(G)]
        hi = maxs[f, np.arange(G)]
        cut = lo + u_cut * (hi - lo)
        cut = np.where(cut >= hi, lo, cut)
        feat[tree[split], node[split]] = f[split]
        thr[tree[split], node[split]] = cut[split]
        group = np.repeat(np.arange(G), counts)
        keep = np.flatnonzero(split[group])
        g = group[keep]
        child = 2 * g + (Xs[f[g], keep] > cut[g])
        # Numbers of at most 16 bits are sorted in linear time.
        order = np.argsort(child.astype(np.min_scalar_type(2 * G)), kind="stable")
        Xs = Xs.take(keep[order], axis=1)
        counts = np.bincount(child, minlength=2 * G).reshape(G, 2)[split].ravel()
        tree = np.repeat(tree[split], 2)
        node = (2 * node[split, None] + np.array([1, 2])).ravel()
    return feat, thr, size


@dataclass
class Trees:
    """One dataset's trees, a line for each, and the number of rows that each was grown on."""

    split_feature: np.ndarray
    threshold: np.ndarray
    leaf_size: np.ndarray
    sample_size: int

    def pack(self, dataset_id: str) -> pa.Table:
        """The trees as one row of ``FOREST_SCHEMA``."""
        feature = self.split_feature.astype(np.int8)
        return pa.table({
            "dataset_id": pa.array([dataset_id], pa.string()),
            "trees": np.array([len(feature)], np.int32),
            "sample_size": np.array([self.sample_size], np.int32),
            "depth_limit": np.array([depth_limit(self.sample_size)], np.int32),
            "split_feature": [feature.tobytes()],
            "threshold": [self.threshold[feature >= 0].astype(float).tobytes()],
            "leaf_size": [self.leaf_size[feature == -1].astype(np.int32).tobytes()],
        })

    @classmethod
    def read(cls, table: pa.Table) -> Trees | None:
        """The trees in the row of a dataset, or none."""
        if not table.num_rows:
            return None
        row = table.slice(0, 1).to_pylist()[0]
        feature = np.frombuffer(row["split_feature"], np.int8).reshape(row["trees"], -1)
        threshold, size = np.zeros(feature.shape), np.zeros(feature.shape, np.int32)
        threshold[feature >= 0] = np.frombuffer(row["threshold"])
        size[feature == -1] = np.frombuffer(row["leaf_size"], np.int32)
        return cls(feature, threshold, size, row["sample_size"])


def _lists(values: np.ndarray) -> pa.ListArray:
    """The lines of an array as lists, without a Python object for each number."""
    lines, width = values.shape
    return pa.ListArray.from_arrays(np.arange(lines + 1, dtype=np.int32) * width, values.ravel())


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            table = pa.Table.from_batches([batch.slice(at, 1)])
            trees = Trees.read(table)
            n = len(trees.split_feature)
            yield pa.RecordBatch.from_pydict({
                "dataset_id": pa.array(table["dataset_id"].to_pylist() * n, pa.string()),
                "tree_id": np.arange(n, dtype=np.int32),
                "sample_size": np.full(n, trees.sample_size, np.int32),
                "depth_limit": np.full(n, depth_limit(trees.sample_size), np.int32),
                "split_feature": _lists(trees.split_feature.astype(np.int32)),
                "threshold": _lists(trees.threshold),
                "leaf_size": _lists(trees.leaf_size),
            })


def tree_rows(forests: DataFrame) -> DataFrame:
    """A row per (dataset_id, tree_id) with the tree's nodes as arrays, from :func:`fit_forest`."""
    ship_package(forests.sparkSession)
    return forests.mapInArrow(_unpack, TREE_SCHEMA)


def _fit_dataset_fn(n_trees: int, max_samples: int, seed: int):
    none = np.zeros((0, 1))
    nothing = Trees(none, none, none, 1).pack("").slice(0, 0)

    def fit(candidates: pa.Table) -> pa.Table:
        pdf = candidates.to_pandas().sort_values(["cik", "seq"], kind="mergesort")
        ds = pdf["dataset_id"].iat[0]
        rows = int(pdf["rows"].iat[0])
        X = pdf[list(Z_COLUMNS)].to_numpy(dtype=float)
        usable = ~np.isnan(X).any(axis=0)
        if rows < 2 or not usable.any():
            return nothing
        rng = np.random.Generator(np.random.PCG64(_seed_words(seed, ds)))
        wanted = wanted_rows(pdf["first_tree"].to_numpy(), pdf["row_hash"].to_numpy().view(np.uint64),
                             min(1.0, CANDIDATES * max_samples / rows), n_trees)
        samples = draw_samples(wanted, min(max_samples, rows), rng)
        return Trees(*grow_forest(X, usable, samples, rng), samples.shape[1]).pack(ds)
    return fit


def sample_candidates(z: DataFrame, *, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                      seed: int = SEED) -> DataFrame:
    """Rows that some tree may sample; needs ``rows`` (dataset row count).

    Every tree wants each row with the same small chance.  One hash of the row (``row_hash``) tells the
    first tree that wants it (``first_tree``), which for most rows of a large dataset is none.  Only for
    the rest :func:`wanted_rows` tries the later trees one by one.
    """
    share = F.least(F.lit(1.0), F.lit(CANDIDATES * max_samples) / F.col("rows"))
    even = F.col("row_hash") / F.lit(2.0 ** 64) + 0.5
    first = F.when(share == 1, 0).otherwise(F.floor(F.log(F.greatest(even, F.lit(1e-300))) / F.log1p(-share)))
    return z.select("dataset_id", "cik", "seq", "rows", *Z_COLUMNS,
                    F.xxhash64(F.lit(seed), "dataset_id", "cik", "seq").alias("row_hash")).withColumn(
        "first_tree", first).where(F.col("first_tree") < n_trees)


def _python_partitions(df: DataFrame, buckets: int = 0) -> int:
    """Task count for the Python stages: one for each bucket of rows, and at least four per
    core of the cluster.

    The shuffles feeding them use an explicit ``repartition(n, keys)``, which
    adaptive execution does not coalesce: the forest work is CPU-bound, so it
    should spread over all cores even when the shuffled bytes are few, and
    several small tasks per core even out datasets of unequal size.
    """
    return max(buckets, 4 * df.sparkSession.sparkContext.defaultParallelism)


def fit_forest(z: DataFrame, *, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
               seed: int = SEED) -> DataFrame:
    """One forest per dataset, as a row of packed trees; none for datasets that cannot have one."""
    ship_package(z.sparkSession)
    candidates = sample_candidates(z, n_trees=n_trees, max_samples=max_samples, seed=seed)
    return candidates.repartition(_python_partitions(z), "dataset_id").groupBy("dataset_id").applyInArrow(
        _fit_dataset_fn(n_trees, max_samples, seed), FOREST_SCHEMA)


def _walk_tables(feat: np.ndarray, thr: np.ndarray, size: np.ndarray):
    """Flattened walk tables: a leaf loops onto itself (threshold +inf), so every
    row can take exactly ``depth_limit`` steps without testing for leaves."""
    T, nodes = feat.shape
    leaf = feat < 0
    ids = np.arange(nodes, dtype=np.int64)
    roots = (np.arange(T, dtype=np.int64) * nodes)[:, None]
    split_feature = np.where(leaf, 0, feat).astype(np.int64).ravel()
    threshold = np.where(leaf, np.inf, thr).ravel()
    left = (np.where(leaf, ids[None, :], 2 * ids[None, :] + 1) + roots).ravel()
    depth = np.floor(np.log2(ids + 1.0))[None, :]
    path = (depth + average_path_length(size)).ravel()
    return roots, split_feature, threshold, left, path


def mean_path_lengths(X: np.ndarray, feat: np.ndarray, thr: np.ndarray,
                      size: np.ndarray) -> np.ndarray:
    """Mean over trees of depth + c(leaf size) for each row of ``X``.

    A block of rows walks down a few trees at a time, so that their tables stay in the processor's cache.
    """
    T, nodes = feat.shape
    steps = int(round(math.log2(nodes + 1))) - 1
    roots, split_feature, threshold, left, path = _walk_tables(feat, thr, size)
    out = np.zeros(len(X))
    for start in range(0, len(X), _SCORE_ROWS):
        block = np.nan_to_num(X[start:start + _SCORE_ROWS], nan=0.0)
        r, d = block.shape
        flat = block.ravel()
        row = np.arange(r, dtype=np.int64) * d
        lengths = np.empty((r, T))
        for some in range(0, T, _SCORE_TREES):
            at = np.repeat(roots[some:some + _SCORE_TREES], r, axis=1)
            cell, below = np.empty_like(at), np.empty_like(at)
            value, cut = np.empty(at.shape), np.empty(at.shape)
            # Every index is valid; with "clip" numpy writes to ``out`` without a copy.
            for _ in range(steps):
                split_feature.take(at, out=cell, mode="clip")
                cell += row
                flat.take(cell, out=value, mode="clip")
                threshold.take(at, out=cut, mode="clip")
                left.take(at, out=below, mode="clip")
                np.add(below, value > cut, out=at)
            lengths[:, some:some + _SCORE_TREES] = path.take(at).T
        out[start:start + r] = lengths.mean(axis=1)
    return out


def tree_scores(X: np.ndarray, trees: Trees) -> np.ndarray:
    """Raw isolation score of each row of standardised features under one dataset's trees."""
    cm = float(average_path_length(np.array([trees.sample_size]))[0])
    lengths = mean_path_lengths(X, trees.split_feature, trees.threshold, trees.leaf_size)
    return -np.power(2.0, -lengths / cm)


def _score(rows: pd.DataFrame, trees: Trees | None) -> pd.DataFrame:
    raw = None if trees is None else tree_scores(rows[list(Z_COLUMNS)].to_numpy(dtype=float), trees)
    return rows[["dataset_id", "cik", "seq", "is_latest"]].assign(raw=raw)


def beside_trees(z: DataFrame, trees: DataFrame, dataset_rows: DataFrame, score, schema: str, *,
                 columns: tuple[str, ...], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Apply ``score(rows, trees)`` to buckets of rows, each with the :class:`Trees` of its dataset
    (None without a forest).

    ``z`` needs ``rows`` (the dataset's row count) to size the buckets;
    ``dataset_rows`` is the small ``(dataset_id, rows)`` table (one row per dataset).
    """
    ship_package(z.sparkSession)
    total = dataset_rows.agg(F.sum("rows")).first()[0] or 0
    n = _python_partitions(z, total // rows_per_bucket)
    buckets = F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_bucket))).cast("int")
    rows = (z.withColumn("bucket", F.pmod(F.xxhash64("cik", "seq"), buckets).cast("int"))
             .select("dataset_id", "bucket", "cik", "seq", *columns)
             .repartition(n, "dataset_id", "bucket"))
    replicated = (trees.join(dataset_rows.select("dataset_id", buckets.alias("_nb")), "dataset_id")
                       .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
                       .drop("_nb")
                       .repartition(n, "dataset_id", "bucket"))
    result = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def scored(held: pa.Table, forest: pa.Table) -> pa.Table:
        if not held.num_rows:
            return result.empty_table()
        return pa.Table.from_pandas(score(held.to_pandas(), Trees.read(forest)), result, preserve_index=False)

    return (rows.groupBy("dataset_id", "bucket")
                .cogroup(replicated.groupBy("dataset_id", "bucket"))
                .applyInArrow(scored, schema))


def raw_scores(z: DataFrame, trees: DataFrame, dataset_rows: DataFrame, *,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Raw isolation score ``-2^(-E[h]/c(m))`` per row (NULL where the dataset has no trees); see
    :func:`beside_trees` for the arguments."""
    return beside_trees(z, trees, dataset_rows, _score, RAW_SCHEMA, columns=("is_latest", *Z_COLUMNS),
                        rows_per_bucket=rows_per_bucket)


def score_offsets(raw: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Per dataset, the exact lower ``contamination`` quantile of the raw scores."""
    long = raw.select("dataset_id", F.col("raw").alias("value"))
    return exact_quantiles(long, ["dataset_id"], {"offset": contamination}, lower=True)


def with_scores(raw: DataFrame, offsets: DataFrame) -> DataFrame:
    """``anomaly_score = raw - offset`` (0 without a model) and ``anomaly_flag`` (-1 below 0, else 1)."""
    score = F.coalesce(F.col("raw") - F.col("offset"), F.lit(0.0))
    return raw.join(offsets, "dataset_id", "left").select(
        "dataset_id", "cik", "seq", "is_latest", score.alias("anomaly_score"),
        F.when(score < 0, F.lit(-1)).otherwise(F.lit(1)).alias("anomaly_flag"))


def anomaly_scores(raw: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Scores of all rows against the offset of their own dataset."""
    return with_scores(raw, small_side(score_offsets(raw, contamination)))

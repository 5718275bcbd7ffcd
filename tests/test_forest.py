"""Isolation forest: path lengths, planted outliers, contamination share, determinism."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import forest as fo


def test_average_path_length():
    c = fo.average_path_length(np.array([1, 2, 3, 256]))
    assert c[0] == 0.0 and c[1] == 1.0
    assert c[2] == pytest.approx(2 * (np.log(2) + 0.5772156649) - 4 / 3)
    assert c[3] == pytest.approx(10.244770920116851, rel=1e-6)


def test_path_length_on_hand_built_tree():
    # Root splits feature 0 at 0.5; the left child is a leaf of 1 row, the right a leaf of 3.
    feat = np.array([[0, -1, -1]])
    thr = np.array([[0.5, 0.0, 0.0]])
    size = np.array([[0, 1, 3]])
    X = np.array([[0.1, 9.0], [0.9, 9.0]])
    h = fo.mean_path_lengths(X, feat, thr, size)
    assert h[0] == pytest.approx(1.0)
    assert h[1] == pytest.approx(1.0 + fo.average_path_length(np.array([3]))[0])


def _z_frame(spark, n=1500, outliers=5, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 6))
    X[:outliers] += 12.0
    rows = [("ds", i, 1, i == 0, *map(float, x)) for i, x in enumerate(X)]
    schema = "dataset_id string, cik long, seq int, is_latest boolean, " + ", ".join(
        f"{c} double" for c in fo.Z_COLUMNS)
    df = spark.createDataFrame(rows, schema).withColumn("rows", F.lit(n).cast("long"))
    return df


def _scores(spark, z, partitions):
    z = z.repartition(partitions)
    trees = fo.fit_forest(z)
    dataset_rows = z.groupBy("dataset_id").agg(F.first("rows").alias("rows"))
    raw = fo.raw_scores(z, trees, dataset_rows)
    return {r.cik: (r.anomaly_score, r.anomaly_flag)
            for r in fo.anomaly_scores(raw).collect()}


def test_planted_outliers_and_share(spark):
    z = _z_frame(spark)
    scores = _scores(spark, z, 3)
    ranked = sorted(scores, key=lambda k: scores[k][0])
    assert set(ranked[:5]) == set(range(5))
    flagged = sum(1 for s, f in scores.values() if f == -1)
    assert 0.01 * len(scores) <= flagged <= 0.02 * len(scores)
    assert all(-1.0 <= s <= 1.0 for s, _ in scores.values())
    assert all((f == -1) == (s < 0) for s, f in scores.values())


def test_same_seed_same_scores_under_any_partitioning(spark):
    z = _z_frame(spark, n=600)
    a = _scores(spark, z, 1)
    b = _scores(spark, z, 5)
    assert a.keys() == b.keys()
    assert all(a[k][0] == pytest.approx(b[k][0], abs=1e-12) for k in a)


def test_trees_want_the_rows_that_hashes_of_row_and_tree_choose(spark):
    z = _z_frame(spark, n=2000)
    hashes = ", ".join(f"xxhash64(42, dataset_id, cik, seq, {tree}) / {2.0 ** 64!r}D + 0.5D" for tree in range(200))
    rows = fo.sample_candidates(z).selectExpr("first_tree", "row_hash", f"array({hashes}) AS even").toPandas()
    share = fo.CANDIDATES * fo.MAX_SAMPLES / 2000
    wanted = fo.wanted_rows(rows.first_tree.to_numpy(), rows.row_hash.to_numpy().view(np.uint64), share, 200)
    even = np.stack(rows.even)
    for tree, own in enumerate(wanted):
        later = (rows.first_tree < tree) & (even[:, tree] < share)
        assert list(own) == list(np.flatnonzero(later | (rows.first_tree == tree)))


def test_the_trees_of_a_dataset_travel_as_one_small_row(spark):
    fitted = fo.fit_forest(_z_frame(spark, n=600)).toArrow()
    assert fitted.num_rows == 1 and fitted.nbytes < 200 * 511 * 4
    trees = fo.Trees.read(fitted)
    rows = fo.tree_rows(spark.createDataFrame(fitted)).orderBy("tree_id").collect()
    assert [r.tree_id for r in rows] == list(range(200)) and {r.sample_size for r in rows} == {256}
    for name in ("split_feature", "threshold", "leaf_size"):
        assert (np.array([r[name] for r in rows]) == getattr(trees, name)).all()
    # Every sampled row ends in one leaf, and every split has two children.
    assert (trees.leaf_size.sum(axis=1) == 256).all()
    assert ((trees.split_feature >= 0).sum(axis=1) + 1 == (trees.split_feature == -1).sum(axis=1)).all()

"""Whitening against the eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from riskloom.llm.whitening import whiten

SCHEMA = "vec_id bigint, vector array<bigint>, id string, n int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else int(c) for c in v], "x", 1)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whitened(df, count):
    rows = df.collect()
    out = np.full((max(r["id"] for r in rows) + 1, count), np.nan)
    for r in rows:
        out[r["id"], r["component"] - 1] = np.nan if r["whitened"] is None else r["whitened"]
    return out, rows


def test_components_are_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(500, 7)) * [1e5, 3e4, 1e3, 300, 90, 30, 9] @ rng.normal(size=(7, 7))).round()
    x = x.astype(np.int64) + 10**9
    own = (x * 500 - x.sum(axis=0)) / 500
    values, axes = np.linalg.eigh(own.T @ own / 500)
    expected = (own @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got, rows = whitened(whiten(table(spark, x), components=4), 4)
    got *= np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected, atol=1e-4)
    assert {r["n"] for r in rows} == {500} and {r["identity_error"] < 1e-6 for r in rows} == {True}
    share = {r["component"]: r["explained"] for r in rows}
    assert np.allclose([share[i] for i in range(1, 5)], values[::-1][:4] / values.sum(), rtol=1e-6)
    exact = ((x.astype(object) * 500 - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["deviation"] == (e if (e := exact[r["id"]]) < 2**63 else None) for r in rows)


def test_directions_without_variance_have_no_value(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (60, 2))
    x = np.stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1], np.full(60, 8)], axis=1)
    got, rows = whitened(whiten(table(spark, x)), 4)
    assert np.isfinite(got[:, :2]).all() and np.isnan(got[:, 2:]).all()
    assert np.allclose(got[:, :2].T @ got[:, :2] / 60, np.eye(2))
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_odd_vectors_take_no_part_and_repeated_ones_count(spark):
    x = [[1, 2], [1, 2], [5, 0], [3, 9], None, [1, None], [], [4, 4, 4]]
    got, rows = whitened(whiten(table(spark, x)), 2)
    assert len(got) == 4 and {r["n"] for r in rows} == {4}
    assert np.allclose(got[0], got[1]) and np.allclose(got.T @ got / 4, np.eye(2))


@pytest.mark.parametrize("vectors, values", [([], []), ([None], []), ([[3, 4]], [None, None])])
def test_few_or_no_vectors(spark, vectors, values):
    assert [r["whitened"] for r in whiten(table(spark, vectors)).collect()] == values

"""Quantiles of groups with many ties, of tiny groups and of large ones, against a plain sort."""

import math

import numpy as np
import pytest

from riskloom.functions.quantiles import approx_quantiles, exact_quantiles

PROBS = {"p00": 0.0, "p02": 0.02, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    sizes = {f"n{n}": rng.normal(size=n) for n in (1, 2, 3, 4, 5, 49, 50, 51, 100, 255, 256, 257, 3000)}
    return sizes | {"ties": rng.integers(0, 5, 20000).astype(float), "one value": np.full(3000, 7.0),
                    "rounded": np.round(rng.normal(size=20000) * 100, 1)}


@pytest.fixture(scope="module")
def long(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame([*rows, ("n3", None), ("empty", None)], "g string, value double")


@pytest.mark.parametrize("accuracy", [1000, 100_000])
@pytest.mark.parametrize("lower", [False, True])
def test_exact_quantiles_equal_a_plain_sort(long, groups, lower, accuracy):
    got = {r.g: r for r in exact_quantiles(long, ["g"], PROBS, lower=lower, accuracy=accuracy).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        for name, q in PROBS.items():
            wanted = np.sort(values)[max(math.ceil(q * len(values)) - 1, 0)] if lower \
                else np.quantile(values, q)
            assert got[g][name] == pytest.approx(wanted, abs=1e-12), (g, name)


def test_approximate_quantiles_have_a_close_rank(long, groups):
    got = {r.g: r for r in approx_quantiles(long, ["g"], PROBS).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        for name, q in PROBS.items():
            low, high = np.searchsorted(np.sort(values), got[g][name], "left"), np.searchsorted(
                np.sort(values), got[g][name], "right") - 1
            wanted = q * (len(values) - 1)
            assert low - max(0.5, 0.01 * len(values)) <= wanted <= high + max(0.5, 0.01 * len(values)), (g, name)


def test_the_sketches_of_an_unpivoted_table_are_computed_once(spark, capsys):
    wide = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 5.0)], "g string, x double, y double")
    found = exact_quantiles(wide.unpivot(["g"], ["x", "y"], "feature", "value"), ["g", "feature"], {"middle": 0.5})
    found.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
    assert {(r.feature, r.middle) for r in found.collect()} == {("x", 2.0), ("y", 3.5)}

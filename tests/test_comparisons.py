"""Ranks among peers, restated periods, and exact against approximate medians, on hand-made rows."""

import math
import random
import statistics

import pytest

from riskloom.functions.ranks import medians, value_ranks
from riskloom.plans.comparisons import compared_medians, peer_positions, restatement_impact, statement_versions
from riskloom.sources.tables import table_path
from tests.conftest import statement_frame


def test_ranks_and_medians_of_large_groups_with_ties(spark):
    rng = random.Random(1)
    rows = [("a", float(rng.randrange(40))) for _ in range(500)] + [("a", 7.0)] * 800
    rows += [("b", rng.gauss(0, 1)) for _ in range(700)] + [("b", None), ("c", -1.5), ("d", None)]
    ranks = value_ranks(spark.createDataFrame(rows, "key string, value double").repartition(6), ["key"])
    groups = {k: sorted(v for key, v in rows if key == k and v is not None) for k in "abc"}
    assert sorted((r["key"], r["value"], r["n"], r["below"], r["total"]) for r in ranks.collect()) == sorted(
        (k, v, own.count(v), sum(x < v for x in own), len(own)) for k, own in groups.items() for v in set(own))
    assert {r["key"]: r["median"] for r in medians(ranks, ["key"]).collect()} == pytest.approx(
        {k: statistics.median(own) for k, own in groups.items()})


def test_positions_among_peers(spark):
    rows = [("d", 1, 0.1, None), ("d", 2, 0.3, None), ("d", 3, 0.1, None), ("d", 4, None, None), ("e", 1, 9.0, 1.0)]
    latest = spark.createDataFrame(rows, "dataset_id string, cik bigint, margin double, growth double")
    got = {tuple(r[:3]): tuple(r[3:]) for r in peer_positions(latest, ("margin", "growth")).collect()}
    assert got == {
        ("d", 1, "margin"): (0.1, 3, 0.1, 0.0), ("d", 2, "margin"): (0.3, 3, 0.1, 2 / 3),
        ("d", 3, "margin"): (0.1, 3, 0.1, 0.0), ("d", 4, "margin"): (None, 3, 0.1, None),
        **{("d", i, "growth"): (None, 0, None, None) for i in (1, 2, 3, 4)},
        ("e", 1, "margin"): (9.0, 1, 9.0, 0.0), ("e", 1, "growth"): (1.0, 1, 1.0, 0.0)}


def _restated_rows():
    base = dict(assets=100.0, liabilities=10.0, debt=1.0, equity=90.0, cash_flow=50.0, receivables=5.0, cogs=1.0)
    return [dict(base, cik=1, ddate="2021-12-31", revenue=100.0, net_income=50.0, name="A"),
            dict(base, cik=1, ddate="2022-12-31", revenue=100.0, net_income=50.0, name="A"),
            # Restated to a loss with liabilities above assets.
            dict(base, cik=1, ddate="2022-12-31", revenue=100.0, net_income=-5.0, name="A") | {"liabilities": 101.0},
            # A new name and an exact repeat are no restatement; a lost amount is one.
            dict(base, cik=2, ddate="2022-12-31", revenue=100.0, net_income=50.0, name="B"),
            dict(base, cik=2, ddate="2022-12-31", revenue=100.0, net_income=50.0, name="B2"),
            dict(base, cik=3, ddate="2022-12-31", revenue=100.0, net_income=50.0, name="C"),
            dict(base, cik=3, ddate="2022-12-31", revenue=None, net_income=50.0, name="C"),
            dict(base, cik=3, ddate=None, revenue=1.0, net_income=50.0, name="C")]


def test_restated_figures_change_the_score(spark, tmp_path):
    rows = statement_frame(spark, _restated_rows())
    results = []
    for name, table in (("once", rows), ("twice", rows.union(rows.where("revenue = 100")))):
        table.write.parquet(table_path(str(tmp_path / name), "statement_rows"))
        results.append({r["cik"]: r for r in restatement_impact(spark, str(tmp_path / name)).collect()})
    assert results[0] == results[1] and set(results[0]) == {1, 3}
    one = results[0][1]
    assert (one["restated_periods"], one["original_score"], one["original_drivers"]) == (
        1, 15, ["Moderate earnings manipulation risk"])
    assert one["current_drivers"] == ["Negative profitability", "Liabilities exceed assets"]
    assert (one["current_score"], one["current_level"], one["score_change"]) == (55, "Medium", 40)


def test_restated_periods_are_counted_without_reading_the_statements_again(spark, tmp_path):
    statement_frame(spark, _restated_rows()).write.parquet(table_path(str(tmp_path), "statement_rows"))
    found = restatement_impact(spark, str(tmp_path))
    assert found.count() == 2
    assert not [file for file in found.inputFiles() if "statement_rows" in file]


def test_versions_follow_the_order_of_loading(spark):
    rows = [dict(cik=1, ddate="2022-12-31", revenue=r) for r in (5.0, math.nan, 3.0)]
    version = statement_versions(statement_frame(spark, rows)).first()
    assert (version["first"]["revenue"], version["last"]["revenue"], version["restated"]) == (5.0, 3.0, True)


def test_approximate_medians_keep_their_rank(spark):
    rng = random.Random(3)
    groups = {"none": [None] * 3, "one": [4.0, None], "two": [1.0, 2.0], "ties": [5.0] * 900 + [1.0] * 20,
              "many": [rng.gauss(0, 1) for _ in range(3001)]}
    rows = [(name, v) for name, values in groups.items() for v in values]
    found = compared_medians(spark.createDataFrame(rows, "dataset_id string, x double"), ("x",)).collect()
    assert len(found) == len(groups)
    for r in found:
        own = sorted(v for v in groups[r["dataset_id"]] if v is not None)
        k = len(own)
        assert (r["rows"], r["non_null"], r["missing"]) == (
            len(groups[r["dataset_id"]]), k, len(groups[r["dataset_id"]]) - k)
        if not k:
            assert r["exact_median"] is r["approx_median"] is r["rank_error"] is r["difference"] is None
            continue
        ranks = [i for i, v in enumerate(own) if v == r["approx_median"]]
        assert r["exact_median"] == statistics.median(own)
        assert r["rank_error"] == pytest.approx(min(
            [abs(i - (k - 1) / 2) for i in ranks] + [0.0] * (ranks[0] <= (k - 1) / 2 <= ranks[-1])) / k)
        assert r["rank_error"] <= max(0.005, 0.5 / k)

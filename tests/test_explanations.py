"""Parts of the anomaly score, against a plain walk through the trees for every order of the features."""

import itertools
import random

import pytest

from riskloom.operators.forest import average_path_length
from riskloom.operators.statements import ANOMALY_FEATURES
from riskloom.plans.pipeline import RiskPipeline
from tests.conftest import statement_frame


def _plain_score(trees, point):
    lengths = []
    for tree in trees:
        node, depth = 0, 0
        while tree["split_feature"][node] >= 0:
            node = 2 * node + (1 if point[tree["split_feature"][node]] <= tree["threshold"][node] else 2)
            depth += 1
        lengths.append(depth + float(average_path_length([tree["leaf_size"][node]])[0]))
    return -2.0 ** (-sum(lengths) / len(lengths) / float(average_path_length([trees[0]["sample_size"]])[0]))


def test_contributions_average_over_all_orders(spark):
    rng = random.Random(4)
    rows = []
    for dataset in ("whole", "no_cogs"):
        for cik in range(40):
            odd = 50.0 if cik == 7 else 1.0
            rows += [dict(dataset_id=dataset, cik=cik, ddate=f"{year}-12-31", revenue=odd * rng.uniform(90, 110),
                          net_income=rng.uniform(5, 10), assets=200.0, liabilities=50.0, name="x",
                          debt=odd * rng.uniform(10, 20), equity=100.0, cash_flow=rng.uniform(5, 10),
                          receivables=rng.uniform(9, 11), cogs=None if dataset == "no_cogs" else rng.uniform(40, 60))
                     for year in (2021, 2022)]
    rows.append(dict(dataset_id="single", cik=1, ddate="2022-12-31", revenue=1.0))
    fitted = RiskPipeline(statement_frame(spark, rows), n_trees=20)
    found = {}
    for r in fitted.explanations.collect():
        found.setdefault((r["dataset_id"], r["cik"], r["seq"]), {})[r["feature"]] = r
    scores = {(r["dataset_id"], r["cik"], r["seq"]): r["anomaly_score"]
              for r in fitted.anomaly_scores.where("anomaly_flag = -1").collect()}
    assert found.keys() == scores.keys() and {k[0] for k in found} == {"whole", "no_cogs"}
    moments = {r["dataset_id"]: r for r in fitted.moments.collect()}
    offsets = {r["dataset_id"]: r["offset"] for r in fitted.offsets.collect()}
    trees = {}
    for tree in fitted.forest.collect():
        trees.setdefault(tree["dataset_id"], []).append(tree)
    for key, parts in found.items():
        dataset = key[0]
        names = [f for f in ANOMALY_FEATURES if dataset == "whole" or f != "gmi"]
        assert set(parts) == set(names)
        one = parts[names[0]]
        assert one["anomaly_score"] == pytest.approx(scores[key], abs=1e-12)
        assert sum(p["contribution"] for p in parts.values()) == pytest.approx(
            one["anomaly_score"] - one["baseline"], abs=1e-9)

        def v(chosen):
            point = [0.0] * len(ANOMALY_FEATURES)
            for i, f in enumerate(ANOMALY_FEATURES):
                if f in names:
                    value = parts[f]["value"] if f in chosen else parts[f]["median"]
                    point[i] = (value - moments[dataset][f"fmean_{f}"]) / (moments[dataset][f"fsd_{f}"] or 1.0)
            return _plain_score(trees[dataset], point) - offsets[dataset]

        value = {s: v(s) for n in range(len(names) + 1) for s in map(frozenset, itertools.combinations(names, n))}
        orders = list(itertools.permutations(names))
        for feature in names:
            joins = [frozenset(order[:order.index(feature)]) for order in orders]
            mean = sum(value[s | {feature}] - value[s] for s in joins) / len(orders)
            assert parts[feature]["contribution"] == pytest.approx(mean, abs=1e-9)
            if parts[feature]["value"] == parts[feature]["median"]:
                assert parts[feature]["contribution"] == 0

"""Stressed scores against a changed table, driver outcomes, the master table and company reports."""

import datetime as dt
import random
from collections import Counter

import pytest
from riskloom.operators.assessment import score_rules
from riskloom.plans.pipeline import RiskPipeline
from riskloom.plans.reports import master_statements
from riskloom.plans.scenarios import driver_outcomes, stressed_scores
from riskloom.sources.tables import AMOUNTS
from tests.conftest import statement_frame


def histories(seed, companies=40, missing=0.0):
    """Made-up yearly statements, later years loaded later."""
    rng, rows = random.Random(seed), []
    for cik in range(companies):
        for year in range(rng.randint(1, 6)):
            row = {a: None if rng.random() < missing else rng.uniform(20, 120) for a in AMOUNTS}
            row["net_income"] = row["net_income"] and row["net_income"] / 4 - 12
            rows.append(dict(row, dataset_id="ab"[cik % 2], cik=cik, ddate=f"{2015 + year}-12-31", name=f"n{cik}",
                             loaded_at=dt.datetime(2016 + year, 2, 1)))
    return rows


def test_stress_equals_an_assessment_of_the_changed_row(spark):
    rows = histories(1)
    table = RiskPipeline(statement_frame(spark, rows))
    got = {(r["cik"], r["revenue_drop"]): r for r in stressed_scores(table, (0.0, 0.3)).collect()}
    last = {r["cik"]: r for r in rows}
    for r in last.values():
        loss = 0.3 * abs(r["revenue"])
        r.update(revenue=r["revenue"] - loss, net_income=r["net_income"] - loss, cash_flow=r["cash_flow"] - loss)
    # First statements have no growth indices; their medians may differ in the changed table.
    several = {cik for cik, n in Counter(r["cik"] for r in rows).items() if n > 1}
    changed = {r["cik"]: r for r in RiskPipeline(statement_frame(spark, rows)).rule_scores.collect()}
    assert len(got) == 80 and len(several) > 20
    for cik in last:
        same, r = got[cik, 0.0], got[cik, 0.3]
        assert (same["stressed_score"], same["stressed_level"], same["new_drivers"]) == (
            same["base_score"], same["base_level"], [])
        if cik in several:
            assert (r["stressed_score"], r["stressed_level"]) == (changed[cik]["risk_score"], changed[cik]["risk_level"])
            assert set(r["new_drivers"]) <= set(changed[cik]["drivers"])


def test_stress_without_revenue_changes_nothing(spark):
    rows = histories(2, missing=0.3)
    table = RiskPipeline(statement_frame(spark, rows + rows[-1:]))
    bare = {r["cik"] for r in table.latest.where("revenue IS NULL").collect()}
    found = stressed_scores(table, (0.0, 0.5)).collect()
    assert bare and all(r["stressed_score"] == r["base_score"] and r["new_drivers"] == []
                        for r in found if r["cik"] in bare or r["revenue_drop"] == 0.0)


def test_outcomes_after_each_driver(spark):
    rows = histories(3, missing=0.1)
    rows += [dict(r, loaded_at=dt.datetime(2030, 1, 1), net_income=-1.0) for r in rows[::9]]
    table = statement_frame(spark, rows)
    current = {}
    for r in sorted(rows, key=lambda r: r["loaded_at"]):
        current[r["cik"], r["ddate"]] = r
    scored = score_rules(RiskPipeline(statement_frame(spark, list(current.values()))).filled)
    drivers = {(r["cik"], str(r["ddate"])): r["drivers"] for r in scored.collect()}
    expected = {}
    for cik in {c for c, _ in current}:
        own = [r for (c, _), r in sorted(current.items(), key=lambda x: x[0]) if c == cik]
        for now, after in zip(own, own[1:]):
            profit = now["net_income"] is not None and now["net_income"] >= 0 and after["net_income"] is not None
            solvent = None not in (now["liabilities"], now["assets"], after["liabilities"], after["assets"]) and (
                now["liabilities"] <= now["assets"])
            fact = (1, profit, profit and after["net_income"] < 0, solvent,
                    solvent and after["liabilities"] > after["assets"])
            for driver in [*drivers[cik, str(now["ddate"])], "all"]:
                expected[driver] = [a + int(b) for a, b in zip(expected.get(driver, [0] * 5), fact)]
    got = {r["driver"]: r for r in driver_outcomes(table).collect()}
    assert {d: [r[c] for c in ("statements", "profitable", "turned_to_loss", "solvent", "turned_insolvent")]
            for d, r in got.items()} == expected
    assert got["all"]["loss_rate"] == pytest.approx(expected["all"][2] / expected["all"][1])


def test_master_table_chooses_each_amount(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    base = dict(cik=1, ddate="2023-12-31")
    rows = [dict(base, dataset_id="a", revenue=5.0, assets=1.0, name="old", loaded_at=day[0]),
            dict(base, dataset_id="a", revenue=None, assets=2.0, name=None, loaded_at=day[3]),
            dict(base, dataset_id="b", revenue=7.0, assets=float("nan"), name="B", loaded_at=day[1]),
            dict(base, dataset_id="b", revenue=6.0, assets=None, name="b", loaded_at=day[1]),
            dict(base, dataset_id="c", revenue=9.0, debt=3.0, name="zz", loaded_at=None),
            dict(cik=2, ddate="2023-12-31", dataset_id="a", debt=1.0, loaded_at=day[0]),
            dict(cik=2, ddate=None, dataset_id="b", debt=2.0, loaded_at=day[0])]
    for copies in (1, 3):
        got = {r["cik"]: r for r in master_statements(statement_frame(spark, rows * copies)).collect()}
        one = got[1]
        assert (one["revenue"], one["assets"], one["debt"], one["name"]) == (7.0, 2.0, 3.0, "b")
        assert (one["datasets"], one["disputed"]) == (3, ["revenue"])
        assert (got[2]["debt"], got[2]["revenue"], got[2]["datasets"], got[2]["disputed"]) == (1.0, None, 1, [])

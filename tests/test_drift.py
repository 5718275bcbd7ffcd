"""A fitted anomaly model that scores later statements without being fitted again."""

import datetime as dt
import random

from riskloom.operators.statements import feature_table
from riskloom.plans.drift import AnomalyModel, flagged_shares, fitted_model
from riskloom.plans.pipeline import RiskPipeline
from tests.conftest import statement_frame

OLD, NEW = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)


def statements(dataset, ciks, loaded_at, year, odd=False):
    """Ordinary made-up statements, or ones with amounts far outside the usual range."""
    rng = random.Random(f"{dataset} {year} {odd}")
    scale = 400.0 if odd else 1.0
    return [dict(dataset_id=dataset, cik=cik, ddate=f"{year}-12-31", revenue=rng.uniform(90, 110),
                 net_income=scale * rng.uniform(5, 10), assets=rng.uniform(190, 210), liabilities=50.0,
                 debt=scale * rng.uniform(10, 20), equity=rng.uniform(90, 110), cash_flow=rng.uniform(5, 10),
                 receivables=rng.uniform(9, 11), cogs=rng.uniform(40, 60), name="x", loaded_at=loaded_at)
            for cik in ciks]


def test_shares_of_flagged_rows(spark, tmp_path):
    rows = []
    for year in (2020, 2021, 2022):
        rows += statements("calm", range(100), OLD, year) + statements("odd", range(100), OLD, year)
        rows += statements("still", range(20), OLD, year)
    rows += statements("calm", range(100), NEW, 2023) + statements("odd", range(50), NEW, 2023, odd=True)
    rows += statements("young", range(5), NEW, 2023) + statements("single", [1], OLD, 2022)
    rows += statements("single", range(3), NEW, 2023, odd=True)
    path = str(tmp_path / "model")
    found = {r["dataset_id"]: r for r in flagged_shares(
        statement_frame(spark, rows), dt.datetime(2024, 1, 1), path).collect()}
    assert [found["calm"][c] for c in ("last_rows", "new_rows")] == [300, 100]
    assert all(r["last_flagged"] is None or r["last_flagged"] <= 0.02 * r["last_rows"] + 1 for r in found.values())
    assert found["calm"]["new_share"] < 0.2 and found["odd"]["new_share"] > 0.9
    assert abs(found["odd"]["drift"] - found["odd"]["new_share"] + found["odd"]["last_share"]) < 1e-12
    assert tuple(found["still"])[1:] == (60, 0, found["still"]["last_flagged"], 0, found["still"]["last_share"],
                                         None, None)
    assert tuple(found["young"])[1:] == (0, 5, None, None, None, None, None)
    assert (found["single"]["last_flagged"], found["single"]["new_flagged"]) == (0, 0)

    # A later session needs nothing but the stored model.
    model = AnomalyModel.load(spark, path)
    later = feature_table(statement_frame(spark, statements("odd", range(9), NEW, 2024, odd=True)))
    assert model.score(later).where("anomaly_flag = -1").count() == 9


def test_a_model_gives_its_own_rows_their_scores_again(spark, tmp_path):
    rows = statement_frame(spark, [r for y in (2020, 2021) for r in statements("d", range(60), OLD, y)])
    fitted = RiskPipeline(rows)
    again = fitted_model(fitted).save(str(tmp_path / "model")).score(fitted.features)
    keys = ["cik", "seq", "anomaly_flag"]
    assert sorted(again.select(*keys).collect()) == sorted(fitted.anomaly_scores.select(*keys).collect())

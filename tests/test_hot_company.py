"""A company made of many repeated rows: grouping the copies first changes no value."""

import datetime as dt
import math
import random

import pytest

from riskloom.operators.statements import feature_table
from tests.conftest import statement_frame
from tests.plain_features import windowed_feature_table

COLUMNS = ["dataset_id", "cik", "seq", "n", "is_latest", "prev_revenue", "filled_revenue", "pct",
           "revenue_volatility", "revenue_trend", "stability_score", "revenue_growth",
           "profit_margin", "dsri", "gmi", "sgi", "tata", "prev_gm"]


def _rows():
    # Made-up histories with exact copies, gaps, zero and negative revenue.
    out = []
    plan = [("2019-12-31", 100.0, 3), ("2020-12-31", None, 2), ("2021-12-31", 0.0, 4),
            ("2022-12-31", 50.0, 1), ("2023-12-31", -20.0, 5), ("2024-12-31", 80.0, 1)]
    for d, rev, copies in plan:
        for _ in range(copies):
            out.append(dict(cik=1, ddate=d, revenue=rev, net_income=5.0, assets=100.0,
                            receivables=10.0, cogs=30.0, cash_flow=2.0, name="A",
                            loaded_at=None))
    for i, rev in enumerate([10.0, 10.0, 12.0]):
        out.append(dict(cik=2, ddate=f"202{i}-06-30", revenue=rev, cogs=1.0, receivables=1.0,
                        loaded_at=None))
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("lookback", [1, 3, 4])
def test_collapsed_equals_windowed(spark, lookback):
    rows = _rows()
    for r in rows:
        r["loaded_at"] = dt.datetime(2025, 1, 1)
    df = statement_frame(spark, rows)
    a = {(r.cik, r.seq): r for r in windowed_feature_table(df, lookback=lookback)
         .select(*COLUMNS).collect()}
    b = {(r.cik, r.seq): r for r in feature_table(df, lookback=lookback, copies_per_chunk=2)
         .select(*COLUMNS).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in COLUMNS:
            assert _same(a[k][c], b[k][c]), (k, c, a[k][c], b[k][c])


@pytest.mark.parametrize("lookback, ffill", [(1, True), (3, True), (5, False)])
def test_slices_of_a_long_history_equal_the_whole(spark, lookback, ffill):
    """Long gaps without revenue and slices that hold a single company's middle."""
    rng = random.Random(lookback)
    rows = []
    for cik, size in ((1, 900), (2, 30), (3, 400)):
        for i in range(size):
            revenue = None if i % 300 > 200 else rng.choice((0.0, 10.0, 20.0, -5.0, rng.uniform(1, 99)))
            row = dict(cik=cik, ddate=f"20{10 + i // 90}-12-31", revenue=revenue, net_income=rng.choice((None, 5.0)),
                       assets=100.0, receivables=10.0, cogs=3.0, cash_flow=float(i), name="A",
                       loaded_at=dt.datetime(2025, 1, 1) + dt.timedelta(hours=i // 7))
            rows += [row] * rng.choice((1, 1, 1, 4))
    df = statement_frame(spark, rows)
    whole = windowed_feature_table(df, lookback=lookback, ffill=ffill).select(*COLUMNS)
    sliced = feature_table(df, lookback=lookback, ffill=ffill, rows_per_slice=100).select(*COLUMNS)
    expected = {(r.cik, r.seq): r for r in whole.collect()}
    got = {(r.cik, r.seq): r for r in sliced.collect()}
    assert sliced.count() == len(rows) and got.keys() == expected.keys()
    for key, row in expected.items():
        for c in COLUMNS:
            assert _same(row[c], got[key][c]), (key, c, row[c], got[key][c])


def test_histories_without_large_copy_groups_are_sorted_once(spark, capsys):
    feature_table(statement_frame(spark, _rows())).explain()
    assert capsys.readouterr().out.count("- Sort [") == 1

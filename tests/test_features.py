"""Edge cases of features, indices, rules and verdicts on small made-up panels."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.assessment import verdict_table
from riskloom.operators.insights import report_scorecard
from riskloom.operators.statements import feature_table
from riskloom.plans.pipeline import RiskPipeline
from tests.conftest import statement_frame


def _features(spark, rows, **kw):
    out = feature_table(statement_frame(spark, rows), **kw).orderBy("dataset_id", "cik", "seq")
    return out.collect()


def test_first_row_of_each_company_has_no_history(spark):
    rows = [dict(cik=2, ddate="2021-12-31", revenue=10.0), dict(cik=1, ddate="2020-12-31", revenue=5.0),
            dict(cik=1, ddate="2019-12-31", revenue=4.0), dict(cik=2, ddate="2020-12-31", revenue=8.0)]
    feats = _features(spark, rows)
    firsts = [f for f in feats if f.seq == 1]
    assert len(firsts) == 2
    for f in firsts:
        assert f.revenue_growth is None and f.pct is None
        assert f.revenue_volatility is None and f.revenue_trend is None


def test_gap_in_revenue(spark):
    rows = [dict(cik=1, ddate=f"202{i}-12-31", revenue=r) for i, r in enumerate([100.0, None, 120.0])]
    feats = _features(spark, rows)
    assert [f.revenue_growth for f in feats] == [None, None, None]
    assert [f.pct for f in feats][0] is None
    assert [f.pct for f in feats][1:] == pytest.approx([0.0, 0.2])
    no_fill = _features(spark, rows, ffill=False)
    assert [f.pct for f in no_fill] == [None, None, None]


def test_negative_revenue(spark):
    feats = _features(spark, [dict(cik=1, ddate="2020-12-31", revenue=-100.0),
                              dict(cik=1, ddate="2021-12-31", revenue=-50.0)])
    assert feats[1].revenue_growth == pytest.approx(0.5, rel=1e-6)
    assert feats[1].pct == pytest.approx(-0.5)


def test_move_from_zero_revenue(spark):
    rows = [dict(cik=1, ddate=f"202{i}-12-31", revenue=r) for i, r in enumerate([100.0, 0.0, 50.0, 100.0])]
    feats = _features(spark, rows)
    assert [f.pct for f in feats][0] is None and feats[2].pct is None
    assert feats[1].pct == pytest.approx(-1.0) and feats[3].pct == pytest.approx(1.0)
    assert feats[-1].stability_score == 1.0


def test_non_finite_amounts_are_missing(spark):
    rows = [dict(cik=1, ddate="2021-12-31", revenue=float("nan"), net_income=float("-inf"),
                 cash_flow=float("-inf"), liabilities=float("inf"), assets=1.0)]
    p = RiskPipeline(statement_frame(spark, rows))
    r = p.rule_scores.collect()[0]
    assert r.risk_score == 0 and r.drivers == ["No major risk factors identified"]


def test_unchanged_healthy_company(spark):
    row = dict(revenue=1000.0, net_income=200.0, cash_flow=200.0, assets=5000.0, liabilities=1000.0,
               debt=100.0, equity=4000.0, receivables=100.0, cogs=400.0)
    rows = [dict(cik=1, ddate=f"202{i}-12-31", **row) for i in range(3)]
    p = RiskPipeline(statement_frame(spark, rows))
    latest = p.latest.collect()[0]
    assert latest.m_score == pytest.approx(2.1, abs=1e-4)
    assert p.rule_scores.collect()[0].risk_score == 15


def test_leverage_with_zero_and_negative_equity(spark):
    base = dict(revenue=100.0, net_income=50.0, cash_flow=10.0, debt=10.0)
    rows = [dict(cik=1, ddate="2021-12-31", equity=0.0, **base),
            dict(cik=2, ddate="2021-12-31", equity=-5.0, **base)]
    p = RiskPipeline(statement_frame(spark, rows))
    hits = {r.cik: r.drivers for r in p.rule_scores.collect()}
    assert "Very high leverage (D/E > 3)" in hits[1]
    assert not any("leverage" in d for d in hits[2])


def test_every_rule_at_top_tier(spark):
    rows = [dict(cik=1, ddate="2019-12-31", revenue=100.0, receivables=1.0, cogs=10.0, assets=10.0),
            dict(cik=1, ddate="2020-12-31", revenue=300.0, receivables=3.0, cogs=30.0, assets=10.0),
            dict(cik=1, ddate="2021-12-31", revenue=10.0, net_income=-50.0, cash_flow=-80.0,
                 debt=100.0, equity=1.0, liabilities=100.0, assets=10.0, receivables=90.0,
                 cogs=9.0)]
    p = RiskPipeline(statement_frame(spark, rows))
    signals = p.latest.select("dataset_id", "cik", F.lit(-0.2).alias("anomaly_score"),
                              F.lit(-1).alias("anomaly_flag"))
    v = verdict_table(p.latest, signals).collect()[0]
    assert v.risk_score == 100 and len(v.drivers) == 8
    assert v.decision == "Confirmed Risk"


def test_score_boundaries(spark):
    df = spark.createDataFrame([(1, 40), (2, 70), (3, 39)], "cik int, risk_score int") \
        .selectExpr("'d' AS dataset_id", "cik", "risk_score", "1.0D AS confidence_score",
                    "'Stable' AS decision", "CAST(NULL AS DOUBLE) AS m_score_raw")
    rows = {r.cik: r for r in report_scorecard(df).collect()}
    assert rows[2].threshold_label == "ABOVE THRESHOLD" and rows[2].threshold_status == "above"
    assert rows[1].threshold_label == "WITHIN THRESHOLD"
    levels = {r.cik: r.lvl for r in df.selectExpr(
        "cik", "CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 40 THEN 'Medium' "
               "ELSE 'Low' END AS lvl").collect()}
    assert levels == {1: "Medium", 2: "High", 3: "Low"}


def test_one_row_dataset(spark):
    p = RiskPipeline(statement_frame(spark, [dict(cik=7, ddate="2021-12-31", revenue=10.0,
                                                  net_income=1.0, assets=5.0, cash_flow=1.0)]))
    latest = p.latest.collect()[0]
    assert latest.dsri is None and latest.gmi is None and latest.sgi is None
    assert latest.m_score is None and latest.stability_score == 1.0
    a = p.assessment.collect()[0]
    assert a.is_anomaly == 0 and a.anomaly_score == 0.0


def test_tied_periods_resolve_the_same_under_any_partitioning(spark):
    rows = [dict(cik=1, ddate="2021-12-31", revenue=float(r), name=n)
            for r, n in [(5, "b"), (5, "a"), (3, "c")]]
    df = statement_frame(spark, rows)
    results = set()
    for parts in (1, 3):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        f = feature_table(shuffled).where("is_latest").collect()[0]
        results.add((f.revenue, f.name, f.n))
    assert len(results) == 1


def test_statements_are_shuffled_once(spark, capsys):
    rows = [dict(cik=c, ddate=f"202{y}-12-31", revenue=10.0 * c + y) for c in range(5) for y in range(3)]
    feature_table(statement_frame(spark, rows)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

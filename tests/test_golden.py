"""The reference's recorded scenarios, rebuilt as rows: high risk, manipulated and bad data."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.assessment import verdict_table
from riskloom.operators.quality import validate_uploads
from riskloom.plans.pipeline import RiskPipeline
from tests.conftest import statement_frame

HIGH_RISK = [
    dict(cik=58361, ddate="2023-09-30", net_income=-5267000.0, debt=445943000.0,
         equity=23706000.0, cash_flow=-1637000.0, receivables=60648000.0,
         name="LEE ENTERPRISES, INC"),
    dict(cik=58361, ddate="2024-09-30", net_income=-25845000.0, assets=649171000.0,
         liabilities=656505000.0, debt=445943000.0, equity=23706000.0, cash_flow=-1637000.0,
         receivables=60648000.0, name="LEE ENTERPRISES, INC"),
    dict(cik=58361, ddate="2025-09-30", net_income=-37593000.0, assets=601729000.0,
         liabilities=642688000.0, debt=445943000.0, equity=23706000.0, cash_flow=-1637000.0,
         receivables=60648000.0, name="LEE ENTERPRISES, INC"),
]


def _manipulated():
    name = "QT IMAGING HOLDINGS, INC."
    a = dict(cash_flow=-290390.0, receivables=1290.0, cogs=134988.0)
    b = dict(cash_flow=1379483.0, receivables=67119.0, cogs=350667.0)
    rows = [
        ("2023-12-31", 955970.0, -6098951.0, 6706482.0, 12018561.0, a),
        ("2024-03-31", 955970.0, -628590.0, None, None, a),
        ("2024-06-30", 40355.0, -1248874.0, None, None, a),
        ("2024-09-30", 955970.0, -3619494.0, None, None, b),
        ("2024-12-31", 955970.0, -8984880.0, 6086673.0, 15624957.0, b),
        ("2025-03-31", 955970.0, -8984880.0, None, None, a),
        ("2025-06-30", 40355.0, -4001515.0, 11631817.0, 11956111.0, a),
        ("2025-09-30", 955970.0, -4557406.0, 12120941.0, 21197385.0, b),
    ]
    return [dict(cik=1844505, ddate=d, revenue=rev, net_income=ni, assets=at, liabilities=lb,
                 equity=-5312079.0, name=name, **extra) for d, rev, ni, at, lb, extra in rows]


def _verdict(spark, rows):
    p = RiskPipeline(statement_frame(spark, rows))
    # No anomaly is recorded for these runs: supply a non-anomalous signal.
    signals = p.latest.select("dataset_id", "cik", F.lit(0.05).alias("anomaly_score"),
                              F.lit(1).alias("anomaly_flag"))
    return verdict_table(p.latest, signals).collect()[0]


def test_high_risk_scenario(spark):
    v = _verdict(spark, HIGH_RISK)
    assert v.risk_score == 80 and v.risk_level == "High"
    assert v.debt_to_equity == pytest.approx(18.811397958321994, rel=1e-12)
    assert v.profit_margin is None and v.m_score is None and v.m_score_band == "low"
    assert v.confidence_score == pytest.approx(73.0)
    assert v.decision == "Financial Risk"
    assert v.drivers == ["Very high leverage (D/E > 3)", "Negative operating cash flow",
                         "Liabilities exceed assets"]


def test_manipulated_scenario(spark):
    v = _verdict(spark, _manipulated())
    assert v.profit_margin == pytest.approx(-4.767310689661007, rel=1e-12)
    assert (v.dsri, v.gmi, v.sgi, v.tata) == pytest.approx((2.1963, -3.7035, 23.6890, -0.4898),
                                                           abs=1e-4)
    assert v.m_score == pytest.approx(16.12)
    assert v.revenue_volatility == pytest.approx(13.385, abs=1e-3)
    assert v.revenue_trend == pytest.approx(7.244, abs=1e-3)
    assert v.risk_score == 90 and v.risk_level == "High"
    assert v.confidence_score == pytest.approx(65.0)
    assert v.decision == "Financial Risk"


def test_bad_data_scenario(spark):
    text = [
        "cik,ddate,net_income,liabilities,debt,equity,cash_flow,receivables,cogs,name",
        "2267,31/12/2021,58000000,310000000,120000000,580000000,72000000,42000000,185000000,SILVERBRIDGE CAPITAL",
        "2267,31/12/2022,66000000,320000000,115000000,630000000,82000000,44000000,195000000,SILVERBRIDGE CAPITAL",
        "2267,31/12/2023,75000000,330000000,108000000,690000000,93000000,46000000,205000000,SILVERBRIDGE CAPITAL",
        "2267,31/12/2024,85000000,338000000,100000000,762000000,106000000,49000000,215000000,SILVERBRIDGE CAPITAL",
        "2267,31/12/2025,97000000,342000000,92000000,843000000,121000000,52000000,224000000,SILVERBRIDGE CAPITAL",
        ",,,,,,,,,", ",,,,,,,,,", ",,,,,,,,,",
    ]
    lines = spark.createDataFrame([("ds_bad", i, t + "\r") for i, t in enumerate(text)],
                                  "dataset_id string, line_no bigint, text string")
    r = validate_uploads(lines).collect()[0]
    assert r.status == "failed"
    assert r.errors == ["Missing columns: ['revenue', 'assets']"]
    assert r.warnings == ["High duplicate rows"]
    assert (r.row_count, r.column_count) == (8, 10)

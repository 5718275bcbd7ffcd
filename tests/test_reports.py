"""Insights, actions, prompts, narratives and run summaries on hand-made rows with expected values."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import insights, quality, runs
from riskloom.operators.statements import ANOMALY_FEATURES
from riskloom.plans import jobs
from riskloom.plans.pipeline import RiskPipeline
from riskloom.sources import tables
from tests.conftest import statement_frame

VERDICTS = ("dataset_id string, cik bigint, company string, revenue double, net_income double, profit_margin double, "
            "debt_to_equity double, revenue_growth double, risk_score int, risk_level string, confidence_score double, "
            "m_score_raw double, drivers array<string>, is_anomaly int, decision string")


def verdicts(spark, *rows):
    """Verdicts from (profit margin, leverage, growth, risk score, M-score, is anomaly)."""
    return spark.createDataFrame([
        ("d", i, f"Firm {i}", 10.0, None, margin, leverage, growth, score,
         "High" if score >= 70 else "Medium" if score >= 40 else "Low", 50.0, m, ["x"], odd, "Stable")
        for i, (margin, leverage, growth, score, m, odd) in enumerate(rows)], VERDICTS)


@pytest.fixture(scope="module")
def edge_rows(spark):
    """Each value on, just beyond and far from its threshold, and missing."""
    return verdicts(spark, (-0.01, 2.01, -0.01, 70, 2.51, 1), (0.0, 2.0, 0.0, 69, 2.5, 0), (0.5, 0.1, 0.2, 40, 1.51, 0),
                    (0.5, 0.1, 0.2, 39, 1.5, 0), (None, None, None, 0, None, 0), (-1.0, 1.0, 1.0, 100, 1.0, 1))


def test_insight_labels(edge_rows):
    rows = insights.company_insights(edge_rows).orderBy("cik").collect()
    assert [r["risk_label"] for r in rows] == [
        "High Risk 🔴", "Medium Risk 🟡", "Medium Risk 🟡", "Low Risk 🟢", "Low Risk 🟢", "High Risk 🔴"]
    assert [r["m_score_label"].split()[0] for r in rows] == ["High", "Moderate", "Moderate", "Low", "Low", "Low"]
    assert [r["m_score_value"] for r in rows] == [2.51, 2.5, 1.51, 1.5, None, 1.0]
    assert [r["anomaly"].startswith("Unusual") for r in rows] == [True, False, False, False, False, True]
    assert rows[0]["revenue"] == 10.0 and rows[0]["net_income"] is None and rows[0]["key_drivers"] == ["x"]


def test_interpretation_and_recommendation(edge_rows):
    rows = insights.insight_interpretation(edge_rows).orderBy("cik").collect()
    assert [r["interpretation"] for r in rows] == [
        ["Company is operating at a loss", "Company is highly leveraged", "Revenue is declining",
         "Potential earnings manipulation risk detected"],
        ["Some indicators of earnings quality concerns"], ["Some indicators of earnings quality concerns"],
        ["Company shows stable financial performance"], ["Company shows stable financial performance"],
        ["Company is operating at a loss"]]
    assert [r["recommendations"] for r in rows] == [[text] for text in (
        "Review financial stability before investment", "Monitor key financial metrics closely",
        "Monitor key financial metrics closely", "Company appears financially stable",
        "Company appears financially stable", "Review financial stability before investment")]


def test_actions_by_level(edge_rows):
    rows = insights.recommended_actions(edge_rows).where("cik IN (0, 2, 4)").orderBy("cik", "position").collect()
    assert [(r["cik"], r["position"], r["action"]) for r in rows] == [
        (0, 1, "Investigate financial distress"), (0, 2, "Reduce debt exposure"), (0, 3, "Improve liquidity"),
        (0, 4, "Consider restructuring"), (2, 1, "Improve margins"), (2, 2, "Reduce leverage"),
        (2, 3, "Monitor financial signals closely"), (4, 1, "Maintain current strategy"),
        (4, 2, "Monitor trends periodically")]


CALL = "call_id bigint, dataset_id string, cik bigint, stage string, called_at timestamp_ntz, model string, response string"


@pytest.fixture(scope="module")
def calls(spark):
    """Made-up model answers; the last two calls about company 0 share their time."""
    day = [dt.datetime(2025, 1, n) for n in range(1, 5)]
    rows = [(1, 0, "insights", day[0], '{"executive_summary": "old"}'),
            (2, 0, "insights", day[2], 'Here: {"executive_summary": "tie", "key_drivers": ["a"]} done'),
            (3, 0, "insights", day[2], '```json\n{"executive_summary": "new", "risk_analysis": ["r"], '
                                       '"recommendations": []}\n```'),
            (4, 0, "summary", day[1], "first text"), (5, 0, "summary", day[3], None),
            (6, 1, "insights", day[0], "No object here."), (7, 1, "summary", day[0], "plain"),
            (8, 9, "narrative", day[0], '{"executive_summary": "elsewhere"}')]
    rows = [(i, "d", cik, stage, at, "m", text) for i, cik, stage, at, text in rows]
    return spark.createDataFrame(rows + rows[2:3], CALL)


def test_run_summary_counts_redelivered_events_once(spark):
    at = [dt.datetime(2025, 1, 1, hour) for hour in range(9)]
    events = [(1, "b", "r2", "d2", "run_started", at[1]), (2, "b", "r2", "d2", "run_completed", at[5]),
              (3, "b", "r1", "d1", "run_started", at[0]), (4, "b", "r1", "d1", "run_completed", at[2]),
              (5, "b", "r1", "d1", "run_failed", at[3]), (6, "b", "r3", "d3", "llm_call", at[8]),
              (7, "c", "r9", "d1", "run_started", at[4])]
    df = spark.createDataFrame(events + events[1:3], "event_id bigint, batch_id string, run_id string, "
                               "dataset_id string, kind string, event_time timestamp_ntz")
    got = {r["batch_id"]: r for r in runs.run_summary(df).collect()}
    assert tuple(got["b"])[1:7] == (3, 1, 1, 1, at[0], at[8])
    assert [tuple(r) for r in got["b"]["runs"]] == [
        ("r1", "d1", "failed"), ("r2", "d2", "success"), ("r3", "d3", "unfinished")]
    assert tuple(got["c"])[1:7] == (1, 0, 0, 1, at[4], at[4])


def test_validation_records_as_json(spark, tmp_path):
    """One upload without data rows, one with an empty column and one without most columns."""
    header = "cik,ddate,revenue,net_income,debt,equity,assets,cash_flow"
    lines = [("empty", 0, header), ("full", 0, header), ("full", 1, "1,31/12/2024,,1,1,1,1,1"),
             ("full", 2, "2,31/12/2024,,,1,1,1,1"), ("short", 0, "cik"), ("short", 1, "5")]
    spark.createDataFrame(lines, "dataset_id string, line_no bigint, text string").write.parquet(
        tables.table_path(str(tmp_path), "upload_lines"))
    got = {r["dataset_id"]: r for r in jobs.export_validation_json(spark, str(tmp_path)).collect()}
    assert {k: (r["status"], r["row_count"], r["column_count"]) for k, r in got.items()} == {
        "empty": ("success", 0, 8), "full": ("success", 2, 8), "short": ("failed", 1, 1)}
    assert got["full"]["null_percentage"]["revenue"] == 1.0 and got["full"]["null_percentage"]["net_income"] == 0.5
    assert got["empty"]["null_percentage"] == dict.fromkeys(header.split(","))
    assert got["short"]["errors"][0].startswith("Missing columns: ['ddate'")


@pytest.fixture(scope="module")
def panel(spark):
    """Company 0 is far more indebted than the others, but its latest debt is missing."""
    rng = np.random.default_rng(1)
    rows = []
    for cik in range(60):
        for year in range(2018, 2023):
            debt = 4000.0 if cik == 0 else float(rng.uniform(5, 15))
            rows.append(dict(dataset_id="d", cik=cik, ddate=f"{year}-12-31", revenue=float(rng.uniform(90, 110)),
                             net_income=float(rng.uniform(5, 10)), assets=200.0, liabilities=50.0, equity=100.0,
                             debt=None if cik == 0 and year == 2022 or cik == 7 else debt, name=f"n{cik}",
                             cash_flow=float(rng.uniform(5, 10)), receivables=float(rng.uniform(9, 11)), cogs=50.0))
    return RiskPipeline(statement_frame(spark, rows))


def test_anomaly_features_are_filled_and_standardised(panel):
    raw = panel.features.select("cik", "seq", *ANOMALY_FEATURES).orderBy("cik", "seq").toPandas()
    got = panel.anomaly_rows.orderBy("cik", "seq").toPandas()
    for name in ANOMALY_FEATURES:
        filled = raw[name].fillna(raw[name].median())
        assert np.allclose(got[name], filled)
        assert np.allclose(got[f"z_{name}"], (filled - filled.mean()) / filled.std(ddof=0), atol=1e-9)


def test_requested_companies_are_filled_from_their_own_past(panel):
    own = {r["cik"]: r for r in panel.verdicts_for(
        panel.features.where("cik IN (0, 3, 7)").select("dataset_id", "cik").distinct()).collect()}
    usual = {r["cik"]: r["anomaly_score"] for r in panel.signals.collect()}
    assert set(own) == {0, 3, 7}
    # The company's own debt makes its latest row stand out; the dataset's median hides it.
    assert own[0]["anomaly_score"] < usual[0] - 0.05
    assert own[3]["anomaly_score"] == pytest.approx(usual[3])
    # Without any value of its own the dataset's median fills in.
    assert own[7]["anomaly_score"] == pytest.approx(usual[7])


def test_a_forest_has_200_trees_and_one_offset(panel):
    trees = panel.forest.join(panel.offsets, "dataset_id").collect()
    assert sorted(t["tree_id"] for t in trees) == list(range(200)) and len({t["offset"] for t in trees}) == 1
    assert all(sum(t["leaf_size"]) == t["sample_size"] == 256 for t in trees)


def test_approximate_fences_count_outliers(spark):
    rows = [dict(dataset_id="d", cik=1, ddate="2020-12-31", revenue=float(v)) for v in [*range(1, 101), 900, -900]]
    got = quality.iqr_outliers(statement_frame(spark, rows), approx=True).where(F.col("column_name") == "revenue").first()
    assert (got["outliers"], abs(got["p25"] - 25) <= 2, abs(got["p75"] - 76) <= 2) == (2, True, True)

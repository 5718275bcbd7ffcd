"""Laws that hold for whole tables: anomaly shares, score ranges, summary identities,
approximate-rank bounds and consistency between related jobs."""

import os

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import jobs
from riskloom.plans.requests import assess_targets
from tests.compare import data_dir


@pytest.fixture(scope="module")
def base(data_root):
    return data_dir("sf0.001")


def test_anomaly_laws(spark, base):
    scores = jobs.score_anomalies(spark, base).toPandas()
    assert scores.anomaly_score.between(-1, 1).all()
    assert ((scores.anomaly_flag == -1) == (scores.anomaly_score < 0)).all()
    share = scores.groupby("dataset_id").anomaly_flag.apply(lambda s: (s == -1).mean())
    assert (share <= 0.02 + 1e-12).all()
    signal = jobs.anomaly_signal(spark, base).toPandas()
    assert ((signal.is_anomaly == 1) == (signal.anomaly_score < 0)).all()


def test_verdict_laws(spark, base):
    a = jobs.assess_companies(spark, base).toPandas()
    assert a.confidence_score.between(21, 100).all()
    assert a.risk_score.between(0, 100).all()
    medium = a.rule_band == "medium"
    assert not a.agreement[medium].any()
    s = jobs.decision_summary(spark, base).toPandas()
    assert (s.high + s.medium + s.low == s.companies).all()
    assert (s.confirmed + s.financial + s.hidden + s.stable == s.companies).all()
    assert (s.confirmed + s.hidden == s.anomalous).all()
    assert (s.confirmed + s.financial == s.high).all()


def test_rule_laws(spark, base):
    rules = jobs.rule_risk_score(spark, base).toPandas()
    long = jobs.risk_drivers_long(spark, base).toPandas()
    points = long.groupby(["dataset_id", "cik"]).points.sum().clip(upper=100)
    merged = rules.set_index(["dataset_id", "cik"]).risk_score
    assert (points.reindex(merged.index) == merged).all()
    mix = jobs.portfolio_risk_mix(spark, base).toPandas()
    assert np.allclose(mix.groupby("dataset_id").share.sum(), 1.0)
    top = jobs.riskiest_companies(spark, base).toPandas()
    assert (top.groupby("dataset_id")["rank"].max() <= 10).all()
    history = jobs.risk_history(spark, base).toPandas()
    last = history.sort_values("seq").groupby(["dataset_id", "cik"]).tail(1)
    last = last.set_index(["dataset_id", "cik"]).risk_score
    assert (last.reindex(merged.index) == merged).all()


def _rank_ok(values, q, v, slack):
    values = np.sort(values)
    k = len(values)
    lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right") - 1
    target = q * (k - 1)
    return v in values and (lo - slack * k <= target <= hi + slack * k)


def test_approximate_ranks(spark, base):
    rows = pd.read_parquet(os.path.join(base, "statement_rows.parquet"))
    summary = jobs.approx_numeric_summary(spark, base).toPandas()
    for r in summary.itertuples():
        vals = rows.loc[rows.dataset_id == r.dataset_id, r.column_name].astype(float)
        vals = vals[np.isfinite(vals)].to_numpy()
        if len(vals) == 0:
            assert r.count == 0
            continue
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, v, max(0.01, 0.5 / len(vals))), (r.dataset_id, r.column_name, q)
    counts = jobs.approx_company_counts(spark, base).toPandas().set_index("dataset_id")
    exact = rows.dropna(subset=["cik"]).groupby("dataset_id").cik.nunique()
    rel = (counts.companies.reindex(exact.index) - exact).abs() / exact
    assert (rel <= 0.05).all()


def test_targets_agree_with_assessment_rule_part(spark, base):
    targets = assess_targets(spark, base).toPandas()
    requests = pd.read_parquet(os.path.join(base, "target_requests.parquet"))
    assert len(targets) == len(requests)
    errors = targets[targets.status == "error"]
    assert errors.error.str.startswith("No rows found for CIK ").all()
    assess = jobs.assess_companies(spark, base).toPandas().set_index(["dataset_id", "cik"])
    ok = targets[targets.status == "ok"].set_index(["dataset_id", "cik"])
    assert ok.m_score.equals(assess.m_score.reindex(ok.index)) or np.allclose(
        ok.m_score.fillna(-9e9), assess.m_score.reindex(ok.index).fillna(-9e9))
    assert (ok.company == assess.company.reindex(ok.index)).all()


def test_approximate_medians_and_latencies(spark, base):
    calls = pd.read_parquet(os.path.join(base, "model_calls.parquet")).drop_duplicates("call_id")
    for r in jobs.approx_latency_quantiles(spark, base).toPandas().itertuples():
        vals = calls.loc[(calls.model == r.model) & (calls.stage == r.stage), "latency"].to_numpy()
        assert r.calls == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, max(0.01, 0.5 / len(vals))), (r.model, r.stage, q)
    exact = jobs.manipulation_indices(spark, base).toPandas().set_index(["dataset_id", "cik", "seq"])
    approx = jobs.approx_impute_median(spark, base).toPandas().set_index(["dataset_id", "cik", "seq"])
    assert exact.index.sort_values().equals(approx.index.sort_values())
    assert np.allclose(exact.curr_gm.fillna(0), approx.curr_gm.reindex(exact.index).fillna(0))

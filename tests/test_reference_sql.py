"""Spark jobs agree with the reference SQL run by DuckDB on the same tables."""

import os

import pytest

from riskloom.plans import jobs
from riskloom.plans import reference_sql as R
from tests.compare import compare, data_dir

CASES = [
    ("sanitize_statements", R.SANITIZED_STATEMENTS,
     ["dataset_id", "cik", "ddate", "loaded_at", "revenue", "net_income", "name"]),
    ("statement_features", R.STATEMENT_FEATURES, ["dataset_id", "cik", "seq"]),
    ("revenue_pct_change", R.REVENUE_PCT_CHANGE, ["dataset_id", "cik", "seq"]),
    ("manipulation_indices", R.MANIPULATION_INDICES, ["dataset_id", "cik", "seq"]),
    ("latest_period", R.LATEST_PERIOD, ["dataset_id", "cik"]),
    ("stability_score", R.STABILITY_SCORE, ["dataset_id", "cik"]),
    ("asset_coverage", R.ASSET_COVERAGE, ["dataset_id", "cik", "seq"]),
    ("trend_series", R.TREND_SERIES, ["dataset_id", "cik", "seq", "metric"]),
    ("benchmark_flags", R.BENCHMARK_FLAGS, ["dataset_id", "cik"]),
    ("rule_risk_score", R.RULE_RISK_SCORE, ["dataset_id", "cik"]),
    ("risk_drivers_long", R.RISK_DRIVERS_LONG, ["dataset_id", "cik", "position"]),
    ("m_score_bands", R.M_SCORE_BANDS, ["dataset_id", "cik"]),
    ("risk_history", R.RISK_HISTORY, ["dataset_id", "cik", "seq"]),
    ("riskiest_companies", R.RISKIEST_COMPANIES, ["dataset_id", "rank"]),
    ("portfolio_risk_mix", R.PORTFOLIO_RISK_MIX, ["dataset_id", "risk_level"]),
    ("duplicate_rate", R.DUPLICATE_RATE, ["dataset_id"]),
    ("numeric_summary", R.NUMERIC_SUMMARY, ["dataset_id", "column_name"]),
    ("categorical_summary", R.CATEGORICAL_SUMMARY, ["dataset_id", "column_name"]),
    ("date_summary", R.DATE_SUMMARY, ["dataset_id"]),
    ("iqr_outliers", R.IQR_OUTLIERS, ["dataset_id", "column_name"]),
    ("call_audit", R.CALL_AUDIT, ["call_id"]),
    ("model_usage_daily", R.MODEL_USAGE_DAILY, ["day", "model", "stage"]),
    ("run_durations", R.RUN_DURATIONS, ["run_id"]),
    ("failed_runs", R.FAILED_RUNS, ["run_id"]),
    ("export_summaries_text", R.LATEST_SUMMARIES, ["dataset_id", "cik"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, key):
    base = data_dir(folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    problems = compare(getattr(jobs, name)(spark, base), base, sql, key, rel=1e-7, abs_=1e-9)
    assert not problems, problems[:5]
